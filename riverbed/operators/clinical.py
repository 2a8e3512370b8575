"""Clinical XML documents to procedure and hospital-address rows.

All flattening is done with ``from_xml``, higher-order array functions and
``posexplode`` on the executors; positions (section, performer, id item, table row)
are kept so that "first occurrence" is well defined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.time import prefix_date
from riverbed.operators.projection import explode_ids
from riverbed.sources.documents import (CLINICAL_SCHEMA, PROCEDURE_TABLE_SCHEMA, _PERFORMER,
                                        decode_xml_text, parse_once, parse_xml_text)

PROCEDURE_SECTION = "HISTORY OF PROCEDURES"
COMPONENTS = "doc.component.structuredBody.component"
ADDRESS_FIELDS = (("Hospital", "hospital"), ("streetAddressLine", "street"), ("city", "city"),
                  ("state", "state"), ("country", "country"), ("postalCode", "postal_code"))
PROCEDURE_KEY = ("pid", "name", "proc_date")
ADDRESS_KEY = ("pid", "hospital")

# Everything a clinical file gives, in one table: ``kind`` is procedure, address or
# malformed, and ``name`` the procedure, the hospital or the file's path.
RECORD_KEY = ("kind", "pid", "name", "proc_date")
RECORD_VALUES = ("status", "street", "city", "state", "country", "postal_code", "text")
RECORD_ORDER = ("modification_time", "doc_id", "part", "item")


def parse_clinical(docs: DataFrame, content: str = "content") -> DataFrame:
    """Documents with ``text`` (UTF-8, bad bytes replaced), parsed ``doc`` and ``well_formed``."""
    return parse_xml_text(decode_xml_text(docs, content), CLINICAL_SCHEMA, root="document")


def _sections_in_order():
    # Components that hold a section, in document order.
    return F.filter(F.coalesce(F.col(COMPONENTS), F.array()), lambda c: c["section"].isNotNull())


def section_titles(parsed: DataFrame, *keep: str | Column) -> DataFrame:
    """The display name of every section in document order, null when not well formed; and
    the columns ``keep``."""
    titles = F.transform(_sections_in_order(), lambda c: c["section"]["code"]["_displayName"])
    return parsed.select("doc_id", "well_formed",
                         F.when(F.col("well_formed"), titles).alias("sections"), *keep)


def sections(parsed: DataFrame, display_name: str = PROCEDURE_SECTION) -> DataFrame:
    """One row per section titled ``display_name`` (exact), with its 0-based position
    among the document's sections and its text (embedded markup kept as text)."""
    df = parsed.where(F.col("well_formed")).select(
        "doc_id", "modification_time", F.posexplode(_sections_in_order()).alias("section_index", "component"))
    return df.where(F.col("component.section.code._displayName") == display_name).select(
        "doc_id", "modification_time", "section_index",
        F.col("component.section.text").alias("proc_text"),
        F.col("component.section.entry").alias("entries"))


def addresses(parsed: DataFrame, display_name: str = PROCEDURE_SECTION) -> DataFrame:
    """One row per (document, performer, id item) of the procedure sections' entries that
    hold a procedure.  ``performer_index`` counts performers across the document's
    procedure sections; ``item_index`` counts items of the comma-separated id list,
    empty ones included; each item, trimmed, is read as a bigint pid (null if not a
    number)."""
    no_perf = F.array().cast(T.ArrayType(_PERFORMER))
    no_list = F.array().cast(T.ArrayType(T.ArrayType(_PERFORMER)))
    procedure_sections = F.filter(_sections_in_order(),
                                  lambda c: c["section"]["code"]["_displayName"] == display_name)
    per_section = F.transform(procedure_sections, lambda c: F.flatten(F.coalesce(F.transform(
        F.filter(c["section"]["entry"], lambda e: e["procedure"].isNotNull()),
        lambda e: F.coalesce(e["procedure"]["performer"], no_perf)), no_list)))
    performers = F.flatten(per_section)
    df = parsed.where(F.col("well_formed")).select(
        "doc_id", "modification_time", F.posexplode(performers).alias("performer_index", "performer"))
    df = df.selectExpr("doc_id", "modification_time", "performer_index",
                       *[f"performer.assignedEntity.Addr.{src} as {dst}"
                         for src, dst in (("id", "ids"), *ADDRESS_FIELDS)])
    df = explode_ids(df, "ids", ",", out="pid", index="item_index")
    return df.select("doc_id", "modification_time", "performer_index", "item_index", "pid",
                     *[dst for _, dst in ADDRESS_FIELDS])


def table_rows(section_rows: DataFrame, text: str = "proc_text") -> DataFrame:
    """Rows of the table embedded in a section's text: each child of ``tbody`` gives its
    ``ID`` attribute as pid and its first three cells as name, date text and status.
    Empty or missing cells give null and later cells stay aligned; the date is the first
    11 characters read as ``dd MMM yyyy``."""
    parsed = parse_once(section_rows, F.from_xml(F.col(text), PROCEDURE_TABLE_SCHEMA,
                                                     {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}), "_t")
    rows = parsed.select("doc_id", "modification_time", "section_index",
                         F.posexplode(F.col("_t.tbody.tr")).alias("row_index", "tr"))

    def cell(i: int):
        return F.nullif(F.get(F.col("tr.td"), i), F.lit(""))

    return rows.select(
        "doc_id", "modification_time", "section_index", "row_index",
        F.trim(F.col("tr._ID")).try_cast("long").alias("pid"),
        cell(0).alias("name"), prefix_date(cell(1)).alias("proc_date"), cell(2).alias("status"))


def records(parsed: DataFrame) -> DataFrame:
    """Procedure rows, address rows with a pid and malformed documents as rows of one shape
    (``RECORD_KEY``, ``RECORD_VALUES``, ``RECORD_ORDER``)."""
    procedures = table_rows(sections(parsed)).selectExpr(
        "'procedure' as kind", "pid", "name", "proc_date", "status",
        "modification_time", "doc_id", "section_index as part", "row_index as item")
    places = addresses(parsed).where("pid is not null").selectExpr(
        "'address' as kind", "pid", "hospital as name", *[name for _, name in ADDRESS_FIELDS[1:]],
        "modification_time", "doc_id", "performer_index as part", "item_index as item")
    malformed = parsed.where("not well_formed").selectExpr(
        "'malformed' as kind", "path as name", "text", "modification_time", "doc_id", "0 as part", "0 as item")
    rows = (procedures.unionByName(places, allowMissingColumns=True)
            .unionByName(malformed, allowMissingColumns=True))
    return rows.select(*RECORD_KEY, *RECORD_VALUES, *RECORD_ORDER)
