"""Clinical records over time and across files: status histories, and records that don't fit together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators import clinical as C
from riverbed.operators.merge import pick_per_key
from riverbed.operators.versions import value_versions
from riverbed.plans.clinical import (ADDRESS_ORDER, ADDRESS_TABLE, PROCEDURE_ORDER, PROCEDURE_TABLE, _parsed, _procedure_rows,
                                     _seed_lines, address_seed_rows, procedure_seed_rows)
from riverbed.session import work_dir
from riverbed.sources.files import insert_new
from riverbed.sources.tables import staged


def procedure_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of every procedure's status, with the times between which each was valid.

    Documents count in order of modification time; of the rows that one document has for a
    procedure, only the first counts.
    """
    keys = list(C.PROCEDURE_KEY)
    rows = _procedure_rows(spark, data_dir).select(*keys, "status", *PROCEDURE_ORDER)
    per_document = pick_per_key(rows, [*keys, "modification_time", "doc_id"], ["section_index", "row_index"])
    return value_versions(per_document, keys, "modification_time", ["doc_id"], "status")


def unfitting_records(procedures: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per procedure id what doesn't fit: ``no_address``, ``no_procedure`` or ``several_hospitals``, with the
    number of its procedures and hospitals.  Rows without an id aren't checked."""
    known = procedures.where("pid is not null").groupBy("pid").agg(
        F.count_distinct(F.struct("name", "proc_date")).alias("procedures"))
    placed = addresses.where("pid is not null").groupBy("pid").agg(F.count_distinct("hospital").alias("hospitals"))
    both = known.join(placed, "pid", "full_outer")
    findings = F.array_compact(F.array(
        F.when(F.col("hospitals").isNull(), "no_address"), F.when(F.col("procedures").isNull(), "no_procedure"),
        F.when(F.col("hospitals") > 1, "several_hospitals")))
    return both.select("pid", F.explode(findings).alias("finding"), F.coalesce("procedures", F.lit(0)).alias("procedures"),
                       F.coalesce("hospitals", F.lit(0)).alias("hospitals"))


def load_records(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the seed files, then the clinical documents, into the procedure and address tables under
    ``out_dir``.  Both only gain keys that they lack, so loading again changes nothing."""
    parsed = staged(_parsed(spark, data_dir).drop("content", "text"), "clinical-documents")
    tables = {
        "procedures": (PROCEDURE_TABLE, C.PROCEDURE_KEY, procedure_seed_rows(_seed_lines(spark, data_dir, "procedure")),
                       C.table_rows(C.sections(parsed)), PROCEDURE_ORDER),
        "addresses": (ADDRESS_TABLE, C.ADDRESS_KEY, address_seed_rows(_seed_lines(spark, data_dir, "address")).where("pid is not null"),
                      C.addresses(parsed).where("pid is not null"), ADDRESS_ORDER),
    }
    for name, (schema, keys, seed, rows, order) in tables.items():
        insert_new(spark, f"{out_dir}/{name}", schema, seed, list(keys), ["file_name", "line_no"])
        insert_new(spark, f"{out_dir}/{name}", schema, rows, list(keys), list(order))
    return tuple(spark.read.schema(tables[name][0]).parquet(f"{out_dir}/{name}") for name in tables)


def clinical_integrity_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load seed files and documents, then list the procedure ids whose records don't fit together."""
    return unfitting_records(*load_records(spark, data_dir, out_dir or work_dir(spark, "clinical_records")))
