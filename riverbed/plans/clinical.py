"""Clinical jobs: XML documents to procedure and hospital-address tables, seed loads,
typed appends and the reports over the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.operators import clinical as C
from riverbed.operators.measures import recent_counts
from riverbed.operators.merge import insert_missing, pick_per_key
from riverbed.operators.ordering import listing, top_k
from riverbed.session import work_dir
from riverbed.sources.documents import decode_xml_text, infer_xml_schema
from riverbed.sources.files import append_typed, csv_lines_to_rows
from riverbed.sources.tables import read_table, staged

DEFAULT_CUTOFF = "2025-04-01 00:00:00"
DEFAULT_AS_OF = "2025-01-01"

PROCEDURE_TABLE = T.StructType([T.StructField("pid", T.LongType()), T.StructField("name", T.StringType()),
                                T.StructField("proc_date", T.DateType()), T.StructField("status", T.StringType())])
ADDRESS_TABLE = T.StructType([T.StructField("pid", T.LongType(), False)] +
                             [T.StructField(n, T.StringType()) for n in
                              ("hospital", "street", "city", "state", "country", "postal_code")])
PROCEDURE_ORDER = ("modification_time", "doc_id", "section_index", "row_index")
ADDRESS_ORDER = ("modification_time", "doc_id", "performer_index", "item_index")
ADDRESS_COLUMNS = tuple(f.name for f in ADDRESS_TABLE.fields)
PROCEDURE_COLUMNS = tuple(f.name for f in PROCEDURE_TABLE.fields)


def _texts(spark, data_dir) -> DataFrame:
    return decode_xml_text(read_table(spark, data_dir, "clinical_docs"))


def _parsed(spark, data_dir) -> DataFrame:
    return C.parse_clinical(read_table(spark, data_dir, "clinical_docs"))


def _procedure_rows(spark, data_dir) -> DataFrame:
    return C.table_rows(C.sections(_parsed(spark, data_dir)))


def _address_rows(spark, data_dir) -> DataFrame:
    return C.addresses(_parsed(spark, data_dir))


def procedure_table(rows: DataFrame) -> DataFrame:
    """The procedure table loaded insert-only from documents in order: each null-safe key
    (pid, name, proc_date) once, with its first row by document order."""
    return pick_per_key(rows.select(*PROCEDURE_COLUMNS, *PROCEDURE_ORDER), list(C.PROCEDURE_KEY),
                        PROCEDURE_ORDER).select(*PROCEDURE_COLUMNS)


def address_table(rows: DataFrame) -> DataFrame:
    """The address table loaded insert-only: rows without pid rejected, each null-safe
    key (pid, hospital) once, with its first occurrence by document order."""
    rows = rows.where(F.col("pid").isNotNull())
    return pick_per_key(rows.select(*ADDRESS_COLUMNS, *ADDRESS_ORDER), list(C.ADDRESS_KEY),
                        ADDRESS_ORDER).select(*ADDRESS_COLUMNS)


def clinical_doc_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """File bytes decoded as UTF-8, malformed sequences replaced."""
    return _texts(spark, data_dir).select("doc_id", "text")


def clinical_doc_parse(spark: SparkSession, data_dir: str, corrupt_dir: str | None = None) -> DataFrame:
    """Each document's section titles; malformed documents are written to a separate
    corrupt-record output and reported with null sections."""
    parsed = _parsed(spark, data_dir)
    titles = C.section_titles(parsed, "path", "modification_time",
                              F.when(~F.col("well_formed"), F.col("text")).alias("text"))
    titles = staged(titles, "clinical-titles")
    target = corrupt_dir or work_dir(spark, "clinical_corrupt")
    titles.where("not well_formed").select("doc_id", "path", "modification_time", "text") \
        .write.mode("append").parquet(target)
    return titles.select("doc_id", "well_formed", "sections")


def procedure_section_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedure-history sections of well-formed documents with their table text."""
    return C.sections(_parsed(spark, data_dir)).select("doc_id", "section_index", "proc_text")


def hospital_address_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per procedure id and performing hospital address."""
    return _address_rows(spark, data_dir).drop("modification_time")


def procedure_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedure rows parsed from the tables embedded in procedure sections."""
    return _procedure_rows(spark, data_dir).drop("modification_time")


def _before(cutoff: str):
    return F.col("modification_time") < F.lit(cutoff).cast("timestamp_ntz")


def procedure_insert_only(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Documents before ``cutoff`` form the target; later documents are merged insert-only."""
    rows = _procedure_rows(spark, data_dir).select(*PROCEDURE_COLUMNS, *PROCEDURE_ORDER)
    empty = spark.createDataFrame([], PROCEDURE_TABLE)
    keys = list(C.PROCEDURE_KEY)
    target = insert_missing(empty, rows.where(_before(cutoff)), keys, PROCEDURE_ORDER)
    return insert_missing(target, rows.where(~_before(cutoff)), keys, PROCEDURE_ORDER)


def address_insert_only(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Addresses of documents before ``cutoff`` form the target; later ones are merged
    insert-only on (pid, hospital)."""
    rows = _address_rows(spark, data_dir).where(F.col("pid").isNotNull()).select(*ADDRESS_COLUMNS, *ADDRESS_ORDER)
    empty = spark.createDataFrame([], ADDRESS_TABLE)
    keys = list(C.ADDRESS_KEY)
    target = insert_missing(empty, rows.where(_before(cutoff)), keys, ADDRESS_ORDER)
    return insert_missing(target, rows.where(~_before(cutoff)), keys, ADDRESS_ORDER)


def _seed_lines(spark, data_dir, marker: str) -> DataFrame:
    seed = read_table(spark, data_dir, "seed_csv")
    return seed.where(F.col("file_name").contains(marker))


def procedure_seed_rows(lines: DataFrame) -> DataFrame:
    """Procedure seed lines read by position and typed."""
    return csv_lines_to_rows(lines, 4).select(
        "file_name", "line_no", F.trim("c0").try_cast("long").alias("pid"), F.col("c1").alias("name"),
        F.try_to_date(F.col("c2"), "yyyy-MM-dd").alias("proc_date"), F.col("c3").alias("status"))


def address_seed_rows(lines: DataFrame) -> DataFrame:
    """Address seed lines read by position and typed; ``pid`` is null where unreadable."""
    return csv_lines_to_rows(lines, 7).select(
        "file_name", "line_no", F.trim("c0").try_cast("long").alias("pid"),
        *[F.col(f"c{i + 1}").alias(n) for i, n in enumerate(ADDRESS_COLUMNS[1:])])


def load_procedure_seed(spark: SparkSession, lines: DataFrame, target: str) -> tuple[DataFrame, int]:
    """Parse procedure seed lines by position and append them to the typed procedure
    table at ``target``; returns the typed rows and the number appended."""
    typed = procedure_seed_rows(lines)
    accepted, _ = append_typed(spark, typed, target, PROCEDURE_TABLE, keep=("file_name", "line_no"))
    return typed, accepted.count()


def procedure_seed_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the procedure seed CSV into the typed procedure table by column position."""
    target = target or f"{work_dir(spark, 'procedure_seed')}/procedures"
    typed, _ = load_procedure_seed(spark, _seed_lines(spark, data_dir, "procedure"), target)
    return typed


def load_address_seed(spark: SparkSession, lines: DataFrame, target: str,
                      rejects: str) -> tuple[DataFrame, int]:
    """Parse address seed lines by position, write lines without a readable pid to
    ``rejects`` and append the rest to the typed address table; returns the accepted
    rows and the number rejected."""
    typed = staged(address_seed_rows(lines), "address-seed")
    typed.where(F.col("pid").isNull()).write.mode("append").parquet(rejects)
    accepted, rejected = append_typed(spark, typed, target, ADDRESS_TABLE, not_null=("pid",),
                                      keep=("file_name", "line_no"))
    return accepted, rejected


def address_seed_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the address seed CSV by position, rejecting lines without a procedure id."""
    root = work_dir(spark, "address_seed")
    accepted, _ = load_address_seed(spark, _seed_lines(spark, data_dir, "address"),
                                    target or f"{root}/addresses", f"{root}/rejected")
    return accepted


def typed_append_conform(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Conform flattened address rows by name to the typed address table (created when
    absent), reject rows breaking NOT NULL with a count, append the rest."""
    target = target or f"{work_dir(spark, 'address_table')}/addresses"
    rows = _address_rows(spark, data_dir)
    accepted, _ = append_typed(spark, rows, target, ADDRESS_TABLE, not_null=("pid",),
                               keep=("doc_id", "performer_index", "item_index"))
    return accepted


def procedure_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded procedure table in (pid, name, proc_date) order, nulls first, with its
    1-based position."""
    return listing(procedure_table(_procedure_rows(spark, data_dir)), list(C.PROCEDURE_KEY))


def top_procedures(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent procedure names of the loaded table, ties by name."""
    procs = procedure_table(_procedure_rows(spark, data_dir)).where(F.col("name").isNotNull())
    return top_k(procs, "name", k, count_name="procedures")


def procedures_per_hospital(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                            months: int = 3) -> DataFrame:
    """Procedures per hospital over the ``months`` up to ``as_of``."""
    parsed = staged(_parsed(spark, data_dir).drop("content", "text"), "clinical-documents")
    procs = procedure_table(C.table_rows(C.sections(parsed)))
    addrs = address_table(C.addresses(parsed))
    return recent_counts(procs, addrs, as_of, months)


def clinical_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and procedure rows per outcome: malformed, no_procedures or loaded."""
    parsed = staged(_parsed(spark, data_dir).drop("content", "text"), "clinical-documents")
    per_doc = C.table_rows(C.sections(parsed)).groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows"))
    docs = parsed.select("doc_id", "well_formed").join(per_doc, "doc_id", "left")
    n = F.coalesce(F.col("_rows"), F.lit(0))
    outcome = F.when(~F.col("well_formed"), "malformed").when(n == 0, "no_procedures").otherwise("loaded")
    return docs.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(n).cast("long").alias("procedure_rows"))


def clinical_schema_inference(spark: SparkSession, data_dir: str, row_tag: str = "document") -> DataFrame:
    """One schema inferred by Spark's XML reader over every decoded document, to freeze
    before streaming; one row per top-level field with its type."""
    inferred = infer_xml_schema(_texts(spark, data_dir), row_tag=row_tag)
    rows = [(f.name, f.dataType.simpleString()) for f in inferred.fields]
    return spark.createDataFrame(rows, "field string, data_type string")
