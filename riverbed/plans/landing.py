"""Loading a landing folder run by run, with a ledger of the files that were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.operators import weather as W
from riverbed.operators.star import STORED_TABLES, load_star
from riverbed.plans.weather import DEFAULT_CUTOFF, _docs, _lookup, _now
from riverbed.session import work_dir
from riverbed.sources.documents import read_text_files
from riverbed.sources.merged import MergedTables
from riverbed.sources.tables import discard, staged

LEDGER = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("file_path", T.StringType()),
                       T.StructField("run", T.IntegerType()), T.StructField("outcome", T.StringType())])


def landing_store(spark: SparkSession, root: str) -> MergedTables:
    """The weather star and the ledger of the files behind it."""
    return MergedTables(spark, root, STORED_TABLES | {"ledger": LEDGER})


def read_new_files(spark: SparkSession, folder: str, ledger: DataFrame) -> DataFrame:
    """The files under ``folder`` that the ledger lacks, as a listing; the others aren't opened.

    A file's id is a hash of its path.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path")
    paths = [r.path for r in listed.join(ledger.select(F.col("file_path").alias("path")), "path", "left_anti").collect()]
    files = read_text_files(spark, paths) if paths else spark.createDataFrame([], "file_path string, landed_at timestamp_ntz, payload string")
    return files.select(F.xxhash64("file_path").alias("doc_id"), "file_path", "landed_at", "payload")


def load_new_documents(store: MergedTables, docs: DataFrame, lookup: DataFrame) -> int:
    """Load the listed documents that the ledger lacks into the star, and enter them, readable or not.
    Returns how many those are.

    Ledger and star change together.  So if a run breaks off, the next one loads its files, or finds
    them loaded; none is lost and none loaded twice.
    """
    ledger = store.read("ledger")
    fresh = docs.join(ledger.select("doc_id"), "doc_id", "left_anti")
    parsed = staged(W.parse_docs(fresh).drop("payload"), "new-documents")
    number = parsed.count()
    if number:
        run = (ledger.agg(F.max("run")).first()[0] or 0) + 1
        entries = W.load_outcome(parsed, lookup).select("doc_id", "file_path", F.lit(run).alias("run"), "outcome")
        load_star(store, W.star_rows(W.enrich(parsed, lookup)), _now(), also={"ledger": entries.withColumn("part", F.lit(f"run {run}"))})
    discard(parsed)
    return number


def incremental_landing_load(spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Three runs over the landing folder: before ``cutoff``, after everything has landed, and once more
    without anything new.  Returns the ledger."""
    store = landing_store(spark, out_dir or work_dir(spark, "landing_load"))
    docs, lookup = _docs(spark, data_dir), _lookup(spark, data_dir)
    for landed in (docs.where(F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")), docs, docs):
        load_new_documents(store, landed, lookup)
    return store.read("ledger")


# ---------------------------------------------------------------- expected results in SQL (DuckDB)

LOADED_FILES = f"""
WITH docs AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM weather_docs),
d AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS parsed, json_type(j, '$.current') AS cur,
             json_extract_string(j, '$.location.country') AS country, json_extract_string(j, '$.location.region') AS region FROM docs)
SELECT doc_id, file_path, CASE WHEN landed_at < TIMESTAMP '{DEFAULT_CUTOFF}' THEN 1 ELSE 2 END AS run,
       CASE WHEN NOT parsed THEN 'malformed' WHEN cur IS NULL OR cur <> 'OBJECT' THEN 'error_response'
            WHEN country IS NULL OR country NOT IN (SELECT country FROM country_lookup WHERE country IS NOT NULL) THEN 'unknown_country'
            WHEN region IS NULL OR region IN ('Anhui', 'Ghazni') THEN 'excluded_region' ELSE 'loaded' END AS outcome
FROM d
"""
