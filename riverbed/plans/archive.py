"""Source-against-archive validation: column profiles of a table and of its Parquet
archive, compared statistic by statistic, with samples, a manifest and a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators import profile as P
from riverbed.operators.ordering import sample_pair
from riverbed.operators.reconcile import compare_profiles, mismatches, side_by_side, status
from riverbed.operators.temporal import normalize_temporal
from riverbed.session import work_dir
from riverbed.sources.files import append_manifest, read_archive, read_manifest
from riverbed.sources.tables import read_table, table_path

SOURCE, ARCHIVE = "readings_prod", "readings_archive"
AUDIT_COLUMN = "load_dttm"
OFFSET = "UTC+5"
KEY = "reading_id"
SAMPLE_COLUMNS = ("reading_id", "atmosphere_id", "temperature", "humidity")


def _source(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, SOURCE)


def _archive(spark, data_dir) -> DataFrame:
    return read_archive(spark, table_path(data_dir, ARCHIVE))


def _normalized_archive(spark, data_dir, offset=OFFSET, keep_audit=False) -> DataFrame:
    arc = normalize_temporal(_archive(spark, data_dir), offset)
    return arc if keep_audit else arc.drop(AUDIT_COLUMN)


def archive_time_normalize(spark: SparkSession, data_dir: str, offset: str = OFFSET) -> DataFrame:
    """The archive with timestamps moved from UTC to ``offset`` and rendered as text."""
    return _normalized_archive(spark, data_dir, offset, keep_audit=True)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the source: count, min, max and null count as comparable text."""
    return P.profile(_source(spark, data_dir))


def describe_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics per column of the normalised archive, audit column left out."""
    return P.summary_profile(_normalized_archive(spark, data_dir))


def sentinel_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real nulls and missing-value sentinels per archive column."""
    return P.missing_counts(_archive(spark, data_dir), exclude=(AUDIT_COLUMN,))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile with every statistic as a number."""
    return P.numeric_profile(_source(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values per column, for tables too large to count exactly."""
    return P.approx_profile(_source(spark, data_dir))


def _profiles(spark, data_dir, offset=OFFSET):
    return P.profile(_source(spark, data_dir)), P.profile(_normalized_archive(spark, data_dir, offset))


def profile_compare(spark: SparkSession, data_dir: str, offset: str = OFFSET) -> DataFrame:
    """Equality flag for every column and statistic of the two profiles."""
    src, arc = _profiles(spark, data_dir, offset)
    return compare_profiles(src, arc)


def profile_mismatches(spark: SparkSession, data_dir: str, offset: str = OFFSET) -> DataFrame:
    """Only the differing statistics; empty means the copies agree."""
    return mismatches(profile_compare(spark, data_dir, offset))


def key_ordered_sample(spark: SparkSession, data_dir: str, key: str = KEY, n: int = 5) -> DataFrame:
    """The first ``n`` rows of source and normalised archive in key order."""
    return sample_pair(_source(spark, data_dir), _normalized_archive(spark, data_dir), [key], n,
                       columns=list(SAMPLE_COLUMNS))


def write_part(df: DataFrame, folder: str, column: str, value: str, *within: str) -> None:
    """Replace the part of a table partitioned by ``column`` that holds ``value``; what other
    runs wrote for other values stays."""
    df.drop(column).write.mode("overwrite").partitionBy(*within).parquet(f"{folder}/{column}={value}")


def run_archive_validation(spark: SparkSession, source: DataFrame, archive: DataFrame, out_dir: str,
                           source_name: str, archive_name: str, key: str, offset: str = OFFSET,
                           audit_column: str = AUDIT_COLUMN) -> DataFrame:
    """Profile both sides (one aggregation each), write both profiles, the comparison,
    the mismatches and key-ordered samples under ``out_dir`` partitioned by table, append
    the pair to the run manifest, and return the per-column comparison."""
    arc = normalize_temporal(archive.drop(audit_column), offset)
    src_prof, arc_prof = P.profile(source), P.profile(arc)
    profiles = (src_prof.withColumn("side", F.lit("source"))
                .unionByName(arc_prof.withColumn("side", F.lit("archive")))
                .withColumn("table", F.lit(source_name)))
    write_part(profiles, f"{out_dir}/profiles", "table", source_name, "side")
    stored = spark.read.parquet(f"{out_dir}/profiles").where(F.col("table") == source_name)
    src_prof = stored.where(F.col("side") == "source").drop("table", "side")
    arc_prof = stored.where(F.col("side") == "archive").drop("table", "side")
    comparison = compare_profiles(src_prof, arc_prof).withColumn("table", F.lit(source_name))
    write_part(comparison, f"{out_dir}/comparison", "table", source_name)
    write_part(mismatches(comparison), f"{out_dir}/mismatches", "table", source_name)
    samples = sample_pair(source, arc, [key], 5).withColumn("table", F.lit(source_name))
    write_part(samples, f"{out_dir}/samples", "table", source_name)
    entry = spark.range(1).select(F.lit(source_name).alias("source_table"),
                                  F.lit(archive_name).alias("target_table"))
    append_manifest(entry, f"{out_dir}/manifest")
    return side_by_side(src_prof, arc_prof)


def legacy_archive_validation_run(spark: SparkSession, data_dir: str, offset: str = OFFSET,
                                  out_dir: str | None = None) -> DataFrame:
    """The whole job for the source table and its archive; per source column whether the
    four statistics agree."""
    out_dir = out_dir or work_dir(spark, "archive_validation")
    return run_archive_validation(spark, _source(spark, data_dir), _archive(spark, data_dir), out_dir,
                                  SOURCE, ARCHIVE, KEY, offset)


def report(comparisons: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per validated pair listed in the manifest: columns and statistics compared,
    mismatches and a status."""
    per = comparisons.groupBy("source_table", "target_table").agg(
        F.countDistinct("column_name").alias("columns_compared"),
        F.count(F.lit(1)).alias("statistics_compared"),
        F.count_if(~F.col("matches")).alias("mismatches"))
    listed = manifest.select("source_table", "target_table").distinct()
    out = per.join(listed, ["source_table", "target_table"], "left_semi")
    return out.select("source_table", "target_table", "columns_compared", "statistics_compared",
                      "mismatches", status(F.col("mismatches") == 0).alias("status"))


def validation_report(spark: SparkSession, data_dir: str, offset: str = OFFSET,
                      out_dir: str | None = None) -> DataFrame:
    """The report row of each compared pair, from the comparison written partitioned by
    table and the run manifest."""
    out_dir = out_dir or work_dir(spark, "validation_report")
    src, arc = _profiles(spark, data_dir, offset)
    profiles = (src.withColumn("side", F.lit("source")).unionByName(arc.withColumn("side", F.lit("archive")))
                .withColumn("source_table", F.lit(SOURCE)))
    write_part(profiles, f"{out_dir}/profiles", "source_table", SOURCE, "side")
    stored = spark.read.parquet(f"{out_dir}/profiles").where(F.col("source_table") == SOURCE)
    src = stored.where(F.col("side") == "source").drop("source_table", "side")
    arc = stored.where(F.col("side") == "archive").drop("source_table", "side")
    comparison = compare_profiles(src, arc).select(
        F.lit(SOURCE).alias("source_table"), F.lit(ARCHIVE).alias("target_table"), "*")
    write_part(comparison, f"{out_dir}/comparison", "source_table", SOURCE)
    entry = spark.range(1).select(F.lit(SOURCE).alias("source_table"), F.lit(ARCHIVE).alias("target_table"))
    append_manifest(entry, f"{out_dir}/manifest")
    return report(spark.read.parquet(f"{out_dir}/comparison"), read_manifest(spark, f"{out_dir}/manifest"))


# ---------------------------------------------------------------- expected results in SQL (DuckDB)
# Column layout of the readings tables: (name, kind), kind being int, text, ts, date,
# decimal or double.
READINGS_LAYOUT = (
    ("reading_id", "int"), ("atmosphere_id", "text"), ("observation_time", "ts"), ("obs_date", "date"),
    ("temperature", "text"), ("humidity", "text"), ("cloud_cover", "text"), ("wind_direction", "text"),
    ("wind_degree", "text"), ("wind_speed", "text"), ("is_day", "text"), ("is_latest", "int"),
    ("weather_id", "int"), ("latitude", "decimal"), ("rainfall_mm", "double"))


def _archive_column(name: str, kind: str) -> str:
    if kind == "ts":
        return f"strftime({name} + INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S') AS {name}"
    if kind == "date":
        return f"strftime({name}, '%Y-%m-%d') AS {name}"
    return name


ARCHIVE_AT_OFFSET = (
    "SELECT " + ", ".join(_archive_column(n, k) for n, k in READINGS_LAYOUT) + ", "
    + _archive_column("load_dttm", "ts") + " FROM readings_archive")


def _sentinels(name: str, kind: str) -> str:
    if kind == "double":
        return f"count_if(isnan({name}))"
    if kind == "text":
        return f"count_if({name} = '' OR upper({name}) IN ('NULL', 'NONE'))"
    return "0"


NULL_AND_SENTINEL_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, count_if({n} IS NULL) AS null_count, "
    f"CAST({_sentinels(n, k)} AS BIGINT) AS sentinel_count FROM readings_archive"
    for n, k in READINGS_LAYOUT)


def _numeric_stat(fn: str, name: str, kind: str) -> str:
    if kind in ("int", "decimal", "double"):
        return f"CAST({fn}({name}) AS DOUBLE)"
    return "CAST(NULL AS DOUBLE)"


NUMERIC_COLUMN_STATS = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, count({n}) AS count, {_numeric_stat('min', n, k)} AS min_value, "
    f"{_numeric_stat('max', n, k)} AS max_value, count_if({n} IS NULL) AS null_count FROM readings_prod"
    for n, k in READINGS_LAYOUT)

FIRST_ROWS_BY_KEY = """
(SELECT 'source' AS side, CAST(row_number() OVER (ORDER BY reading_id) AS INTEGER) AS rank,
        reading_id, atmosphere_id, temperature, humidity
 FROM readings_prod ORDER BY reading_id LIMIT 5)
UNION ALL
(SELECT 'archive' AS side, CAST(row_number() OVER (ORDER BY reading_id) AS INTEGER) AS rank,
        reading_id, atmosphere_id, temperature, humidity
 FROM readings_archive ORDER BY reading_id LIMIT 5)
"""


def _render(expr: str, kind: str) -> str:
    if kind == "text":
        return f"rtrim({expr})"
    if kind == "ts":
        return f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"
    if kind == "date":
        return f"strftime({expr}, '%Y-%m-%d')"
    if kind == "double":
        return f"CASE WHEN isnan({expr}) THEN 'NaN' ELSE CAST({expr} AS VARCHAR) END"
    return f"CAST({expr} AS VARCHAR)"


def _profile_sql(table: str, layout) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT CAST({i} AS INTEGER) AS column_position, '{n}' AS column_name, "
        f"CAST(count({n}) AS VARCHAR) AS count, {_render(f'min({n})', k)} AS min, {_render(f'max({n})', k)} AS max, "
        f"CAST(count(*) - count({n}) AS VARCHAR) AS null_count FROM {table}"
        for i, (n, k) in enumerate(layout, start=1))


# The archive after the zone shift, audit column left out: its times are text.
_ARCHIVE_LAYOUT = tuple((n, "text" if k in ("ts", "date") else k) for n, k in READINGS_LAYOUT)
_NORMALIZED_ARCHIVE = "(" + ARCHIVE_AT_OFFSET + ")"

COLUMN_PROFILE_TEXT = _profile_sql("readings_prod", READINGS_LAYOUT)

_SOURCE_AND_ARCHIVE_PROFILES = (
    "WITH src AS (" + COLUMN_PROFILE_TEXT + "),\narc AS (" + _profile_sql(_NORMALIZED_ARCHIVE, _ARCHIVE_LAYOUT) + ")")

_LONG = """,
src_long AS (SELECT column_name, s.statistic, s.value FROM src,
  (VALUES ('count'), ('min'), ('max'), ('null_count')) AS s0(statistic),
  LATERAL (SELECT s0.statistic, CASE s0.statistic WHEN 'count' THEN src.count WHEN 'min' THEN src.min
           WHEN 'max' THEN src.max ELSE src.null_count END AS value) AS s),
arc_long AS (SELECT column_name, s.statistic, s.value FROM arc,
  (VALUES ('count'), ('min'), ('max'), ('null_count')) AS s0(statistic),
  LATERAL (SELECT s0.statistic, CASE s0.statistic WHEN 'count' THEN arc.count WHEN 'min' THEN arc.min
           WHEN 'max' THEN arc.max ELSE arc.null_count END AS value) AS s),
cmp AS (SELECT coalesce(s.column_name, a.column_name) AS column_name, coalesce(s.statistic, a.statistic) AS statistic,
               s.value AS src_value, a.value AS arc_value, s.value IS NOT DISTINCT FROM a.value AS matches
        FROM src_long s FULL OUTER JOIN arc_long a ON s.column_name = a.column_name AND s.statistic = a.statistic)
"""

PROFILE_COMPARISON = _SOURCE_AND_ARCHIVE_PROFILES + _LONG + "SELECT * FROM cmp"

PROFILE_DIFFERENCES = _SOURCE_AND_ARCHIVE_PROFILES + _LONG + (
    "SELECT column_name, statistic, src_value, arc_value FROM cmp WHERE NOT matches")

COMPARED_PAIR_REPORT = _SOURCE_AND_ARCHIVE_PROFILES + _LONG + """
SELECT 'readings_prod' AS source_table, 'readings_archive' AS target_table,
       count(DISTINCT column_name) AS columns_compared, count(*) AS statistics_compared,
       count_if(NOT matches) AS mismatches,
       CASE WHEN count_if(NOT matches) = 0 THEN 'PASSED' ELSE 'FAILED' END AS status
FROM cmp
"""

PROFILES_SIDE_BY_SIDE = _SOURCE_AND_ARCHIVE_PROFILES + """
SELECT s.column_name, s.count AS src_count, a.count AS arc_count, s.min AS src_min, a.min AS arc_min,
       s.max AS src_max, a.max AS arc_max, s.null_count AS src_null_count, a.null_count AS arc_null_count,
       (s.count IS NOT DISTINCT FROM a.count AND s.min IS NOT DISTINCT FROM a.min
        AND s.max IS NOT DISTINCT FROM a.max AND s.null_count IS NOT DISTINCT FROM a.null_count) AS all_match
FROM src s LEFT JOIN arc a ON s.column_name = a.column_name
"""


def _describe(n: str, k: str) -> str:
    numeric = k in ("int", "decimal", "double")
    mean = f"CAST(avg({n}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)"
    sd = f"CAST(stddev_samp({n}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)"
    return (f"SELECT '{n}' AS column_name, count({n}) AS count, {mean} AS mean, {sd} AS stddev, "
            f"rtrim({_render(f'min({n})', k)}) AS min, rtrim({_render(f'max({n})', k)}) AS max "
            f"FROM {_NORMALIZED_ARCHIVE}")


DESCRIBE_STATS = "\nUNION ALL\n".join(_describe(n, k) for n, k in _ARCHIVE_LAYOUT)
