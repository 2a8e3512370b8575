"""Where two copies of a table differ: key ranges, cells, and days that may be purged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.time import shift_by_offset
from riverbed.operators.profile import without_markers
from riverbed.operators.reconcile import cell_differences, drift_ranges, row_agreement
from riverbed.plans.archive import KEY, OFFSET, READINGS_LAYOUT, _archive, _source
from riverbed.session import work_dir
from riverbed.sources.tables import read_table


def copy_drift_ranges(spark: SparkSession, data_dir: str, width: int = 100) -> DataFrame:
    """The ranges of ``width`` reading ids in which the two environments' copies differ."""
    sides = (read_table(spark, data_dir, name) for name in ("readings_prod", "readings_dev"))
    return drift_ranges(*sides, "reading_id", width).withColumnsRenamed({"left_rows": "prod_rows", "right_rows": "dev_rows"})


def restored(archive: DataFrame, like: T.StructType, offset: str = OFFSET) -> DataFrame:
    """The archive with the columns and types of its source: audit columns dropped, timestamps moved to
    the source's clock, and null where a value stands for a missing one."""
    columns = []
    for f in like.fields:
        timed = isinstance(archive.schema[f.name].dataType, (T.TimestampType, T.TimestampNTZType))
        column = shift_by_offset(F.col(f.name), offset) if timed else F.col(f.name)
        columns.append(column.cast(f.dataType).alias(f.name))
    return without_markers(archive.select(*columns))


def archive_restore_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restore the archive to a table typed like its source, write it, and list every reading and column
    in which the two differ."""
    source = _source(spark, data_dir)
    path = f"{out_dir or work_dir(spark, 'restored_archive')}/readings"
    restored(_archive(spark, data_dir), source.schema).write.mode("overwrite").parquet(path)
    return cell_differences(without_markers(source), spark.read.parquet(path), KEY)


def archive_purge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the source, whether its rows may be deleted because the archive holds each of them
    intact, and how many it lacks or holds otherwise.  Deletes nothing."""
    source = _source(spark, data_dir)
    rows = row_agreement(without_markers(source), restored(_archive(spark, data_dir), source.schema), KEY)
    return rows.groupBy("obs_date").agg(
        F.count("*").alias("source_rows"), F.count_if("missing").alias("missing"), F.count_if("differing").alias("differing")
    ).withColumn("can_purge", (F.col("missing") == 0) & (F.col("differing") == 0))


# ---------------------------------------------------------------- expected results in SQL (DuckDB)

_NAMES = [name for name, _ in READINGS_LAYOUT]

DIFFERING_RANGES = f"""
WITH rows AS (
  SELECT reading_id, count_if(side = 0) AS l, count_if(side = 1) AS r
  FROM (SELECT {', '.join(_NAMES)}, 0 AS side FROM readings_prod UNION ALL SELECT {', '.join(_NAMES)}, 1 FROM readings_dev)
  GROUP BY {', '.join(_NAMES)})
SELECT CAST(floor(reading_id / 100.0) AS BIGINT) AS range_no, CAST(sum(l) AS BIGINT) AS prod_rows, CAST(sum(r) AS BIGINT) AS dev_rows,
       min(reading_id) FILTER (l <> r) AS first_id, max(reading_id) FILTER (l <> r) AS last_id
FROM rows GROUP BY 1 HAVING count_if(l <> r) > 0
"""


def _clean(name: str, kind: str, shift: str = "") -> str:
    if kind == "double":
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"
    if kind == "text":
        return f"CASE WHEN {name} = '' OR upper({name}) IN ('NULL', 'NONE') THEN NULL ELSE {name} END AS {name}"
    return f"{name}{shift if kind == 'ts' else ''} AS {name}"


def _as_text(name: str, kind: str) -> str:
    return f"strftime({name}, '%Y-%m-%d %H:%M:%S')" if kind == "ts" else f"CAST({name} AS VARCHAR)"


_SIDES = f"""
WITH s AS (SELECT {', '.join(_clean(n, k) for n, k in READINGS_LAYOUT)} FROM readings_prod),
a AS (SELECT {', '.join(_clean(n, k, ' + INTERVAL 5 HOUR') for n, k in READINGS_LAYOUT)} FROM readings_archive)
"""

DIFFERING_CELLS = _SIDES + "\nUNION ALL\n".join(
    f"SELECT s.reading_id, '{n}' AS column_name, {_as_text('s.' + n, k)} AS src_value, {_as_text('a.' + n, k)} AS arc_value "
    f"FROM s JOIN a USING (reading_id) WHERE s.{n} IS DISTINCT FROM a.{n}" for n, k in READINGS_LAYOUT if n != KEY) + """
UNION ALL
SELECT coalesce(s.reading_id, a.reading_id), 'reading_id', CAST(s.reading_id AS VARCHAR), CAST(a.reading_id AS VARCHAR)
FROM s FULL JOIN a ON s.reading_id = a.reading_id WHERE s.reading_id IS NULL OR a.reading_id IS NULL
"""

PURGEABLE_DAYS = _SIDES + f"""
SELECT obs_date, count(*) AS source_rows, count_if(missing) AS missing, count_if(differing) AS differing,
       count_if(missing OR differing) = 0 AS can_purge
FROM (SELECT s.obs_date, a.reading_id IS NULL AS missing,
             a.reading_id IS NOT NULL AND ({' OR '.join(f's.{n} IS DISTINCT FROM a.{n}' for n in _NAMES)}) AS differing
      FROM s LEFT JOIN a ON s.reading_id = a.reading_id) GROUP BY 1
"""
