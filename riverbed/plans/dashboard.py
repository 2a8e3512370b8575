"""Dashboard queries over the loaded observation history (``readings_prod`` shape)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.time import clock_text
from riverbed.functions.units import fraction_of_percent
from riverbed.operators import measures as M
from riverbed.sources.tables import read_table

HISTORY = "readings_prod"
KEY = ("atmosphere_id",)


def _history(spark, data_dir):
    return read_table(spark, data_dir, HISTORY)


def latest_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current wind direction, temperature, humidity and observation time per key."""
    return M.latest(_history(spark, data_dir), KEY)


def wind_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest current wind speed per key as number and label, with its colour band."""
    return M.wind_gauge(_history(spark, data_dir), KEY)


def temperature_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current temperature per key against the range limits 10, 25, 35 and 100."""
    return M.temperature_gauge(_history(spark, data_dir), KEY)


def humidity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current humidity per key and its gap to 100."""
    return M.gap_to_target(_history(spark, data_dir), KEY, "humidity", 100.0)


def measure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's current humidity as a fraction of the same measure over all keys."""
    return M.share(_history(spark, data_dir), KEY, "humidity")


def date_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation count and highest temperature per year, quarter, month and day, with
    subtotals and a grand total."""
    out = M.by_date_hierarchy(_history(spark, data_dir), "observation_time",
                              [F.count(F.lit(1)).alias("rows"), F.max(M.reading("temperature")).alias("max_temperature")])
    return out.select("year", "quarter", "month", "day", "level", "rows", "max_temperature")


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of the observation years with its calendar attributes."""
    return M.calendar(_history(spark, data_dir), "observation_time")


def observation_calendar_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the calendar attributes of its observation date."""
    hist = _history(spark, data_dir)
    cal = M.calendar(hist, "observation_time")
    return M.with_calendar(hist.select("reading_id", "observation_time"), "observation_time", cal).select(
        "reading_id", "date", "year", "quarter_label", "month_name")


def unit_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-bearing readings turned back into numbers."""
    return _history(spark, data_dir).select(
        "reading_id", *[M.reading(c).alias(c) for c in
                        ("temperature", "humidity", "cloud_cover", "wind_degree", "wind_speed")])


def percent_fraction_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage readings as fractions, as the dashboard model types them."""
    return _history(spark, data_dir).select(
        "reading_id", fraction_of_percent(F.col("humidity")).alias("humidity_fraction"),
        fraction_of_percent(F.col("cloud_cover")).alias("cloud_fraction"))


def load_time_clock_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load times of the archive rendered as the dashboard clock."""
    return read_table(spark, data_dir, "readings_archive").select(
        "reading_id", clock_text(F.col("load_dttm")).alias("clock"))


# ---------------------------------------------------------------- expected results in SQL (DuckDB)

def _num(col: str, marker: str) -> str:
    return f"TRY_CAST(split_part({col}, '{marker}', 1) AS DOUBLE)"


def _current(expr: str) -> str:
    return f"max(CASE WHEN is_latest = 1 THEN {expr} END)"


CURRENT_MEASURES = f"""
SELECT atmosphere_id,
       {_current('wind_direction')} AS wind_direction,
       {_current(_num('temperature', '°C'))} AS temperature,
       {_current(_num('humidity', '%'))} AS humidity,
       {_current('observation_time')} AS observation_time
FROM readings_prod GROUP BY atmosphere_id
"""

WIND_GAUGE_BANDS = f"""
WITH g AS (SELECT atmosphere_id, {_current(_num('wind_speed', ' '))} AS speed
           FROM readings_prod GROUP BY atmosphere_id)
SELECT atmosphere_id, speed, CAST(CAST(trunc(speed) AS BIGINT) AS VARCHAR) || ' Km/hr' AS label,
       CASE WHEN speed >= 0 AND speed < 38 THEN 'green'
            WHEN speed >= 38 AND speed < 74 THEN 'orange'
            WHEN speed >= 74 AND speed <= 100 THEN 'red' END AS band
FROM g WHERE speed IS NOT NULL
"""

TEMPERATURE_GAUGE_BANDS = f"""
WITH g AS (SELECT atmosphere_id, {_current(_num('temperature', '°C'))} AS temperature
           FROM readings_prod GROUP BY atmosphere_id)
SELECT atmosphere_id, temperature,
       CASE WHEN temperature >= 10 AND temperature < 25 THEN 1
            WHEN temperature >= 25 AND temperature < 35 THEN 2
            WHEN temperature >= 35 AND temperature <= 100 THEN 3 END AS band
FROM g WHERE temperature IS NOT NULL
"""

HUMIDITY_GAP_TO_FULL = f"""
WITH g AS (SELECT atmosphere_id, {_current(_num('humidity', '%'))} AS humidity
           FROM readings_prod GROUP BY atmosphere_id)
SELECT atmosphere_id, humidity, 100 - humidity AS gap FROM g WHERE humidity IS NOT NULL
"""

HUMIDITY_SHARE_OF_MAX = f"""
WITH g AS (SELECT atmosphere_id, {_current(_num('humidity', '%'))} AS humidity
           FROM readings_prod GROUP BY atmosphere_id),
     o AS (SELECT {_current(_num('humidity', '%'))} AS overall FROM readings_prod)
SELECT atmosphere_id, humidity,
       CASE WHEN overall IS NULL OR overall = 0 THEN NULL ELSE humidity / overall END AS share
FROM g, o WHERE humidity IS NOT NULL
"""

READINGS_AS_NUMBERS = f"""
SELECT reading_id, {_num('temperature', '°C')} AS temperature, {_num('humidity', '%')} AS humidity,
       {_num('cloud_cover', '%')} AS cloud_cover, {_num('wind_degree', '°')} AS wind_degree,
       {_num('wind_speed', ' ')} AS wind_speed
FROM readings_prod
"""

PERCENTAGES_AS_FRACTIONS = f"""
SELECT reading_id, {_num('humidity', '%')} / 100.0 AS humidity_fraction,
       {_num('cloud_cover', '%')} / 100.0 AS cloud_fraction
FROM readings_prod
"""

LOAD_TIME_CLOCK = """
SELECT reading_id, strftime(load_dttm, '%d-%m-%Y %I:%M:%S %p') AS clock FROM readings_archive
"""

CALENDAR_DAYS = """
WITH s AS (SELECT year(min(observation_time)) AS y0, year(max(observation_time)) AS y1 FROM readings_prod),
     d AS (SELECT CAST(t.d AS DATE) AS date
           FROM s, generate_series(make_date(s.y0, 1, 1)::TIMESTAMP, make_date(s.y1, 12, 31)::TIMESTAMP,
                                   INTERVAL 1 DAY) AS t(d))
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       monthname(date) AS month_name, CAST(quarter(date) AS INTEGER) AS quarter,
       'Qtr ' || quarter(date) AS quarter_label, CAST(day(date) AS INTEGER) AS day
FROM d
"""

READINGS_WITH_CALENDAR = f"""
WITH cal AS ({CALENDAR_DAYS})
SELECT r.reading_id, cal.date, cal.year, cal.quarter_label, cal.month_name
FROM readings_prod r LEFT JOIN cal ON CAST(r.observation_time AS DATE) = cal.date
"""

DATE_HIERARCHY_TOTALS = f"""
WITH r AS (SELECT CAST(year(observation_time) AS INTEGER) AS year,
                  CAST(quarter(observation_time) AS INTEGER) AS quarter,
                  CAST(month(observation_time) AS INTEGER) AS month,
                  CAST(day(observation_time) AS INTEGER) AS day,
                  {_num('temperature', '°C')} AS t
           FROM readings_prod)
SELECT year, quarter, month, day,
       CAST(GROUPING(year) + GROUPING(quarter) + GROUPING(month) + GROUPING(day) AS INTEGER) AS level,
       count(*) AS rows, max(t) AS max_temperature
FROM r GROUP BY ROLLUP (year, quarter, month, day)
"""
