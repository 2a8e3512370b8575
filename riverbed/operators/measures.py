"""Dashboard measures as grouped Spark queries.

A measure is an aggregate under the caller's grouping.  Text readings are parsed to
numbers before they are compared, so ``'9 Km/hr'`` never beats ``'35 Km/hr'``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.text import suffix_key
from riverbed.functions.units import number_before

# Colour bands of the wind gauge, [low, high) with the last one closed.
WIND_BANDS = (("green", 0.0, 38.0), ("orange", 38.0, 74.0), ("red", 74.0, 100.0))
# Range limits of the temperature gauge: band 1 [10, 25), 2 [25, 35), 3 [35, 100].
TEMPERATURE_LIMITS = (10.0, 25.0, 35.0, 100.0)

# Unit markers that end the number in each reading column.
MARKERS = {"temperature": "°C", "humidity": "%", "cloud_cover": "%", "wind_degree": "°",
           "wind_speed": " "}


def reading(col: str) -> Column:
    """The number of a unit-bearing reading column (``temperature`` '23°C' -> 23.0)."""
    return number_before(F.col(col), MARKERS[col])


def current(value: Column, flag: str = "is_latest", latest_only: bool = True) -> Column:
    return F.when(F.col(flag) == 1, value) if latest_only else value


def latest(history: DataFrame, by: Sequence[str], latest_only: bool = True) -> DataFrame:
    """Per group, over current rows: greatest wind direction text, temperature, humidity
    and the latest observation time.  Groups without a current row get nulls."""
    return history.groupBy(*by).agg(
        F.max(current(F.col("wind_direction"), latest_only=latest_only)).alias("wind_direction"),
        F.max(current(reading("temperature"), latest_only=latest_only)).alias("temperature"),
        F.max(current(reading("humidity"), latest_only=latest_only)).alias("humidity"),
        F.max(current(F.col("observation_time"), latest_only=latest_only)).alias("observation_time"))


def band_of(value: Column, bands: Sequence[tuple]) -> Column:
    """Label of the band holding ``value``: ``[low, high)``, the last band closed; null
    outside every band."""
    expr = None
    for i, (label, low, high) in enumerate(bands):
        last = i == len(bands) - 1
        cond = (value >= low) & ((value <= high) if last else (value < high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def gauge(history: DataFrame, by: Sequence[str], col: str, bands: Sequence[tuple],
          latest_only: bool = True) -> DataFrame:
    """Greatest current reading per group with its band; groups with no readable current
    reading are left out."""
    agg = history.groupBy(*by).agg(F.max(current(reading(col), latest_only=latest_only)).alias("value"))
    agg = agg.where(F.col("value").isNotNull())
    return agg.withColumn("band", band_of(F.col("value"), bands)) if bands else agg


def wind_gauge(history: DataFrame, by: Sequence[str] = ("atmosphere_id",)) -> DataFrame:
    g = gauge(history, by, "wind_speed", WIND_BANDS)
    return g.select(*by, F.col("value").alias("speed"),
                    F.concat(F.col("value").try_cast("long").cast("string"), F.lit(" Km/hr")).alias("label"),
                    "band")


def temperature_gauge(history: DataFrame, by: Sequence[str] = ("atmosphere_id",)) -> DataFrame:
    lim = TEMPERATURE_LIMITS
    bands = [(i + 1, lim[i], lim[i + 1]) for i in range(len(lim) - 1)]
    g = gauge(history, by, "temperature", bands)
    return g.select(*by, F.col("value").alias("temperature"), F.col("band").cast("int").alias("band"))


def gap_to_target(history: DataFrame, by: Sequence[str] = ("atmosphere_id",), col: str = "humidity",
                  target: float = 100.0) -> DataFrame:
    """Greatest current reading per group and its gap to ``target``."""
    g = gauge(history, by, col, [])
    return g.select(*by, F.col("value").alias(col), (F.lit(target) - F.col("value")).alias("gap"))


def share(history: DataFrame, by: Sequence[str] = ("atmosphere_id",), col: str = "humidity") -> DataFrame:
    """Each group's greatest current reading as a fraction of the same measure taken over
    the whole table (a scalar subquery, evaluated once); null when that is 0 or null."""
    per = history.groupBy(*by).agg(F.max(current(reading(col))).alias(col)).where(F.col(col).isNotNull())
    overall = history.select(F.max(current(reading(col))).alias("overall")).scalar()
    return per.select(*by, col, F.try_divide(F.col(col), F.nullif(overall, F.lit(0.0))).alias("share"))


def calendar(df: DataFrame, ts: str) -> DataFrame:
    """Every day from 1 January of the first year of ``ts`` to 31 December of the last,
    with year, month number and English name, quarter, ``Qtr n`` and day of month."""
    span = df.agg(F.year(F.min(ts)).alias("y0"), F.year(F.max(ts)).alias("y1"))
    days = span.select(F.explode(F.sequence(F.make_date("y0", F.lit(1), F.lit(1)),
                                            F.make_date("y1", F.lit(12), F.lit(31)))).alias("date"))
    return days.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"), F.quarter("date").alias("quarter"),
        F.concat(F.lit("Qtr "), F.quarter("date").cast("string")).alias("quarter_label"),
        F.dayofmonth("date").alias("day"))


def with_calendar(df: DataFrame, ts: str, cal: DataFrame) -> DataFrame:
    """Left join of each row to the calendar on the date part of ``ts``.  The calendar has
    one row per day, so the planner broadcasts it."""
    c = cal.withColumnRenamed("date", "_cal_date")
    joined = df.join(c, F.to_date(F.col(ts)) == F.col("_cal_date"), "left")
    return joined.withColumn("date", F.col("_cal_date")).drop("_cal_date")


def by_date_hierarchy(df: DataFrame, ts: str, aggs: Sequence[Column]) -> DataFrame:
    """Aggregates at year, quarter, month and day level with subtotals and a grand total;
    ``level`` counts the rolled-up columns (0 for days, 4 for the total)."""
    d = F.to_date(F.col(ts))
    parts = df.select(F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                      F.dayofmonth(d).alias("day"), *[c for c in df.columns])
    levels = ["year", "quarter", "month", "day"]
    level = sum((F.grouping(c).cast("int") for c in levels), F.lit(0))
    return parts.rollup(*levels).agg(*aggs, level.alias("level"))


def star_view(fact: DataFrame, history: DataFrame, country: DataFrame, weather: DataFrame,
              country_name: str | None = None) -> DataFrame:
    """History rows whose key is in the fact, with the fact's country row and weather
    description.  A country filter is applied to the fact first and reaches the history
    through the join, so only that country's history is read past the join."""
    f = fact.select("country_code", F.col("atmosphere_id").alias("_f_atm"), F.col("weather_id").alias("_f_wid"))
    cty = country.select("country_code", "city", "country")
    f = f.join(cty, "country_code", "left")
    if country_name is not None:
        f = f.where(F.col("country") == country_name)
    wx = weather.select(F.col("weather_id").alias("_w_id"), F.col("weather_descriptions").alias("description"))
    f = f.join(wx, f["_f_wid"] == wx["_w_id"], "left")
    h = history.select("atmosphere_id", "observation_time", "is_latest")
    out = h.join(f, h["atmosphere_id"] == f["_f_atm"], "inner")
    return out.select("atmosphere_id", "observation_time", "is_latest", "country_code", "country",
                      "city", "description")


def map_points(country: DataFrame, history: DataFrame, weather: DataFrame) -> DataFrame:
    """One point per country code (its city, coordinates and the description of its
    current observation), then mean coordinates and the latest current time per
    (country, city, description).  History is reduced to current rows before joining,
    so it never weights the means."""
    cur = history.where(F.col("is_latest") == 1).select(
        F.col("atmosphere_id").alias("_atm"), F.col("weather_id").alias("_wid"),
        F.col("observation_time").alias("_obs"))
    pts = country.withColumn("_atm_key", suffix_key(F.col("country_code"), F.col("country")))
    pts = pts.join(cur, pts["_atm_key"] == cur["_atm"], "left")
    wx = weather.select(F.col("weather_id").alias("_w_id"), F.col("weather_descriptions").alias("description"))
    pts = pts.join(wx, pts["_wid"] == wx["_w_id"], "left")
    return pts.groupBy("country", "city", "description").agg(
        F.avg("latitude").cast("double").alias("latitude"),
        F.avg("longitude").cast("double").alias("longitude"),
        F.max("_obs").alias("latest"))


def recent_counts(procedures: DataFrame, addresses: DataFrame, as_of: str, months: int = 3,
                  by: str = "hospital") -> DataFrame:
    """Procedures per hospital with a date in (as_of - months, as_of], counted as the rows
    of the inner join on pid.

    Both sides are counted per key first (procedures per pid; addresses per pid and
    hospital) and the join multiplies the counts, so a pid with many procedures and
    many addresses never emits all its pairs.
    """
    end = F.lit(as_of).cast("date")
    start = F.add_months(end, -months)
    p = (procedures.where((F.col("proc_date") > start) & (F.col("proc_date") <= end))
         .groupBy("pid").agg(F.count(F.lit(1)).alias("_procs")))
    a = addresses.groupBy("pid", by).agg(F.count(F.lit(1)).alias("_addrs"))
    joined = p.join(a, "pid", "inner")
    return joined.groupBy(by).agg(F.sum(F.col("_procs") * F.col("_addrs")).cast("long").alias("procedures"))
