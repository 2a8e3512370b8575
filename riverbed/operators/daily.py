"""Weather per city and day, from stored observations that late documents may correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.text import first_item, first_token
from riverbed.functions.time import date_plus_clock
from riverbed.operators.merge import pick_per_key
from riverbed.operators.weather import DOC_ORDER
from riverbed.sources.merged import MergedTables

OBSERVATION = ["country_code", "city", "observation_time"]
GROUP = ["country_code", "city", "date"]
TABLES = {
    "observations": T.StructType([
        T.StructField("country_code", T.StringType()), T.StructField("city", T.StringType()),
        T.StructField("observation_time", T.TimestampNTZType()), T.StructField("temperature", T.IntegerType()),
        T.StructField("wind_speed", T.IntegerType()), T.StructField("description", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()), T.StructField("doc_id", T.LongType())]),
    "summary": T.StructType([
        T.StructField("country_code", T.StringType()), T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()), T.StructField("observations", T.LongType()),
        T.StructField("min_temperature", T.IntegerType()), T.StructField("max_temperature", T.IntegerType()),
        T.StructField("mean_temperature", T.DoubleType()), T.StructField("max_wind_speed", T.IntegerType()),
        T.StructField("description", T.StringType())]),
}


def daily_store(spark: SparkSession, root: str) -> MergedTables:
    return MergedTables(spark, root, TABLES)


def city_observations(enriched: DataFrame) -> DataFrame:
    """What each enriched document says about its city at one time; documents without a readable
    observation time are left out."""
    return enriched.select(
        "country_code", F.trim(first_token(F.col("doc.request.query"))).alias("city"),
        date_plus_clock(F.col("doc.location.localtime"), F.col("doc.current.observation_time")).alias("observation_time"),
        F.col("doc.current.temperature").try_cast("int").alias("temperature"),
        F.col("doc.current.wind_speed").try_cast("int").alias("wind_speed"),
        first_item(F.col("doc.current.weather_descriptions")).alias("description"), *DOC_ORDER,
    ).where("observation_time is not null")


def newest_observations(rows: DataFrame) -> DataFrame:
    """One row per city and time: that of the newest document, whatever it lacks."""
    return pick_per_key(rows, OBSERVATION, DOC_ORDER, newest=True)


def summarise_days(observations: DataFrame) -> DataFrame:
    """Count, temperatures, highest wind speed and most frequent description per city and day."""
    per_text = observations.withColumn("date", F.to_date("observation_time")).groupBy(*GROUP, "description").agg(
        F.count("*").alias("n"), F.min("temperature").alias("low"), F.max("temperature").alias("high"),
        F.sum("temperature").alias("total"), F.count("temperature").alias("measured"), F.max("wind_speed").alias("wind"))
    often = F.min(F.when(F.col("description").isNotNull(), F.struct((-F.col("n")).alias("less"), "description")))
    return per_text.groupBy(*GROUP).agg(
        F.sum("n").alias("observations"), F.min("low").alias("min_temperature"), F.max("high").alias("max_temperature"),
        F.try_divide(F.sum("total"), F.sum("measured")).alias("mean_temperature"), F.max("wind").alias("max_wind_speed"),
        often["description"].alias("description"))


def merge_days(store: MergedTables, rows: DataFrame) -> None:
    """Add ``city_observations`` to the stored ones and summarise their days anew.

    Days without new rows are neither read nor written.  The result depends neither on the order
    of the documents nor on how they are split, and adding them again changes nothing.
    """
    def day(column: str):
        return F.date_format(column, "yyyy-MM-dd").alias("part")

    days = [r.part for r in rows.select(day("observation_time")).distinct().collect()]
    if days:
        merged = newest_observations(store.read("observations", days).unionByName(rows))
        store.replace({"observations": merged.select("*", day("observation_time")),
                       "summary": summarise_days(merged).select("*", day("date"))})
