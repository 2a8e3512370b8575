"""Weather responses to star-schema frames.

Flow: parse (declared schema) -> enrich with the country lookup and drop excluded
regions -> flatten to typed observation rows -> split into the fact, the observation
history and the country and weather dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.text import first_item, first_token, suffix_key
from riverbed.functions.time import date_plus_clock
from riverbed.functions.units import with_unit
from riverbed.operators.filters import exclude
from riverbed.operators.merge import pick_per_key
from riverbed.sources.documents import parse_json_payload

# Regions whose observations are not loaded.
EXCLUDED_REGIONS = ("Anhui", "Ghazni")

# Unit suffixes of the observation columns.
UNITS = {"temperature": "°C", "humidity": "%", "cloud_cover": "%", "wind_degree": "°",
         "wind_speed": " Km/hr"}

DOC_ORDER = ("landed_at", "doc_id")


def parse_docs(docs: DataFrame) -> DataFrame:
    """Landed listing rows plus ``doc`` (parsed response) and ``parsed``; adds ``is_error``
    (a parsed response with no current observation) and ``is_valid`` (request, location
    and current all present)."""
    df = parse_json_payload(docs)
    is_error = F.when(F.col("parsed"), F.col("doc.current").isNull())
    valid = (F.col("parsed") & F.col("doc.request").isNotNull() & F.col("doc.location").isNotNull()
             & F.col("doc.current").isNotNull())
    return df.withColumn("is_error", is_error).withColumn("is_valid", F.coalesce(valid, F.lit(False)))


def doc_fields(parsed: DataFrame, *keep: str | Column) -> DataFrame:
    """The response fields most checks look at, flat; and the columns ``keep``."""
    return parsed.select(
        "doc_id", "parsed", "is_error",
        F.col("doc.request.query").alias("query"),
        F.col("doc.location.country").alias("country"),
        F.col("doc.location.region").alias("region"),
        F.col("doc.location.localtime").alias("localtime"),
        F.col("doc.current.weather_code").alias("weather_code"),
        F.col("doc.current.weather_descriptions").alias("descriptions"), *keep)


def clean_lookup(raw: DataFrame) -> DataFrame:
    """Country lookup: trim all three columns, drop blank or null codes, one row per
    code (exact copies once; otherwise the smallest (country, region), nulls last)."""
    trimmed = raw.select(*[F.trim(F.col(c)).alias(c) for c in ("country_code", "country", "region")])
    trimmed = trimmed.where(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
    order = F.struct(F.col("country").isNull(), F.col("country"), F.col("region").isNull(), F.col("region"))
    row = F.struct("country", "region")
    best = trimmed.groupBy("country_code").agg(F.min_by(row, order).alias("_r"))
    return best.select("country_code", "_r.country", "_r.region")


def join_lookup(raw: DataFrame) -> DataFrame:
    """The lookup as joined to documents: exact text, repeated rows once, and one row per
    country name (the smallest code) so that a document matches at most one row."""
    exact = raw.select("country_code", "country", "region").where(F.col("country").isNotNull()).distinct()
    return pick_per_key(exact, ["country"], ["country_code", "region"])


def enrich(parsed: DataFrame, lookup: DataFrame, excluded: tuple[str, ...] = EXCLUDED_REGIONS) -> DataFrame:
    """Valid documents joined on the exact country name to the lookup; documents of unknown
    countries and of null or excluded regions are dropped.

    The lookup is one row per country, so the planner broadcasts it by its size estimate;
    the documents are never shuffled for this join.
    """
    valid = parsed.where(F.col("is_valid"))
    valid = exclude(valid, F.col("doc.location.region"), excluded)
    lk = join_lookup(lookup).select(F.col("country").alias("_lk_country"),
                                    F.col("country_code"), F.col("region").alias("lookup_region"))
    joined = valid.join(lk, valid["doc.location.country"] == lk["_lk_country"], "inner")
    return joined.drop("_lk_country")


def enriched_rows(enriched: DataFrame) -> DataFrame:
    """The enrichment result as (doc_id, country_code, country, region, city)."""
    return enriched.select("doc_id", "country_code",
                           F.col("doc.location.country").alias("country"),
                           F.col("lookup_region").alias("region"),
                           first_token(F.col("doc.request.query")).alias("city"))


def observations(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed observation rows: derived atmosphere key (code + last three letters of the
    country), local timestamp (no zone change) and unit text."""
    return enriched.select(*keep, "doc_id", *[e.alias(n) for n, e in _observation_exprs().items()])


COUNTRY_COLUMNS = ("country_code", "city", "country", "region", "latitude", "longitude")
WEATHER_COLUMNS = ("weather_id", "weather_descriptions")
HISTORY_COLUMNS = ("atmosphere_id", "observation_time", "temperature", "humidity", "cloud_cover",
                   "wind_direction", "wind_degree", "wind_speed", "is_day", "is_latest", "weather_id")
FACT_COLUMNS = ("country_code", "weather_id", "atmosphere_id", "load_ts")


def star_rows(enriched: DataFrame) -> DataFrame:
    """One flat row per enriched document holding every column the four star tables need:
    the observation, the country candidate (city, lookup country and region, coordinates
    as fixed decimals, null when empty, unreadable or out of range) and the weather
    candidate (code and first description), with the document order (landed_at, doc_id)."""
    exprs = {**_observation_exprs(), **_candidate_exprs()}
    return enriched.select("landed_at", "doc_id", "country_code", *[e.alias(n) for n, e in exprs.items()])


def _observation_exprs() -> dict:
    cur = "doc.current"
    return {
        "atmosphere_id": suffix_key(F.col("country_code"), F.col("doc.location.country")),
        "observation_time": date_plus_clock(F.col("doc.location.localtime"), F.col(f"{cur}.observation_time")),
        "temperature": with_unit(F.col(f"{cur}.temperature"), UNITS["temperature"]),
        "humidity": with_unit(F.col(f"{cur}.humidity"), UNITS["humidity"]),
        "cloud_cover": with_unit(F.col(f"{cur}.cloudcover"), UNITS["cloud_cover"]),
        "wind_direction": F.col(f"{cur}.wind_dir"),
        "wind_degree": with_unit(F.col(f"{cur}.wind_degree"), UNITS["wind_degree"]),
        "wind_speed": with_unit(F.col(f"{cur}.wind_speed"), UNITS["wind_speed"]),
        "is_day": F.col(f"{cur}.is_day"),
        "weather_id": F.col(f"{cur}.weather_code").try_cast("int"),
    }


def _candidate_exprs() -> dict:
    return {
        "city": first_token(F.col("doc.request.query")),
        "country": F.col("doc.location.country"),
        "region": F.col("lookup_region"),
        "latitude": F.col("doc.location.lat").try_cast("decimal(8,6)"),
        "longitude": F.col("doc.location.lon").try_cast("decimal(9,6)"),
        "weather_descriptions": first_item(F.col("doc.current.weather_descriptions")),
    }


def split_star(rows: DataFrame, load_ts) -> dict[str, DataFrame]:
    """The four star frames of one batch from ``star_rows``, each still carrying the
    document order (landed_at, doc_id) for the merges."""
    fact = rows.select("country_code", "weather_id", "atmosphere_id",
                       F.lit(load_ts).cast("timestamp_ntz").alias("load_ts"), *DOC_ORDER)
    history = rows.where(F.col("observation_time").isNotNull()).select(
        *[c for c in HISTORY_COLUMNS if c != "is_latest"], F.lit(1).alias("is_latest"), *DOC_ORDER)
    country = rows.select(*COUNTRY_COLUMNS, *DOC_ORDER)
    weather = rows.where(F.col("weather_id").isNotNull()).select(*WEATHER_COLUMNS, *DOC_ORDER)
    return {"fact": fact, "history": history, "country": country, "weather": weather}


def load_outcome(parsed: DataFrame, lookup: DataFrame,
                 excluded: tuple[str, ...] = EXCLUDED_REGIONS) -> DataFrame:
    """Each document's first applying outcome: malformed, error_response, unknown_country,
    excluded_region, or loaded."""
    names = join_lookup(lookup).select(F.col("country").alias("_known"))
    df = parsed.join(names, parsed["doc.location.country"] == names["_known"], "left")
    region = F.col("doc.location.region")
    outcome = (F.when(~F.col("parsed"), "malformed")
               .when(F.col("doc.current").isNull(), "error_response")
               .when(F.col("_known").isNull(), "unknown_country")
               .when(region.isNull() | region.isin(list(excluded)), "excluded_region")
               .otherwise("loaded"))
    return df.withColumn("outcome", outcome).drop("_known")
