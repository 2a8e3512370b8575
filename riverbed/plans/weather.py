"""Weather jobs: landed responses to the star schema, and the checks around it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators import weather as W
from riverbed.operators.filters import lookup as region_lookup
from riverbed.operators.measures import map_points as _map_points, star_view
from riverbed.operators.merge import dedupe, history_by_arrival, pick_per_key, upsert
from riverbed.operators.star import (build_star, load_star, read_star,
                                     star_store)
from riverbed.session import work_dir
from riverbed.sources.documents import ddl, infer_json_schema
from riverbed.sources.tables import discard, read_table, staged

DEFAULT_CUTOFF = "2025-04-01 00:00:00"


def _docs(spark, data_dir):
    return read_table(spark, data_dir, "weather_docs")


def _lookup(spark, data_dir):
    return read_table(spark, data_dir, "country_lookup")


def _enriched(spark, data_dir) -> DataFrame:
    return W.enrich(W.parse_docs(_docs(spark, data_dir)), _lookup(spark, data_dir))


def _rows(spark, data_dir) -> DataFrame:
    return W.star_rows(_enriched(spark, data_dir))


def _staged_rows(spark, data_dir) -> DataFrame:
    """Flat star rows parsed once for plans that read them in several branches."""
    return staged(_rows(spark, data_dir), "star-rows")


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def weather_doc_parse(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every landed payload parsed with the declared schema; unparseable payloads are
    written with their doc_id to a quarantine folder."""
    fields = W.doc_fields(W.parse_docs(_docs(spark, data_dir)), "file_path", "landed_at",
                          F.when(~F.col("parsed"), F.col("payload")).alias("payload"))
    fields = staged(fields, "weather-fields")
    fields.where("not parsed").select("doc_id", "file_path", "landed_at", "payload") \
        .write.mode("append").parquet(quarantine or work_dir(spark, "weather_quarantine"))
    return fields.drop("file_path", "landed_at", "payload")


def weather_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per outcome, from malformed to loaded; counts sum to the landed files."""
    out = W.load_outcome(W.parse_docs(_docs(spark, data_dir)), _lookup(spark, data_dir))
    return out.groupBy("outcome").agg(F.count(F.lit(1)).alias("documents"))


def country_lookup_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed country lookup as one clean row per country code."""
    return W.clean_lookup(_lookup(spark, data_dir))


def country_region_lookup(spark: SparkSession, data_dir: str, region_name: str = "Asia") -> DataFrame:
    """Lookup rows of one region, ignoring case; ``'all'`` returns every row."""
    return region_lookup(_lookup(spark, data_dir), "region", region_name).select(
        "country_code", "country", "region")


def slicer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct country names (exact text) to filter dashboards by."""
    return _lookup(spark, data_dir).select("country").distinct()


def weather_country_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid documents with their lookup country and region; unknown countries and null or
    excluded regions dropped."""
    return W.enriched_rows(_enriched(spark, data_dir))


def observation_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local observation timestamp of every parseable document with a current object."""
    from riverbed.functions.time import date_plus_clock

    parsed = W.parse_docs(_docs(spark, data_dir))
    return parsed.where(F.col("parsed") & F.col("doc.current").isNotNull()).select(
        "doc_id", date_plus_clock(F.col("doc.location.localtime"),
                                  F.col("doc.current.observation_time")).alias("observation_time"))


def weather_observation_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observation rows with unit text, derived key and local timestamp."""
    return W.observations(_enriched(spark, data_dir))


def country_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country dimension candidates: one row per code from its first-landed document."""
    rows = _rows(spark, data_dir).select(*W.COUNTRY_COLUMNS, *W.DOC_ORDER)
    return pick_per_key(rows, ["country_code"], W.DOC_ORDER).select(*W.COUNTRY_COLUMNS)


def weather_code_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather dimension candidates: one description per weather code, first-landed."""
    rows = _rows(spark, data_dir).where(F.col("weather_id").isNotNull()).select(
        *W.WEATHER_COLUMNS, *W.DOC_ORDER)
    return pick_per_key(rows, ["weather_id"], W.DOC_ORDER).select(*W.WEATHER_COLUMNS)


def observation_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with repeats removed: one row per (atmosphere_id, observation_time),
    null times one group per key, the survivor having the smallest doc_id."""
    obs = W.observations(_enriched(spark, data_dir))
    cols = ["atmosphere_id", "observation_time", "temperature", "humidity", "wind_speed",
            "weather_id", "doc_id"]
    best = dedupe(obs, ["atmosphere_id", "observation_time"], ["doc_id"])
    return best.select(*cols)


def _split(rows: DataFrame, cutoff: str):
    before = F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
    return rows.where(before), rows.where(~before)


def country_master_upsert(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Type-1 upsert of the fact: the batch landed before ``cutoff`` is the target, the
    rest is merged into it."""
    rows = _rows(spark, data_dir).select("country_code", "weather_id", "atmosphere_id", *W.DOC_ORDER)
    a, b = _split(rows, cutoff)
    empty = spark.createDataFrame([], "country_code string, weather_id int, atmosphere_id string")
    keys, update = ["country_code"], ["weather_id", "atmosphere_id"]
    target = upsert(empty, a, keys, W.DOC_ORDER, update)
    return upsert(target, b, keys, W.DOC_ORDER, update)


def atmosphere_history_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned observation history: one row per (atmosphere_id, observation_time), the
    newest document winning, only the newest time of each key current."""
    star = build_star(spark, _staged_rows(spark, data_dir), None)
    return star["history"].select(*W.HISTORY_COLUMNS)


def atmosphere_history_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """History under the arrival rule, applied as daily batches by landing date: every
    incoming row is inserted current, closing older current rows of its key."""
    rows = _staged_rows(spark, data_dir).where(F.col("observation_time").isNotNull()).select(
        "doc_id", "atmosphere_id", "observation_time", "weather_id",
        F.to_date("landed_at").alias("_batch"))
    out = history_by_arrival(rows, ["atmosphere_id"], "observation_time", "_batch")
    return out.select("doc_id", "atmosphere_id", "observation_time", "is_latest", "weather_id")


def country_dimension_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only country dimension: each code keeps its first-landed document's values."""
    star = build_star(spark, _rows(spark, data_dir), None)
    return star["country"]


def weather_dimension_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only weather dimension: first description seen per weather code."""
    star = build_star(spark, _rows(spark, data_dir), None)
    return star["weather"]


def daily_batch_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star size after each landing day, as if each day's documents were merged in order."""
    docs = _docs(spark, data_dir)
    return star_sizes_by_day(docs, _staged_rows(spark, data_dir))


def star_sizes_by_day(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Sizes of the four star tables after each landing day of ``docs``.

    Under the merge rules a table's size after day d is the number of its keys first seen
    on or before d, so the replay is one pass: first day per key, keys per day, running
    sums over the (few) days.
    """
    days = docs.select(F.to_date("landed_at").alias("load_date")).distinct()
    rows = rows.withColumn("load_date", F.to_date("landed_at"))
    timed = F.col("observation_time").isNotNull()
    entities = {
        "fact_rows": (["country_code"], None),
        "history_rows": (["atmosphere_id", "observation_time"], timed),
        "current_rows": (["atmosphere_id"], timed),
        "country_rows": (["country_code"], None),
        "weather_rows": (["weather_id"], F.col("weather_id").isNotNull()),
    }
    out = days
    for name, (keys, cond) in entities.items():
        src = rows if cond is None else rows.where(cond)
        first = src.groupBy(*keys).agg(F.min("load_date").alias("load_date"))
        per_day = first.groupBy("load_date").agg(F.count(F.lit(1)).alias(name))
        out = out.join(per_day, "load_date", "left")
    running = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.select("load_date", *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(running).cast("long").alias(n)
                                     for n in entities])


def weather_batch_star_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            load_ts: _dt.datetime | None = None) -> DataFrame:
    """The whole batch job: parse every landed payload with the declared schema, skip
    malformed and error responses, enrich, then merge into the four star tables stored
    under ``out_dir``.  Returns the fact table.  What earlier runs loaded stays; loading the
    same input again changes nothing."""
    store = star_store(spark, out_dir or work_dir(spark, "weather_star"))
    rows = staged(_rows(spark, data_dir), "star-rows")
    load_star(store, rows, load_ts or _now())
    discard(rows)
    return read_star(store)["fact"]


def weather_star_view(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """History rows with their fact, country and weather attributes, optionally only for
    one exact country."""
    star = build_star(spark, _staged_rows(spark, data_dir), _now())
    return star_view(star["fact"], star["history"], star["country"], star["weather"], country)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points per (country, city, current description): mean coordinates over country
    codes and the latest current observation time."""
    star = build_star(spark, _staged_rows(spark, data_dir), None)
    return _map_points(star["country"], star["history"], star["weather"])


def weather_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """One schema for every parseable landed document, as DDL text to start the file stream
    with, and the number of documents it covers."""
    schema, documents = infer_json_schema(_docs(spark, data_dir))
    return spark.createDataFrame([(ddl(spark, schema), documents)], "schema string, documents bigint")


# ---------------------------------------------------------------- expected results in SQL (DuckDB)
# Shared steps: payloads that are one JSON object, valid documents, the lookup reduced
# to one row per country, enrichment and typed observation rows.

def _j(path: str) -> str:
    return f"json_extract_string(j, '{path}')"


def _unit(path: str, unit: str) -> str:
    return f"CAST(TRY_CAST({_j(path)} AS BIGINT) AS VARCHAR) || '{unit}'"


_WEATHER_STEPS = f"""
WITH docs AS (
  SELECT doc_id, landed_at, CASE WHEN json_valid(payload) THEN payload END AS j FROM weather_docs),
parsed AS (
  SELECT doc_id, landed_at, j FROM docs WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
valid AS (
  SELECT * FROM parsed
  WHERE json_type(j, '$.request') = 'OBJECT' AND json_type(j, '$.location') = 'OBJECT'
    AND json_type(j, '$.current') = 'OBJECT'),
lk AS (
  SELECT country_code, country, region FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY country_code NULLS FIRST, region NULLS FIRST) AS rn
    FROM (SELECT DISTINCT country_code, country, region FROM country_lookup WHERE country IS NOT NULL))
  WHERE rn = 1),
enriched AS (
  SELECT v.doc_id, v.landed_at, v.j, lk.country_code, lk.country, lk.region
  FROM valid v JOIN lk ON {_j('$.location.country')} = lk.country
  WHERE {_j('$.location.region')} NOT IN ('Anhui', 'Ghazni')),
obs AS (
  SELECT doc_id, landed_at, country_code, country, region,
    country_code || right({_j('$.location.country')}, 3) AS atmosphere_id,
    CAST(try_strptime(substr({_j('$.location.localtime')}, 1, 10) || {_j('$.current.observation_time')},
                      '%Y-%m-%d%I:%M %p') AS TIMESTAMP) AS observation_time,
    {_unit('$.current.temperature', '°C')} AS temperature,
    {_unit('$.current.humidity', '%')} AS humidity,
    {_unit('$.current.cloudcover', '%')} AS cloud_cover,
    {_j('$.current.wind_dir')} AS wind_direction,
    {_unit('$.current.wind_degree', '°')} AS wind_degree,
    {_unit('$.current.wind_speed', ' Km/hr')} AS wind_speed,
    {_j('$.current.is_day')} AS is_day,
    TRY_CAST({_j('$.current.weather_code')} AS INTEGER) AS weather_id,
    split_part({_j('$.request.query')}, ',', 1) AS city,
    TRY_CAST({_j('$.location.lat')} AS DECIMAL(8,6)) AS latitude,
    TRY_CAST({_j('$.location.lon')} AS DECIMAL(9,6)) AS longitude,
    {_j('$.current.weather_descriptions[0]')} AS first_description
  FROM enriched)
"""

DISTINCT_COUNTRIES = "SELECT DISTINCT country FROM country_lookup"

COUNTRIES_OF_REGION = """
SELECT country_code, country, region FROM country_lookup WHERE lower(region) = lower('Asia')
"""

CLEAN_COUNTRY_ROWS = """
WITH t AS (SELECT DISTINCT trim(country_code) AS country_code, trim(country) AS country, trim(region) AS region
           FROM country_lookup)
SELECT country_code, country, region FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY country NULLS LAST, region NULLS LAST) AS rn
  FROM t WHERE country_code IS NOT NULL AND country_code <> '')
WHERE rn = 1
"""

WEATHER_OUTCOME_COUNTS = f"""
WITH docs AS (
  SELECT doc_id, CASE WHEN json_valid(payload) THEN payload END AS j FROM weather_docs),
d AS (
  SELECT doc_id, j IS NOT NULL AND json_type(j) = 'OBJECT' AS parsed,
         CASE WHEN j IS NOT NULL THEN json_type(j, '$.current') END AS cur,
         {_j('$.location.country')} AS country, {_j('$.location.region')} AS region
  FROM docs)
SELECT CASE WHEN NOT parsed THEN 'malformed'
            WHEN cur IS NULL OR cur <> 'OBJECT' THEN 'error_response'
            WHEN country IS NULL OR country NOT IN (SELECT country FROM country_lookup WHERE country IS NOT NULL)
              THEN 'unknown_country'
            WHEN region IS NULL OR region IN ('Anhui', 'Ghazni') THEN 'excluded_region'
            ELSE 'loaded' END AS outcome,
       count(*) AS documents
FROM d GROUP BY 1
"""

ENRICHED_DOCUMENTS = _WEATHER_STEPS + """
SELECT doc_id, country_code, country, region, city FROM obs
"""

OBSERVATION_ROWS = _WEATHER_STEPS + """
SELECT doc_id, atmosphere_id, observation_time, temperature, humidity, cloud_cover, wind_direction,
       wind_degree, wind_speed, is_day, weather_id
FROM obs
"""

OBSERVATION_TIMES = f"""
WITH docs AS (
  SELECT doc_id, CASE WHEN json_valid(payload) THEN payload END AS j FROM weather_docs)
SELECT doc_id,
       CAST(try_strptime(substr({_j('$.location.localtime')}, 1, 10) || {_j('$.current.observation_time')},
                         '%Y-%m-%d%I:%M %p') AS TIMESTAMP) AS observation_time
FROM docs WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.current') = 'OBJECT'
"""

FIRST_COUNTRY_ROWS = _WEATHER_STEPS + """
SELECT country_code, city, country, region, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY landed_at, doc_id) AS rn FROM obs)
WHERE rn = 1
"""

FIRST_WEATHER_ROWS = _WEATHER_STEPS + """
SELECT weather_id, first_description AS weather_descriptions FROM (
  SELECT *, row_number() OVER (PARTITION BY weather_id ORDER BY landed_at, doc_id) AS rn
  FROM obs WHERE weather_id IS NOT NULL)
WHERE rn = 1
"""

FACT_AFTER_UPSERT = _WEATHER_STEPS + """
SELECT country_code, weather_id, atmosphere_id FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY landed_at DESC, doc_id DESC) AS rn FROM obs)
WHERE rn = 1
"""

ORDERED_HISTORY = _WEATHER_STEPS + """
SELECT atmosphere_id, observation_time, temperature, humidity, cloud_cover, wind_direction, wind_degree,
       wind_speed, is_day,
       CASE WHEN observation_time = max(observation_time) OVER (PARTITION BY atmosphere_id) THEN 1 ELSE 0 END
         AS is_latest,
       weather_id
FROM (SELECT *, row_number() OVER (PARTITION BY atmosphere_id, observation_time
                                   ORDER BY landed_at DESC, doc_id DESC) AS rn
      FROM obs WHERE observation_time IS NOT NULL)
WHERE rn = 1
"""

DEDUPED_OBSERVATIONS = _WEATHER_STEPS + """
SELECT atmosphere_id, observation_time, temperature, humidity, wind_speed, weather_id, doc_id FROM (
  SELECT *, row_number() OVER (PARTITION BY atmosphere_id, observation_time ORDER BY doc_id) AS rn FROM obs)
WHERE rn = 1
"""

STAR_SIZE_PER_DAY = _WEATHER_STEPS + """,
days AS (SELECT DISTINCT CAST(landed_at AS DATE) AS load_date FROM weather_docs),
o AS (SELECT *, CAST(landed_at AS DATE) AS d FROM obs),
f AS (SELECT country_code, min(d) AS d FROM o GROUP BY country_code),
h AS (SELECT atmosphere_id, observation_time, min(d) AS d FROM o WHERE observation_time IS NOT NULL GROUP BY 1, 2),
c AS (SELECT atmosphere_id, min(d) AS d FROM o WHERE observation_time IS NOT NULL GROUP BY 1),
w AS (SELECT weather_id, min(d) AS d FROM o WHERE weather_id IS NOT NULL GROUP BY 1)
SELECT load_date,
       (SELECT count(*) FROM f WHERE f.d <= load_date) AS fact_rows,
       (SELECT count(*) FROM h WHERE h.d <= load_date) AS history_rows,
       (SELECT count(*) FROM c WHERE c.d <= load_date) AS current_rows,
       (SELECT count(*) FROM f WHERE f.d <= load_date) AS country_rows,
       (SELECT count(*) FROM w WHERE w.d <= load_date) AS weather_rows
FROM days
"""

ARRIVAL_HISTORY = _WEATHER_STEPS + """,
r AS (SELECT doc_id, atmosphere_id, observation_time, weather_id, CAST(landed_at AS DATE) AS batch
      FROM obs WHERE observation_time IS NOT NULL),
b AS (SELECT atmosphere_id, batch, max(observation_time) AS bmax FROM r GROUP BY 1, 2)
SELECT r.doc_id, r.atmosphere_id, r.observation_time,
       CASE WHEN EXISTS (SELECT 1 FROM b WHERE b.atmosphere_id = r.atmosphere_id AND b.batch > r.batch
                                          AND b.bmax >= r.observation_time) THEN 0 ELSE 1 END AS is_latest,
       r.weather_id
FROM r
"""

DOCUMENT_FIELDS = f"""
WITH docs AS (
  SELECT doc_id, CASE WHEN json_valid(payload) THEN payload END AS j FROM weather_docs),
d AS (SELECT doc_id, CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN j END AS j FROM docs)
SELECT doc_id, j IS NOT NULL AS parsed,
       CASE WHEN j IS NOT NULL THEN coalesce(json_type(j, '$.current') <> 'OBJECT', true) END AS is_error,
       {_j('$.request.query')} AS query, {_j('$.location.country')} AS country,
       {_j('$.location.region')} AS region, {_j('$.location.localtime')} AS localtime,
       TRY_CAST({_j('$.current.weather_code')} AS BIGINT) AS weather_code,
       CASE WHEN json_type(j, '$.current.weather_descriptions') = 'ARRAY'
            THEN json_extract_string(j, '$.current.weather_descriptions[*]') END AS descriptions
FROM d
"""

_STAR = _WEATHER_STEPS + """,
fact AS (SELECT country_code, weather_id, atmosphere_id FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY landed_at DESC, doc_id DESC) AS rn FROM obs)
  WHERE rn = 1),
cty AS (SELECT country_code, city, country, region, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY landed_at, doc_id) AS rn FROM obs) WHERE rn = 1),
wx AS (SELECT weather_id, first_description AS description FROM (
  SELECT *, row_number() OVER (PARTITION BY weather_id ORDER BY landed_at, doc_id) AS rn
  FROM obs WHERE weather_id IS NOT NULL) WHERE rn = 1),
hist AS (SELECT atmosphere_id, observation_time, weather_id,
                CASE WHEN observation_time = max(observation_time) OVER (PARTITION BY atmosphere_id)
                     THEN 1 ELSE 0 END AS is_latest
         FROM (SELECT *, row_number() OVER (PARTITION BY atmosphere_id, observation_time
                                            ORDER BY landed_at DESC, doc_id DESC) AS rn
               FROM obs WHERE observation_time IS NOT NULL) WHERE rn = 1)
"""

STAR_VIEW_ROWS = _STAR + """
SELECT h.atmosphere_id, h.observation_time, h.is_latest, f.country_code, c.country, c.city, w.description
FROM hist h JOIN fact f ON h.atmosphere_id = f.atmosphere_id
LEFT JOIN cty c ON c.country_code = f.country_code
LEFT JOIN wx w ON w.weather_id = f.weather_id
"""

MAP_POINT_ROWS = _STAR + """
SELECT c.country, c.city, w.description, CAST(avg(c.latitude) AS DOUBLE) AS latitude,
       CAST(avg(c.longitude) AS DOUBLE) AS longitude, max(h.observation_time) AS latest
FROM cty c
LEFT JOIN hist h ON h.is_latest = 1 AND h.atmosphere_id = c.country_code || right(c.country, 3)
LEFT JOIN wx w ON w.weather_id = h.weather_id
GROUP BY c.country, c.city, w.description
"""
