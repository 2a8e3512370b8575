"""Merge semantics: upsert, history (ordered and arrival), insert-only and de-duplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riverbed.operators.merge import (apply_history, dedupe, history_by_arrival, insert_missing,
                                      pick_per_key, upsert)

T = dt.datetime


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_upsert_takes_newest_source_row_even_when_null(spark):
    target = spark.createDataFrame([("PE", 1, "PEeru")], "code string, wid int, atm string")
    source = spark.createDataFrame([("PE", 2, "PEeru", 1), ("PE", None, "PEeru", 2), ("CL", 3, "CLile", 1)],
                                   "code string, wid int, atm string, seq int")
    out = upsert(target, source, ["code"], ["seq"], ["wid", "atm"])
    assert rows(out, ["code"]) == [("CL", 3, "CLile"), ("PE", None, "PEeru")]


def test_upsert_replay_leaves_rows_and_load_time_unchanged(spark):
    schema = "code string, wid int, load_ts timestamp_ntz"
    target = spark.createDataFrame([("PE", 1, T(2025, 1, 1))], schema)
    source = spark.createDataFrame([("PE", 1, T(2025, 2, 1), 5), ("AR", 4, T(2025, 2, 1), 6)],
                                   schema + ", seq int")
    once = upsert(target, source, ["code"], ["seq"], ["wid"])
    twice = upsert(once, source, ["code"], ["seq"], ["wid"])
    assert rows(once, ["code"]) == rows(twice, ["code"])
    assert dict((r[0], r[2]) for r in rows(once, ["code"]))["PE"] == T(2025, 1, 1)


HIST = "key string, ts timestamp_ntz, val int, is_latest int, landed timestamp_ntz, doc bigint"


def _hist(spark, data):
    return spark.createDataFrame(data, HIST)


def _batch(spark, data):
    return spark.createDataFrame([(k, ts, v, 1, landed, doc) for k, ts, v, landed, doc in data], HIST)


def test_history_newer_time_closes_older(spark):
    t0 = _hist(spark, [("A", T(2025, 1, 1, 10), 1, 1, T(2025, 1, 1), 1)])
    src = _batch(spark, [("A", T(2025, 1, 1, 11), 2, T(2025, 1, 2), 2)])
    for mode in ("ordered", "arrival"):
        out = apply_history(t0, src, ["key"], "ts", ["landed", "doc"], mode=mode)
        assert [(r.ts.hour, r.is_latest) for r in out.orderBy("ts").collect()] == [(10, 0), (11, 1)]


def test_history_same_time_again(spark):
    t0 = _hist(spark, [("A", T(2025, 1, 1, 10), 1, 1, T(2025, 1, 1), 1)])
    src = _batch(spark, [("A", T(2025, 1, 1, 10), 1, T(2025, 1, 2), 2)])
    ordered = apply_history(t0, src, ["key"], "ts", ["landed", "doc"], mode="ordered")
    assert ordered.count() == 1 and ordered.first().is_latest == 1 and ordered.first().doc == 2
    arrival = apply_history(t0, src, ["key"], "ts", ["landed", "doc"], mode="arrival")
    assert sorted(r.is_latest for r in arrival.collect()) == [0, 1]


def test_history_late_row(spark):
    t0 = _hist(spark, [("A", T(2025, 1, 1, 10), 1, 1, T(2025, 1, 1), 1)])
    src = _batch(spark, [("A", T(2025, 1, 1, 9), 0, T(2025, 1, 2), 2)])
    ordered = apply_history(t0, src, ["key"], "ts", ["landed", "doc"], mode="ordered")
    assert [(r.ts.hour, r.is_latest) for r in ordered.orderBy("ts").collect()] == [(9, 0), (10, 1)]
    arrival = apply_history(t0, src, ["key"], "ts", ["landed", "doc"], mode="arrival")
    assert [(r.ts.hour, r.is_latest) for r in arrival.orderBy("ts").collect()] == [(9, 1), (10, 1)]


def _weather_history_rows(spark, data_dir):
    from riverbed.plans.weather import _rows
    from riverbed.operators.weather import split_star
    return split_star(_rows(spark, data_dir), None)["history"]


def test_ordered_history_ignores_batch_split_and_replay(spark, sf001):
    import os
    data = os.path.join(os.path.dirname(sf001), "sf0.001")
    src = _weather_history_rows(spark, data).cache()
    empty = spark.createDataFrame([], src.schema)
    whole = apply_history(empty, src, ["atmosphere_id"], "observation_time", ["landed_at", "doc_id"])
    cut1, cut2 = F.lit("2025-03-01").cast("timestamp_ntz"), F.lit("2025-05-01").cast("timestamp_ntz")
    parts = [src.where(F.col("landed_at") < cut1),
             src.where((F.col("landed_at") >= cut1) & (F.col("landed_at") < cut2)),
             src.where(F.col("landed_at") >= cut2)]
    state = empty
    for p in parts + [parts[0]]:  # the last step replays the first batch
        state = apply_history(state, p, ["atmosphere_id"], "observation_time", ["landed_at", "doc_id"])
        state = spark.createDataFrame(state.collect(), src.schema)
    key = ["atmosphere_id", "observation_time"]
    assert rows(state, key) == rows(whole, key)
    current = state.where("is_latest = 1").groupBy("atmosphere_id").count()
    assert current.where("count <> 1").count() == 0


def test_arrival_history_in_one_pass_equals_batch_fold(spark, sf001):
    import os
    data = os.path.join(os.path.dirname(sf001), "sf0.001")
    src = _weather_history_rows(spark, data).select("atmosphere_id", "observation_time", "weather_id",
                                                    "is_latest", "landed_at", "doc_id")
    src = src.withColumn("_batch", F.date_trunc("month", "landed_at")).cache()
    batches = sorted(r[0] for r in src.select("_batch").distinct().collect())
    state = spark.createDataFrame([], src.drop("_batch").schema)
    for b in batches:
        batch = src.where(F.col("_batch") == b).drop("_batch")
        state = apply_history(state, batch, ["atmosphere_id"], "observation_time", ["landed_at", "doc_id"],
                              mode="arrival")
        state = spark.createDataFrame(state.collect(), state.schema)
    analytic = history_by_arrival(src.drop("is_latest"), ["atmosphere_id"], "observation_time", "_batch")
    cols = ["doc_id", "atmosphere_id", "observation_time", "is_latest"]
    assert rows(state.select(*cols), ["doc_id"]) == rows(analytic.select(*cols), ["doc_id"])


def test_insert_only_replay_with_null_key_adds_nothing(spark):
    schema = "pid bigint, name string, proc_date date, status string, seq int"
    batch = spark.createDataFrame([(1, "Biopsy", None, "Active", 1), (1, "Biopsy", None, "Done", 2),
                                   (2, "X-ray", dt.date(2024, 1, 2), "Active", 3)], schema)
    empty = spark.createDataFrame([], "pid bigint, name string, proc_date date, status string")
    once = insert_missing(empty, batch, ["pid", "name", "proc_date"], ["seq"])
    twice = insert_missing(once, batch, ["pid", "name", "proc_date"], ["seq"])
    assert once.count() == 2 and twice.count() == 2
    assert rows(once, ["pid"])[0] == (1, "Biopsy", None, "Active")


def test_dedupe_survivor_does_not_depend_on_partitioning(spark):
    data = [(k % 3, f"v{k}", k % 5) for k in range(60)]
    df = spark.createDataFrame(data, "key int, val string, ord int")
    a = dedupe(df.repartition(1), ["key"], ["ord"])
    b = dedupe(df.repartition(7, "val"), ["key"], ["ord"])
    assert rows(a, ["key"]) == rows(b, ["key"])
    assert rows(a, ["key"]) == [(0, "v0", 0), (1, "v10", 0), (2, "v20", 0)]


def test_pick_newest_per_key(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), (None, 1, "n1"), (None, 3, "n3")],
                               "k string, o int, v string")
    assert rows(pick_per_key(df, ["k"], ["o"], newest=True), ["k"]) == [(None, 3, "n3"), ("a", 2, "y")]
