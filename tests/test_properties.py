"""Properties checked on random small tables against plain-Python brute force."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riverbed.operators.merge import apply_history, insert_missing, upsert
from riverbed.operators.reconcile import diff, verdict

SCHEMA = "k int, v string"
row = st.tuples(st.integers(0, 3), st.one_of(st.none(), st.sampled_from(["a", "b", ""])))
table = st.lists(row, max_size=8)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(left=table, right=table)
def test_diff_and_verdict_match_brute_force(spark, left, right):
    l, r = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)
    got = {(x.side, x.k, x.v) for x in diff(l, r).collect()}
    want = {("prod_only",) + t for t in set(left) - set(right)} | {("dev_only",) + t for t in set(right) - set(left)}
    assert got == want
    swapped = {(x.side, x.k, x.v) for x in diff(r, l).collect()}
    flip = {"prod_only": "dev_only", "dev_only": "prod_only"}
    assert swapped == {(flip[s], k, v) for s, k, v in got}
    v = verdict(l, r).first()
    assert (v.prod_count, v.dev_count) == (len(left), len(right))
    assert (v.prod_minus_dev, v.dev_minus_prod) == (len(set(left) - set(right)), len(set(right) - set(left)))
    cl, cr = collections.Counter(left), collections.Counter(right)
    surplus = {(x.k, x.v): (x.side, x.surplus) for x in diff(l, r, multiset=True).collect()}
    assert surplus == {t: ("prod_only" if cl[t] > cr[t] else "dev_only", abs(cl[t] - cr[t]))
                       for t in set(cl) | set(cr) if cl[t] != cr[t]}


batch = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 100)), max_size=8)


@SETTINGS
@given(a=batch, b=batch)
def test_merges_are_idempotent(spark, a, b):
    schema = "k int, v int, seq int"
    target = spark.createDataFrame([], "k int, v int")
    for merge in (lambda t, s: upsert(t, s, ["k"], ["seq", "v"]), lambda t, s: insert_missing(t, s, ["k"], ["seq", "v"])):
        once = merge(merge(target, spark.createDataFrame(a, schema)), spark.createDataFrame(b, schema))
        once = spark.createDataFrame(once.collect(), "k int, v int")
        twice = merge(once, spark.createDataFrame(b, schema))
        assert sorted(once.collect()) == sorted(twice.collect())
        assert once.count() == once.select("k").distinct().count() == len({x[0] for x in a + b})


obs = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 4), st.integers(0, 9)), max_size=10)


@SETTINGS
@given(rows=obs, cut=st.integers(0, 10))
def test_ordered_history_is_split_independent(spark, rows, cut):
    schema = "key string, ts timestamp_ntz, val int, is_latest int, doc bigint"
    data = [(k, dt.datetime(2025, 1, 1, h), v, 1, i) for i, (k, h, v) in enumerate(rows)]
    empty = spark.createDataFrame([], schema)
    whole = apply_history(empty, spark.createDataFrame(data, schema), ["key"], "ts", ["doc"])
    first = apply_history(empty, spark.createDataFrame(data[:cut], schema), ["key"], "ts", ["doc"])
    first = spark.createDataFrame(first.collect(), schema)
    split = apply_history(first, spark.createDataFrame(data[cut:], schema), ["key"], "ts", ["doc"])
    assert sorted(whole.collect()) == sorted(split.collect())
    latest = {}
    for k, ts, v, _, doc in data:
        latest[k] = max(latest.get(k, ts), ts)
    assert sorted((r.key, r.ts) for r in whole.where("is_latest = 1").collect()) == sorted(latest.items())
