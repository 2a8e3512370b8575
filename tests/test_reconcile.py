"""Differences, verdicts and per-key change summaries between two copies."""

from __future__ import annotations

import pytest

from riverbed.operators.reconcile import diff, keyed_changes, verdict

SCHEMA = "id int, name string, score double"


def test_repeats_pass_as_a_set_but_not_as_a_multiset(spark):
    left = spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0)], SCHEMA)
    right = spark.createDataFrame([(1, "a", 1.0)], SCHEMA)
    v = verdict(left, right).first()
    assert (v.prod_count, v.dev_count, v.prod_minus_dev, v.dev_minus_prod, v.status) == (2, 1, 0, 0, "PASSED")
    m = diff(left, right, multiset=True).collect()
    assert [(r.side, r.surplus) for r in m] == [("prod_only", 1)]


def test_nulls_and_nan_compare_equal_and_self_diff_is_empty(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, "b", None), (2, "b", None)], SCHEMA)
    assert diff(df, df).count() == 0
    assert diff(df, df, multiset=True).count() == 0
    assert verdict(df, df).first().status == "PASSED"


def test_swapping_sides_swaps_labels(spark):
    left = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], SCHEMA)
    right = spark.createDataFrame([(2, "b", 2.0), (3, "c", 3.0)], SCHEMA)
    ab = {(r.side, r.id) for r in diff(left, right).collect()}
    ba = {(r.side, r.id) for r in diff(right, left).collect()}
    flip = {"prod_only": "dev_only", "dev_only": "prod_only"}
    assert ab == {("prod_only", 1), ("dev_only", 3)}
    assert ba == {(flip[s], i) for s, i in ab}


def test_columns_match_by_name_and_maps_by_entries(spark):
    left = spark.createDataFrame([(1, "a", 1.0)], SCHEMA)
    right = spark.createDataFrame([(1.0, "a", 1)], "score double, name string, id int")
    assert diff(left, right).count() == 0
    m1 = spark.sql("SELECT 1 AS id, map('x', 1, 'y', 2) AS m")
    m2 = spark.sql("SELECT 1 AS id, map('y', 2, 'x', 1) AS m")
    assert diff(m1, m2).count() == 0
    with pytest.raises(ValueError):
        diff(left, left.drop("score"))


def test_keyed_changes_classifies_each_key(spark):
    prod = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0), (4, "d", 4.0)], SCHEMA)
    dev = spark.createDataFrame([(2, "b", 2.5), (3, "c", 3.0), (3, "c", 3.0), (4, "d", 4.0), (5, "e", 5.0)],
                                SCHEMA)
    out = {r.id: (r.change, r.prod_rows, r.dev_rows, list(r.changed_columns))
           for r in keyed_changes(prod, dev, "id").collect()}
    assert out == {1: ("missing", 1, 0, []), 2: ("changed", 1, 1, ["score"]),
                   3: ("repeated", 1, 2, []), 5: ("extra", 0, 1, [])}
