"""Nearest neighbours against a search of all pairs.  All vectors are made up."""

import numpy as np
import pytest

from riverbed.llm import nearest

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    made = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 6)))]
    same = [(1000 + i, [1.0, 2.0, 0.0, 0.0, 0.0, 1.0]) for i in range(300)]
    odd = [(2000, None), (2001, [0.0] * 6), (2002, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2003, [NAN] * 6), (2004, [INF] + [0.0] * 5),
           (2005, [1.0, 2.0]), (2006, [2.0, 1.0]), (2010, []), made[10], made[10]]
    return made + same + odd


def brute_force(rows, k):
    usable = {(i, tuple(v)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = {}
    for i, v in usable:
        if i % 50 == 0:
            near = [(-float(np.dot(v, w) / np.sqrt(np.dot(v, v) * np.dot(w, w))), j) for j, w in usable if j != i and len(v) == len(w)]
            out[i] = sorted((round(s, 9), j) for s, j in near)[:k]
    return {i: near for i, near in out.items() if near}


def found_by(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((round(-r.score, 9), r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("shard", [8_192, 150])
def test_full_reach_equals_all_pairs(spark, rows, shard, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", shard)
    monkeypatch.setattr(nearest, "QUERIES", 20)
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    assert found_by(nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), reach=1.0)) == brute_force(exact, 5)


def test_usual_reach_finds_nine_of_ten(spark):
    vectors = np.random.default_rng(3).normal(size=(4000, 32))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = found_by(nearest.nearest(frame, frame.where("vec_id % 50 = 0")))
    want = brute_force([(i, v.tolist()) for i, v in enumerate(vectors)], 5)
    assert np.mean([len(set(found[q]) & set(want[q])) / 5 for q in want]) >= 0.9


def test_empty_and_lonely_vectors_have_no_neighbours(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    one = spark.createDataFrame([(50, [1.0])], "vec_id long, embedding array<float>")
    assert nearest.nearest(empty, empty).collect() == nearest.nearest(one, one).collect() == []
