"""The trie of conversation beginnings against one built in plain Python.  All turns are made up."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from riverbed.llm import list_ranking, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node long, a string, depth int"


def trie_of(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members = defaultdict(list)
    for conv, ts in turns.items():
        for depth in range(len(ts) + 1):
            members[tuple(ts[:depth])].append(conv)
    nodes, totals = {}, {}
    for start in sorted(members, key=len, reverse=True):
        children = [m for m in members if m and m[:-1] == start]
        saved = (len(members[start]) - 1) * len(start[-1][1].encode()) if start else 0
        totals[start] = (sum(totals[c][0] for c in children) or 1, saved + sum(totals[c][1] for c in children))
        ends = ",".join(str(c) for c in sorted(members[start]) if len(turns[c]) == len(start))
        nodes[min(members[start]), len(start)] = (
            min(members[start[:-1]]) if start else None, len(members[start]), len(children), *totals[start],
            hashlib.sha256(ends.encode()).hexdigest())
    return nodes


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    texts = ["hello", "héllo", "", None, "go on"]
    made = [(int(c), int(t), ["user", "bot", None][t % 3], texts[rng.integers(5)], 1, "x", 2)
            for c in rng.permutation(40) * 1000 for t in range(rng.integers(1, 7))]
    long = [(7, t, "user", f"turn {t}", 1, "x", 2) for t in range(60)]
    copies = [(c, t, "user", f"turn {t}", 1, "x", 2) for c in range(100, 130) for t in range(5)]
    odd = [(8, None, "user", "first", 1, "x", 2), (8, 0, "user", "second", 1, "x", 2), (8, 0, "user", "second", 1, "x", 2),
           (-3, 1, None, None, 1, "x", 2), (None, 1, "user", "nobody", 1, "x", 2)]
    return made + long + copies + odd


@pytest.mark.parametrize("slice_rows", [10_000, 4])
def test_trie_equals_plain_python(spark, rows, slice_rows, monkeypatch):
    monkeypatch.setattr(list_ranking, "ROWS_PER_SLICE", slice_rows)
    monkeypatch.setattr(prefix_trie, "TURNS_PER_SLICE", slice_rows)
    monkeypatch.setattr(prefix_trie, "IDS_PER_CHUNK", slice_rows)
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == trie_of(rows)
    assert len(found) == len(trie_of(rows))


def test_conversations_without_turns_end_at_the_root(spark):
    turns = spark.createDataFrame([], "conv_id long, at long, role string, text string")
    assert prefix_trie.prefix_trie(turns).collect() == []
    root, = prefix_trie.prefix_trie(turns, spark.createDataFrame([(5,), (4,), (5,)], "conv_id long")).collect()
    assert tuple(root) == (4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,5").hexdigest())


def test_every_element_knows_its_distance_to_the_end(spark):
    order = np.random.default_rng(1).permutation(700).tolist()
    lists = [order[:600], order[600:699], order[699:]]
    links = [(a, b) for part in lists for a, b in zip(part, [*part[1:], None])]
    found = list_ranking.distance_to_end(spark.createDataFrame(links, "id long, next long")).collect()
    assert {r.id: r.distance for r in found} == {a: len(part) - 1 - i for part in lists for i, a in enumerate(part)}
