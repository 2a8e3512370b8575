"""Differences between sources against a count in plain Python.  All texts are made up."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from riverbed.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def brute_force(rows, least, top):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text, *_ in rows:
        found = Counter(t.translate(UPPER) for t in TERM.findall(text or ""))
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(found.keys())
        groups[lang or ""].add(source or "")
    out = {}

    def rank(lang, source, part, values, most):
        ordered = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:most]
        out.update({(lang, source, part, item): (value, i + 1) for i, (item, value) in enumerate(ordered)})

    for lang, sources in groups.items():
        terms = [t for t, n in documents[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in terms}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            rank(lang, s, "pair", [(o, sum(abs(p[s][t] - p[o][t]) for t in terms)) for o in sources if o != s], None)
            rank(lang, s, "term", [(t, p[s][t] - q[t]) for t in terms if counts[lang, s][t] and p[s][t] > q[t]], top)
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(6)
    words = ["River", "stone", "ÜBER", "über", "it's", "x9y", "to", "the", "wind.", "naïve—yes", "東京", "ZZ", "a b", "\x00q"]
    made = [(["en", "de", None][i % 3], f"s{rng.integers(7)}", " ".join(rng.choice(words, rng.integers(0, 60))), "x", 1)
            for i in range(300)]
    odd = [("en", None, None, "x", 1), ("en", "blank", " 12 \n", "x", 1), ("fr", "only", "rare words", "x", 1),
           ("fr", "other", "", "x", 1), ("es", "alone", "the the", "x", 1), ("en", "s1", "the " * 20_000, "x", 1)]
    return made + odd + made[:20]


@pytest.mark.parametrize("block", [2_000, 2])
def test_differences_equal_plain_counts(spark, rows, block, monkeypatch):
    monkeypatch.setattr(source_divergence, "TERMS_PER_BLOCK", block)
    monkeypatch.setattr(source_divergence, "SOURCES_PER_BLOCK", block)
    docs = spark.createDataFrame(rows, "lang string, source string, text string, term string, n int").repartition(5)
    found = source_divergence.source_differences(docs, min_documents=10, top_terms=4).collect()
    want = brute_force(rows, 10, 4)
    assert {(r.lang, r.source, r.part, r.item): (r.value, r.rank) for r in found} == want
    assert len(found) == len(want)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.source_differences(docs).collect() == []
