"""Repeated passages against a brute-force search."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riverbed.llm import suffix_dedup as sd


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=12).map(str.encode), min_size=1, max_size=12))
def test_suffixes_are_sorted_with_their_common_prefixes(strings):
    place, common, starts = sd.sorted_suffixes(strings)
    text = b"\0".join(strings) + b"\0"
    suffixes = [text[p:text.index(b"\0", p)] for p in place]
    assert sorted(place) == list(range(len(text))) and suffixes == sorted(suffixes)
    for before, this, n in zip(suffixes, suffixes[1:], common[1:]):
        same = next((i for i, (a, b) in enumerate(zip(before, this)) if a != b), min(len(before), len(this)))
        assert n == same


def brute_force(docs):
    first = {}
    for doc_id, text in sorted(docs):
        for i in range(len(text) - sd.PASSAGE + 1):
            first.setdefault(text[i:i + sd.PASSAGE], doc_id)
    out = {}
    for doc_id, text in docs:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - sd.PASSAGE + 1):
            if first[text[i:i + sd.PASSAGE]] < doc_id:
                gone[i:i + sd.PASSAGE] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_removed_bytes_equal_brute_force(spark, tmp_path):
    # The texts are made up for this test: random words, shared passages, repetition and odd rows.
    rng = np.random.default_rng(3)
    words = ["alpha", "bêta", "gamma", "delta", "of", "the", "\0", "zeta,"]
    texts = [" ".join(rng.choice(words, rng.integers(0, 120))) for _ in range(60)]
    for i in range(0, 60, 3):
        texts[i] += texts[(i + 7) % 60][10:90] + texts[(i + 11) % 60][:49]
    texts += [None, "", "x" * 49, "x" * 50, "x" * 300, "ab " * 200, "ab " * 150, texts[5], texts[5]]
    docs = [(int(k), t) for k, t in zip(rng.permutation(len(texts)), texts)]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r)[1:] for r in sd.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert found == brute_force([(k, (t or "").encode()) for k, t in docs])
