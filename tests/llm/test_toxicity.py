"""Toxicity of documents: labels that the model never saw, and odd texts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riverbed.llm import toxicity


def test_toxic_documents_with_hidden_labels_are_found(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    hidden = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    model = toxicity.fit(docs, labels.where(~hidden))
    asked = docs.join(labels.where(hidden).select("doc_id", F.col("toxic").alias("label")), "doc_id")
    found = {(r.label, r.toxic): r["count"] for r in toxicity.with_severity(asked, model).groupBy("label", "toxic").count().collect()}
    # A few labels are wrong, so that nothing in the text tells them.
    assert found[1, True] >= 0.92 * (found[1, True] + found[1, False])
    assert found.get((0, True), 0) <= 0.005 * found[0, False]


def test_odd_texts_and_clashing_columns(spark):
    # Invented words; "grobble" stands for an insult.
    made = [f"river stone {'grobbles' if i % 2 else 'wind'} hill {i % 7}" for i in range(40)]
    texts = [*made, None, "", " \n", "42", "grobbling " * 50_000, "wind " * 50_000]
    docs = spark.createDataFrame([(i, t, i % 2, 9.0) for i, t in enumerate(texts)], "doc_id long, text string, toxic int, shares double")
    labels = docs.where("doc_id < 40").select("doc_id", "toxic", F.lit("x").alias("text"))
    found = {r.doc_id: r for r in toxicity.with_severity(docs, toxicity.fit(docs, labels)).collect()}
    assert [found[i].toxic for i in range(40)] == [i % 2 == 1 for i in range(40)]
    assert [found[i].toxic for i in range(40, 46)] == [False] * 4 + [True, False]
    assert len({found[i].severity for i in range(40, 44)}) == 1
    assert toxicity.fit(docs, labels.where("toxic = 1")) is None and toxicity.fit(docs, labels.limit(0)) is None
