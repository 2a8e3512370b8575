"""Toxicity as a graded scale: cumulative-link ordinal regression on sparse text features.

The features of a text are the shares that words, and beginnings of words, have in it: a toxic
word stands out by how often it comes back, whatever its ending and however long the text.  One
weight per feature serves every grade; ordered thresholds separate the grades.  For each text the
model gives the expected grade, from 0 (clean) to the highest grade learned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.subwords import even_sample
from riverbed.llm.texts import whole
from riverbed.sources.tables import read_table, staged

#: Bounds of the sample and of the features kept.
DOCUMENTS_PER_LABEL = 4000
VOCABULARY = 500
#: Bytes in the beginning of a word.
BEGINNING = 6
#: A feature occurs in at least this many toxic documents of the sample, and its mean share in
#: toxic ones is this many times that in clean ones.
MIN_DOCUMENTS = 3
MIN_RATIO = 10.0
#: Shares are counted in parts of a million, so that their sums are exact.
PARTS = 1_000_000
GRADES = 3
STEPS = 2000
RATE = 0.3
SHRINK = 0.3

#: Maps every ASCII byte that isn't a letter to a space, and letters to lower case.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def words(text: bytes) -> Counter[bytes]:
    """How often each word of a text occurs, in lower case without ASCII digits and punctuation."""
    return Counter(text.translate(_LETTERS).split())


def beginning(word: bytes) -> bytes:
    """The start of a word as a feature; the hyphen tells it from a whole word."""
    return word[:BEGINNING] + b"-"


def shares(text: bytes) -> dict[bytes, int]:
    """The share of every word and beginning among the words of a text, in parts of a million."""
    counts = words(text)
    features = Counter(counts)
    for word, n in counts.items():
        features[beginning(word)] += n
    total = max(1, counts.total())
    return {feature: n * PARTS // total for feature, n in features.items()}


@dataclass
class SeverityModel:
    """``weights`` apply to shares in percent."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def severity(self, text: bytes) -> float:
        """The expected grade: the sum of the probabilities of passing each threshold."""
        counts, weight = words(text), self.weights.get
        total = sum(n * (weight(word, 0.0) + weight(beginning(word), 0.0)) for word, n in sorted(counts.items()))
        return float(_sigmoid(100 * total / max(1, counts.total()) - self.thresholds).sum())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(found: np.ndarray, grades: np.ndarray, vocabulary: list[bytes]) -> SeverityModel:
    """Fit by gradient descent on the cumulative logistic loss: one binary question per
    threshold, ``is the grade above it?``, with the same weights in each.

    ``found`` has a row per text and a column per feature, in percent.
    """
    passed = grades[:, None] > np.arange(grades.max())
    thresholds = -np.log(passed.mean(axis=0) / (1 - passed.mean(axis=0)))
    weights, seen = np.zeros(found.shape[1]), np.full(found.shape[1], 1e-6)
    for _ in range(STEPS):
        error = _sigmoid((found @ weights)[:, None] - thresholds) - passed
        pull = found.T @ error.sum(axis=1) + SHRINK * weights
        seen += pull * pull
        weights -= RATE * pull / np.sqrt(seen)
        thresholds = np.sort(thresholds + error.mean(axis=0))
    return SeverityModel(dict(zip(vocabulary, weights.tolist())), thresholds)


def marker_features(rows: DataFrame) -> list[bytes]:
    """Features with a much larger share in the toxic texts of ``rows(toxic, shares)``, the most
    telling first.  Shares are summed in parallel and at most ``VOCABULARY`` features come back."""
    toxic, clean = rows.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    sums = (rows.select("toxic", F.explode("shares").alias("of")).groupBy("of.feature")
            .agg(F.count_if(F.col("toxic") == 1).alias("texts"), F.sum(F.when(F.col("toxic") == 1, F.col("of.share")).otherwise(0)).alias("often"),
                 F.sum(F.when(F.col("toxic") == 0, F.col("of.share")).otherwise(0)).alias("rarely"))
              .where(F.col("texts") >= MIN_DOCUMENTS))
    ratio = F.col("often") / max(toxic, 1) / ((F.col("rarely") + PARTS / 1000) / max(clean, 1))
    told = (sums.withColumn("ratio", ratio).where(F.col("ratio") >= MIN_RATIO)
            .orderBy(F.desc(F.col("often") * F.log("ratio")), "feature").limit(VOCABULARY))
    return [bytes(r["feature"]) for r in told.collect()]


def fit(docs: DataFrame, labels: DataFrame) -> SeverityModel | None:
    """A model of severity from the 0/1 labels in ``labels(doc_id, toxic)``; None unless both occur.

    The labels don't grade.  Toxic documents are graded 1 to ``GRADES`` by the share of
    marker words in them, in equal parts as far as ties allow, which stands in for real grades.
    The sample is drawn from the labels, so it is small enough to broadcast to the texts.
    """
    @F.pandas_udf("feature array<binary>, share array<bigint>")
    def shares_of(texts: pd.Series) -> pd.DataFrame:
        found = [shares(t) for t in texts]
        return pd.DataFrame({"feature": [list(x) for x in found], "share": [np.array(list(x.values()), np.int64) for x in found]})

    sample = even_sample(labels.select("doc_id", "toxic").where("toxic in (0, 1)"), "toxic", DOCUMENTS_PER_LABEL)
    rows = staged(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                  .select("toxic", shares_of(whole("text").cast("binary")).alias("of"))
                  .select("toxic", F.arrays_zip("of.feature", "of.share").alias("shares")), "labelled-shares")
    markers = marker_features(rows)
    if not markers:
        return None
    held = rows.select("toxic", F.filter("shares", lambda s: s["feature"].isin(markers)).alias("shares")).collect()
    held.sort(key=lambda r: (r["toxic"], sorted((bytes(s["feature"]), s["share"]) for s in r["shares"])))
    column = {feature: i for i, feature in enumerate(markers)}
    found = np.zeros((len(held), len(markers)))
    for row, text in enumerate(held):
        for feature, share in text["shares"]:
            found[row, column[bytes(feature)]] = 100 * share / PARTS
    toxic, marked = np.array([r["toxic"] for r in held]) == 1, found.sum(axis=1)
    if toxic.all():
        return None
    cuts = np.unique(np.quantile(marked[toxic], np.arange(1, GRADES) / GRADES))
    grades = np.where(toxic, 1 + (marked[:, None] > cuts).sum(axis=1), 0)
    return train(found, np.unique(grades, return_inverse=True)[1], markers)


def with_severity(docs: DataFrame, model: SeverityModel | None) -> DataFrame:
    """Add or replace ``severity``, the expected grade of the whole text (null: empty), and ``toxic``,
    whether it is closer to the first toxic grade than to none.  Without a model nothing is toxic."""
    if model is None:
        return docs.withColumns({"severity": F.lit(0.0), "toxic": F.lit(False)})
    model_of_job = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model_of_job.value.severity).astype(float)

    return (docs.withColumn("severity", grade(whole("text").cast("binary")))
            .withColumn("toxic", F.col("severity") >= 0.5))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected severity of every document and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return with_severity(docs, fit(docs, labels)).drop("text")
