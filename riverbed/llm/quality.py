"""Quality scores by Bradley-Terry ranking: of a good and a bad text, the good one should win.

Each text's score is the mean weight of its hashed subwords, plus a weight for the share of
words that only repeat the word before.  The weights are learned from pairs of a good and
a bad document, by logistic loss on the difference of their features.
The score that separates good from bad is the quantile that the labels ask for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.subwords import BUCKETS, even_sample, left_out, some_subwords, subwords
from riverbed.llm.texts import whole
from riverbed.sources.tables import read_table

#: Bounds of the sample: documents of each label, and subwords of each document.
DOCUMENTS_PER_LABEL = 2000
SUBWORDS_PER_DOCUMENT = 2000
EPOCHS = 8
BATCH = 32
LEARNING_RATE = 2.0


def repetition(text: bytes) -> float:
    """Share of words that equal the word before them."""
    words = text.split()
    return sum(map(eq, words, words[1:])) / max(1, len(words))


@dataclass
class QualityModel:
    weights: np.ndarray
    repeating: float
    threshold: float
    scale: float

    def score(self, text: bytes) -> float:
        """0 to 1; one half at the threshold."""
        total, count = 0.0, 0
        for block in subwords(text):
            total += float(self.weights[block].sum())
            count += len(block)
        value = total / count + self.repeating * repetition(text)
        return float(1 / (1 + np.exp(-np.clip((value - self.threshold) / self.scale, -30, 30))))


Features = tuple[np.ndarray, float]


def train(good: list[Features], bad: list[Features], seed: int = 1) -> QualityModel:
    """Fit weights to random pairs of one good and one bad document, each given as bucket
    numbers and repetition.

    The threshold is the median score of a sample in which both kinds weigh the same, set
    midway in the gap around it.
    """
    rng = np.random.default_rng(seed)
    weights, repeating = np.zeros(BUCKETS), 0.0

    def value(text: Features) -> float:
        return weights[text[0]].mean() + repeating * text[1]

    steps = EPOCHS * max(1, max(len(good), len(bad)) // BATCH)
    for n in range(steps):
        winners = [good[i] for i in rng.integers(len(good), size=BATCH)]
        losers = [bad[i] for i in rng.integers(len(bad), size=BATCH)]
        margin = np.array([value(a) - value(b) for a, b in zip(winners, losers)])
        pull = LEARNING_RATE * (1 - n / steps) / (1 + np.exp(margin))
        both, signed = winners + losers, np.concatenate([pull, -pull])
        sizes = np.array([len(ids) for ids, _ in both])
        repeating += float(signed @ [again for _, again in both])
        weights += np.bincount(np.concatenate([ids for ids, _ in both]),
                               np.repeat(signed / np.sqrt(sizes), sizes), BUCKETS)
    low, high = (np.quantile([value(x) for x in kind], np.linspace(0, 1, 1001)) for kind in (bad, good))
    every = np.sort(np.concatenate([low, high]))
    return QualityModel(weights, repeating, float(every[1000] + every[1001]) / 2, float(high.std()) + 1e-9)


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model of ``quality`` (1 good, 0 bad) in ``labels(doc_id, quality)``; None unless both occur.

    The sample is drawn from the labels, so it is small enough to broadcast to the texts.
    """
    @F.pandas_udf("ids binary, again double")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(some_subwords(t, SUBWORDS_PER_DOCUMENT).tobytes(), repetition(t)) for t in texts],
                            columns=["ids", "again"])

    sample = even_sample(labels.where("quality in (0, 1)"), "quality", DOCUMENTS_PER_LABEL)
    rows = (docs.join(F.broadcast(sample), "doc_id")
            .select("quality", features(whole("text").cast("binary")).alias("of")).collect())
    rows.sort(key=lambda r: (r["of"]["ids"], r["of"]["again"]))
    bad, good = ([(np.frombuffer(r["of"]["ids"], np.uint16), r["of"]["again"]) for r in rows if r["quality"] == q]
                 for q in (0, 1))
    return train(good, bad) if good and bad else None


def with_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) read from the whole text, null as empty, and
    ``predicted`` (1 from one half on).  Without a model every text scores one half."""
    if model is None:
        return docs.withColumns({"score": F.lit(0.5), "predicted": F.lit(1)})
    model_of_job = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model_of_job.value.score).astype(float)

    return (docs.withColumn("score", judge(whole("text").cast("binary")))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn(
        "held_out", left_out(3, 1))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    return with_quality(docs, fit(docs, labels.where(~left_out(3, 1)))).drop("text")
