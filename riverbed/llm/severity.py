"""Severity of texts on the scale that people rated them on, by cumulative-link regression.

Every grade above the lowest asks one question: is the text worse than that?  The answers share
one weight for each word and differ only in their thresholds, which are in order.  The expected
severity is the sum of their probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.sources.tables import read_table

#: Rated texts that the model is fitted on, at most about so many.
RATED_TEXTS = 20_000
BUCKETS = 1 << 18
STEPS = 300
RATE = 0.3
SHRINK = 1.0

_REPEATED = re.compile(r"(.)\1+")
_WORD = re.compile(r"[^\W\d_]+(?:\*+[^\W\d_]+)*")


def word_buckets(text: str) -> np.ndarray:
    """Bucket numbers of the different words of a text.

    Case and stretched letters don't matter; a star inside a word is part of it.  The last
    bucket stands for any text, so that none is empty.
    """
    words = set(_WORD.findall(_REPEATED.sub(r"\1", text.lower())))
    return np.array(sorted({zlib.crc32(w.encode("utf-8", "replace")) % (BUCKETS - 1) for w in words} | {BUCKETS - 1}), np.int32)


@dataclass
class SeverityModel:
    """``grades`` are the ratings that occur; without thresholds there is only one."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, text: str) -> float:
        worse = _sigmoid(self.weights[word_buckets(text)].sum() - self.thresholds)
        return float(self.grades[0] + (worse * np.diff(self.grades)).sum())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[np.ndarray], ratings: np.ndarray) -> SeverityModel:
    """Fit weights and thresholds by gradient descent on the logistic loss of all questions."""
    grades = np.unique(ratings)
    worse = ratings[:, None] > grades[:-1]
    thresholds = np.log(1 / worse.mean(axis=0) - 1)
    weights, seen, seen_thresholds = np.zeros(BUCKETS), np.full(BUCKETS, 1e-6), np.full(len(thresholds), 1e-6)
    if len(grades) > 1:
        sizes, words = np.array([len(t) for t in texts]), np.concatenate(texts)
        starts = np.cumsum(sizes) - sizes
        for _ in range(STEPS):
            error = _sigmoid(np.add.reduceat(weights[words], starts)[:, None] - thresholds) - worse
            pull = np.bincount(words, np.repeat(error.sum(axis=1), sizes), BUCKETS) + SHRINK * weights
            seen += pull * pull
            weights -= RATE * pull / np.sqrt(seen)
            lift = error.sum(axis=0)
            seen_thresholds += lift * lift
            thresholds = np.sort(thresholds + RATE * lift / np.sqrt(seen_thresholds))
    return SeverityModel(grades.astype(float), weights, thresholds)


def fit(rated: DataFrame, most: int = RATED_TEXTS) -> SeverityModel | None:
    """A model of the ratings in ``rated(text, severity)``; None if there are none.

    At most about ``most`` texts are learned from, drawn by a hash of text and rating, so that the
    order of rows doesn't matter.
    """
    @F.pandas_udf("binary")
    def buckets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: word_buckets(t).tobytes())

    rated = rated.where("text is not null and severity is not null").select("text", "severity")
    draw = F.pmod(F.xxhash64("text", "severity"), F.lit(1 << 30)) / float(1 << 30)
    rows = rated.where(draw * max(1, rated.count()) < most).select("severity", buckets("text").alias("words")).collect()
    rows.sort(key=lambda r: (r.severity, r.words))
    return train([np.frombuffer(r.words, np.int32) for r in rows], np.array([r.severity for r in rows])) if rows else None


def with_expected_severity(texts: DataFrame, model: SeverityModel | None) -> DataFrame:
    """Add or replace ``severity``: the mean rating to expect for the whole ``text``.

    A null text has none, an empty one does; equal texts have equal ones.  Without a model it is
    null everywhere.
    """
    if model is None:
        return texts.withColumn("severity", F.lit(None).cast("double"))
    model_of_job = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if t is None else model_of_job.value.severity(t) for t in batch], dtype=float)

    return texts.withColumn("severity", F.when(F.col("text").isNotNull(), grade("text")))


def rated_text_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected severity of every text, rated or not, learned from those that people rated."""
    rated = read_table(spark, data_dir, "rated_texts")
    return with_expected_severity(rated, fit(rated)).select("text_id", "severity")
