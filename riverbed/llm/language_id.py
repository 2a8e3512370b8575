"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

The model is fitted by stochastic gradient descent on a bounded sample of labelled
documents and then reads every whole text.  A temperature fitted on sample rows that the
descent did not see makes the scores probabilities, so rejecting below one half drops
just the texts whose best guess is more likely wrong than right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.subwords import BUCKETS, even_sample, left_out, some_subwords, subwords
from riverbed.llm.texts import whole
from riverbed.sources.tables import read_table

UNKNOWN = "und"
DIMENSIONS = 8
#: Bounds of the sample: documents of each language, and subwords of each document.
DOCUMENTS_PER_LANGUAGE = 500
SUBWORDS_PER_DOCUMENT = 2000
EPOCHS = 6
BATCH = 16
LEARNING_RATE = 4.0
MIN_SCORE = 0.5


@dataclass
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        z = means @ self.weights / self.temperature
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)

    def score(self, text: bytes) -> tuple[str, float]:
        total, count = np.zeros(self.embeddings.shape[1]), 0
        for block in subwords(text):
            total += self.embeddings[block].sum(axis=0)
            count += len(block)
        p = self.probabilities(total / count)
        return self.languages[int(p.argmax())], float(p.max())


def train(samples: list[np.ndarray], labels: list[str], seed: int = 1) -> LanguageModel:
    """Fit the model to bucket numbers and languages; a fifth of the rows sets the temperature."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    target = np.searchsorted(languages, labels)
    order = rng.permutation(len(samples))
    unseen, seen = order[:len(order) // 5], order[len(order) // 5:]
    model = LanguageModel(languages, rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
                          rng.normal(0, 0.1, (DIMENSIONS, len(languages))))

    def gather(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(samples[i]) for i in rows])
        ids = np.concatenate([samples[i] for i in rows])
        starts = np.concatenate([[0], sizes.cumsum()[:-1]])
        return ids, sizes, np.add.reduceat(model.embeddings[ids], starts, axis=0) / sizes[:, None]

    steps = [part for _ in range(EPOCHS) for part in
             np.array_split(rng.permutation(seen), max(1, len(seen) // BATCH))]
    for n, rows in enumerate(steps):
        ids, sizes, means = gather(rows)
        error = model.probabilities(means)
        error[np.arange(len(rows)), target[rows]] -= 1
        rate = LEARNING_RATE * (1 - n / len(steps)) / len(rows)
        back = error @ model.weights.T
        model.weights -= rate * means.T @ error
        # Each subword's share of its text's mean is small; the step makes up for it.
        np.add.at(model.embeddings, ids, np.repeat(-rate * back / np.sqrt(sizes)[:, None], sizes, axis=0)
                  .astype(np.float32))
    if len(unseen):
        means = gather(unseen)[2]
        losses = {}
        for temperature in 2.0 ** np.arange(-2, 5):
            model.temperature = temperature
            losses[temperature] = -np.log(model.probabilities(means)[np.arange(len(unseen)), target[unseen]]
                                          + 1e-9).mean()
        model.temperature = min(losses, key=losses.get)
    return model


def fit(docs: DataFrame) -> LanguageModel | None:
    """A model of the languages in ``lang``; None when no row has both text and language."""
    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: some_subwords(t, SUBWORDS_PER_DOCUMENT).tobytes())

    # Rows without an id are drawn by their text, or all of them would be drawn alike.
    known = docs.where("lang is not null and text is not null").select(
        F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "lang", "text")
    rows = (even_sample(known, "lang", DOCUMENTS_PER_LANGUAGE)
            .select("lang", features(F.col("text").cast("binary")).alias("ids")).collect())
    rows.sort(key=lambda r: (r["lang"], r["ids"]))
    return train([np.frombuffer(r["ids"], np.uint16) for r in rows], [r["lang"] for r in rows]) if rows else None


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), read from the whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    there is no model.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    model_of_job = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model_of_job.value.score(t) for t in texts], columns=["lang", "score"])

    readable = whole("text").rlike(r"\p{L}")
    return (docs.withColumn("_guess", guess(whole("text").cast("binary")))
            .withColumn("lang_pred", F.when(readable, F.col("_guess.lang")).otherwise(UNKNOWN))
            .withColumn("score", F.when(readable, F.col("_guess.score")).otherwise(0.0)).drop("_guess"))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents whose language is identified; columns unchanged.

    Texts without a letter go, and those whose best language has a probability under
    ``MIN_SCORE``.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    return with_language(rows, fit(docs)).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE)).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", left_out(4, 2))
    return with_language(docs.select("doc_id", "held_out", "text"), fit(docs.where("not held_out"))).drop("text")
