"""Near-duplicates by SimHash: fingerprints that differ in a few bits are linked.

Candidates come from ball hashing that meets in the middle.  Every distinct fingerprint
emits all values within half the allowed distance; two fingerprints within the whole
distance share at least one of them.  The fingerprints that share a value are all within
the allowed distance of each other and no more than the ball holds, so a group stays
small however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.components import connected_components
from riverbed.llm.texts import whole
from riverbed.sources.tables import read_table, staged

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    A bit is 1 when more than half of the shingle hashes (XXH64, repeats included) have
    it.  Only ASCII letters are lower-cased.  A text shorter than a shingle counts as one
    shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(min(width, len(words)))]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*parts))], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a bigint, computed from the whole ``text`` (null: empty)."""
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", simhash(whole("text")))


def close_pairs(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Within the group of a shared value, every member is linked to the smallest one, which
    connects the group without its pairs.  ``distance`` must be even, so that both halves
    of the way are equally long.
    """
    if distance % 2:
        raise ValueError("the bit distance must be even")
    masks = [sum(1 << b for b in bits) for n in range(distance // 2 + 1)
             for bits in combinations(range(BITS), n)]
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    balls = prints.select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("near"))
    smallest = F.expr("min(fingerprint) over (partition by near)")
    return (balls.select(smallest.alias("a"), F.col("fingerprint").alias("b")).where("a <> b")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).distinct())


def near_groups(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint``, ``component`` and ``component_id`` of rows with a ``doc_id`` and a
    ``fingerprint``.

    Those linked by at most ``distance`` bits have the same ``component``, one of their
    fingerprints.  ``component_id`` is the smallest id among them: null when none has an id, and
    not unique when ids repeat.
    """
    first = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    groups = connected_components(close_pairs(first.select("fingerprint"), distance))
    placed = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return placed.join(lowest, "component").select("fingerprint", "component", "component_id")


def drop_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest ``doc_id``.

    Columns are unchanged.  Of rows that repeat that id within a group, one stays.
    """
    rows = staged(with_fingerprint(docs.select(F.struct("*").alias("row"), "doc_id", "text"), width)
                  .drop("text").withColumn("id", F.monotonically_increasing_id()), "fingerprinted")
    groups = near_groups(rows, distance)
    placed = rows.select("fingerprint", "doc_id", "id").join(groups, "fingerprint")
    keep = (placed.groupBy("component")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id"))["id"].alias("id")).select("id"))
    return rows.join(keep, "id", "left_semi").select("row.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its fingerprint (16 hexadecimal digits) and the smallest
    document id in its group of near-duplicates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    prints = staged(with_fingerprint(docs).drop("text"), "fingerprints")
    return prints.join(near_groups(prints), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
