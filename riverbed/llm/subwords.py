"""Hashed subword features and bounded labelled samples, for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.sources.tables import staged

BUCKETS = 1 << 16
#: Bytes hashed at once, so that a very long text needs no more memory than a short one.
BLOCK = 1 << 18


def subwords(text: bytes) -> Iterator[np.ndarray]:
    """Bucket numbers of all runs of two, three and four bytes, in blocks over the whole text.

    ASCII letters are lower-cased.  A space is added at either end, so that the first and
    last word look like any other.
    """
    data = np.frombuffer(b" " + text.lower() + b" \0\0\0", np.uint8)
    for at in range(0, len(data) - 3, BLOCK):
        b = data[at:at + BLOCK + 3].astype(np.uint32)
        pair = b[:-3] << 8 | b[1:-2]
        three = pair << 8 | b[2:-1]
        runs = np.concatenate([pair, three, three << 8 | b[3:]])
        yield (runs * np.uint32(2654435761)) >> 16


def some_subwords(text: bytes, most: int) -> np.ndarray:
    """At most ``most`` bucket numbers, evenly spaced over the whole text."""
    found = np.concatenate(list(subwords(text)))
    return found[::-(-len(found) // most)].astype(np.uint16)


def even_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each ``label``, all where there are fewer.

    The choice depends on ``doc_id`` alone and is the same in every run.
    """
    sizes = staged(rows.groupBy(label).agg(F.count("*").alias("_size")), "label-sizes")
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(sizes, label).where(draw * F.col("_size") < per_label).drop("_size")


def left_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept from learning: CRC-32 of its id as text,
    modulo ``parts``.  A null id is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(True))
