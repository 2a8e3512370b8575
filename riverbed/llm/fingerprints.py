"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint holds the ``SIZE`` smallest different hashes, in order.  Fingerprints of the
parts of a collection merge into that of the whole, and two of them tell how much their
texts share.  All functions take and return columns and run inside the query plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.texts import whole

SIZE = 256
SHINGLE_WORDS = 5


def _smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.array_distinct(F.sort_array(hashes)), 1, size)


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint",
                     width: int = SHINGLE_WORDS, size: int = SIZE) -> DataFrame:
    """Add ``name``, the fingerprint (array of bigint) of the whole text; null counts as empty.

    A text with fewer words than a shingle is one shingle, and one without words has an
    empty fingerprint.
    """
    words = F.array_remove(F.split(whole(text), r"[\x20\x09-\x0D]+"), "")
    shingle = "xxhash64(x, " + ", ".join(f"get(_words, i + {k})" for k in range(1, width)) + ")"
    starts = f"slice(_words, 1, greatest(size(_words) - {width - 1}, 1))"
    return (docs.withColumn("_words", words)
            .withColumn(name, _smallest(F.expr(f"transform({starts}, (x, i) -> {shingle})"), size)).drop("_words"))


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts' shingles taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have; 1 if both have none."""
    together = merge(a, b, size)
    return F.when(F.size(together) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(a, b), together)) / F.size(together))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of different shingles; exact while the fingerprint isn't full."""
    largest = F.element_at(a, -1) / F.lit(2.0 ** 64) + 0.5
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / largest)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1 if ``a`` has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / distinct_shingles(a, size), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """The fingerprint as one string of hexadecimal numbers."""
    return F.lower(F.array_join(F.transform(a, F.hex), "-"))
