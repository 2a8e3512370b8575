"""Ordered listings, key-ordered samples and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.sources.tables import stage


def with_position(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """A 1-based position under a total order, computed without a single-task window:
    range-partition and sort once, number rows within each partition in that order, and
    add the row counts of the partitions before it (one aggregate of one row per
    partition, broadcast back).

    The sorted partitions are checkpointed (reliably, under the session's checkpoint
    folder) so that counting and numbering read the very same partitions.
    """
    cols = [F.col(c).asc_nulls_first() for c in order]
    sorted_df = stage(df.repartitionByRange(*cols).sortWithinPartitions(*cols))
    numbered = (sorted_df.withColumn("_part", F.spark_partition_id())
                .withColumn("_id", F.monotonically_increasing_id()))
    # The id is the partition index in the upper bits and the row's place in the sorted
    # partition in the lower 33 bits.
    numbered = numbered.withColumn("_n", F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33) + 1)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_n")).cast("long")).drop("_part", "_id", "_n", "_offset")


def listing(df: DataFrame, keys: Sequence[str], name: str = "position") -> DataFrame:
    """All rows in key order (nulls first), with their position, returned in that order.  The rows are
    sorted once: they are read back as ``with_position`` stored them."""
    return with_position(df, keys, name).select(name, *df.columns)


def top_k(df: DataFrame, col: str, k: int = 5, count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent values with their counts, ties by value; rank 1..k.  The
    counts are a partial aggregate and the cut a bounded top-k (no full sort)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(col).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(count_name).desc(), F.col(col).asc()))
    return top.select(rank.alias("rank"), col, count_name)


def sample_pair(left: DataFrame, right: DataFrame, keys: Sequence[str], n: int = 5,
                labels: tuple[str, str] = ("source", "archive"), columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows of each side in key order, other columns breaking ties in
    table order, tagged with the side and a rank."""
    out = None
    for label, df in zip(labels, (left, right)):
        order = [F.col(c).asc_nulls_first() for c in list(keys) + [c for c in df.columns if c not in keys]]
        top = df.orderBy(*order).limit(n)
        ranked = top.select(F.lit(label).alias("side"), F.row_number().over(Window.orderBy(*order)).alias("rank"),
                            *(columns or df.columns))
        out = ranked if out is None else out.unionByName(ranked)
    return out
