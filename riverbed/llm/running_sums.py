"""Running sums over groups of any size, in order of a random key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.sources.tables import staged

ROWS_PER_SLICE = 5_000


def sum_before(rows: DataFrame, group: str, key: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row of its ``group``,
    in order of ``key``.

    ``key`` is a hash-random bigint, so equal ranges of it hold about as many rows each: a
    group is cut into such ranges, as many as its size asks for.  Each range is sorted by
    itself and starts at the total of the ranges before it, so no task holds a whole
    group.  ``group`` must not be null.  Rows with equal keys follow each other in any order.
    """
    # Staged, so that Spark knows its size and needn't shuffle the rows by group to join it.
    slices = staged(rows.groupBy(group).agg(F.ceil(F.count("*") / ROWS_PER_SLICE).alias("_slices")), "slices")
    keyed = (rows.withColumn("_key", key).withColumn("_value", value).join(slices, group)
             .withColumn("_slice", F.floor(F.shiftrightunsigned("_key", 1) / F.lit(2.0 ** 63)
                                           * F.col("_slices"))))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy(group, "_slice").agg(F.sum("_value").alias("_total"))
              .select(group, "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")))
    within = (Window.partitionBy(group, "_slice").orderBy("_key")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (keyed.withColumn("_inside", F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(starts, [group, "_slice"])
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_key", "_value", "_slices", "_slice", "_inside", "_start"))
