"""Versions of a value over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_versions(rows: DataFrame, keys: Sequence[str], time: str, order_by: Sequence[str], value: str) -> DataFrame:
    """The runs of equal ``value`` of each key in order of ``time`` and ``order_by``: ``keys, version,
    value, valid_from, valid_to, is_latest``.

    Null keys are equal, and a null value is a value of its own.  A value that returns begins a new
    version.  ``valid_to`` is when the next version begins, null for the last one.

    Changes are first looked for within each month of a key, so that a key with very many rows is
    sorted in pieces; only the rows that change something are then put in order.
    """
    keys, order = list(keys), [time, *order_by]
    rows = rows.select(*keys, *order, value, F.date_format(time, "yyyy-MM").alias("_month"))
    inside = Window.partitionBy(*keys, "_month").orderBy(*order)
    # A month's first row always stays here; whether it changes anything shows beside the month before.
    marked = rows.select("*", F.lag(F.struct(value)).over(inside).alias("_before"), F.lead(F.lit(1)).over(inside).alias("_after"))
    edges = marked.where(F.col("_before").isNull() | F.col("_after").isNull() | ~F.col(f"_before.{value}").eqNullSafe(F.col(value)))
    ordered = Window.partitionBy(*keys).orderBy(*order)
    changes = edges.select(*keys, *order, value, F.lag(F.struct(value)).over(ordered).alias("_before")).where(
        F.col("_before").isNull() | ~F.col(f"_before.{value}").eqNullSafe(F.col(value)))
    following = F.lead(time).over(ordered)
    return changes.select(*keys, F.row_number().over(ordered).alias("version"), value, F.col(time).alias("valid_from"),
                          following.alias("valid_to"), F.lead(F.lit(0)).over(ordered).alias("_closed")).select(
        *keys, "version", value, "valid_from", "valid_to", F.coalesce("_closed", F.lit(1)).alias("is_latest"))
