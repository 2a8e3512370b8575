"""Row filters: value exclusion, case-insensitive lookup, control-table scope."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exclude(df: DataFrame, col: str | Column, values: Sequence[str]) -> DataFrame:
    """Drop rows whose value is in ``values``.  Null values are dropped too, as a SQL
    ``NOT IN`` does."""
    c = F.col(col) if isinstance(col, str) else col
    return df.where(~c.isin(list(values)))


def lookup(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` ignoring case; ``'all'`` in any case keeps every
    row.  Null values never match a name."""
    if value.lower() == "all":
        return df
    return df.where(F.lower(F.col(col)) == F.lit(value.lower()))


def in_scope(control: DataFrame, batch_id: int, flag: str = "in_scope",
             batch_col: str = "batch_id") -> DataFrame:
    """Control rows marked exactly ``'Y'`` (case and spaces matter) in one batch."""
    return control.where((F.col(flag) == "Y") & (F.col(batch_col) == batch_id))
