"""Schema-driven rendering of date and time columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.time import DATE_TEXT_PATTERN, TIMESTAMP_TEXT_PATTERN, shift_by_offset


def normalize_temporal(df: DataFrame, offset: str | None = None) -> DataFrame:
    """Every timestamp column read as UTC, moved to the wall clock of ``offset`` and
    rendered ``yyyy-MM-dd HH:mm:ss``; date columns rendered ``yyyy-MM-dd`` unshifted;
    other columns unchanged, in table order.  One projection, no shuffle."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            shifted = shift_by_offset(c, offset) if offset else c
            cols.append(F.date_format(shifted, TIMESTAMP_TEXT_PATTERN).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(c, DATE_TEXT_PATTERN).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)
