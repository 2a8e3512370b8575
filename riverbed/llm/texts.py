"""Text expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def whole(text: str | Column) -> Column:
    """The text itself; null counts as empty."""
    return F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))


def without_spaces(text: str | Column) -> Column:
    return F.translate(whole(text), SPACES, "")


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")
