"""Quantities written with a unit: formatting and parsing back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_unit(c: Column, unit: str) -> Column:
    """Whole number followed by a unit (``19`` -> ``19°C``); null stays null."""
    return F.concat(c.try_cast("long").cast("string"), F.lit(unit))


def number_before(c: Column, marker: str) -> Column:
    """The number written before ``marker`` (``'35 Km/hr'``, ``' '`` -> 35.0); null if unreadable."""
    return F.substring_index(c, marker, 1).try_cast("double")


def fraction_of_percent(c: Column) -> Column:
    """Percentage text as a fraction (``'78%'`` -> 0.78)."""
    return number_before(c, "%") / F.lit(100.0)
