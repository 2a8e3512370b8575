"""Text expressions: tokens, derived keys and byte decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_token(c: Column, sep: str = ",") -> Column:
    """Text before the first ``sep``, untrimmed; the whole text when ``sep`` is absent."""
    return F.substring_index(c, sep, 1)


def first_item(arr: Column) -> Column:
    """Element 0 of an array; null for a null or empty array (never raises)."""
    return F.get(arr, 0)


def suffix_key(code: Column, name: Column, n: int = 3) -> Column:
    """A code followed by the last ``n`` characters of a name (``PE`` + ``Peru`` -> ``PEeru``)."""
    return F.concat(code, F.substring(name, -n, n))


def utf8_text(c: Column) -> Column:
    """Decode bytes as UTF-8, each malformed sequence becoming U+FFFD; never fails."""
    return F.make_valid_utf8(c.cast("string"))
