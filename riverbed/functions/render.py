"""Render statistics as text by one rule, so that two engines' profiles compare as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.time import DATE_TEXT_PATTERN, TIMESTAMP_TEXT_PATTERN


def plain_double(c: Column) -> Column:
    """Shortest round-trip text of a double without exponent: 1.0E7 -> '10000000.0',
    1.0E-4 -> '0.0001'; NaN -> 'NaN'."""
    s = c.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    digits = F.concat(F.regexp_extract(s, sci, 2), F.regexp_extract(s, sci, 3))
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    int_part = F.rpad(digits, exp + 1, "0")
    frac = F.substring(digits, exp + 2, 400)
    positive = F.concat(int_part, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
    stripped = F.regexp_replace(digits, "0+$", "")
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), stripped)
    expanded = F.concat(sign, F.when(exp >= 0, positive).otherwise(negative))
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(c), F.lit("NaN"))
            .when(F.instr(s, "E") > 0, expanded)
            .otherwise(s))


def render_stat(c: Column, dtype: T.DataType) -> Column:
    """Text of a value for profile comparison: integers plain, decimals with their scale,
    doubles by ``plain_double``, timestamps ``yyyy-MM-dd HH:mm:ss``, dates ``yyyy-MM-dd``,
    text right-trimmed."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return plain_double(c.cast("double"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIMESTAMP_TEXT_PATTERN)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, DATE_TEXT_PATTERN)
    if isinstance(dtype, T.StringType):
        return F.rtrim(c)
    if isinstance(dtype, (T.IntegralType, T.DecimalType, T.BooleanType)):
        return c.cast("string")
    return F.to_json(F.struct(c)) if not isinstance(dtype, T.BinaryType) else F.hex(c)
