"""Column profiles computed in one aggregation pass per table.

All statistics of all columns are computed by a single ``agg`` (partial aggregation on
every executor, one tiny final merge), then transposed to one row per column with
``inline``.  Very wide tables are profiled in chunks of columns to stay within code
generation limits; each chunk reads only its own columns from a columnar source, so the
table's bytes are still read once in total.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.render import render_stat

CHUNK = 64
# Text values that stand for a missing value (compared ignoring case).
SENTINELS = ("NULL", "NONE")


def _numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.IntegralType, T.DecimalType, T.FloatType, T.DoubleType))


def _fields(df: DataFrame, columns: Sequence[str] | None, exclude: Sequence[str]) -> list[tuple[int, T.StructField]]:
    names = list(columns) if columns else df.columns
    by_name = {f.name: f for f in df.schema.fields}
    return [(df.columns.index(n) + 1, by_name[n]) for n in names if n not in exclude]


def _transpose(df: DataFrame, fields, stats: Callable[[T.StructField], dict[str, Column]],
               out_schema: list[tuple[str, str]]) -> DataFrame:
    """One aggregation per chunk of columns, each producing one struct per column, then
    one row per column."""
    parts = []
    for start in range(0, len(fields), CHUNK):
        chunk = fields[start:start + CHUNK]
        aggs, structs = [], []
        for i, (pos, f) in enumerate(chunk):
            exprs = stats(f)
            for name, e in exprs.items():
                aggs.append(e.alias(f"_{i}_{name}"))
            structs.append((pos, f, list(exprs)))
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        rows = []
        for i, (pos, f, names) in enumerate(structs):
            vals = {"column_position": F.lit(pos), "column_name": F.lit(f.name), "_rows": F.col("_rows")}
            vals.update({n: F.col(f"_{i}_{n}") for n in names})
            # Every column gets the same struct shape; statistics a type lacks are null.
            rows.append(F.struct(*[(vals[n] if n in vals else F.lit(None)).cast(t).alias(n)
                                   for n, t in out_schema]))
        parts.append(agg.select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile(df: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column: non-null count (NaN counts), min, max and null count, as comparable
    text (see ``render_stat``), with the column's 1-based position."""
    def stats(f):
        c = F.col(f.name)
        return {"count": F.count(c), "min": render_stat(F.min(c), f.dataType),
                "max": render_stat(F.max(c), f.dataType)}
    out = _transpose(df, _fields(df, columns, exclude), stats,
                     [("column_position", "int"), ("column_name", "string"), ("count", "long"),
                      ("min", "string"), ("max", "string"), ("_rows", "long")])
    return out.select("column_position", "column_name", F.col("count").cast("string").alias("count"),
                      "min", "max", (F.col("_rows") - F.col("count")).cast("string").alias("null_count"))


def summary_profile(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column, none skipped: count, mean and sample standard deviation (numeric
    columns only; NaN makes them NaN), and min and max rendered right-trimmed."""
    def stats(f):
        c = F.col(f.name)
        out = {"count": F.count(c)}
        if _numeric(f.dataType):
            out["mean"] = F.avg(c).cast("double")
            out["stddev"] = F.stddev_samp(c).cast("double")
        out["min"] = F.rtrim(render_stat(F.min(c), f.dataType))
        out["max"] = F.rtrim(render_stat(F.max(c), f.dataType))
        return out
    out = _transpose(df, _fields(df, None, exclude), stats,
                     [("column_position", "int"), ("column_name", "string"), ("count", "long"),
                      ("mean", "double"), ("stddev", "double"), ("min", "string"), ("max", "string")])
    return out.select("column_name", "count", "mean", "stddev", "min", "max")


def missing_counts(df: DataFrame, exclude: Sequence[str] = (), tokens: Sequence[str] = SENTINELS) -> DataFrame:
    """Per column: real nulls, and non-null values standing for missing: NaN (floating
    columns), the empty string, or a token such as NULL or NONE in any case (untrimmed)."""
    def stats(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            sentinel = F.count_if(F.isnan(c))
        elif isinstance(f.dataType, T.StringType):
            sentinel = F.count_if((c == "") | F.upper(c).isin(list(tokens)))
        else:
            sentinel = F.lit(0).cast("long")
        return {"null_count": F.count_if(c.isNull()), "sentinel_count": sentinel}
    out = _transpose(df, _fields(df, None, exclude), stats,
                     [("column_position", "int"), ("column_name", "string"),
                      ("null_count", "long"), ("sentinel_count", "long")])
    return out.select("column_name", "null_count", "sentinel_count")


def without_markers(df: DataFrame, tokens: Sequence[str] = SENTINELS) -> DataFrame:
    """The table with null in place of every value that stands for a missing one, as
    ``missing_counts`` counts them."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(~F.isnan(c), c)
        elif isinstance(f.dataType, T.StringType):
            c = F.when((c != "") & ~F.upper(c).isin(list(tokens)), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def numeric_profile(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Every statistic as a number: min and max as double for numeric columns (NaN above
    all numbers), null for other types and all-null columns."""
    def stats(f):
        c = F.col(f.name)
        out = {"count": F.count(c)}
        if _numeric(f.dataType):
            out["min_value"] = F.min(c).cast("double")
            out["max_value"] = F.max(c).cast("double")
        return out
    out = _transpose(df, _fields(df, None, exclude), stats,
                     [("column_position", "int"), ("column_name", "string"), ("count", "long"),
                      ("min_value", "double"), ("max_value", "double"), ("_rows", "long")])
    return out.select("column_name", "count", "min_value", "max_value",
                      (F.col("_rows") - F.col("count")).alias("null_count"))


def approx_profile(df: DataFrame, rsd: float = 0.02, exclude: Sequence[str] = ()) -> DataFrame:
    """Approximate distinct non-null values per column (HyperLogLog++, relative standard
    deviation ``rsd``); fixed memory per column whatever the table size."""
    def stats(f):
        return {"approx_distinct": F.approx_count_distinct(F.col(f.name), rsd)}
    out = _transpose(df, _fields(df, None, exclude), stats,
                     [("column_position", "int"), ("column_name", "string"), ("approx_distinct", "double")])
    return out.select("column_name", "approx_distinct")
