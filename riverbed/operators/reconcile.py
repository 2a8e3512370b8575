"""Reconciling two copies of a table: set and multiset differences, verdicts, per-key
change summaries and profile comparisons.

Both sides are aligned by column name, tagged and unioned, then grouped once on the full
row.  Grouping treats nulls as equal and normalises NaN, so rows compare null-safely;
the grouping is a partial aggregate, so repeated rows collapse before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.render import render_stat

SIDE = "_side"


def _comparable(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    # Maps cannot be grouped; compare them as their entries in key order.
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(F.col(name))).alias(name)
    return F.col(name)


def align(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Select the same columns by name on both sides (the left's order, or ``columns``).
    Raises ValueError naming the columns one side lacks."""
    cols = list(columns) if columns else list(left.columns)
    missing_l = [c for c in cols if c not in left.columns]
    missing_r = [c for c in cols if c not in right.columns]
    extra_r = [] if columns else [c for c in right.columns if c not in left.columns]
    if missing_l or missing_r or extra_r:
        raise ValueError(f"schemas differ: missing on left {missing_l}, missing on right "
                         f"{missing_r + extra_r if not columns else missing_r}")
    lt = {f.name: f.dataType for f in left.schema.fields}
    rt = dict((f.name, f.dataType) for f in right.schema.fields)
    return (left.select(*[_comparable(left, c, lt[c]) for c in cols]),
            right.select(*[_comparable(right, c, rt[c]) for c in cols]))


def presence(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every distinct row of either side with its copy counts ``_l`` and ``_r``."""
    l, r = align(left, right, columns)
    tagged = l.withColumn(SIDE, F.lit(0)).unionByName(r.withColumn(SIDE, F.lit(1)))
    return tagged.groupBy(*l.columns).agg(F.count_if(F.col(SIDE) == 0).alias("_l"),
                                          F.count_if(F.col(SIDE) == 1).alias("_r"))


def diff(left: DataFrame, right: DataFrame, multiset: bool = False,
         labels: tuple[str, str] = ("prod_only", "dev_only"), columns: Sequence[str] | None = None) -> DataFrame:
    """Rows on one side only, in both directions, labelled by side.

    Set semantics: each distinct row once.  ``multiset``: rows whose copy counts differ,
    with ``surplus`` = the difference.
    """
    p = presence(left, right, columns)
    cols = [c for c in p.columns if c not in ("_l", "_r")]
    side = F.when(F.col("_l") > F.col("_r"), F.lit(labels[0])).otherwise(F.lit(labels[1]))
    if multiset:
        return p.where(F.col("_l") != F.col("_r")).select(
            side.alias("side"), *cols, F.abs(F.col("_l") - F.col("_r")).cast("long").alias("surplus"))
    only = (F.col("_l") == 0) != (F.col("_r") == 0)
    return p.where(only).select(side.alias("side"), *cols)


def verdict_counts(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: both row counts and both distinct difference counts, from one grouping."""
    p = presence(left, right, columns)
    return p.agg(
        F.coalesce(F.sum("_l"), F.lit(0)).cast("long").alias("prod_count"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("dev_count"),
        F.count_if((F.col("_l") > 0) & (F.col("_r") == 0)).cast("long").alias("prod_minus_dev"),
        F.count_if((F.col("_r") > 0) & (F.col("_l") == 0)).cast("long").alias("dev_minus_prod"))


def status(passed: Column) -> Column:
    return F.when(passed, F.lit("PASSED")).otherwise(F.lit("FAILED"))


def verdict(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Counts plus ``PASSED`` when neither side has a row the other lacks (set semantics:
    repeats alone still pass)."""
    v = verdict_counts(left, right, columns)
    return v.withColumn("status", status((F.col("prod_minus_dev") == 0) & (F.col("dev_minus_prod") == 0)))


def keyed_changes(left: DataFrame, right: DataFrame, key: str,
                  labels: tuple[str, str, str, str] = ("missing", "extra", "changed", "repeated")) -> DataFrame:
    """Per key whose rows differ as multisets: missing (left only), extra (right only),
    changed (different sets of distinct rows, with the columns whose value sets differ)
    or repeated (same rows, different copy counts)."""
    p = presence(left, right)
    value_cols = [c for c in p.columns if c not in (key, "_l", "_r")]
    per_key = p.groupBy(key).agg(
        F.sum("_l").cast("long").alias("prod_rows"), F.sum("_r").cast("long").alias("dev_rows"),
        F.bool_and((F.col("_l") > 0) == (F.col("_r") > 0)).alias("_same_set"),
        F.bool_or(F.col("_l") != F.col("_r")).alias("_any_diff"))
    change = (F.when(F.col("dev_rows") == 0, labels[0]).when(F.col("prod_rows") == 0, labels[1])
              .when(~F.col("_same_set"), labels[2]).when(F.col("_any_diff"), labels[3]))
    per_key = per_key.withColumn("change", change).where(F.col("change").isNotNull())

    # Columns whose value sets differ, only for changed keys: one row per (key, column,
    # value) with the sides holding it; bounded by the number of columns per key.
    changed = per_key.where(F.col("change") == labels[2]).select(key)
    rows = p.join(changed, key, "left_semi")
    stacked = rows.select(key, (F.col("_l") > 0).alias("_in_l"), (F.col("_r") > 0).alias("_in_r"),
                          F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("name"),
                                                       F.col(c).cast("string").alias("value"))
                                              for i, c in enumerate(value_cols)])).alias("_cell"))
    cells = stacked.groupBy(key, "_cell.pos", "_cell.name", "_cell.value").agg(
        F.bool_or("_in_l").alias("_hl"), F.bool_or("_in_r").alias("_hr"))
    differing = cells.where(F.col("_hl") != F.col("_hr")).select(key, "pos", "name").distinct()
    names = differing.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "name"))), lambda s: s["name"]).alias("_cols"))
    out = per_key.join(names, key, "left")
    empty = F.array().cast("array<string>")
    return out.select(key, "change", "prod_rows", "dev_rows",
                      F.when(F.col("change") == labels[2], F.coalesce(F.col("_cols"), empty))
                      .otherwise(empty).alias("changed_columns"))


STATISTICS = ("count", "min", "max", "null_count")


def long_profile(profile: DataFrame, statistics: Sequence[str] = STATISTICS) -> DataFrame:
    """A wide profile (one row per column) as (column_name, statistic, value)."""
    return profile.select("column_name", F.explode(F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(s).cast("string").alias("value")) for s in statistics])).alias("_s")
    ).select("column_name", "_s.statistic", "_s.value")


def compare_profiles(src: DataFrame, arc: DataFrame, statistics: Sequence[str] = STATISTICS) -> DataFrame:
    """Equality flag for every (column, statistic) present on either side, compared as
    text with two nulls equal."""
    s = long_profile(src, statistics).withColumnRenamed("value", "src_value")
    a = long_profile(arc, statistics).withColumnRenamed("value", "arc_value")
    both = s.join(a, ["column_name", "statistic"], "full_outer")
    return both.select("column_name", "statistic", "src_value", "arc_value",
                       F.col("src_value").eqNullSafe(F.col("arc_value")).alias("matches"))


def mismatches(comparison: DataFrame) -> DataFrame:
    """Only the differing statistics; no row means the copies agree."""
    return comparison.where(~F.col("matches")).drop("matches")


def side_by_side(src: DataFrame, arc: DataFrame, statistics: Sequence[str] = STATISTICS) -> DataFrame:
    """One row per source column (in source order) with both sides' statistics and
    ``all_match``; a column missing on the archive side has null statistics there."""
    a = arc.select("column_name", *[F.col(s).alias("arc_" + s) for s in statistics])
    s = src.select("column_position", "column_name", *[F.col(x).alias("src_" + x) for x in statistics])
    j = s.join(a, "column_name", "left")
    match = F.lit(True)
    for st in statistics:
        match = match & F.col("src_" + st).eqNullSafe(F.col("arc_" + st))
    cols = ["column_name"]
    for st in statistics:
        cols += ["src_" + st, "arc_" + st]
    return j.orderBy("column_position").select(*cols, match.alias("all_match"))


# ---------------------------------------------------------------- ranges and cells

def _row_hash(df: DataFrame, columns: Sequence[str], seed: int) -> Column:
    """A number for each row such that equal rows have equal ones.  Nulls count (a hash alone skips
    them), and so does the column that a value is in; -0.0 is 0.0."""
    parts = [F.lit(seed)]
    for c in columns:
        value = F.col(c)
        if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)
        parts += [value.isNull(), value]
    return F.xxhash64(*parts).cast("decimal(38,0)")


def drift_ranges(left: DataFrame, right: DataFrame, key: str, width: int = 100) -> DataFrame:
    """The ranges of ``width`` keys in which two copies don't hold the same rows equally often:
    ``range_no, left_rows, right_rows, first_id, last_id``, the last two being the ends of what differs.

    Each side is reduced to a row count and two checksums per range, which don't depend on the
    order of rows.  Only the rows of ranges that differ are shuffled and compared.
    """
    left, right = align(left, right)
    number = F.expr(f"({key} - pmod({key}, {width}L)) div {width}L").alias("range_no")

    def sums(df: DataFrame, side: int) -> DataFrame:
        return df.groupBy(number).agg(F.count("*").alias("n"), *[
            F.sum(_row_hash(df, sorted(df.columns), seed)).alias(f"sum{seed}") for seed in (1, 2)]).withColumn(SIDE, F.lit(side))

    def of(side: int, column: str) -> Column:
        return F.max(F.when(F.col(SIDE) == side, F.col(column)))

    both = sums(left, 0).unionByName(sums(right, 1)).groupBy("range_no").agg(
        F.coalesce(of(0, "n"), F.lit(0)).alias("left_rows"), F.coalesce(of(1, "n"), F.lit(0)).alias("right_rows"),
        (of(0, "sum1").eqNullSafe(of(1, "sum1")) & of(0, "sum2").eqNullSafe(of(1, "sum2"))).alias("same"))
    apart = both.where((F.col("left_rows") != F.col("right_rows")) | ~F.col("same")).drop("same")

    def suspects(df: DataFrame) -> DataFrame:
        return df.withColumn("range_no", number).join(apart.select("range_no"), "range_no", "left_semi")

    ends = (presence(suspects(left), suspects(right)).where("_l <> _r").groupBy("range_no")
            .agg(F.min(key).alias("first_id"), F.max(key).alias("last_id")))
    return apart.join(ends, "range_no")


def _matched(left: DataFrame, right: DataFrame, key: str, how: str) -> tuple[DataFrame, list[str]]:
    left, right = align(left, right)
    sides = [df.select(F.col(key).alias(f"{name}_key"), F.struct(*df.columns).alias(name)) for df, name in ((left, "src"), (right, "arc"))]
    return sides[0].join(sides[1], F.col("src_key") == F.col("arc_key"), how), [c for c in left.columns if c != key]


def row_agreement(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """The rows of ``left`` with ``missing`` (``right`` lacks the key) and ``differing`` (it has another value
    in some column)."""
    both, columns = _matched(left, right, key, "left")
    missing = F.col("arc_key").isNull()
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"src.{c}").eqNullSafe(F.col(f"arc.{c}"))
    return both.select("src.*", missing.alias("missing"), (~missing & ~same).alias("differing"))


def cell_differences(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One row per matched key and column whose values differ: ``key, column_name, src_value, arc_value``,
    the values as text.  A key on one side only gives one row, for the key itself."""
    types = {f.name: f.dataType for f in left.schema.fields}
    both, columns = _matched(left, right, key, "full_outer")

    def text(column: str) -> Column:
        return F.col(column) if isinstance(types[column.split(".")[1]], T.StringType) else render_stat(
            F.col(column), types[column.split(".")[1]])

    matched = F.col("src_key").isNotNull() & F.col("arc_key").isNotNull()
    cells = [F.when(~F.col(f"src.{c}").eqNullSafe(F.col(f"arc.{c}")) & matched, F.struct(
        F.lit(c).alias("column_name"), text(f"src.{c}").alias("src_value"), text(f"arc.{c}").alias("arc_value"))) for c in columns]
    alone = F.when(~matched, F.struct(F.lit(key).alias("column_name"), F.col("src_key").cast("string").alias("src_value"),
                                      F.col("arc_key").cast("string").alias("arc_value")))
    return both.select(F.coalesce("src_key", "arc_key").alias(key), F.inline(F.array_compact(F.array(alone, *cells))))
