"""Keyed de-duplication and merges into slowly changing tables.

Every merge is a pure function (current target, incoming batch) -> next target and is
written as a union plus one grouping on the key, or a null-safe anti-join, so that
* it is idempotent: applying the same batch twice changes nothing;
* a key holding a large share of the rows is reduced by map-side partial aggregation
  before any shuffle (``min_by``/``max_by`` are partial aggregates), never gathered in
  one task by a window;
* the survivor of each key is fully determined by an explicit order, whatever the
  partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "_row"


def _order_struct(df: DataFrame, order_by: Sequence[str], keys: Sequence[str]) -> Column:
    # Explicit order first, then every other column, so that ties are broken the same
    # way on every run.
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    return F.struct(*order_by, *rest)


def pick_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                 newest: bool = False) -> DataFrame:
    """One row per key (nulls are one key): the first row by ``order_by`` (the last when
    ``newest``), remaining columns breaking ties.  Columns keep their order."""
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    if not values:
        return df.select(*keys).distinct()
    row = F.struct(*values)
    pick = F.max_by if newest else F.min_by
    out = df.groupBy(*keys).agg(pick(row, _order_struct(df, order_by, keys)).alias(_ROW))
    return out.select(*[c if c in keys else f"{_ROW}.{c}" for c in df.columns])


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Whole-row duplicates count once, then one row per key: the smallest by ``order_by``."""
    return pick_per_key(df, keys, order_by)


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str):
    renamed = right.select(*[F.col(k).alias(prefix + k) for k in keys])
    cond = [left[k].eqNullSafe(renamed[prefix + k]) for k in keys]
    return renamed, cond


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   order_by: Sequence[str]) -> DataFrame:
    """Insert-only merge: source keys absent from the target (null keys equal null keys)
    are appended, one row per key, the first by ``order_by``.  Existing rows never change."""
    return target.unionByName(new_rows(target, source, keys, order_by))


def new_rows(target: DataFrame, source: DataFrame, keys: Sequence[str],
             order_by: Sequence[str]) -> DataFrame:
    """Only the rows ``insert_missing`` would append (for append-only storage).  The planner
    picks the join from the sizes of both sides."""
    source = pick_per_key(source, keys, order_by).select(*target.columns)
    target_keys, cond = _null_safe(source, target, keys, "_t_")
    return source.join(target_keys, cond, "left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], order_by: Sequence[str],
           update_cols: Sequence[str] | None = None) -> DataFrame:
    """Type-1 upsert.  The source is first reduced to its newest row per key; a matched key
    takes the source's ``update_cols`` (nulls included) and remaining columns, an unmatched
    source key is inserted, and target keys absent from the source stay.

    A matched row whose ``update_cols`` already equal the target's is left untouched, so
    re-applying a batch keeps columns such as a load time unchanged.
    """
    keys = list(keys)
    cols = target.columns
    values = [c for c in cols if c not in keys]
    update_cols = list(update_cols) if update_cols is not None else values
    src = pick_per_key(source, keys, order_by, newest=True).select(*cols)
    s = src.select(*[F.col(c).alias("_s_" + c) for c in cols], F.lit(True).alias("_s_present"))
    t = target.select(*[F.col(c).alias("_t_" + c) for c in cols], F.lit(True).alias("_t_present"))
    cond = [F.col("_t_" + k).eqNullSafe(F.col("_s_" + k)) for k in keys]
    joined = t.join(s, cond, "full_outer")
    same = F.lit(True)
    for c in update_cols:
        same = same & F.col("_t_" + c).eqNullSafe(F.col("_s_" + c))
    take_source = F.col("_s_present").isNotNull() & (F.col("_t_present").isNull() | ~same)
    out = [F.when(take_source, F.col("_s_" + c)).otherwise(F.col("_t_" + c)).alias(c) for c in cols]
    return joined.select(*out)


def apply_history(target: DataFrame, source: DataFrame, keys: Sequence[str], ts: str,
                  order_by: Sequence[str], flag: str = "is_latest", mode: str = "ordered") -> DataFrame:
    """Versioned history (type 2) per key with a current-row flag.

    ``ordered`` keeps one row per (key, ``ts``): the greatest by ``order_by`` among the
    stored and incoming rows, the stored row winning a tie; the flag is 1 only on the
    greatest ``ts`` of each key.  The result does not depend on how rows are split into
    batches, and replaying a batch changes nothing.

    ``arrival`` keeps every incoming row: stored current rows of a key whose ``ts`` is at
    most the greatest incoming ``ts`` of that key are closed, then all incoming rows are
    inserted as current (replays add rows; a late row leaves two current rows).
    """
    keys = list(keys)
    cols = target.columns
    source = source.select(*[c for c in cols if c != flag], F.lit(1).alias(flag)).select(*cols)
    if mode == "arrival":
        batch_max = source.groupBy(*keys).agg(F.max(ts).alias("_bmax"))
        renamed = batch_max.select(*[F.col(k).alias("_b_" + k) for k in keys], "_bmax")
        cond = [target[k].eqNullSafe(renamed["_b_" + k]) for k in keys]
        joined = target.join(renamed, cond, "left")
        closed = F.when((F.col(flag) == 1) & (F.col(ts) <= F.col("_bmax")), F.lit(0)).otherwise(F.col(flag))
        kept = joined.select(*[closed.alias(c) if c == flag else F.col(c) for c in cols])
        return kept.unionByName(source)
    if mode != "ordered":
        raise ValueError(f"unknown history mode {mode!r}")
    prio = "_prio"
    both = target.withColumn(prio, F.lit(1)).unionByName(source.withColumn(prio, F.lit(0)))
    values = [c for c in cols if c not in keys and c != ts and c != flag]
    order = F.struct(*[F.col(c) for c in order_by], F.col(prio),
                     *[F.col(c) for c in values if c not in order_by])
    row = F.struct(*[F.col(c) for c in values])
    merged = both.groupBy(*keys, ts).agg(F.max_by(row, order).alias(_ROW))
    merged = merged.select(*keys, ts, *[F.col(f"{_ROW}.{c}") for c in values])
    return with_current_flag(merged, keys, ts, flag).select(*cols)


def with_current_flag(df: DataFrame, keys: Sequence[str], ts: str, flag: str = "is_latest") -> DataFrame:
    """Flag 1 on the rows holding the greatest ``ts`` of their key, else 0.

    The per-key maximum is a partial aggregate joined back on the key, so a hot key is
    not sorted in one task.
    """
    keys = list(keys)
    latest = df.groupBy(*keys).agg(F.max(ts).alias("_max_ts"))
    renamed = latest.select(*[F.col(k).alias("_l_" + k) for k in keys], "_max_ts")
    cond = [df[k].eqNullSafe(renamed["_l_" + k]) for k in keys]
    joined = df.join(renamed, cond, "left")
    current = F.when(F.col(ts).eqNullSafe(F.col("_max_ts")), F.lit(1)).otherwise(F.lit(0))
    return joined.select(*[c for c in df.columns if c != flag], current.alias(flag))


def history_by_arrival(rows: DataFrame, keys: Sequence[str], ts: str, batch: str,
                       flag: str = "is_latest") -> DataFrame:
    """The ``arrival`` history after applying every batch in ascending ``batch`` order,
    computed in one pass: a row stays current unless a later batch brings its key with a
    time at or after its own.  Equals folding ``apply_history(mode="arrival")`` over the
    batches."""
    keys = list(keys)
    per_batch = rows.groupBy(*keys, batch).agg(F.max(ts).alias("_bmax"))
    from pyspark.sql import Window

    later = Window.partitionBy(*keys).orderBy(F.col(batch).desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("_later_max", F.max("_bmax").over(later)).drop("_bmax")
    joined = rows.join(per_batch, [*keys, batch], "left")
    current = F.when(F.col("_later_max").isNull() | (F.col("_later_max") < F.col(ts)), 1).otherwise(0)
    return joined.withColumn(flag, current).drop("_later_max")
