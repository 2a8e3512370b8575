"""Linked lists and running sums of any length, without a task that holds a whole list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.sources.tables import staged

#: One in so many elements is a post; the others first find the way to their next post.
PER_POST = 16
ROWS_PER_SLICE = 10_000


def _follow(steps: DataFrame, ends: Callable[[Column], Column]) -> DataFrame:
    """Lengthen each step of ``steps(id, next, hops)`` until it reaches an element for which
    ``ends`` holds, or the last one.  Every round doubles the length of what is left to go."""
    done, reached = [], F.col("next").isNull() | ends(F.col("next"))
    going = steps
    while True:
        done.append(going.where(reached))
        going = going.where(~reached)
        if going.isEmpty():
            break
        known = going
        for part in done:
            known = known.unionByName(part)
        further = known.select(F.col("id").alias("next"), F.col("next").alias("after"), F.col("hops").alias("more"))
        going = staged(going.join(further, "next").select("id", F.col("after").alias("next"),
                                                          (F.col("hops") + F.col("more")).alias("hops")), "steps")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def distance_to_end(links: DataFrame) -> DataFrame:
    """``id`` and ``distance``, the number of steps to the end of its list, for every element of
    ``links(id, next)``; ``next`` is null for the last one.

    Jumping over twice as many elements in each round would shuffle the whole list in every
    round.  So all elements only go as far as the next post, which takes few rounds; the list of
    posts, a sixteenth as long, is then ranked, and the others add their way to the post.
    """
    def post(element: Column) -> Column:
        return F.pmod(F.xxhash64(element), F.lit(PER_POST)) == 0

    near = staged(_follow(links.select("id", "next", F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("hops")),
                          post), "ways-to-posts")
    posts = staged(_follow(near.where(post(F.col("id"))), lambda element: F.lit(False))
                   .select(F.col("id").alias("next"), F.col("hops").alias("rest")), "posts")
    return near.join(posts, "next", "left").select("id", (F.col("hops") + F.coalesce("rest", F.lit(0))).alias("distance"))


#: How partial results of an aggregate combine; both start from zero.
_COMBINE = {"sum": lambda a, b: a + b, "bit_xor": lambda a, b: a.bitwiseXOR(b)}


def running(rows: DataFrame, group: list[str], at: str, columns: list[str], how: str = "sum") -> DataFrame:
    """Replace ``columns`` by their aggregates over the row's ``group`` up to the row itself.

    ``at`` counts the rows of a group from zero without gaps, so a group of any size is cut into
    slices of equal length.  Each slice is aggregated by itself and starts from what the slices
    before it come to.  ``how`` is ``sum`` or ``bit_xor``.
    """
    combine, total = _COMBINE[how], getattr(F, how)
    rows = rows.withColumn("_slice", F.floor(F.col(at) / ROWS_PER_SLICE))
    inside = Window.partitionBy(*group, "_slice").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(*group, "_slice").agg(*[total(c).alias(c) for c in columns])
    starts = slices.select(*group, "_slice", *[total(c).over(earlier).alias(f"_{c}") for c in columns]).where("_slice > 0")
    summed = rows.withColumns({c: total(c).over(inside) for c in columns}).join(starts, [*group, "_slice"], "left")
    return (summed.withColumns({c: combine(F.col(c), F.coalesce(f"_{c}", F.lit(0))) for c in columns})
            .select(*[c for c in rows.columns if c != "_slice"]))


def random_place(id: str) -> Column:
    """The fixed random number that ``next_in_group`` puts rows in order of, from 0 to 2^63."""
    return F.shiftrightunsigned(F.xxhash64(id), 1)


def next_in_group(rows: DataFrame, group: str, id: str, name: str) -> DataFrame:
    """Add ``name``: the ``id`` that follows in the same ``group``, null for its last row.

    The order is random but fixed.  Large groups are cut into ranges of it, and the last row of
    a range is followed by the first one of the next range.
    """
    largest = rows.groupBy(group).count().agg(F.max("count")).first()[0] or 1
    ranges = -(-largest // ROWS_PER_SLICE)
    key = F.struct(random_place(id), F.col(id))
    rows = rows.withColumn("_range", F.floor(random_place(id) / F.lit(2.0 ** 63) * ranges))
    rows = rows.withColumn(name, F.lead(id).over(Window.partitionBy(group, "_range").orderBy(key)))
    if ranges > 1:
        firsts = (rows.groupBy(group, "_range").agg(F.min(key)[id].alias("_first"))
                  .select(group, "_range", F.lead("_first").over(Window.partitionBy(group).orderBy("_range")).alias("_next")))
        rows = rows.join(firsts, [group, "_range"], "left").withColumn(name, F.coalesce(name, "_next")).drop("_next")
    return rows.drop("_range")
