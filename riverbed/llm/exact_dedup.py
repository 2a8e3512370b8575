"""Exact de-duplication by radix partitioning from the first byte on.

Rows are split by their next bytes again and again.  A row leaves as soon as it is alone
in its group or its text has ended, so most texts are compared on their first bytes only
and just true copies are read to the end.  Groups are equal because every byte was
compared; no digest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.texts import whole, without_spaces
from riverbed.sources.tables import read_table, staged

FIRST_BYTES = 64
GROWTH = 8


def equal_groups(rows: DataFrame, carry: Column, content: Column, prefer: Column) -> DataFrame:
    """Group rows of equal ``content`` (a non-null binary expression).

    Returns ``row`` (the struct ``carry``), ``group_size``, ``keeper`` (the
    ``prefer`` value of the row that stays) and ``kept``.  The row with the smallest
    ``prefer`` stays; among rows that tie on it, exactly one does.  Each round compares
    ``GROWTH`` times as many bytes as the last, so the number of rounds follows the
    logarithm of the longest repeated text.
    """
    live = rows.select(carry.alias("row"), prefer.alias("prefer"),
                       content.alias("rest"), F.lit("").alias("group"))
    finished, width, turn = [], FIRST_BYTES, 0
    while True:
        live = live.withColumn("digit", F.substring("rest", 1, width))
        # The first digit names its own group; later groups are named by a member's id.
        name = F.min("id").cast("string") if turn else F.hex(F.first("digit"))
        sizes = live.groupBy("group", "digit").agg(F.count("*").alias("size"), name.alias("next"))
        over = (F.col("size") == 1) | (F.length("rest") < width)
        split = live.join(sizes, ["group", "digit"]).select(
            "row", "prefer", F.col("next").alias("group"), "size",
            F.col("id") if turn else F.monotonically_increasing_id().alias("id"),
            F.when(~over, F.expr(f"substring(rest, {width + 1})")).alias("rest"))
        split = staged(split, "radix")
        finished.append(split.where("rest is null").drop("rest").withColumn("turn", F.lit(turn)))
        live = split.where("rest is not null").drop("size")
        if live.isEmpty():
            break
        width, turn = width * GROWTH, turn + 1
    done = finished[0]
    for part in finished[1:]:
        done = done.unionByName(part)
    best = staged(done.where("size > 1").groupBy("turn", "group")
                  .agg(F.min(F.struct("prefer", "id")).alias("best")), "keepers")
    copies = (done.where("size > 1").join(best, ["turn", "group"])
              .select("row", F.col("size").alias("group_size"), F.col("best.prefer").alias("keeper"),
                      (F.col("id") == F.col("best.id")).alias("kept")))
    return done.where("size = 1").select(
        "row", F.col("size").alias("group_size"), F.col("prefer").alias("keeper"),
        F.lit(True).alias("kept")).unionByName(copies)


def _longest_first() -> Column:
    """Prefer the most code points, then the smallest id; a null id comes last."""
    return F.struct((-F.length(whole("text"))).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"),
                    F.col("doc_id").alias("doc_id"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The input rows without those whose text repeats another's, white space aside.

    Of equal texts the longest original stays, then the smallest ``doc_id``.  Null counts
    as an empty text, and empty texts are copies of each other.  Columns are unchanged.
    """
    found = equal_groups(docs, F.struct("*"), without_spaces("text").cast("binary"), _longest_first())
    return found.where("kept").select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the one that stays of its group of equal texts, the group's
    size, whether it stays itself, and the SHA-256 of the text without white space."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    bare = without_spaces("text").cast("binary")
    found = equal_groups(docs, F.struct("doc_id", F.sha2(bare, 256).alias("text_sha256")), bare,
                         _longest_first())
    return found.select("row.doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size", "kept",
                        "row.text_sha256")
