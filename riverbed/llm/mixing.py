"""Mixing sources to target weights.

Every document gets a hash-random key.  Within its source, documents are sorted by key
and their word counts summed up; a source's budget is spent from the first document on,
going round again where the budget is larger than the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.running_sums import sum_before
from riverbed.llm.texts import word_count
from riverbed.sources.tables import read_table, staged

MAX_EPOCHS = 3
WEIGHT_CYCLE = 3


def cyclic_weights(sources: DataFrame, cycle: int = WEIGHT_CYCLE) -> DataFrame:
    """Add ``weight``: 1 to ``cycle``, repeating, in code point order of ``source`` (null last).

    Positions come from a range partitioning and the row counts of the ranges before, so
    a long list of sources is never sorted in one task.
    """
    ranges = staged(sources.repartitionByRange(F.asc_nulls_last("source"))
                    .withColumn("range", F.spark_partition_id()), "source-ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("range").agg(F.count("*").alias("n"))
              .select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("range").orderBy(F.asc_nulls_last("source")))
    return (ranges.join(starts, "range")
            .withColumn("weight", (F.col("start") + place - 1) % cycle + 1).drop("range", "start"))


def targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to sources with a ``weight`` and a ``source_size``.

    The targets share out the sum of all sizes by weight.  None is above ``max_epochs``
    times its source; what is left over is shared again by weight among the others.
    """
    limit = F.col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        full = F.col("weight") * rate > limit
        total, spent, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0.0)),
            F.sum(F.when(~full, F.col("weight")).otherwise(0))).first()
        share = (total - spent) / weight if weight else rate
        if share <= rate:
            break
        rate = share
    return sources.withColumn("target", F.least(F.col("weight") * rate, limit))


def mix(sized: DataFrame, key: Column, weigh=cyclic_weights) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows with a ``source`` and a ``size``.

    ``taken`` is the number of words that the mix takes of the document, repeats counted.  Of the
    document at which its source's budget runs out, only as many are taken as are left, so a source
    ends within one word of its target.  The same rows and keys give the same mix.
    """
    sources = staged(weigh(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "sources")
    sources = targets(sources).select(F.struct("source").alias("_source"), "source_size", "target")
    placed = sum_before(sized.withColumn("_source", F.struct("source")), "_source", key,
                        F.col("size"), "_before").join(sources, "_source")
    budget = F.floor("target")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - rounds * F.col("source_size") - F.col("_before")
    last = F.greatest(F.lit(0), F.least(left, F.col("size")))
    return placed.withColumn("taken", (rounds * F.col("size") + last).cast("long")).drop("_source", "_before")


def first_words(text: Column, number: Column) -> Column:
    """The text up to the end of its so-manieth word, as it stands."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), number.cast("int")), "")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken; columns unchanged, but that the
    document at which a source's budget runs out ends there.

    Size is the number of words.  A source without words gives nothing.
    """
    rows = staged(docs.select(F.struct("*").alias("row"), "source", word_count("text").alias("size"),
                              F.xxhash64("doc_id", "text").alias("key")), "sized")
    taken = mix(rows, F.col("key")).where("taken > 0")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size"))))
    words = F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    cut = F.when(F.col("words") < F.col("size"), first_words(F.col("row.text"), F.col("words"))).otherwise(F.col("row.text"))
    return taken.select("row", "size", "taken", copies.alias("copy")).withColumn("words", words).select(
        *[cut.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its word count, its source's, the source's target in words, and
    how many of the document's words the mix takes, repeats counted."""
    docs = read_table(spark, data_dir, "documents")
    rows = staged(docs.select("doc_id", "source", word_count("text").alias("size"),
                              F.xxhash64("doc_id", "text").alias("key")), "sized")
    return mix(rows, F.col("key")).select("doc_id", "size", "source_size", "target", "taken")
