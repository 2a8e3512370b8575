"""Audit of how the sources of a corpus differ in their words.

Every source of a language gets a smoothed frequency for each common term of that language.
The audit lists how far each two sources are apart, and the terms that a source uses more
than its language does.  All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.texts import whole
from riverbed.sources.tables import read_table, staged

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
#: Counts that a task collects before it sums them up and hands them on.
HELD_TERMS = 1_500_000
#: Terms and sources whose frequencies are compared in one task.
TERMS_PER_BLOCK = 2_000
SOURCES_PER_BLOCK = 256

#: Letters become lower case; every other ASCII byte separates terms.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 0x20
                    for b in range(256))
_COUNTS = "lang string, source string, term binary, occurrences long, documents long"


def terms_of(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text: runs of letters and non-ASCII characters,
    A to Z in lower case."""
    return Counter(text.translate(_TERM_BYTES).split())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts per (lang, source), summed over many documents before they are shuffled.
    Each group also gives a row without a term, so that groups without terms stay."""
    groups: dict[tuple, int] = {}
    owners, sizes, terms, counts = [], [], [], []

    def summed() -> list[pa.RecordBatch]:
        names = list(groups)
        listed = pa.table({"group": np.repeat(np.array(owners, np.int64), sizes), "term": pa.array(terms, pa.binary()),
                           "n": pa.array(counts, pa.int64())})
        total = listed.group_by(["group", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
        lang, source = (pa.array([name[i] for name in names], pa.string()).take(total["group"]) for i in range(2))
        return pa.table([lang, source, total["term"], total["n_sum"], total["n_count"]],
                        names=["lang", "source", "term", "occurrences", "documents"]).to_batches(max_chunksize=1 << 16)

    for batch in batches:
        for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            found = terms_of(text)
            if (lang, source) not in groups:
                groups[lang, source] = len(groups)
                found[None] = 0
            owners.append(groups[lang, source])
            sizes.append(len(found))
            terms.extend(found)
            counts.extend(found.values())
            if len(terms) > HELD_TERMS:
                yield from summed()
                owners, sizes, terms, counts = [], [], [], []
    yield from summed()


def _distances(key: tuple, cells: pa.Table) -> pa.Table:
    """Sum of frequency differences between the sources of two blocks, over one block of terms."""
    lang, _, low, high = (k.as_py() for k in key)
    rows = cells.to_pandas()
    source, names = pd.factorize(rows["source"], sort=True)
    first = rows.assign(code=source).drop_duplicates("code").set_index("code").sort_index()
    listed = rows["frequency"].notna().to_numpy()
    term, terms = pd.factorize(rows["term"][listed])
    frequency = np.repeat(first["unseen"].to_numpy(np.int64)[:, None], len(terms), axis=1)
    frequency[source[listed], term] = rows["frequency"][listed].to_numpy(np.int64)
    block = first["block"].to_numpy()
    pairs = [(a, b) for a in np.flatnonzero(block == low) for b in np.flatnonzero(block == high) if low < high or a < b]
    return pa.table([pa.array([lang] * len(pairs), pa.string()), pa.array([names[a] for a, _ in pairs], pa.string()),
                     pa.array([names[b] for _, b in pairs], pa.string()),
                     pa.array([np.abs(frequency[a] - frequency[b]).sum() for a, b in pairs], pa.int64())],
                    names=["lang", "source", "item", "value"])


def source_differences(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, smoothing: int = SMOOTHING,
                       top_terms: int = TOP_TERMS) -> DataFrame:
    """How the sources of ``docs(lang, source, text)`` differ: ``lang, source, part, item, value, rank``.

    A language keeps the terms that occur in ``min_documents`` of its documents.  A term's
    frequency is its share of the kept terms, smoothed and in billionths.  Part ``pair`` has each
    other source of the language with the sum of all frequency differences; part ``term`` has the
    terms, at most ``top_terms``, that the source uses more than its language.  Ranks go by
    falling value, then by item.  Null text, lang and source count as empty, so a source without
    any term is compared too; without documents there are no rows.  Other columns are ignored.
    """
    texts = docs.select(whole("lang").alias("lang"), whole("source").alias("source"),
                        whole("text").cast("binary").alias("text"))
    # Partitioned by term, one shuffle serves both the counts of a source and of its language.
    in_lang = Window.partitionBy("lang", "term")
    counts = staged(
        texts.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term").groupBy("lang", "source", "term")
        .agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("documents"))
        .select("lang", "source", "term", "n", F.sum("n").over(in_lang).alias("lang_n"),
                F.sum("documents").over(in_lang).alias("documents"))
        .where((F.col("documents") >= min_documents) | F.col("term").isNull()).drop("documents"), "kept-terms")
    kept = counts.where("term is not null")

    # One row per source of a language, with what its frequencies are divided by.
    per_lang = (kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
                .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")))
    per_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source")
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES_PER_BLOCK).alias("blocks"))

    def frequency(count: str, total: str):
        share = f"(({count} + {smoothing}BD) * {SCALE}BD) div ({total} + {smoothing}BD * terms)"
        return F.when(F.col("terms") > 0, F.expr(f"1 + {share}"))

    groups = staged(
        groups.join(per_source, ["lang", "source"], "left").join(per_lang, "lang", "left").join(blocks, "lang")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("term_blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS_PER_BLOCK)))
        .withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
        .withColumn("unseen", F.coalesce(frequency("0", "total"), F.lit(0))), "source-sizes")
    rated = kept.join(groups, ["lang", "source"]).withColumn("frequency", frequency("n", "total"))

    more = (F.col("frequency") - frequency("lang_n", "lang_total")).alias("value")
    terms = rated.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                         more).where("value > 0")

    # A number stands for each term; sources also appear where they have no term.
    columns = ["lang", "source", "block", "blocks", "unseen", "term_block", "term", "frequency"]
    cells = (rated.withColumn("term", F.xxhash64("term")).withColumn("term_block", F.pmod("term", "term_blocks"))
             .select(columns).unionByName(
                 groups.withColumn("term_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)))
                 .select(*columns[:-2], F.lit(0).cast("long").alias("term"), F.lit(None).cast("long").alias("frequency"))))
    facing = cells.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    apart = (facing.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .select("lang", "term_block", "low", "high", "source", "block", "unseen", "term", "frequency")
             .groupBy("lang", "term_block", "low", "high")
             .applyInArrow(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = (apart.select("lang", "value", both.alias("pair"))
             .select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).where(F.col("rank") <= top_terms))


def corpus_source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of every language in ``documents`` differ in their words."""
    return source_differences(read_table(spark, data_dir, "documents"))
