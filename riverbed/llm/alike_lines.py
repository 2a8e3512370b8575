"""Lines that repeat any earlier line of a corpus, word for word or nearly so.

Lines are compared without regard to case and white space.  Two are alike if they are equal or if
most of their five-character pieces are the same.  Different from grouping similar lines: a line
counts only if it is itself alike to an earlier one, not if a chain of others links the two.

MinHash bands bring together lines that may be alike.  Each line is first held against the earliest
one of every band, which settles all copies of a template however many there are.  Lines that
this leaves open are held against all others of their bands, or search very large bands by their
rarest pieces.  Lines that share a band by chance are told apart by short sketches, so that
only texts that are likely to be alike are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from riverbed.llm.texts import whole
from riverbed.sources.tables import discard, read_table, staged

PIECE = 5
SIMILARITY = 0.8
#: Two lines of similarity 0.8 share one of 15 bands of six hashes with probability 0.99, two of 0.9
#: practically always.  Six hashes keep lines apart that only have common words in common.
BANDS = 15
ROWS = 6
#: Lines of a band up to which every open one is held against all others.
WIDE = 5000
#: A sketch has two bits of every hash, those of 30 hashes in one bigint.
SKETCH = [f"sketch{i}" for i in range(BANDS * ROWS // 30)]
#: Characters hashed at once, which bounds a task's memory.
BLOCK = 1 << 18

_ODD = np.random.default_rng(11).integers(1 << 31, size=BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def compared_lines(docs: DataFrame) -> DataFrame:
    """``at`` (document and line number, from 0) and ``line`` as it is compared: in lower case, with
    single spaces and none at the ends.  Blank lines are left out; null texts have none."""
    split = docs.select("doc_id", F.posexplode(F.split(whole("text"), "\n")).alias("line_no", "line"))
    line = F.trim(F.regexp_replace(F.lower("line"), r"[\x20\x09-\x0D]+", " "))
    return split.select(F.struct("doc_id", "line_no").alias("at"), line.alias("line")).where("line <> ''")


def piece_hashes(text: str) -> np.ndarray:
    """A mixed 64-bit number for the five characters from each position on."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    count = max(0, len(codes) - PIECE + 1)
    numbers = np.zeros(count, np.uint64)
    for i in range(PIECE):
        numbers = numbers * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + count]
    numbers = (numbers ^ numbers >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ numbers >> np.uint64(32)


def signatures(lines: list[str]) -> np.ndarray:
    """For each line of at least five characters one bigint per band, then those of its sketch."""
    keys = np.empty((len(lines), BANDS + len(SKETCH)), np.int64)
    at = 0
    while at < len(lines):
        end, size = at, 0
        while end < len(lines) and (end == at or size + len(lines[end]) <= BLOCK):
            size += len(lines[end])
            end += 1
        sizes = np.array([len(x) for x in lines[at:end]])
        starts = np.cumsum(sizes) - sizes
        # Pieces across the end of a line lie between its own and the next line's.  The number
        # added at the end is only there for the last edge to point at.
        hashes = np.append(piece_hashes("".join(lines[at:end])), np.uint64(0)).astype(np.uint32)
        edges = np.ravel(np.column_stack([starts, starts + sizes - PIECE + 1]))
        sketch = np.zeros((end - at, len(SKETCH)), np.uint64)
        for band in range(BANDS):
            key = np.full(end - at, band, np.uint64)
            for i in range(band * ROWS, (band + 1) * ROWS):
                lowest = np.minimum.reduceat(hashes * _ODD[i], edges)[::2]
                sketch[:, i // 30] = sketch[:, i // 30] << np.uint64(2) | lowest * np.uint32(0x9E3779B1) >> np.uint32(30)
                key = (key ^ lowest) * np.uint64(0x94D049BB133111EB)
                key ^= key >> np.uint64(31)
            keys[at:end, band] = key.view(np.int64)
        keys[at:end, BANDS:] = sketch.view(np.int64)
        at = end
    return keys


def pieces(line: str) -> set[str]:
    return {line[i:i + PIECE] for i in range(len(line) - PIECE + 1)}


@F.pandas_udf(ArrayType(LongType()))
def _sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for lines in batches:
        yield pd.Series(list(signatures(list(lines))))


@F.pandas_udf(ArrayType(LongType()))
def _piece_numbers(lines: pd.Series) -> pd.Series:
    return pd.Series([np.unique(piece_hashes(x)).view(np.int64) for x in lines])


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    def share(x: set[str], y: set[str]) -> float:
        both = len(x & y)
        return both / (len(x) + len(y) - both)

    return pd.Series([share(pieces(x), pieces(y)) for x, y in zip(a, b)], dtype=float)


def _maybe_alike(a: str, b: str, similarity: float) -> Column:
    """Whether the sketches of rows ``a`` and ``b`` differ in no more hashes than those of alike lines do.

    A hash that differs shows in three of four cases.  Four standard deviations are allowed, so
    fewer than one in ten thousand pairs of just that similarity is lost."""
    differing = F.lit(0)
    for name in SKETCH:
        bits = F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))
        differing += F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    expected = BANDS * ROWS * 0.75 * (1 - similarity)
    return differing <= expected + 4 * expected ** 0.5


def _alike(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``at`` of the later lines in ``pairs(at, earlier)`` that are alike to the earlier one."""
    needed = pairs.select(F.explode(F.array("at", "earlier")).alias("at")).distinct()
    texts = staged(lines.select("at", "line").join(needed, "at", "left_semi"), "compared-lines")
    both = pairs.join(texts, "at").join(texts.toDF("earlier", "other"), "earlier")
    return both.where(_likeness("line", "other") >= similarity - 1e-12).select("at").distinct()


def _rare_pairs(members: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(at, earlier)`` of an open line and an earlier one that may be alike.

    ``members(at, open, keys)`` are the lines of bands with open ones, and those bands; the two of a pair
    share one.  With the pieces of every line in
    one order, the rarest first, two lines that are alike share one among the first fifth of each.
    The pieces left from there on must also suffice for the similarity.
    """
    # Written first, so that only these lines are taken to pieces.
    texts = staged(lines.join(members.select("at", "open"), "at"), "open-lines")
    found = staged(texts.select("at", "open", _piece_numbers("line").alias("all"))
                   .select("at", "open", F.size("all").alias("size"), F.explode("all").alias("piece")), "line-pieces")
    counts = found.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("at").orderBy(F.coalesce("n", F.lit(1)), "piece"))
    ranked = found.join(counts, "piece", "left").withColumn("left", F.col("size") - place + 1)
    first = staged(ranked.where(F.col("left") >= F.col("size") * similarity - 1e-6).where("n > 1").drop("n"), "rare-pieces")
    a, b = first.where("open").alias("a"), first.alias("b")
    enough = (F.col("a.size") + F.col("b.size")) * (similarity / (1 + similarity)) - 1e-6
    pairs = (a.join(b, "piece").where("b.at < a.at").where(F.least("a.left", "b.left") >= enough)
             .select(F.col("a.at").alias("at"), F.col("b.at").alias("earlier")).distinct())
    keys = members.select("at", "keys")
    both = pairs.join(keys, "at").join(keys.toDF("earlier", "others"), "earlier")
    return staged(both.where(F.arrays_overlap("keys", "others")).select("at", "earlier"), "rare-pairs")


def lines_alike_to_earlier(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``at`` of the lines in ``lines(at, line)``, all different, that are alike to an earlier one."""
    lines = lines.where(F.length("line") >= PIECE)
    signed = staged(lines.select("at", _sign("line").alias("all")).select(
        "at", F.slice("all", 1, BANDS).alias("keys"), *[F.get("all", F.lit(BANDS + i)).alias(c) for i, c in enumerate(SKETCH)]), "signed-lines")
    keys = signed.select("at", F.explode("keys").alias("key"))
    common = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("at").alias("earliest")).where("n > 1")
    shared = staged(keys.join(common, "key").join(signed.drop("keys"), "at"), "shared-bands")
    a, b = shared.where("earliest < at").alias("a"), shared.alias("b")
    pair = [F.col("a.at").alias("at"), F.col("b.at").alias("earlier")]
    to_first = a.join(b.where("at = earliest"), "key").where(_maybe_alike("a", "b", similarity)).select(*pair).distinct()
    led = staged(_alike(staged(to_first, "first-pairs"), lines, similarity), "led-lines")
    # Of a band with two lines, both have been compared.
    still = staged(shared.where("n > 2 and earliest < at").join(led, "at", "left_anti"), "open-bands")
    near = (still.where(F.col("n") <= WIDE).alias("a").join(b.where("n > 2"), "key").where("b.at < a.at and b.at > b.earliest")
            .where(_maybe_alike("a", "b", similarity)).select(*pair).distinct())
    wide = still.where(F.col("n") > WIDE)
    members = (shared.where(F.col("n") > WIDE).join(wide.select("key").distinct(), "key", "left_semi").groupBy("at").agg(F.collect_set("key").alias("keys"))
               .join(wide.select("at").distinct().withColumn("open", F.lit(True)), "at", "left").fillna(False, ["open"]))
    rare = _rare_pairs(staged(members, "wide-bands"), lines, similarity)
    found = staged(led.union(_alike(staged(near.union(rare).distinct(), "near-pairs"), lines, similarity)), "alike-lines")
    for table in (signed, shared, led, still):
        discard(table)
    return found


def lines_that_repeat(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``line_no`` of every line alike to an earlier one by document and line number.

    The first of several copies is never among them.  Lines under five characters are alike only
    if equal.  ``doc_id`` should tell documents apart: lines that share it and their number are
    returned together or not at all.  A null id comes before all others.
    """
    lines = compared_lines(docs)
    first = staged(lines.groupBy("line").agg(F.min("at").alias("at")), "first-lines")
    new = first.select("at").join(lines_alike_to_earlier(first, similarity), "at", "left_anti")
    return lines.select("at").join(new, "at", "left_anti").select("at.*")


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one, word for word or nearly so."""
    return lines_that_repeat(read_table(spark, data_dir, "documents"))
