"""Fuzzy line de-duplication: of lines that are nearly the same, the first one stays.

Lines are signed by MinHash over character shingles.  Lines that agree on a band of their
signatures are candidates, and what is similar enough by exact Jaccard similarity is joined
into components.  Each line is first held against one other of each of its bands.  Where lines of a band
are still in different components, all of them are compared, and in large bands those that share a
rare shingle.  Sketches rule out most pairs that aren't similar before their lines are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from riverbed.llm.components import connected_components
from riverbed.llm.texts import whole
from riverbed.sources.tables import read_table, staged

SHINGLE = 8
SIMILARITY = 0.8
#: Two lines of similarity 0.8 share one of eight bands of four hashes with probability 0.985.
BANDS = 8
ROWS = 4
#: Bands of up to so many lines compare all of them with each other.
SMALL = 1024
#: Numbers of 64 bits in a line's sketch.
SKETCH = 16
#: Bytes hashed at once; their hashes fit a processor's cache.
BLOCK = 1 << 15

_MULTIPLIERS = np.random.default_rng(7).integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_hashes(data: bytes) -> np.ndarray:
    """A mixed 64-bit number for the eight bytes from each position on."""
    numbers = np.ndarray(len(data), "<u8", data + bytes(SHINGLE - 1), strides=(1,))
    numbers = (numbers ^ numbers >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ numbers >> np.uint64(32)


def band_keys(lines: list[bytes]) -> np.ndarray:
    """One bigint per line and band; equal keys mean equal hashes in that band."""
    keys = np.empty((len(lines), BANDS), np.int64)
    at = 0
    while at < len(lines):
        end, size = at, 0
        while end < len(lines) and (end == at or size + len(lines[end]) <= BLOCK):
            size += len(lines[end])
            end += 1
        part = lines[at:end]
        starts = np.cumsum([0] + [len(x) for x in part[:-1]])
        counts = np.array([max(1, len(x) - SHINGLE + 1) for x in part])
        # Between the shingles of one line and the next lie those that cross the line's end.  The
        # number added at the end is only there for the last edge to point at.
        hashes = np.append(_shingle_hashes(b"".join(part)), np.uint64(0))
        edges = np.ravel(np.column_stack([starts, starts + counts]))
        mixed = np.empty_like(hashes)
        for band in range(BANDS):
            key = np.full(len(part), band, np.uint64)
            for multiplier in _MULTIPLIERS[band * ROWS:(band + 1) * ROWS]:
                lowest = np.minimum.reduceat(np.multiply(hashes, multiplier, out=mixed), edges)[::2] >> np.uint64(16)
                key = (key ^ lowest) * np.uint64(0x94D049BB133111EB)
                key ^= key >> np.uint64(31)
            keys[at:end, band] = key.view(np.int64)
        at = end
    return keys


def _own_shingles(line: bytes) -> np.ndarray:
    """The different shingles of a line, as numbers in order."""
    numbers = np.sort(_shingle_hashes(line)[:max(1, len(line) - SHINGLE + 1)])
    return numbers[np.append(True, numbers[1:] != numbers[:-1])]


def jaccard(a: bytes, b: bytes) -> float:
    """Share of the different character shingles of either line that both have."""
    if min(len(a), len(b)) < SHINGLE:
        return float(a == b)
    x, y = _own_shingles(a), _own_shingles(b)
    together = np.sort(np.concatenate([x, y]))
    shared = np.count_nonzero(together[1:] == together[:-1])
    return float(shared / (len(together) - shared))


def _lines(docs: DataFrame, names: list[str]) -> DataFrame:
    """``names``, ``line_no`` (from 0), ``line`` and its 64-bit ``id`` for lines that aren't blank."""
    split = docs.select(*names, F.posexplode(F.split(whole("text"), "\n")).alias("line_no", "line"))
    return split.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("id", F.xxhash64("line"))


@F.pandas_udf(ArrayType(LongType()))
def _sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series(list(band_keys(list(batch))))


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([jaccard(x, y) for x, y in zip(a, b)], dtype=float)


@F.pandas_udf(ArrayType(LongType()))
def _shingles(lines: pd.Series) -> pd.Series:
    return pd.Series([_own_shingles(x).view(np.int64) for x in lines])


def sketch(line: bytes) -> np.ndarray:
    """The number of different shingles, then ``SKETCH`` numbers whose bits tell whether an odd number of them fell there.

    A shingle that only one of two lines has changes one bit, so their sketches differ in no more bits than
    there are such shingles.
    """
    own = _own_shingles(line)
    odd = np.bincount((own >> np.uint64(32)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH) & 1
    return np.append(len(own), np.packbits(odd.astype(np.uint8)).view(np.int64))


@F.pandas_udf(ArrayType(LongType()))
def _sketch(lines: pd.Series) -> pd.Series:
    return pd.Series([sketch(x) for x in lines])


def may_be_similar(a: str, b: str, similarity: float) -> Column:
    """False only for sketches of lines that are less similar."""
    differ = reduce(Column.__add__, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(1, SKETCH + 1)])
    return differ <= (F.col(a)[0] + F.col(b)[0]) * ((1 - similarity) / (1 + similarity)) + 1e-6


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs(a, b)`` whose lines in ``texts(id, line)`` are similar."""
    return (pairs.join(texts.select("id", "line").toDF("a", "line_a"), "a").join(texts.select("id", "line").toDF("b", "line_b"), "b")
            .where(_likeness("line_a", "line_b") >= similarity).select("a", "b"))


def _apart(members: DataFrame) -> DataFrame:
    """``key``, ``n`` lines and ``main`` component of the keys whose lines are in different components."""
    return (members.groupBy("key")
            .agg(F.count("*").alias("n"), F.min_by("component", F.xxhash64("key", "id")).alias("main"),
                 F.min("component").alias("low"), F.max("component").alias("high"))
            .where("n > 2 and low < high").select("key", "n", "main"))


def _pairs_of_small_keys(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of lines in different components that share a key with few lines."""
    a, b = members.alias("a"), members.alias("b")
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component"))
                   & may_be_similar("a.sketch", "b.sketch", similarity))
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def _pairs_of_large_keys(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of lines in different components that share a key with many lines.

    With the shingles of every line in one order, two similar lines have one in common among
    their first: a ninth of the shorter line's and a fifth of the longer one's at similarity
    0.8.  The rarest come first, so lines that share only a template seldom meet.  Of two
    components at least one isn't the key's main one, so only lines outside it search.
    """
    seekers = members.groupBy("id").agg(F.collect_list("key").alias("keys"), F.max(F.col("component") != F.col("main")).alias("seeks"),
                                        F.any_value("component").alias("component"), F.any_value("sketch").alias("sketch"))
    own = staged(seekers.join(texts.select("id", "line"), "id"), "lines-of-large-keys")
    shingles = staged(own.select("id", _shingles("line").alias("all"))
                      .select("id", F.size("all").alias("size"), F.explode("all").alias("shingle")), "shingles")
    ranked = (shingles.join(shingles.groupBy("shingle").agg(F.count("*").alias("n")), "shingle")
              .withColumn("at", F.row_number().over(Window.partitionBy("id").orderBy("n", "shingle")) - 1))

    def reaches(share: float):
        """Whether ``share`` of the line's shingles are left from this one on."""
        return F.col("size") - F.col("at") >= F.col("size") * share - 1e-6

    both = 2 * similarity / (1 + similarity)
    first = ranked.where(reaches(similarity)).where("n > 1").withColumn("early", reaches(both))
    marked = staged(own.drop("line").join(first.drop("n"), "id"), "first-shingles")

    def met(shorter: DataFrame, longer: DataFrame) -> DataFrame:
        a, b = shorter.where("early").alias("a"), longer.alias("b")
        left = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
        return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
                       & (F.col("a.size") <= F.col("b.size"))
                       & (left >= (F.col("a.size") + F.col("b.size")) * (both / 2) - 1e-6)
                       & may_be_similar("a.sketch", "b.sketch", similarity) & F.arrays_overlap("a.keys", "b.keys"))
                .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")))

    seeking = marked.where("seeks")
    return met(seeking, marked).union(met(marked, seeking)).distinct()


def similar_groups(signed: DataFrame, lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``id`` and ``component`` of the lines that share a key with another one.

    ``signed(id, place, keys)`` has one row per different line: where it first occurs and its
    band keys.  Texts are read from ``lines(id, place, line)``, for candidates only.

    In each band every line is compared with one leader of those that share its key, which
    joins most similar lines in a number of comparisons in proportion to the lines, even when
    very many are alike.  Keys whose lines are still apart are then searched for similar pairs.  So
    all similar lines that share a key end in one component.
    """
    keys = signed.select("id", F.explode("keys").alias("key"))
    drawn = F.col("id").bitwiseXOR(F.col("key"))  # another order of the lines for each key
    leaders = (keys.groupBy("key").agg(F.min(drawn).alias("drawn"), F.count("*").alias("n"))
               .where("n > 1").select("key", F.col("drawn").bitwiseXOR(F.col("key")).alias("a")))
    shared = staged(keys.join(leaders.hint("shuffle_hash"), "key"), "shared-keys")
    places = staged(signed.select("id", "place").join(shared.select("id").distinct(), "id", "left_semi"), "candidate-places")
    texts = staged(lines.join(places, ["id", "place"], "left_semi").dropDuplicates(["id"])
                   .select("id", F.col("line").cast("binary").alias("line")).withColumn("sketch", _sketch("line")), "candidates")
    sketches = texts.select("id", "sketch")
    led = (shared.select("a", F.col("id").alias("b")).where("a <> b").distinct()
           .join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
           .where(may_be_similar("sketch_a", "sketch_b", similarity)).select("a", "b"))
    groups = connected_components(_similar(led, texts, similarity))
    placed = staged(places.select("id").join(groups.withColumnRenamed("node", "id"), "id", "left")
                    .withColumn("component", F.coalesce("component", "id")), "led-groups")
    members = staged(shared.select("key", "id").join(placed.join(sketches, "id"), "id"), "key-members")
    members = staged(members.join(_apart(members), "key"), "apart")
    found = _pairs_of_small_keys(members.where(F.col("n") <= SMALL).drop("n", "main"), similarity)
    large = members.where(F.col("n") > SMALL).drop("n")
    if not large.isEmpty():
        found = found.union(_pairs_of_large_keys(large, texts, similarity))
    links = (_similar(staged(found, "open-pairs"), texts, similarity)
             .join(placed.toDF("a", "to_a"), "a").join(placed.toDF("b", "to_b"), "b"))
    merged = connected_components(links.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
    return (placed.join(merged.toDF("component", "whole"), "component", "left")
            .select("id", F.coalesce("whole", "component").alias("component")))


def repeated_lines(docs: DataFrame, row: str | None = None) -> DataFrame:
    """``doc_id`` and ``line_no`` of every line that nearly repeats another one before it.

    Of each component of similar lines, the one with the smallest ``doc_id``, then line
    number, stays.  Blank lines are left alone; null texts have no lines.  Where ids repeat or are
    missing, name a column ``row`` that tells the rows apart; it is then returned too.
    """
    names = ["doc_id", *([row] if row else []), "line_no"]
    lines = _lines(docs, names[:-1]).withColumn("place", F.struct(*names))
    places = staged(lines.select("id", "place", _sign(F.col("line").cast("binary")).alias("keys")), "signed-lines")
    first = staged(places.groupBy("id").agg(F.min(F.struct("place", "keys")).alias("first"), F.count("*").alias("n"))
                   .select("id", "first.*", "n"), "first-places")
    groups = similar_groups(first, lines.select("id", "place", "line"))
    # All other lines stand once and are like no other.
    placed = first.join(groups, "id", "left").where("n > 1 or component is not null").withColumn(
        "component", F.coalesce("component", "id"))
    keep = placed.groupBy("component").agg(F.min("place").alias("keep"))
    kept = placed.join(keep, "component").select("id", "keep")
    return places.select("id", "place").join(kept.hint("shuffle_hash"), "id").where("place <> keep").select("place.*")


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    def rest(text: str, numbers: np.ndarray) -> str:
        numbers = set(numbers)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in numbers)

    return pd.Series([rest(t, g) for t, g in zip(texts, gone)], dtype=object)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated lines taken out of ``text``; other columns are unchanged.

    Every row is a document of its own, also where ids repeat or are missing.
    """
    rows = staged(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    gone = (repeated_lines(rows.select("row", "doc.doc_id", "doc.text"), "row")
            .groupBy("row").agg(F.collect_list("line_no").alias("gone")))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(_without_lines(whole("doc.text"), F.coalesce("gone", F.array().cast("array<int>"))))
    return rows.join(gone, "row", "left").select(
        *[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its number of lines and the numbers of those that repeat others."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("repeated"))
    breaks = F.octet_length(whole("text")) - F.octet_length(F.replace(whole("text"), F.lit("\n"), F.lit("")))
    return (docs.select("doc_id", (breaks + 1).alias("n_lines")).join(gone, "doc_id", "left")
            .withColumn("repeated", F.coalesce("repeated", F.array().cast("array<int>"))))
