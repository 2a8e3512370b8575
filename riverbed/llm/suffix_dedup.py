"""Removal of repeated passages, down to a fixed number of bytes, across a corpus.

A passage of ``PASSAGE`` bytes counts as repeated in a document when it also starts in a
document with a smaller id.  Which passages are equal is read off sorted suffixes: the
Burrows-Wheeler transform of a collection of strings is built column by column, with one
symbol of every string inserted per round, and the common prefixes are kept up to date.

So that equal passages meet in one collection, every passage is sent where its anchor
says: the 16 bytes in it with the smallest hash.  Neighbouring passages mostly have the
same anchor and travel as one string.  Strings whose anchor occurs in one document only
never leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.texts import whole
from riverbed.sources.tables import discard, read_table, staged

PASSAGE = 50
ANCHOR = 16
#: Anchors that a passage chooses from, and the most passages that travel as one string.
CHOICES = PASSAGE - ANCHOR + 1
#: Passages whose anchors are found at once, and bytes of strings sorted at once.
BLOCK = 1 << 18
COLLECTION = 4_000_000


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the next eight bytes as a number and the hash of the next 16."""
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view("<u8").ravel()
    low = (eight[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    low = (low ^ low >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return eight, low ^ low >> np.uint64(32)


def anchor_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of passages and anchor of each run of passages that share an anchor."""
    parts = []
    for at in range(0, len(text) - PASSAGE + 1, BLOCK):
        data = np.frombuffer(text[at:at + BLOCK + PASSAGE - 1], np.uint8)
        low = _hashes(data)[1]
        reach = 1
        while reach < CHOICES:
            step = min(reach, CHOICES - reach)
            low = np.minimum(low[:-step], low[step:])
            reach += step
        starts = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
        sizes = np.diff(np.append(starts, len(low)))
        pieces = -(-sizes // CHOICES)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        anchors = np.repeat(low[starts], pieces)
        starts, sizes = np.repeat(starts, pieces) + nth * CHOICES, np.repeat(sizes, pieces) - nth * CHOICES
        parts.append((starts + at, np.minimum(sizes, CHOICES), anchors.view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int64),) * 3


def sorted_suffixes(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of the strings in order, as positions in the strings laid end to end with
    one byte between them; the length of the prefix each shares with the one before it; and
    the positions at which the strings start.

    Each round inserts, for every string, the suffix that is one symbol longer.  Its place
    is known from the transform: suffixes that start with a symbol are in the same order
    as that symbol's occurrences among the symbols before the suffixes.
    """
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    sizes = np.array([len(s) for s in strings])
    starts = np.cumsum(sizes + 1) - sizes - 1
    # The symbol before each position, plus one; 0 before a string's start.
    before = np.concatenate([[0], text[:-1] + np.uint8(1)]).astype(np.uint8)
    before[starts] = 0
    place = (starts + sizes).astype(np.int32)
    symbols, common = before[place], np.zeros(len(place), np.uint8)
    new = np.flatnonzero(symbols)
    while len(new):
        order = np.argsort(symbols, kind="stable")
        fresh = np.zeros(len(symbols), bool)
        fresh[new] = True
        rank = np.flatnonzero(fresh[order])
        longer = order[rank]

        def shared(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            """Common prefix of the suffixes that extend two neighbouring occurrences of a symbol."""
            same = symbols[first] == symbols[last]
            same &= first < last
            ends = np.column_stack([first[same] + 1, last[same] + 1]).ravel()
            out = np.zeros(len(first), np.uint8)
            if len(ends):
                out[same] = np.minimum.reduceat(np.append(common, np.uint8(0)), ends)[::2] + 1
            return out

        with_last = shared(order[np.maximum(rank - 1, 0)], longer)
        with_next = shared(longer, order[np.minimum(rank + 1, len(order) - 1)])
        target = len(strings) + rank - np.count_nonzero(symbols == 0)
        old = np.ones(len(symbols) + len(new), bool)
        old[target] = False

        def insert(values: np.ndarray, added: np.ndarray) -> np.ndarray:
            out = np.empty(len(old), values.dtype)
            out[old], out[target] = values, added
            return out

        found = place[longer] - 1
        place, symbols, common = insert(place, found), insert(symbols, before[found]), insert(common, with_last)
        followed = target + 1 < len(old)
        common[target[followed] + 1] = with_next[followed]
        new = target[before[found] > 0]
    return place, common, starts


def first_owners(strings: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each passage of each string, the smallest owner of a string that has it too."""
    place, common, starts = sorted_suffixes(strings)
    group = np.flatnonzero(common < PASSAGE)
    string = np.searchsorted(starts, place, side="right") - 1
    smallest = np.repeat(np.minimum.reduceat(owners[string], group), np.diff(np.append(group, len(place))))
    by_place = np.empty(len(place), owners.dtype)
    by_place[place] = smallest
    return [by_place[s:s + len(x) - PASSAGE + 1] for s, x in zip(starts, strings)]


def may_share(strings: list[bytes], anchors: np.ndarray) -> np.ndarray:
    """Which strings could have a passage in common with another one, judged by the bytes
    around their anchors.

    A passage reaches at least 16 bytes beyond its anchor on one side, so strings that share
    it agree there as well.
    """
    lengths = np.array([len(x) for x in strings])
    starts = np.cumsum(lengths) - lengths
    eight, low = _hashes(np.frombuffer(b"".join(strings) + bytes(16), np.uint8))
    of = np.repeat(np.arange(len(strings)), lengths)
    at = np.flatnonzero(low[:len(of)] == anchors.view(np.uint64)[of])
    sides = []
    for near, far, inside in ((-8, -16, at - 16 >= starts[of[at]]),
                              (ANCHOR, ANCHOR + 8, at + ANCHOR + 16 <= (starts + lengths)[of[at]])):
        spot = at[inside]
        around = (eight[spot + near] ^ low[spot]) * np.uint64(0x9E3779B97F4A7C15) + eight[spot + far]
        sides.append((of[spot], (around ^ around >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(ANCHOR + near)))
    string, around = (np.concatenate(x) for x in zip(*sides))
    _, group, size = np.unique(around, return_inverse=True, return_counts=True)
    out = np.zeros(len(strings), bool)
    out[string[size[group] > 1]] = True
    return out


def _runs(docs: DataFrame) -> DataFrame:
    """The anchor runs of ``docs(doc_id, mark, text)``.

    An anchor that several documents of a batch have is known to be shared.  Of its runs,
    all but the first are spread out by ``spread``, so that no anchor, however frequent,
    gathers more than a row per batch.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchor_runs(t) for t in batch["text"].to_pylist()]
            counts = [len(f[0]) for f in found]
            if not sum(counts):
                continue
            start, size, anchor = (np.concatenate(x) for x in zip(*found))
            row = np.repeat(np.arange(len(found)), counts)
            _, first, of = np.unique(anchor, return_index=True, return_inverse=True)
            known = np.bincount(of[row != row[first][of]], minlength=len(first))[of] > 0
            spread = np.where(known & (first[of] != np.arange(len(of))), 1 + row % 997, 0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), batch["mark"].take(pa.array(row)),
                 *(pa.array(x) for x in (start.astype(np.int32), size.astype(np.int32), anchor,
                                         spread.astype(np.int32), known))],
                ["doc_id", "mark", "start", "size", "anchor", "spread", "known"])

    return docs.mapInArrow(find, "doc_id long, mark int, start int, size int, anchor long, spread int, known boolean")


def _with_first_owners(strings: DataFrame) -> DataFrame:
    """``anchor``, ``string`` and ``firsts`` of ``strings(anchor, string, first_id, last_id)``, which
    holds each string once per anchor with the smallest and largest document that has it.

    ``firsts`` is the smallest document for each passage, or one value when that is
    ``first_id`` throughout.  Strings of which no passage is repeated are left out.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def solved(part: pd.DataFrame) -> pd.DataFrame:
            met = may_share(list(part["string"]), part["anchor"].to_numpy())
            firsts = pd.Series([[i] for i in part["first_id"]], part.index)
            if met.any():
                some = part[met]
                firsts[met] = pd.Series(first_owners(list(some["string"]), some["first_id"].to_numpy()), some.index)
            repeated = np.array([min(f) for f in firsts]) < part["last_id"].to_numpy()
            return part[["anchor", "string"]].assign(firsts=firsts)[repeated]

        kept, size = [], 0
        for batch in batches:
            kept.append(batch)
            size += int(batch["string"].map(len).sum())
            if size >= COLLECTION:
                rows = pd.concat(kept, ignore_index=True)
                last = rows["anchor"] == rows["anchor"].iloc[-1]  # its strings may go on in the next batch
                if not last.all():
                    yield solved(rows[~last])
                kept, size = [rows[last]], int(rows["string"][last].map(len).sum())
        if kept:
            yield solved(pd.concat(kept, ignore_index=True))

    return (strings.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(build, "anchor long, string binary, firsts array<long>"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Where passages of ``docs(doc_id, mark, text)`` repeat those of documents with smaller ids.

    Returns ``doc_id``, ``mark``, ``begins`` and ``ends``: matching lists of byte ranges, which
    may overlap.
    """
    group = Window.partitionBy("anchor", "spread")
    shared = staged(_runs(docs).withColumns({"low": F.min("doc_id").over(group), "high": F.max("doc_id").over(group)})
                    .where("known or low < high").select("doc_id", "mark", "start", "size", "anchor"), "shared-anchors")
    strings = staged(shared.join(docs, ["doc_id", "mark"]).select(
        "doc_id", "mark", "start", "size", "anchor",
        F.expr(f"substring(text, start + 1, size + {PASSAGE - 1})").alias("string")), "strings")
    discard(shared)
    owners = staged(strings.groupBy("anchor", "string").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")), "owners")
    name = F.xxhash64("string").alias("name")
    firsts = staged(_with_first_owners(owners).select("anchor", name, "firsts"), "first-owners")
    discard(owners)
    passages = F.filter(F.transform("firsts", lambda f, i: F.when(f < F.col("doc_id"), F.col("start") + i)),
                        lambda at: at.isNotNull())
    # One value for the whole string makes one range of it.
    length = F.when(F.size("firsts") == 1, F.col("size") + PASSAGE - 1).otherwise(PASSAGE)
    found = staged(strings.select("doc_id", "mark", "start", "size", "anchor", name).join(firsts, ["anchor", "name"])
                   .select("doc_id", "mark", length.alias("length"), passages.alias("begins")).where("size(begins) > 0")
                   .select("doc_id", "mark", "begins", F.transform("begins", lambda at: at + F.col("length")).alias("ends")),
                   "repeats")
    discard(strings)
    discard(firsts)
    return found


def cut(text: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """The text without the given ranges of bytes, and the number of gaps."""
    size = len(text) + 1
    gone = np.cumsum(np.bincount(begins, minlength=size) - np.bincount(ends, minlength=size))[:-1] > 0
    spans = int(gone[:1].sum() + np.count_nonzero(gone[1:] & ~gone[:-1]))
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), spans


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Add ``kept`` (the remaining bytes of the UTF-8 text), ``n_bytes`` and ``n_spans`` to
    ``docs(doc_id, text)``.

    Every byte that a repeated passage covers goes.  A null text is empty; matches never
    cross documents, and rows with the same ``doc_id`` don't repeat each other.  A null id
    comes after all others.
    """
    @F.pandas_udf("kept binary, n_spans long")
    def without(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = [(t, 0) if b is None else cut(t, b, e) for t, b, e in zip(texts, begins, ends)]
        return pd.DataFrame(rows, columns=["kept", "n_spans"])

    last = F.lit((1 << 63) - 1)
    keyed = docs.select(F.coalesce("doc_id", last).alias("doc_id"), F.hash(whole("text")).alias("mark"),
                        whole("text").cast("binary").alias("text"))
    found = (repeated_passages(keyed).groupBy("doc_id", "mark")
             .agg(F.flatten(F.collect_list("begins")).alias("begins"), F.flatten(F.collect_list("ends")).alias("ends")))
    done = keyed.join(found, ["doc_id", "mark"], "left").withColumn("cut", without("text", "begins", "ends"))
    return done.select(F.nullif("doc_id", last).alias("doc_id"), F.length("text").cast("long").alias("n_bytes"),
                       "cut.kept", "cut.n_spans")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its bytes, how many repeated passages cover, in how many runs,
    and the SHA-256 of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
