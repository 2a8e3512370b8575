"""Packing tokenised documents into sequences of fixed length by minimum bin slack.

Only the lengths of the pieces matter for packing, and there are no more different lengths
than a sequence has tokens.  So the search runs on the number of pieces of each length,
a table that stays as small for any corpus, and its plan is then dealt out to the pieces
in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riverbed.llm.running_sums import sum_before
from riverbed.llm.texts import whole
from riverbed.sources.tables import read_table, staged

CAPACITY = 2048
END_OF_TEXT = 0
#: Words whose ids a process remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 1_400_000
#: Texts split into words at once, and new words encoded as one text.
TEXTS_AT_ONCE = 200
WORDS_AT_ONCE = 200
#: What the vocabulary puts at the end of a token that ends a word.
WORD_END = "</w>"
#: Marks that make tokens of their own when they follow a letter.
MARKS = b"!$&*,.:;?"


def default_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Token ids of UTF-8 texts, for tokenizers that ignore case and never join words over
    white space.

    Each word is encoded once and remembered as little-endian 32-bit ids.  Marks after its
    last letter are looked up apart from the word.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4") for encoding in found]

    def learn(self, words: set[bytes]) -> None:
        """Remember the ids of new words.

        Many words of letters are encoded as one text, which is cut where words end.  Should
        the tokenizer see more words in it than there are, each is encoded by itself.
        """
        marked, parts = {}, set()
        for word in words:
            bare = word.rstrip(MARKS)
            if len(bare) < len(word) and bare[-4:].decode(errors="ignore").lower()[-1:].isalpha():
                marked[word] = len(bare)
                parts.add(bare)
                parts.add(word[len(bare):])
            else:
                parts.add(word)
        plain = {w: w.decode() for w in parts if w not in self.known}
        letters = [w for w, text in plain.items() if text.isalpha()]
        single = [w for w, text in plain.items() if not text.isalpha()]
        groups = [letters[at:at + WORDS_AT_ONCE] for at in range(0, len(letters), WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._encode([b" ".join(g).decode() for g in groups])):
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(ends) == len(group):
                data = ids.tobytes()
                self.known.update((w, data[start:end]) for w, start, end in zip(group, [0, *ends], ends))
            else:
                single += group
        for word, ids in zip(single, self._encode([plain[w] for w in single])):
            self.known[word] = ids.tobytes()
        for word, end in marked.items():
            self.known[word] = self.known[word[:end]] + self.known[word[end:]]

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Texts with marks such as ``<|endoftext|>`` keep their case: only the exact mark is special."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            split = [(t if b"<|" in t else t.lower()).split() for t in texts[at:at + TEXTS_AT_ONCE]]
            new = set().union(*split).difference(self.known)
            if new:
                self.learn(new)
            yield from (b"".join(map(self.known.__getitem__, words)) for words in split)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process; tasks that run one after another share its words."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's tokens with an end mark, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it in the document),
    ``length`` and ``ids_crc32``.  Null counts as an empty text, which is just the end mark.
    ``tokenizer`` is a file that every executor can read.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for place, ids in enumerate(encoder.encode(batch["text"].tolist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((place, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["place", "piece", "start", "length", "ids_crc32"])
            out.insert(0, "doc_id", batch["doc_id"].take(out.pop("place")).array)
            yield out

    return docs.select("doc_id", whole("text").cast("binary").alias("text")).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum within ``room``.

    A bit set holds the sums reached so far; longer lengths come first, and the way back
    takes a length only where the sum needs it.
    """
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = reached | (reached << length) & mask
            if more == reached:
                break
            steps.append((length, reached))
            reached = more
        if reached >> room:
            break
    total, used = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> total & 1:
            total -= length
            used[length] = used.get(length, 0) + 1
    return used


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Fill sequences one after another: the longest piece left, then what fills the rest best.

    A combination is repeated for as many sequences as the counts allow.  Returns runs
    ``(length, first, copies, sequences, sequence, offset)``: of the pieces of that
    length, numbered from 0, those from ``first`` on go to ``sequences`` sequences from
    number ``sequence`` on, ``copies`` side by side in each, from token ``offset`` on.
    """
    left, placed, runs, sequence = {k: v for k, v in counts.items() if v}, dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        used = fullest({k: v for k, v in rest.items() if v}, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in used.items()), 0
        for length, copies in used.items():
            runs.append((length, placed[length], copies, times, sequence, offset))
            placed[length] += copies * times
            offset += copies * length
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        sequence += times
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``piece`` and ``length``.

    The plan has at most one run for each length and combination, so its size depends on
    ``capacity`` alone and it can be broadcast.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        packing_plan(counts, capacity),
        "length long, first long, copies long, sequences long, sequence long, at long")
    numbered = sum_before(pieces, "length", F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(1), "number")
    place = F.col("number") - F.col("first")
    return (numbered.join(F.broadcast(plan), "length")
            .where((place >= 0) & (place < F.col("copies") * F.col("sequences")))
            .withColumn("sequence_id", F.col("sequence") + F.floor(place / F.col("copies")))
            .withColumn("offset", F.col("at") + place % F.col("copies") * F.col("length"))
            .drop("number", "first", "copies", "sequences", "sequence", "at"))


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack(staged(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; one row for each piece.

    ``tokenizer`` defaults to the 49k-word vocabulary in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    return packed_documents(read_table(spark, data_dir, "documents"), tokenizer or default_tokenizer())
