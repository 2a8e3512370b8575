"""Repeated lines against a comparison of every line with all earlier ones."""

from __future__ import annotations

import os
import re

import numpy as np

from riverbed.llm import alike_lines


def expected(rows: list[tuple[int | None, str | None]]) -> set[tuple[int | None, int]]:
    """Compare each line with all before it, by an index from pieces to lines."""
    seen, sizes, holders, found = set(), [], {}, set()
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        for number, line in enumerate(text.split("\n") if text else []):
            line = re.sub(r"[ \t-\r]+", " ", line.lower()).strip(" ")
            if not line:
                continue
            mine = {line[i:i + 5] for i in range(len(line) - 4)}
            if line not in seen and mine:
                common = np.bincount(np.concatenate([np.array(holders.get(p, []), np.int64) for p in mine]), minlength=len(sizes))
                sized = np.array(sizes, float)
                if len(sizes) and (5 * common >= 4 * (len(mine) + sized - common)).any():
                    found.add((doc, number))
                for p in mine:
                    holders.setdefault(p, []).append(len(sizes))
                sizes.append(len(mine))
            elif line in seen:
                found.add((doc, number))
            seen.add(line)
    return found


def check(spark, docs) -> int:
    want = expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    rows = [(r.doc_id, r.line_no) for r in alike_lines.lines_that_repeat(docs).collect()]
    assert len(rows) == len(set(rows)) and set(rows) <= want and len(rows) >= 0.99 * len(want)
    return len(want)


def test_given_documents(spark):
    folder = os.environ["TEST_DATA_DIR"]
    assert check(spark, spark.read.parquet(f"{folder}/sf0.001/documents.parquet")) > 10


def test_templates_and_odd_texts(spark):
    rng = np.random.default_rng(3)
    words = ["river", "stone", "über", "wind", "seven", "hill", "to", "\U0001F30A wave"]
    pairs = []
    for i in range(300):  # many lines on one template, each with one near copy
        name = " ".join(rng.choice(words, 3)) + str(rng.integers(10**9))
        pairs += [f"the weather report of the town on the river for {name}", f"The  weather report of the town on the river for {name}."]
    odd = [None, "", "\n \n", "ab\nab\nabc", "AB", "x" * 50_000, "x" * 40_000, "One line\r\none\tline\n one line "]
    texts = [*odd, *("\n".join(pairs[i::20]) for i in range(20))]
    docs = spark.createDataFrame([(None if i == 3 else i, t, "a", 1) for i, t in enumerate(texts)], "doc_id int, text string, line string, at int")
    assert check(spark, docs) >= 300
    assert alike_lines.lines_that_repeat(docs.limit(0)).collect() == []


def test_lines_that_share_bands_by_chance(spark, monkeypatch):
    """Lines of few syllables often share a band without being alike.  Their texts aren't taken to
    pieces, unless so many share one that comparing all would take too long."""
    rng, rows = np.random.default_rng(5), {}
    syllables = ["the", "and", "on", "er", "tion", "ing"]
    lines = ["".join(rng.choice(syllables, rng.integers(3, 9))) for _ in range(4000)]
    docs = spark.createDataFrame([(i, "\n".join(lines[i::40])) for i in range(40)], "doc_id long, text string")
    staged = alike_lines.staged

    def counted(df, name):
        table = staged(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(alike_lines, "staged", counted)
    assert check(spark, docs) > 100
    assert rows["line-pieces"] == 0 < rows["near-pairs"]
    monkeypatch.setattr(alike_lines, "WIDE", 3)
    assert check(spark, docs) > 100
    assert rows["line-pieces"] > 0
