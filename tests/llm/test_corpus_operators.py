"""Corpus operators on small tables with odd rows, against brute force or known answers.

All texts are made up for these tests.
"""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from riverbed.llm import (exact_dedup, fingerprints, language_id, line_dedup, mixing, packing, quality, simhash,
                          toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    words = ["river", "stone", "über", "café,", "to", "the", "wind.", "seven"]
    made = [" ".join(rng.choice(words, rng.integers(1, 90))) for _ in range(60)]
    odd = [None, "", " \t\n", "x", "x ", "é" * 3000, "word " * 5000, "12 34", "a b", "a b", "ab"]
    return made + odd + made[:9] + [t.replace(" ", "  ", 1) for t in made[9:14]] + [made[20] + " extra"]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 11 == 0 else f"s{i % 4}", None, i) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{path}/documents.parquet")
    return path


def test_exact_copies_equal_grouping_by_text(spark, texts, folder):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups["".join((t or "").split(" ")).translate(dict.fromkeys(map(ord, "\t\n\v\f\r")))].append(i)
    want = {i: (min(g, key=lambda k: (-len(texts[k] or ""), k)), len(g)) for g in groups.values() for i in g}
    found = exact_dedup.exact_copies(spark, folder).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_near_copies_equal_all_pairs(spark, texts, folder):
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_copies(spark, folder).collect()}
    prints = [simhash.fingerprint(t or "") % (1 << 64) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            near = [component[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 2]
            component[a] = min(near)
    assert found == {i: (p, c) for i, (p, c) in enumerate(zip(prints, component))}


def test_missing_and_repeated_ids_lose_no_document(spark):
    rng = np.random.default_rng(8)
    words = {"en": ["river", "stone", "the", "wind", "seven", "hills"], "de": ["Fluss", "Stein", "der", "Wind", "sieben", "Berge"]}
    ids = [None] * 6 + [7] * 4 + list(range(20, 30))
    rows = [(d, " ".join(rng.choice(words[lang], 60)), lang) for d in ids for lang in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    want = sorted(text for _, text, _ in rows)
    assert sorted(r.text for r in language_id.drop_unidentified(docs).collect()) == want
    assert sorted(r.text for r in simhash.drop_near_copies(docs.union(docs)).collect()) == want


def test_mix_meets_its_targets_to_the_word(spark, texts, folder):
    rows = mixing.source_mix(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    sizes = defaultdict(int)
    for i, t in enumerate(texts):
        sizes[None if i % 11 == 0 else f"s{i % 4}"] += len((t or "").encode().split())
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    targets, full = {}, set()
    while True:  # What sources can't take is shared again among the others.
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        targets = {s: 3 * sizes[s] if s in full else left * weights[s] / sum(weights[o] for o in sizes.keys() - full) for s in sizes}
        over = {s for s in sizes if targets[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    taken = defaultdict(int)
    for r in rows:
        source = None if r.doc_id % 11 == 0 else f"s{r.doc_id % 4}"
        assert r.source_size == sizes[source] and abs(r.target - targets[source]) < 1e-6 and 0 <= r.taken <= 3 * r["size"]
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) < 1 for s in sizes)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.source_mix(spark, folder).collect()))
    mixed = mixing.mixed_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    words = defaultdict(int)
    for r in mixed.collect():
        assert texts[r.doc_id].startswith(r.text)
        words[r.doc_id] += len(r.text.encode().split())
    assert words == {r.doc_id: r.taken for r in rows if r.taken}


def test_packed_pieces_cover_every_token_once(spark, texts, folder):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.packed_sequences(spark, folder).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        n = len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1
        assert sorted(pieces[i]) == [(k, s, min(2048, n - s)) for k, s in enumerate(range(0, n, 2048))]
    for own in sequences.values():
        ends = [o + n for o, n in sorted(own)]
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 1


def test_similar_lines_keep_their_first(spark):
    line = "a long line about rivers, their stones and the wind over seven hills, told at length"
    docs = spark.createDataFrame([(3, line + "\nown line three\n\n"), (1, "own line one\n" + line + "!"), (2, None),
                                  (4, "own line one"), (5, "")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {1: "own line one\n" + line + "!", 2: None, 3: "own line three\n\n", 4: "", 5: ""}


def test_a_line_is_signed_alike_wherever_it_stands():
    lines = [b"a line about rivers and their stones", b"another one, about the wind", b"x"]
    assert (line_dedup.band_keys(lines)[:2] == line_dedup.band_keys(lines[1::-1])[::-1]).all()


def test_similar_lines_of_one_template_are_all_found(spark):
    rng = np.random.default_rng(3)
    template = "the stones, the wind and the water over seven hills; its number is "
    lines = []
    for _ in range(400):
        own = "".join(rng.choice(list("abcdefghijklmnop"), 9))
        lines += [template + own + " a", template + own + " b"]
    assert line_dedup.jaccard(lines[0].encode(), lines[1].encode()) >= 0.8
    assert line_dedup.jaccard(lines[0].encode(), lines[2].encode()) < 0.8
    keys = line_dedup.band_keys([x.encode() for x in lines])
    meet = [i for i in range(0, len(lines), 2) if (keys[i] == keys[i + 1]).any()]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").coalesce(1)
    gone = {r.doc_id for r in line_dedup.repeated_lines(docs).collect()}
    assert len(meet) > 380 and gone >= {i + 1 for i in meet} and not any(i % 2 == 0 for i in gone)


def test_large_bands_find_the_same_similar_lines(spark, monkeypatch):
    rng = np.random.default_rng(4)
    lines = []
    for _ in range(60):
        own = "".join(rng.choice(list("abcdefghijklmnop"), 9))
        lines += ["the stones, the wind and the water over seven hills; its number is " + own + end for end in (" a", " b")]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").coalesce(1)
    found = sorted(r.doc_id for r in line_dedup.repeated_lines(docs).collect())
    monkeypatch.setattr(line_dedup, "SMALL", 2)
    assert len(found) > 50 and sorted(r.doc_id for r in line_dedup.repeated_lines(docs).collect()) == found


def test_sketches_rule_out_other_lines_of_a_template_only(spark):
    rng = np.random.default_rng(6)
    words = ["river", "stone", "the", "wind", "seven", "hills", "water", "number"]
    lines = [" ".join(rng.choice(words, 40)).encode() for _ in range(12)]
    lines += [x[:i * 12] + b"?" + x[i * 12:] for i, x in enumerate(lines)] + [x + x[:60] for x in lines]
    pairs = [(a, b) for a in lines for b in lines]
    rows = [(line_dedup.jaccard(a, b), line_dedup.sketch(a).tolist(), line_dedup.sketch(b).tolist()) for a, b in pairs]
    kept = (spark.createDataFrame(rows, "likeness double, a array<long>, b array<long>")
            .select("likeness", line_dedup.may_be_similar("a", "b", 0.8).alias("kept")).collect())
    assert all(r.kept for r in kept if r.likeness >= 0.8) and not any(r.kept for r in kept if r.likeness < 0.6)


def test_fingerprints_estimate_shared_shingles(spark):
    a, b = " ".join(f"w{i}" for i in range(3000)), " ".join(f"w{i}" for i in range(1500, 4500))
    row = spark.createDataFrame([(a, b, None)], "a string, b string, c string")
    for name in "abc":
        row = fingerprints.with_fingerprint(row, name, f"{name}_print")
    one, two, none = "a_print", "b_print", "c_print"
    from pyspark.sql.functions import col
    got = row.select(fingerprints.resemblance(col(one), col(two)), fingerprints.containment(col(one), col(two)),
                     fingerprints.distinct_shingles(col(one)), fingerprints.resemblance(col(none), col(none))).first()
    assert got[0] == pytest.approx(1 / 3, abs=0.12) and got[1] == pytest.approx(0.5, abs=0.2)
    assert got[2] == pytest.approx(2996, rel=0.25) and got[3] == 1


def test_classifiers_on_unseen_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    langs = language_id.document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert langs.where("lang = lang_pred").count() >= 0.97 * langs.count()
    judged = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert judged.where("quality = predicted").count() >= 0.93 * judged.count()
    graded = toxicity.document_toxicity(spark, sf001).withColumnRenamed("toxic", "found").join(labels, "doc_id")
    assert graded.where("found = (toxic = 1)").count() >= 0.95 * graded.count()


def test_empty_tables_give_empty_results(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for job in (exact_dedup.exact_copies, simhash.near_copies, mixing.source_mix, packing.packed_sequences,
                line_dedup.document_repeated_lines, language_id.document_languages, quality.document_quality,
                toxicity.document_toxicity):
        assert job(spark, str(tmp_path)).count() == 0


def test_lines_of_rows_with_the_same_id_are_told_apart(spark):
    line = "a long line about rivers, their stones and the wind over seven hills, told at length"
    rows = [(1, f"{line}\nonly here, in the first row", "x"), (1, f"only there, in the second row\n{line}.", "y"), (None, line, "z"), (None, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string")
    found = {r.gone: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert "only here, in the first row" in found["x"] and "only there, in the second row" in found["y"] and found["n"] is None
    assert sum(line in (t or "") for t in found.values()) == 1
