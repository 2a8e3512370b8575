"""Incremental loads of a landing folder, and streams that run side by side."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riverbed.plans import landing


def _rows(table, but=()):
    return sorted((tuple(r) for r in table.drop("load_ts", *but).collect()), key=str)


def test_only_new_files_of_a_folder_are_read(spark, tmp_path):
    (tmp_path / "a.json").write_text("one")
    first = landing.read_new_files(spark, str(tmp_path), spark.createDataFrame([], landing.LEDGER))
    ledger = first.select("doc_id", "file_path", F.lit(1).alias("run"), F.lit("malformed").alias("outcome"))
    assert [r.payload for r in first.collect()] == ["one"]
    known = spark.createDataFrame(ledger.collect(), landing.LEDGER)
    assert landing.read_new_files(spark, str(tmp_path), known).collect() == []
    (tmp_path / "b.json").write_text("two")
    new = landing.read_new_files(spark, str(tmp_path), known)
    assert [r.payload for r in new.collect()] == ["two"] and [f[-6:] for f in new.inputFiles()] == ["b.json"]
