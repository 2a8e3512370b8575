"""Status histories and record checks against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from riverbed.operators.versions import value_versions
from riverbed.plans import clinical, records


def _versions(rows):
    """Versions per key of rows (key, time, doc_id, value)."""
    out, per_key = {}, defaultdict(list)
    for key, *row in rows:
        per_key[key].append(row)
    for key, found in per_key.items():
        found.sort(key=lambda r: r[:2])
        starts = [r for i, r in enumerate(found) if i == 0 or found[i - 1][2] != r[2]]
        for i, (time, _, value) in enumerate(starts):
            last = i == len(starts) - 1
            out[key, i + 1] = (value, time, None if last else starts[i + 1][0], int(last))
    return out


def test_versions_of_a_value_that_returns(spark):
    rng = np.random.default_rng(3)
    start = dt.datetime(2025, 1, 1)
    rows = [([None, "a", "b"][rng.integers(3)], start + dt.timedelta(days=int(rng.integers(200))), i,
             [None, "x", "y"][rng.integers(3)]) for i in range(400)]
    rows += [("steady", start + dt.timedelta(days=40 * i), i, "x") for i in range(5)]
    frame = spark.createDataFrame(rows, "key string, at timestamp_ntz, doc_id int, status string").repartition(5)
    found = value_versions(frame, ["key"], "at", ["doc_id"], "status").collect()
    assert {(r.key, r.version): tuple(r)[2:] for r in found} == _versions(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_history_equals_plain_python(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    first = {}
    for r in clinical._procedure_rows(spark, data_dir).collect():
        key = ((r.pid, r.name, r.proc_date), r.modification_time, r.doc_id)
        first[key] = min(first.get(key, (r.section_index, r.row_index, r.status)), (r.section_index, r.row_index, r.status),
                         key=lambda v: v[:2])
    want = _versions([(*key, v[2]) for key, v in first.items()])
    found = records.procedure_status_history(spark, data_dir).collect()
    assert {((r.pid, r.name, r.proc_date), r.version): tuple(r)[4:] for r in found} == want
    inserted = {tuple(r)[:3]: r.status for r in clinical.procedure_table(clinical._procedure_rows(spark, data_dir)).collect()}
    assert {(r.pid, r.name, r.proc_date): r.status for r in found if r.version == 1} == inserted


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unfitting_records_equal_plain_python(spark, folder, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    procedures, hospitals = defaultdict(set), defaultdict(set)
    for r in [*clinical.procedure_seed_load(spark, data_dir).collect(), *clinical.procedure_table_rows(spark, data_dir).collect()]:
        procedures[r.pid].add((r.name, r.proc_date))
    for r in [*clinical.address_seed_load(spark, data_dir).collect(), *clinical.hospital_address_flatten(spark, data_dir).collect()]:
        hospitals[r.pid] |= {r.hospital}
    want = set()
    for pid in (procedures.keys() | hospitals.keys()) - {None}:
        named = hospitals.get(pid, set()) - {None}
        findings = [("no_address", pid not in hospitals), ("no_procedure", pid not in procedures), ("several_hospitals", len(named) > 1)]
        want |= {(pid, f, len(procedures.get(pid, ())), len(named)) for f, found in findings if found}
    for _ in range(2):  # Loading the same files again changes nothing.
        assert sorted(map(tuple, records.clinical_integrity_run(spark, data_dir, str(tmp_path)).collect())) == sorted(want) != []
    keys = spark.read.parquet(f"{tmp_path}/procedures").select("pid", "name", "proc_date")
    assert keys.count() == keys.distinct().count()
