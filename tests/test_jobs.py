"""Whole jobs: star loading, replay, seed loads, listings, validation runs and manifests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from riverbed.plans import archive, clinical, weather


def _tables(star):
    return {k: sorted(tuple(r) for r in v.collect()) for k, v in star.items()}


def test_batch_star_load_returns_one_fact_row_per_code(spark, sf001):
    fact = weather.weather_batch_star_load(spark, sf001)
    assert fact.count() == fact.select("country_code").distinct().count() > 0
    upsert = {(r.country_code, r.weather_id, r.atmosphere_id) for r in weather.country_master_upsert(spark, sf001).collect()}
    assert {(r.country_code, r.weather_id, r.atmosphere_id) for r in fact.collect()} == upsert


def test_procedure_seed_load_reads_by_position(spark, tmp_path):
    # Made-up seed lines: a header, a quoted comma, an impossible date, a blank line.
    lines = ["PID,Name,Proc_Date,Status", '7,"Scan, follow-up",2024-01-02,Done', "8,Biopsy,31/02/2024,Active ",
             "", "x,MRI,,Active"]
    df = spark.createDataFrame([("seed/procedure_list_1.csv", i + 1, l) for i, l in enumerate(lines)],
                               "file_name string, line_no int, line string")
    target = str(tmp_path / "procedures")
    typed, appended = clinical.load_procedure_seed(spark, df, target)
    got = [(r.line_no, r.pid, r.name, r.proc_date and r.proc_date.isoformat(), r.status)
           for r in typed.orderBy("line_no").collect()]
    assert got == [(2, 7, "Scan, follow-up", "2024-01-02", "Done"), (3, 8, "Biopsy", None, "Active "),
                   (5, None, "MRI", None, "Active")]
    assert appended == 3 and spark.read.parquet(target).count() == 3


def test_address_seed_load_rejects_missing_pid(spark, tmp_path):
    lines = ["PID,Hospital,Street,City,State,Country,PostalCode", "1,North,1 Elm St,Salem,MA,US,01970",
             ",South,2 Oak St,Lynn,MA,US,N/A"]
    df = spark.createDataFrame([("seed/address_list_1.csv", i + 1, l) for i, l in enumerate(lines)],
                               "file_name string, line_no int, line string")
    accepted, rejected = clinical.load_address_seed(spark, df, str(tmp_path / "a"), str(tmp_path / "r"))
    assert [(r.pid, r.postal_code) for r in accepted.collect()] == [(1, "01970")] and rejected == 1
    assert spark.read.parquet(str(tmp_path / "r")).count() == 1


def test_procedure_listing_positions_follow_the_sort(spark, sf001):
    out = clinical.procedure_listing(spark, sf001).collect()
    assert [r.position for r in out] == list(range(1, len(out) + 1))
    # Nulls first: a null sorts before every value of its column.
    key = [(r.pid is not None, r.pid or 0, r.name is not None, r.name or "",
            r.proc_date is not None, r.proc_date or dt.date.min) for r in out]
    assert key == sorted(key)


def test_top_procedures_are_ranked_counts(spark, sf001):
    top = clinical.top_procedures(spark, sf001).collect()
    table = clinical.procedure_table(clinical._procedure_rows(spark, sf001)).where("name IS NOT NULL")
    counts = sorted(((-r[1], r[0]) for r in table.groupBy("name").count().collect()))[:5]
    assert [(r.rank, r.name, r.procedures) for r in top] == [(i + 1, n, -c) for i, (c, n) in enumerate(counts)]


def test_per_hospital_counts_equal_the_pairwise_join(spark, sf001):
    parsed = clinical._parsed(spark, sf001)
    procs = clinical.procedure_table(clinical.C.table_rows(clinical.C.sections(parsed)))
    addrs = clinical.address_table(clinical.C.addresses(parsed))
    window = (F.col("proc_date") > F.lit("2024-10-01").cast("date")) & (F.col("proc_date") <= F.lit("2025-01-01").cast("date"))
    pairs = procs.where(window).select("pid").join(addrs.select("pid", "hospital"), "pid")
    naive = {r.hospital: r["count"] for r in pairs.groupBy("hospital").count().collect()}
    got = {r.hospital: r.procedures for r in clinical.procedures_per_hospital(spark, sf001).collect()}
    assert got == naive and got


def test_archive_outputs_of_several_tables_share_a_folder(spark, sf001, tmp_path):
    source, kept = archive._source(spark, sf001), archive._archive(spark, sf001)
    for name in ("one", "two"):
        archive.run_archive_validation(spark, source, kept, str(tmp_path), name, f"{name}_archive", archive.KEY)
    for output in ("profiles", "comparison", "samples"):
        tables = spark.read.parquet(f"{tmp_path}/{output}").select("table").distinct().collect()
        assert {r["table"] for r in tables} == {"one", "two"}
