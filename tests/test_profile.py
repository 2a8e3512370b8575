"""Column profiles, rendering of statistics and time normalisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riverbed.functions.render import plain_double
from riverbed.operators.profile import missing_counts, numeric_profile, profile, summary_profile
from riverbed.operators.reconcile import compare_profiles
from riverbed.operators.temporal import normalize_temporal


def test_sentinels_and_nulls_are_counted_apart(spark):
    df = spark.createDataFrame([(None, 1.0), ("", float("nan")), ("none", None), ("x", 2.0), (" null", 3.0)],
                               "t string, d double")
    out = {r.column_name: (r.null_count, r.sentinel_count) for r in missing_counts(df).collect()}
    assert out == {"t": (1, 2), "d": (1, 1)}
    prof = {r.column_name: (r["count"], r.null_count) for r in profile(df).collect()}
    assert prof["t"] == ("4", "1")


def test_min_max_in_native_order_and_all_null_column(spark):
    df = spark.createDataFrame([(-5, None), (9, None), (10, None)], "n int, e string")
    out = {r.column_name: (r["min"], r["max"]) for r in profile(df).collect()}
    assert out == {"n": ("-5", "10"), "e": (None, None)}
    cmp = compare_profiles(profile(df), profile(df))
    assert cmp.where("NOT matches").count() == 0


def test_double_text_has_no_exponent(spark):
    values = [1e7, 1e-4, 12.5, -0.5, 123456789.12, float("nan"), 0.0, -2.5e-7, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(plain_double(F.col("v"))).collect()]
    assert got == ["10000000.0", "0.0001", "12.5", "-0.5", "123456789.12", "NaN", "0.0", "-0.00000025", None]


def test_profile_renders_each_type_by_one_rule(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 22, 0), dt.date(2024, 1, 1), 1.5, "ab  ")],
                               "ts timestamp_ntz, d date, x double, s string")
    df = df.withColumn("dec", F.lit("12.30").cast("decimal(8,6)"))
    out = {r.column_name: r["max"] for r in profile(df).collect()}
    assert out == {"ts": "2024-01-01 22:00:00", "d": "2024-01-01", "x": "1.5", "s": "ab", "dec": "12.300000"}


def test_shift_moves_timestamps_only(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 22, 0), dt.date(2024, 1, 1), 7)],
                               "ts timestamp_ntz, d date, n int")
    r = normalize_temporal(df, "UTC+5").first()
    assert (r.ts, r.d, r.n) == ("2024-01-02 03:00:00", "2024-01-01", 7)


def test_summary_and_numeric_profiles(spark):
    df = spark.createDataFrame([(1, 1.0, "a"), (3, float("nan"), "b"), (None, 2.0, None)],
                               "n int, d double, s string")
    s = {r.column_name: r for r in summary_profile(df).collect()}
    assert s["n"]["count"] == 2 and s["n"].mean == 2.0 and abs(s["n"].stddev - 1.4142135) < 1e-6
    assert s["d"].mean != s["d"].mean  # NaN
    assert s["s"].mean is None and s["s"]["max"] == "b"
    n = {r.column_name: r for r in numeric_profile(df).collect()}
    assert n["d"].max_value != n["d"].max_value and n["d"].min_value == 1.0
    assert n["s"].min_value is None and n["n"].null_count == 1


def test_column_profile_counts_match_a_direct_count(spark, sf001):
    from riverbed.plans import archive
    prof = {r.column_name: r for r in archive.column_profile(spark, sf001).collect()}
    df = spark.read.parquet(f"{sf001}/readings_prod.parquet")
    total = df.count()
    for c in df.columns:
        nn = df.where(F.col(c).isNotNull()).count()
        assert prof[c]["count"] == str(nn) and prof[c].null_count == str(total - nn)
    assert [prof[c].column_position for c in df.columns] == list(range(1, len(df.columns) + 1))


def test_archive_comparison_agrees_once_times_are_shifted(spark, sf001):
    from riverbed.plans import archive
    run = {r.column_name: r for r in archive.legacy_archive_validation_run(spark, sf001).collect()}
    assert run["observation_time"].src_min == run["observation_time"].arc_min
    rep = archive.validation_report(spark, sf001).first()
    cmp = archive.profile_compare(spark, sf001)
    assert rep.statistics_compared == cmp.count() == 4 * rep.columns_compared
    assert rep.mismatches == cmp.where("NOT matches").count()
    assert archive.profile_mismatches(spark, sf001).count() == rep.mismatches


def test_approx_distinct_within_ten_percent(spark, sf001):
    from riverbed.plans import archive
    df = spark.read.parquet(f"{sf001}/readings_prod.parquet")
    approx = {r.column_name: r.approx_distinct for r in archive.approx_column_profile(spark, sf001).collect()}
    for c in df.columns:
        exact = df.where(F.col(c).isNotNull()).select(c).distinct().count()
        assert abs(approx[c] - exact) <= 0.1 * exact + 1e-9, c


def test_wide_tables_are_profiled_in_chunks(spark, tmp_path):
    from riverbed.operators.profile import CHUNK

    width = CHUNK * 2 + 5
    path = str(tmp_path / "wide")
    spark.range(10).select(*[(F.col("id") * i).alias(f"c{i}") for i in range(width)]).write.parquet(path)
    out = {r.column_name: r for r in profile(spark.read.parquet(path)).collect()}
    assert len(out) == width
    assert (out[f"c{width - 1}"]["max"], out[f"c{width - 1}"].column_position) == (str(9 * (width - 1)), width)
    assert all(r["count"] == "10" and r.null_count == "0" for r in out.values())
