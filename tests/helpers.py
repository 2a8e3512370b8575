"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("weather_docs", "country_lookup", "clinical_docs", "seed_csv", "readings_prod", "readings_dev",
          "readings_archive", "control_list", "validation_log")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()], list(df.columns)


def rows_of_duckdb(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return [tuple(norm(x) for x in r) for r in rel.fetchall()], cols


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(got, want, label=""):
    g_rows, g_cols = got
    w_rows, w_cols = want
    assert g_cols == w_cols, f"{label}: columns {g_cols} != {w_cols}"
    g, w = sorted(g_rows, key=_key), sorted(w_rows, key=_key)
    if g != w:
        gs, ws = set(g), set(w)
        raise AssertionError(f"{label}: {len(g)} rows vs {len(w)}; only in Spark: {sorted(gs - ws, key=_key)[:5]}; "
                             f"only in SQL: {sorted(ws - gs, key=_key)[:5]}")
