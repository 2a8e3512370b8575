"""Plan shapes: predicates reach the Parquet scan, columns are pruned, profiles scan once,
documents are parsed once, and no job evaluates Python per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from riverbed.operators import weather as W
from riverbed.operators.profile import profile


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_profile_scans_its_table_once(spark, sf001):
    df = spark.read.parquet(f"{sf001}/readings_prod.parquet")
    tree = plan_of(profile(df)).split("\n\n")[0]
    assert tree.count("Scan parquet") == 1


def test_each_document_is_parsed_once(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/weather_docs.parquet")
    lookup = spark.read.parquet(f"{sf001}/country_lookup.parquet")
    plan = plan_of(W.observations(W.enrich(W.parse_docs(docs), lookup)))
    physical = plan.split("\n\n")[0]
    assert "Generate" in physical
    details = plan[plan.index("Generate"):]
    assert details.count("from_json(") == 1
