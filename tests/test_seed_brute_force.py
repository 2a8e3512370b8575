"""The seed loads against Python's csv module over the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest

from riverbed.plans import clinical


def _text(v):
    return None if v is None or v == "" else v


def _int(v):
    try:
        return int(v.strip())
    except (AttributeError, ValueError):
        return None


def _day(v):
    if v is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d").date()
    except ValueError:
        return None


def parse_seed(rows, marker, width):
    files = {}
    for r in rows:
        if marker in r.file_name:
            files.setdefault(r.file_name, {})[r.line_no] = r.line
    out = []
    for name, lines in files.items():
        kept = [(n, l) for n, l in sorted(lines.items()) if l.strip() != ""]
        for n, line in kept[1:]:
            fields = (next(csv.reader([line])) + [None] * width)[:width]
            out.append((name, n, fields))
    return out


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seed_loads_match_the_csv_module(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = spark.read.parquet(f"{data_dir}/seed_csv.parquet").collect()
    procs = [(f, n, _int(c[0]), _text(c[1]), _day(c[2]), _text(c[3])) for f, n, c in parse_seed(rows, "procedure", 4)]
    got = [tuple(r) for r in clinical.procedure_seed_load(spark, data_dir).collect()]
    assert sorted(got, key=_key) == sorted(procs, key=_key) and procs
    addrs = [(f, n, _int(c[0]), *[_text(x) for x in c[1:]]) for f, n, c in parse_seed(rows, "address", 7)]
    addrs = [a for a in addrs if a[2] is not None]
    got = [tuple(r) for r in clinical.address_seed_load(spark, data_dir).collect()]
    assert sorted(got, key=_key) == sorted(addrs, key=_key) and addrs
