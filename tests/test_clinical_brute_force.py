"""The clinical XML jobs against a plain-Python parse of the same documents."""

from __future__ import annotations

import datetime as dt
import os
import xml.etree.ElementTree as ET

import pytest

from riverbed.plans import clinical

PROCEDURES = "HISTORY OF PROCEDURES"
ADDRESS = (("Hospital", "hospital"), ("streetAddressLine", "street"), ("city", "city"), ("state", "state"),
           ("country", "country"), ("postalCode", "postal_code"))


def _parse(content: bytes):
    text = content.decode("utf-8", "replace")
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None
    return root if root.tag == "document" else None


def _sections(root):
    body = root.find("component/structuredBody")
    found = [] if body is None else [c.find("section") for c in body.findall("component")]
    return [s for s in found if s is not None]


def _title(section):
    code = section.find("code")
    return None if code is None else code.get("displayName")


def _int(text):
    try:
        return int(text.strip())
    except (AttributeError, ValueError):
        return None


def _date(text):
    try:
        return dt.datetime.strptime(text[:11], "%d %b %Y").date()
    except (TypeError, ValueError):
        return None


def _cell(cells, i):
    if i >= len(cells) or not cells[i].text:
        return None
    return cells[i].text


def brute_force(docs):
    parse, rows, addrs = {}, [], []
    for doc_id, content in docs:
        root = _parse(bytes(content))
        parse[doc_id] = None if root is None else [_title(s) for s in _sections(root)]
        if root is None:
            continue
        performer = 0
        for index, section in enumerate(_sections(root)):
            if _title(section) != PROCEDURES:
                continue
            text = section.find("text")
            table = ET.fromstring(text.text) if text is not None and text.text else None
            body = None if table is None else table.find("tbody")
            for row_index, tr in enumerate([] if body is None else list(body)):
                cells = tr.findall("td")
                rows.append((doc_id, index, row_index, _int(tr.get("ID")), _cell(cells, 0),
                             _date(_cell(cells, 1)), _cell(cells, 2)))
            for entry in section.findall("entry"):
                procedure = entry.find("procedure")
                if procedure is None:
                    continue
                for p in procedure.findall("performer"):
                    addr = p.find("assignedEntity/Addr")
                    ids = None if addr is None else addr.findtext("id")
                    if ids is not None:
                        for item_index, item in enumerate(ids.split(",")):
                            addrs.append((doc_id, performer, item_index, _int(item),
                                          *[addr.findtext(src) for src, _ in ADDRESS]))
                    performer += 1
    return parse, rows, addrs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clinical_jobs_match_a_plain_parse(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = [(r.doc_id, r.content) for r in spark.read.parquet(f"{data_dir}/clinical_docs.parquet").collect()]
    parse, rows, addrs = brute_force(docs)
    got_parse = {r.doc_id: (None if r.sections is None else list(r.sections))
                 for r in clinical.clinical_doc_parse(spark, data_dir).collect()}
    assert got_parse == parse
    got_rows = [tuple(r) for r in clinical.procedure_table_rows(spark, data_dir).collect()]
    assert sorted(got_rows, key=_key) == sorted(rows, key=_key) and rows
    got_addrs = [tuple(r) for r in clinical.hospital_address_flatten(spark, data_dir).collect()]
    assert sorted(got_addrs, key=_key) == sorted(addrs, key=_key) and addrs


def _key(row):
    return tuple((x is None, "" if x is None else x) for x in row)


def _first_per_key(items, key_of):
    out = {}
    for order, row in sorted(items, key=lambda t: _key(t[0])):
        out.setdefault(key_of(row), row)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clinical_tables_match_plain_rules(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    table = spark.read.parquet(f"{data_dir}/clinical_docs.parquet").collect()
    times = {r.doc_id: r.modification_time for r in table}
    parse, rows, addrs = brute_force([(r.doc_id, r.content) for r in table])
    cutoff = dt.datetime(2025, 4, 1)

    procs = [((times[d], d, s, i), (pid, name, day, status)) for d, s, i, pid, name, day, status in rows]
    target = _first_per_key([p for p in procs if p[0][0] < cutoff], lambda r: r[:3])
    for k, v in _first_per_key([p for p in procs if p[0][0] >= cutoff], lambda r: r[:3]).items():
        target.setdefault(k, v)
    got = [tuple(r) for r in clinical.procedure_insert_only(spark, data_dir).collect()]
    assert sorted(got, key=_key) == sorted(target.values(), key=_key)

    places = [((times[a[0]], a[0], a[1], a[2]), a[3:]) for a in addrs if a[3] is not None]
    target = _first_per_key([p for p in places if p[0][0] < cutoff], lambda r: r[:2])
    for k, v in _first_per_key([p for p in places if p[0][0] >= cutoff], lambda r: r[:2]).items():
        target.setdefault(k, v)
    got = [tuple(r) for r in clinical.address_insert_only(spark, data_dir).collect()]
    assert sorted(got, key=_key) == sorted(target.values(), key=_key)

    # Listing order: pid, name, proc_date, each with nulls first.
    loaded = sorted(_first_per_key(procs, lambda r: r[:3]).values(),
                    key=lambda r: tuple((x is not None, "" if x is None else x) for x in r[:3]))
    listing = [tuple(r) for r in clinical.procedure_listing(spark, data_dir).collect()]
    assert listing == [(i + 1, *r) for i, r in enumerate(loaded)]
    counts = {}
    for pid, name, day, status in loaded:
        if name is not None:
            counts[name] = counts.get(name, 0) + 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert [tuple(r) for r in clinical.top_procedures(spark, data_dir).collect()] == \
        [(i + 1, n, c) for i, (n, c) in enumerate(top)]

    per_doc = {}
    for d, *_ in rows:
        per_doc[d] = per_doc.get(d, 0) + 1
    outcomes = {}
    for d, sections in parse.items():
        o = "malformed" if sections is None else ("loaded" if per_doc.get(d) else "no_procedures")
        docs_n, rows_n = outcomes.get(o, (0, 0))
        outcomes[o] = (docs_n + 1, rows_n + per_doc.get(d, 0))
    got = {r.outcome: (r.documents, r.procedure_rows) for r in clinical.clinical_load_outcomes(spark, data_dir).collect()}
    assert got == outcomes
