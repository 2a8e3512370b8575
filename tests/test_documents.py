"""Weather JSON and clinical XML documents: parsing, flattening and their edge cases.
All documents here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json


from pyspark.sql import functions as F

from riverbed.operators import clinical as C
from riverbed.operators import weather as W
from riverbed.operators.measures import recent_counts

LIMA = {"request": {"query": "Lima, Peru"},
        "location": {"country": "Peru", "region": "Lima", "lat": "-12.050", "lon": "-77.050",
                     "localtime": "2024-11-05 19:30"},
        "current": {"observation_time": "07:30 PM", "temperature": 19, "weather_code": 116,
                    "weather_descriptions": ["Partly cloudy"], "wind_speed": 9, "wind_degree": 170,
                    "wind_dir": "S", "humidity": 78, "cloudcover": 50, "is_day": "no"}}


def _docs(spark, payloads):
    rows = [(i, f"landing/{i}.json", dt.datetime(2025, 1, 1, 0, i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "doc_id bigint, file_path string, landed_at timestamp_ntz, payload string")


def _lookup(spark):
    return spark.createDataFrame([("PE", "Peru", "Americas"), ("PE", "Peru", "Americas"), ("AF", "Afghanistan", "Asia")],
                                 "country_code string, country string, region string")


def test_example_document_flattens_to_the_expected_row(spark):
    docs = _docs(spark, [json.dumps(LIMA, indent=2)])
    enriched = W.enrich(W.parse_docs(docs), _lookup(spark))
    obs = W.observations(enriched).first()
    assert obs.atmosphere_id == "PEeru"
    assert obs.observation_time == dt.datetime(2024, 11, 5, 19, 30)
    assert (obs.temperature, obs.humidity, obs.wind_speed, obs.wind_degree) == ("19°C", "78%", "9 Km/hr", "170°")
    row = W.enriched_rows(enriched).first()
    assert (row.city, row.region) == ("Lima", "Americas")


def test_excluded_and_null_regions_are_dropped(spark):
    docs = []
    for region in ("Anhui", None, "Lima", "Ghazni"):
        d = json.loads(json.dumps(LIMA))
        d["location"]["region"] = region
        docs.append(json.dumps(d))
    enriched = W.enrich(W.parse_docs(_docs(spark, docs)), _lookup(spark))
    assert [r.doc_id for r in enriched.collect()] == [2]


def test_outcomes_cover_every_document(spark):
    error = {"success": False, "error": {"code": 611, "type": "request_failed", "info": "quota"}}
    unknown = json.loads(json.dumps(LIMA))
    unknown["location"]["country"] = "peru"
    payloads = [json.dumps(LIMA), json.dumps(error), json.dumps(LIMA)[:40], json.dumps(unknown), "[1, 2]"]
    parsed = W.parse_docs(_docs(spark, payloads))
    out = {r.doc_id: r.outcome for r in W.load_outcome(parsed, _lookup(spark)).collect()}
    assert out == {0: "loaded", 1: "error_response", 2: "malformed", 3: "unknown_country", 4: "malformed"}


def _clinical(spark, texts):
    rows = [(i, f"ccd_{i}.xml", dt.datetime(2025, 1, 1, 0, i), len(t), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, path string, modification_time timestamp_ntz, "
                                       "length bigint, content binary")


TABLE = ('<table><thead><tr><th>Name</th><th>Date</th><th>Status</th></tr></thead><tbody>'
         '<tr ID="1"><td>MRI scan</td><td></td><td>Completed</td></tr>'
         '<tr ID="2"><td>X-ray</td><td>17 Apr 2023 08:15</td><td>Active</td></tr></tbody></table>')
ADDR = ('<entry><procedure><performer><assignedEntity><Addr><id>1, 2,,n/a</id><Hospital>North</Hospital>'
        '<city>Salem</city><postalCode>01970</postalCode></Addr></assignedEntity></performer>'
        '<performer><assignedEntity><Addr><id>2</id><Hospital>South</Hospital></Addr></assignedEntity></performer>'
        '</procedure></entry><entry><act/></entry>')


def _doc(sections: str) -> bytes:
    return (f'<?xml version="1.0"?><document><component><structuredBody>{sections}'
            f'</structuredBody></component></document>').encode()


def _section(name: str, text: str, entries: str = "") -> str:
    return f'<component><section><code displayName="{name}"/><text><![CDATA[{text}]]></text>{entries}</section></component>'


def test_procedure_rows_keep_cells_aligned_and_one_child_is_an_array(spark):
    one = TABLE.replace('<tr ID="2"><td>X-ray</td><td>17 Apr 2023 08:15</td><td>Active</td></tr>', "")
    docs = _clinical(spark, [_doc(_section("MEDICATIONS", "none") + _section("HISTORY OF PROCEDURES", TABLE, ADDR)),
                             _doc(_section("HISTORY OF PROCEDURES", one))])
    rows = C.table_rows(C.sections(C.parse_clinical(docs))).orderBy("doc_id", "row_index").collect()
    assert [(r.doc_id, r.section_index, r.row_index, r.pid, r.name, r.proc_date, r.status) for r in rows] == [
        (0, 1, 0, 1, "MRI scan", None, "Completed"),
        (0, 1, 1, 2, "X-ray", dt.date(2023, 4, 17), "Active"),
        (1, 0, 0, 1, "MRI scan", None, "Completed")]


def test_address_items_and_performers_are_numbered(spark):
    docs = _clinical(spark, [_doc(_section("HISTORY OF PROCEDURES", TABLE, ADDR))])
    rows = C.addresses(C.parse_clinical(docs)).orderBy("performer_index", "item_index").collect()
    assert [(r.performer_index, r.item_index, r.pid, r.hospital, r.postal_code) for r in rows] == [
        (0, 0, 1, "North", "01970"), (0, 1, 2, "North", "01970"), (0, 2, None, "North", "01970"),
        (0, 3, None, "North", "01970"), (1, 0, 2, "South", None)]


def test_malformed_wrong_root_and_bad_bytes(spark):
    good = _doc(_section("HISTORY OF PROCEDURES", TABLE))
    bad_byte = good.replace(b"MRI scan", b"MRI sc\xffan")
    docs = _clinical(spark, [good[:-30], b"<other/>", bad_byte, b""])
    parsed = C.section_titles(C.parse_clinical(docs)).orderBy("doc_id").collect()
    assert [r.well_formed for r in parsed] == [False, False, True, False]
    assert parsed[0].sections is None and parsed[2].sections == ["HISTORY OF PROCEDURES"]
    text = C.parse_clinical(docs).where("doc_id = 2").first().text
    assert "MRI sc�an" in text


def test_only_one_json_object_counts_as_parsed(spark):
    # Texts around one object, made up to look almost right.
    one = '{"success": false}'
    cases = {one: True, f" {one}\n": True, '{"current": {"temperature": "mild"}}': True,
             f"{one} trailing": False, one + one: False, "{},{}": False, "{}],[{}": False, "{}]": False,
             "{}}": False, "[1]": False, "7": False, "": False}
    parsed = W.parse_docs(_docs(spark, list(cases))).orderBy("doc_id").collect()
    assert {r.payload: r.parsed for r in parsed} == cases
    assert all((r.doc is not None) == r.parsed for r in parsed)


def test_only_one_document_element_is_well_formed(spark):
    # Prologs, comments and left-over content around one document, made up for the test.
    doc = "<document><component/></document>"
    cases = {doc: True, f"\ufeff<?xml version='1.0'?>\n{doc}\n<!-- </document> end -->\n": True,
             f"<!DOCTYPE document [<!ELEMENT component EMPTY>]>{doc}": True, f"<!-- first -->{doc}": True,
             "<document/>": True, doc + doc: False, f"{doc}<other/>": False, f"{doc} text": False,
             f" <?xml version='1.0'?>{doc}": False, "<document/><document/>": False, doc[:-3]: False}
    parsed = C.parse_clinical(_clinical(spark, [c.encode() for c in cases])).orderBy("doc_id").collect()
    assert {r.text: r.well_formed for r in parsed} == cases


def test_titles_and_cells_keep_their_spaces(spark):
    docs = _clinical(spark, [_doc(_section(" HISTORY OF PROCEDURES", TABLE)),
                             _doc(_section("HISTORY OF PROCEDURES", TABLE.replace("MRI scan", " MRI scan ")))])
    parsed = C.parse_clinical(docs)
    assert [r.doc_id for r in C.sections(parsed).collect()] == [1]
    assert C.table_rows(C.sections(parsed)).orderBy("row_index").first().name == " MRI scan "


def test_recent_counts_exclude_the_day_three_months_before(spark):
    procs = spark.createDataFrame([(1, dt.date(2024, 10, 1)), (2, dt.date(2024, 10, 2)), (3, dt.date(2025, 1, 1)),
                                   (4, None), (5, dt.date(2025, 1, 2))], "pid bigint, proc_date date")
    addrs = spark.createDataFrame([(1, "A"), (2, "A"), (3, None), (3, "B"), (4, "A"), (5, "A")],
                                  "pid bigint, hospital string")
    out = {r.hospital: r.procedures for r in recent_counts(procs, addrs, "2025-01-01").collect()}
    assert out == {"A": 1, None: 1, "B": 1}


def test_local_clock_ignores_the_session_time_zone(spark):
    from riverbed.functions.time import date_plus_clock

    df = spark.createDataFrame([("2025-03-09 02:30", "02:30 AM"), ("2025-04-26 13:00", "01:00 PM"),
                                ("2025-04-26 00:00", "12:00 AM"), ("2025-02-30 10:00", "10:00 AM"),
                                ("2025-04-26", "1:00 PM"), (None, "01:00 PM")], "l string, c string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(date_plus_clock(F.col("l"), F.col("c"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 4, 26, 13, 0), dt.datetime(2025, 4, 26, 0, 0),
                   None, None, None]
