"""Readers of landed files and generic projections.  The documents are made up for the
tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from riverbed.operators import weather as W
from riverbed.sources.documents import WEATHER_SCHEMA, read_json_docs, read_text_files

DOC = {"request": {"query": "Lima, Peru"},
       "location": {"country": "Peru", "region": "Lima", "lat": "-12.05", "lon": "-77.05",
                    "localtime": "2024-11-05 19:30"},
       "current": {"observation_time": "07:30 PM", "temperature": 19, "weather_code": 116,
                   "weather_descriptions": ["Partly cloudy"], "wind_speed": 9, "humidity": 78}}


def _land(folder, docs):
    os.makedirs(folder, exist_ok=True)
    for i, text in enumerate(docs):
        with open(os.path.join(folder, f"doc_{i}.json"), "w") as fh:
            fh.write(text)


def test_json_files_read_with_a_declared_schema(spark, tmp_path):
    folder = str(tmp_path / "landing")
    _land(folder, [json.dumps(DOC, indent=2), json.dumps(DOC)[:30]])
    docs = read_json_docs(spark, folder, WEATHER_SCHEMA)
    ok = docs.where(F.col("_corrupt_record").isNull()).collect()
    assert len(ok) == 1 and ok[0].location.country == "Peru"
    listing = read_text_files(spark, folder)
    parsed = {r.file_path.rsplit("/", 1)[-1]: r.parsed
              for r in W.parse_docs(listing.withColumn("doc_id", F.lit(0))).collect()}
    assert parsed == {"doc_0.json": True, "doc_1.json": False}


def _procedure_file(status: str) -> str:
    """A made-up clinical document with one procedure."""
    table = f'<table><thead/><tbody><tr ID="1"><td>MRI</td><td>17 Apr 2023</td><td>{status}</td></tr></tbody></table>'
    return ('<document><component><structuredBody><component><section><code displayName="HISTORY OF PROCEDURES"/>'
            f'<text><![CDATA[{table}]]></text></section></component></structuredBody></component></document>')


def test_inferred_schema_starts_a_file_stream(spark, tmp_path):
    from riverbed.sources.documents import ddl, infer_json_schema

    folder, out = str(tmp_path / "landing"), str(tmp_path / "out")
    error = {"success": False, "error": {"code": 611, "some info": None}}
    _land(folder, [json.dumps(DOC, indent=2), json.dumps(error), "{broken"])
    schema, documents = infer_json_schema(read_text_files(spark, folder))
    assert documents == 2 and schema["error"].dataType["some info"].dataType.simpleString() == "string"
    stream = spark.readStream.schema(ddl(spark, schema)).option("multiLine", True).json(folder)
    stream.select("location.country", "error.code").writeStream.format("parquet").option("path", out) \
        .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start().awaitTermination()
    got = {tuple(r) for r in spark.read.parquet(out).collect()}
    assert got == {("Peru", None), (None, 611), (None, None)}


def test_xml_schema_is_inferred_from_texts(spark):
    from riverbed.sources.documents import infer_xml_schema

    docs = spark.createDataFrame([("<document><a>1</a></document>",), (None,), ("<document><b>x</b></document>",)],
                                 "text string")
    assert infer_xml_schema(docs).simpleString() == "struct<a:bigint,b:string>"
