"""Schemas inferred over documents and frozen for streams.  All documents are made up."""

from __future__ import annotations

import json
from collections import defaultdict

from riverbed.sources.documents import flat_leaves, infer_json_schema, leaf_fields, parse_json_payload

TEXTS = ['{"a": 1, "A": "x", "b": {"c": 1.5, "d.e": null, "f": []}}', '{"a": 2, "b": {"c": 3}, "mixed": {"x": 1}}',
         '{"a": null, "b": null, "mixed": 5, "t": true, "whole": 5.0}', '{"b": {"f": [1, "x"]}, "big": 9223372036854775808, "none": null}',
         '{"a": 7, "a": 8}', '{"e": {}, "exp": 1e2, "mixed": null}', '{"a": 1} {"a": 2}', '{"a": ', "[1]", "", "5", None]


def _fields(texts):
    """Type and fill per path, by Python's own reader."""
    kinds, fill = defaultdict(set), defaultdict(int)

    def kind(v):
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, int):
            return "bigint" if -2**63 <= v < 2**63 else "double"
        return {float: "double", str: "string", list: "array", dict: "object"}[type(v)]

    def walk(value, path):
        for name, v in value.items():
            kinds[path + name] |= {kind(v)} if v is not None else set()
            fill[path + name] += v is not None
            if isinstance(v, dict):
                walk(v, f"{path}{name}.")

    for text in texts:
        try:
            value = json.loads(text or "")
        except ValueError:
            continue
        if isinstance(value, dict):
            walk(value, "")
    out = {}
    for path, found in kinds.items():
        above = [path[:i] for i, c in enumerate(path) if c == "."]
        if found != {"object"} and all(kinds.get(a, {"object"}) == {"object"} for a in above):
            one = "double" if found == {"bigint", "double"} else found.pop() if len(found) == 1 else "string"
            out[path] = (one, fill[path])
    return out


def test_a_schema_from_small_numbers_reads_large_ones(spark):
    small = spark.createDataFrame([('{"t": 1.5, "n": 3}',)], "payload string")
    schema, documents = infer_json_schema(small)
    assert documents == 1 and leaf_fields(schema) == [("n", "bigint"), ("t", "double")]
    later = spark.createDataFrame([('{"t": 23.5, "n": 1}',), ('{"t": 0.25}',)], "payload string")
    rows = flat_leaves(parse_json_payload(later, schema=schema), "doc").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 23.5), (None, 0.25)]
    assert infer_json_schema(small.limit(0)) == (type(schema)([]), 0)
