"""Nested documents: weather JSON responses and clinical XML files.

Both arrive as one document per file.  A listing of landed files (path, arrival time,
payload or bytes) is parsed with a declared schema, so no inference pass is needed and
the same plan serves batch and streaming.
"""

from __future__ import annotations

import json
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.text import utf8_text

S = T.StringType()
L = T.LongType()
CORRUPT = "_corrupt_record"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Declared schema of one weather-service response: request, location and current
# observation, or an error object.
WEATHER_SCHEMA = _struct(
    ("request", _struct(("type", S), ("query", S), ("language", S), ("unit", S))),
    ("location", _struct(("country", S), ("region", S), ("lat", S), ("lon", S), ("localtime", S))),
    ("current", _struct(("observation_time", S), ("temperature", L), ("weather_code", L),
                        ("weather_descriptions", T.ArrayType(S)), ("wind_speed", L),
                        ("wind_degree", L), ("wind_dir", S), ("humidity", L),
                        ("cloudcover", L), ("is_day", S))),
    ("success", T.BooleanType()),
    ("error", _struct(("code", L), ("type", S), ("info", S))),
    (CORRUPT, S),
)

# Listing of landed weather files, as a file source hands them over.
WEATHER_LISTING_SCHEMA = _struct(("doc_id", L), ("file_path", S),
                                 ("landed_at", T.TimestampNTZType()), ("payload", S))

# Declared schema of a clinical document (root element <document>).  Repeating elements
# are arrays, so one child and many children have the same shape; section text is kept
# as a string, which keeps the embedded table markup.
_ADDR = _struct(("id", S), ("Hospital", S), ("streetAddressLine", S), ("city", S),
                ("state", S), ("country", S), ("postalCode", S))
_PERFORMER = _struct(("assignedEntity", _struct(("Addr", _ADDR))))
_ENTRY = _struct(("procedure", _struct(("performer", T.ArrayType(_PERFORMER)))))
_SECTION = _struct(("code", _struct(("_displayName", S))), ("text", S),
                   ("entry", T.ArrayType(_ENTRY)))
CLINICAL_SCHEMA = _struct(
    ("component", _struct(("structuredBody", _struct(
        ("component", T.ArrayType(_struct(("section", _SECTION))))))),),
    (CORRUPT, S),
)

# The table embedded in a procedure section: header, then body rows with an ID
# attribute and cells.
PROCEDURE_TABLE_SCHEMA = _struct(
    ("thead", S),
    ("tbody", _struct(("tr", T.ArrayType(_struct(("_ID", S), ("td", T.ArrayType(S))))),)),
    (CORRUPT, S),
)

# Schema of a binary file listing, as ``format("binaryFile")`` returns it.
BINARY_LISTING_SCHEMA = _struct(("path", S), ("modificationTime", T.TimestampType()),
                                ("length", L), ("content", T.BinaryType()))

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "ignoreSurroundingSpaces": "false"}
#: Name of the member that closes the outer object in the JSON check; no payload has it.
_AFTER = "end of the only member"


def parse_once(df: DataFrame, parse: Column, out: str) -> DataFrame:
    """Add the parse result as column ``out``, computed exactly once per row.

    The parse is emitted by a one-element generator.  Filters on parsed fields then stay
    above it; a plain projection would let the optimizer push each filter below it and
    repeat the parse inside every predicate that reads a field.
    """
    return df.select("*", F.inline(F.array(F.struct(parse.alias(out)))))


def is_json_object(text: Column) -> Column:
    """True when the text is one valid JSON object with nothing but white space around it.

    The text becomes a member of an outer object.  Only if it is a single value does that
    object have exactly the two members put there; anything left over breaks it or adds one.
    """
    outer = F.concat(F.lit('{"only":'), text, F.lit(f',"{_AFTER}":0}}'))
    members = F.json_object_keys(outer)
    return F.regexp_like(text, F.lit(r"^\s*\{")) & F.coalesce(
        members == F.array(F.lit("only"), F.lit(_AFTER)), F.lit(False))


def parse_json_payload(df: DataFrame, payload: str = "payload", schema: T.StructType = WEATHER_SCHEMA,
                       out: str = "doc") -> DataFrame:
    """Parse a JSON text column with a declared schema into struct ``out`` and flag
    ``parsed``: the text is one valid JSON object.

    A type mismatch in one field only nulls that field.  The text is parsed once, as a member of
    an outer object, which shows whether anything else stands beside it.
    """
    outer = F.concat(F.lit('{"only":'), F.col(payload), F.lit(f',"{_AFTER}":{{}}}}'))
    members = F.from_json(outer, T.MapType(S, schema), _JSON_OPTIONS)
    parsed, value = parse_once(df, members, "_parse"), F.get(F.map_values("_parse"), 0)
    valid = (F.map_keys("_parse") == F.array(F.lit("only"), F.lit(_AFTER))) & value.isNotNull()
    return parsed.select(*df.columns, F.when(valid, value).alias(out), F.coalesce(valid, F.lit(False)).alias("parsed"))


def infer_json_schema(docs: DataFrame, payload: str = "payload") -> tuple[T.StructType, int]:
    """One schema for all texts that are a JSON object, and how many those are.

    It is found in one distributed aggregation and holds later documents of the same kind: a
    field is a bigint only if all its numbers are written as whole ones, else a double; fields
    whose values are of several kinds, or all null, are strings.  Of a repeated key the last
    counts.  Pass the schema, or its DDL text (``ddl``), to a file stream.
    """
    conf, repeated = docs.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(repeated, None)
    conf.set(repeated, "true")
    try:  # The setting is read when the expression is analysed.
        objects = docs.where(is_json_object(F.col(payload))).select(F.parse_json(payload).alias("v"))
        found, documents = objects.agg(F.schema_of_variant_agg("v"), F.count("*")).first()
    finally:
        conf.unset(repeated) if before is None else conf.set(repeated, before)
    if not documents:
        return T.StructType([]), 0
    # Names in back quotes stay as they are; between them, type names become Spark's own.
    parts = found.split("`")
    parts[::2] = [re.sub(r"DECIMAL\(\d+, ?\d+\)", "DOUBLE", p).replace("OBJECT<", "STRUCT<").replace("VOID", "STRING")
                  .replace("VARIANT", "STRING") for p in parts[::2]]
    return T.DataType.fromDDL("`".join(parts)), documents


def frozen_schema(docs: DataFrame, path: str, payload: str = "payload") -> T.StructType:
    """The schema stored at ``path``; if there is none yet, it is inferred over ``docs`` and stored, so
    that every later stream reads by the same one."""
    spark = docs.sparkSession
    try:
        text = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    except AnalysisException:
        text = infer_json_schema(docs, payload)[0].json()
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    return T.StructType.fromJson(json.loads(text))


_KINDS = {T.LongType: "bigint", T.DoubleType: "double", T.BooleanType: "boolean", T.StringType: "string", T.ArrayType: "array"}


def leaf_fields(schema: T.StructType, above: str = "") -> list[tuple[str, str]]:
    """Path and kind of every field that isn't an object, in the order of the schema."""
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            out += leaf_fields(f.dataType, f"{above}{f.name}.")
        else:
            out.append((above + f.name, _KINDS[type(f.dataType)]))
    return out


def flat_leaves(df: DataFrame, column: str) -> DataFrame:
    """The fields that ``leaf_fields`` lists, as columns ``f0``, ``f1`` and so on.  Objects are opened level by
    level and by place, so names may hold dots or differ in case only."""
    df = df.select(column)
    while True:
        names = [f"f{i}" for i in range(len(df.columns))]
        df = df.toDF(*names)
        nested = [isinstance(f.dataType, T.StructType) for f in df.schema.fields]
        if not any(nested):
            return df
        df = df.select(*[f"{n}.*" if opened else n for n, opened in zip(names, nested)])


def ddl(spark: SparkSession, schema: T.StructType) -> str:
    """The schema as text that Spark's readers take."""
    return spark._jvm.org.apache.spark.sql.types.DataType.fromJson(schema.json()).toDDL()


def read_json_docs(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder or glob of multi-line JSON files, one document per file.

    With no schema the reader infers one over all files (a full pass); pass
    ``WEATHER_SCHEMA`` or a frozen schema to skip it.
    """
    reader = spark.read.option("multiLine", True).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema).option("columnNameOfCorruptRecord", CORRUPT)
    return reader.json(path)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed text files as a listing (file_path, landed_at, payload): one row per file."""
    df = spark.read.text(path, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
                     F.col("value").alias("payload"))


def decode_xml_text(df: DataFrame, content: str = "content", out: str = "text") -> DataFrame:
    """Decode file bytes to text, replacing malformed UTF-8."""
    return df.withColumn(out, utf8_text(F.col(content)))


#: What may stand before and after the root element: white space, comments, instructions.
_XML_MISC = r"(?:\s+|<!--[\s\S]*?-->|<\?(?!xml\s)[\s\S]*?\?>)*+"
#: Byte-order mark, XML declaration and document type, which may only open a document.
_XML_PROLOG = (r"^\uFEFF?(?:<\?xml\s[^>]*\?>)?" + _XML_MISC
               + r"(?:<!DOCTYPE[^>\[]*(?:\[[^\]]*\]\s*)?>" + _XML_MISC + ")?")


def parse_xml_text(df: DataFrame, schema: T.StructType = CLINICAL_SCHEMA, text: str = "text",
                   root: str = "document", out: str = "doc") -> DataFrame:
    """Parse XML text with a declared schema into struct ``out`` and flag ``well_formed``:
    one well-formed document whose root element is ``root``.  Malformed documents keep
    ``out`` null; their text stays available for a corrupt-record output.

    The document is parsed inside an outer element, which shows a second root.  Spaces in
    values and attributes are kept.
    """
    fields = T.StructType([f for f in schema.fields if f.name != CORRUPT])
    outer = _struct((root, T.ArrayType(fields)), (CORRUPT, S))
    body = F.regexp_replace(F.col(text), _XML_PROLOG, "")
    alone = F.regexp_like(body, F.lit(f"^<{root}[\\s/>]")) & F.regexp_like(
        body, F.lit(f"(?:</{root}\\s*>|^<{root}[^<>]*/>){_XML_MISC}$"))
    parsed = F.from_xml(F.concat(F.lit("<outer>"), body, F.lit("</outer>")), outer, _XML_OPTIONS)
    df = parse_once(df, F.struct(parsed.alias("outer"), alone.alias("alone")), "_parse")
    roots = F.col(f"_parse.outer.{root}")
    ok = F.col("_parse.alone") & F.col(f"_parse.outer.{CORRUPT}").isNull() & (F.size(roots) == 1)
    return df.select("*", F.coalesce(ok, F.lit(False)).alias("well_formed")).select(
        "*", F.when(F.col("well_formed"), F.get(roots, 0)).alias(out)).drop("_parse")


def infer_xml_schema(docs: DataFrame, text: str = "text", row_tag: str = "document") -> T.StructType:
    """The schema that Spark's XML reader infers over all texts."""
    spark = docs.sparkSession
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    strings = getattr(docs.select(text).dropna()._jdf, "as")(encoder)
    schema = spark._jsparkSession.read().option("rowTag", row_tag).xml(strings).schema()
    return T.StructType.fromJson(json.loads(schema.json()))
