"""Feed message codec as column expressions.

A data message is a JSON object with the keys name, origin, destination, time,
link, position, spacing and speed. Strings are taken only from JSON strings and
numbers only from JSON numbers; anything else (or a missing key) decodes to null.
A start marker is a valid message whose name is the string ``"null"``.

Decoding stays in the JVM: ``try_parse_json`` builds a variant once per record and
each field is read from it, so no Python runs per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import format_wire_time, parse_wire_time
from roadpulse.schemas import MESSAGE_FIELDS, MESSAGE_NUMBER_FIELDS, MESSAGE_STRING_FIELDS

# The name a start marker carries, and the text its other fields carry.
MARKER_NAME = "null"

# Record kinds reported by the classifier.
KIND_MARKER = "marker"
KIND_DATA = "data"
KIND_INVALID = "invalid"

# Variant type names of JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
# Array element that marks the end of a text.
_END = "#end"
# A JSON text that is one object: optional white space, braces at both ends.
_OBJECT_SHAPE = r"^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value) -> Column:
    """Message bytes as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_object(text) -> Column:
    """Variant of the text when it is exactly one JSON object, else null.

    The parser stops after the first value and ignores what follows, so the text is
    read as the first of two array elements: the second is found in its place only
    if the object is all there is before it."""
    t = _col(text)
    both = F.when(t.rlike(_OBJECT_SHAPE), F.try_parse_json(F.concat(F.lit("["), t, F.lit(f',"{_END}"]'))))
    alone = (F.try_variant_get(both, "$[1]", "string") == _END) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(both, "$[0]", "variant"))


def _typed_string(field: Column) -> Column:
    """A variant field as a string when it holds a JSON string, else null."""
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(field, "$", "string"))


def _typed_number(field: Column) -> Column:
    """A variant field as a 32-bit float when it holds a JSON number, else null
    (read as a double first, then rounded once to float)."""
    is_number = F.schema_of_variant(field).rlike(_NUMBER_TYPES)
    return F.when(is_number, F.variant_get(field, "$", "double").cast("float"))


# The message object as a struct of untyped (variant) fields: one cast per
# record splits the object; each small field is then type-checked on its own.
_FIELDS_OF_VARIANTS = "struct<" + ",".join(f"{k}:variant" for k in MESSAGE_FIELDS) + ">"


def decode_payload(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded message columns to a frame of raw records.

    Added columns: ``text``, ``is_json``, ``name``, ``origin``, ``destination``,
    ``time_text``, ``time`` (timestamp_ntz), ``link``, ``position``, ``spacing``,
    ``speed``, ``valid`` and ``kind`` (marker, data or invalid).

    An object that repeats a key is valid JSON, and its last value counts. Spark's
    parser takes it only if the session allows repeated keys, so this is set here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    with_obj = df.withColumn("text", payload_text(value_col)).withColumn("_obj", parse_object("text"))
    # The fields are produced by a generator over a one-element array. Filters
    # on decoded columns (kind, time, ...) then stop above the generator instead
    # of being pushed below it with the parse inlined into every predicate, so
    # each payload is parsed exactly once.
    parts = F.try_variant_get(F.col("_obj"), "$", _FIELDS_OF_VARIANTS)
    split = with_obj.select(*df.columns, "text", F.inline(F.array(F.struct(
        F.col("_obj").isNotNull().alias("is_json"), parts.alias("_f")
    ))))
    fields = {k: _typed_string(F.col(f"_f.{k}")) for k in MESSAGE_STRING_FIELDS}
    fields.update({k: _typed_number(F.col(f"_f.{k}")) for k in MESSAGE_NUMBER_FIELDS})
    fields["time_text"] = fields.pop("time")
    decoded = split.select(*df.columns, "text", "is_json", *[c.alias(k) for k, c in fields.items()])
    decoded = decoded.withColumn("time", parse_wire_time("time_text"))
    valid = F.col("is_json") & F.col("time").isNotNull()
    kind = (
        F.when(~valid, F.lit(KIND_INVALID))
        .when(F.col("name") == MARKER_NAME, F.lit(KIND_MARKER))
        .otherwise(F.lit(KIND_DATA))
    )
    return decoded.withColumns({"valid": valid, "kind": kind})


def encode_message(
    name="name",
    origin="origin",
    destination="destination",
    time="time",
    link="link",
    position="position",
    spacing="spacing",
    speed="speed",
) -> Column:
    """One JSON object per row with all eight keys; nulls are written as JSON
    null and the time in wire format."""
    cols = [name, origin, destination, format_wire_time(time), link, position, spacing, speed]
    struct = F.struct(*[_col(c).alias(k) for c, k in zip(cols, MESSAGE_FIELDS)])
    return F.to_json(struct, {"ignoreNullFields": "false"})


def encode_marker(start) -> Column:
    """The start marker: the run start as time, the string "null" elsewhere."""
    values = {k: F.lit(MARKER_NAME) for k in MESSAGE_FIELDS}
    values["time"] = format_wire_time(start)
    struct = F.struct(*[values[k].alias(k) for k in MESSAGE_FIELDS])
    return F.to_json(struct)
