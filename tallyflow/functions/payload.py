"""Strict JSON binding of a message value to the 12-field purchase record.

Callers may pass another schema: its field names are the known keys, and each
field's type (string, double, int or timestamp) decides which rules it follows.

The payload is parsed once per message into a map from each top-level key to a
VARIANT value.  Repeated keys stay in the map in arrival order, so the last one
can be picked; unknown keys are visible as map keys; and the VARIANT keeps the
JSON type of each value, which is what the coercion rules depend on.

Rules, in the order errors are checked:

* ``empty``: the value is null (a tombstone) or has zero bytes.
* ``malformed``: the bytes are not valid UTF-8, or the text does not begin
  (after blanks) with a complete, strictly double-quoted JSON object.  The JSON
  literal ``null`` is not an error: it is a *null record* that yields no row.
  Text after the object is ignored.
* ``unknown_field``: a top-level key is not one of the schema's field names,
  compared case-sensitively.
* ``bad_value``: a string field holds an object or array; a number field holds
  anything but a JSON number or numeric text; the quantity is outside the
  32-bit range after truncation; transactionDate is neither an integer
  (epoch milliseconds) nor ISO-8601 date-time text with 'T'.

Coercions of accepted values: a string field keeps a JSON string unchanged and
takes any other scalar as the text written in the message; numbers accept numeric text; the quantity is
truncated toward zero; a missing or null number becomes 0 and a missing or null
string or date becomes null; dates are truncated to milliseconds, with UTC
assumed when the text has no zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.timestamps import from_epoch_millis, parse_iso_date_time
from tallyflow.schema import TRANSACTION

# Strict JSON: no single quotes and no NaN/Infinity tokens.  Unquoted names,
# comments, leading zeros and raw control characters are off by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Numeric text accepted for number fields, after trimming blanks.
NUMERIC_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# The value is the JSON literal null, possibly surrounded by blanks or followed
# by text that is ignored.
NULL_LITERAL = r"(?s)^[ \t\r\n]*null([ \t\r\n,:\[\]{}\"].*)?$"

_INT_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_KINDS = ("DOUBLE", "FLOAT")


def json_object_map(text: Column) -> Column:
    """Parse text to MAP<STRING, VARIANT>; null unless it starts with a JSON object."""
    return F.from_json(text, "MAP<STRING, VARIANT>", STRICT_JSON)


def last_value(entries: Column, key: str) -> Column:
    """Value of the last entry with this key in an array of map entries."""
    hits = F.filter(entries, lambda e: e["key"] == F.lit(key))
    return F.try_element_at(hits, F.lit(-1))["value"]


def field_value(parsed: Column, entries: Column, has_repeats: Column, key: str) -> Column:
    """Value of ``key``, the last one when the object repeats a key.

    A direct map lookup (compiled code) serves the usual payload; only payloads
    that repeat a key pay for scanning all entries.
    """
    return F.when(has_repeats, last_value(entries, key)).otherwise(F.try_element_at(parsed, F.lit(key)))


def _is_number_kind(kind: Column) -> Column:
    return kind.isin(*_INT_KINDS, *_FLOAT_KINDS) | kind.startswith("DECIMAL")


def _is_absent(v: Column, kind: Column) -> Column:
    return v.isNull() | (kind == F.lit("VOID"))


def _number_as_written(text: Column, key: str, v: Column) -> Column:
    """The digits that the message has for a number, such as ``1.10``, which parsing would respell.

    A quoted key followed by a colon cannot occur inside a JSON string, where its
    quotes are escaped.  Of several, the last one that has the parsed value counts.
    """
    written = F.regexp_extract_all(text, F.lit(rf'"{re.escape(key)}"\s*:\s*(-?\d[\d.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda w: w.try_cast("double") == F.try_variant_get(v, "$", "double"))
    return F.try_element_at(same, F.lit(-1))


def _string_parts(v: Column, kind: Column, text: Column, key: str) -> tuple[Column, Column]:
    bad = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    plain = F.try_variant_get(v, "$", "string")
    value = F.when(_is_number_kind(kind), F.coalesce(_number_as_written(text, key, v), plain)).when(~bad, plain)
    return value, bad


def _number_parts(v: Column, kind: Column) -> tuple[Column, Column]:
    text = F.trim(F.try_variant_get(v, "$", "string"))
    as_text = (kind == F.lit("STRING")) & text.rlike(NUMERIC_TEXT)
    value = (
        F.when(_is_absent(v, kind), F.lit(0.0))
        .when(_is_number_kind(kind), F.try_variant_get(v, "$", "double"))
        .when(as_text, text.try_cast("double"))
    )
    return value, value.isNull()


def _quantity_parts(v: Column, kind: Column) -> tuple[Column, Column]:
    number, bad = _number_parts(v, kind)
    in_range = (number > F.lit(-2147483649.0)) & (number < F.lit(2147483648.0))
    value = F.when(~bad & in_range, number.try_cast("int"))
    return value, value.isNull()


def _date_parts(v: Column, kind: Column) -> tuple[Column, Column]:
    millis = F.when(kind.isin(*_INT_KINDS), F.try_variant_get(v, "$", "bigint"))
    text = F.when(kind == F.lit("STRING"), F.try_variant_get(v, "$", "string"))
    value = F.when(millis.isNotNull(), from_epoch_millis(millis)).when(
        text.isNotNull(), parse_iso_date_time(text)
    )
    bad = ~_is_absent(v, kind) & value.isNull()
    return value, bad


def _field_parts(field: T.StructField, v: Column, kind: Column, text: Column) -> tuple[Column, Column]:
    if isinstance(field.dataType, T.StringType):
        return _string_parts(v, kind, text, field.name)
    rules = {T.DoubleType: _number_parts, T.IntegerType: _quantity_parts, T.TimestampType: _date_parts}
    if type(field.dataType) not in rules:
        raise ValueError(f"{field.name}: a field is a string, double, int or timestamp, not {field.dataType}")
    return rules[type(field.dataType)](v, kind)


def parse_transaction_payload(df: DataFrame, value: str = "value", schema: T.StructType = TRANSACTION) -> DataFrame:
    """Add ``error``, ``null_record`` and the schema's typed fields to a message frame.

    ``value`` names a BINARY (or STRING) payload column.  All input columns are
    kept.  Works on batch and streaming frames alike.

    The stages are plain projections: Catalyst keeps each one separate because
    its expensive columns (the parsed map, the per-field values and JSON kinds)
    are read more than once above it, so the payload is parsed exactly once.
    The result passes through one generator at the end, which stops a later
    filter on the decoded columns from being pushed below it (a pushed-down
    filter would repeat the whole decode inside the filter).  Filters on the
    envelope columns still reach the scan.
    """
    fields = schema.fieldNames()
    raw = F.col(value)
    text = raw.cast("string")
    empty = raw.isNull() | (F.octet_length(raw) == 0)
    utf8_ok = F.is_valid_utf8(text)
    null_record = ~empty & utf8_ok & text.rlike(NULL_LITERAL)
    parsed = F.when(~empty & utf8_ok & ~null_record, json_object_map(text))
    staged = df.select(
        "*", empty.alias("_empty"), utf8_ok.alias("_utf8"), null_record.alias("_null_record"), parsed.alias("_map")
    )

    parsed_map = F.col("_map")
    keys = F.map_keys(parsed_map)
    known = F.array(*[F.lit(f) for f in fields])
    unknown = F.when(parsed_map.isNotNull(), F.size(F.array_except(keys, known)) > 0)
    has_repeats = F.size(keys) != F.size(F.array_distinct(keys))
    staged = staged.select("*", unknown.alias("_unknown"), has_repeats.alias("_repeats"))

    entries = F.map_entries(parsed_map)
    raws = [field_value(parsed_map, entries, F.col("_repeats"), f).alias(f"_v_{f}") for f in fields]
    staged = staged.select("*", *raws).drop("_map")
    staged = staged.select("*", *[F.schema_of_variant(F.col(f"_v_{f}")).alias(f"_k_{f}") for f in fields])

    values, bads = [], []
    for field in schema.fields:
        f = field.name
        val, bad = _field_parts(field, F.col(f"_v_{f}"), F.col(f"_k_{f}"), text)
        values.append(val.alias(f"_t_{f}"))
        bads.append(F.coalesce(bad, F.lit(False)))
    any_bad = bads[0]
    for b in bads[1:]:
        any_bad = any_bad | b
    staged = staged.select("*", any_bad.alias("_bad"), *values)

    error = (
        F.when(F.col("_empty"), F.lit("empty"))
        .when(~F.col("_utf8"), F.lit("malformed"))
        .when(F.col("_null_record"), F.lit(None).cast("string"))
        .when(F.col("_unknown").isNull(), F.lit("malformed"))
        .when(F.col("_unknown"), F.lit("unknown_field"))
        .when(F.col("_bad"), F.lit("bad_value"))
    )
    accepted = error.isNull() & ~F.col("_null_record")
    decoded = F.struct(
        error.alias("error"),
        F.col("_null_record").alias("null_record"),
        *[F.when(accepted, F.col(f"_t_{f}")).alias(f) for f in fields],
    )
    return staged.select(*df.columns, F.inline(F.array(decoded)))
