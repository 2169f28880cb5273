"""Decoding topic messages: validation, typed purchase records, raw lines, browse events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow.functions.payload import json_object_map, last_value, parse_transaction_payload
from tallyflow.functions.timestamps import from_epoch_millis
from tallyflow.functions.text import utf8_text
from tallyflow.schema import TRANSACTION


def raw_lines(messages: DataFrame) -> DataFrame:
    """The raw job's transform: each value as UTF-8 text, invalid bytes as U+FFFD."""
    return messages.select("partition", "offset", utf8_text("value").alias("line"))


def parse_transactions(messages: DataFrame, schema: StructType = TRANSACTION) -> DataFrame:
    """Messages with ``error``, ``null_record`` and the schema's typed fields added."""
    return parse_transaction_payload(messages, "value", schema)


def validate_transactions(messages: DataFrame) -> DataFrame:
    """One row per input message: its first validation error (or null) and null_record."""
    parsed = parse_transactions(messages.select("partition", "offset", "value"))
    return parsed.select("partition", "offset", "error", "null_record")


def accepted(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed frame that decode to a purchase record."""
    return parsed.where(F.col("error").isNull() & ~F.col("null_record"))


def rejected(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed frame that fail validation."""
    return parsed.where(F.col("error").isNotNull())


def decode_transactions(
    messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"), schema: StructType = TRANSACTION
) -> DataFrame:
    """Accepted messages as typed purchase records, with the ``keep`` envelope columns first."""
    parsed = parse_transactions(messages, schema)
    return accepted(parsed).select(*keep, *schema.fieldNames())


def decode_activity(messages: DataFrame) -> DataFrame:
    """Browse events as typed rows; values that are not a JSON object give no row.

    Each value is a JSON object with keys event, customerId, productId and at
    (epoch milliseconds).  Strings are kept unchanged, a missing key gives
    null, and ``event_time`` is ``at`` as a timestamp when it is a JSON
    integer, else null.  The payload is parsed once.
    """
    text = F.col("value").cast("string")
    parsed = F.when(F.is_valid_utf8(text), json_object_map(text))
    staged = messages.select(
        "partition", "offset", F.inline(F.array(F.struct(F.map_entries(parsed).alias("entries"))))
    ).where(F.col("entries").isNotNull())
    entries = F.col("entries")
    at = last_value(entries, "at")
    millis = F.when(
        F.schema_of_variant(at).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
        F.try_variant_get(at, "$", "bigint"),
    )

    def text_of(key: str) -> F.Column:
        return F.try_variant_get(last_value(entries, key), "$", "string")

    return staged.select(
        "partition",
        "offset",
        text_of("event").alias("event"),
        text_of("customerId").alias("customerId"),
        text_of("productId").alias("productId"),
        from_epoch_millis(millis).alias("event_time"),
    )
