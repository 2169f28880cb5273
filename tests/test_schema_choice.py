"""Decoding with a chosen schema, number text, and dates far ahead."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import rows_of_spark, same_rows
from tallyflow.operators.current import canonical_json
from tallyflow.operators.decode import decode_transactions
from tallyflow.plans import batch
from tallyflow.schema import TRANSACTION, TRANSACTION_TEXT_CURRENCY


def test_currency_as_text(spark):
    # Payloads made up for this test.
    values = [
        b'{"currency": "USD"}',
        b'{"currency": 1.10, "name": 1e5}',
        b'{"currency": 7.0, "currency": 978.0}',
        b'{"name": "\\"currency\\": 5.0", "currency": 840}',
        b'{"currency": null}',
        b'{"currency": {"code": 1}}',
    ]
    rows = [(0, offset, value) for offset, value in enumerate(values)]
    messages = spark.createDataFrame(rows, "partition int, offset long, value binary")
    decoded = decode_transactions(messages, schema=TRANSACTION_TEXT_CURRENCY).collect()
    assert {r["offset"]: (r["currency"], r["name"]) for r in decoded} == {
        0: ("USD", None), 1: ("1.10", "1e5"), 2: ("978.0", None), 3: ("840", '"currency": 5.0'), 4: (None, None)}
    assert {r["offset"] for r in decode_transactions(messages).collect()} == {1, 2, 3, 4}


def test_text_currency_only_adds_messages(spark, small):
    numeric = batch.decode_with_schema(spark, small, TRANSACTION).drop("currency")
    text = batch.decode_with_schema(spark, small).join(numeric, ["partition", "offset"], "left_semi").drop("currency")
    assert same_rows(rows_of_spark(text), rows_of_spark(numeric))


def test_dates_beyond_year_9999_survive_canonical_json(spark):
    # Microseconds sent as milliseconds, made up for this test.
    sent = spark.createDataFrame([(0, 0, b'{"transactionDate": 1704067200123456}')], "partition int, offset long, value binary")
    first = decode_transactions(sent)
    again = decode_transactions(first.select("partition", "offset", canonical_json(first).alias("value")))
    millis = F.unix_millis("transactionDate")
    assert [r[0] for r in again.select(millis).collect()] == [1704067200123456]
