"""The strict decoder against a plain-Python decoder and hand-written edge cases."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute_force as bf
from tallyflow.operators.current import canonical_json
from tallyflow.operators.decode import decode_activity, parse_transactions, raw_lines, validate_transactions
from tallyflow.schema import ENVELOPE, TRANSACTION_FIELDS


def envelope(spark, values, topic="transaction", keys=None):
    rows = [
        ((keys[i] if keys else None), v, topic, 0, i, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def spark_decoded(spark, values):
    parsed = parse_transactions(envelope(spark, values)).orderBy("offset")
    return parsed.select("error", "null_record", F.unix_millis("transactionDate").alias("ms"), *TRANSACTION_FIELDS).collect()


def assert_matches_brute_force(rows, values):
    for r, v in zip(rows, values):
        err, nr, rec = bf.decode(v)
        assert (r.error, r.null_record) == (err, nr), v
        if rec:
            for f in bf.FIELDS:
                got = r.ms if f == "transactionDate" else r[f]
                assert got == rec[f], (v, f, got, rec[f])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_archived_message_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    path = os.path.join(folder, "topic_archive.parquet")
    values = [r[0] for r in duckdb.sql(f"SELECT value FROM '{path}' WHERE topic = 'transaction'").fetchall()]
    assert_matches_brute_force(spark_decoded(spark, values), values)


# Made-up payloads for the test, one per coercion or rejection rule.
EDGE_CASES = [
    (b'{"transactionId":"t1","productPrice":2.5}', None, {"transactionId": "t1", "productPrice": 2.5, "productQuantity": 0, "currency": 0.0, "name": None}),
    (b"{}", None, {"transactionId": None, "productPrice": 0.0, "totalAmount": 0.0}),
    (b'{"productPrice":null}', None, {"productPrice": 0.0}),
    (b'{"productPrice":"2.5","productQuantity":"3"}', None, {"productPrice": 2.5, "productQuantity": 3}),
    (b'{"productQuantity":2.9}', None, {"productQuantity": 2}),
    (b'{"productQuantity":-2.9}', None, {"productQuantity": -2}),
    (b'{"productQuantity":3000000000}', "bad_value", None),
    (b'{"transactionId":17}', None, {"transactionId": "17"}),
    (b'{"currency":"USD"}', "bad_value", None),
    (b'{"transactionDate":1704067200123}', None, {"ms": 1704067200123}),
    (b'{"transactionDate":"2024-01-01T05:30:00+05:30"}', None, {"ms": 1704067200000}),
    (b'{"transactionDate":"2024-01-01T00:00:00.123456"}', None, {"ms": 1704067200123}),
    (b'{"transactionDate":"2024-01-01 00:00:00"}', "bad_value", None),
    (b'{"transactionDate":"soon"}', "bad_value", None),
    (b'{"transactionId":"t1","productName":"x"}', "unknown_field", None),
    (b'{"TransactionId":"t1"}', "unknown_field", None),
    (b'{"transactionId":"a","transactionId":"b"}', None, {"transactionId": "b"}),
    (b'{"transactionId":{"a":1}}', "bad_value", None),
    (b'{"transactionId":"t1"', "malformed", None),
    (b'[{"transactionId":"t1"}]', "malformed", None),
    (b'{"transactionId":"t1"} x', None, {"transactionId": "t1"}),
    (b"{'transactionId':'t1'}", "malformed", None),
    (b"null", None, None),
    (b"", "empty", None),
    (None, "empty", None),
    (b'{"name":"caf\\u00e9 ","paymentMethod":" Card"}', None, {"name": "café ", "paymentMethod": " Card"}),
    (b'{"name":"a\xffb"}', "malformed", None),
    (b'{"productName":"x","productPrice":"USD"}', "unknown_field", None),
]


def test_edge_cases(spark):
    values = [v for v, _, _ in EDGE_CASES]
    rows = spark_decoded(spark, values)
    for (value, error, expect), r in zip(EDGE_CASES, rows):
        assert r.error == error, value
        if value == b"null":
            assert r.null_record
        for k, v in (expect or {}).items():
            assert r[k] == v, (value, k, r[k])
    assert_matches_brute_force(rows, values)


def test_validation_reports_one_row_per_message(spark):
    values = [v for v, _, _ in EDGE_CASES]
    out = validate_transactions(envelope(spark, values))
    assert out.count() == len(values)
    assert out.columns == ["partition", "offset", "error", "null_record"]


record = st.fixed_dictionaries(
    {
        "transactionId": st.one_of(st.none(), st.text(max_size=12)),
        "productId": st.one_of(st.none(), st.text(max_size=12)),
        "name": st.one_of(st.none(), st.text(max_size=30)),
        "productCategory": st.one_of(st.none(), st.text(max_size=10)),
        "productPrice": st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
        "productQuantity": st.integers(min_value=-(2**31), max_value=2**31 - 1),
        "productBrand": st.one_of(st.none(), st.text(max_size=10)),
        "currency": st.sampled_from([840.0, 978.0, 826.0, 0.0]),
        "customerId": st.one_of(st.none(), st.text(max_size=12)),
        "transactionDate": st.one_of(
            st.none(), st.integers(min_value=-(10**12), max_value=4 * 10**12)
        ),
        "paymentMethod": st.one_of(st.none(), st.text(max_size=10)),
        "totalAmount": st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
    }
)


@settings(max_examples=30, deadline=None)
@given(st.lists(record, min_size=1, max_size=20))
def test_canonical_json_round_trip(spark, records):
    rows = [
        tuple(
            (dt.datetime.fromtimestamp(r[f] / 1000, tz=dt.timezone.utc) if f == "transactionDate" and r[f] is not None else r[f])
            for f in TRANSACTION_FIELDS
        )
        for r in records
    ]
    from tallyflow.schema import TRANSACTION

    df = spark.createDataFrame(rows, TRANSACTION)
    encoded = df.select(canonical_json(df).alias("v")).collect()
    values = [r.v.encode("utf-8") for r in encoded]
    back = spark_decoded(spark, values)
    for r, original in zip(back, records):
        assert r.error is None
        for f in TRANSACTION_FIELDS:
            got = r.ms if f == "transactionDate" else r[f]
            assert got == original[f], (f, got, original[f])


def test_raw_lines_keep_text_and_mark_bad_bytes(spark):
    # Made-up payloads: plain text, accented text, an invalid byte, a newline, empty and null.
    values = [b"hi", "é".encode(), b"a\xffb", b"a\nb", b"", None]
    lines = [r.line for r in raw_lines(envelope(spark, values)).orderBy("offset").collect()]
    assert lines == ["hi", "é", "a�b", "a\nb", "", None]


def test_activity_events(spark):
    # Made-up browse events, including a non-object value and a non-integer time.
    values = [
        b'{"event":"view","customerId":"c1","productId":"p1","at":1772323201729}',
        b'{"event":"view","customerId":"c2"}',
        b'{"event":"view","at":"soon"}',
        b"[1,2]",
        None,
    ]
    rows = decode_activity(envelope(spark, values, topic="activity")).orderBy("offset").collect()
    assert [r.offset for r in rows] == [0, 1, 2]
    assert rows[0].event_time == dt.datetime(2026, 3, 1, 0, 0, 1, 729000)
    assert rows[1].productId is None and rows[1].event_time is None
    assert rows[2].event_time is None
