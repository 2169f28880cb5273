"""Reports keep running on amounts that the decoder accepts but few transactions have."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyflow.operators.analytics import amount_mismatch_audit
from tallyflow.operators.current import canonical_messages
from tallyflow.operators.decode import decode_transactions
from tallyflow.operators.models import customer_segments
from tallyflow.session import shared_folder


def test_audit_takes_prices_beyond_the_decimal_range(spark):
    rows = spark.createDataFrame(
        [("a", 1e12, 2, 2e12), ("b", 3e20, 1, 1.0), ("c", 17.39, 2, 34.78)],
        "transactionId string, productPrice double, productQuantity int, totalAmount double")
    assert [r.transactionId for r in amount_mismatch_audit(rows).collect()] == ["b"]


def test_segments_take_customers_whose_refunds_exceed_their_spend(spark):
    rows = spark.createDataFrame(
        [(f"c{i}", 1.0, float(i - 3), 1, "card") for i in range(12)],
        "customerId string, currency double, totalAmount double, productQuantity int, paymentMethod string")
    assert customer_segments(rows, k=2).count() == 12


def test_a_cluster_session_needs_a_shared_folder():
    class Unset:
        master = "spark://host:7077"
        conf = type("Conf", (), {"get": staticmethod(lambda key, default=None: default)})

        def getCheckpointDir(self):
            return None

    session = Unset()
    session.sparkContext = session
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_infinite_amounts_survive_the_canonical_topic(spark):
    value = '{"transactionId":"a","totalAmount":1e999,"productPrice":-1e999,"name":"\\"totalAmount\\":\\"Infinity\\""}'
    messages = spark.createDataFrame([(0, 0, value.encode())], "partition int, offset long, value binary")
    records = decode_transactions(messages)
    again = decode_transactions(canonical_messages(records).select(
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.encode("value", "UTF-8").alias("value")))
    assert again.collect() == records.collect() and records.first().totalAmount == float("inf")
