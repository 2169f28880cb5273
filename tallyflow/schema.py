"""Schemas of the message envelope and of the typed purchase record."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns returned by Spark's Kafka source, in its order.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The purchase record: field names and types, in the producer's order.
TRANSACTION = T.StructType(
    [
        T.StructField("transactionId", T.StringType()),
        T.StructField("productId", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("productCategory", T.StringType()),
        T.StructField("productPrice", T.DoubleType()),
        T.StructField("productQuantity", T.IntegerType()),
        T.StructField("productBrand", T.StringType()),
        T.StructField("currency", T.DoubleType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("transactionDate", T.TimestampType()),
        T.StructField("paymentMethod", T.StringType()),
        T.StructField("totalAmount", T.DoubleType()),
    ]
)

TRANSACTION_FIELDS: list[str] = [f.name for f in TRANSACTION.fields]

# The same record for producers that send currency as a letter code.
TRANSACTION_TEXT_CURRENCY = T.StructType(
    [T.StructField(f.name, T.StringType() if f.name == "currency" else f.dataType) for f in TRANSACTION.fields]
)

TRANSACTION_TOPIC = "transaction"
ACTIVITY_TOPIC = "activity"
