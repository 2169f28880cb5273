"""Chargeback disputes, alone and matched to current transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import normalise_label


def customer_dispute_summary(disputes: DataFrame) -> DataFrame:
    """Claims, fraud outcomes, open claims, amount and first and last claim per customer."""
    return disputes.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("disputes"),
        F.count(F.when(F.col("outcome") == "fraud", 1)).alias("fraud"),
        F.count(F.when(F.col("outcome").isNull(), 1)).alias("open"),
        F.sum("amount").alias("amount"),
        F.min("opened_at").alias("first_opened"),
        F.max("opened_at").alias("last_opened"),
    )


def dispute_reason_breakdown(disputes: DataFrame) -> DataFrame:
    """Claims and amount per normalised reason and outcome."""
    return disputes.groupBy(normalise_label("reason").alias("reason_key"), "outcome").agg(
        F.count(F.lit(1)).alias("disputes"), F.sum("amount").alias("amount")
    )


def disputes_unmatched(disputes: DataFrame, current: DataFrame) -> DataFrame:
    """Claims whose transaction id matches no current transaction (exact comparison)."""
    known = current.select(F.col("transactionId").alias("transaction_id"))
    return disputes.join(known, "transaction_id", "left_anti").select(
        "dispute_id", "transaction_id", "customer_id", "opened_at"
    )


def dispute_flags(disputes: DataFrame) -> DataFrame:
    """Per disputed transaction: whether any claim ended as fraud, and whether all are open."""
    return disputes.groupBy(F.col("transaction_id").alias("transactionId")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.max(F.coalesce(F.col("outcome") == "fraud", F.lit(False))).alias("any_fraud"),
        F.count(F.col("outcome")).alias("closed_claims"),
    )


def dispute_rate_by_payment_method(current: DataFrame, disputes: DataFrame) -> DataFrame:
    """Transactions, disputed and fraud-confirmed transactions and the dispute rate per payment method."""
    flags = dispute_flags(disputes)
    joined = current.select("transactionId", "paymentMethod").join(flags, "transactionId", "left")
    return (
        joined.groupBy(normalise_label("paymentMethod").alias("payment_method"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count(F.col("claims")).alias("disputed"),
            F.count(F.when(F.col("any_fraud"), 1)).alias("fraud"),
        )
        .withColumn("dispute_rate", F.col("disputed") / F.col("transactions"))
    )


def dispute_latency_summary(disputes: DataFrame, current: DataFrame) -> DataFrame:
    """Count, mean and maximum hours from purchase to claim per normalised reason."""
    tx = current.where(F.col("transactionDate").isNotNull()).select(
        F.col("transactionId").alias("transaction_id"), "transactionDate"
    )
    hours = (F.unix_micros("opened_at") - F.unix_micros("transactionDate")) / F.lit(3_600_000_000.0)
    return (
        disputes.join(tx, "transaction_id")
        .select(normalise_label("reason").alias("reason_key"), hours.alias("latency_hours"))
        .groupBy("reason_key")
        .agg(
            F.count(F.lit(1)).alias("disputes"),
            F.avg("latency_hours").alias("avg_hours"),
            F.max("latency_hours").alias("max_hours"),
        )
    )


def dispute_outcomes_by_category(current: DataFrame, disputes: DataFrame) -> DataFrame:
    """Dispute claims per normalised product category and outcome, with the disputed amount.

    Claims are matched to current transactions on transactionId; unmatched
    claims are left out, and an open claim has a null outcome.
    """
    tx = current.select(F.col("transactionId").alias("transaction_id"), "productCategory")
    return (
        disputes.join(tx, "transaction_id")
        .groupBy(normalise_label("productCategory").alias("category"), "outcome")
        .agg(F.count(F.lit(1)).alias("disputes"), F.sum("amount").alias("amount"))
    )
