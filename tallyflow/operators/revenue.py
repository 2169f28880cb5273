"""Revenue in one currency and revenue net of refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.operators.analytics import utc_date

#: Dispute outcomes that return the money.
REFUNDED = ("fraud", "merchant_error")


def daily_rates(rates: DataFrame) -> DataFrame:
    """``of, day, rate_date, until, rate``: each rate once for every UTC day on which it holds.

    A rate holds until the next one of its currency; the last one has only its first day.
    """
    following = Window.partitionBy("currency").orderBy("rate_date")
    valid = rates.dropDuplicates(["currency", "rate_date"]).withColumn("until", F.lead("rate_date").over(following))
    days = F.sequence(utc_date(F.col("rate_date")), utc_date(F.coalesce("until", "rate_date")))
    return valid.select(F.col("currency").alias("of"), F.explode(days).alias("day"), "rate_date", "until", "rate")


def converted_daily(current: DataFrame, rates: DataFrame) -> DataFrame:
    """Per UTC day: purchases, their revenue in the reporting currency, and how many had no rate.

    ``rates`` has ``currency, rate_date, rate``.  A purchase meets only the rates that hold on
    its day, and the last one of its currency, which holds from then on.
    """
    date, by_day = F.col("transactionDate"), daily_rates(rates)
    holds = (F.col("currency") == F.col("of")) & (F.col("tx_date") == F.col("day")) & (
        date >= F.col("rate_date")) & (date < F.col("until"))
    last = by_day.where("until IS NULL").select(
        F.col("of").alias("of_last"), F.col("rate_date").alias("last_from"), F.col("rate").alias("last_rate"))
    rate = F.coalesce("rate", "last_rate")
    return (
        current.where(date.isNotNull()).select("transactionDate", "currency", "totalAmount", utc_date(date).alias("tx_date"))
        .join(by_day, holds, "left")
        .join(last, (F.col("currency") == F.col("of_last")) & (date >= F.col("last_from")), "left")
        .groupBy("tx_date")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum(F.col("totalAmount") * rate), F.lit(0.0)).alias("revenue"),
            F.count_if(rate.isNull()).alias("unconverted"),
        )
    )


def net_of_refunds(current: DataFrame, disputes: DataFrame, closures: DataFrame) -> DataFrame:
    """Per UTC day and currency: sales, refunds of claims closed on that day, and the difference.

    Refunds are first added up per transaction and day, so each transaction is
    read once and brings its own short list of refunds along.
    """
    closed = closures.dropDuplicates(["dispute_id"]).select("dispute_id", utc_date(F.col("closed_at")).alias("day"))
    refunds = (
        disputes.where(F.col("outcome").isin(*REFUNDED)).join(closed, "dispute_id")
        .groupBy("transaction_id", "day").agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias("refunds"))
        .groupBy("transaction_id").agg(
            F.collect_list(F.struct("day", F.lit(0.0).alias("gross"), "refunds")).alias("returned"))
    )
    sale = F.struct(utc_date(F.col("transactionDate")).alias("day"), F.col("totalAmount").alias("gross"),
                    F.lit(0.0).alias("refunds"))
    booked = F.when(F.col("returned").isNull(), F.array(sale)).otherwise(F.concat(F.array(sale), "returned"))
    return (
        current.where(F.col("transactionDate").isNotNull())
        .select("transactionId", "transactionDate", "currency", "totalAmount")
        .join(refunds, F.col("transactionId") == F.col("transaction_id"), "left")
        .select("currency", F.inline(booked))
        .groupBy("day", "currency").agg(F.sum("gross").alias("gross"), F.sum("refunds").alias("refunds"))
        .withColumn("net", F.col("gross") - F.col("refunds"))
    )
