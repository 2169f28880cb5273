"""Approximate and sampled summaries that keep memory bounded per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import normalise_label
from tallyflow.operators.analytics import utc_date


def approx_distinct_customers_daily(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per UTC day (relative std. error ``rsd``).

    Each task keeps one fixed-size sketch per day and only sketches are
    shuffled, so memory does not grow with the number of customers.
    """
    rows = current.where(F.col("customerId").isNotNull() & F.col("transactionDate").isNotNull())
    return rows.groupBy(utc_date(F.col("transactionDate")).alias("tx_date")).agg(
        F.approx_count_distinct("customerId", rsd).cast("double").alias("customers_estimate")
    )


def approx_amount_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of totalAmount per currency.

    Greenwald-Khanna summaries with rank error at most n / ``accuracy``; each
    returned value is an actual totalAmount of that currency.
    """
    agg = current.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("totalAmount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "currency", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_hitter_products(current: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of purchases, with their counts.

    Counting per product is an aggregation with map-side combine: each task
    sends at most one partial count per distinct product, so the shuffle is
    bounded by the product catalog, not by purchases, and the counts are exact
    (which satisfies any approximation bound).
    """
    rows = current.where(F.col("productId").isNotNull())
    counts = rows.groupBy("productId").agg(F.count(F.lit(1)).alias("transactions_estimate"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("transactions_estimate") >= F.lit(share) * total).select(
        "productId", "transactions_estimate"
    )


def stratified_sample(current: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample of each normalised category at ``fraction``, reproducible by seed.

    Whether a row is kept depends only on a seeded hash of its transactionId,
    so the sample is the same however the data is partitioned or re-read, and
    every stratum is sampled at the same rate independently of the others.
    """
    buckets = 1_000_000
    bucket = F.pmod(F.xxhash64(F.col("transactionId"), F.lit(seed)), F.lit(buckets))
    keep = bucket < F.lit(int(round(fraction * buckets)))
    return current.where(keep).select(
        "transactionId",
        normalise_label("productCategory").alias("category_key"),
        "customerId",
        "transactionDate",
        "totalAmount",
    )
