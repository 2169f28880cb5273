"""Approximate reports stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tallyflow.operators.analytics import utc_date
from tallyflow.plans import batch, inputs


def test_distinct_customers_within_five_percent(spark, small):
    cur = inputs.current(spark, small).where(F.col("customerId").isNotNull() & F.col("transactionDate").isNotNull())
    exact = dict(
        cur.groupBy(utc_date(F.col("transactionDate")).alias("d")).agg(F.count_distinct("customerId")).collect()
    )
    est = dict(batch.approx_distinct_customers_daily(spark, small).collect())
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_quantiles_within_rank_bounds(spark, small):
    cur = inputs.current(spark, small)
    amounts = {}
    for c, a in cur.select("currency", "totalAmount").collect():
        amounts.setdefault(c, []).append(a)
    for r in batch.approx_amount_quantiles(spark, small).collect():
        values = amounts[r.currency]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


def test_heavy_hitters_bounds(spark, small):
    cur = inputs.current(spark, small).where(F.col("productId").isNotNull())
    counts = dict(cur.groupBy("productId").count().collect())
    n = sum(counts.values())
    got = dict(batch.heavy_hitter_products(spark, small).collect())
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n


def test_stratified_sample_bounds_and_seed(spark, small):
    cur = inputs.current(spark, small).withColumn("k", F.lower(F.trim("productCategory")))
    sizes = dict(cur.groupBy("k").count().collect())
    sample = batch.stratified_transaction_sample(spark, small)
    got = dict(sample.groupBy("category_key").count().collect())
    for k, n in sizes.items():
        m = got.get(k, 0)
        assert abs(m - 0.01 * n) <= 3 * math.sqrt(0.01 * 0.99 * n) + 1
    again = batch.stratified_transaction_sample(spark, small)
    assert sorted(sample.collect()) == sorted(again.collect())
    assert sample.count() == sample.select("transactionId").distinct().count()
