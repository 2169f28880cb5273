"""What customers buy together or leave in the cart, and how much each category will sell."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import normalise_label
from tallyflow.operators.analytics import utc_date

#: Days of sales behind a forecast: whole weeks, so that every weekday counts equally.
FORECAST_DAYS = 28


def daily_baskets(current: DataFrame) -> DataFrame:
    """``customerId, tx_date, productId``: the different products that a customer bought on a UTC date."""
    return current.select("customerId", utc_date(F.col("transactionDate")).alias("tx_date"), "productId").dropna().distinct()


def basket_pairs(baskets: DataFrame, tile: int = 500, pairs_per_task: int = 4_000_000) -> DataFrame:
    """``product_a, product_b``: every two products of a basket, once for each basket.

    A basket of more than ``tile`` products is cut into groups of about that many.  Each two
    groups meet on their own, so the pairs of one huge basket are made by many tasks.
    A task makes about ``pairs_per_task`` pairs: baskets are small and their pairs many, so
    the size of the baskets alone would give too few tasks, and each has to count its pairs.
    """
    basket = ["customerId", "tx_date"]
    sizes = baskets.groupBy(*basket).count()
    pairs = sizes.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] or 0
    tasks = max(baskets.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / pairs_per_task))
    large = sizes.where(F.col("count") > tile).select(
        *basket, F.ceil(F.col("count") / tile).alias("groups"))
    groups = F.coalesce("groups", F.lit(1))
    dealt = baskets.join(large, basket, "left").select(
        *basket, "productId", F.pmod(F.xxhash64("productId"), groups).alias("own"),
        F.explode(F.sequence(F.lit(0), groups - 1)).alias("other"))
    left = dealt.select(*basket, F.col("productId").alias("product_a"), F.col("own").alias("a"), F.col("other").alias("b"))
    right = dealt.select(*basket, F.col("productId").alias("product_b"), F.col("other").alias("a"), F.col("own").alias("b"))
    place = [*basket, "a", "b"]
    met = left.repartition(tasks, *place).join(right.repartition(tasks, *place), place)
    return met.where("product_a < product_b").select("product_a", "product_b")


def bought_together(baskets: DataFrame, one_in: int = 20_000) -> DataFrame:
    """Product pairs found in at least one of every ``one_in`` baskets, with confidence and lift.

    ``baskets`` has the columns of :func:`daily_baskets` and is read several times.
    A pair cannot be more frequent than either of its products, so rare products
    are left out before pairs are formed; that bounds the pairs of a very large
    basket by the number of frequent products.
    """
    basket = ["customerId", "tx_date"]
    n = baskets.select(*basket).distinct().count()
    frequent = baskets.groupBy("productId").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * one_in >= n)
    kept = baskets.join(frequent.select("productId"), "productId", "left_semi")
    pairs = (
        basket_pairs(kept)
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") * one_in >= n)
    )
    return (
        pairs.join(frequent.select(F.col("productId").alias("product_a"), F.col("n").alias("a")), "product_a")
        .join(frequent.select(F.col("productId").alias("product_b"), F.col("n").alias("b")), "product_b")
        .select(
            "product_a", "product_b", "baskets",
            (F.col("baskets") / F.col("a")).alias("confidence_ab"),
            (F.col("baskets") / F.col("b")).alias("confidence_ba"),
            (F.col("baskets") * F.lit(float(n)) / (F.col("a") * F.col("b"))).alias("lift"),
        )
    )


def category_forecast(current: DataFrame, first_day: date, days: int = 7) -> DataFrame:
    """Units each category is expected to sell on each of ``days`` dates from ``first_day`` on.

    The forecast is half the category's daily mean over the last four weeks and
    half its mean on the same weekday.  Only sales before ``first_day`` count.
    A category that sold nothing in those weeks is expected to sell nothing.
    """
    sold = (
        current.select(normalise_label("productCategory").alias("category"),
                       utc_date(F.col("transactionDate")).alias("day"), "productQuantity")
        .where(F.col("category").isNotNull() & (F.col("day") < F.lit(first_day)))
        .groupBy("category", "day").agg(F.sum("productQuantity").alias("units"))
    )
    age = F.date_diff(F.lit(first_day), "day")
    recent = F.when(age <= FORECAST_DAYS, F.col("units")).otherwise(0)
    ahead = [F.sum(F.when((age + i) % 7 == 0, recent).otherwise(0)) / (FORECAST_DAYS // 7) for i in range(days)]
    level = F.sum(recent) / FORECAST_DAYS
    forecast = F.array(*(
        F.struct(F.date_add(F.lit(first_day), i).alias("tx_date"),
                 F.greatest((level + weekday) / 2, F.lit(0.0)).alias("units_forecast"))
        for i, weekday in enumerate(ahead)
    ))
    return sold.groupBy("category").agg(forecast.alias("f")).select("category", F.inline("f"))


def abandoned_carts(carts: DataFrame, deliveries: DataFrame, wait_hours: int = 24) -> DataFrame:
    """Products put in the cart and not bought by the same customer within ``wait_hours``.

    ``carts`` has ``partition, offset, customerId, productId, event_time``.
    ``deliveries`` has one row per message of the purchase topic, with ``timestamp,
    partition, offset`` and, if it was accepted, ``transactionId, customerId,
    productId, transactionDate``; the latest delivery of a transaction counts.  Carts
    whose time is not yet up at the newest message are left out.  Repeated rows
    count once.
    """
    wait = wait_hours * 3_600_000_000
    newest = deliveries.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    closed = carts.dropna().distinct().where(F.unix_micros("event_time") + wait <= F.lit(newest).cast("long"))
    bought = (
        deliveries.where(F.col("transactionId").isNotNull()).groupBy("transactionId")
        .agg(F.max_by(F.struct("customerId", "productId", "transactionDate"),
                      F.struct("timestamp", "partition", "offset")).alias("p"))
        .select(F.col("p.customerId").alias("buyer"), F.col("p.productId").alias("bought"),
                F.unix_micros("p.transactionDate").alias("at"))
    )
    after = F.col("at") - F.unix_micros("event_time")
    settled = (F.col("customerId") == F.col("buyer")) & (F.col("productId") == F.col("bought")) & after.between(0, wait)
    return closed.join(bought, settled, "left_anti").select("partition", "offset", "customerId", "productId", "event_time")
