"""Batch analytics over current transactions (one record per transactionId).

All of these are aggregations that Spark combines map-side before shuffling,
so a customer or product holding a large share of purchases costs one partial
row per input split, not a hot task.  Top-k reports sort only the k rows that
``orderBy().limit()`` keeps (a TakeOrderedAndProject), never the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import normalise_label


def utc_date(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_week(ts) -> F.Column:
    """Monday (UTC) of the week holding a timestamp."""
    day = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    # 1970-01-01 was a Thursday: day + 3 counts days since a Monday.
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def revenue_by_category_daily(current: DataFrame) -> DataFrame:
    """Transactions, units and revenue per UTC day, normalised category and currency (null dates dropped)."""
    rows = current.where(F.col("transactionDate").isNotNull())
    return (
        rows.groupBy(
            utc_date(F.col("transactionDate")).alias("tx_date"),
            normalise_label("productCategory").alias("category"),
            "currency",
        )
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum(F.col("productQuantity").cast("long")).alias("units"),
            F.sum("totalAmount").alias("revenue"),
        )
    )


def revenue_by_payment_method(current: DataFrame) -> DataFrame:
    """Transactions, revenue and average amount per normalised payment method and currency."""
    return (
        current.groupBy(normalise_label("paymentMethod").alias("payment_method"), "currency")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("totalAmount").alias("revenue"))
        .withColumn("avg_amount", F.col("revenue") / F.col("transactions"))
    )


def _ranked_top(agg: DataFrame, k: int, order: list) -> DataFrame:
    top = agg.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products_by_units(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units, ties by product id; ranks 1..k without gaps."""
    agg = (
        current.where(F.col("productId").isNotNull())
        .groupBy("productId")
        .agg(
            F.sum(F.col("productQuantity").cast("long")).alias("units"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )
    ranked = _ranked_top(agg, k, [F.col("units").desc(), F.col("productId").asc()])
    return ranked.select("rank", "productId", "units", "transactions")


def top_customers_share(current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most purchases and their share of all purchases (null customers in the total)."""
    total = current.agg(F.count(F.lit(1))).scalar()
    per_customer = (
        current.where(F.col("customerId").isNotNull())
        .groupBy("customerId")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    ranked = _ranked_top(per_customer, k, [F.col("transactions").desc(), F.col("customerId").asc()])
    return ranked.select("rank", "customerId", "transactions", (F.col("transactions") / total).alias("share"))


def customer_spend_summary(current: DataFrame) -> DataFrame:
    """Purchases, spend, distinct products and first and last purchase per (customer, currency)."""
    return (
        current.where(F.col("customerId").isNotNull())
        .groupBy("customerId", "currency")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("totalAmount").alias("spend"),
            F.count_distinct("productId").alias("products"),
            F.min("transactionDate").alias("first_purchase"),
            F.max("transactionDate").alias("last_purchase"),
        )
    )


def category_brand_rollup(current: DataFrame) -> DataFrame:
    """Transactions and units per (category, brand), per category (level 1) and in total (level 0)."""
    rows = current.select(normalise_label("productCategory").alias("category"), "productBrand", "productQuantity")
    agg = rows.rollup("category", F.col("productBrand").alias("brand")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("productQuantity").cast("long")).alias("units"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return agg.select(level.alias("level"), "category", "brand", "transactions", "units")


def quantity_distribution(current: DataFrame) -> DataFrame:
    """Count and share per quantity; the cumulative share runs over the few distinct quantities."""
    total = current.agg(F.count(F.lit(1))).scalar()
    counts = current.groupBy("productQuantity").agg(F.count(F.lit(1)).alias("transactions"))
    running = Window.orderBy("productQuantity").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        "productQuantity",
        "transactions",
        (F.col("transactions") / total).alias("share"),
        (F.sum("transactions").over(running) / total).alias("cumulative_share"),
    )


def amount_mismatch_audit(current: DataFrame) -> DataFrame:
    """Totals that differ from price times quantity by more than half a cent.

    The price is read through its shortest decimal text so that 17.39 is
    17.39 exactly, multiplied exactly in DECIMAL and rounded half away from zero.
    Prices of 1e12 and more do not fit and are multiplied as doubles.
    """
    price = F.col("productPrice").cast("string").try_cast("decimal(24,12)")
    exact = price * F.col("productQuantity").cast("decimal(10,0)")
    expected = F.coalesce(
        F.round(exact, 2).cast("double"), F.round(F.col("productPrice") * F.col("productQuantity"), 2))
    rows = current.select(
        "transactionId", "productPrice", "productQuantity", expected.alias("expected"), "totalAmount"
    ).withColumn("difference", F.col("totalAmount") - F.col("expected"))
    return rows.where(F.abs(F.col("difference")) > F.lit(0.005))


def spend_outliers(current: DataFrame, min_rows: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Purchases above mean + 3 population standard deviations of their (customer, currency).

    The statistics are an aggregate joined back on the group key; when one
    customer dominates, adaptive execution splits the large side of the join.
    """
    rows = current.where(F.col("customerId").isNotNull())
    stats = (
        rows.groupBy("customerId", "currency")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("totalAmount").alias("mean_amount"),
            F.stddev_pop("totalAmount").alias("std_amount"),
        )
        .where(F.col("_n") >= min_rows)
    )
    joined = rows.join(stats, ["customerId", "currency"])
    return joined.where(
        F.col("totalAmount") > F.col("mean_amount") + F.lit(sigmas) * F.col("std_amount")
    ).select("transactionId", "customerId", "currency", "totalAmount", "mean_amount", "std_amount")


def category_spellings(current: DataFrame) -> DataFrame:
    """Sorted distinct raw spellings and transaction count per normalised category."""
    rows = current.where(F.col("productCategory").isNotNull())
    per_spelling = rows.groupBy(
        normalise_label("productCategory").alias("category_key"), "productCategory"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy("category_key").agg(
        F.sort_array(F.collect_list("productCategory")).alias("spellings"),
        F.sum("n").alias("transactions"),
    )


def new_customers_daily(current: DataFrame) -> DataFrame:
    """Per UTC day: customers whose first purchase day it is, and customers returning."""
    rows = current.where(F.col("customerId").isNotNull() & F.col("transactionDate").isNotNull())
    days = rows.select("customerId", utc_date(F.col("transactionDate")).alias("tx_date")).distinct()
    first = days.groupBy("customerId").agg(F.min("tx_date").alias("first_day"))
    tagged = days.join(first, "customerId")
    return tagged.groupBy("tx_date").agg(
        F.count(F.when(F.col("tx_date") == F.col("first_day"), 1)).alias("new_customers"),
        F.count(F.when(F.col("tx_date") > F.col("first_day"), 1)).alias("returning_customers"),
    )


def customer_weekly_cohorts(current: DataFrame) -> DataFrame:
    """Distinct customers per (cohort week of first purchase, whole weeks since it)."""
    rows = current.where(F.col("customerId").isNotNull() & F.col("transactionDate").isNotNull())
    weeks = rows.select("customerId", utc_week(F.col("transactionDate")).alias("week")).distinct()
    cohort = weeks.groupBy("customerId").agg(F.min("week").alias("cohort_week"))
    tagged = weeks.join(cohort, "customerId").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "customerId"
    )
    return tagged.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("customers"))


def customer_last_purchase(latest: DataFrame) -> DataFrame:
    """Each customer's most recent purchase (ties to the greatest transactionId) and purchase count."""
    rows = latest.where(F.col("customerId").isNotNull() & F.col("transactionDate").isNotNull())
    agg = rows.groupBy("customerId").agg(
        F.max_by(
            F.struct("transactionId", "transactionDate", "productId", "totalAmount"),
            F.struct("transactionDate", "transactionId"),
        ).alias("_w"),
        F.count(F.lit(1)).alias("purchases"),
    )
    return agg.select(
        "customerId", "_w.transactionId", "_w.transactionDate", "_w.productId", "_w.totalAmount", "purchases"
    )


def brand_share_by_category(current: DataFrame) -> DataFrame:
    """Each brand's share of units within its normalised category (null brand and category are groups).

    The share's denominator is a window over the aggregated (category, brand)
    rows, which number the brands of a category, not the purchases.
    """
    per_brand = current.groupBy(
        normalise_label("productCategory").alias("category"), F.col("productBrand").alias("brand")
    ).agg(F.count(F.lit(1)).alias("transactions"), F.sum(F.col("productQuantity").cast("long")).alias("units"))
    category_units = F.sum("units").over(Window.partitionBy("category"))
    return per_brand.select(
        "category",
        "brand",
        "transactions",
        "units",
        F.when(category_units != 0, F.col("units") / category_units).alias("unit_share"),
    )
