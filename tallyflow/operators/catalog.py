"""Product catalog versions: current versions, validity intervals and as-of enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import normalise_label

CATALOG_COLUMNS = ["product_id", "version", "name", "category", "brand", "list_price", "currency", "valid_from"]


def distinct_versions(catalog: DataFrame) -> DataFrame:
    """One row per (product_id, version); repeated rows are exact copies, so a hash distinct removes them."""
    return catalog.distinct()


def catalog_current(catalog: DataFrame) -> DataFrame:
    """The highest version of every product, all columns unchanged."""
    payload = [c for c in CATALOG_COLUMNS if c != "product_id"]
    agg = catalog.groupBy("product_id").agg(F.max_by(F.struct(*payload), F.col("version")).alias("_w"))
    return agg.select("product_id", *[F.col(f"_w.{c}").alias(c) for c in payload])


def validity_intervals(catalog: DataFrame) -> DataFrame:
    """Each version valid from its valid_from until the next version's (null for the last).

    The window is per product over its few versions, so it never holds more
    than one product's version history.
    """
    versions = distinct_versions(catalog)
    nxt = Window.partitionBy("product_id").orderBy("version")
    return versions.select(
        "product_id",
        "version",
        "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"),
        "list_price",
    )


def _match_intervals(catalog: DataFrame) -> DataFrame:
    """Half-open [start, end) spans in (valid_from, version) order.

    A transaction at time t matches the version with the greatest valid_from
    not after t, ties to the larger version; ordering by (valid_from, version)
    and ending each span where the next begins gives exactly that version, and
    at most one span contains t.
    """
    versions = distinct_versions(catalog)
    order = Window.partitionBy("product_id").orderBy("valid_from", "version")
    return versions.select(
        F.col("product_id").alias("_pid"),
        "version",
        "list_price",
        normalise_label("category").alias("catalog_category"),
        F.col("brand").alias("catalog_brand"),
        F.col("valid_from").alias("_start"),
        F.lead("valid_from").over(order).alias("_end"),
    )


def enrich_with_catalog(current: DataFrame, catalog: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Attach to each transaction the catalog version valid at its transactionDate.

    An equi-join on product id with a range condition on the version spans:
    each product has only a few versions, so the join fans out by that small
    factor before the range filter keeps one.  Spark broadcasts the catalog
    side only when its measured size is under the broadcast threshold, and
    sort-merges otherwise; a hot product is split by adaptive skew handling.
    Transactions with no product id, no date or no valid version keep null
    catalog columns.
    """
    spans = _match_intervals(catalog)
    cond = (
        (F.col("productId") == F.col("_pid"))
        & (F.col("_start") <= F.col("transactionDate"))
        & (F.col("_end").isNull() | (F.col("transactionDate") < F.col("_end")))
    )
    joined = current.join(spans, cond, "left")
    return joined.select(
        "transactionId",
        "productId",
        "transactionDate",
        "version",
        "list_price",
        "catalog_category",
        "catalog_brand",
        *extra,
    )


def price_deviation(current: DataFrame, catalog: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Transactions charged more than ``tolerance`` away from the list price valid then."""
    enriched = enrich_with_catalog(current, catalog, extra=("productPrice",))
    rows = enriched.where(F.col("list_price").isNotNull() & (F.col("list_price") > 0)).select(
        "transactionId",
        "productId",
        "productPrice",
        "list_price",
        (F.col("productPrice") / F.col("list_price")).alias("ratio"),
    )
    return rows.where((F.col("ratio") < 1 - tolerance) | (F.col("ratio") > 1 + tolerance))


def price_changes(catalog: DataFrame) -> DataFrame:
    """List price change from each version to the next of the same product.

    One row per (product_id, version) that has a previous version:
    previous_price, list_price and change_pct = (new - old) / old * 100
    (null when the old price is 0).  Versions compare in version order.
    """
    versions = distinct_versions(catalog)
    order = Window.partitionBy("product_id").orderBy("version")
    with_prev = versions.select(
        "product_id", "version", "valid_from", "list_price", F.lag("list_price").over(order).alias("previous_price")
    ).where(F.col("previous_price").isNotNull())
    old, new = F.col("previous_price"), F.col("list_price")
    change = F.when(old != 0, (new - old) / old * 100)
    return with_prev.select(
        "product_id", "version", "valid_from", "previous_price", "list_price", change.alias("change_pct")
    )
