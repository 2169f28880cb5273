"""Batch jobs over the topic archive and side tables, one function per report.

Each takes ``(spark, folder)`` and returns a lazy DataFrame with the report's
columns.  Parameters that a report has (k, thresholds, times) are keyword
arguments with the documented defaults.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow.functions.text import utf8_text
from tallyflow.functions.payload import json_object_map, last_value
from tallyflow.operators import analytics, catalog as cat, current as cur, disputes as disp
from tallyflow.operators import demand, erasure, restatement, revenue, sequences, sketches, topic
from tallyflow.operators.analytics import utc_date
from tallyflow.operators.decode import decode_transactions, parse_transactions, raw_lines, rejected
from tallyflow.plans import inputs
from tallyflow.schema import TRANSACTION_FIELDS, TRANSACTION_TEXT_CURRENCY, TRANSACTION_TOPIC
from tallyflow.sources.archive import read_archive
from tallyflow.sources.kafka import write_topic
from tallyflow.sources.tables import read_table
from tallyflow.streaming.follow import current_table, merge_current
from tallyflow.streaming.sinks import new_run

RECORD_COLUMNS = ["partition", "offset", *TRANSACTION_FIELDS]


# --- decoding and validation -------------------------------------------------


def transaction_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed 12-field purchase record of every accepted transaction message."""
    return inputs.decoded(spark, folder).select(*RECORD_COLUMNS)


def decode_with_schema(
    spark: SparkSession, folder: str, schema: StructType = TRANSACTION_TEXT_CURRENCY
) -> DataFrame:
    """Transaction messages decoded with the caller's schema; by default currency is text, so letter codes pass."""
    return decode_transactions(inputs.messages(spark, folder, columns=["partition", "offset", "value"]), schema=schema)


def transaction_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction message with its first validation error and null-record flag."""
    return inputs.validation_outcomes(spark, folder).select("partition", "offset", "error", "null_record")


def value_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The payload of every transaction message, metadata dropped (value as hexadecimal text)."""
    return inputs.messages(spark, folder).select("partition", "offset", F.hex("value").alias("value_hex"))


def text_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction payload as UTF-8 text, invalid bytes replaced by U+FFFD (batch form)."""
    return raw_lines(inputs.messages(spark, folder))


def activity_event_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Browse events of topic activity as typed rows."""
    return inputs.activity(spark, folder)


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: messages = accepted + rejected + null records."""
    parsed = inputs.validation_outcomes(spark, folder)
    return parsed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("error").isNull() & ~F.col("null_record"), 1)).alias("accepted"),
        F.count(F.col("error")).alias("rejected"),
        F.count(F.when(F.col("null_record"), 1)).alias("null_records"),
    )


def daily_ingest_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of message time on topic transaction: archived rows, copies and decode outcomes.

    archived_rows counts rows as stored, messages the distinct messages and
    copies the difference; accepted, rejected and null_records split the
    messages by validation outcome, and tombstones counts null values.  Copies
    are equal in every column, so one aggregate over the projected outcome
    columns both removes and counts them, in a single pass over the archive.
    """
    archived = read_archive(spark, inputs.archive_path(folder), TRANSACTION_TOPIC)
    outcomes = parse_transactions(archived.select("partition", "offset", "timestamp", "value"))
    per_message = outcomes.groupBy(
        "partition", "offset", "timestamp", "error", "null_record", F.col("value").isNull().alias("tombstone")
    ).agg(F.count(F.lit(1)).alias("stored"))
    return (
        per_message.groupBy(utc_date(F.col("timestamp")).alias("msg_date"))
        .agg(
            F.sum("stored").alias("archived_rows"),
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("error").isNull() & ~F.col("null_record"), 1)).alias("accepted"),
            F.count(F.col("error")).alias("rejected"),
            F.count(F.when(F.col("null_record"), 1)).alias("null_records"),
            F.count(F.when(F.col("tombstone"), 1)).alias("tombstones"),
        )
        .select(
            "msg_date", F.col("archived_rows").cast("long"), "messages",
            (F.col("archived_rows") - F.col("messages")).cast("long").alias("copies"),
            "accepted", "rejected", "null_records", "tombstones",
        )
    )


def decode_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per UTC day of message time, partition and error kind."""
    parsed = rejected(inputs.validation_outcomes(spark, folder))
    return parsed.groupBy(utc_date(F.col("timestamp")).alias("msg_date"), "partition", "error").agg(
        F.count(F.lit(1)).alias("messages")
    )


def unknown_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level payload keys outside the 12 fields, with the number of messages holding each."""
    msgs = inputs.messages(spark, folder)
    text = F.col("value").cast("string")
    keys = F.map_keys(F.when(F.is_valid_utf8(text), json_object_map(text)))
    names = msgs.select("partition", "offset", F.explode(F.array_distinct(keys)).alias("key_name"))
    return (
        names.where(~F.col("key_name").isin(*TRANSACTION_FIELDS))
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How producers encode transactionDate, counted per format."""
    msgs = inputs.messages(spark, folder)
    text = F.col("value").cast("string")
    parsed = F.when(F.is_valid_utf8(text), json_object_map(text))
    staged = msgs.select(F.inline(F.array(F.struct(F.map_entries(parsed).alias("e"))))).where(
        F.col("e").isNotNull()
    )
    v = last_value(F.col("e"), "transactionDate")
    kind = F.schema_of_variant(v)
    s = F.try_variant_get(v, "$", "string")
    shaped = s.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
    fmt = (
        F.when(v.isNull() | (kind == "VOID"), "missing")
        .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "epoch_millis")
        .when((kind == "STRING") & shaped & s.endswith("Z"), "iso_utc")
        .when((kind == "STRING") & shaped & s.rlike(r"T.*[+-]\d{2}(:?\d{2})?$"), "iso_offset")
        .when((kind == "STRING") & shaped, "iso_no_zone")
        .otherwise("other")
    )
    return staged.groupBy(fmt.alias("format")).agg(F.count(F.lit(1)).alias("messages"))


def key_payload_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages whose key is missing or differs from the payload's customerId."""
    rows = inputs.decoded(spark, folder).select("partition", "offset", utf8_text("key").alias("key_text"), "customerId")
    same = F.col("key_text") == F.col("customerId")
    return rows.where(F.col("key_text").isNull() | F.col("customerId").isNull() | ~same)


def late_arrival_report(spark: SparkSession, folder: str, max_delay_ms: int = 3_600_000) -> DataFrame:
    """Purchases whose message time is more than ``max_delay_ms`` after their transactionDate."""
    rows = inputs.decoded(spark, folder).where(F.col("transactionDate").isNotNull())
    delay = F.unix_millis("timestamp") - F.unix_millis("transactionDate")
    return rows.select(
        "partition", "offset", "transactionId", "transactionDate", "timestamp", delay.alias("delay_ms")
    ).where(F.col("delay_ms") > F.lit(max_delay_ms))


def offset_range_backfill(
    spark: SparkSession, folder: str, ranges: Mapping[int, tuple[int, int]] | None = None
) -> DataFrame:
    """Typed records of explicit [start, end) offset ranges per partition.

    The ranges become one predicate on (partition, offset) that reaches the
    Parquet scan, so only row groups that can hold requested offsets are read.
    With no ranges given, every retained offset of every partition is
    backfilled.  Against a live topic, ``sources.kafka.read_kafka_range``
    reads the same ranges as a bounded batch and the decoding is the same.
    """
    base = read_archive(spark, inputs.archive_path(folder), TRANSACTION_TOPIC)
    picked = base if ranges is None else base.where(topic.offset_ranges_filter(ranges))
    return decode_transactions(inputs.without_copies(spark, picked)).select(*RECORD_COLUMNS)


def replay_from_timestamp(
    spark: SparkSession, folder: str, start_time: datetime | str = "2026-03-15 00:00:00+00:00"
) -> DataFrame:
    """Raw lines of each partition from its first message stamped at or after ``start_time``."""
    msgs = inputs.messages(spark, folder)
    starts = topic.timestamp_start_offsets(msgs, start_time)
    return raw_lines(topic.from_start_offsets(msgs, starts))


def group_offset_resume(spark: SparkSession, folder: str, group: str = "txn-typed") -> DataFrame:
    """Raw lines from a consumer group's last committed offset per partition (earliest if unusable)."""
    msgs = inputs.messages(spark, folder)
    starts = topic.group_start_offsets(inputs.commits(spark, folder), msgs, group, TRANSACTION_TOPIC)
    return raw_lines(topic.from_start_offsets(msgs, starts))


# --- topic and consumer positions --------------------------------------------


def topic_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The archive compacted as a compacted topic would be: latest value per key, tombstoned keys removed."""
    # Copies share offset and value, so the latest-per-key aggregate needs no prior dedup.
    archived = inputs.read_archive(spark, inputs.archive_path(folder), None)
    return topic.compaction(archived.select("topic", "partition", "key", "offset", "value"))


def partition_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range, count, gaps, time range, payload bytes and tombstones of every topic partition."""
    return topic.partition_offset_ranges(inputs.message_sizes(spark, folder))


def out_of_order_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Messages stamped earlier than some lower offset of the same partition."""
    return topic.out_of_order(inputs.messages(spark, folder, None, ["topic", "partition", "offset", "timestamp"]))


def topic_throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and payload bytes per topic and minute, with the busiest partition's share."""
    return topic.throughput_per_minute(inputs.message_sizes(spark, folder))


def partition_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and UTC hour of message time: messages, bytes and how unevenly partitions share them."""
    return topic.partition_skew(inputs.message_sizes(spark, folder))


def payload_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Payload size profile per topic: empties, tombstones, min, max, mean and exact 99th percentile."""
    return topic.payload_size_profile(inputs.message_sizes(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Latest committed offset per consumer group and partition against the end of the log."""
    commits = inputs.commits(spark, folder).dropDuplicates()
    positions = inputs.read_archive(spark, inputs.archive_path(folder), None)
    # Log bounds are min/max per partition: archive copies cannot change them.
    return topic.consumer_lag(commits, positions.select("topic", "partition", "offset"))


def commit_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a consumer group's position backwards in a partition."""
    return topic.commit_regressions(inputs.commits(spark, folder))


# --- current transactions and history ----------------------------------------


def transaction_dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One record per transactionId: the latest delivery, with the number of deliveries."""
    return inputs.latest(spark, folder)


def retry_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions delivered more than once, telling identical retries from corrections."""
    return cur.retry_report(inputs.decoded(spark, folder))


def history_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The typed history without its at-least-once landing copies."""
    return cur.history_dedup(inputs.history(spark, folder))


def history_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge history and topic into a stored table of current transactions, newer messages winning; returns its rows.

    ``table`` is the table's path.  Merging again updates only what is new; without a path
    the table is a new one, in a run folder.
    """
    stored = current_table(spark, table or new_run(spark, "current_transactions").output)
    candidates = cur.upsert_candidates(inputs.history(spark, folder), inputs.decoded_with_copies(spark, folder))
    merge_current(stored, candidates, stored.next_version(spark))
    return stored.read(spark).select(*cur.UPSERT_COLUMNS)


def history_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transactions whose latest topic version changed quantity or total."""
    return cur.history_corrections(inputs.history(spark, folder), inputs.latest(spark, folder))


def transactions_as_of(
    spark: SparkSession, folder: str, as_of: datetime | str = "2026-03-15 00:00:00+00:00"
) -> DataFrame:
    """Current transactions as they stood at ``as_of``."""
    return cur.transactions_as_of(inputs.history(spark, folder), inputs.decoded_with_copies(spark, folder), as_of)


def canonical_topic_republish(spark: SparkSession, folder: str, topic: str = "transaction.clean") -> DataFrame:
    """Publish the deduplicated transactions as canonical JSON keyed by transactionId; return what was written.

    Without a broker the clean topic is written as a Parquet archive in a new
    run folder under the shared checkpoint directory.
    """
    run = new_run(spark, "clean_topic")
    write_topic(cur.canonical_messages(inputs.latest(spark, folder)), topic, archive_path=run.output)
    written = spark.read.parquet(run.output)
    return written.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


# --- analytics over current transactions -------------------------------------


def revenue_by_category_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units and revenue per normalised category and currency."""
    return analytics.revenue_by_category_daily(inputs.current(spark, folder))


def currency_normalised_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue in the reporting currency, each purchase at the last rate known by then."""
    return revenue.converted_daily(inputs.current(spark, folder), read_table(spark, folder, "exchange_rates"))


def refund_netted_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per currency less the disputes refunded on that day."""
    return revenue.net_of_refunds(
        inputs.current(spark, folder), inputs.disputes(spark, folder), read_table(spark, folder, "dispute_closures"))


def revenue_restatement(spark: SparkSession, folder: str, grace_hours: int = 24) -> DataFrame:
    """Each day's revenue as known when its books closed, beside what late purchases and corrections made of it."""
    return restatement.revenue_restatement(
        inputs.history(spark, folder), inputs.decoded_with_copies(spark, folder), grace_hours)


def frequently_bought_together(spark: SparkSession, folder: str, one_in: int = 20_000) -> DataFrame:
    """Pairs of products that customers often buy on the same day, and how far beyond chance."""
    bought = inputs.current(spark, folder, ("customerId", "transactionDate", "productId"))
    return demand.bought_together(inputs.materialised(demand.daily_baskets(bought)), one_in)


def category_demand_forecast(spark: SparkSession, folder: str, first_day: date = date(2026, 3, 22)) -> DataFrame:
    """Units each category is expected to sell on each of the seven days from ``first_day`` on."""
    return demand.category_forecast(inputs.current(spark, folder), first_day)


def customer_erasure(spark: SparkSession, folder: str, customer_ids: Sequence[str] | None = None) -> DataFrame:
    """Write archive, history and disputes anew without some customers; returns the rows removed and kept.

    The new tables are in a run folder under the shared checkpoint directory and the
    given ones stay as they are.  Without ``customer_ids`` the three smallest ids
    with a dispute are erased.
    """
    if customer_ids is None:
        known = inputs.disputes(spark, folder).select("customer_id").where("customer_id <> ''").distinct()
        customer_ids = [row.customer_id for row in known.orderBy("customer_id").limit(3).collect()]
    run = new_run(spark, "customer_erasure")
    tables = {
        "topic_archive": read_archive(spark, inputs.archive_path(folder)),
        "txn_history": inputs.history(spark, folder),
        "disputes": inputs.disputes(spark, folder),
    }
    report = [(name, *erasure.erase_customers(rows, name, customer_ids, run.sub(f"{name}.parquet")))
              for name, rows in tables.items()]
    return spark.createDataFrame(report, "table_name string, removed long, kept long")


def revenue_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, revenue and average amount per normalised payment method and currency."""
    return analytics.revenue_by_payment_method(inputs.current(spark, folder))


def top_products_by_units(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units sold."""
    return analytics.top_products_by_units(inputs.current(spark, folder), k)


def top_customers_share(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most purchases and their share of all purchases."""
    return analytics.top_customers_share(inputs.materialised(inputs.current(spark, folder)), k)


def customer_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, spend, distinct products and first and last purchase per customer and currency."""
    return analytics.customer_spend_summary(inputs.current(spark, folder))


def category_brand_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and units per category and brand, with category subtotals and a grand total."""
    return analytics.category_brand_rollup(inputs.current(spark, folder))


def quantity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count, share and cumulative share of each purchased quantity."""
    return analytics.quantity_distribution(inputs.materialised(inputs.current(spark, folder)))


def amount_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Totals more than half a cent away from unit price times quantity."""
    return analytics.amount_mismatch_audit(inputs.current(spark, folder))


def spend_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases more than three standard deviations above their customer's mean amount."""
    return analytics.spend_outliers(inputs.materialised(inputs.current(spark, folder)))


def category_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings behind each normalised category, to audit text normalisation."""
    return analytics.category_spellings(inputs.current(spark, folder))


def new_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Customers making their first purchase, and returning customers, per UTC day."""
    return analytics.new_customers_daily(inputs.materialised(inputs.current(spark, folder)))


def customer_weekly_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Retention by weekly cohort: customers purchasing again in each later week."""
    return analytics.customer_weekly_cohorts(inputs.materialised(inputs.current(spark, folder)))


def running_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase's position and cumulative spend within its customer and currency."""
    return sequences.running_customer_spend(inputs.materialised(inputs.current(spark, folder)))


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct purchasing customers per UTC day, in bounded memory."""
    return sketches.approx_distinct_customers_daily(inputs.current(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of transaction amount per currency."""
    return sketches.approx_amount_quantiles(inputs.current(spark, folder))


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least 1% of purchases, with their counts."""
    return sketches.heavy_hitter_products(inputs.materialised(inputs.current(spark, folder)))


def stratified_transaction_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible 1% sample of current transactions, at the same rate in every category."""
    return sketches.stratified_sample(inputs.current(spark, folder), fraction, seed)


# --- catalog -------------------------------------------------------------------


def catalog_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every catalog product."""
    return cat.catalog_current(inputs.catalog(spark, folder))


def catalog_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog versions as validity intervals, each valid until the next version starts."""
    return cat.validity_intervals(inputs.catalog(spark, folder))


def transaction_catalog_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Each current transaction with the catalog version valid at its transaction time."""
    return cat.enrich_with_catalog(inputs.current(spark, folder), inputs.catalog(spark, folder))


def price_deviation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions charged more than 1% away from the list price valid at that time."""
    return cat.price_deviation(inputs.current(spark, folder), inputs.catalog(spark, folder))


def catalog_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List price change from each catalog version to the next, in percent."""
    return cat.price_changes(inputs.catalog(spark, folder))


def brand_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's share of units sold within its category, over current transactions."""
    return analytics.brand_share_by_category(inputs.current(spark, folder))


def dispute_outcomes_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Dispute claims and amounts per product category and outcome."""
    return disp.dispute_outcomes_by_category(inputs.current(spark, folder), inputs.disputes(spark, folder))


# --- disputes ------------------------------------------------------------------


def customer_dispute_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Claims, fraud, open claims, amount and first and last claim per customer."""
    return disp.customer_dispute_summary(inputs.disputes(spark, folder))


def dispute_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Dispute counts and amounts per normalised reason and outcome."""
    return disp.dispute_reason_breakdown(inputs.disputes(spark, folder))


def disputes_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Dispute claims whose transaction id matches no current transaction."""
    return disp.disputes_unmatched(inputs.disputes(spark, folder), inputs.current(spark, folder))


def dispute_rate_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current transactions disputed, and confirmed as fraud, per payment method."""
    return disp.dispute_rate_by_payment_method(inputs.current(spark, folder), inputs.disputes(spark, folder))


def dispute_latency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from purchase to dispute, per normalised reason."""
    return disp.dispute_latency_summary(inputs.disputes(spark, folder), inputs.current(spark, folder))


# --- purchases and browsing ----------------------------------------------------


def activity_purchase_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: customers who viewed it, and those who bought it at or after their first view."""
    views = inputs.activity(spark, folder).where(
        (F.col("event") == "view")
        & F.col("customerId").isNotNull()
        & F.col("productId").isNotNull()
        & F.col("event_time").isNotNull()
    )
    first = views.groupBy("productId", "customerId").agg(F.min("event_time").alias("first_view"))
    bought = (
        inputs.current(spark, folder)
        .where(F.col("transactionDate").isNotNull())
        .groupBy("productId", "customerId")
        .agg(F.max("transactionDate").alias("last_buy"))
    )
    joined = first.join(bought, ["productId", "customerId"], "left")
    return (
        joined.groupBy("productId")
        .agg(
            F.count(F.lit(1)).alias("viewers"),
            F.count(F.when(F.col("last_buy") >= F.col("first_view"), 1)).alias("buyers"),
        )
        .withColumn("conversion", F.col("buyers") / F.col("viewers"))
    )
