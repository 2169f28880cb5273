"""Topic-level operators on message envelopes: positions, offsets, sizes and commits.

A topic partition is the unit Kafka orders messages in, and at scale one
partition can hold far more than a task should sort.  Operators that need a
running value along the offsets (out-of-order detection) therefore split each
partition into fixed offset blocks: a small per-block summary carries the
running value across blocks, and each block is ordered on its own.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import hex_text

# Offsets per block when a running value is computed along a partition.
OFFSET_BLOCK = 1 << 20


def compaction(messages: DataFrame) -> DataFrame:
    """Latest value per (topic, partition, key), dropping keys whose latest value is a tombstone."""
    keyed = messages.where(F.col("key").isNotNull())
    agg = keyed.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "value"), F.col("offset")).alias("_w")
    )
    return agg.where(F.col("_w.value").isNotNull()).select(
        "topic",
        "partition",
        hex_text("key").alias("key_hex"),
        F.col("_w.offset").alias("offset"),
        hex_text(F.col("_w.value")).alias("value_hex"),
    )


def partition_offset_ranges(sizes: DataFrame) -> DataFrame:
    """Offset range, count, gaps, time range, payload bytes and tombstones per partition.

    ``sizes`` has one row per message with ``value_len`` (null for a tombstone).
    """
    return (
        sizes.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.sum(F.coalesce(F.col("value_len"), F.lit(0))).alias("value_bytes"),
            F.count(F.when(F.col("value_len").isNull(), 1)).alias("tombstones"),
        )
        .select(
            "topic",
            "partition",
            "min_offset",
            "max_offset",
            "messages",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
            "first_ts",
            "last_ts",
            F.col("value_bytes").cast("long"),
            "tombstones",
        )
    )


def out_of_order(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages stamped earlier than some lower offset of the same partition.

    prior_max = max timestamp over lower offsets = greatest(max over earlier
    blocks, running max within the block before this row).
    """
    rows = messages.select("topic", "partition", "offset", "timestamp").withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block))
    )
    part = ["topic", "partition"]
    block_max = rows.groupBy(*part, "_block").agg(F.max("timestamp").alias("_bmax"))
    earlier = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(*part, "_block", F.max("_bmax").over(earlier).alias("_carry"))
    within = Window.partitionBy(*part, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_local", F.max("timestamp").over(within))
    joined = local.join(carried, [*part, "_block"])
    prior = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.where(F.col("timestamp") < prior).select(
        "topic", "partition", "offset", "timestamp", prior.alias("prior_max")
    )


def utc_minute(ts: Column) -> Column:
    """The timestamp truncated to its UTC minute."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 60) * 60)


def throughput_per_minute(sizes: DataFrame) -> DataFrame:
    """Messages and bytes per topic and minute, with the busiest partition's share."""
    per_partition = sizes.groupBy("topic", utc_minute(F.col("timestamp")).alias("minute"), "partition").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.col("value_len"), F.lit(0))).alias("b")
    )
    return (
        per_partition.groupBy("topic", "minute")
        .agg(F.sum("n").alias("messages"), F.sum("b").alias("value_bytes"), F.max("n").alias("_top"))
        .select(
            "topic",
            "minute",
            F.col("messages").cast("long"),
            F.col("value_bytes").cast("long"),
            (F.col("_top") / F.col("messages")).alias("max_partition_share"),
        )
    )


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def partition_skew(sizes: DataFrame) -> DataFrame:
    """Per topic and UTC hour: how unevenly messages and bytes spread over partitions.

    skew is the busiest partition's messages over the mean of the partitions
    that received any; 1.0 means perfectly even.  A hot message key shows up as
    one partition whose skew stays high hour after hour.
    """
    per_partition = sizes.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour"), "partition").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.col("value_len"), F.lit(0))).alias("b")
    )
    return (
        per_partition.groupBy("topic", "hour")
        .agg(
            F.sum("n").alias("messages"),
            F.sum("b").alias("value_bytes"),
            F.count(F.lit(1)).alias("partitions"),
            F.max_by("partition", F.struct("n", F.col("partition"))).alias("busiest_partition"),
            F.max("n").alias("busiest_messages"),
        )
        .select(
            "topic",
            "hour",
            F.col("messages").cast("long"),
            F.col("value_bytes").cast("long"),
            "partitions",
            "busiest_partition",
            "busiest_messages",
            (F.col("busiest_messages") * F.col("partitions") / F.col("messages")).alias("skew"),
        )
    )


def payload_size_profile(sizes: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Sizes per topic, with an exact nearest-rank percentile.

    The percentile comes from the histogram of value lengths: one row per
    (topic, length), whose count is bounded by the largest payload size, not
    by the number of messages.
    """
    sized = sizes.select("topic", F.col("value_len").alias("len"))
    hist = sized.groupBy("topic", "len").agg(F.count(F.lit(1)).alias("n"))
    non_null = hist.where(F.col("len").isNotNull())
    run = Window.partitionBy("topic").orderBy("len").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("topic")
    ranked = non_null.select(
        "topic", "len", F.sum("n").over(run).alias("cum"), F.sum("n").over(whole).alias("total")
    )
    pct = ranked.where(F.col("cum") >= F.ceil(F.col("total") * F.lit(quantile) - F.lit(1e-9))).groupBy("topic").agg(
        F.min("len").alias("p99_bytes")
    )
    summary = hist.groupBy("topic").agg(
        F.sum("n").alias("messages"),
        F.sum(F.when(F.col("len").isNull(), F.col("n")).otherwise(0)).alias("tombstones"),
        F.sum(F.when(F.col("len") == 0, F.col("n")).otherwise(0)).alias("empty_values"),
        F.min("len").alias("min_bytes"),
        F.max("len").alias("max_bytes"),
        (F.sum(F.col("len") * F.col("n")) / F.sum(F.when(F.col("len").isNotNull(), F.col("n")))).alias("avg_bytes"),
    )
    return summary.join(pct, "topic", "left").select(
        "topic",
        F.col("messages").cast("long"),
        F.col("tombstones").cast("long"),
        F.col("empty_values").cast("long"),
        "min_bytes",
        "max_bytes",
        "avg_bytes",
        "p99_bytes",
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the commit with the latest commit_ts, ties to the larger offset."""
    agg = commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by(F.struct("committed_offset", "commit_ts"), F.struct("commit_ts", "committed_offset")).alias("_w")
    )
    return agg.select(
        "group_id", "topic", "partition", F.col("_w.committed_offset").alias("committed_offset"),
        F.col("_w.commit_ts").alias("last_commit_ts"),
    )


def log_bounds(messages: DataFrame) -> DataFrame:
    """Smallest and largest archived offset per (topic, partition)."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Latest commit per group and partition against the archived log's end, with lag and range check."""
    latest = latest_commits(commits)
    bounds = log_bounds(messages)
    joined = latest.join(bounds, ["topic", "partition"], "left")
    end = F.col("_hi") + 1
    return joined.select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "last_commit_ts",
        end.alias("end_offset"),
        (end - F.col("committed_offset")).alias("lag"),
        F.when(F.col("_lo").isNotNull(), F.col("committed_offset") < F.col("_lo")).alias("out_of_range"),
    )


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards in a partition."""
    distinct = commits.dropDuplicates()
    order = Window.partitionBy("group_id", "topic", "partition").orderBy("commit_ts", "committed_offset")
    with_prev = distinct.select(
        "group_id", "topic", "partition", "commit_ts", "committed_offset",
        F.lag("committed_offset").over(order).alias("previous_offset"),
    )
    return with_prev.where(F.col("committed_offset") < F.col("previous_offset"))


def group_start_offsets(commits: DataFrame, messages: DataFrame, group: str, topic: str) -> DataFrame:
    """Start offset per partition for a consumer group, reset to earliest when missing or out of range."""
    latest = latest_commits(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
    bounds = log_bounds(messages.where(F.col("topic") == topic))
    joined = bounds.join(latest.drop("group_id"), ["topic", "partition"], "left")
    start = F.when(
        F.col("committed_offset").isNull() | (F.col("committed_offset") < F.col("_lo")), F.col("_lo")
    ).otherwise(F.col("committed_offset"))
    return joined.select("topic", "partition", start.alias("start_offset"))


def from_start_offsets(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after their partition's start offset.

    ``starts`` has one row per topic partition, a count fixed by the topic's
    configuration rather than by data volume, so it is broadcast.
    """
    joined = messages.join(F.broadcast(starts), ["topic", "partition"])
    return joined.where(F.col("offset") >= F.col("start_offset")).drop("start_offset")


def timestamp_start_offsets(messages: DataFrame, start_time: datetime | str) -> DataFrame:
    """Per partition, the smallest offset stamped at or after ``start_time``."""
    cutoff = F.lit(start_time).cast("timestamp")
    return (
        messages.where(F.col("timestamp") >= cutoff)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("start_offset"))
    )


def offset_ranges_filter(ranges: Mapping[int, tuple[int, int]]) -> Column:
    """Predicate for [start, end) offset ranges per partition; it reaches the Parquet scan."""
    cond = F.lit(False)
    for partition, (start, end) in sorted(ranges.items()):
        cond = cond | (
            (F.col("partition") == F.lit(partition))
            & (F.col("offset") >= F.lit(start))
            & (F.col("offset") < F.lit(end))
        )
    return cond
