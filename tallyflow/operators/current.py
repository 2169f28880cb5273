"""Current state of transactions: latest deliveries, history landing and upserts.

Producers retry (same payload at a later offset) and correct (same
transactionId, other quantity and total).  The typed history holds what was
landed before the topic's retention cut, with at-least-once copies.  These
operators turn both into one current record per transactionId.

Every "latest per key" here is a single hash/sort aggregate taking the max of a
struct whose leading fields are the precedence, so Spark combines map-side
and shuffles at most one row per key and input split; no window sorts a whole
key group.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow.schema import TRANSACTION, TRANSACTION_FIELDS, TRANSACTION_TOPIC
from tallyflow.session import shared_folder

HISTORY_COLUMNS = [*TRANSACTION_FIELDS, "src_topic", "src_partition", "src_offset", "landed_at"]
UPSERT_COLUMNS = [*TRANSACTION_FIELDS, "origin", "src_partition", "src_offset"]

# A current record with when it became known, as stored tables keep it.
CURRENT_SCHEMA = StructType([*TRANSACTION.fields]).add("origin", "string").add("src_partition", "integer").add(
    "src_offset", "long").add("known_at", "timestamp")


def dedup_latest(decoded: DataFrame) -> DataFrame:
    """One record per transactionId: the delivery with the greatest (timestamp, partition, offset).

    ``decoded`` holds distinct messages with ``timestamp``, ``partition``,
    ``offset`` and the 12 fields.  Null ids are dropped; ids compare exactly.
    ``deliveries`` counts the decoded messages carrying the id.
    """
    rows = decoded.where(F.col("transactionId").isNotNull())
    payload = ["partition", "offset", *[f for f in TRANSACTION_FIELDS if f != "transactionId"]]
    agg = rows.groupBy("transactionId").agg(
        F.max_by(F.struct(*payload), F.struct("timestamp", "partition", "offset")).alias("_w"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return agg.select(
        "transactionId", "_w.partition", "_w.offset", *[f"_w.{f}" for f in payload[2:]], "deliveries"
    ).select("transactionId", "partition", "offset", *TRANSACTION_FIELDS[1:], "deliveries")


def retry_report(decoded: DataFrame) -> DataFrame:
    """Transactions delivered more than once: deliveries, distinct versions, first and last time.

    Versions count distinct tuples of the 12 fields, two nulls counting equal:
    a hash of the tuple is not used, the tuple itself is compared, so two
    versions can never collide.
    """
    rows = decoded.where(F.col("transactionId").isNotNull())
    per_version = rows.groupBy("transactionId", *TRANSACTION_FIELDS[1:]).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    )
    return (
        per_version.groupBy("transactionId")
        .agg(
            F.sum("n").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
            F.min("lo").alias("first_ts"),
            F.max("hi").alias("last_ts"),
        )
        .where(F.col("deliveries") >= 2)
        .select("transactionId", F.col("deliveries").cast("long"), "versions", "first_ts", "last_ts")
    )


def history_dedup(history: DataFrame) -> DataFrame:
    """Drop at-least-once landing copies: one row per (src_topic, src_partition, src_offset).

    Copies of a landed message are equal in every column, so a whole-row hash
    ``distinct`` removes exactly them without sorting.
    """
    return history.select(*HISTORY_COLUMNS).distinct()


def as_history_rows(decoded: DataFrame, landed_at: Column | None = None, topic: str = TRANSACTION_TOPIC) -> DataFrame:
    """Map decoded messages to history rows (source position and landing time)."""
    when = landed_at if landed_at is not None else F.current_timestamp()
    return decoded.select(
        *TRANSACTION_FIELDS,
        F.lit(topic).alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        when.alias("landed_at"),
    )


def new_history_rows(decoded: DataFrame, history: DataFrame, landed_at: Column | None = None) -> DataFrame:
    """Decoded messages not yet in the history, as history rows (an anti-join on source position)."""
    rows = as_history_rows(decoded, landed_at)
    landed = history.select("src_topic", "src_partition", "src_offset")
    return rows.join(landed, ["src_topic", "src_partition", "src_offset"], "left_anti").select(*HISTORY_COLUMNS)


def append_new_history(decoded: DataFrame, history_path: str, landed_at: Column | None = None) -> DataFrame:
    """Append decoded messages missing from the Parquet history at ``history_path``; return them.

    The new rows are fixed (checkpointed to the session's shared folder)
    before they are written, so the returned frame is what was appended and
    is not re-evaluated against the grown history.  Running it again on the
    same input appends nothing, and existing history rows are never changed.
    """
    spark = decoded.sparkSession
    history = spark.read.parquet(history_path)
    fresh = new_history_rows(decoded, history, landed_at)
    shared_folder(spark)
    fixed = fresh.checkpoint(eager=True)
    fixed.write.mode("append").parquet(history_path)
    return fixed


def _rank(origin: Column, time: Column, partition: Column, offset: Column) -> Column:
    """Precedence of a candidate record: origin (topic over history), then time, partition, offset."""
    return F.struct(origin.alias("o"), time.alias("t"), partition.alias("p"), offset.alias("n")).alias("_rank")


def upsert_candidates(history: DataFrame, decoded: DataFrame) -> DataFrame:
    """History rows and decoded messages in one frame, with a precedence tuple ``_rank``.

    A topic message beats any history row; among messages the greatest
    (timestamp, partition, offset) wins; among history rows the greatest
    (landed_at, src_partition, src_offset).
    """
    return history_candidates(history).unionByName(topic_candidates(decoded))


def history_candidates(history: DataFrame) -> DataFrame:
    """History rows as :func:`upsert_candidates` has them."""
    return history.where(F.col("transactionId").isNotNull()).select(
        *TRANSACTION_FIELDS,
        F.lit("history").alias("origin"),
        "src_partition",
        "src_offset",
        _rank(F.lit(0), F.col("landed_at"), F.col("src_partition"), F.col("src_offset")),
    )


def topic_candidates(decoded: DataFrame) -> DataFrame:
    """Decoded messages as :func:`upsert_candidates` has them."""
    return decoded.where(F.col("transactionId").isNotNull()).select(
        *TRANSACTION_FIELDS,
        F.lit("topic").alias("origin"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        _rank(F.lit(1), F.col("timestamp"), F.col("partition"), F.col("offset")),
    )


def latest_candidates(candidates: DataFrame) -> DataFrame:
    """One current record per transactionId from :func:`upsert_candidates` rows, with when it became known."""
    return upsert(candidates.withColumn("known_at", F.col("_rank.t")), [*UPSERT_COLUMNS, "known_at"])


def precedence(of: str = "") -> Column:
    """Precedence of a stored record (a column prefix ``of``), in the order of candidates."""
    origin = (F.col(f"{of}origin") == "topic").cast("int")
    return F.struct(origin, f"{of}known_at", f"{of}src_partition", f"{of}src_offset")


def upsert(candidates: DataFrame, columns: Sequence[str] = UPSERT_COLUMNS) -> DataFrame:
    """One current record per transactionId from :func:`upsert_candidates` rows; only ``columns`` are shuffled."""
    payload = [c for c in columns if c != "transactionId"]
    agg = candidates.groupBy("transactionId").agg(F.max_by(F.struct(*payload), F.col("_rank")).alias("_w"))
    return agg.select("transactionId", "_w.*").select(*columns)


def history_upsert(history: DataFrame, decoded: DataFrame, columns: Sequence[str] = UPSERT_COLUMNS) -> DataFrame:
    """Merge decoded messages into the history: one current record per transactionId, or some ``columns`` of it.

    Archive copies need no removal here: they carry equal precedence and equal
    values, so whichever wins gives the same record.
    """
    return upsert(upsert_candidates(history, decoded), columns)


def transactions_as_of(history: DataFrame, decoded: DataFrame, as_of: datetime | str) -> DataFrame:
    """The current records as they stood at ``as_of``: only candidates known by then."""
    cutoff = F.lit(as_of).cast("timestamp")
    return history_upsert(
        history.where(F.col("landed_at") <= cutoff), decoded.where(F.col("timestamp") <= cutoff)
    )


def history_latest(history: DataFrame) -> DataFrame:
    """Latest history version per transactionId by (landed_at, src_partition, src_offset)."""
    rows = history.where(F.col("transactionId").isNotNull())
    payload = [f for f in TRANSACTION_FIELDS if f != "transactionId"]
    agg = rows.groupBy("transactionId").agg(
        F.max_by(F.struct(*payload), F.struct("landed_at", "src_partition", "src_offset")).alias("_w")
    )
    return agg.select("transactionId", *[F.col(f"_w.{c}").alias(c) for c in payload])


def history_corrections(history: DataFrame, latest: DataFrame) -> DataFrame:
    """Landed transactions whose latest topic version changed quantity or total."""
    h = history_latest(history).select(
        "transactionId",
        F.col("productQuantity").alias("history_quantity"),
        F.col("totalAmount").alias("history_total"),
    )
    t = latest.select(
        "transactionId",
        F.col("productQuantity").alias("topic_quantity"),
        F.col("totalAmount").alias("topic_total"),
    )
    changed = ~F.col("history_quantity").eqNullSafe(F.col("topic_quantity")) | ~F.col(
        "history_total"
    ).eqNullSafe(F.col("topic_total"))
    return h.join(t, "transactionId").where(changed).select(
        "transactionId", "history_quantity", "history_total", "topic_quantity", "topic_total"
    )


def canonical_json(records: DataFrame) -> Column:
    """One JSON object of the 12 fields: nulls as JSON null, dates as UTC ISO text with 'Z'.

    JSON has no infinite number, so one is written as a number too large for a double,
    which reads back as infinite.
    """
    text = F.to_json(
        F.struct(*TRANSACTION_FIELDS),
        {
            "ignoreNullFields": "false",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
            "timeZone": "UTC",
        },
    )
    # Quotes inside a text are escaped, so only a number's own field can look like this.
    return F.regexp_replace(text, r'"(productPrice|currency|totalAmount)":"(-?)Infinity"', '"$1":$21e999')


def canonical_messages(latest: DataFrame) -> DataFrame:
    """Clean-topic messages: key = transactionId, value = canonical JSON of the record."""
    return latest.select(F.col("transactionId").alias("key"), canonical_json(latest).alias("value"))
