"""Shared inputs of the named jobs, each built lazily from the table folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.current import UPSERT_COLUMNS, dedup_latest, history_upsert
from tallyflow.operators.decode import decode_activity, decode_transactions, parse_transactions
from tallyflow.schema import ACTIVITY_TOPIC, TRANSACTION_TOPIC
from tallyflow.sources.archive import distinct_messages, read_archive, stream_archive
from tallyflow.sources.tables import read_table, table_path
from tallyflow.session import shared_folder

DECODED_KEEP = ("partition", "offset", "key", "timestamp")

# Session setting: "false" declares that the topic archive holds no copies of
# a message (for example one written by the archive writer, which removes them
# on write), so readers skip the copy-removing shuffle of the whole archive.
ARCHIVE_HAS_COPIES = "spark.tallyflow.archive.hasCopies"


def archive_has_copies(spark: SparkSession) -> bool:
    """Whether readers must remove archive copies (unless the session declares the archive copy-free)."""
    return (spark.conf.get(ARCHIVE_HAS_COPIES, "true") or "true").lower() != "false"


def without_copies(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Remove archive copies unless the session declares the archive copy-free."""
    return distinct_messages(df) if archive_has_copies(spark) else df


def archive_path(folder: str) -> str:
    """Location of the topic archive in the table folder."""
    return table_path(folder, "topic_archive")


def messages(
    spark: SparkSession, folder: str, topic: str | None = TRANSACTION_TOPIC, columns: list | None = None
) -> DataFrame:
    """Distinct messages of a topic (all topics when ``topic`` is None).

    ``columns`` (names or expressions) are projected before archive copies are
    removed.  Copies agree in every column, so this is exact, and a report
    that needs only positions and sizes never shuffles payload bytes.
    """
    archived = read_archive(spark, archive_path(folder), topic)
    if columns is not None:
        archived = archived.select(*columns)
    return without_copies(spark, archived)


def message_sizes(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Distinct messages as (topic, partition, offset, timestamp, value_len); value_len is null for tombstones."""
    cols = ["topic", "partition", "offset", "timestamp", F.octet_length("value").cast("long").alias("value_len")]
    return messages(spark, folder, topic, cols)


def archive_stream(spark: SparkSession, folder: str, topic: str | None = TRANSACTION_TOPIC) -> DataFrame:
    """The topic archive read as a stream (a stand-in for the live topic)."""
    return stream_archive(spark, archive_path(folder), topic)


def validation_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """(partition, offset, timestamp, error, null_record) of every distinct transaction message.

    Copies decode identically, so messages are validated where they are read
    and only these few columns are shuffled to drop the copies, not payloads.
    """
    archived = read_archive(spark, archive_path(folder), TRANSACTION_TOPIC)
    outcomes = parse_transactions(archived.select("partition", "offset", "timestamp", "value"))
    return without_copies(spark, outcomes.select("partition", "offset", "timestamp", "error", "null_record"))


def decoded(spark: SparkSession, folder: str, keep: tuple[str, ...] = DECODED_KEEP) -> DataFrame:
    """Typed purchase records of distinct transaction messages, with envelope columns ``keep``."""
    return decode_transactions(messages(spark, folder), keep=keep)


def decoded_with_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records without removing archive copies, for steps that are insensitive to them."""
    return decode_transactions(read_archive(spark, archive_path(folder), TRANSACTION_TOPIC), keep=DECODED_KEEP)


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The typed history of transactions landed before the topic's retention cut."""
    return read_table(spark, folder, "txn_history")


def latest(spark: SparkSession, folder: str) -> DataFrame:
    """One record per transactionId from the topic: the latest delivery."""
    return dedup_latest(decoded(spark, folder))


def current(spark: SparkSession, folder: str, columns: Sequence[str] = UPSERT_COLUMNS) -> DataFrame:
    """Current transactions: the history merged with the topic, one record per transactionId.

    A job that needs few ``columns`` names them, as the merge would shuffle the others too.

    Archive copies tie on precedence and carry equal values, so the merge does
    not need them removed first, which saves a shuffle of the whole topic.
    """
    return history_upsert(history(spark, folder), decoded_with_copies(spark, folder), columns)


def materialised(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it from there.

    Used for inputs that a job reads more than once (a table joined back to
    its own aggregates, or model training that passes over its data many
    times): the decode and deduplication behind them then run once, and the
    cut lineage survives the loss of executors.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def activity(spark: SparkSession, folder: str) -> DataFrame:
    """Browse events of topic activity, decoded."""
    return decode_activity(messages(spark, folder, ACTIVITY_TOPIC))


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Product catalog versions."""
    return read_table(spark, folder, "product_catalog")


def disputes(spark: SparkSession, folder: str) -> DataFrame:
    """Chargeback claims."""
    return read_table(spark, folder, "disputes")


def commits(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer group offset commits."""
    return read_table(spark, folder, "offset_commits")
