"""Streaming jobs run to completion over the archive, returning their output as a table.

Each job streams the topic archive (a stand-in for the live topic) with an
``availableNow`` trigger into fresh folders under the session's shared
checkpoint directory, waits for the query to finish, and reads back what the job
wrote.  A large archive is read in several micro-batches of whole files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import hex_text
from tallyflow.operators.analytics import utc_date
from tallyflow.operators.current import append_new_history
from tallyflow.operators.decode import parse_transactions, raw_lines
from tallyflow.plans import inputs
from tallyflow.schema import ENVELOPE, TRANSACTION_TOPIC
from tallyflow.streaming import pipelines as pipe
from tallyflow.streaming.replay import WriteBatch, batch_files, replay_archive
from tallyflow.streaming.sinks import (
    JSON_LINE_OPTIONS,
    RECORD_COLUMNS,
    RunFolders,
    new_run,
    read_json_lines,
    record_schema,
    run_to_end,
)

LINE_SCHEMA = "partition INT, offset BIGINT, line STRING"
RECORD_SCHEMA = record_schema(True)


def replay(
    spark: SparkSession, folder: str, name: str, write: WriteBatch, run: RunFolders, topic: str | None = TRANSACTION_TOPIC
) -> None:
    """Stream the messages that the archive has and ``run`` has not written yet, each once."""
    run_to_end(replay_archive(
        spark, inputs.archive_path(folder), write, run.checkpoint, topic, f"{name}-{run.root[-8:]}", available_now=True))


def topic_scan(spark: SparkSession, folder: str, run: RunFolders | None = None) -> DataFrame:
    """Every message of topic transaction with its envelope, key and value as hexadecimal text, as a stream delivers it.

    With the ``run`` of an earlier call the stream goes on after its last finished micro-batch,
    and all messages so far are returned.
    """
    run = run or new_run(spark, "topic_scan")
    replay(spark, folder, "scan", batch_files(run.output, lambda messages: messages), run)
    return spark.read.schema(ENVELOPE).parquet(run.output).select(
        F.hex("key").alias("key_hex"), F.hex("value").alias("value_hex"), "topic", "partition", "offset", "timestamp")


def run_raw_job(spark: SparkSession, folder: str, run: RunFolders) -> DataFrame:
    """Go on with the raw job in ``run`` and read its lines back."""
    replay(spark, folder, "raw", batch_files(run.output, raw_lines, "json", options=JSON_LINE_OPTIONS), run)
    return read_json_lines(spark, run.output, LINE_SCHEMA).drop("batch")


def raw_topic_lines(spark: SparkSession, folder: str, run: RunFolders | None = None) -> DataFrame:
    """Raw job over topic transaction from the earliest offset: one text line per message.

    With the ``run`` of an earlier call the job goes on where it stopped.
    """
    return run_raw_job(spark, folder, run or new_run(spark, "raw_topic_lines"))


def topic_replay_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """A second raw run with a new checkpoint replays every retained message from the start."""
    run_raw_job(spark, folder, new_run(spark, "raw_first_run"))
    return run_raw_job(spark, folder, new_run(spark, "raw_replay_run"))


def transaction_topic_json_lines(
    spark: SparkSession, folder: str, strict: bool = False, run: RunFolders | None = None
) -> DataFrame:
    """Typed job writing one JSON line per accepted record (with its partition and offset).

    With the ``run`` of an earlier call the job goes on where it stopped.
    """
    run = run or new_run(spark, "transaction_json_lines")
    records = partial(pipe.typed_records, strict=strict)
    replay(spark, folder, "typed", batch_files(run.output, records, "json", options=JSON_LINE_OPTIONS), run)
    return read_json_lines(spark, run.output, RECORD_SCHEMA).select(*RECORD_COLUMNS)


def transaction_quarantine_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest that never stops: returns the quarantine of rejected messages."""
    run = new_run(spark, "quarantine_ingest")

    def write(messages: DataFrame, batch_id: int) -> None:
        pipe.split_batch(parse_transactions(messages), batch_id, run.sub("typed"), run.sub("quarantine"))

    replay(spark, folder, "quarantine", write, run)
    return spark.read.parquet(run.sub("quarantine")).select("partition", "offset", "error", "value_hex")


def topic_archive_writer(spark: SparkSession, folder: str) -> DataFrame:
    """Copy all topics into a Parquet archive partitioned by topic and message date."""
    run = new_run(spark, "topic_archive_writer")
    partitions = ("topic", "msg_date")
    rows = batch_files(run.output, lambda messages: pipe.gathered(pipe.archive_rows(messages), *partitions), partition_by=partitions)
    replay(spark, folder, "archive", rows, run, topic=None)
    written = spark.read.parquet(run.output)
    return written.select(
        "topic", "partition", "offset", hex_text("key").alias("key_hex"), hex_text("value").alias("value_hex"),
        "timestamp", "timestampType", F.col("msg_date").cast("date").alias("msg_date"),
    )


def dead_letter_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages republished to the dead-letter topic (here its Parquet archive)."""
    run = new_run(spark, "dead_letter_topic")
    replay(spark, folder, "dlq", batch_files(
        run.output, lambda messages: pipe.dead_letter_messages(parse_transactions(messages))), run)
    dlq = spark.read.parquet(run.output)

    def header(name: str) -> F.Column:
        hit = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
        return F.try_element_at(hit, F.lit(1))["value"].cast("string")

    return dlq.select(
        header("source_partition").cast("int").alias("source_partition"),
        header("source_offset").cast("long").alias("source_offset"),
        hex_text("key").alias("key_hex"),
        hex_text("value").alias("value_hex"),
        header("error").alias("error"),
    )


def streaming_dedup_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each transactionId once, from the delivery seen first in the stream."""
    run = new_run(spark, "first_seen")
    query = pipe.first_seen_pipeline(
        inputs.archive_stream(spark, folder), run.output, run.checkpoint, query_name=f"first-seen-{run.root[-8:]}",
        available_now=True,
    )
    run_to_end(query)
    return spark.read.parquet(run.output)


def transaction_daily_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream decoded records into a table partitioned by UTC transaction date; report each partition."""
    run = new_run(spark, "daily_partitions")

    def dated(messages: DataFrame) -> DataFrame:
        records = pipe.typed_records(messages, strict=False)
        return pipe.gathered(records.withColumn("tx_date", utc_date(F.col("transactionDate"))), "tx_date")

    replay(spark, folder, "daily", batch_files(run.output, dated, partition_by=("tx_date",)), run)
    table = spark.read.parquet(run.output)
    return table.groupBy(F.col("tx_date").cast("date").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("totalAmount").alias("total_amount")
    )


def history_landing_append(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append decoded messages that the history lacks to it; returns the appended rows.

    ``table`` is the history to append to.  Without it the rows land in a copy of the
    folder's history, in a run folder.  Landing again in the same table appends nothing.
    """
    if table is None:
        table = new_run(spark, "history_landing").sub("txn_history.parquet")
        inputs.history(spark, folder).write.parquet(table)
    return append_new_history(inputs.decoded(spark, folder), table)
