"""Replaying a topic archive as a stream: each message once, in micro-batches of bounded size.

An archive is a folder of Parquet files that may hold a message several times, in
one file or in files that arrive months apart.  The stream itself reads only where
messages lie: topic, partition and offset, with the file and row.  A micro-batch
compares them with the offsets written so far, which are kept as merged ranges for each
partition.  That state grows with the gaps in a topic, not with its messages.
Payloads are then read from the batch's files, copies are left out by row number,
and nothing of them crosses the network.

A batch that failed runs again with the same files and the same earlier ranges, and
replaces its own output, so every message is written exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.schema import ENVELOPE
from tallyflow.sources.archive import read_archive_files, watch_archive
from tallyflow.streaming.sinks import with_trigger

#: Positions are compared in blocks of so many offsets, so that a large partition is shared by many tasks.
OFFSET_BLOCK = 1 << 20
#: Files that one micro-batch reads at most.
MAX_FILES = 1000
RANGES = "topic STRING, partition INT, first BIGINT, last BIGINT"

WriteBatch = Callable[[DataFrame, int], None]


def compare_positions(positions: DataFrame, written: DataFrame) -> DataFrame:
    """Mark which rows repeat a message, and which run of offsets each belongs to.

    ``positions`` has topic, partition, offset, file and row; ``written`` has ranges of offsets.
    Both are laid along the offsets of a block, where a row repeats a message if anything before it
    reaches its offset.
    """
    block = F.floor(F.col("first") / OFFSET_BLOCK)
    ranges = written.select(
        "topic", "partition", "first", "last",
        F.explode(F.sequence(block, F.floor(F.col("last") / OFFSET_BLOCK))).alias("block"),
    ).select(
        "topic", "partition", "block", F.greatest("first", F.col("block") * OFFSET_BLOCK).alias("first"),
        F.least("last", (F.col("block") + 1) * OFFSET_BLOCK - 1).alias("last"),
        F.lit(None).cast("string").alias("file"), F.lit(None).cast("long").alias("row"))
    rows = positions.select(
        "topic", "partition", F.floor(F.col("offset") / OFFSET_BLOCK).alias("block"),
        F.col("offset").alias("first"), F.col("offset").alias("last"), "file", "row")
    along = Window.partitionBy("topic", "partition", "block").orderBy("first", F.col("file").asc_nulls_first(), "row")
    reached = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.unionByName(rows).withColumn("reached", reached)
    opens = F.coalesce(F.col("first") > F.col("reached") + 1, F.lit(True))
    return marked.select(
        "topic", "partition", "block", "first", "last", "file", "row",
        (F.col("file").isNotNull() & F.coalesce(F.col("first") <= F.col("reached"), F.lit(False))).alias("again"),
        F.sum(opens.cast("long")).over(along).alias("run"))


def merged_ranges(marked: DataFrame) -> DataFrame:
    """The ranges of offsets that :func:`compare_positions` has seen, joined across blocks."""
    runs = marked.groupBy("topic", "partition", "block", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    along = Window.partitionBy("topic", "partition").orderBy("first")
    opens = F.coalesce(F.col("first") > F.lag("last").over(along) + 1, F.lit(True))
    return runs.withColumn("run", F.sum(opens.cast("long")).over(along)).groupBy("topic", "partition", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def repeated_rows(marked: DataFrame) -> DataFrame:
    """The rows to leave out: for each file and 64 rows one number whose bits are the repeated ones."""
    bit = F.expr("shiftleft(1L, int(row % 64))")
    return marked.where("again").groupBy("file", F.floor(F.col("row") / 64).alias("rows")).agg(F.bit_or(bit).alias("repeated"))


def without_rows(messages: DataFrame, repeated: DataFrame) -> DataFrame:
    """``messages`` (with file and row) without the ``repeated`` rows.

    The planner broadcasts that table if its files are below the session's threshold.
    """
    here = messages.withColumn("rows", F.floor(F.col("row") / 64))
    kept = F.expr("repeated IS NULL OR getbit(repeated, int(row % 64)) = 0")
    return here.join(repeated, ["file", "rows"], "left").where(kept).select(*ENVELOPE.names)


def replay_archive(
    spark: SparkSession,
    path: str,
    write: WriteBatch,
    checkpoint: str,
    topics: str | Iterable[str] | None = None,
    query_name: str | None = None,
    max_files: int = MAX_FILES,
    available_now: bool = False,
) -> StreamingQuery:
    """Call ``write(messages, batch_id)`` with the messages of each micro-batch, every message once.

    ``messages`` has the envelope columns.  ``write`` must replace what an earlier attempt of
    the same batch wrote, as :func:`batch_files` does.  A stopped query goes on after its last
    finished batch when started again with the same ``checkpoint``.  The ranges of each
    batch stay below it; all but the latest may be deleted.
    """
    ranges = os.path.join(checkpoint, "written-offsets")

    def process(positions: DataFrame, batch_id: int) -> None:
        session = positions.sparkSession
        if batch_id:
            written = session.read.schema(RANGES).parquet(f"{ranges}/batch={batch_id - 1}")
        else:
            written = session.createDataFrame([], RANGES)
        marked = compare_positions(positions, written).persist()
        try:
            merged_ranges(marked).write.mode("overwrite").parquet(f"{ranges}/batch={batch_id}")
            files = [row.file for row in marked.select("file").where("file IS NOT NULL").distinct().collect()]
            repeated = os.path.join(checkpoint, "repeated-rows", f"batch={batch_id}")
            repeated_rows(marked).write.mode("overwrite").parquet(repeated)
        finally:
            marked.unpersist()
        if files:
            messages = read_archive_files(session, path, map(unquote, files), topics)
            write(without_rows(messages, session.read.schema("file STRING, rows BIGINT, repeated BIGINT").parquet(repeated)), batch_id)

    writer = watch_archive(spark, path, topics, max_files).writeStream.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer.foreachBatch(process), available_now).start()


def batch_files(
    path: str,
    rows_of: Callable[[DataFrame], DataFrame],
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
    options: dict[str, str] | None = None,
) -> WriteBatch:
    """Writes ``rows_of(messages)`` to a folder whose innermost partitions are the batches.

    Read it with a schema, or drop the column ``batch``.
    """
    def write(messages: DataFrame, batch_id: int) -> None:
        writer = rows_of(messages).withColumn("batch", F.lit(batch_id)).write.format(fmt).options(**(options or {}))
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch").mode("overwrite").save(path)

    return write
