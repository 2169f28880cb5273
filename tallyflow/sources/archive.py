"""Topic archives: Parquet copies of a topic with the Kafka source's envelope columns.

An archive may hold the same message more than once (a segment archived twice).
A message is identified by (topic, partition, offset); copies are equal in every
column, so any one of them stands for the message.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.schema import ENVELOPE

MESSAGE_KEY = ["topic", "partition", "offset"]


def _topic_filter(df: DataFrame, topics: str | Iterable[str] | None) -> DataFrame:
    if topics is None:
        return df
    names = [topics] if isinstance(topics, str) else list(topics)
    return df.where(F.col("topic").isin(*names))


def read_archive(
    spark: SparkSession, path: str, topics: str | Iterable[str] | None = None
) -> DataFrame:
    """Batch read of an archive, optionally restricted to some topics.

    The topic filter reaches the Parquet scan, so row groups (or topic
    partition folders) of other topics are skipped.  Decoding runs where the rows
    are read; ``spark.sql.files.maxPartitionBytes`` sets how many splits there are.
    """
    return _topic_filter(spark.read.schema(ENVELOPE).parquet(path), topics)


def _watched(path: str) -> tuple[str, dict[str, str]]:
    """The folder that a stream over ``path`` watches, with its options.

    A stream watches a folder: for a single local file, the file's folder for that one name.
    """
    if os.path.isfile(path):
        return os.path.dirname(path), {"pathGlobFilter": os.path.basename(path)}
    return path, {}


def stream_archive(
    spark: SparkSession,
    path: str,
    topics: str | Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of an archive folder with the envelope schema.

    New files dropped into the folder (or folders matched by a glob) are
    picked up by later micro-batches, which is how an archive stands in for a
    live topic.  Copies in the archive are delivered too; see
    :func:`tallyflow.streaming.replay.replay_archive` for each message once.
    """
    folder, options = _watched(path)
    if max_files_per_trigger is not None:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return _topic_filter(spark.readStream.schema(ENVELOPE).options(**options).parquet(folder), topics)


def watch_archive(
    spark: SparkSession, path: str, topics: str | Iterable[str] | None, max_files_per_trigger: int
) -> DataFrame:
    """Stream of where messages lie: topic, partition, offset, file and row, without reading any payload."""
    messages = stream_archive(spark, path, topics, max_files_per_trigger)
    return messages.select(
        *MESSAGE_KEY, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def read_archive_files(
    spark: SparkSession, path: str, files: Iterable[str], topics: str | Iterable[str] | None = None
) -> DataFrame:
    """The messages in some files of an archive, with file and row as :func:`watch_archive` names them."""
    reader = spark.read.schema(ENVELOPE).option("basePath", _watched(path)[0])
    return _topic_filter(reader.parquet(*files), topics).select(
        *ENVELOPE.names, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message: drop archive copies of the same (topic, partition, offset).

    Copies are equal in every column, so a whole-row ``distinct`` removes
    exactly them.  It runs as a hash aggregate with map-side combine (copies
    within an input split collapse before the shuffle); keeping a first value
    per key instead would force a sort-based aggregate over binary payloads.
    """
    return df.distinct()
