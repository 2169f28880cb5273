"""Where streaming jobs write: folders under the cluster's shared checkpoint directory.

Every run gets its own output and checkpoint folders below the directory named
by ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory), which
on a cluster is shared storage that survives the loss of any executor.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyflow.schema import TRANSACTION_FIELDS
from tallyflow.session import shared_folder

# Default pace of continuous jobs: source positions are checkpointed every 5 seconds.
CHECKPOINT_INTERVAL = "5 seconds"

# JSON writer options: dates as UTC ISO-8601 text with milliseconds and 'Z',
# nulls written as JSON null.
JSON_LINE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class RunFolders:
    """Output and checkpoint locations of one streaming job run."""

    root: str

    @property
    def output(self) -> str:
        return os.path.join(self.root, "output")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def sub(self, name: str) -> str:
        return os.path.join(self.root, name)


def new_run(spark: SparkSession, name: str) -> RunFolders:
    """Fresh folders for a run of job ``name``."""
    return RunFolders(os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}"))


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str = CHECKPOINT_INTERVAL) -> DataStreamWriter:
    """Process what is there and stop, or run continuously every ``interval``."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str,
    query_name: str,
    available_now: bool = True,
    partition_by: tuple[str, ...] = (),
    options: dict[str, str] | None = None,
    interval: str = CHECKPOINT_INTERVAL,
) -> StreamingQuery:
    """Start an append-mode file sink; its log makes output exactly-once across restarts."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .queryName(query_name)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, available_now, interval).start()


def preview(df: DataFrame, rows: int = 20, query_name: str = "preview", available_now: bool = False) -> StreamingQuery:
    """Print each micro-batch to the console, cells untruncated: for looking at a stream, not for output.

    The console sink collects every batch on the driver, so it is meant for
    development against small inputs; jobs write to file or Kafka sinks.
    """
    writer = (
        df.writeStream.format("console")
        .queryName(query_name)
        .option("numRows", str(rows))
        .option("truncate", "false")
    )
    return with_trigger(writer, available_now).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def record_schema(with_position: bool = True) -> str:
    """DDL of a JSON line written by the typed job."""
    fields = (
        "transactionId STRING, productId STRING, name STRING, productCategory STRING, "
        "productPrice DOUBLE, productQuantity INT, productBrand STRING, currency DOUBLE, "
        "customerId STRING, transactionDate TIMESTAMP, paymentMethod STRING, totalAmount DOUBLE"
    )
    return ("partition INT, offset BIGINT, " if with_position else "") + fields


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON lines written by a file sink (through its log, so only committed files)."""
    return spark.read.schema(schema).options(**JSON_LINE_OPTIONS).json(path)


RECORD_COLUMNS = ["partition", "offset", *TRANSACTION_FIELDS]
