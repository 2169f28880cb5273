"""Kafka connection settings and readers/writers for Spark's Kafka source and sink.

Brokers, TLS stores and secrets come from configuration (arguments or
environment variables named by the caller), never from code.  Host name
verification is on unless explicitly turned off.  Secrets never appear in
``repr`` or in logged option maps.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.schema import TRANSACTION_TOPIC

_SECRET_OPTIONS = {
    "kafka.ssl.truststore.password",
    "kafka.ssl.keystore.password",
    "kafka.ssl.key.password",
    "kafka.sasl.jaas.config",
}


@dataclass(frozen=True)
class KafkaSettings:
    """How to reach a topic.  Secrets are held out of ``repr``."""

    brokers: str
    topic: str = TRANSACTION_TOPIC
    group: str | None = None
    exact_group_id: bool = False
    security_protocol: str | None = None
    truststore_location: str | None = None
    truststore_password: str | None = field(default=None, repr=False)
    keystore_location: str | None = None
    keystore_password: str | None = field(default=None, repr=False)
    key_password: str | None = field(default=None, repr=False)
    verify_hostname: bool = True
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None
    #: Go on without an error when messages expired before they were read.
    skip_lost_offsets: bool = False

    @classmethod
    def from_env(cls, prefix: str = "TALLYFLOW_KAFKA_", **overrides) -> "KafkaSettings":
        """Settings from environment variables such as ``<prefix>BROKERS``."""

        def env(name: str) -> str | None:
            return os.environ.get(prefix + name)

        values = dict(
            brokers=env("BROKERS") or "",
            topic=env("TOPIC") or TRANSACTION_TOPIC,
            group=env("GROUP"),
            security_protocol=env("SECURITY_PROTOCOL"),
            truststore_location=env("TRUSTSTORE_LOCATION"),
            truststore_password=env("TRUSTSTORE_PASSWORD"),
            keystore_location=env("KEYSTORE_LOCATION"),
            keystore_password=env("KEYSTORE_PASSWORD"),
            key_password=env("KEY_PASSWORD"),
            verify_hostname=(env("VERIFY_HOSTNAME") or "true").lower() != "false",
        )
        values.update(overrides)
        return cls(**values)

    def client_options(self) -> dict[str, str]:
        """Connection options shared by the source and the sink."""
        opts = {"kafka.bootstrap.servers": self.brokers}
        if self.security_protocol:
            opts["kafka.security.protocol"] = self.security_protocol
        if self.truststore_location:
            opts["kafka.ssl.truststore.location"] = self.truststore_location
        if self.truststore_password:
            opts["kafka.ssl.truststore.password"] = self.truststore_password
        if self.keystore_location:
            opts["kafka.ssl.keystore.location"] = self.keystore_location
        if self.keystore_password:
            opts["kafka.ssl.keystore.password"] = self.keystore_password
        if self.key_password:
            opts["kafka.ssl.key.password"] = self.key_password
        if not self.verify_hostname:
            opts["kafka.ssl.endpoint.identification.algorithm"] = ""
        return opts

    def source_options(self) -> dict[str, str]:
        """Options of ``readStream.format("kafka")``: subscribe, start earliest, group."""
        opts = self.client_options()
        opts["subscribe"] = self.topic
        opts["startingOffsets"] = self.starting_offsets
        if self.skip_lost_offsets:
            opts["failOnDataLoss"] = "false"
        if self.group:
            opts["kafka.group.id" if self.exact_group_id else "groupIdPrefix"] = self.group
        if self.max_offsets_per_trigger is not None:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        if self.min_partitions is not None:
            opts["minPartitions"] = str(self.min_partitions)
        return opts

    def redacted(self, options: dict[str, str]) -> dict[str, str]:
        """A copy of ``options`` safe to log."""
        return {k: ("***" if k in _SECRET_OPTIONS else v) for k, v in options.items()}


def read_kafka(spark: SparkSession, settings: KafkaSettings) -> DataFrame:
    """Stream every partition of the topic from the earliest retained offset.

    Needs the ``spark-sql-kafka-0-10`` package on the classpath.  A new
    checkpoint location starts from the earliest offsets; an existing one
    resumes where it stopped.  Group commits are not used for positions.
    """
    reader = spark.readStream.format("kafka")
    for k, v in settings.source_options().items():
        reader = reader.option(k, v)
    return reader.load()


def read_kafka_range(
    spark: SparkSession, settings: KafkaSettings, starting: str, ending: str
) -> DataFrame:
    """Bounded batch read of explicit offsets (JSON offset specs per partition)."""
    reader = spark.read.format("kafka")
    opts = settings.client_options()
    opts.update({"subscribe": settings.topic, "startingOffsets": starting, "endingOffsets": ending})
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.load()


def kafka_sink_options(settings: KafkaSettings, topic: str) -> dict[str, str]:
    """Options of ``writeStream.format("kafka")`` for ``topic``."""
    opts = settings.client_options()
    opts["topic"] = topic
    return opts


def write_topic(
    messages: DataFrame, topic: str, settings: KafkaSettings | None = None, archive_path: str | None = None
) -> None:
    """Publish (key, value) messages to ``topic``: to Kafka, or to the topic's Parquet archive.

    ``key`` and ``value`` may be text or bytes.  Without Kafka settings the
    messages are appended to an archive with the envelope columns, which
    :func:`tallyflow.sources.archive.read_archive` reads like any topic.
    """
    out = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )
    if settings is not None:
        writer = out.write.format("kafka")
        for k, v in kafka_sink_options(settings, topic).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if archive_path is None:
        raise ValueError("either kafka settings or an archive path is needed")
    archived = out.select(
        "key", "value", "topic",
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    archived.write.mode("append").parquet(archive_path)
