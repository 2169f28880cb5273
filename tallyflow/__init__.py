"""tallyflow: commerce transaction stream ingestion and analytics on Apache Spark.

Messages arrive on a Kafka topic (or its Parquet archive) as JSON purchase
records.  The library decodes them strictly into a typed 12-field record,
lands them with checkpointed recovery, and runs the batch and streaming
analytics a commerce data team needs on top: deduplication, history upserts,
catalog as-of joins, revenue rollups, disputes, sketches and windows.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so one definition serves both batch tables and
Structured Streaming queries.
"""

from tallyflow.schema import ENVELOPE, TRANSACTION, TRANSACTION_FIELDS

__all__ = ["ENVELOPE", "TRANSACTION", "TRANSACTION_FIELDS"]
