"""Erasing customers from the tables that hold their data."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mentions(value: str, ids: Sequence[str]) -> Column:
    """Whether binary column ``value`` contains one of the ids as a whole word, in whatever format it is.

    Bytes are compared: both sides are read as Latin-1, which has one character for every byte.
    """
    words = "|".join(re.escape(i.encode().decode("latin-1")) for i in ids)
    return F.decode(value, "ISO-8859-1").rlike(f"(?<![A-Za-z0-9_])(?:{words})(?![A-Za-z0-9_])")


def of_customers(table: str, ids: Sequence[str]) -> Column:
    """Whether a row of ``table`` belongs to one of the customers."""
    belongs = {
        "topic_archive": lambda: F.col("key").isin(*(bytearray(i.encode()) for i in ids)) | mentions("value", ids),
        "txn_history": lambda: F.col("customerId").isin(*ids),
        "disputes": lambda: F.col("customer_id").isin(*ids),
    }[table]()
    return F.coalesce(belongs, F.lit(False))


def erase_customers(rows: DataFrame, table: str, ids: Sequence[str], path: str) -> tuple[int, int]:
    """Write ``rows`` to ``path`` without those of the customers; returns how many went and how many stayed.

    All other rows are written unchanged, repeated ones included.  The written table
    is read again, and a customer still found in it is an error.
    """
    (rows.where(~of_customers(table, ids)) if ids else rows).write.parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    if ids and not written.where(of_customers(table, ids)).isEmpty():
        raise RuntimeError(f"{path} still holds rows of erased customers")
    kept = written.count()
    return rows.count() - kept, kept
