"""Timestamp parsing with millisecond precision and UTC as the default zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with 'T': optional seconds, optional fraction, optional
# zone given as Z, +hh, +hhmm or +hh:mm.  Years beyond 9999 carry a sign.
_YEAR = r"(?:\d{4}|[+-]\d{5,6})"
ISO_DATE_TIME = rf"^{_YEAR}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?(Z|[+-]\d{{2}}(:?\d{{2}})?)?$"
_HAS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"
_NO_SECONDS = rf"^({_YEAR}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}})(Z|[+-]|$)"

# Largest epoch milliseconds whose microseconds still fit a Spark timestamp.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def truncate_to_millis(ts: Column) -> Column:
    """Truncate an instant to whole milliseconds (toward the past)."""
    return F.timestamp_millis(F.unix_millis(ts))


def from_epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null when out of Spark's range."""
    return F.when(F.abs(ms) <= F.lit(MAX_EPOCH_MILLIS), F.timestamp_millis(ms))


def is_iso_date_time(text: Column) -> Column:
    """Whether text is ISO-8601 date and time with 'T' (optional seconds, fraction and zone)."""
    return text.rlike(ISO_DATE_TIME)


def parse_iso_date_time(text: Column) -> Column:
    """Parse ISO-8601 date-time text to an instant truncated to milliseconds.

    Text without a zone is read as UTC whatever the session time zone is.
    Returns null when the text is not ISO date-time or names no real date.
    """
    with_seconds = F.regexp_replace(text, _NO_SECONDS, "$1:00$2")
    zoned = F.when(with_seconds.rlike(_HAS_ZONE), with_seconds).otherwise(
        F.concat(with_seconds, F.lit("Z"))
    )
    parsed = zoned.try_cast("timestamp")
    return F.when(is_iso_date_time(text), truncate_to_millis(parsed))
