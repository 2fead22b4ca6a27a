"""Epoch-second helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing batches are UTC days counted from 1 at this instant (2025-01-06 00:00:00 UTC).
BATCH_ONE_EPOCH = 1736121600
SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 604800


def epoch_to_ntz(seconds: Column) -> Column:
    """Epoch seconds as a UTC TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", seconds.cast("bigint"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_text(seconds: Column) -> Column:
    """Epoch seconds as UTC text 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(epoch_to_ntz(seconds), "yyyy-MM-dd HH:mm:ss")


def instant_seconds(ts: Column) -> Column:
    """Epoch seconds of a TIMESTAMP (an instant); independent of the session time zone."""
    return F.unix_seconds(ts)


def batch_day_start(batch: int) -> int:
    """Epoch second at which landing batch ``batch`` begins."""
    return BATCH_ONE_EPOCH + (batch - 1) * SECONDS_PER_DAY


def epoch_of(dt: datetime) -> int:
    """Epoch seconds of a datetime; naive values are read as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp())
