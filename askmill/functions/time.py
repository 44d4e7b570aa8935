"""UTC time bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def _floor_seconds(timestamp: Column | str, bucket_seconds: int) -> Column:
    epoch_seconds = F.unix_seconds(timestamp)
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(bucket_seconds))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(_floor_seconds(timestamp, _SECONDS_PER_HOUR))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (_floor_seconds(timestamp, _SECONDS_PER_DAY) / _SECONDS_PER_DAY).cast("int")
    )
