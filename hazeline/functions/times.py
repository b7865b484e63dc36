"""Timestamp arithmetic. All functions assume the session time zone is UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    call_function,
    date_trunc,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

HOUR_SECONDS = 3600
HOUR_MICROS = HOUR_SECONDS * 10**6
HOUR_NANOS = HOUR_SECONDS * 10**9


def to_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal that is independent of the system time zone."""
    return lit(to_utc(dt))


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert nanoseconds since the Unix epoch to a timestamp.

    Uses integer division because a double would round the last nanosecond of an hour into the next hour.
    """
    return timestamp_micros(call_function("div", nanos, lit(1000)))


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of the hour."""
    return date_trunc("hour", timestamp)


def to_epoch_hour(timestamp: Column | str = "hour_timestamp") -> Column:
    """Convert a timestamp to whole hours since the Unix epoch, so that hours can be subtracted."""
    return floor(unix_seconds(timestamp) / HOUR_SECONDS)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert an epoch hour to a timestamp; the inverse of `to_epoch_hour`."""
    return timestamp_seconds(epoch_hour * HOUR_SECONDS)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end`, floored to whole seconds."""
    micros = unix_micros(end) - unix_micros(start)
    return call_function("div", micros - pmod(micros, 10**6), lit(10**6))


def with_hour_number(series: DataFrame) -> DataFrame:
    """Add an `hour` column using `to_epoch_hour`, so that windows ordered by it can share one sort."""
    return series.withColumn("hour", to_epoch_hour())


def hourly_window(*partition_cols: str) -> WindowSpec:
    """Build a window over `with_hour_number` output, where `rangeBetween` counts hours rather than rows.

    With one row per key and hour, partition size is bounded by the time range, even for hot keys.
    """
    return Window.partitionBy(*partition_cols).orderBy("hour")
