"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Built-ins such as `date_trunc` and `unix_timestamp` convert through the session time zone, which shifts
wall-clock times that fall in that zone's daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    convert_timezone,
    expr,
    hour,
    lit,
    split,
    timestamp_add,
    unix_date,
    when,
)

from recordmill.functions.expressions import ColumnOrName, as_column


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def hours_interval(hours: int) -> Column:
    return expr(f"INTERVAL {int(hours)} HOURS")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null outside the years 1 to 9999."""
    seconds = as_column(seconds)
    return when(
        seconds.between(-62_135_596_800, 253_402_300_799),
        timestamp_add("SECOND", seconds, _epoch()),
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def to_epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to hours since the epoch, rounded down."""
    timestamp = as_column(timestamp)
    return unix_date(timestamp.cast("date")).cast("bigint") * 24 + hour(timestamp)


def hour_start(epoch_hour: ColumnOrName) -> Column:
    """Return the timestamp at which an epoch hour starts (the inverse of `to_epoch_hour`)."""
    return timestamp_add("HOUR", as_column(epoch_hour), _epoch())


def floor_hour(timestamp: ColumnOrName) -> Column:
    return hour_start(to_epoch_hour(timestamp))


def round_to_hour(timestamp: ColumnOrName) -> Column:
    """Round to the nearest hour, with ties rounded to the even hour."""
    timestamp = as_column(timestamp)
    epoch_hour = to_epoch_hour(timestamp)
    elapsed = timestamp - hour_start(epoch_hour)
    half_hour = expr("INTERVAL 30 MINUTES")
    return hour_start(
        epoch_hour
        + when(epoch_hour % 2 == 0, elapsed > half_hour)
        .otherwise(elapsed >= half_hour)
        .cast("int")
    )


def local_to_utc(timestamp: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert a local time in `zone` to UTC, treating ambiguous and nonexistent DST times as standard time.

    Spark already does this for nonexistent times, but resolves ambiguous ones to their first occurrence.
    The second occurrence has the UTC offset in effect a day later, so that offset is tried first.
    """
    timestamp = as_column(timestamp)
    zone = as_column(zone)
    utc = lit("UTC")
    candidate = convert_timezone(
        zone, utc, timestamp + hours_interval(24)
    ) - hours_interval(24)
    return when(
        convert_timezone(utc, zone, candidate) == timestamp, candidate
    ).otherwise(convert_timezone(zone, utc, timestamp))


def is_time_zone(spark: SparkSession, name: ColumnOrName) -> Column:
    """Check whether `name` is an IANA time zone known to Spark. Converting with an unknown zone fails the task."""
    java = spark.sparkContext._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())
    return array_contains(split(lit(f"{zone_ids},EST,MST,HST"), ","), as_column(name))
