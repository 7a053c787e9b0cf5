"""Numeric time keys for ordering and bucketing ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def epoch_micros(t: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 of a ``timestamp_ntz`` wall-clock value.

    Independent of the session time zone, so it is safe as a numeric order key for range
    frames and for time buckets.
    """
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t)


def time_bucket(t: Column, width_minutes: int) -> Column:
    """Index of the ``width_minutes``-wide bucket holding ``t``."""
    return F.floor(epoch_micros(t) / F.lit(width_minutes * MICROS_PER_MINUTE)).cast("long")


def start_of_hour(t: Column) -> Column:
    """The first instant of the clock hour of a ``timestamp_ntz``, whatever the session time zone."""
    return F.timestamp_add("HOUR", time_bucket(t, 60), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


# A window partition up to this many rows is fine in one task (it is buffered and spills);
# beyond it, time-ordered operators split each key into time buckets.
MAX_GROUP_ROWS = 2_000_000
HOT_BUCKET_MINUTES = 5


def choose_buckets(bucket_minutes, frames, by, max_group_rows: int | None = None):
    """Resolve a bucket setting. An int or ``None`` is returned as given. ``"auto"`` checks
    the largest ``by`` group (summed over ``frames``, one partial aggregate each, a single
    number back to the driver): within ``max_group_rows`` whole groups are windowed as they
    are (``None``); above it, groups are cut into ``HOT_BUCKET_MINUTES`` buckets."""
    if bucket_minutes != "auto":
        return bucket_minutes
    largest = 0
    for frame in frames:
        top = frame.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
        largest += top or 0
    limit = MAX_GROUP_ROWS if max_group_rows is None else max_group_rows
    return None if largest <= limit else HOT_BUCKET_MINUTES
