"""Zone-independent time helpers.

Event times are epoch milliseconds. They become zone-less timestamps by adding the
milliseconds to the zone-less epoch, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def from_epoch_millis(ms: Column | str) -> Column:
    """Epoch milliseconds (bigint) to a zone-less timestamp, whatever the session zone."""
    return F.timestamp_add("MILLISECOND", _c(ms), F.expr(EPOCH_NTZ))


def to_epoch_millis(ts: Column | str) -> Column:
    """Zone-less timestamp to epoch milliseconds, truncating sub-millisecond parts."""
    return F.timestamp_diff("MILLISECOND", F.expr(EPOCH_NTZ), _c(ts))


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.to_date(from_epoch_millis(ms))


def iso_week_start(ms: Column | str) -> Column:
    """Monday of the ISO week (weeks start Monday 00:00 UTC) of an epoch-millisecond time."""
    return F.date_trunc("week", from_epoch_millis(ms)).cast("date")


def weekday_sunday0(ts: Column | str) -> Column:
    """Weekday from 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(_c(ts)) - 1).cast("int")


def calendar_parts(ts: Column | str, prefix: str = "") -> list[Column]:
    """Hour, day of month, ISO week, month, calendar year and Sunday-0 weekday of a timestamp."""
    t = _c(ts)
    return [
        F.hour(t).cast("int").alias(f"{prefix}hour"),
        F.dayofmonth(t).cast("int").alias(f"{prefix}day"),
        F.weekofyear(t).cast("int").alias(f"{prefix}week"),
        F.month(t).cast("int").alias(f"{prefix}month"),
        F.year(t).cast("int").alias(f"{prefix}year"),
        weekday_sunday0(t).alias(f"{prefix}weekday"),
    ]
