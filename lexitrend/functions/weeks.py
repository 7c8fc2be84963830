"""Weekly event-time windows and their report labels.

Weeks are tumbling 7-day windows counted from 1970-01-01 00:00 UTC, so each
starts on a Thursday; the start is inclusive and the end exclusive. Spark's
``window`` aligns to the epoch the same way and works on the instant itself,
so no time zone is involved.

A label names a week by its start and (exclusive) end dates as
year_month_day without zero padding, joined by a slash: ``2025_1_2/2025_1_9``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK = "7 days"


def week(event_time: Column, duration: str = WEEK) -> Column:
    """The tumbling window struct ``(start, end)`` holding the event time."""
    return F.window(event_time, duration)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def day_label(ts: Column) -> Column:
    """``y_M_d`` of the UTC date of an instant, without zero padding."""
    d = utc_date(ts)
    return F.concat_ws("_", F.year(d), F.month(d), F.dayofmonth(d))


def week_label(start: Column, end: Column) -> Column:
    """``start/end`` as ``y_M_d/y_M_d``."""
    return F.concat(day_label(start), F.lit("/"), day_label(end))
