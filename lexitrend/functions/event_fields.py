"""Column expressions for raw news-event export lines.

A raw line is lower-cased and split at every tab into fields 0, 1, ...; the
count of fields is the count of tabs plus one. A line is valid when it has a
tab, at least ``MIN_FIELDS`` fields and a field 1 of exactly eight digits that
form a real calendar date ``yyyyMMdd``. Its event time is that date at
00:00 UTC, computed from the day number so that no session time zone enters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields read by the jobs stop at 51, so shorter lines cannot be parsed.
MIN_FIELDS = 52

# Zero-based field positions of the typed event columns.
EVENT_FIELDS = {
    "event_id": 0,
    "actor1_code": 5,
    "actor1_name": 6,
    "actor1_country": 7,
    "actor2_code": 15,
    "actor2_name": 16,
    "actor2_country": 17,
    "event_code": 26,
    "root_code": 28,
    "quad_class": 29,
    "place_name": 50,
    "place_country": 51,
    "url": 57,
}
DATE_FIELD = 1
MENTIONS_FIELD = 31

# Reasons a raw line is rejected, in the order they are tested.
BLANK = "blank"
SHORT_ROW = "short_row"
BAD_DATE = "bad_date"
REJECT_REASONS = (BLANK, SHORT_ROW, BAD_DATE)
VALID = "valid"


def split_fields(value: Column) -> Column:
    """All tab-separated fields of the lower-cased line, trailing empty ones kept."""
    return F.split(F.lower(value), "\t", -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field, NULL when the line is shorter."""
    return F.get(fields, index)


def event_date(fields: Column) -> Column:
    """Field 1 as a DATE when it is eight digits of a real date, else NULL; there is no year 0."""
    raw = field(fields, DATE_FIELD)
    return F.when(raw.rlike(r"^[0-9]{8}\z") & ~raw.startswith("0000"), F.try_to_date(raw, "yyyyMMdd"))


def utc_midnight(date: Column) -> Column:
    """The instant a DATE starts in UTC, independent of the session zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * 86400)


def mentions(fields: Column) -> Column:
    """Field 31 as a 32-bit integer when it is an optional sign and digits."""
    raw = field(fields, MENTIONS_FIELD)
    return F.when(raw.rlike(r"^[+-]?[0-9]+\z"), raw.try_cast("int"))


def reject_reason(value: Column, fields: Column, date: Column) -> Column:
    """``blank``, ``short_row`` or ``bad_date`` for an unusable line, else NULL."""
    return (
        F.when(~value.contains("\t"), F.lit(BLANK))
        .when(F.size(fields) < MIN_FIELDS, F.lit(SHORT_ROW))
        .when(date.isNull(), F.lit(BAD_DATE))
    )
