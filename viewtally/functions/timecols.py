"""Time bucketing that does not depend on the session time zone.

Buckets are computed from microseconds since the epoch, so hour, day and
Monday-week boundaries are UTC whatever ``spark.sql.session.timeZone`` says.
Literal bounds are built from timezone-aware Python datetimes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _HOUR_US) * _HOUR_US)


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_US).cast("int"))


def day_start(d: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * _DAY_US)


def monday(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, F.pmod(F.unix_date(d) + 3, F.lit(7)).cast("int"))


def weekday_mon0(d: Column) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.pmod(F.unix_date(d) + 3, F.lit(7)).cast("int")


def hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / _HOUR_US), F.lit(24)).cast("int")


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def to_instant(value) -> dt.datetime:
    """A timezone-aware UTC datetime from a date, a naive datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).replace("T", " ")
    if len(text) == 10:
        text += " 00:00:00"
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def start_of(day) -> dt.datetime:
    d = to_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


def end_of(day) -> dt.datetime:
    """23:59:59 of a date: the inclusive upper bound the reports use."""
    return start_of(day) + dt.timedelta(days=1, seconds=-1)


def lit_ts(value) -> Column:
    return F.lit(to_instant(value))


def lit_date(value) -> Column:
    return F.lit(to_date(value))
