"""Date and time helpers for zone-less timestamps."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted text layout of trip times: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def parse_timestamp_text(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``.

    Anything else - other layouts, impossible calendar dates, empty or null
    text - gives NULL instead of an error.
    """
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def is_weekend(ts: Column) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(ts) >= 5


def day_of_week_monday1(ts: Column) -> Column:
    """Day of week numbered 1 (Monday) to 7 (Sunday)."""
    return F.weekday(ts) + 1


def week_of_month(ts: Column) -> Column:
    """Week of the month with weeks starting on Monday; the month's first day is
    in week 1, whatever weekday it falls on."""
    first = F.trunc(F.to_date(ts), "month")
    return (F.floor((F.dayofmonth(ts) - 1 + F.weekday(first)) / 7) + 1).cast("int")


def seconds_of_day(ts: Column) -> Column:
    """Whole seconds since midnight."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def monday_of(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, F.weekday(d))


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


# Fixed origin for converting zone-less timestamps to numbers without the
# session time zone getting involved.
EPOCH = datetime.datetime(1970, 1, 1)


def ntz_literal(value: datetime.datetime) -> Column:
    """A zone-less timestamp literal with exactly this wall-clock time (a plain
    ``F.lit(datetime)`` would be read as an instant in some time zone)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 on the same zone-less clock."""
    return micros_between(ntz_literal(EPOCH), ts)


def whole_second_micros(ts: Column) -> Column:
    """``epoch_micros`` with the fraction of a second dropped (floored)."""
    us = epoch_micros(ts)
    return us - F.pmod(us, F.lit(1_000_000))
