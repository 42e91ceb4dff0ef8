"""UTC calendar helpers that do not depend on the session time zone.

Timestamps are instants; their UTC day is taken from the epoch microseconds,
so a plan gives the same dates whatever spark.sql.session.timeZone says.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp column."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def year_month(d: Column) -> Column:
    """A date as text yyyy-MM."""
    return F.date_format(d, "yyyy-MM")


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def week_monday(d: Column) -> Column:
    """The Monday on or before the date."""
    return F.next_day(F.date_sub(d, 7), "Mon")


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6


def lit_date(d: _dt.date | str) -> Column:
    """A date literal from a date or an ISO string."""
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from the month of earlier to the month of later."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
