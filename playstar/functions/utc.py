"""UTC calendar fields that do not depend on the session's time zone or locale.

Spark's ``to_date`` and ``hour`` use the session time zone. These functions count days and hours
from the epoch instead, and derive all other fields from the date, which has no time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    extract,
    floor,
    get,
    lit,
    month,
    pmod,
    substring_index,
    trunc,
    unix_millis,
    weekday,
    weekofyear,
    year,
)

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
UNKNOWN_MONTH = "unknown"
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def start_of_day(day: dt.date) -> dt.datetime:
    """Return midnight UTC at the start of the given day."""
    return dt.datetime.combine(day, dt.time.min, dt.UTC)


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours from the epoch to a timestamp."""
    return floor(unix_millis(timestamp) / HOUR_MS)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_millis(timestamp) / DAY_MS).cast("int"))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(date, "month")


def month_label(timestamp: Column | str) -> Column:
    """Return the UTC month as a partition value such as '2025-03', or 'unknown' for null."""
    year_and_month = substring_index(to_utc_date(timestamp).cast("string"), "-", 2)
    return coalesce(year_and_month, lit(UNKNOWN_MONTH))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def weekday_order(date: Column | str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def weekday_name(iso_weekday: Column) -> Column:
    """Return the English weekday name for a :func:`weekday_order` value."""
    return get(lit(list(WEEKDAY_NAMES)), iso_weekday - 1)


def iso_year(date: Column | str) -> Column:
    """Return the ISO week-numbering year, which can differ from the calendar year near New Year."""
    return extract(lit("YEAROFWEEK"), date)


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension columns. The week is the ISO week; weekday 1 is Sunday."""
    date = to_utc_date(timestamp)
    return {
        "hour": pmod(epoch_hour(timestamp), lit(24)).cast("int"),
        "day": dayofmonth(date),
        "week": weekofyear(date),
        "month": month(date),
        "year": year(date),
        "weekday": dayofweek(date),
    }
