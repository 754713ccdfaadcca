"""Date arithmetic for job parameters and columns. A month is represented by its first day."""

import calendar
import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def shift_months(day: date, months: int) -> date:
    """Shift a date by `months`, clamping to the last day of a shorter month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_start(day: date, months: int = 0) -> date:
    """Return the first day of the month containing `day`, offset by `months`."""
    return shift_months(day.replace(day=1), months)


def report_month(as_of: date, override: str | None = None) -> date:
    """Return the last full month before `as_of`, or the YYYY-MM `override` if provided."""
    if not override:
        return month_start(as_of, -1)
    match = re.fullmatch(r"([0-9]{4})-(0?[1-9]|1[0-2])", override)
    if match is None:
        raise ValueError(f"The report month must be written YYYY-MM, not {override!r}")
    return date(int(match[1]), int(match[2]), 1)


def month_of(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def days_in_month(date_col: Column | str) -> Column:
    return F.dayofmonth(F.last_day(date_col))


def weekday(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_col) - 1


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )
