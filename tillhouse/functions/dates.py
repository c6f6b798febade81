"""Strict parsing of month/day/year sale dates, and date part extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sale date is month/day/year with 1-2, 1-2 and 4 ASCII digits and no leading or trailing characters.
DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

CALENDAR_COLUMNS = ("full_date", "year", "month", "day", "quarter", "day_of_week")

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def parse_sale_date(column: str = "sale_date") -> Column:
    """Parse a month/day/year string, returning null for other formats and invalid calendar dates.

    The string is rearranged into ISO order and cast rather than parsed by pattern, so the result is
    independent of the session time zone and time parser policy. Year 0000 is rejected as invalid.
    """
    text = F.col(column)
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    iso_text = F.concat_ws("-", F.substring_index(text, "/", -1), month_and_day)
    return F.when(
        text.rlike(DATE_PATTERN) & ~text.endswith("0000"), iso_text.try_cast("date")
    )


def date_error_reason(column: str = "sale_date") -> Column:
    """Return the reason a date string is invalid ('missing', 'format' or 'calendar'), or null if it is valid."""
    text = F.col(column)
    return (
        F.when(text.isNull() | (text == ""), "missing")
        .when(~text.rlike(DATE_PATTERN), "format")
        .when(parse_sale_date(column).isNull(), "calendar")
    )


def date_key(date: Column) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def calendar_parts(date: Column) -> dict[str, Column]:
    """Derive the ``CALENDAR_COLUMNS`` from a date. Weekdays run from Monday (1) to Sunday (7)."""
    parts = (
        date,
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        F.quarter(date),
        F.weekday(date) + 1,
    )
    return dict(zip(CALENDAR_COLUMNS, parts, strict=True))


def format_month(date: Column) -> Column:
    """Format a date as a year-month string, e.g. '2022-03'."""
    return F.substring(date.cast("string"), 1, 7)


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
