"""Date parsing, periods, calendar features and holidays, all independent of the session time zone."""

import calendar
import datetime as dt
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column, first_match

MONDAY, THURSDAY, FRIDAY = 1, 4, 5
DAYS_PER_YEAR = 365.25


class Holiday(NamedTuple):
    """An annual holiday rule: ``day`` of ``month``, or the first ``weekday`` on or after that date."""

    month: int
    day: int
    weekday: int | None = None


# The six main public holidays of the United States.
US_HOLIDAYS = {
    "new_year": Holiday(1, 1),
    "memorial": Holiday(5, 25, MONDAY),
    "independence": Holiday(7, 4),
    "labor": Holiday(9, 1, MONDAY),
    "thanksgiving": Holiday(11, 22, THURSDAY),
    "christmas": Holiday(12, 25),
}
# Days commonly taken off when they fall between a fixed-date holiday and a weekend.
BRIDGE_DAYS = ("01-02", "07-03", "07-05", "12-31")


def parse_timestamps(column: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse a string as TIMESTAMP_NTZ using the first matching format; null if none matches.

    Parsing uses UTC, so times that fall in a daylight saving gap in the session time zone are preserved.
    """
    utc_string = F.concat(as_column(column), F.lit("|Z"))
    instant = F.coalesce(
        *[F.try_to_timestamp(utc_string, F.lit(f"{pattern}|X")) for pattern in formats]
    )
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(instant),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def parse_dates(column: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse a string as a date using the first matching format; null if none matches or the date is invalid."""
    return parse_timestamps(column, formats).cast("date")


def clock_time(timestamp: ColumnOrName) -> Column:
    """Return the time of day as an ``HH:mm:ss`` string."""
    return F.substring(
        F.substring_index(as_column(timestamp).cast("string"), " ", -1), 1, 8
    )


def weekday(date: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def block_week(date: ColumnOrName) -> Column:
    """Return the week number in seven-day blocks from 1 January. Use ``weekofyear`` for the ISO week."""
    return ((F.dayofyear(date) + 6) / 7).cast("int")


def period_start(date: ColumnOrName, unit: str) -> Column:
    """Truncate a date to the start of its ``day``, ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    if unit not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown period: {unit!r}")
    day = as_column(date).cast("date")
    return day if unit == "day" else F.trunc(day, unit)


def period_label(date: ColumnOrName, unit: str) -> Column:
    """Format a date as a sortable ``month``, ``quarter`` or ``year`` label: 2023-07, 2023-Q3 or 2023."""
    return F.date_format(
        date, {"month": "yyyy-MM", "quarter": "yyyy-'Q'Q", "year": "yyyy"}[unit]
    )


def period_bounds(text: str) -> tuple[dt.date, dt.date]:
    """Return the first and last day of a full or partial date: ``'2023'``, ``'2023-09'`` or ``'2023-09-14'``."""
    match [int(part) for part in text.split("-")]:
        case [year]:
            return dt.date(year, 1, 1), dt.date(year, 12, 31)
        case [year, month]:
            return dt.date(year, month, 1), dt.date(
                year, month, calendar.monthrange(year, month)[1]
            )
        case [year, month, day]:
            return dt.date(year, month, day), dt.date(year, month, day)
    raise ValueError(f"not a full or partial date: {text!r}")


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date) * 12 + F.month(date)


def years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in years, assuming 365.25 days per year."""
    return F.datediff(end, start) / DAYS_PER_YEAR


def time_signature(
    timestamp: ColumnOrName, parts: Sequence[str] | None = None
) -> dict[str, Column]:
    """Build calendar features for ``withColumns``, limited to ``parts`` if given."""
    ts = as_column(timestamp)
    builders = {
        "epoch_day": lambda: F.unix_date(ts.cast("date")),
        "year": lambda: F.year(ts),
        "half": lambda: ((F.month(ts) + 5) / 6).cast("int"),
        "quarter": lambda: F.quarter(ts),
        "month": lambda: F.month(ts),
        "month_name": lambda: F.monthname(ts),
        "day": lambda: F.dayofmonth(ts),
        "day_of_year": lambda: F.dayofyear(ts),
        "weekday": lambda: weekday(ts),
        "weekday_name": lambda: F.dayname(ts),
        "iso_week": lambda: F.weekofyear(ts),
        "block_week": lambda: block_week(ts),
        "hour": lambda: F.hour(ts),
    }
    return {part: builders[part]() for part in parts or builders}


def is_holiday(date: ColumnOrName, holiday: Holiday) -> Column:
    """Check whether a date falls on the given holiday in any year."""
    in_month = F.month(date) == holiday.month
    day = F.dayofmonth(date)
    if holiday.weekday is None:
        return in_month & (day == holiday.day)
    return (
        in_month
        & day.between(holiday.day, holiday.day + 6)
        & (weekday(date) == holiday.weekday)
    )


def holiday_features(
    date: ColumnOrName, holidays: Mapping[str, Holiday] = US_HOLIDAYS
) -> dict[str, Column]:
    """Return the ``holiday`` name (or null) and a ``bridge`` flag for working days commonly taken off in the US."""
    month_day = F.date_format(date, "MM-dd")
    day_of_week = weekday(date)
    is_bridge = (
        is_holiday(F.date_sub(date, 1), US_HOLIDAYS["thanksgiving"])
        | (month_day.isin(*BRIDGE_DAYS) & day_of_week.isin(MONDAY, FRIDAY))
        | ((month_day == "12-26") & (day_of_week <= FRIDAY))
    )
    return {
        "holiday": first_match(
            (name, is_holiday(date, rule)) for name, rule in holidays.items()
        ),
        "bridge": is_bridge,
    }
