"""Integer date keys (yyyyMMdd) and consecutive month numbers."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "janvier",
    "février",
    "mars",
    "avril",
    "mai",
    "juin",
    "juillet",
    "août",
    "septembre",
    "octobre",
    "novembre",
    "décembre",
)


def to_date_key(day: date) -> int:
    """Convert a Python date to a yyyyMMdd key."""
    return day.year * 10_000 + day.month * 100 + day.day


def to_month_number(day: date) -> int:
    """Convert a Python date to a month number that is consecutive across year boundaries."""
    return day.year * 12 + day.month - 1


def last_day_of(month: int) -> date:
    """Return the month-end date for a month number."""
    year, month_index = divmod(month, 12)
    return date(year, month_index + 1, monthrange(year, month_index + 1)[1])


def month_end_before(day: date, months: int) -> date:
    """Return the month-end date `months` months before the month containing `day`."""
    return last_day_of(to_month_number(day) - months)


def date_key(date_col: str) -> Column:
    """Convert a date column to a yyyyMMdd key."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def date_from_key(key_col: str) -> Column:
    """Convert a yyyyMMdd key column to a date."""
    return F.expr(
        f"make_date(int({key_col} div 10000), int({key_col} div 100 % 100), {key_col} % 100)"
    )


def month_number(date_col: str) -> Column:
    """Convert a date column to a month number. See `to_month_number`."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_end(month: str) -> Column:
    """Return the month-end date for a month number column."""
    return F.expr(f"last_day(make_date(int({month} div 12), int({month} % 12) + 1, 1))")


def year_month(date_col: Column | str) -> Column:
    """Format a date column as yyyy-MM, such as 2024-09."""
    return F.date_format(date_col, "yyyy-MM")
