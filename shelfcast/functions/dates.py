"""Date and calendar column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict yyyy-MM-dd. Year 0000 is rejected because the calendar has no year 0.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# The payday period runs from this day of the month through the first of the next month.
PAYDAY_START_DAY = 25


def parse_iso_date(date_str: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null if it is malformed or not a valid date."""
    return F.when(date_str.rlike(ISO_DATE_PATTERN), date_str.try_cast("date"))


def iso_text(date_col: Column) -> Column:
    return date_col.cast("string")


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the calendar features for the models. ``dayofweek`` runs from 0 (Monday) to 6 (Sunday)."""
    return {
        "dayofweek": F.weekday(date_col),
        "month": F.month(date_col),
        "dayofmonth": F.dayofmonth(date_col),
    }


def weekday_digit(date_col: Column | str) -> Column:
    """Return the weekday label used in reports, from '0' (Sunday) to '6' (Saturday)."""
    return (F.dayofweek(date_col) - 1).cast("string")


def weekday_name(date_col: Column | str) -> Column:
    return F.date_format(date_col, "EEEE")


def is_payday(date_col: Column | str) -> Column:
    return (F.dayofmonth(date_col) == 1) | (F.dayofmonth(date_col) >= PAYDAY_START_DAY)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return F.date_sub(date_col, F.weekday(date_col))


def next_dates(date_col: Column | str, num_days: int) -> Column:
    """Return an array of the next ``num_days`` dates after ``date_col``."""
    return F.array(*(F.date_add(date_col, offset) for offset in range(1, num_days + 1)))


def date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Return an array of the dates from ``start_date`` to ``end_date``, inclusive."""
    return F.sequence(start_date, end_date)
