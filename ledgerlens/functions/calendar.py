"""Fiscal calendar and Sunday-based weeks.

The fiscal year starts on the first of September and is named for the calendar year it
ends in, so 2023-09-01 belongs to fiscal 2024. Shifting a date forward by
``(13 - start_month) % 12`` months maps the fiscal year onto the calendar year and the
fiscal quarters onto calendar quarters: Q1 is September to November, Q4 June to August.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 9


def _shift(start_month: int) -> int:
    return (13 - start_month) % 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year(date: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """Fiscal year of a date: the calendar year of the date plus the fiscal shift."""
    return F.year(F.add_months(_col(date), _shift(start_month))).cast("int")


def fiscal_quarter(date: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """'Q1'..'Q4' of the fiscal year; NULL for a NULL date."""
    return F.concat(F.lit("Q"), F.quarter(F.add_months(_col(date), _shift(start_month))).cast("string"))


def fiscal_year_bounds(year: int, start_month: int = FISCAL_START_MONTH) -> tuple[dt.date, dt.date]:
    """First and last calendar day of fiscal ``year``, for filters that reach the Parquet scan.

    A filter on ``fiscal_year(date) == y`` is an expression Parquet cannot evaluate; the
    equivalent date range is pushed down and prunes row groups.
    """
    shift = _shift(start_month)
    if shift == 0:
        return dt.date(year, 1, 1), dt.date(year, 12, 31)
    first = dt.date(year - 1, start_month, 1)
    last = dt.date(year, start_month, 1) - dt.timedelta(days=1)
    return first, last


def fiscal_year_of(day: dt.date, start_month: int = FISCAL_START_MONTH) -> int:
    """Fiscal year of a Python date, as `fiscal_year` gives it for a column."""
    return day.year + (start_month > 1 and day.month >= start_month)


def sunday_week(date: Column | str) -> Column:
    """Sunday-based week of the calendar year, 0 to 53.

    Days before the year's first Sunday are week 0 and every Sunday starts the next week
    (2024-01-06 is week 0, 2024-01-07 week 1, 2023-01-01 week 1). ``weekofyear`` is the
    ISO week and differs.
    """
    d = F.to_date(_col(date))
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def week_start(date: Column | str) -> Column:
    """The Sunday on or before a date (weeks run Sunday to Saturday across year ends)."""
    d = F.to_date(_col(date))
    return F.date_sub(d, F.dayofweek(d) - F.lit(1))


def month_start(date: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
