"""Column expressions shared by the reports. All are built-in Spark expressions."""

from ledgerlens.functions.calendar import (
    fiscal_quarter,
    fiscal_year,
    fiscal_year_bounds,
    month_start,
    sunday_week,
    utc_date,
    week_start,
)

__all__ = [
    "fiscal_quarter",
    "fiscal_year",
    "fiscal_year_bounds",
    "month_start",
    "sunday_week",
    "utc_date",
    "week_start",
]
