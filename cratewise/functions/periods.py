"""Expressions for monthly periods. A period is represented by the first day of the month."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cratewise.functions.numbers import snap_to_zero

# Limits any table with one row per month to 119,988 rows, regardless of input size.
MAX_YEAR = 9999


def is_valid_period(year: Column, month: Column) -> Column:
    """Check that ``year`` is an integer from 1 to 9999 and ``month`` is an integer from 1 to 12."""
    return (
        year.between(1, MAX_YEAR)
        & (year == F.rint(year))
        & month.between(1, 12)
        & (month == F.rint(month))
    )


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the period is invalid."""
    return F.when(
        is_valid_period(year, month),
        F.make_date(year.cast("int"), month.cast("int"), F.lit(1)),
    )


def next_month_start(day: Column | str) -> Column:
    """Return the first day of the following month."""
    return F.add_months(F.trunc(day, "month"), 1)


def month_label(day: Column | str) -> Column:
    """Format a date as a year-month string, such as ``2019-03``."""
    return F.format_string("%04d-%02d", F.year(day), F.month(day))


def date_literal(day: date) -> Column:
    """Create a date literal from an ISO string, because direct conversion mishandles dates in early centuries."""
    return F.lit(day.isoformat()).cast("date")


def year_month_columns(day: Column | str = "period_date") -> dict[str, Column]:
    """Return the year and month expressions of a date, for use with ``withColumns``."""
    return {"calendar_year": F.year(day), "cal_month_num": F.month(day)}


def seasonal_features(day: Column | str = "period_date") -> dict[str, Column]:
    """Return the quarter and a cyclical sine/cosine month encoding that makes December and January adjacent."""
    angle = F.month(day) * (2 * math.pi) / 12
    return {
        "quarter": F.quarter(day),
        "month_sin": snap_to_zero(F.sin(angle)),
        "month_cos": snap_to_zero(F.cos(angle)),
    }
