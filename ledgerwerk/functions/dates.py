"""Date parsing and reporting-period arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_space


def parse_date(col: Column | str) -> Column:
    """Parse delivered date text: ``d.M.yyyy`` (one- or two-digit day and month) or ISO.

    Surrounding white space is ignored.  Anything else, including impossible days such
    as ``31.02.2018``, becomes NULL.
    """
    text = strip_space(col)
    return F.coalesce(F.try_to_date(text, "d.M.yyyy"), F.try_to_date(text, "yyyy-MM-dd"))


def previous_month(report_date: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month before ``report_date``'s month."""
    first_of_month = report_date.replace(day=1)
    hi = first_of_month - dt.timedelta(days=1)
    return hi.replace(day=1), hi


def month_periods(lo: dt.date, hi: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Calendar months that intersect ``[lo, hi]``, as (first day, last day) pairs."""
    periods = []
    start = lo.replace(day=1)
    while start <= hi:
        nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        periods.append((start, nxt - dt.timedelta(days=1)))
        start = nxt
    return periods


def days(lo: dt.date, hi: dt.date) -> list[dt.date]:
    """Every day of the inclusive range."""
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or ISO text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
