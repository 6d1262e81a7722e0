"""Validity predicates over versioned rows with an inclusive ``[start, end]`` interval.

A NULL end means the version is still open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def valid_on(start: Column | str, end: Column | str, day) -> Column:
    """The version is in force on ``day``: ``start <= day`` and (``end >= day`` or open)."""
    day = _lit(day)
    return (_c(start) <= day) & (_c(end).isNull() | (_c(end) >= day))


def valid_during(start: Column | str, end: Column | str, lo, hi) -> Column:
    """The version overlaps the inclusive period ``[lo, hi]``."""
    return (_c(start) <= _lit(hi)) & (_c(end).isNull() | (_c(end) >= _lit(lo)))


def date_range_days(lo: Column, hi: Column) -> Column:
    """Array of every day from ``lo`` to ``hi``; empty when ``hi`` is before ``lo``."""
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 day"))).otherwise(
        F.array().cast("array<date>")
    )


def lit_date(day: dt.date) -> Column:
    return F.lit(day).cast("date")
