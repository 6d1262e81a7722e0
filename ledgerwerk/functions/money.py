"""Money arithmetic and number parsing.

Spark's decimal arithmetic silently drops scale when precision runs out, so products
are formed at their exact type and rounded once, half-up, when cast to money.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .constants import MONEY
from .text import strip_space

# A plain signed decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A plain signed integer.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str) -> Column:
    """Round half-up to 8 places as ``decimal(23,8)``."""
    return _c(col).cast(MONEY)


def zero_if_null(col: Column | str) -> Column:
    return F.coalesce(_c(col), F.lit(0).cast(MONEY))


def is_plain_number(text: Column) -> Column:
    return strip_space(text).rlike(PLAIN_NUMBER)


def is_plain_integer(text: Column) -> Column:
    return strip_space(text).rlike(PLAIN_INTEGER)


def parse_money_text(text: Column) -> Column:
    """Typed money from trimmed plain-number text; other text becomes NULL."""
    t = strip_space(text)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(MONEY))


def parse_spreadsheet_amount(text: Column) -> Column:
    """Repair a spreadsheet-formatted amount and read it as money.

    All spaces go (they are thousands separators), a decimal comma becomes a point and
    an exponent is allowed: ``0,00E+00`` is 0, ``1,5E+03`` is 1500 and ``-1 234,50`` is
    -1234.5.  Text that still is not a number gives NULL.
    """
    cleaned = F.translate(F.regexp_replace(text, r"(?U)\s", ""), ",", ".")
    ok = cleaned.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, cleaned.try_cast(MONEY))


def plain_amount(col: Column | str) -> Column:
    """Text of an amount with exactly 8 places; a cast may write small ones with an exponent."""
    return F.translate(F.format_number(_c(col), 8), ",", "")
