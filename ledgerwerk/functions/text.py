"""Text cleansing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_blank(col: Column | str) -> Column:
    """Empty or white-space-only text (any Unicode space, tabs included) becomes NULL.

    Other text is kept exactly, untrimmed.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"(?U)\S"), c)


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs and Unicode spaces too);
    Spark's ``trim`` removes only the space character."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
