"""An account history that joins by day: at most one version a day, none without a change.

On every day an account has the attributes of its latest-started valid version.  They can
only change where a version starts or the day after one ends, so each account's versions are
swept over these days: the version in force is the latest-started of those open, and an
earlier one returns when a later one ends.  Neighbouring stretches with the same attributes
become one version.  Days are never expanded.

An account has at most one version per start day, so its versions fit one row.  Versions
without a start, or that end before they start, are never in force.  Of several versions
with the same start, the one with the greatest end (open first), then attributes, counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ("account_number", "char_type", "currency_rk", "currency_code")
HISTORY_COLUMNS = ("data_actual_date", "data_actual_end_date", "account_rk", *ATTRIBUTES)


def repaired_history(accounts: DataFrame) -> DataFrame:
    """One row per account and longest stretch of days with the same attributes."""
    start, end = F.col("data_actual_date"), F.col("data_actual_end_date")
    version = F.struct(
        start.alias("start"), end.isNull().alias("open"), end.alias("end"), F.struct(*ATTRIBUTES).alias("attributes")
    )
    swept = (
        accounts.where(start.isNotNull() & (end.isNull() | (end >= start)))
        .groupBy("account_rk")
        .agg(F.collect_set(version).alias("versions"))
    )
    turns = F.array_union(
        F.transform("versions", lambda v: v["start"]),
        F.transform(F.filter("versions", lambda v: ~v["open"]), lambda v: F.date_add(v["end"], 1)),
    )
    stretches = F.transform(
        F.array_sort(turns),
        lambda day: F.struct(
            day.alias("day"),
            F.array_max(F.filter("versions", lambda v: (v["start"] <= day) & (v["open"] | (v["end"] >= day))))["attributes"].alias("attributes"),
        ),
    )
    swept = swept.select("account_rk", stretches.alias("s"))
    before = lambda i: F.get("s", i - 1)["attributes"]
    changes = F.filter("s", lambda x, i: (i == 0) | ~x["attributes"].eqNullSafe(before(i)))
    swept = swept.select("account_rk", changes.alias("c"))
    versions = F.transform(
        "c",
        lambda x, i: F.struct(
            x["day"].alias("data_actual_date"), F.date_sub(F.get("c", i + 1)["day"], 1).alias("data_actual_end_date"), x["attributes"].alias("a")
        ),
    )
    covered = F.filter(versions, lambda v: v["a"].isNotNull())
    return swept.select("account_rk", F.inline(covered)).select("data_actual_date", "data_actual_end_date", "account_rk", "a.*")
