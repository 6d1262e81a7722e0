"""As-of lookups: the account version and the rate in force on a day.

Lookups are keyed by distinct ``(account_rk, day)`` pairs, never by the rows that need
them, so a clearing account on a tenth of all postings adds one key per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.temporal import valid_on
from .sizing import broadcast_if_small

VERSION_ATTRIBUTES = ("char_type", "currency_code", "currency_rk", "account_number")


def versions_on(keys: DataFrame, accounts: DataFrame, day: str = "on_date") -> DataFrame:
    """For distinct ``(account_rk, <day>)`` keys: attributes of the latest-started version
    valid that day, plus ``versions`` (how many are valid).  Keys without a valid
    version are absent."""
    v = accounts.select(
        F.col("account_rk").alias("v_account"),
        F.col("data_actual_date").alias("v_start"),
        F.col("data_actual_end_date").alias("v_end"),
        *VERSION_ATTRIBUTES,
    )
    joined = keys.select("account_rk", day).join(
        v, (F.col("account_rk") == F.col("v_account")) & valid_on("v_start", "v_end", F.col(day))
    )
    return joined.groupBy("account_rk", day).agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by(F.struct(*VERSION_ATTRIBUTES), "v_start").alias("v"),
    ).select("account_rk", day, "versions", *[F.col(f"v.{a}").alias(a) for a in VERSION_ATTRIBUTES])


def rates_on(keys: DataFrame, rates: DataFrame, day: str = "on_date") -> DataFrame:
    """For distinct ``(currency_rk, <day>)`` keys: the rate of the latest-started rate
    version valid that day and how many are valid.  Keys without a rate are absent."""
    r = broadcast_if_small(
        rates.select(
            F.col("currency_rk").alias("r_currency"),
            F.col("data_actual_date").alias("r_start"),
            F.col("data_actual_end_date").alias("r_end"),
            F.col("reduced_cource").alias("rate"),
        )
    )
    joined = keys.select("currency_rk", day).join(
        r, (F.col("currency_rk") == F.col("r_currency")) & valid_on("r_start", "r_end", F.col(day))
    )
    return joined.groupBy("currency_rk", day).agg(
        F.max_by("rate", "r_start").alias("rate"), F.count(F.lit(1)).alias("rate_versions")
    )
