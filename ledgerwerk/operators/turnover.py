"""Daily turnover per account: credit and debit sums, nominal and in roubles.

Postings are reduced to one row per day, account and side *before* any join, so a
clearing account that sits on a tenth of all postings costs one row per day after the
map-side partial aggregation.  Conversion factors are then joined to those
few rows, or grouped along with the postings if there is one for each day and account.

Conversion rules:

* ``match="exact_start"``: the account's currency comes from the version that *starts*
  on the posting day; on other days amounts convert at rate 1.
* ``match="valid"``: every version valid on the day is used.

For each version, every rate of its currency valid on the day applies; ``k`` such rates
count the posting ``k`` times, nominal amounts included.  Without a version or a rate
the factor is 1.  Sums are rounded half-up to 8 places once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constants import MONEY, RATE
from ..functions.money import zero_if_null
from ..functions.temporal import date_range_days, valid_during, valid_on
from .sizing import broadcast_if_small

CREDIT = "credit"
DEBIT = "debit"

TURNOVER_COLUMNS = (
    "on_date",
    "account_rk",
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
)


def posting_sides(postings: DataFrame) -> DataFrame:
    """One row per posting side: ``oper_date, side, account_rk, amount``.

    Both sides come from a single scan of the postings.
    """
    return postings.select(
        "oper_date",
        F.inline(
            F.array(
                F.struct(
                    F.lit(CREDIT).alias("side"),
                    F.col("credit_account_rk").alias("account_rk"),
                    F.col("credit_amount").alias("amount"),
                ),
                F.struct(
                    F.lit(DEBIT).alias("side"),
                    F.col("debet_account_rk").alias("account_rk"),
                    F.col("debet_amount").alias("amount"),
                ),
            )
        ),
    )


def daily_side_sums(postings: DataFrame, lo: dt.date, hi: dt.date, factors: DataFrame | None = None) -> DataFrame:
    """Nominal credit and debit sums per day and account over ``[lo, hi]``.

    Postings with a NULL account keep their sides apart (``null_side``), so a posting
    with both accounts NULL yields a credit-only and a debit-only group.

    ``factors`` (``oper_date, account_rk, rates, rate``, one row per day and account) are
    grouped along with the postings, which saves joining them to the sums.
    """
    sides = posting_sides(postings.where(F.col("oper_date").between(lo, hi)))
    extra = []
    if factors is not None:
        sides = sides.unionByName(factors, allowMissingColumns=True)
        extra = [F.max(c).alias(c) for c in ("rates", "rate")]
    # Filtered sums leave the other side's sum untouched, which costs less than adding NULL.
    sums = sides.groupBy(
        F.col("oper_date").alias("on_date"),
        "account_rk",
        F.when(F.col("account_rk").isNull(), F.col("side")).alias("null_side"),
    ).agg(
        F.expr(f"sum(amount) FILTER (WHERE side = '{CREDIT}')").alias("cr"),
        F.expr(f"sum(amount) FILTER (WHERE side = '{DEBIT}')").alias("db"),
        F.count("side").alias("sides"),
        *extra,
    )
    return sums.where(F.col("sides") > 0).drop("sides") if extra else sums.drop("sides")


def rate_days(rates: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Per currency and day of ``[lo, hi]``: how many rate versions are in force
    (``rates``) and their sum (``rate``), so that turnover joins on equality alone.

    A version without a rate counts as rate 1.  One row per currency and day."""
    first = F.greatest(F.col("data_actual_date"), F.lit(lo))
    last = F.least(F.coalesce("data_actual_end_date", F.lit(hi)), F.lit(hi))
    days = rates.select(
        F.col("currency_rk").alias("r_currency"), "reduced_cource", F.explode(date_range_days(first, last)).alias("r_day")
    )
    per_day = days.groupBy("r_currency", "r_day").agg(
        F.count(F.lit(1)).alias("rates"), F.sum(F.coalesce("reduced_cource", F.lit(1).cast(RATE))).cast(RATE).alias("rate")
    )
    return broadcast_if_small(per_day)


def account_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    lo: dt.date,
    hi: dt.date,
    match: str = "exact_start",
) -> DataFrame:
    """Turnover mart rows for every day of ``[lo, hi]``; days are independent."""
    if match not in ("exact_start", "valid"):
        raise ValueError(f"unknown version match {match!r}")
    versions = accounts.select(
        F.col("account_rk").alias("v_account"),
        F.col("data_actual_date").alias("v_start"),
        F.col("data_actual_end_date").alias("v_end"),
        F.col("currency_rk").alias("v_currency"),
    )
    one = F.lit(1).cast(RATE)
    cr, db = F.col("cr").cast(MONEY), F.col("db").cast(MONEY)
    rate_on_day = lambda day: (F.col("v_currency") == F.col("r_currency")) & (day == F.col("r_day"))
    # Products of an amount with a factor are exact decimal(38,16).
    if match == "exact_start":
        # Few versions start on a day: summed per account and day first, they join the
        # grouping of the postings, so that each sum is shuffled once and sorted never.
        begun = (
            versions.where(F.col("v_start").between(lo, hi) & F.col("v_account").isNotNull())
            .join(rate_days(rates, lo, hi), rate_on_day(F.col("v_start")), "left")
            .groupBy(F.col("v_start").alias("oper_date"), F.col("v_account").alias("account_rk"))
            .agg(F.sum(F.coalesce("rates", F.lit(1))).alias("rates"), F.sum(F.coalesce("rate", one)).cast(RATE).alias("rate"))
        )
        daily = daily_side_sums(postings, lo, hi, begun)
        # Without a version that starts on the day, the amount stays as it is.
        times = lambda amount, factor: F.when(F.col("rates").isNull(), amount).otherwise((amount * factor).cast(MONEY))
        count = F.col("rates").cast("decimal(10,0)")
        summed = daily.select(
            "on_date",
            "account_rk",
            times(cr, count).alias("credit_amount"),
            times(cr, F.col("rate")).alias("credit_amount_rub"),
            times(db, count).alias("debet_amount"),
            times(db, F.col("rate")).alias("debet_amount_rub"),
        )
    else:
        on_version = (F.col("account_rk") == F.col("v_account")) & valid_on("v_start", "v_end", F.col("on_date"))
        with_version = daily_side_sums(postings, lo, hi).join(versions.where(valid_during("v_start", "v_end", lo, hi)), on_version, "left")
        # Each joined row is one version with all its rates.
        converted = with_version.join(rate_days(rates, lo, hi), rate_on_day(F.col("on_date")), "left")
        factor = F.coalesce(F.col("rate"), one)
        count = F.coalesce(F.col("rates"), F.lit(1)).cast("decimal(10,0)")
        summed = converted.groupBy("on_date", "account_rk", "null_side").agg(
            F.sum(cr * count).alias("credit_amount"),
            F.sum(cr * factor).alias("credit_amount_rub"),
            F.sum(db * count).alias("debet_amount"),
            F.sum(db * factor).alias("debet_amount_rub"),
        )
    return summed.select(
        "on_date",
        "account_rk",
        *[zero_if_null(F.col(c).cast(MONEY)).alias(c) for c in TURNOVER_COLUMNS[2:]],
    )
