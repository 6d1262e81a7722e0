"""Analytical views over the marts and the detail layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.constants import MONEY, RATE, ROUBLE_CODES, WIDE_MONEY
from ..functions.dates import month_periods, previous_month
from ..functions.temporal import date_range_days, valid_during, valid_on
from .lookups import rates_on, versions_on
from .report import ledger_prefix
from .skew import hot_values, salted_left_join
from .turnover import posting_sides

# Top-k runs in two phases: the top rows of each hash bucket, then of the month.
TOP_K_BUCKETS = 256


def _month(col: str) -> F.Column:
    return F.trunc(F.col(col), "month")


def daily_ledger_turnover(turnover: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily rouble turnover per ledger prefix and currency code."""
    keys = turnover.where(F.col("account_rk").isNotNull()).select("account_rk", "on_date").distinct()
    attrs = versions_on(keys, accounts).select(
        "account_rk", "on_date", ledger_prefix(F.col("account_number")).alias("ledger"), "currency_code"
    )
    rows = turnover.join(attrs, ["account_rk", "on_date"], "left")
    return rows.groupBy("on_date", "ledger", "currency_code").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("debet_amount_rub").cast(WIDE_MONEY).alias("debet_rub"),
        F.sum("credit_amount_rub").cast(WIDE_MONEY).alias("credit_rub"),
    )


def monthly_account_turnover(turnover: DataFrame, postings: DataFrame) -> DataFrame:
    """Per account and month: active days, postings naming it, and turnover sums."""
    t = turnover.where(F.col("account_rk").isNotNull())
    sums = t.groupBy("account_rk", _month("on_date").alias("month")).agg(
        F.count(F.lit(1)).alias("active_days"),
        *[F.sum(c).cast(WIDE_MONEY).alias(c) for c in ("credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")],
    )
    named = postings.where(F.col("oper_date").isNotNull()).select(
        _month("oper_date").alias("month"),
        F.explode(F.array_distinct(F.array("credit_account_rk", "debet_account_rk"))).alias("account_rk"),
    )
    counts = named.where(F.col("account_rk").isNotNull()).groupBy("account_rk", "month").agg(
        F.count(F.lit(1)).alias("postings")
    )
    return sums.join(counts, ["account_rk", "month"], "left").select(
        "account_rk",
        "month",
        "active_days",
        F.coalesce(F.col("postings"), F.lit(0)).cast("bigint").alias("postings"),
        "credit_amount",
        "credit_amount_rub",
        "debet_amount",
        "debet_amount_rub",
    )


def top_accounts_by_turnover(turnover: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest rouble turnover per month (ties by account).

    Exact two-phase top-k: each hash bucket keeps its own top ``k``, and the month's top
    ``k`` is taken from those, so no month's accounts have to meet in one task.
    """
    per_account = (
        turnover.where(F.col("account_rk").isNotNull())
        .groupBy(_month("on_date").alias("month"), "account_rk")
        .agg(F.sum(F.col("credit_amount_rub") + F.col("debet_amount_rub")).cast(WIDE_MONEY).alias("turnover_rub"))
    )
    order = [F.col("turnover_rub").desc(), F.col("account_rk").asc()]
    bucket = F.pmod(F.xxhash64("account_rk"), F.lit(TOP_K_BUCKETS))
    local = (
        per_account.withColumn("bucket", bucket)
        .withColumn("r", F.row_number().over(Window.partitionBy("month", "bucket").orderBy(*order)))
        .where(F.col("r") <= k)
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int").alias("rank"), "account_rk", "turnover_rub"
    )


def counterparty_flows(postings: DataFrame) -> DataFrame:
    """Monthly postings and amounts from each debit account to each credit account."""
    return (
        postings.where(F.col("oper_date").isNotNull())
        .groupBy(_month("oper_date").alias("month"), "debet_account_rk", "credit_account_rk")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.sum("credit_amount").cast(WIDE_MONEY).alias("credit_amount"),
            F.sum("debet_amount").cast(WIDE_MONEY).alias("debet_amount"),
            F.min("oper_date").alias("first_day"),
            F.max("oper_date").alias("last_day"),
        )
    )


def daily_balance_extremes(balances: DataFrame) -> DataFrame:
    """Per account and month: lowest, highest and last rouble balance, and day count."""
    return balances.groupBy("account_rk", _month("on_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.min("balance_out_rub").alias("min_rub"),
        F.max("balance_out_rub").alias("max_rub"),
        F.max("on_date").alias("last_day"),
        F.max_by(F.struct("balance_out_rub", "balance_out"), "on_date").alias("last"),
    ).select(
        "account_rk", "month", "days", "min_rub", "max_rub", "last_day",
        F.col("last.balance_out_rub").alias("last_rub"), F.col("last.balance_out").alias("last_nominal"),
    )


def accounts_covering_months(accounts: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """``account_rk, month`` for accounts whose versions together cover every day of the month.

    Interval logic, no expansion to days: versions are clipped to the month and sorted;
    the month is covered when the first starts on its first day, none starts after the
    latest end so far plus one, and the latest end reaches its last day.
    """
    start, end = F.col("data_actual_date"), F.col("data_actual_end_date")
    months = F.array(*[F.struct(F.lit(a).alias("m_lo"), F.lit(b).alias("m_hi")) for a, b in periods])
    clipped = (
        accounts.where(end.isNull() | (end >= start))
        .select("account_rk", "data_actual_date", "data_actual_end_date",
                F.explode(F.filter(months, lambda p: valid_during(start, end, p["m_lo"], p["m_hi"]))).alias("p"))
        .select(
            "account_rk",
            F.col("p.m_lo").alias("month"),
            F.col("p.m_hi").alias("m_hi"),
            F.greatest(start, F.col("p.m_lo")).alias("s"),
            F.least(F.coalesce(end, F.col("p.m_hi")), F.col("p.m_hi")).alias("e"),
        )
    )
    before = Window.partitionBy("account_rk", "month").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    steps = clipped.select(
        "*", F.max("e").over(before).alias("reach")
    ).select("*", (F.col("reach").isNotNull() & (F.col("s") > F.date_add(F.col("reach"), 1))).alias("gap"))
    return (
        steps.groupBy("account_rk", "month", "m_hi")
        .agg(F.min("s").alias("first"), F.max("e").alias("last"), F.max(F.col("gap").cast("int")).alias("gaps"))
        .where((F.col("first") == F.col("month")) & (F.col("last") == F.col("m_hi")) & (F.col("gaps") == 0))
        .select("account_rk", "month")
    )


def dormant_accounts(
    accounts: DataFrame, postings: DataFrame, balances: DataFrame, lo: dt.date, hi: dt.date
) -> DataFrame:
    """Accounts valid every day of a month of ``[lo, hi]`` with no posting in it."""
    covered = accounts_covering_months(accounts, month_periods(lo, hi))
    active = (
        posting_sides(postings.where(F.col("oper_date").between(lo, hi)))
        .where(F.col("account_rk").isNotNull())
        .select("account_rk", _month("oper_date").alias("month"))
        .distinct()
    )
    dormant = covered.join(active, ["account_rk", "month"], "left_anti")
    opening = balances.groupBy("account_rk", "on_date").agg(F.max("balance_out").alias("opening_balance"))
    return dormant.join(
        opening,
        (dormant.account_rk == opening.account_rk) & (opening.on_date == F.date_sub(dormant.month, 1)),
        "left",
    ).select("month", dormant.account_rk, F.col("opening_balance").cast(MONEY).alias("opening_balance"))


def negative_balance_days(balance_days: DataFrame) -> DataFrame:
    """Account-days whose closing balance is below zero, with the day's side."""
    return balance_days.where(F.col("balance_out") < 0).select(
        "on_date", "account_rk", "char_type", "balance_out", "balance_out_rub"
    )


def currency_exposure_daily(balance_days: DataFrame) -> DataFrame:
    """Daily total balances per currency code, nominal and carried in roubles."""
    return balance_days.groupBy("on_date", "currency_code").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("balance_out").cast(WIDE_MONEY).alias("nominal"),
        F.sum("balance_out_rub").cast(WIDE_MONEY).alias("carried_rub"),
    )


def fx_revaluation_gap(balance_days: DataFrame, rates: DataFrame) -> DataFrame:
    """Foreign balances: carried roubles against the nominal revalued at the day's rate."""
    foreign = balance_days.where(
        F.col("currency_code").isNotNull() & ~F.col("currency_code").isin(*ROUBLE_CODES)
    )
    keys = foreign.select("currency_rk", "on_date").where(F.col("currency_rk").isNotNull()).distinct()
    day_rates = rates_on(keys, rates)
    rows = foreign.join(day_rates, ["currency_rk", "on_date"], "left")
    revalued = (F.col("balance_out") * F.col("rate")).cast(MONEY)
    return rows.select(
        "on_date",
        "account_rk",
        "currency_code",
        "balance_out",
        "balance_out_rub",
        F.col("rate").cast(RATE).alias("rate"),
        revalued.alias("revalued_rub"),
        (revalued - F.col("balance_out_rub")).cast("decimal(24,8)").alias("gap"),
    )


def daily_posting_stats(postings: DataFrame) -> DataFrame:
    """Per posting day: postings, distinct accounts and nominal totals per side."""
    totals = postings.groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("credit_amount").cast(WIDE_MONEY).alias("credit_total"),
        F.sum("debet_amount").cast(WIDE_MONEY).alias("debet_total"),
    )
    accounts = (
        posting_sides(postings)
        .where(F.col("account_rk").isNotNull())
        .select("oper_date", "account_rk")
        .distinct()
        .groupBy("oper_date")
        .agg(F.count(F.lit(1)).alias("accounts"))
        .withColumnRenamed("oper_date", "a_date")
    )
    joined = totals.join(accounts, totals.oper_date.eqNullSafe(accounts.a_date), "left")
    return joined.select(
        "oper_date",
        "postings",
        F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts"),
        "credit_total",
        "debet_total",
    )


def daily_rate_series(rates: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """The rate in force for each currency on each day of ``[lo, hi]``."""
    grid = rates.select("currency_rk").distinct().select(
        "currency_rk", F.explode(date_range_days(F.lit(lo).cast("date"), F.lit(hi).cast("date"))).alias("on_date")
    )
    r = rates.select(
        F.col("currency_rk").alias("r_currency"),
        F.col("data_actual_date").alias("r_start"),
        F.col("data_actual_end_date").alias("r_end"),
        "reduced_cource",
    )
    joined = grid.join(
        r, (F.col("currency_rk") == F.col("r_currency")) & valid_on("r_start", "r_end", F.col("on_date")), "left"
    )
    return joined.groupBy("currency_rk", "on_date").agg(
        F.count("r_start").cast("int").alias("versions"),
        F.max_by("reduced_cource", "r_start").alias("rate"),
    )


def accounts_valid_on_day(accounts: DataFrame, day: dt.date) -> DataFrame:
    return accounts.where(valid_on("data_actual_date", "data_actual_end_date", day))


def accounts_valid_in_period(accounts: DataFrame, report_date: dt.date) -> DataFrame:
    lo, hi = previous_month(report_date)
    return accounts.where(valid_during("data_actual_date", "data_actual_end_date", lo, hi))


def postings_in_period(postings: DataFrame, report_date: dt.date) -> DataFrame:
    lo, hi = previous_month(report_date)
    return postings.where(F.col("oper_date").between(lo, hi))


def account_history_changes(accounts: DataFrame) -> DataFrame:
    """What changed between consecutive versions of each account, and how they link."""
    w = Window.partitionBy("account_rk").orderBy("data_actual_date")
    attrs = ("char_type", "currency_rk", "currency_code", "account_number")
    prev = accounts.select(
        "account_rk",
        "data_actual_date",
        *attrs,
        F.lag("data_actual_date").over(w).alias("prev_start"),
        F.lag("data_actual_end_date").over(w).alias("prev_end"),
        *[F.lag(a).over(w).alias(f"prev_{a}") for a in attrs],
    ).where(F.col("prev_start").isNotNull())
    changed = F.filter(
        F.array(*[F.when(~F.col(a).eqNullSafe(F.col(f"prev_{a}")), F.lit(a)) for a in attrs]),
        lambda x: x.isNotNull(),
    )
    link = (
        F.when(F.col("prev_end").isNull() | (F.col("prev_end") >= F.col("data_actual_date")), "overlap")
        .when(F.date_add(F.col("prev_end"), 1) == F.col("data_actual_date"), "adjacent")
        .otherwise("gap")
    )
    return prev.select(
        "account_rk",
        "prev_start",
        F.col("data_actual_date").alias("next_start"),
        changed.alias("changed"),
        link.alias("link"),
    )


def ledger_chart_as_of(ledger: DataFrame, day: dt.date) -> DataFrame:
    """The ledger chart in force on ``day``, latest-started entry per ledger account."""
    return (
        ledger.where(valid_on("start_date", "end_date", day))
        .groupBy("ledger_account")
        .agg(F.max_by(F.struct("chapter", "characteristic", "ledger_account_name", "start_date"), "start_date").alias("e"))
        .select("ledger_account", "e.chapter", "e.characteristic", "e.ledger_account_name", "e.start_date")
    )


def enriched_postings(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Postings with both accounts' attributes valid that day and rouble amounts."""
    keys = (
        posting_sides(postings)
        .where(F.col("account_rk").isNotNull() & F.col("oper_date").isNotNull())
        .select("account_rk", F.col("oper_date").alias("on_date"))
        .distinct()
    )
    attrs = versions_on(keys, accounts)
    with_rate = attrs.join(
        rates_on(attrs.select("currency_rk", "on_date").where(F.col("currency_rk").isNotNull()).distinct(), rates),
        ["currency_rk", "on_date"],
        "left",
    ).select(
        "account_rk", "on_date", "char_type", "currency_code",
        ledger_prefix(F.col("account_number")).alias("ledger"), "rate",
    )

    def side(prefix: str):
        return with_rate.select(
            F.col("account_rk").alias(f"{prefix}_key"),
            F.col("on_date").alias(f"{prefix}_day"),
            F.col("char_type").alias(f"{prefix}_char_type"),
            F.col("currency_code").alias(f"{prefix}_currency_code"),
            F.col("ledger").alias(f"{prefix}_ledger"),
            F.col("rate").alias(f"{prefix}_rate"),
        )

    c, d = side("credit"), side("debet")
    hot = hot_values(postings, ["credit_account_rk", "debet_account_rk"])
    rows = salted_left_join(
        postings, c, [("credit_account_rk", "credit_key"), ("oper_date", "credit_day")], hot["credit_account_rk"]
    )
    rows = salted_left_join(
        rows, d, [("debet_account_rk", "debet_key"), ("oper_date", "debet_day")], hot["debet_account_rk"]
    )
    one = F.lit(1).cast(RATE)
    return rows.select(
        "oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount",
        "credit_char_type", "credit_currency_code", "credit_ledger",
        "debet_char_type", "debet_currency_code", "debet_ledger",
        (F.col("credit_amount") * F.coalesce("credit_rate", one)).cast(MONEY).alias("credit_amount_rub"),
        (F.col("debet_amount") * F.coalesce("debet_rate", one)).cast(MONEY).alias("debet_amount_rub"),
    )


def ledger_flow_matrix(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly rouble flows from each debit ledger to each credit ledger; a NULL ledger
    (no account, valid version or number) is a group of its own."""
    rows = enriched_postings(postings.where(F.col("oper_date").isNotNull()), accounts, rates)
    return rows.groupBy(_month("oper_date").alias("month"), "debet_ledger", "credit_ledger").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("debet_amount_rub").cast(WIDE_MONEY).alias("debet_amount_rub"),
        F.sum("credit_amount_rub").cast(WIDE_MONEY).alias("credit_amount_rub"),
    )
