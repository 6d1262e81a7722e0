"""Form 101: the monthly trial balance by ledger account, chapter and account side.

For each reporting month ``[lo, hi]``, the period accounts are the distinct
(account, side, currency code, ledger prefix, chapter) combinations of account versions
and ledger versions that overlap the month.  Each combination carries its account's
rouble balance on ``lo - 1`` (opening), on ``hi`` (closing) and its rouble debit and
credit turnover over the month.  Those facts are summed per ledger prefix, chapter and
side, split into rouble accounts (codes 810 and 643), other accounts, and the total.

Facts are first reduced to one row per account and month, so the report needs one join
and one aggregation however many months it covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constants import MONEY, ROUBLE_CODES
from ..functions.temporal import valid_during
from .sizing import broadcast_if_small

REPORT_KEY = ("from_date", "to_date", "chapter", "ledger_account", "characteristic")
MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
SPLITS = ("rub", "val", "total")
REPORT_COLUMNS = REPORT_KEY + tuple(f"{m}_{s}" for m in MEASURES for s in SPLITS)


def _periods_array(periods: list[tuple[dt.date, dt.date]]) -> F.Column:
    """The periods as an array literal of ``struct(from_date, to_date)``."""
    return F.array(
        *[
            F.struct(F.lit(lo).cast("date").alias("from_date"), F.lit(hi).cast("date").alias("to_date"))
            for lo, hi in periods
        ]
    )


def _explode_periods(df: DataFrame, periods, keep) -> DataFrame:
    """Repeat each row once per period for which ``keep(period)`` holds."""
    return df.select(
        "*", F.explode(F.filter(_periods_array(periods), keep)).alias("period")
    ).select("*", "period.from_date", "period.to_date").drop("period")


def ledger_prefix(account_number) -> F.Column:
    """The ledger account of an account number: its first five characters."""
    return F.substring(account_number, 1, 5)


def period_accounts_multi(
    accounts: DataFrame, ledger: DataFrame, periods: list[tuple[dt.date, dt.date]]
) -> DataFrame:
    """Distinct period-account combinations for each of ``periods``.

    Output: ``from_date, to_date, account_rk, char_type, currency_code,
    ledger_account`` (prefix text) and ``chapter``.
    """
    lo_all = min(p[0] for p in periods)
    hi_all = max(p[1] for p in periods)
    versions = accounts.where(
        valid_during("data_actual_date", "data_actual_end_date", lo_all, hi_all)
    ).select(
        "account_rk",
        "char_type",
        "currency_code",
        ledger_prefix(F.col("account_number")).alias("ledger_account"),
        "data_actual_date",
        "data_actual_end_date",
    )
    in_month = _explode_periods(
        versions,
        periods,
        lambda p: valid_during("data_actual_date", "data_actual_end_date", p["from_date"], p["to_date"]),
    )
    chart = broadcast_if_small(
        ledger.select(
            F.col("ledger_account").alias("l_account"),
            "chapter",
            F.col("start_date").alias("l_start"),
            F.col("end_date").alias("l_end"),
        )
    )
    matched = in_month.join(
        chart,
        (F.col("ledger_account").try_cast("int") == F.col("l_account"))
        & valid_during("l_start", "l_end", F.col("from_date"), F.col("to_date")),
    )
    # Partitioned by (account, period) up front, the distinct and the join to the
    # account facts share one exchange.
    return (
        matched.select(
            "from_date",
            "to_date",
            "account_rk",
            "char_type",
            "currency_code",
            "ledger_account",
            "chapter",
        )
        .repartition("account_rk", "from_date")
        .distinct()
    )


def period_accounts(
    accounts: DataFrame, ledger: DataFrame, lo: dt.date, hi: dt.date
) -> DataFrame:
    """Distinct (account, side, currency, ledger prefix, chapter) rows in force in a month."""
    return period_accounts_multi(accounts, ledger, [(lo, hi)]).select(
        "account_rk", "char_type", "currency_code", "ledger_account", "chapter"
    )


def account_period_facts(
    balances: DataFrame, turnover: DataFrame, periods: list[tuple[dt.date, dt.date]]
) -> DataFrame:
    """Per account and period: rouble balance on ``lo - 1`` and on ``hi``, and the
    month's rouble debit and credit turnover.

    Only the boundary days of the balance mart are read, and turnover is summed per
    account and month before anything is joined.
    """
    boundary_days = sorted({d for lo, hi in periods for d in (lo - dt.timedelta(days=1), hi)})
    boundary = _explode_periods(
        balances.where(F.col("on_date").isin(boundary_days)),
        periods,
        lambda p: (F.col("on_date") == F.date_sub(p["from_date"], 1)) | (F.col("on_date") == p["to_date"]),
    ).select(
        "account_rk",
        "from_date",
        F.when(F.col("on_date") < F.col("from_date"), F.col("balance_out_rub")).alias("balance_in"),
        F.when(F.col("on_date") == F.col("to_date"), F.col("balance_out_rub")).alias("balance_out"),
        F.lit(None).cast(MONEY).alias("turn_deb"),
        F.lit(None).cast(MONEY).alias("turn_cre"),
    )
    lo_all = min(p[0] for p in periods)
    hi_all = max(p[1] for p in periods)
    # A day belongs to one month at most, so turnover rows are labelled, not repeated.
    month = F.coalesce(*[F.when(F.col("on_date").between(lo, hi), F.lit(lo)) for lo, hi in periods])
    moves = (
        turnover.where(F.col("on_date").between(lo_all, hi_all) & F.col("account_rk").isNotNull())
        .select("account_rk", month.alias("from_date"), "debet_amount_rub", "credit_amount_rub")
        .where(F.col("from_date").isNotNull())
        .groupBy("account_rk", "from_date")
        .agg(
            F.sum("debet_amount_rub").alias("turn_deb"),
            F.sum("credit_amount_rub").alias("turn_cre"),
        )
        .select(
            "account_rk",
            "from_date",
            F.lit(None).cast(MONEY).alias("balance_in"),
            F.lit(None).cast(MONEY).alias("balance_out"),
            "turn_deb",
            "turn_cre",
        )
    )
    return (
        boundary.unionByName(moves)
        .groupBy("account_rk", "from_date")
        .agg(
            F.max("balance_in").alias("balance_in"),
            F.max("balance_out").alias("balance_out"),
            F.sum("turn_deb").alias("turn_deb"),
            F.sum("turn_cre").alias("turn_cre"),
        )
    )


def report_accounts(
    accounts: DataFrame,
    ledger: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    periods: list[tuple[dt.date, dt.date]],
) -> DataFrame:
    """The period accounts behind the report, each with the amounts that it adds to its
    report row (0 if none).  Those whose chapter or side is NULL belong to no row."""
    combos = period_accounts_multi(accounts, ledger, periods).where(F.col("char_type").isNotNull() & F.col("chapter").isNotNull())
    facts = account_period_facts(balances, turnover, periods)
    amounts = {m: F.coalesce(F.col(m), F.lit(0)).cast(MONEY) for m in MEASURES}
    return combos.join(facts, ["account_rk", "from_date"], "left").withColumns(amounts)


def form101(
    accounts: DataFrame,
    ledger: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    periods: list[tuple[dt.date, dt.date]],
) -> DataFrame:
    """Form 101 rows for each period in ``periods`` (calendar months).

    ``balances`` are balance mart rows including the day before the first period;
    ``turnover`` are turnover mart rows.  Groups whose chapter or account side is
    NULL drop out.
    """
    rows = report_accounts(accounts, ledger, balances, turnover, periods)
    code = F.col("currency_code")
    is_rub = code.isin(*ROUBLE_CODES)
    is_val = code.isNotNull() & ~is_rub
    aggs = []
    for m in MEASURES:
        x = F.col(m)
        aggs += [
            F.sum(F.when(is_rub, x).otherwise(F.lit(0))).alias(f"{m}_rub"),
            F.sum(F.when(is_val, x).otherwise(F.lit(0))).alias(f"{m}_val"),
            F.sum(x).alias(f"{m}_total"),
        ]
    grouped = (
        rows.groupBy("from_date", "to_date", "chapter", "ledger_account", F.col("char_type").alias("characteristic"))
        .agg(*aggs)
    )
    return grouped.select(
        *REPORT_KEY, *[F.col(c).cast(MONEY).alias(c) for c in REPORT_COLUMNS[len(REPORT_KEY):]]
    )


def chart_totals(report: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report subtotals per period and side on three levels of the ledger chart: first-order
    account, section and chapter.

    A report row's place in the chart is that of its latest-started entry in force during
    the period. Columns that a level doesn't group by are NULL.
    """
    chart = ledger.select(
        F.col("chapter").alias("l_chapter"), F.col("ledger_account").alias("l_account"),
        "section_number", "ledger1_account", "start_date", "end_date",
    )
    key = ["from_date", "to_date", "chapter", "ledger_account"]
    entry = (
        F.col("chapter").eqNullSafe(F.col("l_chapter"))
        & (F.col("ledger_account").cast("int") == F.col("l_account"))
        & valid_during("start_date", "end_date", F.col("from_date"), F.col("to_date"))
    )
    places = report.select(*key).distinct().join(chart, entry, "left").groupBy(*key).agg(
        F.max_by(F.struct("section_number", "ledger1_account"), "start_date").alias("place")
    )
    places = places.select(*[F.col(c).alias(f"p_{c}") for c in key], "place")
    same = [F.col(c).eqNullSafe(F.col(f"p_{c}")) for c in key]
    section, account, none = F.col("place.section_number"), F.col("place.ledger1_account"), F.lit(None).cast("int")

    def level(name: str, section: F.Column, account: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("level"), section.alias("section_number"), account.alias("ledger1_account"))

    levels = F.array(level("account", section, account), level("section", section, none), level("chapter", none, none))
    measures = [c for c in REPORT_COLUMNS if c.startswith(("balance_", "turn_"))]
    rows = report.join(places, same).select("from_date", "chapter", "characteristic", *measures, F.inline(levels))
    return rows.groupBy("from_date", "level", "chapter", "section_number", "ledger1_account", "characteristic").agg(
        *[F.sum(m).cast("decimal(33,8)").alias(m) for m in measures]
    )
