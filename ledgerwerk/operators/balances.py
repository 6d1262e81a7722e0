"""Opening-balance seeding, the account-day spine and the daily balance mart.

The balance of a day is yesterday's balance plus that day's signed turnover.  Instead of
looping over days, the mart is built in one plan:

1. The days on which something changes for an account are shuffled by ``account_rk``:
   days on which other versions become valid, days with turnover, and the opening.
2. Within an account, sorted once, days whose latest-started valid version has a known
   side form runs of consecutive days; a running sum over each run carries the balance.  A
   day without a valid version or with an unknown side breaks the chain, so the next run
   starts from 0.  The opening balance is added on the first day of the range.
3. Each change is repeated for the days until the next one, as the last step.  So tasks
   sort and keep changes, never days.  Rows that will be stored by day move before that
   step, once for each week that they concern.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.constants import MONEY, RATE, SIDE_ASSET, SIDE_LIABILITY, WIDE_MONEY
from ..functions.temporal import date_range_days, valid_during, valid_on
from .sizing import broadcast_if_small

BALANCE_COLUMNS = ("on_date", "account_rk", "balance_out", "balance_out_rub")
# Days that ``balance_backfill`` lays out together.
DAYS_TOGETHER = 7


def latest_versions_on(accounts: DataFrame, day: dt.date) -> DataFrame:
    """Per account, the attributes of its latest-started version valid on ``day``."""
    return (
        accounts.where(valid_on("data_actual_date", "data_actual_end_date", day))
        .groupBy("account_rk")
        .agg(
            F.max_by(
                F.struct("currency_rk", "currency_code", "char_type", "account_number"),
                "data_actual_date",
            ).alias("v")
        )
        .select("account_rk", "v.*")
    )


def latest_rates_on(rates: DataFrame, day: dt.date) -> DataFrame:
    """Per currency, the rate of its latest-started version valid on ``day``."""
    return (
        rates.where(valid_on("data_actual_date", "data_actual_end_date", day))
        .groupBy("currency_rk")
        .agg(F.max_by("reduced_cource", "data_actual_date").alias("rate"))
    )


def seed_balances(
    balances: DataFrame, accounts: DataFrame, rates: DataFrame, day: dt.date
) -> DataFrame:
    """Opening rows of ``day`` paired with every begun version and every begun rate.

    Each snapshot row pairs with every version of its account begun by ``day`` and each
    of those with every rate of the version's currency begun by ``day``; end dates are
    ignored.  So one snapshot row may give many rows.  Without a version or rate the
    factor is 1.  The snapshot's own currency is not used.
    """
    snap = balances.where(F.col("on_date") == day).select("on_date", "account_rk", "balance_out")
    started = accounts.where(F.col("data_actual_date") <= day).select(
        F.col("account_rk").alias("v_account"), F.col("currency_rk").alias("v_currency")
    )
    started_rates = broadcast_if_small(
        rates.where(F.col("data_actual_date") <= day).select(
            F.col("currency_rk").alias("r_currency"), "reduced_cource"
        )
    )
    paired = snap.join(started, F.col("account_rk") == F.col("v_account"), "left").join(
        started_rates, F.col("v_currency") == F.col("r_currency"), "left"
    )
    factor = F.coalesce(F.col("reduced_cource"), F.lit(1).cast(RATE))
    return paired.select(
        "on_date",
        "account_rk",
        F.col("balance_out").cast(MONEY).alias("balance_out"),
        (F.col("balance_out") * factor).cast(MONEY).alias("balance_out_rub"),
    )


def seed_balances_valid(
    balances: DataFrame, accounts: DataFrame, rates: DataFrame, day: dt.date
) -> DataFrame:
    """One opening row per snapshot row of ``day``, converted at the rate in force.

    The currency comes from the account's latest-started version valid on ``day`` and
    the rate from that currency's latest-started version valid on ``day``; without
    either the factor is 1.
    """
    snap = balances.where(F.col("on_date") == day).select("on_date", "account_rk", "balance_out")
    versions = latest_versions_on(accounts, day).select(
        "account_rk", F.col("currency_rk").alias("v_currency")
    )
    day_rates = broadcast_if_small(latest_rates_on(rates, day))
    joined = snap.join(versions, "account_rk", "left").join(
        day_rates, F.col("v_currency") == F.col("currency_rk"), "left"
    )
    factor = F.coalesce(F.col("rate"), F.lit(1).cast(RATE))
    return joined.select(
        "on_date",
        "account_rk",
        F.col("balance_out").cast(MONEY).alias("balance_out"),
        (F.col("balance_out") * factor).cast(MONEY).alias("balance_out_rub"),
    )


def _version_intervals(accounts: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Versions clipped to ``[lo, hi]``; versions ending before they start are dropped."""
    start = F.col("data_actual_date")
    end = F.col("data_actual_end_date")
    first = F.greatest(start, F.lit(lo))
    last = F.least(F.coalesce(end, F.lit(hi)), F.lit(hi))
    return accounts.where(valid_during(start, end, lo, hi)).select(
        "account_rk",
        first.alias("first_day"),
        last.alias("last_day"),
        start.alias("v_start"),
        "char_type",
        "currency_code",
        "currency_rk",
    ).where(F.col("first_day") <= F.col("last_day"))


def account_day_spine(accounts: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """One row per account and day of ``[lo, hi]`` on which a version is valid.

    ``versions`` counts the valid versions; ``char_type``, ``currency_code`` and
    ``currency_rk`` come from the latest-started one.  Versions are shuffled by account
    before they are expanded, so the expanded days are aggregated without a shuffle.
    """
    spine = (
        _version_intervals(accounts, lo, hi)
        .repartition("account_rk")
        .select(
            "*", F.explode(date_range_days(F.col("first_day"), F.col("last_day"))).alias("on_date")
        )
    )
    return spine.groupBy("account_rk", "on_date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by(F.struct("char_type", "currency_code", "currency_rk"), "v_start").alias("v"),
    ).select("account_rk", "on_date", "versions", "v.char_type", "v.currency_code", "v.currency_rk")


def _version_changes(accounts: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Per account, the days of ``[lo, hi]`` from which on other versions are valid than on
    the day before, with how many are valid then and the latest-started one (``version``)."""
    held = (
        _version_intervals(accounts, lo, hi)
        .groupBy("account_rk")
        .agg(F.collect_list(F.struct("v_start", "char_type", "currency_code", "currency_rk", "first_day", "last_day")).alias("held"))
    )
    ends = F.transform("held.last_day", lambda day: F.date_add(day, 1))
    days = held.select("account_rk", "held", F.explode(F.array_distinct(F.concat("held.first_day", ends))).alias("on_date"))
    valid = F.filter("held", lambda v: valid_on(v["first_day"], v["last_day"], F.col("on_date")))
    latest = F.array_max("valid")
    return days.where(F.col("on_date") <= F.lit(hi)).select("account_rk", "on_date", valid.alias("valid")).select(
        "account_rk",
        "on_date",
        F.struct(
            F.size("valid").cast("bigint").alias("versions"),
            *[latest[c].alias(c) for c in ("char_type", "currency_code", "currency_rk")],
        ).alias("version"),
    )


def balance_days(
    accounts: DataFrame,
    opening: DataFrame,
    turnover: DataFrame,
    lo: dt.date,
    hi: dt.date,
) -> DataFrame:
    """Daily closing balances over ``[lo, hi]`` with the attributes of the day's version.

    ``opening`` holds the balances of day ``lo - 1`` (``account_rk, balance_out,
    balance_out_rub``); ``turnover`` holds turnover mart rows.  Output columns: the
    balance mart's, plus ``char_type``, ``currency_code``, ``currency_rk`` and
    ``versions`` of the latest-started version valid that day, the day's nominal turnover,
    ``carried_in``, which is the closing balance of the day before (on ``lo`` the opening; 0
    without either), and ``run``, which is the same for the days of an account over which
    its balance carries forward.
    """
    zero = F.lit(0).cast(MONEY)
    amount = lambda c: F.coalesce(F.col(c), zero)
    day = F.explode(date_range_days(F.col("on_date"), F.col("last_day"))).alias("day")
    each = _balance_changes(accounts, opening, turnover, lo, hi).select("*", day)
    first = F.col("day") == F.col("on_date")
    return each.select(
        F.col("day").alias("on_date"),
        "account_rk",
        "balance_out",
        "balance_out_rub",
        "v.char_type",
        "v.currency_code",
        "v.currency_rk",
        "v.versions",
        F.when(first, amount("dr")).otherwise(zero).cast(MONEY).alias("debet_amount"),
        F.when(first, amount("cr")).otherwise(zero).cast(MONEY).alias("credit_amount"),
        F.when(first, amount("before")).otherwise(F.col("balance_out")).cast(MONEY).alias("carried_in"),
        "run",
    )


def _balance_changes(
    accounts: DataFrame, opening: DataFrame, turnover: DataFrame, lo: dt.date, hi: dt.date
) -> DataFrame:
    """Per account, the days of ``[lo, hi]`` on which something changes, with the closing
    balance that holds from then to ``last_day``.  Days without a valid version are left out."""
    zero = F.lit(0).cast(MONEY)
    amount = lambda c: F.coalesce(F.col(c), zero)
    moves = turnover.where(F.col("account_rk").isNotNull() & F.col("on_date").between(lo, hi)).select(
        "account_rk",
        "on_date",
        (amount("debet_amount") - amount("credit_amount")).alias("net"),
        (amount("debet_amount_rub") - amount("credit_amount_rub")).alias("net_rub"),
        F.col("debet_amount").alias("dr"),
        F.col("credit_amount").alias("cr"),
    )
    openings = opening.where(F.col("account_rk").isNotNull()).select(
        "account_rk",
        F.lit(lo).alias("on_date"),
        F.col("balance_out").cast(MONEY).alias("open"),
        F.col("balance_out_rub").cast(MONEY).alias("open_rub"),
    )
    changes = (
        _version_changes(accounts, lo, hi)
        .unionByName(moves, allowMissingColumns=True)
        .unionByName(openings, allowMissingColumns=True)
        .repartition("account_rk")
        .groupBy("account_rk", "on_date")
        .agg(
            F.max("version").alias("version"),
            *[F.sum(c).alias(c) for c in ("net", "net_rub", "dr", "cr")],
            # Opening rows are unique per account; copies must not add up.
            *[F.max(c).alias(c) for c in ("open", "open_rub")],
        )
    )
    # All windows share one order, so the rows of a task are sorted once.
    by_account = Window.partitionBy("account_rk").orderBy("on_date")
    so_far = by_account.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    amounts = ("net", "net_rub", "dr", "cr", "open", "open_rub")
    valid = changes.select(
        "account_rk",
        "on_date",
        *amounts,
        F.last("version", ignorenulls=True).over(so_far).alias("v"),
        F.coalesce(F.date_sub(F.lead("on_date").over(by_account), 1), F.lit(hi)).alias("last_day"),
    )
    side = F.col("v.char_type")
    known = F.coalesce(side.isin(SIDE_ASSET, SIDE_LIABILITY), F.lit(False))

    def signed(net: str, opening: str) -> F.Column:
        net = F.coalesce(F.col(net), F.lit(0))
        movement = F.when(side == SIDE_ASSET, net).otherwise(-net)
        return F.when(F.col("known"), movement + F.coalesce(F.col(opening), F.lit(0))).otherwise(F.lit(0)).cast(WIDE_MONEY)

    measures = {"balance_out": "delta", "balance_out_rub": "delta_rub"}
    moved = valid.withColumn("known", known).withColumns({"delta": signed("net", "open"), "delta_rub": signed("net_rub", "open_rub")})
    summed = moved.select(
        "*",
        (~F.col("known").eqNullSafe(F.lag("known").over(by_account))).alias("starts"),
        # Differences of wider sums would lose decimal places.
        *[F.sum(delta).over(so_far).cast(WIDE_MONEY).alias(f"sum_{delta}") for delta in measures.values()],
    )

    def at_start(value: F.Column) -> F.Column:
        return F.last(F.when(F.col("starts"), value), ignorenulls=True).over(so_far)

    carried = summed.select(
        "*",
        at_start(F.col("on_date")).alias("run"),
        *[at_start(F.col(f"sum_{delta}") - F.col(delta)).alias(f"before_{delta}") for delta in measures.values()],
    )
    closed = carried.withColumns({
        out: F.when(F.col("known"), F.col(f"sum_{delta}") - F.col(f"before_{delta}")).otherwise(zero).cast(MONEY)
        for out, delta in measures.items()
    })
    before = F.when(F.col("on_date") == F.lit(lo), F.col("open")).otherwise(F.lag("balance_out").over(by_account))
    return closed.withColumn("before", before).where(F.col("v.versions") > 0)


def daily_statement(
    accounts: DataFrame,
    opening: DataFrame,
    turnover: DataFrame,
    lo: dt.date,
    hi: dt.date,
) -> DataFrame:
    """Statement lines: per account and valid day, the balance carried in, the day's
    nominal debit and credit turnover, and the closing balance.

    The balance carried in is the previous day's closing balance when the account had a
    row that day (the opening snapshot on ``lo``), else 0 - the value each day's balance
    starts from.
    """
    return balance_days(accounts, opening, turnover, lo, hi).select(
        "account_rk",
        "on_date",
        "char_type",
        "carried_in",
        "debet_amount",
        "credit_amount",
        "balance_out",
    )


def balance_backfill(
    accounts: DataFrame,
    opening: DataFrame,
    turnover: DataFrame,
    lo: dt.date,
    hi: dt.date,
) -> DataFrame:
    """Balance mart rows for every day of ``[lo, hi]``, one per account valid that day.

    They come laid out for storing by day: a large task holds the days of few weeks."""
    week_of = lambda day: F.floor(F.datediff(day, F.lit(lo)) / DAYS_TOGETHER).cast("int")
    weeks = F.explode(F.sequence(week_of(F.col("on_date")), week_of(F.col("last_day")))).alias("week")
    spans = _balance_changes(accounts, opening, turnover, lo, hi).select("on_date", "last_day", *BALANCE_COLUMNS[1:], weeks)
    start = F.date_add(F.lit(lo), F.col("week") * DAYS_TOGETHER)
    days = date_range_days(F.greatest("on_date", start), F.least("last_day", F.date_add(start, DAYS_TOGETHER - 1)))
    return spans.hint("rebalance", "week").select(F.explode(days).alias("on_date"), *BALANCE_COLUMNS[1:])
