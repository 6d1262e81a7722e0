"""Month-end revaluation of foreign-currency balances.

Balances carry roubles at the rates of their postings.  At each month end an entry brings an
account's rouble balance to its nominal balance at the day's rate.  Entries carry forward
like other turnover, for as long as the balance itself does: where a balance restarts from
0, earlier entries are gone too.

After an entry, the rouble balance exceeds the one without any entries by the day's whole
revaluation.  The next entry within the same run of days therefore is the difference of two
revaluations, and no balance has to be computed twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.constants import ROUBLE_CODES, SIDE_ASSET
from ..functions.temporal import valid_on
from .sizing import broadcast_if_small

ENTRY = "decimal(24,8)"
ENTRY_COLUMNS = ("on_date", "account_rk", "debet_amount_rub", "credit_amount_rub")


def rates_at(rates: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per currency and day: the rate of the latest-started version in force."""
    day = F.filter(F.array(*map(F.lit, days)), lambda d: valid_on("data_actual_date", "data_actual_end_date", d))
    return (
        rates.select("currency_rk", "data_actual_date", "reduced_cource", F.explode(day).alias("on_date"))
        .groupBy("currency_rk", "on_date")
        .agg(F.max_by("reduced_cource", "data_actual_date").alias("rate"))
    )


def revaluation_entries(days: DataFrame, rates: DataFrame, month_ends: list[dt.date]) -> DataFrame:
    """Entries of the given month ends, from daily balances as :func:`balance_days` gives
    them.  A positive amount stands on the side that moves the balance to its target."""
    held = days.where(
        F.col("on_date").isin(month_ends) & F.col("currency_code").isNotNull() & ~F.col("currency_code").isin(*ROUBLE_CODES)
    )
    day_rates = broadcast_if_small(rates_at(rates, month_ends).where(F.col("rate").isNotNull()))
    target = (F.col("balance_out") * F.col("rate")).cast(ENTRY)
    revalued = held.join(day_rates, ["currency_rk", "on_date"]).select(
        "on_date", "account_rk", "char_type", "run", (target - F.col("balance_out_rub")).cast(ENTRY).alias("revaluation")
    )
    earlier = F.lag("revaluation").over(Window.partitionBy("account_rk", "run").orderBy("on_date"))
    change = F.col("revaluation") - F.coalesce(earlier, F.lit(0).cast(ENTRY))
    raised = F.when(F.col("char_type") == SIDE_ASSET, F.col("change")).otherwise(-F.col("change"))
    side = lambda amount: F.greatest(amount, F.lit(0)).cast(ENTRY)
    return (
        revalued.withColumn("change", change)
        .where(F.col("change") != 0)
        .select("on_date", "account_rk", side(raised).alias("debet_amount_rub"), side(-raised).alias("credit_amount_rub"))
    )
