"""Approximate aggregates that stay cheap at scale (distinct-count and quantile sketches)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constants import MONEY
from .lookups import versions_on
from .report import ledger_prefix
from .skew import hot_values, salted_left_join
from .turnover import posting_sides

# Relative standard deviation of the distinct-count sketches.  Daily active accounts
# must be within 2% on 95% of days and 5% on all: 0.8% puts 2% at 2.5 and 5% at 6
# standard errors.
DAILY_RSD = 0.008
# Counterparties must be within 5%: 2**14 registers put that at 6 standard errors.  These
# sketches grow with what they hold, as most accounts have few counterparties.
COUNTERPARTY_LOG_REGISTERS = 14
# Quantile sketch accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_accounts(postings: DataFrame) -> DataFrame:
    """Approximate distinct accounts posting on each day."""
    return (
        posting_sides(postings.where(F.col("oper_date").isNotNull()))
        .groupBy("oper_date")
        .agg(F.approx_count_distinct("account_rk", DAILY_RSD).alias("accounts"))
    )


def approx_amount_quantiles(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Approximate median and 99th percentile of credit amounts per month and ledger."""
    p = postings.where(F.col("oper_date").isNotNull() & F.col("credit_amount").isNotNull())
    keys = (
        p.where(F.col("credit_account_rk").isNotNull())
        .select(F.col("credit_account_rk").alias("account_rk"), F.col("oper_date").alias("on_date"))
        .distinct()
    )
    ledgers = versions_on(keys, accounts).select(
        F.col("account_rk").alias("l_account"), F.col("on_date").alias("l_day"),
        ledger_prefix(F.col("account_number")).alias("ledger"),
    )
    hot = hot_values(p, ["credit_account_rk"])["credit_account_rk"]
    rows = salted_left_join(p, ledgers, [("credit_account_rk", "l_account"), ("oper_date", "l_day")], hot)
    q = F.percentile_approx("credit_amount", [0.5, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy(F.trunc("oper_date", "month").alias("month"), "ledger").agg(
        F.count(F.lit(1)).alias("postings"), q.alias("q")
    ).select(
        "month", "ledger", "postings",
        F.col("q")[0].cast(MONEY).alias("p50"), F.col("q")[1].cast(MONEY).alias("p99"),
    )


def approx_distinct_counterparties(postings: DataFrame) -> DataFrame:
    """Approximate distinct counterparties per account and month, exact posting count."""
    p = postings.where(
        F.col("oper_date").isNotNull() & F.col("credit_account_rk").isNotNull() & F.col("debet_account_rk").isNotNull()
    )
    pairs = p.select(
        F.trunc("oper_date", "month").alias("month"),
        F.explode(
            F.array_distinct(
                F.array(
                    F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("debet_account_rk").alias("other")),
                    F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("credit_account_rk").alias("other")),
                )
            )
        ).alias("pair"),
    ).select("month", "pair.account_rk", "pair.other")
    return pairs.groupBy("month", "account_rk").agg(
        F.count(F.lit(1)).alias("postings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("other", COUNTERPARTY_LOG_REGISTERS)).alias("counterparties"),
    )
