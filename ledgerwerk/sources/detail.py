"""Readers for the detail layer stored as Parquet, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

POSTINGS = "ft_posting_f"
ACCOUNTS = "md_account_d"
BALANCES = "ft_balance_f"
RATES = "md_exchange_rate_d"
LEDGER = "md_ledger_account_s"
FEED_LINES = "feed_lines"

DETAIL_TABLES = (POSTINGS, ACCOUNTS, BALANCES, RATES, LEDGER)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Detail:
    """The detail layer the marts read: postings, accounts, balances, rates, ledger."""

    postings: DataFrame
    accounts: DataFrame
    balances: DataFrame
    rates: DataFrame
    ledger: DataFrame

    def replace(self, **tables: DataFrame) -> "Detail":
        values = {k: getattr(self, k) for k in ("postings", "accounts", "balances", "rates", "ledger")}
        values.update(tables)
        return Detail(**values)


def read_detail(spark: SparkSession, folder: str) -> Detail:
    return Detail(
        postings=read_table(spark, folder, POSTINGS),
        accounts=read_table(spark, folder, ACCOUNTS),
        balances=read_table(spark, folder, BALANCES),
        rates=read_table(spark, folder, RATES),
        ledger=read_table(spark, folder, LEDGER),
    )
