"""Small hand-built ledger tables for unit tests (all values are made up for tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerwerk.sources.detail import Detail

D = dt.date
A, P = "А", "П"  # Cyrillic asset and liability sides

POSTINGS = (
    "oper_date date, credit_account_rk bigint, debet_account_rk bigint, "
    "credit_amount decimal(23,8), debet_amount decimal(23,8)"
)
ACCOUNTS = (
    "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
    "char_type string, currency_rk bigint, currency_code string"
)
BALANCES = "on_date date, account_rk bigint, currency_rk bigint, balance_out decimal(23,8)"
RATES = "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource decimal(14,8)"
LEDGER = (
    "chapter string, chapter_name string, section_number int, section_name string, subsection_name string, "
    "ledger1_account int, ledger1_account_name string, ledger_account int, ledger_account_name string, "
    "characteristic string, start_date date, end_date date"
)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.00000001"))


def rate(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.00000001"))


def detail(spark, postings=(), accounts=(), balances=(), rates=(), ledger=()) -> Detail:
    def p(r):
        return (r[0], r[1], r[2], money(r[3]), money(r[4]))

    def b(r):
        return (r[0], r[1], r[2], money(r[3]))

    def x(r):
        return (r[0], r[1], r[2], rate(r[3]))

    return Detail(
        postings=spark.createDataFrame([p(r) for r in postings], POSTINGS),
        accounts=spark.createDataFrame(list(accounts), ACCOUNTS),
        balances=spark.createDataFrame([b(r) for r in balances], BALANCES),
        rates=spark.createDataFrame([x(r) for r in rates], RATES),
        ledger=spark.createDataFrame(list(ledger), LEDGER),
    )


def ledger_row(account: int, chapter: str = "А", start=D(2000, 1, 1), end=None):
    return (chapter, "chapter", 1, "section", "subsection", account // 100, "group", account, "name", A, start, end)


def number(prefix: int, currency: str, serial: int) -> str:
    return f"{prefix:05d}{currency}{serial:012d}"
