"""Turnover, opening and daily balances, period accounts and Form 101 equal a plain replay of
the rules, also over tables with NULLs, repeated rows and repeated keys."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from ledgerwerk import entrypoints as q

from .helpers import bag


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


LO, HI, SEED = dt.date(2018, 1, 1), dt.date(2018, 3, 31), dt.date(2017, 12, 31)


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _grouped(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[r[key]].append(r)
    return out


def _valid(r, day):
    return r["data_actual_date"] is not None and r["data_actual_date"] <= day and (r["data_actual_end_date"] is None or r["data_actual_end_date"] >= day)


def _round(x):
    return x.quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)


def _turnover(folder):
    accounts, rates = _grouped(_rows(folder, "md_account_d"), "account_rk"), _grouped(_rows(folder, "md_exchange_rate_d"), "currency_rk")
    sums = defaultdict(lambda: [Decimal(0)] * 4)
    for p in _rows(folder, "ft_posting_f"):
        day = p["oper_date"]
        if day is None or not LO <= day <= HI:
            continue
        for at, side in ((0, "credit"), (2, "debet")):
            account, amount = p[f"{side}_account_rk"], p[f"{side}_amount"] or Decimal(0)
            begun = [a for a in accounts.get(account, []) if account is not None and a["data_actual_date"] == day]
            factors = [r["reduced_cource"] or Decimal(1) for a in begun for r in rates.get(a["currency_rk"], []) if _valid(r, day)] or [Decimal(1)]
            own = list(sums[day, account, side if account is None else ""])
            own[at] += amount * len(factors)
            own[at + 1] += sum(amount * f for f in factors)
            sums[day, account, side if account is None else ""] = own
    return {key: [_round(x) for x in own] for key, own in sums.items()}


def test_turnover_of_every_day(spark, folder):
    want = Counter()
    for (day, account, _), own in _turnover(folder).items():
        want += bag([(day, account, *own)])
    assert bag(q.turnover_backfill(spark, folder).collect()) == want


def test_opening_balances_pair_with_all_begun_versions_and_rates(spark, folder):
    accounts, rates = _grouped(_rows(folder, "md_account_d"), "account_rk"), _grouped(_rows(folder, "md_exchange_rate_d"), "currency_rk")
    begun = lambda rows: [r for r in rows if r["data_actual_date"] <= SEED] or [None]
    want = []
    for b in _rows(folder, "ft_balance_f"):
        if b["on_date"] == SEED:
            for a in begun(accounts.get(b["account_rk"], [])):
                for r in begun(rates.get(a["currency_rk"], []) if a else []):
                    out = b["balance_out"]
                    want.append((SEED, b["account_rk"], out, None if out is None else _round(out * ((r and r["reduced_cource"]) or 1))))
    assert bag(q.seed_balances(spark, folder).collect()) == bag(want)


def test_balances_carry_forward_day_by_day(spark, folder):
    turnover = _turnover(folder)
    balance = {r.account_rk: (r.balance_out or 0, r.balance_out_rub or 0) for r in q.seed_balances_valid(spark, folder).collect()}
    accounts, want = _grouped(_rows(folder, "md_account_d"), "account_rk"), []
    for day in (LO + dt.timedelta(days=k) for k in range((HI - LO).days + 1)):
        today = {}
        for account, versions in accounts.items():
            valid = [v for v in versions if _valid(v, day)]
            if valid:
                side = max(valid, key=lambda v: v["data_actual_date"])["char_type"]
                sign = {"А": 1, "П": -1}.get(side)  # Cyrillic sides
                before, t = balance.get(account, (0, 0)), turnover.get((day, account, ""), [0] * 4)
                today[account] = (before[0] + sign * (t[2] - t[0]), before[1] + sign * (t[3] - t[1])) if sign else (Decimal(0), Decimal(0))
                want.append((day, account, *map(Decimal, today[account])))
        balance = today
    assert bag(q.balance_backfill(spark, folder).collect()) == bag(want)


def _period_accounts(folder, lo, hi):
    """Distinct account, side, currency code, ledger prefix and chapter of a month."""
    overlaps = lambda start, end: start is not None and start <= hi and (end is None or end >= lo)
    chart = [r for r in _rows(folder, "md_ledger_account_s") if overlaps(r["start_date"], r["end_date"])]
    out = set()
    for a in _rows(folder, "md_account_d"):
        prefix = (a["account_number"] or "")[:5]
        if overlaps(a["data_actual_date"], a["data_actual_end_date"]) and prefix.strip().isdigit():
            out |= {(a["account_rk"], a["char_type"], a["currency_code"], prefix, c["chapter"]) for c in chart if c["ledger_account"] == int(prefix)}
    return out


def test_period_accounts_are_those_in_force_in_the_month(spark, folder):
    got = q.period_accounts(spark, folder, dt.date(2018, 3, 1)).collect()
    assert bag(got) == bag(list(_period_accounts(folder, dt.date(2018, 2, 1), dt.date(2018, 2, 28))))


def test_report_totals_add_up_its_accounts(spark, folder):
    balance = {(r.on_date, r.account_rk): r.balance_out_rub for r in q.balance_backfill(spark, folder).collect()}
    balance |= {(r.on_date, r.account_rk): r.balance_out_rub for r in q.seed_balances_valid(spark, folder).collect()}
    turnover, want = _turnover(folder), {}
    for lo, hi in ((dt.date(2018, m, 1), dt.date(2018, m, last)) for m, last in ((1, 31), (2, 28), (3, 31))):
        moved = defaultdict(lambda: [Decimal(0), Decimal(0)])
        for (day, account, _), own in turnover.items():
            if lo <= day <= hi and account is not None:
                moved[account][0] += own[3]
                moved[account][1] += own[1]
        for account, side, code, prefix, chapter in _period_accounts(folder, lo, hi):
            if side is None or chapter is None:
                continue
            facts = (balance.get((lo - dt.timedelta(days=1), account)), *moved.get(account, (0, 0)), balance.get((hi, account)))
            sums = want.setdefault((lo, hi, chapter, prefix, side), [Decimal(0)] * 12)
            for i, fact in enumerate(facts):
                kind = None if code is None else 0 if code in ("810", "643") else 1
                for at in (kind, 2):
                    if at is not None:
                        sums[3 * i + at] += fact or 0
    assert bag(q.form101_all_months(spark, folder).collect()) == bag([(*key, *sums) for key, sums in want.items()])
