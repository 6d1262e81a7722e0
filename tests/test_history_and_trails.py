"""Repaired account histories, revaluation entries and money trails against day-by-day
replays, on random made-up tables."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwerk.functions.constants import MONEY
from ledgerwerk.operators.balances import balance_days
from ledgerwerk.operators.history import HISTORY_COLUMNS, repaired_history
from ledgerwerk.operators.money_trail import money_trail
from ledgerwerk.operators.revaluation import revaluation_entries

from .builders import ACCOUNTS, POSTINGS, A, D, P, detail, number
from .helpers import bag

LO = D(2018, 1, 1)


def day(i):
    return LO + dt.timedelta(days=i)


def versions(draw, accounts, span):
    """At most one version a start day; some overlap, some end before they start."""
    for account in range(accounts):
        for start in draw.sample(range(span), draw.randrange(1, 6)):
            end = None if draw.random() < 0.3 else day(start + draw.randrange(-1, span))
            code = draw.choice(["810", "840", "840", "978", None])
            currency = {"810": 1, "840": 2, "978": 3}.get(code)
            yield day(start), end, account, number(30101, "840", draw.randrange(2)), draw.choice([A, A, P, P, "A", None]), currency, code


def in_force(rows, account, on):
    valid = [r for r in rows if r[2] == account and r[0] is not None and r[0] <= on and (r[1] is None or r[1] >= on)]
    return max(valid, key=lambda r: r[0])[3:] if valid else None


def test_a_repaired_history_says_the_same_every_day(spark):
    rows = list(versions(random.Random(3), 60, 25)) + [(None, None, 1, "x", A, 1, "810"), (day(3), None, None, "x", A, 1, "810")]
    fixed = repaired_history(spark.createDataFrame(rows, ACCOUNTS)).select(*HISTORY_COLUMNS)
    got = [tuple(r) for r in fixed.collect()]
    for account in [*range(60), None]:
        own = sorted((r for r in got if r[2] == account), key=lambda r: r[0])
        for on in map(day, range(60)):
            assert in_force(rows, account, on) == in_force(own, account, on)
        for one, two in zip(own, own[1:]):
            assert one[1] is not None and one[1] < two[0]
            assert two[0] - one[1] > dt.timedelta(days=1) or one[3:] != two[3:]
    assert bag(repaired_history(fixed).select(*HISTORY_COLUMNS).collect()) == bag(got)


def test_revalued_balances_equal_their_targets(spark):
    draw = random.Random(4)
    accounts = list(versions(draw, 80, 20))
    ends = [day(9), day(19), day(29)]
    cents = lambda: draw.randrange(-10**6, 10**6) / 1000
    turnover = spark.createDataFrame(
        [(day(draw.randrange(30)), a, *[Decimal(str(cents())) for _ in range(4)]) for a in range(80) for _ in range(4)],
        f"on_date date, account_rk bigint, credit_amount {MONEY}, credit_amount_rub {MONEY}, debet_amount {MONEY}, debet_amount_rub {MONEY}",
    )
    opening = spark.createDataFrame([(a, Decimal(a), Decimal(2 * a)) for a in range(0, 80, 2)], f"account_rk bigint, balance_out {MONEY}, balance_out_rub {MONEY}")
    rates = [(day(0), day(15), 2, "57.12345678"), (day(5), day(9), 2, 60), (day(25), None, 2, None), (day(0), None, 3, "0.33333333"), (day(0), None, 1, 1)]
    d = detail(spark, accounts=accounts, rates=rates)
    days = balance_days(d.accounts, opening, turnover, LO, day(29))
    entries = revaluation_entries(days, d.rates, ends).cache()

    extra = entries.select(
        "on_date", "account_rk", F.lit(0).alias("credit_amount"), "credit_amount_rub", F.lit(0).alias("debet_amount"), "debet_amount_rub"
    )
    revalued = balance_days(d.accounts, opening, turnover.unionByName(extra), LO, day(29))
    targets = {}
    for r in revalued.where(F.col("on_date").isin(ends)).collect():
        valid = [x for x in rates if x[2] == r.currency_rk and x[0] <= r.on_date and (x[1] is None or x[1] >= r.on_date)]
        rate = max(valid, key=lambda x: x[0])[3] if valid else None
        if r.currency_code not in (None, "810", "643") and rate is not None:
            targets[r.on_date, r.account_rk] = (r.balance_out * Decimal(str(rate))).quantize(Decimal("0.00000001"), "ROUND_HALF_UP")
            assert r.balance_out_rub == targets[r.on_date, r.account_rk]
    made = entries.collect()
    assert len(made) > 20 and {(r.on_date, r.account_rk) for r in made} <= targets.keys()
    assert all(min(r[2], r[3]) == 0 < max(r[2], r[3]) for r in made)


def test_trails_equal_following_every_posting(spark):
    draw = random.Random(5)
    rows = [(day(draw.randrange(12)), draw.randrange(40), draw.randrange(40), draw.choice([1, 1, 1, 0, -1, None]), 1) for _ in range(300)]
    rows += rows[:9] + [(None, 3, 0, 1, 1), (day(3), None, 0, 1, 1), (day(3), 5, None, 1, 1), (day(0), 61, 0, 1, 1)]
    postings = spark.createDataFrame([(d, c, b, None if x is None else Decimal(x), Decimal(y)) for d, c, b, x, y in rows], POSTINGS)
    start = day(1)
    # Every account with every day and number of postings on which a trail is there.
    there, fewest, first = {(0, start)}, {}, {}
    for count in range(1, 100):
        there = {(c, d) for d, c, b, x, _ in rows for a, since in there if d and c is not None and b == a and x and x > 0 and d >= since}
        for account, on in there:
            fewest.setdefault(account, count)
            first[account] = min(first.get(account, on), on)
    want = [(a, first[a], fewest[a]) for a in first if a != 0]
    assert len(want) > 10
    assert bag(money_trail(postings, 0, start).collect()) == bag(want)
    assert money_trail(postings, 999, start).collect() == []
