"""Quality checks and approximate aggregates against brute-force answers."""

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerwerk.operators import analytics, approx, quality
from ledgerwerk.sources.detail import read_detail

from .builders import A, P, D, detail, ledger_row, number

OPEN = dt.date(2100, 1, 1)


def _covered(intervals):
    days = set()
    for s, e in intervals:
        e = e or D(2019, 1, 1)
        d = s
        while d <= e:
            days.add(d)
            d += dt.timedelta(days=1)
    return days


VERSIONS = [
    (D(2018, 1, 1), D(2018, 1, 10), 1, number(30101, "810", 1), A, 51, "810"),
    (D(2018, 1, 11), D(2018, 1, 20), 1, number(30101, "840", 1), P, 53, "840"),   # adjacent, changes
    (D(2018, 1, 25), None, 1, number(30101, "840", 1), P, 53, "840"),            # gap of 4 days
    (D(2018, 1, 1), None, 2, number(30101, "810", 2), A, 51, "810"),
    (D(2018, 1, 5), D(2018, 1, 7), 2, number(30101, "810", 2), A, 51, "810"),     # overlaps open version
    (D(2018, 1, 9), D(2018, 1, 3), 3, number(30101, "810", 3), A, 51, "810"),     # ends before it starts
]


def test_version_gaps_match_the_uncovered_days(spark):
    d = detail(spark, accounts=VERSIONS)
    got = {(r.account_rk, r.gap_from, r.gap_to, r.days) for r in quality.account_version_gaps(d.accounts).collect()}
    assert got == {(1, D(2018, 1, 21), D(2018, 1, 24), 4)}
    covered = _covered([(s, e) for s, e, a, *_ in VERSIONS if a == 1])
    assert all(d not in covered for d in (D(2018, 1, 21), D(2018, 1, 24)))


def test_version_overlaps_are_pairs_sharing_a_day(spark):
    d = detail(spark, accounts=VERSIONS)
    got = {tuple(r) for r in quality.account_version_overlaps(d.accounts).collect()}
    assert got == {(2, D(2018, 1, 1), D(2018, 1, 5), D(2018, 1, 5), D(2018, 1, 7))}


def test_history_changes_and_links(spark):
    d = detail(spark, accounts=VERSIONS)
    got = {(r.account_rk, r.prev_start): (tuple(r.changed), r.link)
           for r in analytics.account_history_changes(d.accounts).collect()}
    assert got[(1, D(2018, 1, 1))] == (("char_type", "currency_rk", "currency_code", "account_number"), "adjacent")
    assert got[(1, D(2018, 1, 11))] == ((), "gap")
    assert got[(2, D(2018, 1, 1))] == ((), "overlap")


def test_account_number_rules(spark):
    accounts = [
        (D(2018, 1, 1), None, 1, number(30101, "810", 1), A, 51, "810"),
        (D(2018, 1, 1), None, 2, "AB123810000000000002", "A", 51, "810"),
        (D(2018, 1, 1), None, 3, number(30101, "840", 3), P, 51, None),
    ]
    d = detail(spark, accounts=accounts, ledger=[ledger_row(30101)])
    got = {(r.account_rk, r.issue) for r in quality.account_number_checks(d.accounts, d.ledger).collect()}
    assert got == {(2, "format"), (2, "no_ledger"), (2, "side"), (3, "currency_digits")}


def test_rate_overlaps_and_gaps(spark):
    rates = [(D(2018, 1, 1), D(2018, 1, 10), 53, 60), (D(2018, 1, 9), D(2018, 1, 12), 53, 61),
             (D(2018, 1, 15), None, 53, 62)]
    d = detail(spark, rates=rates)
    got = {tuple(r) for r in quality.exchange_rate_overlaps(d.rates, D(2018, 3, 31)).collect()}
    assert got == {(53, "overlap", D(2018, 1, 9), D(2018, 1, 10), 2), (53, "gap", D(2018, 1, 13), D(2018, 1, 14), 0)}


def test_posting_issues_per_rule(spark):
    # Made-up postings, one per rule.
    postings = [(None, 1, 2, 5, 5), (D(2018, 1, 1), None, 2, 5, 5), (D(2018, 1, 1), 1, 2, None, 5),
                (D(2018, 1, 1), 1, 2, 5, 6), (D(2018, 1, 1), 1, 1, 5, 5), (D(2018, 1, 1), 1, 2, 0, 0),
                (D(2018, 1, 1), 1, 2, 5, 5)]
    d = detail(spark, postings=postings)
    got = collections.Counter(r.issue for r in quality.posting_quality_issues(d.postings).collect())
    assert got == {"null_date": 1, "null_account": 1, "null_amount": 1, "amount_mismatch": 1,
                   "same_account": 1, "non_positive": 1}


def _random_postings(n, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        day = D(2018, 1, 1) + dt.timedelta(days=rnd.randrange(5))
        credit = 1000003 if rnd.random() < 0.3 else rnd.randrange(1, 3000)  # one hot clearing account
        rows.append((day, credit, rnd.randrange(1, 3000), rnd.randrange(1, 10000) / 100, 1))
    return rows


def test_approximate_daily_active_accounts_within_bounds(spark):
    rows = _random_postings(20000)
    d = detail(spark, postings=rows)
    exact = collections.defaultdict(set)
    for day, c, db, *_ in rows:
        exact[day] |= {c, db}
    got = {r.oper_date: r.accounts for r in approx.approx_daily_active_accounts(d.postings).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_approximate_counterparties_within_bounds(spark):
    rows = _random_postings(20000, seed=11)
    d = detail(spark, postings=rows)
    exact = collections.defaultdict(set)
    for day, c, db, *_ in rows:
        exact[c].add(db)
        exact[db].add(c)
    got = {r.account_rk: r.counterparties for r in approx.approx_distinct_counterparties(d.postings).collect()}
    for acc, others in exact.items():
        n = len(others)
        assert abs(got[acc] - n) <= (2 if n < 40 else 0.05 * n)


def test_approximate_quantiles_within_rank_bounds(spark, tiny):
    d = read_detail(spark, tiny)
    got = approx.approx_amount_quantiles(d.postings, d.accounts).collect()
    pe = d.postings.where(F.col("oper_date").isNotNull() & F.col("credit_amount").isNotNull())
    amounts = collections.defaultdict(list)
    ledgers = {(r.account_rk, r.on_date): r.ledger for r in analytics.enriched_postings(d.postings, d.accounts, d.rates)
               .select(F.col("credit_account_rk").alias("account_rk"), F.col("oper_date").alias("on_date"),
                       F.col("credit_ledger").alias("ledger")).distinct().collect()}
    for r in pe.collect():
        amounts[(r.oper_date.replace(day=1), ledgers.get((r.credit_account_rk, r.oper_date)))].append(r.credit_amount)
    for r in got:
        xs = sorted(amounts[(r.month, r.ledger)])
        assert r.postings == len(xs)
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            lo = xs[max(0, int((q - 0.01) * len(xs)) - 1)]
            hi = xs[min(len(xs) - 1, int((q + 0.01) * len(xs)))]
            assert lo <= v <= hi


def test_month_coverage_by_intervals(spark):
    accounts = [
        (D(2017, 12, 1), D(2018, 1, 14), 1, "n", A, 51, "810"),
        (D(2018, 1, 15), None, 1, "n", A, 51, "810"),                  # adjacent: covered
        (D(2018, 1, 1), D(2018, 1, 10), 2, "n", A, 51, "810"),
        (D(2018, 1, 12), None, 2, "n", A, 51, "810"),                  # one-day gap in January
        (D(2018, 1, 2), None, 3, "n", A, 51, "810"),                   # starts late in January
        (D(2017, 1, 1), D(2018, 2, 20), 4, "n", A, 51, "810"),
        (D(2018, 1, 5), D(2018, 1, 6), 4, "n", A, 51, "810"),          # overlap inside coverage
    ]
    d = detail(spark, accounts=accounts)
    months = [(D(2018, 1, 1), D(2018, 1, 31)), (D(2018, 2, 1), D(2018, 2, 28))]
    got = {(r.account_rk, r.month) for r in analytics.accounts_covering_months(d.accounts, months).collect()}
    assert got == {(1, D(2018, 1, 1)), (1, D(2018, 2, 1)), (2, D(2018, 2, 1)), (3, D(2018, 2, 1)), (4, D(2018, 1, 1))}
