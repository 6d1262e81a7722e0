"""Semantic decisions of the marts, each on a few hand-built rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwerk.functions.dates import parse_date, previous_month
from ledgerwerk.functions.money import parse_spreadsheet_amount
from ledgerwerk.functions.text import null_blank
from ledgerwerk.operators.balances import balance_backfill, seed_balances, seed_balances_valid
from ledgerwerk.operators.report import account_period_facts, form101
from ledgerwerk.operators.turnover import account_turnover

from .builders import A, P, D, detail, ledger_row, money, number


def test_blank_text_becomes_null_and_other_text_is_kept(spark):
    df = spark.createDataFrame([("",), ("   ",), ("\t",), (" x ",), (None,)], "v string")
    assert [r[0] for r in df.select(null_blank("v")).collect()] == [None, None, None, " x ", None]


def test_dates_in_both_formats_and_impossible_days(spark):
    df = spark.createDataFrame([("31.12.2017",), ("1.2.2018",), ("2018-01-01",), ("31.02.2018",), (" 4.3.2018 ",)], "v string")
    got = [r[0] for r in df.select(parse_date("v")).collect()]
    assert got == [D(2017, 12, 31), D(2018, 2, 1), D(2018, 1, 1), None, D(2018, 3, 4)]


def test_reporting_period_is_the_previous_month():
    assert previous_month(D(2018, 2, 1)) == (D(2018, 1, 1), D(2018, 1, 31))
    assert previous_month(D(2018, 3, 31)) == (D(2018, 2, 1), D(2018, 2, 28))
    assert previous_month(D(2020, 3, 15)) == (D(2020, 2, 1), D(2020, 2, 29))


def test_spreadsheet_amounts(spark):
    df = spark.createDataFrame([("0,00E+00",), ("1,5E+03",), ("-1 234,50",), ("none",), ("",)], "v string")
    got = [r[0] for r in df.select(parse_spreadsheet_amount(F.col("v"))).collect()]
    assert got == [money(0), money(1500), money(-1234.5), None, None]


def _turnover_rows(df):
    return {
        (r.on_date, r.account_rk): (r.credit_amount, r.credit_amount_rub, r.debet_amount, r.debet_amount_rub)
        for r in df.collect()
    }


def test_conversion_only_on_the_version_start_day(spark):
    # 10 units at rate 60: converted on the version's first day only; with "valid" on both.
    d = detail(
        spark,
        postings=[(D(2018, 1, 10), 1, 2, 10, 10), (D(2018, 1, 11), 1, 2, 10, 10)],
        accounts=[(D(2018, 1, 10), None, 1, number(30101, "840", 1), A, 53, "840")],
        rates=[(D(2018, 1, 1), None, 53, 60)],
    )
    exact = _turnover_rows(account_turnover(d.postings, d.accounts, d.rates, D(2018, 1, 10), D(2018, 1, 11)))
    assert exact[(D(2018, 1, 10), 1)][1] == money(600)
    assert exact[(D(2018, 1, 11), 1)][1] == money(10)
    valid = _turnover_rows(account_turnover(d.postings, d.accounts, d.rates, D(2018, 1, 10), D(2018, 1, 11), "valid"))
    assert valid[(D(2018, 1, 11), 1)][1] == money(600)


def test_missing_rate_is_one_and_overlapping_rates_repeat_the_posting(spark):
    d = detail(
        spark,
        postings=[(D(2018, 1, 10), 1, 2, 10, 10), (D(2018, 1, 10), 3, 4, 5, 5)],
        accounts=[
            (D(2018, 1, 10), None, 1, number(30101, "840", 1), A, 53, "840"),
            (D(2018, 1, 10), None, 3, number(30101, "398", 3), A, 61, "398"),
        ],
        rates=[(D(2018, 1, 1), None, 53, 2), (D(2018, 1, 5), None, 53, 3)],
    )
    rows = _turnover_rows(account_turnover(d.postings, d.accounts, d.rates, D(2018, 1, 10), D(2018, 1, 10)))
    assert rows[(D(2018, 1, 10), 1)][:2] == (money(20), money(50))
    assert rows[(D(2018, 1, 10), 3)][:2] == (money(5), money(5))


def test_null_accounts_give_separate_side_rows(spark):
    d = detail(spark, postings=[(D(2018, 1, 10), None, None, 7, 8)])
    rows = account_turnover(d.postings, d.accounts, d.rates, D(2018, 1, 10), D(2018, 1, 10)).collect()
    sides = sorted((r.account_rk, r.credit_amount, r.debet_amount) for r in rows)
    assert sides == [(None, money(0), money(8)), (None, money(7), money(0))]


def _balances(spark, char_type, gap=False):
    accounts = [(D(2017, 1, 1), D(2018, 1, 1) if gap else None, 1, number(30101, "810", 1), char_type, 51, "810")]
    if gap:
        accounts.append((D(2018, 1, 3), None, 1, number(30101, "810", 1), char_type, 51, "810"))
    d = detail(
        spark,
        postings=[(D(2018, 1, 1), 1, 9, 10, 10), (D(2018, 1, 1), 9, 1, 30, 30), (D(2018, 1, 3), 9, 1, 5, 5)],
        accounts=accounts,
        balances=[(D(2017, 12, 31), 1, 51, 100)],
    )
    opening = seed_balances_valid(d.balances, d.accounts, d.rates, D(2017, 12, 31))
    turnover = account_turnover(d.postings, d.accounts, d.rates, D(2018, 1, 1), D(2018, 1, 3))
    out = balance_backfill(d.accounts, opening, turnover, D(2018, 1, 1), D(2018, 1, 3))
    return {r.on_date: r.balance_out for r in out.where(F.col("account_rk") == 1).collect()}


def test_balance_sign_follows_the_side(spark):
    assert _balances(spark, A)[D(2018, 1, 1)] == money(120)
    assert _balances(spark, P)[D(2018, 1, 1)] == money(80)
    assert _balances(spark, "A")[D(2018, 1, 1)] == money(0)  # Latin A is an unknown side


def test_a_day_without_a_version_restarts_the_balance(spark):
    got = _balances(spark, A, gap=True)
    assert got[D(2018, 1, 1)] == money(120)
    assert D(2018, 1, 2) not in got
    assert got[D(2018, 1, 3)] == money(5)


def test_seed_pairs_every_begun_version_unless_valid_is_asked(spark):
    d = detail(
        spark,
        accounts=[
            (D(2017, 1, 1), D(2017, 6, 30), 1, number(30101, "840", 1), A, 53, "840"),
            (D(2017, 7, 1), None, 1, number(30101, "840", 1), A, 53, "840"),
        ],
        balances=[(D(2017, 12, 31), 1, 53, 10)],
        rates=[(D(2017, 12, 1), None, 53, 60)],
    )
    assert seed_balances(d.balances, d.accounts, d.rates, D(2017, 12, 31)).count() == 2
    valid = seed_balances_valid(d.balances, d.accounts, d.rates, D(2017, 12, 31)).collect()
    assert [(r.balance_out, r.balance_out_rub) for r in valid] == [(money(10), money(600))]


def _report(spark, accounts, postings=(), balances=()):
    d = detail(spark, postings=postings, accounts=accounts, balances=balances, ledger=[ledger_row(30101)])
    opening = seed_balances_valid(d.balances, d.accounts, d.rates, D(2017, 12, 31))
    turnover = account_turnover(d.postings, d.accounts, d.rates, D(2018, 1, 1), D(2018, 1, 31))
    bal = balance_backfill(d.accounts, opening, turnover, D(2018, 1, 1), D(2018, 1, 31)).unionByName(opening)
    return form101(d.accounts, d.ledger, bal, turnover, [(D(2018, 1, 1), D(2018, 1, 31))]).collect()


def test_null_currency_counts_only_in_the_total(spark):
    rows = _report(
        spark,
        accounts=[(D(2017, 1, 1), None, 1, number(30101, "810", 1), A, 51, None)],
        balances=[(D(2017, 12, 31), 1, 51, 7)],
    )
    assert len(rows) == 1
    r = rows[0]
    assert (r.balance_in_rub, r.balance_in_val, r.balance_in_total) == (money(0), money(0), money(7))


def test_side_change_counts_under_both_sides_and_null_side_drops(spark):
    rows = _report(
        spark,
        accounts=[
            (D(2017, 1, 1), D(2018, 1, 14), 1, number(30101, "810", 1), A, 51, "810"),
            (D(2018, 1, 15), None, 1, number(30101, "810", 1), P, 51, "810"),
            (D(2017, 1, 1), None, 2, number(30101, "810", 2), None, 51, "810"),
            (D(2017, 1, 1), None, 3, number(99999, "810", 3), A, 51, "810"),
        ],
        postings=[(D(2018, 1, 20), 1, 9, 4, 4)],
    )
    by_side = {r.characteristic: r for r in rows}
    assert set(by_side) == {A, P}
    assert by_side[A].turn_cre_total == by_side[P].turn_cre_total == money(4)


def test_report_roll_forward_holds_for_a_steady_account(spark):
    rows = _report(
        spark,
        accounts=[(D(2017, 1, 1), None, 1, number(30101, "810", 1), P, 51, "810")],
        postings=[(D(2018, 1, 5), 1, 9, 50, 50), (D(2018, 1, 9), 9, 1, 20, 20)],
        balances=[(D(2017, 12, 31), 1, 51, 100)],
    )
    r = rows[0]
    assert r.balance_out_total == r.balance_in_total - r.turn_deb_total + r.turn_cre_total == Decimal("130.00000000")


def test_ledger_entries_without_a_chapter_give_no_report_row(spark):
    d = detail(
        spark,
        accounts=[(D(2018, 1, 1), None, 1, number(30101, "810", 1), A, 5, "810"), (D(2018, 1, 1), None, 2, number(30102, "810", 2), A, 5, "810")],
        ledger=[ledger_row(30101), ledger_row(30102, chapter=None)],
    )
    turnover = account_turnover(d.postings, d.accounts, d.rates, D(2018, 1, 1), D(2018, 1, 31))
    opening = seed_balances_valid(d.balances, d.accounts, d.rates, D(2017, 12, 31))
    report = form101(d.accounts, d.ledger, opening, turnover, [(D(2018, 1, 1), D(2018, 1, 31))])
    assert [r.ledger_account for r in report.collect()] == ["30101"]


def test_overlapping_rates_count_a_posting_once_each(spark):
    d = detail(
        spark,
        postings=[(D(2018, 1, 10), 1, 2, 10, 10)],
        accounts=[(D(2018, 1, 10), None, 1, number(30101, "840", 1), A, 53, "840")],
        rates=[(D(2018, 1, 1), None, 53, 60), (D(2018, 1, 5), D(2018, 1, 10), 53, "61.5"), (D(2018, 1, 10), None, 53, None), (D(2018, 1, 11), None, 53, 9)],
    )
    got = _turnover_rows(account_turnover(d.postings, d.accounts, d.rates, D(2018, 1, 1), D(2018, 1, 31)))
    assert got[D(2018, 1, 10), 1][:2] == (money(30), money(1225))


def test_turnover_joins_nothing_to_the_sums_of_postings(spark):
    d = detail(
        spark,
        postings=[(D(2018, 1, 10), 1, 2, 10, 10), (D(2018, 1, 11), 1, 2, 5, 5)],
        accounts=[(D(2018, 1, 10), None, 1, number(40702, "840", 1), P, 7, "840"), (D(2018, 1, 12), None, 3, number(40702, "840", 3), P, 7, "840")],
        rates=[(D(2018, 1, 1), None, 7, 60)],
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as when many versions start in the range
    try:
        out = account_turnover(d.postings, d.accounts, d.rates, D(2018, 1, 1), D(2018, 1, 31))
        assert "SortMergeJoin" not in out._jdf.queryExecution().executedPlan().toString()
        rows = {(r.on_date.day, r.account_rk): (r.credit_amount, r.credit_amount_rub) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == {(10, 1): (10, 600), (10, 2): (0, 0), (11, 1): (5, 5), (11, 2): (0, 0)}


def test_balances_move_by_week_before_they_are_repeated_by_day(spark):
    d = detail(
        spark,
        postings=[(D(2018, 1, 9), 1, 2, 10, 10), (D(2018, 1, 21), 2, 1, 4, 4)],
        accounts=[(D(2018, 1, 3), D(2018, 1, 25), 1, number(40702, "810", 1), P, 7, "810"), (D(2017, 1, 1), None, 2, number(40702, "810", 2), A, 7, "810")],
    )
    lo, hi = D(2018, 1, 1), D(2018, 1, 31)
    opening = spark.createDataFrame([(2, money(3), money(3))], "account_rk bigint, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    turnover = account_turnover(d.postings, d.accounts, d.rates, lo, hi)
    out = balance_backfill(d.accounts, opening, turnover, lo, hi)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode") < plan.index("RebalancePartitions")
    rows = {(r.account_rk, r.on_date.day): r.balance_out for r in out.collect()}
    first = {(1, day): 0 if day < 9 else 10 if day < 21 else 6 for day in range(3, 26)}
    assert out.count() == len(rows)
    assert rows == first | {(2, day): 3 if day < 9 else 13 if day < 21 else 9 for day in range(1, 32)}


def test_report_labels_turnover_with_its_month_without_repeating_rows(spark):
    # Made-up rows: the days around a month's ends, and one outside of both months.
    days = [D(2018, 1, 1), D(2018, 1, 31), D(2018, 2, 1), D(2018, 2, 28), D(2018, 4, 1)]
    one = Decimal(1)
    turnover = spark.createDataFrame(
        [(day, 1, one, one * 2) for day in days],
        "on_date date, account_rk bigint, debet_amount_rub decimal(23,8), credit_amount_rub decimal(23,8)",
    )
    balances = spark.createDataFrame([], "on_date date, account_rk bigint, balance_out_rub decimal(23,8)")
    facts = account_period_facts(balances, turnover, [(D(2018, 1, 1), D(2018, 1, 31)), (D(2018, 2, 1), D(2018, 2, 28))])
    got = {r.from_date: (r.turn_deb, r.turn_cre) for r in facts.collect()}
    assert got == {D(2018, 1, 1): (2, 4), D(2018, 2, 1): (2, 4)}
    # Only the boundary days of the balances are repeated, once for each month they bound.
    assert facts._jdf.queryExecution().analyzed().toString().count("Generate explode") == 1
