"""Each query equals its reference SQL over the shipped tables, including the table
copy with NULLs and repeated rows."""

import os

import pytest

from ledgerwerk import entrypoints as q
from ledgerwerk.operators import analytics_sql as A

from .helpers import assert_same_as_sql

CASES = [
    (q.counterparty_flows, A.COUNTERPARTY_FLOWS_SQL),
    (q.daily_posting_stats, A.DAILY_POSTING_STATS_SQL),
    (q.daily_rate_series, A.DAILY_RATE_SERIES_SQL),
    (q.accounts_valid_on_day, A.ACCOUNTS_VALID_ON_DAY_SQL),
    (q.accounts_valid_in_period, A.ACCOUNTS_VALID_IN_PERIOD_SQL),
    (q.postings_in_period, A.POSTINGS_IN_PERIOD_SQL),
    (q.ledger_chart_as_of, A.LEDGER_CHART_AS_OF_SQL),
    (q.duplicate_postings, A.DUPLICATE_POSTINGS_SQL),
    (q.posting_quality_issues, A.POSTING_QUALITY_ISSUES_SQL),
    (q.account_day_spine, A.ACCOUNT_DAY_SPINE_SQL),
    (q.account_version_overlaps, A.ACCOUNT_VERSION_OVERLAPS_SQL),
    (q.postings_unknown_accounts, A.POSTINGS_UNKNOWN_ACCOUNTS_SQL),
    (q.opening_balance_orphans, A.OPENING_BALANCE_ORPHANS_SQL),
    (q.enriched_postings, A.ENRICHED_POSTINGS_SQL),
    (q.dormant_accounts, A.DORMANT_ACCOUNTS_SQL),
    (q.missing_rate_days, A.MISSING_RATE_DAYS_SQL),
    (q.account_number_checks, A.ACCOUNT_NUMBER_CHECKS_SQL),
    (q.exchange_rate_overlaps, A.EXCHANGE_RATE_OVERLAPS_SQL),
    (q.account_version_gaps, A.ACCOUNT_VERSION_GAPS_SQL),
    (q.account_history_changes, A.ACCOUNT_HISTORY_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tiny, query, sql):
    assert_same_as_sql(query(spark, tiny), tiny, sql)


ODD_CASES = [c for c in CASES if c[0] in (q.enriched_postings, q.account_day_spine, q.daily_rate_series, q.posting_quality_issues, q.postings_unknown_accounts,
                                          q.account_number_checks, q.account_history_changes, q.dormant_accounts)]


@pytest.mark.parametrize("query,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_dir, query, sql):
    odd = f"{data_dir}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    assert_same_as_sql(query(spark, odd), odd, sql)
