"""Data-quality checks over postings, account and rate versions, snapshots and feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.constants import MONEY, SIDE_ASSET, SIDE_LIABILITY
from ..functions.dates import parse_date
from ..functions.money import PLAIN_INTEGER, PLAIN_NUMBER
from ..functions.temporal import date_range_days, valid_on
from ..functions.text import strip_space
from .lookups import rates_on, versions_on
from .report import ledger_prefix
from .sizing import broadcast_if_small
from .skew import hot_values, salted_left_join
from .turnover import posting_sides

POSTING_COLUMNS = ("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount")
FAR_FUTURE = dt.date(9999, 12, 31)


def _issues(*pairs) -> F.Column:
    """Array of the names whose condition holds."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]), lambda x: x.isNotNull())


def posting_quality_issues(postings: DataFrame) -> DataFrame:
    """One row per posting and broken rule (double entry, completeness, sign)."""
    c_acc, d_acc = F.col("credit_account_rk"), F.col("debet_account_rk")
    c_amt, d_amt = F.col("credit_amount"), F.col("debet_amount")
    issues = _issues(
        ("null_date", F.col("oper_date").isNull()),
        ("null_account", c_acc.isNull() | d_acc.isNull()),
        ("null_amount", c_amt.isNull() | d_amt.isNull()),
        ("amount_mismatch", c_amt.isNotNull() & d_amt.isNotNull() & (c_amt != d_amt)),
        ("same_account", c_acc.isNotNull() & d_acc.isNotNull() & (c_acc == d_acc)),
        ("non_positive", F.coalesce(c_amt <= 0, F.lit(False)) | F.coalesce(d_amt <= 0, F.lit(False))),
    )
    return postings.select(*POSTING_COLUMNS, F.explode(issues).alias("issue"))


def postings_unknown_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts referenced on days when none of their versions is valid."""
    refs = (
        posting_sides(postings)
        .where(F.col("oper_date").isNotNull() & F.col("account_rk").isNotNull())
        .groupBy("account_rk", "side", "oper_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    )
    v = accounts.select(
        F.col("account_rk").alias("v_account"),
        F.col("data_actual_date").alias("v_start"),
        F.col("data_actual_end_date").alias("v_end"),
    )
    unknown = refs.join(
        v,
        (F.col("account_rk") == F.col("v_account")) & valid_on("v_start", "v_end", F.col("oper_date")),
        "left_anti",
    )
    known = accounts.select(F.col("account_rk").alias("k_account")).distinct().withColumn("known", F.lit(True))
    per_side = unknown.groupBy("account_rk", "side").agg(
        F.sum("n").alias("postings"),
        F.coalesce(F.sum("amt"), F.lit(0)).cast(MONEY).alias("amount"),
        F.min("oper_date").alias("first_day"),
        F.max("oper_date").alias("last_day"),
    )
    return per_side.join(known, F.col("account_rk") == F.col("k_account"), "left").select(
        "account_rk",
        F.when(F.col("side") == "credit", "credit").otherwise("debit").alias("side"),
        F.col("postings").cast("bigint").alias("postings"),
        "amount",
        "first_day",
        "last_day",
        F.coalesce(F.col("known"), F.lit(False)).alias("known_elsewhere"),
    )


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Groups of identical postings (NULL equal to NULL) with more than one row."""
    return (
        postings.groupBy(*POSTING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _intervals(accounts: DataFrame) -> DataFrame:
    """Distinct versions whose interval is not empty."""
    return (
        accounts.select("account_rk", F.col("data_actual_date").alias("s"), F.col("data_actual_end_date").alias("e"))
        .distinct()
        .where(F.col("e").isNull() | (F.col("e") >= F.col("s")))
    )


def account_version_overlaps(accounts: DataFrame) -> DataFrame:
    """Pairs of versions of one account whose inclusive intervals share a day.

    An interval join on the account key: a later-starting version overlaps an earlier
    one when it starts on or before the earlier one's end.
    """
    v = _intervals(accounts)
    a = v.select(F.col("account_rk"), F.col("s").alias("a_s"), F.col("e").alias("a_e"))
    b = v.select(F.col("account_rk").alias("b_account"), F.col("s").alias("b_s"), F.col("e").alias("b_e"))
    pairs = a.join(
        b,
        (F.col("account_rk") == F.col("b_account"))
        & (F.col("b_s") > F.col("a_s"))
        & (F.col("a_e").isNull() | (F.col("b_s") <= F.col("a_e"))),
    )
    overlap_to = F.when(F.col("a_e").isNull(), F.col("b_e")).when(F.col("b_e").isNull(), F.col("a_e")).otherwise(
        F.least("a_e", "b_e")
    )
    return pairs.select(
        "account_rk",
        F.col("a_s").alias("first_start"),
        F.col("b_s").alias("second_start"),
        F.col("b_s").alias("overlap_from"),
        overlap_to.alias("overlap_to"),
    )


def account_version_gaps(accounts: DataFrame) -> DataFrame:
    """Uncovered runs of days between an account's covered days."""
    v = _intervals(accounts)
    w = Window.partitionBy("account_rk").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    end_key = F.coalesce(F.col("e"), F.lit(FAR_FUTURE))
    covered_to = v.select("account_rk", "s", F.max(end_key).over(w).alias("covered_to"))
    gaps = covered_to.where(F.col("covered_to").isNotNull() & (F.col("s") > F.date_add(F.col("covered_to"), 1)))
    return gaps.select(
        "account_rk",
        F.date_add(F.col("covered_to"), 1).alias("gap_from"),
        F.date_sub(F.col("s"), 1).alias("gap_to"),
    ).select("*", (F.datediff("gap_to", "gap_from") + 1).cast("int").alias("days"))


def exchange_rate_overlaps(rates: DataFrame, open_until: dt.date) -> DataFrame:
    """Runs of days where a currency has two or more valid rates, or none."""
    span = rates.groupBy("currency_rk").agg(
        F.min("data_actual_date").alias("lo"),
        F.when(F.count(F.lit(1)) > F.count("data_actual_end_date"), F.lit(open_until).cast("date"))
        .otherwise(F.max("data_actual_end_date"))
        .alias("hi"),
    )
    grid = span.select("currency_rk", F.explode(date_range_days(F.col("lo"), F.col("hi"))).alias("day"))
    r = rates.select(
        F.col("currency_rk").alias("r_currency"),
        F.col("data_actual_date").alias("r_start"),
        F.col("data_actual_end_date").alias("r_end"),
    )
    counted = grid.join(
        r, (F.col("currency_rk") == F.col("r_currency")) & valid_on("r_start", "r_end", F.col("day")), "left"
    ).groupBy("currency_rk", "day").agg(F.count("r_start").alias("n"))
    odd = counted.where(F.col("n") != 1).withColumn("kind", F.when(F.col("n") == 0, "gap").otherwise("overlap"))
    w = Window.partitionBy("currency_rk", "kind").orderBy("day")
    runs = odd.withColumn("run", F.date_sub(F.col("day"), F.row_number().over(w)))
    return runs.groupBy("currency_rk", "kind", "run").agg(
        F.min("day").alias("from_day"), F.max("day").alias("to_day"), F.max("n").cast("int").alias("max_versions")
    ).drop("run")


def missing_rate_days(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Foreign-currency posting sides with no rate valid on their day."""
    refs = (
        posting_sides(postings)
        .where(F.col("oper_date").isNotNull() & F.col("account_rk").isNotNull())
        .groupBy("account_rk", F.col("oper_date").alias("on_date"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    )
    attrs = versions_on(refs.select("account_rk", "on_date"), accounts)
    foreign = refs.join(attrs, ["account_rk", "on_date"]).where(
        F.col("currency_code").isNotNull() & ~F.col("currency_code").isin("810", "643")
    )
    day_rates = rates_on(foreign.select("currency_rk", "on_date").distinct(), rates)
    missing = foreign.join(day_rates, ["currency_rk", "on_date"], "left_anti")
    return missing.groupBy("currency_rk", "on_date").agg(
        F.sum("n").cast("bigint").alias("sides"), F.coalesce(F.sum("amt"), F.lit(0)).cast(MONEY).alias("amount")
    )


def opening_balance_orphans(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Snapshot rows without a valid account version, or with another currency."""
    keys = balances.select("account_rk", "on_date").distinct()
    attrs = versions_on(keys, accounts).select("account_rk", "on_date", F.col("currency_rk").alias("v_currency"), "versions")
    known = accounts.select(F.col("account_rk").alias("k_account")).distinct().withColumn("known", F.lit(True))
    rows = balances.join(attrs, ["account_rk", "on_date"], "left").join(
        known, F.col("account_rk") == F.col("k_account"), "left"
    )
    issue = (
        F.when(F.col("known").isNull(), "no_account")
        .when(F.col("versions").isNull(), "not_valid")
        .when(~F.col("currency_rk").eqNullSafe(F.col("v_currency")) | F.col("currency_rk").isNull(), "currency_mismatch")
    )
    return rows.select("on_date", "account_rk", "currency_rk", "balance_out", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def account_number_checks(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Account versions breaking the chart's rules: format, ledger, currency digits, side."""
    v = accounts.select("data_actual_date", "data_actual_end_date", "account_rk", "account_number", "currency_code", "char_type")
    chart = broadcast_if_small(
        ledger.select(F.col("ledger_account").alias("l_account"), F.col("start_date").alias("l_s"), F.col("end_date").alias("l_e"))
    )
    prefix = ledger_prefix(F.col("account_number")).try_cast("int")
    overlaps = (
        (F.col("l_account") == prefix)
        & (F.col("l_e").isNull() | (F.col("data_actual_date") <= F.col("l_e")))
        & (F.col("data_actual_end_date").isNull() | (F.col("l_s") <= F.col("data_actual_end_date")))
    )
    with_ledger = v.join(chart.select("l_account", "l_s", "l_e"), overlaps, "left_semi").select(
        "data_actual_date", "account_rk", F.lit(True).alias("has_ledger")
    ).distinct()
    rows = v.join(with_ledger, ["data_actual_date", "account_rk"], "left")
    digits = F.substring(F.col("account_number"), 6, 3)
    issues = _issues(
        ("format", ~F.coalesce(F.col("account_number").rlike(r"^[0-9]{20}\z"), F.lit(False))),
        ("no_ledger", F.col("has_ledger").isNull()),
        ("currency_digits", F.col("currency_code").isNull() | ~F.coalesce(digits == F.col("currency_code"), F.lit(False))),
        ("side", ~F.coalesce(F.col("char_type").isin(SIDE_ASSET, SIDE_LIABILITY), F.lit(False))),
    )
    return rows.select("data_actual_date", "account_rk", "account_number", F.explode(issues).alias("issue")).distinct()


# -- delivered feeds ----------------------------------------------------------------

DECIMAL_COLUMNS = ("balance_out", "credit_amount", "debet_amount", "reduced_cource")
INTEGER_COLUMNS = ("section_number", "ledger1_account", "ledger_account")


def feed_bad_values(values: DataFrame) -> DataFrame:
    """Typed feed values (from the parsed long form) that do not survive typing."""
    name = F.col("column_name")
    v = strip_space(F.col("value"))
    kind = (
        F.when(name.endswith("date"), "date")
        .when(name.endswith("_rk") | name.isin(*INTEGER_COLUMNS), "integer")
        .when(name.isin(*DECIMAL_COLUMNS), "decimal")
    )
    ok = (
        F.when(kind == "date", parse_date(F.col("value")).isNotNull())
        .when(kind == "integer", v.rlike(PLAIN_INTEGER))
        .when(kind == "decimal", v.rlike(PLAIN_NUMBER))
    )
    return (
        values.where((F.col("feed") != "f101_report") & F.col("value").isNotNull())
        .select("*", kind.alias("k"), ok.alias("ok"))
        .where(F.col("k").isNotNull() & ~F.col("ok"))
        .select(
            "feed", "file_name", "line_no", "column_name", "value",
            F.when(F.col("k") == "date", "date").otherwise("number").alias("kind"),
        )
    )


def feed_line_shape_issues(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines with extra or missing fields, and exact repeats within a file.

    ``lines`` are split lines (with ``line`` bytes and ``fields``), ``headers`` one row
    per file.  Repeats are found by grouping identical lines, so copies of one line are
    partially aggregated rather than gathered into one task.
    """
    data = lines.where(F.col("line_no") > 1)
    sized = data.join(broadcast_if_small(headers), F.col("file_name") == F.col("h_file"), "left").select(
        "feed", "file_name", "line_no", "line",
        F.size("fields").cast("int").alias("fields"), F.size("header").cast("int").alias("header_fields"),
    )
    line_key = F.xxhash64("file_name", "line")
    first = data.groupBy(
        line_key.alias("r_key"), F.col("file_name").alias("r_file"), F.col("line").alias("r_line")
    ).agg(F.min("line_no").alias("first_no"))
    keyed = sized.withColumn("line_key", line_key)
    # One line repeated many times is a hot key: spread its copies over salt buckets.
    hot = hot_values(keyed, ["line_key"])["line_key"]
    flagged = salted_left_join(
        keyed, first, [("line_key", "r_key"), ("file_name", "r_file"), ("line", "r_line")], hot
    )
    issues = _issues(
        ("extra_fields", F.col("fields") > F.col("header_fields")),
        ("missing_fields", F.col("fields") < F.col("header_fields")),
        ("repeat", F.col("line_no") > F.col("first_no")),
    )
    return flagged.select(
        "feed", "file_name", "line_no", F.explode(issues).alias("issue"), "fields", "header_fields"
    )
