"""Delivered feed files, as raw lines, turned into named and typed values.

A delivered file is the set of ``feed_lines`` rows sharing ``file_name``: line 1 is the
header, the rest are data lines, all split on ``;`` without quoting.  Values bind to
header names (trimmed, lower-cased), so column order does not matter; extra fields are
dropped and missing ones are NULL.  Blank values become NULL, other text is kept as
delivered.  Files decode as UTF-8, except the currency directory, which is
windows-1251.  Undecodable bytes become U+FFFD.

Each data line stays one row (the values are looked up by header position), so a
posting file is never exploded into one row per field.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..functions.money import PLAIN_INTEGER, PLAIN_NUMBER, parse_spreadsheet_amount
from ..functions.text import null_blank, strip_space
from ..operators.sizing import broadcast_if_small

WINDOWS_1251_FEEDS = ("md_currency_d",)

# windows-1251 decoding as a character translation from Latin-1: the upper 128 byte
# values, and what windows-1251 makes of them (its one undefined byte, 0x98, is U+FFFD).
_HIGH_BYTES = bytes(range(0x80, 0x100))
LATIN1_HIGH = _HIGH_BYTES.decode("latin-1")
CP1251_HIGH = _HIGH_BYTES.decode("cp1251", errors="replace")


def decoded_text(line: Column, feed: Column, line_no: Column) -> Column:
    """Text of a raw line: windows-1251 for the currency feed, else UTF-8; BOM dropped."""
    cp1251 = F.translate(F.decode(line, "iso-8859-1"), LATIN1_HIGH, CP1251_HIGH)
    utf8 = F.make_valid_utf8(line.cast("string"))
    text = F.when(feed.isin(*WINDOWS_1251_FEEDS), cp1251).otherwise(utf8)
    return F.when(line_no == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)


def split_lines(feed_lines: DataFrame) -> DataFrame:
    """``feed, file_name, line_no, line, fields`` with the decoded fields of each line."""
    text = decoded_text(F.col("line"), F.col("feed"), F.col("line_no"))
    return feed_lines.select(
        "feed", "file_name", "line_no", "line", F.split(text, ";", -1).alias("fields")
    )


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names, trimmed and lower-cased."""
    return lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("h_file"),
        F.transform("fields", lambda c: F.lower(strip_space(c))).alias("header"),
    )


def records(feed_lines: DataFrame, feeds: tuple[str, ...] | None = None) -> DataFrame:
    """Data lines with their file's header: ``feed, file_name, line_no, line, fields, header``.

    The header table has one row per delivered file and is broadcast when its size is
    bounded, so a large file is never funnelled through one join task.
    """
    raw = feed_lines if feeds is None else feed_lines.where(F.col("feed").isin(*feeds))
    lines = split_lines(raw)
    head = broadcast_if_small(headers(lines))
    return (
        lines.where(F.col("line_no") > 1)
        .join(head, F.col("file_name") == F.col("h_file"), "left")
        .drop("h_file")
    )


def field(name: str) -> Column:
    """The value of header column ``name`` on a record line, blank as NULL."""
    pos = F.array_position(F.col("header"), name).cast("int")
    return null_blank(F.when(pos > 0, F.try_element_at(F.col("fields"), pos)))


def has_column(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col("header"), name), F.lit(False))


def parse_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """Long form: one row per data line and header column, ``feed, file_name, line_no,
    column_name, value``."""
    recs = records(feed_lines)
    zipped = F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value"))
    return (
        recs.select("feed", "file_name", "line_no", F.explode(zipped).alias("kv"))
        .where(F.col("kv.name").isNotNull())
        .select(
            "feed",
            "file_name",
            "line_no",
            F.col("kv.name").alias("column_name"),
            null_blank(F.col("kv.value")).alias("value"),
        )
    )


# ---------------------------------------------------------------------------
# Typing
# ---------------------------------------------------------------------------

DATE, BIGINT, INT, MONEY, RATE, TEXT, AMOUNT = "date", "bigint", "int", "money", "rate", "text", "amount"
SQL_TYPES = {
    DATE: "date",
    BIGINT: "bigint",
    INT: "int",
    MONEY: "decimal(23,8)",
    RATE: "decimal(14,8)",
    TEXT: "string",
    AMOUNT: "decimal(23,8)",
}


@dataclass(frozen=True)
class FeedSpec:
    """What a feed loads into: its table, typed columns, key and log name."""

    feed: str
    table: str
    log_name: str
    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


def _typed(raw: Column, kind: str) -> Column:
    t = strip_space(raw)
    if kind == DATE:
        return parse_date(raw)
    if kind in (BIGINT, INT):
        return F.when(t.rlike(PLAIN_INTEGER), t.try_cast(SQL_TYPES[kind]))
    if kind in (MONEY, RATE):
        return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(SQL_TYPES[kind]))
    if kind == AMOUNT:
        return parse_spreadsheet_amount(raw)
    return raw


def typed_records(recs: DataFrame, spec: FeedSpec, *kept: str) -> DataFrame:
    """Typed columns of each record line, plus per column ``<c>__in`` (header has it)
    and ``<c>__bad`` (a non-NULL value that does not type, dates excepted), and the
    ``kept`` columns of the records."""
    cols = []
    for name, kind in spec.columns:
        raw = field(name)
        value = _typed(raw, kind)
        cols += [
            value.alias(name),
            has_column(name).alias(f"{name}__in"),
            (raw.isNotNull() & value.isNull() & F.lit(kind not in (DATE, TEXT))).alias(f"{name}__bad"),
        ]
    return recs.select("feed", "file_name", "line_no", *kept, *cols)


FEEDS: dict[str, FeedSpec] = {
    "ft_posting_f": FeedSpec(
        "ft_posting_f",
        "ds.ft_posting_f",
        "DS.FT_POSTING_F",
        (
            ("oper_date", DATE),
            ("credit_account_rk", BIGINT),
            ("debet_account_rk", BIGINT),
            ("credit_amount", MONEY),
            ("debet_amount", MONEY),
        ),
    ),
    "md_account_d": FeedSpec(
        "md_account_d",
        "ds.md_account_d",
        "DS.MD_ACCOUNT_D",
        (
            ("data_actual_date", DATE),
            ("data_actual_end_date", DATE),
            ("account_rk", BIGINT),
            ("account_number", TEXT),
            ("char_type", TEXT),
            ("currency_rk", BIGINT),
            ("currency_code", TEXT),
        ),
        ("data_actual_date", "account_rk"),
    ),
    "ft_balance_f": FeedSpec(
        "ft_balance_f",
        "ds.ft_balance_f",
        "DS.FT_BALANCE_F",
        (("on_date", DATE), ("account_rk", BIGINT), ("currency_rk", BIGINT), ("balance_out", MONEY)),
        ("on_date", "account_rk"),
    ),
    "md_exchange_rate_d": FeedSpec(
        "md_exchange_rate_d",
        "ds.md_exchange_rate_d",
        "DS.MD_EXCHANGE_RATE_D",
        (
            ("data_actual_date", DATE),
            ("data_actual_end_date", DATE),
            ("currency_rk", BIGINT),
            ("reduced_cource", RATE),
        ),
        ("data_actual_date", "currency_rk"),
    ),
    "md_ledger_account_s": FeedSpec(
        "md_ledger_account_s",
        "ds.md_ledger_account_s",
        "DS.MD_LEDGER_ACCOUNT_S",
        (
            ("chapter", TEXT),
            ("chapter_name", TEXT),
            ("section_number", INT),
            ("section_name", TEXT),
            ("subsection_name", TEXT),
            ("ledger1_account", INT),
            ("ledger1_account_name", TEXT),
            ("ledger_account", INT),
            ("ledger_account_name", TEXT),
            ("characteristic", TEXT),
            ("start_date", DATE),
            ("end_date", DATE),
        ),
        ("ledger_account", "start_date"),
    ),
    "md_currency_d": FeedSpec(
        "md_currency_d",
        "ds.md_currency_d",
        "DS.MD_CURRENCY_D",
        (
            ("currency_rk", BIGINT),
            ("data_actual_date", DATE),
            ("data_actual_end_date", DATE),
            ("currency_code", TEXT),
            ("code_iso_char", TEXT),
            ("currency_name", TEXT),
        ),
        ("currency_rk", "data_actual_date"),
    ),
    "f101_report": FeedSpec(
        "f101_report",
        "dm.dm_f101_round_f_v2",
        "DM.DM_F101_ROUND_F_V2",
        (
            ("from_date", DATE),
            ("to_date", DATE),
            ("chapter", TEXT),
            ("ledger_account", TEXT),
            ("characteristic", TEXT),
        )
        + tuple(
            (f"{m}_{s}", AMOUNT)
            for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")
            for s in ("rub", "val", "total")
        ),
    ),
}

# Load order of the detail feeds.
LOAD_ORDER = (
    "ft_balance_f",
    "ft_posting_f",
    "md_currency_d",
    "md_account_d",
    "md_exchange_rate_d",
    "md_ledger_account_s",
)
