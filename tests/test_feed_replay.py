"""Loads over the shipped feed files equal a plain line-by-line replay in delivery order."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from ledgerwerk import entrypoints as q
from ledgerwerk.sources.feeds import FEEDS

from .helpers import bag


def _date(text):
    t = text.strip()
    for pattern, order in ((r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$", "dmy"), (r"^(\d{4})-(\d{2})-(\d{2})$", "ymd")):
        m = re.match(pattern, t)
        if m:
            a, b, c = map(int, m.groups())
            try:
                return dt.date(c, b, a) if order == "dmy" else dt.date(a, b, c)
            except ValueError:
                return None
    return None


def _typed(value, kind):
    if value is None:
        return None
    if kind == "date":
        return _date(value)
    if kind in ("bigint", "int"):
        return int(value.strip())
    if kind in ("money", "rate"):
        return Decimal(value.strip()).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
    return value


def _lines(folder, feed):
    t = pq.read_table(f"{folder}/feed_lines.parquet").to_pylist()
    files = {}
    for r in t:
        if r["feed"] == feed:
            files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name in sorted(files):
        rows = sorted(files[name])
        text = [b.decode("cp1251", errors="replace") if feed == "md_currency_d" else b.decode("utf-8", errors="replace")
                for _, b in rows]
        header = [h.strip().lower() for h in text[0].lstrip("﻿").split(";")]
        for (no, _), line in zip(rows[1:], text[1:]):
            fields = line.split(";")
            values = {h: (fields[i] if i < len(fields) and re.search(r"\S", fields[i]) else None)
                      for i, h in enumerate(header)}
            yield name, no, header, values


def _replay(folder, feed, initial):
    spec = FEEDS[feed]
    table = {tuple(r[k] for k in spec.keys): dict(r) for r in initial}
    for _, _, header, values in _lines(folder, feed):
        row = {c: _typed(values.get(c), kind) for c, kind in spec.columns}
        key = tuple(row[k] for k in spec.keys)
        current = table.setdefault(key, {c: None for c in spec.names})
        for c in spec.names:
            if c in header:
                current[c] = row[c]
    return list(table.values())


@pytest.mark.parametrize("feed,query", [
    ("md_account_d", q.load_accounts),
    ("ft_balance_f", q.load_balances),
    ("md_exchange_rate_d", q.load_exchange_rates),
    ("md_ledger_account_s", q.load_ledger_accounts),
    ("md_currency_d", q.load_currencies),
])
def test_upsert_loads_equal_the_replay(spark, tiny, feed, query):
    spec = FEEDS[feed]
    initial = [] if feed == "md_currency_d" else pq.read_table(f"{tiny}/{feed}.parquet").to_pylist()
    want = bag(_replay(tiny, feed, initial), spec.names)
    got = bag(query(spark, tiny).select(*spec.names).collect(), spec.names)
    assert got == want


def test_posting_reload_equals_the_replay(spark, tiny):
    spec = FEEDS["ft_posting_f"]
    want = bag(
        [{c: _typed(v.get(c), k) for c, k in spec.columns} for _, _, _, v in _lines(tiny, "ft_posting_f")], spec.names
    )
    got = bag(q.load_postings(spark, tiny).select(*spec.names).collect(), spec.names)
    assert got == want


def test_currency_names_decode_as_cyrillic(spark, tiny):
    names = [r.currency_name for r in q.load_currencies(spark, tiny).collect() if r.currency_name]
    assert names and all(re.search("[А-я]", n) for n in names)


def _all_lines(folder):
    t = pq.read_table(f"{folder}/feed_lines.parquet").to_pylist()
    files = {}
    for r in t:
        files.setdefault((r["feed"], r["file_name"]), []).append((r["line_no"], r["line"]))
    for (feed, name), rows in sorted(files.items()):
        yield feed, name, sorted(rows)


def test_shape_issues_equal_a_line_by_line_check(spark, tiny):
    want = []
    for feed, name, rows in _all_lines(tiny):
        enc = "cp1251" if feed == "md_currency_d" else "utf-8"
        header_fields = len(rows[0][1].decode(enc, errors="replace").lstrip("﻿").split(";"))
        seen = set()
        for no, raw in rows[1:]:
            fields = len(raw.decode(enc, errors="replace").split(";"))
            if fields > header_fields:
                want.append((feed, name, no, "extra_fields", fields, header_fields))
            if fields < header_fields:
                want.append((feed, name, no, "missing_fields", fields, header_fields))
            if raw in seen:
                want.append((feed, name, no, "repeat", fields, header_fields))
            seen.add(raw)
    cols = ["feed", "file_name", "line_no", "issue", "fields", "header_fields"]
    got = q.feed_line_shape_issues(spark, tiny).select(*cols).collect()
    assert bag(got, cols) == bag(want)


def test_bad_values_equal_a_value_by_value_check(spark, tiny):
    integer = {"section_number", "ledger1_account", "ledger_account"}
    decimal = {"balance_out", "credit_amount", "debet_amount", "reduced_cource"}
    want = []
    for feed, name, rows in _all_lines(tiny):
        if feed == "f101_report":
            continue
        enc = "cp1251" if feed == "md_currency_d" else "utf-8"
        header = [h.strip().lower() for h in rows[0][1].decode(enc, errors="replace").lstrip("﻿").split(";")]
        for no, raw in rows[1:]:
            fields = raw.decode(enc, errors="replace").split(";")
            for i, col in enumerate(header):
                v = fields[i] if i < len(fields) else None
                if v is None or not re.search(r"\S", v):
                    continue
                if col.endswith("date"):
                    kind, ok = "date", _date(v) is not None
                elif col.endswith("_rk") or col in integer:
                    kind, ok = "number", re.fullmatch(r"[+-]?[0-9]+", v.strip()) is not None
                elif col in decimal:
                    kind, ok = "number", re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v.strip()) is not None
                else:
                    continue
                if not ok:
                    want.append((feed, name, no, col, v, kind))
    cols = ["feed", "file_name", "line_no", "column_name", "value", "kind"]
    assert bag(q.feed_bad_values(spark, tiny).select(*cols).collect(), cols) == bag(want)


def test_file_audit_equals_a_file_by_file_count(spark, tiny):
    from ledgerwerk.sources.detail import read_table
    from ledgerwerk.streaming.feeds import file_audit

    want = []
    for feed, name, rows in _all_lines(tiny):
        data = rows[1:]
        null_dates = late = max_late = 0
        if feed == "ft_posting_f":
            delivery = dt.datetime.strptime(re.search(r"(\d{8})", name).group(1), "%Y%m%d").date()
            header = [h.strip().lower() for h in rows[0][1].decode("utf-8").lstrip("﻿").split(";")]
            at = header.index("oper_date")
            for _, raw in data:
                fields = raw.decode("utf-8", errors="replace").split(";")
                day = _date(fields[at]) if at < len(fields) and re.search(r"\S", fields[at]) else None
                if day is None:
                    null_dates += 1
                elif day < delivery:
                    late += 1
                    max_late = max(max_late, (delivery - day).days)
        want.append((feed, name, len(data), null_dates, late, max_late))
    cols = ["feed", "file_name", "data_lines", "null_dates", "late_rows", "max_days_late"]
    got = file_audit(read_table(spark, tiny, "feed_lines")).select(*cols).collect()
    assert bag(got, cols) == bag(want)
