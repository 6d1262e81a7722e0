"""Shared test helpers: multiset comparison of Spark results and DuckDB SQL."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

TABLES = ("ft_posting_f", "md_account_d", "ft_balance_f", "md_exchange_rate_d", "md_ledger_account_s", "feed_lines")


def _v(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return "0" if v == 0 else format(v.normalize(), "f")
    if isinstance(v, (dt.datetime, dt.date)):
        return str(v)[:10]
    if isinstance(v, (list, tuple)):
        return tuple(_v(x) for x in v)
    return str(v)


def bag(rows, columns=None):
    """Multiset of normalised rows from Arrow tables, Spark Rows or tuples."""
    if hasattr(rows, "to_pylist"):
        columns = columns or rows.column_names
        return collections.Counter(tuple(_v(r[c]) for c in columns) for r in rows.to_pylist())
    out = collections.Counter()
    for r in rows:
        values = [r[c] for c in columns] if columns else list(r)
        out[tuple(_v(x) for x in values)] += 1
    return out


def duck(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).to_arrow_table()


def assert_same_as_sql(df, folder: str, sql: str):
    got = df.toArrow()
    want = duck(folder, sql).select(got.column_names)
    a, b = bag(got), bag(want)
    assert a == b, f"only in Spark: {list((a - b).items())[:3]}; only in SQL: {list((b - a).items())[:3]}"
