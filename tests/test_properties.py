"""Property tests: spreadsheet-formatted amounts and delivered dates read back exactly."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwerk.functions.dates import parse_date
from ledgerwerk.functions.money import parse_spreadsheet_amount

amounts = st.decimals(min_value=Decimal("-999999999999.99999999"), max_value=Decimal("999999999999.99999999"),
                      places=8, allow_nan=False, allow_infinity=False)


def spreadsheet(x: Decimal, style: int) -> str:
    """How a spreadsheet might print ``x``: decimal comma, spaced thousands, or exponent."""
    text = format(x, "f")
    if style == 0:
        return text.replace(".", ",")
    if style == 1:
        sign, body = ("-", text[1:]) if text.startswith("-") else ("", text)
        whole, frac = body.split(".")
        groups = []
        while len(whole) > 3:
            groups.insert(0, whole[-3:])
            whole = whole[:-3]
        return sign + " ".join([whole] + groups) + "," + frac
    return format(x, "E").replace(".", ",")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(amounts, st.integers(0, 2)), min_size=1, max_size=40))
def test_spreadsheet_amounts_read_back(spark, values):
    rows = [(spreadsheet(x, s), x) for x, s in values]
    df = spark.createDataFrame(rows, "text string, want decimal(23,8)")
    got = df.select(parse_spreadsheet_amount(F.col("text")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got), [(r.got, r.want) for r in got if r.got != r.want][:3]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1990, 1, 1), dt.date(2060, 12, 31)), st.integers(0, 3)), min_size=1, max_size=40))
def test_delivered_dates_read_back(spark, values):
    def text(d: dt.date, style: int) -> str:
        return [f"{d.day:02d}.{d.month:02d}.{d.year}", f"{d.day}.{d.month}.{d.year}", d.isoformat(),
                f" {d.day}.{d.month}.{d.year}\t"][style]

    df = spark.createDataFrame([(text(d, s), d) for d, s in values], "text string, want date")
    got = df.select(parse_date(F.col("text")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)
