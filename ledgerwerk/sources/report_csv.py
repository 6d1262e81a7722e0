"""Form 101 as a semicolon-separated file: export for spreadsheet editing, and import
of the edited copy.

Export writes one UTF-8 file with a header and one line per report row, sorted by
period, chapter, ledger account and side (NULLs last).  Dates are ISO, measures plain
decimals with 8 places, NULL an empty field.  Import accepts what a spreadsheet makes
of that: dotted dates, decimal commas, exponents and spaces in numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.constants import REPORT_COPY_TABLE
from ..functions.money import plain_amount
from ..operators.report import REPORT_COLUMNS

SORT_KEY = ("from_date", "chapter", "ledger_account", "characteristic")


def report_lines(report: DataFrame) -> DataFrame:
    """``line_no, line``: the header as line 1, then the sorted report rows.

    The report has one row per period, ledger account, chapter and side, so its size
    is bounded by the chart of accounts; numbering it in one sorted partition is cheap.
    """
    def text(c: str) -> F.Column:
        col = F.col(c)
        if c in ("from_date", "to_date"):
            col = F.date_format(col, "yyyy-MM-dd")
        elif c not in SORT_KEY:
            col = plain_amount(col)
        return F.coalesce(col.cast("string"), F.lit(""))

    body = report.select(
        *SORT_KEY, F.concat_ws(";", *[text(c) for c in REPORT_COLUMNS]).alias("line")
    )
    order = [F.col(c).asc_nulls_last() for c in SORT_KEY]
    numbered = body.select(
        (F.row_number().over(Window.orderBy(*order)) + 1).cast("bigint").alias("line_no"), "line"
    )
    header = report.sparkSession.createDataFrame([(1, ";".join(REPORT_COLUMNS))], "line_no bigint, line string")
    return header.unionByName(numbered)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line`` in ``line_no`` order as one text file (in folder ``path``)."""
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("overwrite").text(path)


def read_lines(spark, path: str) -> DataFrame:
    """``line_no, line`` of a file written by :func:`write_lines`, in file order."""
    raw = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("pos"), F.col("value").alias("line")
    )
    return raw.select(
        F.row_number().over(Window.orderBy("pos")).cast("bigint").alias("line_no"), "line"
    )


def export_form101(store, path: str) -> DataFrame:
    """Export every period of the stored Form 101 table to ``path``; logs
    ``EXPORT_START`` and ``EXPORT_FINISH`` with the rows written."""
    from ..functions.constants import REPORT_TABLE

    store.log(REPORT_TABLE, "EXPORT_START", 0)
    try:
        report = store.read("dm.dm_f101_round_f")
        write_lines(report_lines(report), path)
        written = read_lines(store.spark, path)
        rows = written.count() - 1
    except Exception as err:
        store.log(REPORT_TABLE, "EXPORT_ERROR", 0, details=str(err)[:1000])
        raise
    store.log(REPORT_TABLE, "EXPORT_FINISH", rows)
    return written


def import_form101(store, feed_lines: DataFrame, file_name: str, on_error: str = "fail") -> DataFrame:
    """Load an edited report file into the report copy table, replacing its content.

    Measures are repaired (spaces, decimal comma, exponent).  Measure text that is
    still not a number fails the import with the copy unchanged, or becomes NULL with
    ``on_error="null"``.
    """
    from ..plans.loads import LoadError, require_delivery, typed_feed
    from ..sources.feeds import FEEDS

    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    spec = FEEDS["f101_report"]
    store.log(REPORT_COPY_TABLE, "IMPORT_START", 0)
    try:
        require_delivery(feed_lines.where(F.col("file_name") == file_name), file_name)
        typed = store.stage(typed_feed(feed_lines, spec, file_name))
        lines = typed.count()
        if on_error == "fail":
            flags = [F.col(f"{c}__bad") for c in spec.names]
            bad = flags[0]
            for f in flags[1:]:
                bad = bad | f
            found = typed.where(bad).select("line_no").limit(5).collect()
            if found:
                raise LoadError(
                    f"{file_name}: measure values that are not numbers on lines "
                    + ", ".join(str(r.line_no) for r in found)
                )
        store.overwrite(spec.table, typed.select(*spec.names))
    except Exception as err:
        store.log(REPORT_COPY_TABLE, "IMPORT_ERROR", 0, details=str(err)[:1000])
        raise
    store.log(REPORT_COPY_TABLE, "IMPORT_FINISH", lines)
    return store.read(spec.table).select(*REPORT_COLUMNS)


def import_form101_file(store, path: str, on_error: str = "fail") -> DataFrame:
    """Import an edited report file (or a folder of one) from storage into the copy table."""
    from .files import read_feed_files

    lines = read_feed_files(store.spark, path, "f101_report")
    names = [r.file_name for r in lines.select("file_name").distinct().collect()]
    if len(names) != 1:
        raise ValueError(f"expected one report file under {path}, found {len(names)}")
    return import_form101(store, lines, names[0], on_error)
