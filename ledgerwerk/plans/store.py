"""The ledger's tables: detail (``ds``), marts (``dm``) and the load log (``logs``).

Tables are Spark catalog tables stored as Parquet under one root folder.  Slices (days
or report periods) are partitions, so a rerun replaces exactly the slices it computed:
dynamic partition overwrite for slices with rows, and a static ``INSERT OVERWRITE ...
PARTITION`` for requested slices that came out empty.  A result that reads its own
target table is checkpointed first, because overwriting a table that is being read
would destroy it.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .scratch import new_run_folder


def schema_columns(schema: str) -> list[tuple[str, str]]:
    """``name, type`` pairs of a DDL column list (commas inside types are kept)."""
    parts = re.split(r",\s*(?![^()]*\))", schema)
    return [tuple(p.strip().split(" ", 1)) for p in parts]

MONEY = "decimal(23,8)"
# Slices that a task writes side by side; if it holds more, it sorts the rest by slice.
OPEN_SLICES = 32
# Day slices hold long runs of rising account numbers and of amounts with few digits, which
# zstd stores in less space than Spark's default.
COMPRESSION = "zstd"
# Places of a bitmap as Spark builds it.
_BITS = 8 * 4096

# Schema and slice (partition) column of every table the jobs write.
TABLES: dict[str, tuple[str, str | None]] = {
    "ds.ft_posting_f": (
        f"credit_account_rk bigint, debet_account_rk bigint, credit_amount {MONEY}, "
        f"debet_amount {MONEY}, oper_date date",
        "oper_date",
    ),
    # Postings that streams received, by day and delivered file.
    "ds.ft_posting_received": (
        f"credit_account_rk bigint, debet_account_rk bigint, credit_amount {MONEY}, "
        f"debet_amount {MONEY}, oper_date date, file_name string",
        "oper_date, file_name",
    ),
    "ds.md_account_d": (
        "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
        "char_type string, currency_rk bigint, currency_code string",
        None,
    ),
    "ds.ft_balance_f": (f"on_date date, account_rk bigint, currency_rk bigint, balance_out {MONEY}", None),
    "ds.md_exchange_rate_d": (
        "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource decimal(14,8)",
        None,
    ),
    "ds.md_ledger_account_s": (
        "chapter string, chapter_name string, section_number int, section_name string, "
        "subsection_name string, ledger1_account int, ledger1_account_name string, ledger_account int, "
        "ledger_account_name string, characteristic string, start_date date, end_date date",
        None,
    ),
    "ds.md_currency_d": (
        "currency_rk bigint, data_actual_date date, data_actual_end_date date, currency_code string, "
        "code_iso_char string, currency_name string",
        None,
    ),
    "ds.ft_posting_quarantine": (
        f"credit_account_rk bigint, debet_account_rk bigint, credit_amount {MONEY}, "
        f"debet_amount {MONEY}, issue string, oper_date date",
        "oper_date",
    ),
    "dm.dm_account_turnover_f": (
        f"account_rk bigint, credit_amount {MONEY}, credit_amount_rub {MONEY}, debet_amount {MONEY}, "
        f"debet_amount_rub {MONEY}, on_date date",
        "on_date",
    ),
    "dm.dm_account_balance_f": (
        f"account_rk bigint, balance_out {MONEY}, balance_out_rub {MONEY}, on_date date",
        "on_date",
    ),
    "dm.dm_f101_round_f": (
        "to_date date, chapter string, ledger_account string, characteristic string, "
        + ", ".join(
            f"{m}_{s} {MONEY}"
            for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")
            for s in ("rub", "val", "total")
        )
        + ", from_date date",
        "from_date",
    ),
    # Delivered lines that a load set aside, as they came.
    "ds.rejected_lines": (
        "feed string, file_name string, line_no bigint, line binary, bad_columns string, run_id string",
        None,
    ),
    # The account history without overlaps and repeats.
    "ds.md_account_history": (
        "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
        "char_type string, currency_rk bigint, currency_code string",
        None,
    ),
    # What keyed loads inserted or overwrote, value by value.
    "logs.value_changes": (
        "table_name string, key_id bigint, key_day date, change string, column_name string, "
        "old_value string, new_value string, run_id string",
        None,
    ),
    "logs.etl_logs": (
        "event_timestamp timestamp, event_type string, table_name string, rows_processed bigint, "
        "details string, slice_date date, run_id string",
        None,
    ),
}
# The editable report copy has the report's schema.
TABLES["dm.dm_f101_round_f_v2"] = (TABLES["dm.dm_f101_round_f"][0], None)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    """Run a write under another value of a session setting and restore it afterwards."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def overwrite_mode(spark: SparkSession, mode: str):
    """Run a write under ``spark.sql.sources.partitionOverwriteMode = mode``.

    ``insertInto`` takes the mode from the session of the written rows (a stream's batches
    have their own), not from writer options.
    """
    return _setting(spark, "spark.sql.sources.partitionOverwriteMode", mode)


def open_slices(spark: SparkSession, slices: int):
    """Let each task write up to ``slices`` slices side by side; with 0 it sorts its rows."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(slices))


class LedgerStore:
    """A set of ledger tables under ``root``, registered in the session's catalog.

    ``prefix`` makes the database names of one store unique within a session.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.run_id = uuid.uuid4().hex
        for layer in ("ds", "dm", "logs"):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {prefix}{layer} LOCATION '{self.root}/{layer}'"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "LedgerStore":
        """A new, empty store in a fresh folder under the session's checkpoint root."""
        tag = uuid.uuid4().hex[:10]
        return cls(spark, new_run_folder(spark, "ledger-store"), prefix=f"lw{tag}_")

    # -- naming and schema -------------------------------------------------------
    def name(self, table: str) -> str:
        layer, short = table.split(".")
        return f"{self.prefix}{layer}.{short}"

    def columns(self, table: str) -> list[str]:
        return [c for c, _ in schema_columns(TABLES[table][0])]

    def ensure(self, table: str) -> None:
        schema, part = TABLES[table]
        partitioned = f" PARTITIONED BY ({part})" if part else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schema}) USING parquet "
            f"OPTIONS (compression '{COMPRESSION}'){partitioned}"
        )

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        self.ensure(table)
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        types = dict(schema_columns(TABLES[table][0]))
        return df.select(
            *[
                (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                for c, t in types.items()
            ]
        )

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` in the checkpoint folder, cutting its lineage."""
        return df.checkpoint(eager=True)

    # -- writes ----------------------------------------------------------------
    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the whole table (a full reload); no rows leaves it empty."""
        self.ensure(table)
        _, part = TABLES[table]
        rows = self._aligned(table, df)
        if part:
            rows = rows.hint("rebalance", part)
        with overwrite_mode(self.spark, "static"):
            rows.write.insertInto(self.name(table), overwrite=True)

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows as they are, duplicates kept."""
        self.ensure(table)
        self._aligned(table, df).write.insertInto(self.name(table), overwrite=False)

    def replace_present(self, table: str, df: DataFrame) -> None:
        """Replace the slices that ``df`` has rows for; writing the same rows again
        changes nothing."""
        self.ensure(table)
        rows = self._aligned(table, df).hint("rebalance", *TABLES[table][1].split(", "))
        with overwrite_mode(df.sparkSession, "dynamic"):
            rows.write.insertInto(self.name(table), overwrite=True)

    def replace_slices(
        self, table: str, df: DataFrame, slices: Iterable[dt.date], laid_out: bool = False
    ) -> dict[dt.date, int]:
        """Replace the given slices with ``df``'s rows; other slices stay untouched.

        Requested slices without rows are cleared.  Returns the rows now in each slice.
        ``laid_out`` says that tasks of ``df`` hold few slices each already: rows are then
        written where they are, neither moved nor sorted.
        """
        self.ensure(table)
        _, part = TABLES[table]
        slices = sorted(set(slices))
        # Rebalance on the slice column: few files per slice, and AQE splits a heavy
        # slice over several tasks instead of funnelling it through one.  Which slices get
        # rows is observed as one bit for each, at its day's remainder by ``width``.
        written = Observation(f"slices-{uuid.uuid4().hex}")
        rows = self._aligned(table, df).where(F.col(part).isin(slices))
        if not laid_out:
            rows = rows.hint("rebalance", part)
        place = lambda width: [(sl - slices[0]).days % width for sl in slices]
        width = next(n for n in range(max(len(slices), 1), _BITS + 1) if len(set(place(n))) == len(slices))
        if slices:
            bit = F.pmod(F.datediff(F.col(part), F.lit(slices[0])), F.lit(width))
            rows = rows.observe(written, F.bitmap_construct_agg(bit).alias("slices"))
        with overwrite_mode(df.sparkSession, "dynamic"), open_slices(df.sparkSession, OPEN_SLICES if laid_out else 0):
            rows.write.insertInto(self.name(table), overwrite=True)
        bits = int.from_bytes(written.get["slices"] or b"", "little") if slices else 0
        filled = [sl for sl, bit in zip(slices, place(width), strict=True) if bits >> bit & 1]
        counts = dict.fromkeys(slices, 0) | self.slice_counts(table, filled)
        # Dynamic overwrite leaves slices without new rows as they were: clear them.
        empty = [sl for sl in slices if counts[sl] == 0]
        if empty:
            types = dict(schema_columns(TABLES[table][0]))
            nulls = ", ".join(f"CAST(NULL AS {types[c]})" for c in self.columns(table) if c != part)
            for sl in empty:
                with overwrite_mode(self.spark, "static"):
                    self.spark.sql(
                        f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({part} = DATE'{sl.isoformat()}') "
                        f"SELECT {nulls} WHERE false"
                    )
        return counts

    def slice_counts(self, table: str, slices: Iterable[dt.date]) -> dict[dt.date, int]:
        """Rows per slice, for the given slices (one small row per slice)."""
        _, part = TABLES[table]
        slices = sorted(set(slices))
        got = (
            self.read(table).where(F.col(part).isin(slices)).groupBy(part).count().collect()
        )
        return {r[0]: r[1] for r in got}

    # -- load log ----------------------------------------------------------------
    def log(
        self,
        table_name: str,
        event_type: str,
        rows_processed: int = 0,
        details: str | None = None,
        slices: dict[dt.date, int] | None = None,
        files: dict[str, int] | None = None,
    ) -> None:
        """Append log events: one row, or one per slice or file when those are given."""
        if files is not None:
            data = [(event_type, table_name, int(n), name, None) for name, n in sorted(files.items())]
        elif slices is None:
            data = [(event_type, table_name, int(rows_processed), details, None)]
        else:
            data = [(event_type, table_name, int(n), details, d) for d, n in sorted(slices.items())]
        events = self.spark.createDataFrame(
            data,
            "event_type string, table_name string, rows_processed bigint, details string, slice_date date",
        ).withColumn("event_timestamp", F.current_timestamp()).withColumn("run_id", F.lit(self.run_id))
        self.append("logs.etl_logs", events)

    def new_run(self) -> str:
        """Start a new run id; log rows carry the id of the run that wrote them."""
        self.run_id = uuid.uuid4().hex
        return self.run_id

    def log_rows(self, run_id: str | None = None) -> DataFrame:
        logs = self.read("logs.etl_logs")
        return logs if run_id is None else logs.where(F.col("run_id") == run_id)
