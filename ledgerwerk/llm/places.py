"""Rows of a table told apart by the file and row that hold them, so that repeated rows
and repeated or NULL ids stay separate and joins find the same row again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE = "struct<file: string, row: long>"


def with_places(docs: DataFrame, folder: str, stored: bool, name: str = "place") -> DataFrame:
    """The rows with their place in a column of the given name. Rows that aren't ``stored``
    are written to the folder first: only those read from Parquet files, with nothing but
    filters and changed columns since, have a place of their own."""
    if not stored:
        docs.write.parquet(f"{folder}/rows")
        docs = docs.sparkSession.read.parquet(f"{folder}/rows")
    held = docs.metadataColumn("_metadata")
    return docs.withColumn(name, F.struct(held["file_path"].alias("file"), held["row_index"].alias("row")))


def new_name(docs: DataFrame, name: str = "place") -> str:
    """The name, made longer until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The rows whose place isn't among ``dropped``, without the place column."""
    return docs.join(dropped, name, "left_anti").drop(name)
