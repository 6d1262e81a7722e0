"""Delivered feed files read straight from storage, as raw numbered lines.

The result has the shape the feed parser takes: ``feed, file_name, line_no, line``
(``line`` holds the original bytes, so windows-1251 files decode correctly later).

Files are read as splittable text: a large file is spread over many tasks.  Lines are
numbered without gathering a file into one task or moving its lines: a task reads the lines
of a split one after the other, so a line's number follows from its position within the
split and from the line counts of the file's earlier splits, one small row per split.  Blank
lines are lines like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from ..plans.scratch import checkpoint_root


def feed_of(file_name: F.Column) -> F.Column:
    """The feed a delivered file belongs to, from its name: the longest known feed name
    it starts with (``ft_posting_f_20180301.csv`` belongs to ``ft_posting_f``)."""
    from .feeds import FEEDS

    out = F.lit(None).cast("string")
    for name in sorted(FEEDS, key=len):
        out = F.when(file_name.startswith(name), F.lit(name)).otherwise(out)
    return out


def raw_lines(text: DataFrame) -> DataFrame:
    """Lines of a text source (batch or stream) with the file and split they come from.
    Lines end with a line feed alone, so their bytes pass through unchanged."""
    return text.select(
        F.col("value").cast("binary").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
    )


def numbered_lines(raw: DataFrame, feed: str | None = None) -> DataFrame:
    """``feed, file_name, line_no, line`` of whole files read by :func:`raw_lines`.

    Positions are staged with the lines, so numbers stay the same when a task is repeated."""
    checkpoint_root(raw.sparkSession)
    placed = raw.select("*", F.monotonically_increasing_id().alias("pos")).checkpoint()
    splits = placed.groupBy("file_path", "split").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("offset"))
    file_name = F.regexp_extract("file_path", r"([^/]+)$", 1)
    return placed.join(broadcast_if_small(offsets), ["file_path", "split"]).select(
        (F.lit(feed) if feed is not None else feed_of(file_name)).alias("feed"),
        file_name.alias("file_name"),
        (F.col("pos") + F.col("offset") + 1).alias("line_no"),
        "line",
    )


def read_feed_files(spark: SparkSession, path: str, feed: str | None = None) -> DataFrame:
    """Lines of the ``;``-separated files under ``path``.

    With ``feed`` given, every file belongs to it; otherwise each file's feed comes from
    its name (see :func:`feed_of`).  ``file_name`` is the file's base name.
    """
    return numbered_lines(raw_lines(spark.read.option("lineSep", "\n").text(path)), feed)
