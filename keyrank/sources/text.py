"""Text folders: one row per line in, one line per row out.

:func:`read_lines` keeps each line's file and 1-based position.  Spark reads a
large file as several splits in parallel; the position is rebuilt from the
split's start offset and the order of lines inside the split, with the
per-split offsets cumulated in a small table, so no file is funnelled through one task.

:func:`write_lines` writes rows in a requested order: a global sort
range-partitions the rows, and Spark names the part files in partition order,
so reading the files in name order gives the lines in order.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _root_path(path: str) -> str:
    """The folder's path without scheme and authority, as it appears inside
    ``_metadata.file_path``."""
    parsed = urlparse(path)
    if parsed.scheme and len(parsed.scheme) > 1:
        return parsed.path.rstrip("/")
    return os.path.abspath(path).rstrip("/")


def relative_name(path: str) -> Column:
    """The name, relative to ``path``, of the file that a row was read from."""
    root = _root_path(path) + "/"
    # The metadata path is percent-encoded; keep literal '+' out of form decoding.
    file_col = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return file_col.substr(F.locate(root, file_col) + F.lit(len(root)), F.lit(1 << 30))


def locate_lines(text: DataFrame, path: str) -> DataFrame:
    """The lines that ``text`` reads from the files below ``path``, with ``file_name``
    relative to it and the offset ``_block`` of the split each was read in.  Works on
    batch and streaming readers."""
    return text.select(
        relative_name(path).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def _numbered(located: DataFrame, groups: list[str], pieces: list[str], pos: str) -> DataFrame:
    """Number located lines within ``groups``, ordered by ``pieces`` and then as read.

    One task reads a split from its first line to its last, so running ids have no gaps
    there.  A line's number is its id, shifted by where the split's ids begin and by the
    lines of earlier splits; only the small table of splits is grouped and sorted."""
    rows, split = located.withColumn("_ord", F.monotonically_increasing_id()), [*groups, *pieces]
    sizes = rows.groupBy(*split).agg(F.min("_ord").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy(*pieces).rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1
    return rows.join(F.broadcast(sizes.select(*split, shift.alias("_shift"))), split).withColumn(pos, F.col("_ord") + F.col("_shift"))


def number_lines(located: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` (1-based within the file) and ``line`` of located lines."""
    return _numbered(located, ["file_name"], ["_block"], "line_no").select("file_name", "line_no", "line")


def read_lines(spark: SparkSession, path: str, numbering: str = "file") -> DataFrame:
    """Read every text file below ``path`` as one row per line.

    With ``numbering="file"`` the rows are ``file_name`` (relative to
    ``path``), ``line_no`` (1-based within the file) and ``line``.  With
    ``numbering="folder"`` they are ``file_name``, ``pos`` (1-based position
    when the files are read in name order and their lines concatenated) and
    ``line``.  LF, CR LF and CR all end a line, a missing final line break is
    accepted, and blank lines are kept verbatim.
    """
    located = locate_lines(spark.read.option("recursiveFileLookup", "true").text(path), path)
    if numbering == "file":
        return number_lines(located)
    if numbering == "folder":
        return _numbered(located, [], ["file_name", "_block"], "pos").select("file_name", "pos", "line")
    raise ValueError(f"numbering must be 'file' or 'folder', not {numbering!r}")


MOST_ORDERED_FILES = 100_000
"""Spark pads part numbers to five digits, so more files would not sort by name."""


def in_file_order(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """``df`` sorted so that the files written from it, read in name order, are in order.
    Beyond ``MOST_ORDERED_FILES`` shuffle partitions the files get larger instead of more."""
    parts = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MOST_ORDERED_FILES)
    return df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)


def write_lines(df: DataFrame, path: str, line: str = "line", order_by: Sequence[Column | str] = ()) -> None:
    """Write column ``line`` of ``df`` as LF-terminated text lines into the new
    folder ``path``.  With ``order_by``, the folder's files read in name order
    give the lines in that order."""
    out = in_file_order(df, order_by) if order_by else df
    out.select(F.col(line).cast("string")).write.mode("errorifexists").text(path)
