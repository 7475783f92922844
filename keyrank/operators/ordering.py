"""Positions within ordered groups, without sending a whole group to one task.

``row_number()`` over a window partitioned by key sorts every row of a key in
a single task, so one hot key holding a large share of the data would stall
the job.  :func:`ordered_positions` instead cuts each group into ordered
*pieces* (a coarse prefix of the sort order, such as a range partition or a
file block), numbers the rows of each piece with a window, and adds the piece's
offset: the number of rows in earlier pieces of the same group.  The offsets
come from a per-piece count table that is far smaller than the data and is
cumulated with a second, small window.  The big side is shuffled once, on
``(group, piece)``, and the join with the offsets reuses that partitioning.

The same scheme also carries the previous row's values across piece
boundaries, for lag-style differences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrank.session import write_once


def ordered_positions(
    df: DataFrame,
    groups: Sequence[str],
    pieces: Sequence[str],
    order: Sequence[str],
    pos: str = "pos",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Number rows 1, 2, ... within each group of ``groups``.

    Rows are ordered by ``pieces`` then ``order``, all ascending.  The columns
    of ``groups``, ``pieces`` and ``order`` must be non-null (encode nullable
    values first, for instance as an ``isnotnull`` flag plus a filled value).
    ``pieces`` must be a coarse prefix of the order, so that every row of an
    earlier piece sorts before every row of a later one.

    For each column ``c`` in ``carry`` a column ``prev_c`` holds its value on
    the previous row of the group (NULL on the first row).
    """
    groups, pieces, order = list(groups), list(pieces), list(order)
    piece_cols = groups + pieces
    within = Window.partitionBy(*piece_cols).orderBy(*order)
    running = F.row_number().over(within)
    if not pieces:
        out = df.withColumn(pos, running.cast("long"))
        for c in carry:
            out = out.withColumn(f"prev_{c}", F.lag(c).over(within))
        return out
    numbered = df.withColumn("_rn", running)
    for c in carry:
        numbered = numbered.withColumn(f"_lag_{c}", F.lag(c).over(within))

    # Piece sizes and last values: a partial aggregate over the input, whose
    # shuffle carries one row per piece and task.
    aggs: list[Column] = [F.count(F.lit(1)).alias("_n")]
    if carry:
        aggs.append(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    sizes = df.groupBy(*piece_cols).agg(*aggs)

    across = Window.partitionBy(*groups).orderBy(*pieces) if groups else Window.orderBy(*pieces)
    offset_cols: list[Column] = [
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    ]
    if carry:
        offset_cols.append(F.lag("_last").over(across).alias("_prev_last"))
    offsets = sizes.select(*piece_cols, *offset_cols)

    out = numbered.join(offsets, on=piece_cols, how="inner")
    out = out.withColumn(pos, (F.col("_rn") + F.col("_off")).cast("long"))
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_rn") == 1, F.col("_prev_last").getField(c)).otherwise(F.col(f"_lag_{c}")),
        )
    drop = ["_rn", "_off"] + [f"_lag_{c}" for c in carry] + (["_prev_last"] if carry else [])
    return out.drop(*drop)


def range_pieces(df: DataFrame, order: Sequence[str], least_parts: int = 1) -> DataFrame:
    """``df`` dealt into pieces of about equal size along ``order``, their number in
    the column ``_piece`` and a running id in ``_tie``.

    The id breaks ties, so neither one time shared by most rows nor one row copied
    many times makes a piece larger than others.  Range bounds come from a sample
    that differs between runs of a plan, so the result is written once and all
    later steps read it.  There are as many pieces as shuffle partitions, and at
    least ``least_parts``."""
    parts = max(least_parts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(parts, *order, "_tie")
    return write_once(dealt.withColumn("_piece", F.spark_partition_id()), "range-pieces")


def range_positions(df: DataFrame, groups: Sequence[str], order: Sequence[str], pos: str = "pos", carry: Sequence[str] = ()) -> DataFrame:
    """:func:`ordered_positions` over pieces of about equal size, whatever the sizes of
    the groups.  One plan serves every input."""
    pieces = range_pieces(df, [*groups, *order])
    return ordered_positions(pieces, groups, ["_piece"], [*order, "_tie"], pos, carry).drop("_piece", "_tie")


def nullable_key(value: Column, fill: object, name: str) -> list[Column]:
    """Two non-null columns that group and sort like the nullable ``value``,
    with NULL first: an ``isnotnull`` flag and the value with NULL replaced by
    ``fill``.  Equi-joins on them match NULL with NULL."""
    return [value.isNotNull().alias(f"{name}_nn"), F.coalesce(value, F.lit(fill)).alias(f"{name}_v")]
