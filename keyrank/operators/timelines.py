"""Operators that carry something along a time axis: the latest value of another series,
or a running total.

Both deal all rows into ranges of about equal size (see
:func:`keyrank.operators.ordering.range_pieces`), work within each range, and hand each
range what the ones before it ended with.  So no task holds a whole series, and one
series or one moment may hold most rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyrank.operators.ordering import range_pieces, range_positions


def as_of_join(points: DataFrame, reference: DataFrame, key: str, time: str, seq: str, value: str) -> DataFrame:
    """Each distinct row of ``points`` with ``ref_<time>`` and ``ref_<value>``: the latest
    row of ``reference`` for the same key that has a value and is not later.

    Of equally late reference rows the one with the largest ``seq`` counts.  Where there
    is none, or the point has no key or time, both columns are NULL and the row stays.
    Repeated rows count once on both sides.  Neither side is broadcast.
    """
    ref = F.struct(F.col(time).alias("t"), F.col(value).alias("v"))
    usable = F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(value).isNotNull()
    known = reference.where(usable).select(key, time, F.col(seq).alias("_seq"), ref.alias("_ref"), F.lit(False).alias("_asks")).distinct()
    asking = points.distinct().select("*", F.col(seq).alias("_seq"), F.lit(True).alias("_asks"))
    order = [time, "_asks", "_seq"]
    dealt = range_pieces(asking.unionByName(known, allowMissingColumns=True), [key, *order])

    latest = F.last("_ref", ignorenulls=True)
    before = Window.partitionBy(key, "_piece").orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, 0)
    ends = dealt.groupBy(key, "_piece").agg(F.max_by("_ref", F.when(~F.col("_asks"), F.struct(time, "_seq"))).alias("_ref"))
    earlier = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_piece", latest.over(earlier).alias("_carried")).where("_carried IS NOT NULL")
    found = F.coalesce("_found", "_carried")
    return (
        dealt.withColumn("_found", latest.over(before))
        .where("_asks")
        .join(carried, [key, "_piece"], "left")
        .select(*points.columns, found["t"].alias(f"ref_{time}"), found["v"].alias(f"ref_{value}"))
    )


def running_total(df: DataFrame, order: str, value: str, total: str) -> DataFrame:
    """``df`` with ``total``: the sum of ``value`` over all rows up to each one in
    ``order``, which must be distinct and not NULL."""
    dealt = range_pieces(df, [order])
    within = Window.partitionBy("_piece").orderBy(order)
    # One row per piece, so this small window may run in one task.
    sums = dealt.groupBy("_piece").agg(F.sum(value).alias("_sum"))
    before = F.sum("_sum").over(Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.select("_piece", F.coalesce(before, F.lit(0)).alias("_before"))
    return dealt.withColumn("_here", F.sum(value).over(within)).join(offsets, "_piece").select(*df.columns, (F.col("_here") + F.col("_before")).alias(total))


def silent_series(df: DataFrame, key: str, time: str, gap: int = 3600) -> DataFrame:
    """How many series are silent from each ``time`` on: one row per time at which
    ``n_silent`` changes.

    Where two consecutive times of a series lie more than ``gap`` apart, it is silent from
    ``gap`` after the first one until the second.  Each silence is a step up and a step
    down; the running total of all steps is the number of silent series, so no interval
    is ever compared with another.  Rows without key or time are left out.
    """
    times = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(key, F.col(time).cast("long").alias(time)).distinct()
    follows = range_positions(times, [key], [time], carry=[time]).where(F.col(time) - F.col(f"prev_{time}") > gap)
    up = F.struct((F.col(f"prev_{time}") + gap).alias(time), F.lit(1).alias("step"))
    down = F.struct(F.col(time), F.lit(-1).alias("step"))
    steps = follows.select(F.inline(F.array(up, down))).groupBy(time).agg(F.sum("step").alias("_step")).where("_step != 0")
    return running_total(steps, time, "_step", "n_silent").select(time, "n_silent")
