"""Operators on keyed time series: grouping, the secondary sort, and per-key
summaries.

Input is any DataFrame of points with a key, a time, values and a sequence
column (a unique point id that stands in for input order).  Keys compare
exactly, and a NULL key forms its own group.  The secondary sort orders each
key's points by time ascending, NULL time first, with equal times kept in
sequence order (a stable sort on time only: values never break ties).

Rows that are equal in the sequence column are redelivered copies; summaries
that count each point once deduplicate with ``distinct()`` on the projected
columns, a plain hash aggregate whose shuffle spreads a hot key over all
tasks because the point id is part of the hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrank.operators.ordering import nullable_key, ordered_positions, range_pieces, range_positions

def group_values(df: DataFrame, key: str, values: Sequence[str], points: str = "points", n: str = "n") -> DataFrame:
    """One row per key: ``n`` rows and ``points``, an unordered list of one
    struct of ``values`` per row, duplicates and NULLs kept.  The partial
    aggregate builds per-partition lists before the shuffle."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(n),
        F.collect_list(F.struct(*[F.col(v) for v in values])).alias(points),
    )


def secondary_sort(df: DataFrame, key: str, time: str, seq: str, values: Sequence[str], points: str = "points") -> DataFrame:
    """One row per key with ``points``: an array of ``struct(time, *values)`` in
    ascending time, NULL time first, equal times in ``seq`` order.

    The array holds the whole key, so for very large keys the one-row-per-point
    form :func:`secondary_sort_rows` is the one to use.
    """
    t = F.col(time)
    elem = F.struct(
        t.isNotNull().alias("_tn"),
        F.coalesce(t, F.lit(0)).alias("_t0"),
        F.col(seq).alias("_seq"),
        F.struct(t.alias(time), *[F.col(v) for v in values]).alias("_p"),
    )
    keyed = df.select(*nullable_key(F.col(key), "", "_k"), elem.alias("_e"))
    ordered = F.array_sort(F.collect_list("_e"))
    grouped = keyed.groupBy("_k_nn", "_k_v").agg(F.transform(ordered, lambda x: x["_p"]).alias(points))
    return grouped.select(F.when(F.col("_k_nn"), F.col("_k_v")).alias(key), points)


def secondary_sort_rows(df: DataFrame, key: str, time: str, seq: str, pos: str = "pos") -> DataFrame:
    """The secondary sort as one row per point with its 1-based position
    ``pos`` within its key.

    The rows are dealt into ranges of about equal size and numbered there (see
    :func:`keyrank.operators.ordering.range_positions`), so no task sorts more than
    others, even if one key, one time or one copied point makes up most rows.
    """
    keyed = df.select("*", *nullable_key(F.col(key), "", "_k"), *nullable_key(F.col(time), 0, "_t"))
    out = range_positions(keyed, ["_k_nn", "_k_v"], ["_t_nn", "_t_v", seq], pos)
    return out.withColumn(pos, F.col(pos).cast("int")).select(*df.columns, pos)


def secondary_sort_pieces(df: DataFrame, key: str, time: str, seq: str, least_parts: int = 24) -> DataFrame:
    """:func:`secondary_sort_rows` with a BIGINT ``pos`` and the column ``piece``: which
    part of its key, numbered from 1 in time order, a row was sorted in.  A part holds
    about one in ``least_parts`` of all rows at most."""
    keyed = df.select("*", *nullable_key(F.col(key), "", "_k"), *nullable_key(F.col(time), 0, "_t"))
    groups, order = ["_k_nn", "_k_v"], ["_t_nn", "_t_v", seq]
    dealt = range_pieces(keyed, [*groups, *order], least_parts)
    parts = dealt.select(*groups, "_piece").distinct()
    parts = parts.withColumn("piece", F.row_number().over(Window.partitionBy(*groups).orderBy("_piece")))
    numbered = ordered_positions(dealt, groups, ["_piece"], [*order, "_tie"])
    return numbered.join(parts, [*groups, "_piece"]).select(*df.columns, "pos", "piece")


def distinct_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project ``columns`` (which must include the point id) and keep one row
    per point; copies of a point are identical rows."""
    return df.select(*columns).distinct()


def first_last(df: DataFrame, key: str, time: str, seq: str, value: str) -> DataFrame:
    """Per non-NULL key: ``n`` distinct points, and the first and last points in
    time order (ties by ``seq``); points without a time count in ``n`` only."""
    pts = distinct_points(df.where(F.col(key).isNotNull()), [key, seq, time, value])
    timed = F.when(F.col(time).isNotNull(), F.struct(F.col(time).alias("t"), F.col(seq).alias("s"), F.col(value).alias("v")))
    agg = pts.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min(timed).alias("_f"), F.max(timed).alias("_l"))
    return agg.select(
        key,
        "n",
        F.col("_f.t").alias("first_t"),
        F.col("_f.v").alias("first_v"),
        F.col("_l.t").alias("last_t"),
        F.col("_l.v").alias("last_v"),
    )


def consecutive_deltas(df: DataFrame, key: str, time: str, seq: str, value: str) -> DataFrame:
    """Each distinct point with a key and a time, numbered ``pos`` within its
    key in (time, seq) order, with ``dt`` and ``dv``: the change in time and
    value since the previous point, as BIGINT (NULL at ``pos`` 1).  Rows are
    dealt out as in :func:`secondary_sort_rows`."""
    timed = df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    pts = distinct_points(timed, [key, seq, time, value])
    out = range_positions(pts, [key], [time, seq], carry=[time, value])
    return out.select(
        key,
        F.col("pos").cast("int").alias("pos"),
        seq,
        time,
        value,
        (F.col(time).cast("long") - F.col(f"prev_{time}").cast("long")).alias("dt"),
        (F.col(value).cast("long") - F.col(f"prev_{value}").cast("long")).alias("dv"),
    )


def tied_times(df: DataFrame, key: str, time: str, seq: str, value: str) -> DataFrame:
    """Each (key, time) held by at least two distinct points: ``n`` points and
    ``vs``, their values in ``seq`` order.  Copies collapse in the set."""
    pts = df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    agg = pts.groupBy(key, time).agg(F.array_sort(F.collect_set(F.struct(F.col(seq), F.col(value)))).alias("_pv"))
    return agg.where(F.size("_pv") >= 2).select(
        key, time, F.size("_pv").cast("long").alias("n"), F.transform("_pv", lambda x: x[value]).alias("vs")
    )


def time_buckets(df: DataFrame, key: str, time: str, seq: str, value: str, width: int = 3600) -> DataFrame:
    """Per (key, bucket of ``width`` time units): distinct points ``n``, points
    with a value ``n_v``, and min, max and BIGINT sum of the values."""
    pts = distinct_points(df.where(F.col(key).isNotNull() & F.col(time).isNotNull()), [key, seq, time, value])
    bucket = (F.floor(F.col(time) / F.lit(width)) * F.lit(width)).cast("long")
    return (
        pts.withColumn("bucket_start", bucket)
        .groupBy(key, "bucket_start")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(value).alias("n_v"),
            F.min(value).alias("min_v"),
            F.max(value).alias("max_v"),
            F.sum(F.col(value).cast("long")).alias("sum_v"),
        )
    )


def key_sizes_top(df: DataFrame, key: str, seq: str, n: int = 20) -> DataFrame:
    """The ``n`` keys with the most distinct points (ties by key), with their
    share of all points: a skew report to read before sorting."""
    sizes = distinct_points(df.where(F.col(key).isNotNull()), [key, seq]).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = sizes.select(F.sum("n")).scalar()
    top = sizes.orderBy(F.desc("n"), F.asc(key)).limit(n)
    rank = Window.orderBy(F.desc("n"), F.asc(key))
    return top.select(
        F.row_number().over(rank).alias("rnk"),
        key,
        "n",
        (F.col("n") / total).cast("double").alias("share"),
    )


def late_points(df: DataFrame, key: str, time: str, seq: str, arrived: str, epoch: str, late_after_s: int = 3600) -> DataFrame:
    """Per key, points that arrived more than ``late_after_s`` seconds after
    their own time (``epoch`` plus ``time`` seconds): ``n_late`` and the worst
    delay ``max_delay_s`` in whole seconds, rounded down."""
    epoch_us = F.unix_micros(F.lit(epoch).cast("timestamp"))
    delay_us = F.unix_micros(F.col(arrived)) - epoch_us - F.col(time).cast("long") * F.lit(1_000_000)
    late = (
        df.where(F.col(time).isNotNull())
        .select(key, seq, delay_us.alias("_delay"))
        .where(F.col("_delay") > F.lit(late_after_s * 1_000_000))
        .distinct()
    )
    return late.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_late"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
    )


def gap_report(df: DataFrame, key: str, time: str, seq: str, value: str, min_gap: int = 3600) -> DataFrame:
    """Per key with a time: ``n`` distinct timed points, ``n_gaps`` gaps between
    consecutive points longer than ``min_gap`` time units, and ``max_gap``, the
    longest gap (NULL for a single point): where a series went silent."""
    deltas = consecutive_deltas(df, key, time, seq, value)
    return deltas.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("dt") > F.lit(min_gap), True)).alias("n_gaps"),
        F.max("dt").alias("max_gap"),
    )


def moving_average(df: DataFrame, key: str, time: str, value: str, window: int, block: int = 86_400) -> DataFrame:
    """At every time a key has a value, the number ``n`` and the mean ``mean_<value>`` of
    its values later than ``window`` before that time and not later than it.

    Points sharing a time count each and are summed up before the shuffle.  Time is cut
    into blocks, each seeing the end of the one before it, so a long series is averaged
    by many tasks.  Rows without a key, time or value are left out.  ``block`` must be
    at least ``window``.
    """
    if block < window:
        raise ValueError("block must be at least window")
    sums = (
        df.where(F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(value).isNotNull())
        .groupBy(key, time)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(value).cast("long")).alias("_sum"))
    )
    at = F.col(time).cast("long")
    own = F.floor(at / F.lit(block))
    seen_by = F.when(F.pmod(at, F.lit(block)) > block - window, F.array(own, own + 1)).otherwise(F.array(own))
    spread = sums.select("*", own.alias("_own"), F.explode(seen_by).alias("_block"))
    recent = Window.partitionBy(key, "_block").orderBy(at).rangeBetween(1 - window, 0)
    return (
        spread.select("*", F.sum("_n").over(recent).alias("n"), F.sum("_sum").over(recent).alias("_total"))
        .where("_own = _block")
        .select(key, time, "n", (F.col("_total") / F.col("n")).alias(f"mean_{value}"))
    )
