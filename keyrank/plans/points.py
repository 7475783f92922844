"""Queries over ``series_points``: typed time-series points landed by a stream.

Columns: ``point_id`` (a redelivered point repeats as an identical row),
``series_key`` (verbatim, nullable), ``t`` (seconds since 2026-11-01 00:00 UTC,
nullable), ``v`` (nullable) and ``arrived_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrank.operators import formatting, series, sketches
from keyrank.operators.ranking import top_n_per_group
from keyrank.session import write_once
from keyrank.sources.tables import read_table

TABLE = "series_points"

# Time origin of ``t``.
SERIES_EPOCH = "2026-11-01T00:00:00Z"


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def group_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All (t, v) points of each key, unordered, copies and NULLs kept."""
    pts = _points(spark, tables_dir).select("series_key", "t", "v")
    return series.group_values(pts, "series_key", ["t", "v"]).select("series_key", "n", "points")


def secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's points in ascending time, NULL first, equal times by point id."""
    pts = _points(spark, tables_dir).select("series_key", "t", "v", "point_id")
    return series.secondary_sort(pts, "series_key", "t", "point_id", ["v"])


SECONDARY_SORT_SQL = """
SELECT series_key, list(struct_pack(t := t, v := v) ORDER BY t ASC NULLS FIRST, point_id) AS points
FROM series_points GROUP BY series_key
"""


def secondary_sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secondary sort as one row per point with its 1-based ``pos``."""
    pts = _points(spark, tables_dir).select("series_key", "t", "v", "point_id")
    rows = series.secondary_sort_rows(pts, "series_key", "t", "point_id")
    return rows.select("series_key", "pos", "t", "v", "point_id")


SECONDARY_SORT_ROWS_SQL = """
SELECT series_key,
       CAST(row_number() OVER (PARTITION BY series_key ORDER BY t ASC NULLS FIRST, point_id) AS INTEGER) AS pos,
       t, v, point_id
FROM series_points
"""


def format_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored row as a ``key,t,v`` line."""
    pts = _points(spark, tables_dir)
    return pts.select("point_id", formatting.format_records(F.col("series_key"), F.col("t"), F.col("v")).alias("line"))


FORMAT_RECORDS_SQL = """
SELECT point_id,
       concat_ws(',', coalesce(series_key, ''), coalesce(CAST(t AS VARCHAR), ''), coalesce(CAST(v AS VARCHAR), '')) AS line
FROM series_points
"""


def format_series_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's sorted points as a text block ending in ``----``."""
    sorted_ = secondary_sort(spark, tables_dir)
    return sorted_.select(
        "series_key", formatting.format_series_blocks(F.col("series_key"), F.col("points"), "t", "v").alias("block")
    )


FORMAT_SERIES_BLOCKS_SQL = """
SELECT series_key,
       concat_ws(chr(10), coalesce(series_key, ''),
                 string_agg(coalesce(CAST(t AS VARCHAR), '') || ',' || coalesce(CAST(v AS VARCHAR), ''), chr(10)
                            ORDER BY t ASC NULLS FIRST, point_id),
                 '----') AS block
FROM series_points GROUP BY series_key
"""


def format_series_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's sorted points in the report form ``(key,{t=>v, ...})``."""
    sorted_ = secondary_sort(spark, tables_dir)
    return sorted_.select(
        "series_key", formatting.format_series_map(F.col("series_key"), F.col("points"), "t", "v").alias("line")
    )


FORMAT_SERIES_MAP_SQL = """
SELECT series_key,
       '(' || coalesce(series_key, '') || ',{' ||
       string_agg(coalesce(CAST(t AS VARCHAR), '') || '=>' || coalesce(CAST(v AS VARCHAR), ''), ', '
                  ORDER BY t ASC NULLS FIRST, point_id) || '})' AS line
FROM series_points GROUP BY series_key
"""


def series_first_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: distinct points and the first and last points in time order."""
    pts = _points(spark, tables_dir)
    return series.first_last(pts, "series_key", "t", "point_id", "v")


SERIES_FIRST_LAST_SQL = """
WITH p AS (SELECT DISTINCT series_key, point_id, t, v FROM series_points WHERE series_key IS NOT NULL)
SELECT series_key, count(*) AS n,
       arg_min_null(t, (t, point_id)) FILTER (WHERE t IS NOT NULL) AS first_t,
       arg_min_null(v, (t, point_id)) FILTER (WHERE t IS NOT NULL) AS first_v,
       arg_max_null(t, (t, point_id)) FILTER (WHERE t IS NOT NULL) AS last_t,
       arg_max_null(v, (t, point_id)) FILTER (WHERE t IS NOT NULL) AS last_v
FROM p GROUP BY series_key
"""


def series_consecutive_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct point in time order with the gap and change since the
    previous point of its key."""
    pts = _points(spark, tables_dir)
    return series.consecutive_deltas(pts, "series_key", "t", "point_id", "v").select(
        "series_key", "pos", "point_id", "t", "v", "dt", "dv"
    )


SERIES_CONSECUTIVE_DELTAS_SQL = """
WITH p AS (SELECT DISTINCT series_key, point_id, t, v FROM series_points
           WHERE series_key IS NOT NULL AND t IS NOT NULL)
SELECT series_key,
       CAST(row_number() OVER w AS INTEGER) AS pos, point_id, t, v,
       CAST(t AS BIGINT) - lag(CAST(t AS BIGINT)) OVER w AS dt,
       CAST(v AS BIGINT) - lag(CAST(v AS BIGINT)) OVER w AS dv
FROM p WINDOW w AS (PARTITION BY series_key ORDER BY t, point_id)
"""


def series_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: distinct timed points, gaps of more than an hour between
    consecutive points, and the longest gap in seconds."""
    pts = _points(spark, tables_dir)
    return series.gap_report(pts, "series_key", "t", "point_id", "v", min_gap=3600)


SERIES_GAP_REPORT_SQL = """
WITH p AS (SELECT DISTINCT series_key, point_id, t, v FROM series_points
           WHERE series_key IS NOT NULL AND t IS NOT NULL),
d AS (SELECT series_key, CAST(t AS BIGINT) - lag(CAST(t AS BIGINT)) OVER (PARTITION BY series_key ORDER BY t, point_id) AS dt
      FROM p)
SELECT series_key, count(*) AS n, count(*) FILTER (WHERE dt > 3600) AS n_gaps, max(dt) AS max_gap
FROM d GROUP BY series_key
"""


def series_tied_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times held by two or more distinct points of a key, values in point order."""
    pts = _points(spark, tables_dir)
    return series.tied_times(pts, "series_key", "t", "point_id", "v")


SERIES_TIED_TIMES_SQL = """
WITH p AS (SELECT DISTINCT series_key, point_id, t, v FROM series_points
           WHERE series_key IS NOT NULL AND t IS NOT NULL)
SELECT series_key, t, count(*) AS n, list(v ORDER BY point_id) AS vs
FROM p GROUP BY series_key, t HAVING count(*) >= 2
"""


def series_time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-key summaries: points, points with a value, min, max, sum."""
    pts = _points(spark, tables_dir)
    return series.time_buckets(pts, "series_key", "t", "point_id", "v", width=3600).select(
        "series_key", "bucket_start", "n", "n_v", "min_v", "max_v", "sum_v"
    )


SERIES_TIME_BUCKETS_SQL = """
WITH p AS (SELECT DISTINCT series_key, point_id, t, v FROM series_points
           WHERE series_key IS NOT NULL AND t IS NOT NULL)
SELECT series_key, CAST(floor(t / 3600) * 3600 AS BIGINT) AS bucket_start,
       count(*) AS n, count(v) AS n_v, min(v) AS min_v, max(v) AS max_v, sum(CAST(v AS BIGINT)) AS sum_v
FROM p GROUP BY 1, 2
"""


def series_key_sizes_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty keys with the most points and their share of all points."""
    pts = _points(spark, tables_dir)
    return series.key_sizes_top(pts, "series_key", "point_id", n=20)


SERIES_KEY_SIZES_TOP_SQL = """
WITH s AS (SELECT series_key, count(DISTINCT point_id) AS n FROM series_points
           WHERE series_key IS NOT NULL GROUP BY series_key)
SELECT CAST(row_number() OVER (ORDER BY n DESC, series_key) AS INTEGER) AS rnk, series_key, n,
       n / (SELECT sum(n) FROM s) AS share
FROM s ORDER BY n DESC, series_key LIMIT 20
"""


def late_points_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: points that arrived over an hour after their own time, and the
    worst delay in seconds."""
    pts = _points(spark, tables_dir)
    return series.late_points(pts, "series_key", "t", "point_id", "arrived_at", SERIES_EPOCH, late_after_s=3600)


LATE_POINTS_REPORT_SQL = """
WITH p AS (SELECT DISTINCT series_key, point_id,
                  epoch_us(arrived_at) - epoch_us(TIMESTAMPTZ '2026-11-01 00:00:00+00') - CAST(t AS BIGINT) * 1000000 AS d
           FROM series_points WHERE t IS NOT NULL)
SELECT series_key, count(*) AS n_late, CAST(floor(max(d) / 1000000) AS BIGINT) AS max_delay_s
FROM p WHERE d > 3600000000 GROUP BY series_key
"""


def series_peak_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, its ten largest distinct values with the time of the latest
    point reaching each."""
    pts = _points(spark, tables_dir).where(F.col("series_key").isNotNull()).select("series_key", "v", "t", "point_id")
    ranked = top_n_per_group(pts, "series_key", "v", "t", "point_id", n=10)
    return ranked.select("series_key", F.col("rnk").cast("int").alias("rnk"), "v", "t", "point_id")


SERIES_PEAK_VALUES_SQL = """
WITH d AS (SELECT series_key, v, arg_max_null(t, point_id) AS t, max(point_id) AS point_id
           FROM series_points WHERE series_key IS NOT NULL AND v IS NOT NULL GROUP BY series_key, v),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY series_key ORDER BY v DESC) AS INTEGER) AS rnk FROM d)
SELECT series_key, rnk, v, t, point_id FROM r WHERE rnk <= 10
"""


def approx_distinct_series_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct non-NULL keys (HyperLogLog++, 1% rsd)."""
    return sketches.approx_distinct(_points(spark, tables_dir), "series_key", rsd=0.01, name="n_keys")


def approx_heavy_series_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding at least 1% of the points, with their counts."""
    return sketches.heavy_hitters(_points(spark, tables_dir), "series_key", min_share=0.01, counters=1999)


APPROX_HEAVY_SERIES_KEYS_SQL = """
WITH c AS (SELECT series_key, count(*) AS n_est FROM series_points WHERE series_key IS NOT NULL GROUP BY series_key)
SELECT series_key, n_est FROM c WHERE n_est >= 0.01 * (SELECT sum(n_est) FROM c)
"""


def series_skew_split_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secondary sort of points dominated by one key, with the piece each row was
    sorted in.  The row count of every piece is written to a report beside it."""
    pts = read_table(spark, tables_dir, "hot_series_points").select("series_key", "t", "v", "point_id")
    rows = write_once(series.secondary_sort_pieces(pts, "series_key", "t", "point_id"), "split-sort")
    write_once(rows.groupBy("series_key", "piece").agg(F.count("*").alias("n")), "split-sort-report")
    return rows.select("series_key", "pos", "t", "v", "point_id", "piece")


SERIES_SKEW_SPLIT_POSITIONS_SQL = """
SELECT series_key, row_number() OVER (PARTITION BY series_key ORDER BY t ASC NULLS FIRST, point_id) AS pos, t, v, point_id
FROM hot_series_points
"""


def series_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series smoothed over the hour up to every time it has a value."""
    pts = _points(spark, tables_dir).select("point_id", "series_key", "t", "v").distinct()
    return series.moving_average(pts, "series_key", "t", "v", window=3600)


SERIES_MOVING_AVERAGE_SQL = """
WITH p AS (SELECT DISTINCT point_id, series_key, t, v FROM series_points
           WHERE series_key IS NOT NULL AND t IS NOT NULL AND v IS NOT NULL),
s AS (SELECT series_key, t, count(*) AS c, sum(CAST(v AS BIGINT)) AS s FROM p GROUP BY series_key, t)
SELECT series_key, t, CAST(sum(c) OVER w AS BIGINT) AS n, CAST(sum(s) OVER w AS DOUBLE) / sum(c) OVER w AS mean_v
FROM s WINDOW w AS (PARTITION BY series_key ORDER BY CAST(t AS BIGINT) RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW)
"""
