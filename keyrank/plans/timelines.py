"""Queries that follow the series of ``series_points`` along the time axis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyrank.operators import timelines
from keyrank.sources.tables import read_table


def series_asof_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point of ``hot_series_points`` with the latest value its series had in
    ``series_points`` up to then."""
    columns = ["point_id", "series_key", "t", "v"]
    points, reference = (read_table(spark, tables_dir, name).select(*columns) for name in ("hot_series_points", "series_points"))
    return timelines.as_of_join(points, reference, "series_key", "t", "point_id", "v")


SERIES_ASOF_JOIN_SQL = """
WITH points AS (SELECT DISTINCT point_id, series_key, t, v FROM hot_series_points),
reference AS (
    SELECT series_key, t, arg_max(v, point_id) AS v FROM series_points
    WHERE series_key IS NOT NULL AND t IS NOT NULL AND v IS NOT NULL GROUP BY series_key, t
)
SELECT p.point_id, p.series_key, p.t, p.v, r.t AS ref_t, r.v AS ref_v
FROM points p ASOF LEFT JOIN reference r ON p.series_key = r.series_key AND p.t >= r.t
"""


def silent_series_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of series that have been silent for over an hour, at each change."""
    return timelines.silent_series(read_table(spark, tables_dir, "series_points"), "series_key", "t")


SILENT_SERIES_COUNT_SQL = """
WITH times AS (SELECT DISTINCT series_key, t::BIGINT AS t FROM series_points WHERE series_key IS NOT NULL AND t IS NOT NULL),
silences AS (SELECT lag(t) OVER (PARTITION BY series_key ORDER BY t) + 3600 AS first, t AS beyond FROM times),
steps AS (
    SELECT t, sum(step) AS step
    FROM (SELECT first AS t, 1 AS step FROM silences WHERE first < beyond UNION ALL SELECT beyond, -1 FROM silences WHERE first < beyond)
    GROUP BY t HAVING sum(step) <> 0
)
SELECT t, CAST(sum(step) OVER (ORDER BY t) AS BIGINT) AS n_silent FROM steps
"""
