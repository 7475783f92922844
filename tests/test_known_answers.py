"""Series and item summaries over small tables whose answers were worked out by hand.

The rows are made up: they hold repeated rows, NULLs, ties and a late arrival."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyrank.plans import items, points
from keyrank.streaming.sources import ITEM_SCHEMA, POINT_SCHEMA

START = 1_793_491_200  # 2026-11-01 00:00 UTC

# point id, key, time, value, seconds between time and arrival
POINTS = [
    (1, "a", 0, 5, 1),
    (2, "a", 3600, 5, 3600),
    (3, "a", 10_000, 9, 3601),
    (3, "a", 10_000, 9, 3601),
    (4, "a", 10_000, None, 2),
    (5, "b", 50, 1, 9000),
    (6, None, 60, 8, 5000),
    (7, "b", None, 4, 0),
]


@pytest.fixture(scope="module")
def folder(spark, scratch):
    path = os.path.join(scratch, "known")
    rows = spark.createDataFrame([(*p[:4], None) for p in POINTS], POINT_SCHEMA).drop("arrived_at")
    delays = spark.createDataFrame([(p[0], p[4]) for p in POINTS], "point_id long, delay int").distinct()
    landed = rows.join(delays, "point_id").withColumn("arrived_at", F.timestamp_seconds(F.lit(START) + F.coalesce("t", F.lit(0)) + F.col("delay")))
    landed.drop("delay").write.parquet(f"{path}/series_points.parquet")
    records = [(1, "x", 5, "c"), (1, "x", 5, "c"), (2, "x", 5, "c"), (3, "y", 10, "c"), (4, "z", 11, "c"), (5, None, 99, "c"), (6, "x", None, "c"), (7, "w", -1, None)]
    items_df = spark.createDataFrame([(*r, 0, None) for r in records], ITEM_SCHEMA).withColumn("recorded_at", F.timestamp_seconds(F.lit(START)))
    items_df.write.parquet(f"{path}/hot_item_weights.parquet")
    return path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_key_sizes(spark, folder):
    got = points.series_key_sizes_top(spark, folder).orderBy("rnk").collect()
    assert [(r.rnk, r.series_key, r.n) for r in got] == [(1, "a", 4), (2, "b", 2)]
    assert [round(r.share, 6) for r in got] == [0.666667, 0.333333]


def test_late_points(spark, folder):
    assert _rows(points.late_points_report(spark, folder)) == [("a", 1, 3601), ("b", 1, 9000), (None, 1, 5000)]


def test_peak_values(spark, folder):
    assert _rows(points.series_peak_values(spark, folder)) == [
        ("a", 1, 9, 10_000, 3), ("a", 2, 5, 3600, 2), ("b", 1, 4, None, 7), ("b", 2, 1, 50, 5),
    ]


def test_gaps(spark, folder):
    assert _rows(points.series_gap_report(spark, folder)) == [("a", 4, 1, 6400), ("b", 1, 0, None)]


def test_moving_average_leaves_out_the_value_an_hour_before(spark, folder):
    assert _rows(points.series_moving_average(spark, folder)) == [("a", 0, 1, 5.0), ("a", 10_000, 1, 9.0), ("a", 3600, 1, 5.0), ("b", 50, 1, 1.0)]


def test_item_totals_count_copies_once_and_break_ties_by_id(spark, folder):
    assert _rows(items.item_totals_top(spark, folder)) == [("c", 1, "z", 11, 1), ("c", 2, "x", 10, 2), ("c", 3, "y", 10, 1), (None, 1, "w", -1, 1)]
