"""Compaction of landed files: no row is lost or doubled, whatever happens meanwhile."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyrank.session import new_run_dir
from keyrank.streaming import compaction
from keyrank.streaming.sources import POINT_SCHEMA


def _rows(spark, first, n):
    """Made-up points over three days, with a copy of every row that 10 divides."""
    ids = spark.range(first, first + n)
    df = ids.select(
        F.col("id").alias("point_id"),
        F.when(F.col("id") % 7 != 0, F.concat(F.lit("k"), F.col("id") % 5)).alias("series_key"),
        F.col("id").cast("int").alias("t"),
        F.lit(None).cast("int").alias("v"),
        F.timestamp_seconds(1_793_491_200 + (F.col("id") % 72) * 3600).alias("arrived_at"),
    )
    return df.union(df.where("point_id % 10 = 0"))


def _land(spark, table, first, n):
    _rows(spark, first, n).repartition(6).write.mode("append").parquet(f"{table}/landed")


def _content(df):
    return Counter(map(tuple, df.collect()))


def test_rows_stay_and_files_become_few(spark):
    table = new_run_dir(spark, "compaction")
    _land(spark, table, 0, 300)
    before = compaction.current_points(spark, table)
    compaction.compact(spark, table)
    assert _content(before) == _content(compaction.current_points(spark, table)) == _content(_rows(spark, 0, 300))
    assert len(compaction.replaced_files(spark, table)) == 6
    _land(spark, table, 300, 50)
    assert _content(compaction.current_points(spark, table)) == _content(_rows(spark, 0, 350))
    compaction.compact(spark, table, rows_per_file=60)
    compaction.compact(spark, table)  # nothing left to do
    report = compaction.files_per_day(spark, table).collect()
    assert sum(r.n for r in report) == 385 and len(report) == 3
    assert all(1 <= r.files_after <= -(-r.n // 60) < r.files_before == 12 for r in report)
    assert compaction.current_points(spark, table).columns == [c.split()[0] for c in POINT_SCHEMA.split(", ")]


@pytest.mark.parametrize("step", ["_write_days", "_publish"])
def test_a_stop_changes_nothing_and_the_next_run_finishes(spark, monkeypatch, step):
    table = new_run_dir(spark, "compaction")
    _land(spark, table, 0, 200)
    compaction.compact(spark, table)
    _land(spark, table, 200, 100)
    real = getattr(compaction, step)

    def stop(*args):
        if step == "_write_days":
            real(*args)  # the new files are there, but no reader knows them
        _land(spark, table, 300, 40)  # and more files land
        raise RuntimeError("stopped")

    monkeypatch.setattr(compaction, step, stop)
    with pytest.raises(RuntimeError, match="stopped"):
        compaction.compact(spark, table)
    assert _content(compaction.current_points(spark, table)) == _content(_rows(spark, 0, 340))
    monkeypatch.setattr(compaction, step, real)
    compaction.compact(spark, table)
    assert _content(compaction.current_points(spark, table)) == _content(_rows(spark, 0, 340))


def test_files_that_land_during_a_compaction_are_kept(spark, monkeypatch):
    table = new_run_dir(spark, "compaction")
    _land(spark, table, 0, 100)
    real = compaction._publish

    def late(*args):
        _land(spark, table, 100, 30)
        real(*args)

    monkeypatch.setattr(compaction, "_publish", late)
    compaction.compact(spark, table)
    assert _content(compaction.current_points(spark, table)) == _content(_rows(spark, 0, 130))
