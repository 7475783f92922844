"""Streams and stores: restarts lose nothing and duplicate nothing, and the
running results equal the batch results over the same records."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from keyrank.operators.ranking import top_n, top_n_per_group
from keyrank.operators.series import secondary_sort_rows
from keyrank.plans.upsert import merge_points, points_table
from keyrank.streaming import items as item_streams
from keyrank.streaming import loads
from keyrank.streaming import points as point_streams
from keyrank.streaming.ranking_store import latest_version, merge_batches, merge_into_ranking, read_ranking
from keyrank.streaming.sources import ITEM_SCHEMA, LINE_SCHEMA, POINT_SCHEMA, append_once


@pytest.fixture()
def run_dir(scratch):
    path = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def _points(spark, n=400, seed=1):
    rnd = random.Random(seed)
    # Made-up points: a hot key, NULLs, ties, and redelivered copies.
    rows = []
    for pid in range(n):
        key = rnd.choice(["hot", "hot", "a", "B", None])
        rows.append((pid, key, None if rnd.random() < 0.05 else rnd.randint(0, 20_000), rnd.randint(-5, 5), None))
    rows += [rows[i] for i in range(0, n, 9)]
    df = spark.createDataFrame(rows, POINT_SCHEMA).withColumn("arrived_at", F.timestamp_seconds(F.col("point_id") + 1_790_000_000))
    return df


def _land(df, landing, part):
    df.write.mode("errorifexists").parquet(os.path.join(landing, f"delivery={part:03d}"))


@pytest.mark.parametrize("method", ["state", "merge"])
def test_point_dedup_survives_restarts(spark, run_dir, method):
    pts = _points(spark)
    landing, table, ckpt = (os.path.join(run_dir, d) for d in ("landing", "table", "ckpt"))
    _land(pts.where("point_id < 200"), landing, 0)
    point_streams.start_point_dedup(spark, landing, table, ckpt, max_files_per_batch=1, method=method).awaitTermination()
    point_streams.start_point_dedup(spark, landing, table, ckpt, method=method).awaitTermination()
    _land(pts.where("point_id >= 150"), landing, 1)
    _land(pts.where("point_id % 5 = 0"), landing, 2)
    point_streams.start_point_dedup(spark, landing, table, ckpt, max_files_per_batch=1, method=method).awaitTermination()
    got = point_streams.clean_points(spark, table)
    assert got.count() == pts.select("point_id").distinct().count() == got.select("point_id").distinct().count()
    want = sorted(map(tuple, secondary_sort_rows(pts.distinct(), "series_key", "t", "point_id").select("series_key", "pos", "t", "v", "point_id").collect()), key=str)
    assert sorted(map(tuple, point_streams.sorted_series(spark, table).collect()), key=str) == want


def test_point_dedup_with_bounded_state(spark, run_dir):
    pts = _points(spark, seed=3)
    landing, table, ckpt = (os.path.join(run_dir, d) for d in ("landing", "table", "ckpt"))
    _land(pts.where("point_id < 250"), landing, 0)
    _land(pts.where("point_id >= 200"), landing, 1)
    point_streams.start_point_dedup(spark, landing, table, ckpt, max_files_per_batch=1, redelivery_window="1 day").awaitTermination()
    got = point_streams.clean_points(spark, table)
    assert got.count() == got.select("point_id").distinct().count() == pts.select("point_id").distinct().count()


@pytest.mark.parametrize("window", [None, "1 day"])
def test_group_sizes_count_each_point_once(spark, run_dir, window):
    pts = _points(spark, seed=2)
    landing, log, ckpt = (os.path.join(run_dir, d) for d in ("landing", "log", "ckpt"))
    _land(pts.where("point_id < 300"), landing, 0)
    point_streams.start_group_sizes(spark, landing, log, ckpt, redelivery_window=window).awaitTermination()
    _land(pts.where("point_id >= 100"), landing, 1)
    point_streams.start_group_sizes(spark, landing, log, ckpt, redelivery_window=window).awaitTermination()
    want = {r.series_key: r.n for r in pts.groupBy("series_key").agg(F.count_distinct("point_id").alias("n")).collect()}
    assert {r.series_key: r.n for r in point_streams.group_sizes(spark, log).collect()} == want


def _records(spark, n=600, seed=4):
    rnd = random.Random(seed)
    # Made-up item records with tied weights, NULLs and copies.
    rows = [
        (rid, rnd.choice([f"it{rnd.randint(0, 30)}", None]), rnd.choice([None, rnd.randint(-50, 80), 80]),
         rnd.choice(["garden", "Garden", "tools ", None]), rid % 4, None)
        for rid in range(n)
    ]
    rows += rows[::17]
    return spark.createDataFrame(rows, ITEM_SCHEMA).withColumn("recorded_at", F.timestamp_seconds(F.col("rec_id") * 60 + 1_790_000_000))


@pytest.mark.parametrize("by", [[], ["category"]])
def test_running_ranking_equals_batch_ranking(spark, run_dir, by):
    recs = _records(spark)
    landing, store, ckpt = (os.path.join(run_dir, d) for d in ("landing", "store", "ckpt"))
    for part in range(3):
        _land(recs.where(F.col("rec_id") % 3 == part), landing, part)
        item_streams.start_top_n(spark, landing, store, ckpt, by=by, max_files_per_batch=1).awaitTermination()
    got = sorted(map(tuple, item_streams.current_ranking(spark, store, by=by).collect()), key=str)
    if by:
        want_df = top_n_per_group(recs, "category", "weight", "item_id", "rec_id")
    else:
        want_df = top_n(recs, "weight", "item_id", "rec_id")
    want = sorted(map(tuple, want_df.select(*by, "rnk", "weight", "item_id").collect()), key=str)
    assert got == want


def test_ranking_store_ignores_half_written_versions_and_resumes(spark, run_dir):
    recs = _records(spark, seed=9)
    store = os.path.join(run_dir, "store")
    batches = [(v, recs.where(F.col("rec_id") % 4 == v)) for v in range(4)]
    merge_into_ranking(spark, store, 0, batches[0][1], "weight", "item_id", "rec_id")
    merge_into_ranking(spark, store, 1, batches[1][1], "weight", "item_id", "rec_id")
    # Simulate a crash while writing version 2: only some of its rows landed.
    reference = os.path.join(run_dir, "reference")
    merge_batches(spark, reference, batches[:3], "weight", "item_id", "rec_id")
    partial = spark.read.parquet(reference).where("version = 2").orderBy("rnk").limit(3)
    partial.write.mode("append").partitionBy("version").parquet(store)
    assert latest_version(spark, store) == 1
    merge_batches(spark, store, batches, "weight", "item_id", "rec_id")
    merge_batches(spark, store, batches, "weight", "item_id", "rec_id")
    assert latest_version(spark, store) == 3
    want = sorted(map(tuple, top_n(recs, "weight", "item_id", "rec_id").select("rnk", "weight", "item_id").collect()), key=str)
    assert sorted(map(tuple, read_ranking(spark, store).select("rnk", "weight", "item_id").collect()), key=str) == want


def test_upsert_is_idempotent_and_order_free(spark, run_dir):
    pts = _points(spark, seed=6)
    parts = [pts.where(F.col("point_id") % 3 == k) for k in range(3)]
    for order, name in (([0, 1, 2], "t1"), ([2, 0, 2, 1, 0], "t2")):
        table = os.path.join(run_dir, name)
        for k in order:
            merge_points(spark, parts[k], table, block_size=64)
        got = points_table(spark, table)
        assert got.count() == got.select("point_id").distinct().count() == pts.select("point_id").distinct().count()


def test_line_load_loads_each_file_once(spark, run_dir):
    landing, table, ckpt = (os.path.join(run_dir, d) for d in ("landing", "table", "ckpt"))
    # Made-up landed lines of two files, valid and malformed.
    f1 = [(1, "f1", "a,1,2"), (2, "f1", "a,x,2"), (3, "f1", "")]
    f2 = [(4, "f2", "b,3,4,extra"), (5, "f2", "b,3")]
    spark.createDataFrame(f1, LINE_SCHEMA).write.parquet(os.path.join(landing, "source=f1"))
    loads.load_lines(spark, "series", landing, table, ckpt)
    loads.load_lines(spark, "series", landing, table, ckpt)
    spark.createDataFrame(f2, LINE_SCHEMA).write.parquet(os.path.join(landing, "source=f2"))
    loads.load_lines(spark, "series", landing, table, ckpt)
    assert sorted(map(tuple, loads.loaded_series(spark, table).collect())) == [(1, "f1", "a", 1, 2), (4, "f2", "b", 3, 4)]
    assert sorted((r.line_id, r.reason) for r in loads.quarantined(spark, table).collect()) == [
        (2, "bad_time"), (3, "blank"), (5, "too_few_fields"),
    ]


def test_watermarked_streams_emit_closed_hours_only(spark, run_dir):
    pts = _points(spark, seed=8)
    landing, out, ckpt = (os.path.join(run_dir, d) for d in ("landing", "out", "ckpt"))
    _land(pts, landing, 0)
    point_streams.start_time_buckets(spark, landing, out, ckpt, "2026-11-01T00:00:00Z").awaitTermination()
    buckets = spark.read.parquet(out)
    assert buckets.count() > 0
    assert buckets.where(F.col("bucket_start") % 3600 != 0).count() == 0
    recs = _records(spark)
    landing2, out2, ckpt2 = (os.path.join(run_dir, d) for d in ("landing2", "out2", "ckpt2"))
    _land(recs, landing2, 0)
    item_streams.start_windowed_top_n(spark, landing2, out2, ckpt2, n=3).awaitTermination()
    hourly = item_streams.windowed_rankings(spark, out2)
    assert hourly.groupBy("hour_start").count().where("count > 3").count() == 0


def test_late_points_after_an_hour_closed_are_dropped(spark, run_dir):
    landing, out, ckpt = (os.path.join(run_dir, d) for d in ("landing", "out", "ckpt"))
    epoch = "2026-11-01T00:00:00Z"
    # Made-up points: hour 0 on time, then time jumps to hour 5, then a late hour-0 point.
    first = [(1, "k", 10, 1), (2, "k", 20, 2), (3, "k", 3600 * 5 + 1, 3)]
    late = [(4, "k", 30, 100), (5, "k", 3600 * 5 + 2, 4), (6, "k", 3600 * 9, 5)]
    schema = "point_id long, series_key string, t int, v int"
    for i, rows in enumerate((first, late)):
        df = spark.createDataFrame(rows, schema).withColumn("arrived_at", F.timestamp_seconds(F.lit(1_790_000_000 + i)))
        _land(df, landing, i)
        point_streams.start_time_buckets(spark, landing, out, ckpt, epoch, delay="1 hour").awaitTermination()
    got = {r.bucket_start: (r.n, r.sum_v) for r in spark.read.parquet(out).collect()}
    assert got[0] == (2, 3)
    assert got[5 * 3600] == (2, 7)
    assert 9 * 3600 not in got


def test_continuous_trigger_picks_up_new_files(spark, run_dir):
    recs = _records(spark, seed=13)
    landing, store, ckpt = (os.path.join(run_dir, d) for d in ("landing", "store", "ckpt"))
    _land(recs.where(F.col("rec_id") < 300), landing, 0)
    query = item_streams.start_top_n(spark, landing, store, ckpt, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        _land(recs.where(F.col("rec_id") >= 300), landing, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    want = sorted(map(tuple, top_n(recs, "weight", "item_id", "rec_id").select("rnk", "weight", "item_id").collect()), key=str)
    assert sorted(map(tuple, item_streams.current_ranking(spark, store).collect()), key=str) == want


def test_hourly_counts_keep_late_points_of_open_hours(spark, run_dir):
    landing, table, ckpt = (os.path.join(run_dir, d) for d in ("landing", "table", "ckpt"))
    at = lambda rows: spark.createDataFrame([(i, "k", t, 1, None) for i, t in rows], POINT_SCHEMA)
    # With a delay of an hour the watermark stands at 00:30, then at 02:10, then past 04:00.
    deliveries = ([(1, 60), (2, 5400)], [(3, 600), (3, 600), (1, 60), (4, 11_400)], [(5, 700), (6, 20_000)], [(7, 40_000)])
    for i, rows in enumerate(deliveries):
        _land(at(rows), landing, i)
        point_streams.start_time_buckets(spark, landing, table, ckpt, "2026-11-01 00:00:00").awaitTermination()
    got = {r.bucket_start: r.n for r in spark.read.parquet(table).collect()}
    assert got == {0: 2, 3600: 1, 10_800: 1, 18_000: 1}


def test_quarantine_holds_each_line_once_after_a_replayed_batch(spark, run_dir):
    bad = spark.createDataFrame([(1, "f", "x", "r"), (2, "f", "y", "r")], "line_id long, file_name string, line string, reason string")
    folder = os.path.join(run_dir, "quarantine")
    append_once(spark, bad.where("line_id = 1"), folder, 0, ["line_id", "file_name"])
    append_once(spark, bad, folder, 0, ["line_id", "file_name"])
    append_once(spark, bad.where("line_id = 2").withColumn("line_id", F.lit(3).cast("long")), folder, 1, ["line_id", "file_name"])
    assert sorted(r.line_id for r in spark.read.parquet(folder).collect()) == [1, 2, 3]


def test_sessions_join_when_a_late_point_closes_the_gap(spark, run_dir):
    landing, log, ckpt = (os.path.join(run_dir, d) for d in ("landing", "log", "ckpt"))
    rows = [(1, "a", 0), (2, "a", 7200), (3, "a", 7300), (4, "b", -50), (5, None, 9), (6, "b", None), (7, "a", 20_000)]
    late = [(8, "a", 3600), (2, "a", 7200), (9, "a", 10_901), (10, "b", 3550)]
    sessions = []
    for part, points in enumerate((rows, late)):
        _land(spark.createDataFrame([(*p, 1, None) for p in points], POINT_SCHEMA), landing, part)
        point_streams.start_sessions(spark, landing, log, ckpt).awaitTermination()
        sessions.append(sorted(map(tuple, point_streams.series_sessions(spark, log).collect())))
    assert sessions[0] == [("a", 0, 0, 1), ("a", 7200, 7300, 2), ("a", 20_000, 20_000, 1), ("b", -50, -50, 1)]
    assert sessions[1] == [("a", 0, 7300, 4), ("a", 10_901, 10_901, 1), ("a", 20_000, 20_000, 1), ("b", -50, 3550, 2)]


def test_ranking_of_current_weights_takes_corrections(spark, run_dir):
    landing, log, ckpt = (os.path.join(run_dir, d) for d in ("landing", "log", "ckpt"))
    record = lambda rec, item, weight, hour: (rec, item, weight, None, 0, dt.datetime(2026, 11, 3, hour))
    steps = [
        ([record(1, "a", 90, 1), record(2, "b", 80, 1), record(3, "c", 70, 1), record(4, None, 99, 1)], [(1, 90, "a"), (2, 80, "b")]),
        ([record(5, "a", 10, 2), record(6, "b", 95, 0)], [(1, 80, "b"), (2, 70, "c")]),  # a falls; an old record of b is late
        ([record(7, "b", None, 3), record(8, "d", 70, 3), record(5, "a", 10, 2)], [(1, 70, "d"), (2, 10, "a")]),  # b is withdrawn
    ]
    for part, (records, want) in enumerate(steps):
        _land(spark.createDataFrame(records, ITEM_SCHEMA), landing, part)
        item_streams.start_current_weights(spark, landing, log, ckpt).awaitTermination()
        assert [tuple(r) for r in item_streams.current_weight_ranking(spark, log, n=2).orderBy("rnk").collect()] == want


def test_state_is_kept_on_disk_and_the_session_is_left_as_it_was(spark, scratch):
    landing, ckpt = os.path.join(scratch, "state-landing"), os.path.join(scratch, "state-checkpoint")
    spark.range(50).selectExpr(
        "id AS point_id", "'k' AS series_key", "cast(id AS int) AS t", "1 AS v", "timestamp'2026-01-01' AS arrived_at"
    ).write.parquet(landing)
    log = os.path.join(scratch, "state-sizes")
    point_streams.start_group_sizes(spark, landing, log, ckpt).awaitTermination()
    assert [tuple(r) for r in point_streams.group_sizes(spark, log).collect()] == [("k", 50)]
    with open(os.path.join(ckpt, "offsets", "0")) as f:
        assert "RocksDBStateStoreProvider" in f.read()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_state_is_written_out_at_the_end_of_each_micro_batch(spark, run_dir):
    landing, log, ckpt = f"{run_dir}/landing", f"{run_dir}/sizes", f"{run_dir}/ckpt"
    for part in (0, 1):
        spark.range(part * 50, part * 50 + 50).selectExpr(
            "id AS point_id", "'k' AS series_key", "cast(id AS int) AS t", "1 AS v", "timestamp'2026-01-01' AS arrived_at"
        ).write.parquet(f"{landing}/part={part}")
        point_streams.start_group_sizes(spark, landing, log, ckpt).awaitTermination()
    assert [tuple(r) for r in point_streams.group_sizes(spark, log).collect()] == [("k", 100)]
    kept = [name for _, _, names in os.walk(f"{ckpt}/state") for name in names]
    assert {"1.zip", "2.zip"} <= set(kept)
    assert not [name for name in kept if name.endswith(".changelog")]
