"""Secondary sort, grouping and per-key summaries."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keyrank.operators.ordering import nullable_key, range_pieces
from keyrank.operators import formatting, series
from keyrank.operators.ranking import take_first
from keyrank.sources.lines import parse_series
from tests.samples import TIMESERIES, as_lines

POINTS = "series_key string, t int, v int, point_id long"


def _sample_points(spark):
    return parse_series(as_lines(spark, TIMESERIES))


def test_map_report_of_the_sample(spark):
    sorted_ = series.secondary_sort(_sample_points(spark), "key", "time", "line_id", ["value"])
    lines = {r.line for r in sorted_.select(formatting.format_series_map(F.col("key"), F.col("points"), "time", "value").alias("line")).collect()}
    assert lines == {
        "(z,{1=>4, 2=>8, 3=>7, 4=>0})",
        "(p,{1=>10, 3=>60, 4=>40, 6=>20})",
        "(x,{1=>3, 2=>9, 3=>6})",
        "(y,{1=>7, 2=>5, 3=>1})",
    }


def test_sample_blocks_group_sizes_and_first_records(spark):
    pts = _sample_points(spark)
    sorted_ = series.secondary_sort(pts, "key", "time", "line_id", ["value"])
    blocks = {r.key: r.block for r in sorted_.select("key", formatting.format_series_blocks(F.col("key"), F.col("points"), "time", "value").alias("block")).collect()}
    assert blocks["x"] == "x\n1,3\n2,9\n3,6\n----"
    sizes = {r.key: r.n for r in series.group_values(pts, "key", ["time", "value"]).collect()}
    assert sizes == {"p": 4, "x": 3, "y": 3, "z": 4}
    first = [(r.key, r.time, r.value) for r in take_first(pts, "line_id", 5).orderBy("line_id").collect()]
    assert first == [("p", 4, 40), ("p", 6, 20), ("x", 2, 9), ("y", 2, 5), ("x", 1, 3)]


def test_equal_times_keep_input_order_and_values_never_break_ties(spark):
    pts = spark.createDataFrame(
        [("a", 2, 9, 1), ("a", 1, 5, 2), ("a", 2, 1, 3), ("a", 2, 9, 4)], POINTS
    )
    got = series.secondary_sort(pts, "series_key", "t", "point_id", ["v"]).first().points
    assert [(p.t, p.v) for p in got] == [(1, 5), (2, 9), (2, 1), (2, 9)]
    rows = series.secondary_sort_rows(pts, "series_key", "t", "point_id").orderBy("pos").collect()
    assert [(r.pos, r.t, r.v) for r in rows] == [(1, 1, 5), (2, 2, 9), (3, 2, 1), (4, 2, 9)]


def test_times_sort_as_numbers_and_null_time_first(spark):
    pts = spark.createDataFrame([("a", 10, 0, 1), ("a", 9, 0, 2), ("a", -1, 0, 3), ("a", None, 7, 4), (None, 1, 1, 5)], POINTS)
    got = {r.series_key: [p.t for p in r.points] for r in series.secondary_sort(pts, "series_key", "t", "point_id", ["v"]).collect()}
    assert got == {"a": [None, -1, 9, 10], None: [1]}


def test_rows_form_flattens_the_array_form_under_any_partitioning(spark):
    import random

    rnd = random.Random(7)
    # Made-up points: one hot key, ties in time, NULL keys and times, copies.
    rows = []
    for pid in range(3000):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None, ""])
        t = None if rnd.random() < 0.02 else rnd.randint(-5000, 200_000)
        rows.append((key, t, rnd.randint(-9, 9), pid))
    rows += rows[:50]
    pts = spark.createDataFrame(rows, POINTS)
    arrays = {
        r.series_key: [(p.t, p.v) for p in r.points]
        for r in series.secondary_sort(pts, "series_key", "t", "point_id", ["v"]).collect()
    }
    for parts in (1, 3, 8):
        flat = series.secondary_sort_rows(pts.repartition(parts), "series_key", "t", "point_id")
        by_key: dict = {}
        for r in flat.orderBy("series_key", "pos").collect():
            by_key.setdefault(r.series_key, []).append((r.pos, r.t, r.v))
        assert set(by_key) == set(arrays)
        for key, pts_ in by_key.items():
            assert [p for p, _, _ in pts_] == list(range(1, len(pts_) + 1))
            assert [(t, v) for _, t, v in pts_] == arrays[key]


def test_consecutive_deltas_cross_piece_boundaries(spark):
    rows = [("k", t, v, i) for i, (t, v) in enumerate([(5, 1), (90, None), (90, 4), (250, 2), (251, 10)])]
    rows += [("k", 90, 4, 2), ("j", 3, 3, 99), ("k", None, 1, 100), (None, 1, 1, 101)]
    pts = spark.createDataFrame(rows, POINTS)
    outs = []
    for parts in (1, 2, 5):
        got = series.consecutive_deltas(pts.repartition(parts), "series_key", "t", "point_id", "v")
        outs.append([(r.series_key, r.pos, r.t, r.dt, r.dv) for r in got.orderBy("series_key", "pos").collect()])
    assert outs[0] == outs[1] == outs[2]
    assert outs[0] == [
        ("j", 1, 3, None, None),
        ("k", 1, 5, None, None),
        ("k", 2, 90, 85, None),
        ("k", 3, 90, 0, None),
        ("k", 4, 250, 160, -2),
        ("k", 5, 251, 1, 8),
    ]


def test_first_last_tied_and_buckets(spark):
    rows = [("k", 7, 1, 1), ("k", 7, 2, 2), ("k", None, 3, 3), ("k", -1, 4, 4), ("k", -1, 4, 4), ("m", None, 1, 9)]
    pts = spark.createDataFrame(rows, POINTS)
    fl = {r.series_key: tuple(r)[1:] for r in series.first_last(pts, "series_key", "t", "point_id", "v").collect()}
    assert fl == {"k": (4, -1, 4, 7, 2), "m": (1, None, None, None, None)}
    tied = [(r.series_key, r.t, r.n, list(r.vs)) for r in series.tied_times(pts, "series_key", "t", "point_id", "v").collect()]
    assert tied == [("k", 7, 2, [1, 2])]
    buckets = {(r.series_key, r.bucket_start): (r.n, r.sum_v) for r in series.time_buckets(pts, "series_key", "t", "point_id", "v", width=5).collect()}
    assert buckets == {("k", 5): (2, 3), ("k", -5): (1, 4)}


def test_rows_and_deltas_match_reference_sql_on_tables(spark, tables):
    from keyrank.plans.points import SECONDARY_SORT_ROWS_SQL, SERIES_CONSECUTIVE_DELTAS_SQL
    from keyrank.sources.tables import read_table
    from tests.compare import assert_same_rows, duck_rows, spark_rows

    pts = read_table(spark, tables, "series_points")
    rows = series.secondary_sort_rows(pts, "series_key", "t", "point_id")
    assert_same_rows(spark_rows(rows.select("series_key", "pos", "t", "v", "point_id")), duck_rows(tables, SECONDARY_SORT_ROWS_SQL))
    deltas = series.consecutive_deltas(pts, "series_key", "t", "point_id", "v")
    assert_same_rows(
        spark_rows(deltas.select("series_key", "pos", "point_id", "t", "v", "dt", "dv")),
        duck_rows(tables, SERIES_CONSECUTIVE_DELTAS_SQL),
    )


def test_array_sort_matches_reference_sql(spark, tables):
    from keyrank.plans.points import SECONDARY_SORT_SQL
    from keyrank.sources.tables import read_table
    from tests.compare import assert_same_rows, duck_rows, spark_rows

    pts = read_table(spark, tables, "series_points").select("series_key", "t", "v", "point_id")
    got = series.secondary_sort(pts, "series_key", "t", "point_id", ["v"])
    assert_same_rows(spark_rows(got), duck_rows(tables, SECONDARY_SORT_SQL))


@pytest.mark.parametrize("shape", ["outlying time", "no time", "one time", "one copied point", "no key"])
def test_one_dominant_key_is_numbered_in_even_pieces(spark, shape):
    # Made-up points: one key holds nearly all rows, in the shape named above.
    rnd = random.Random(17)
    n = 8000
    rows = {
        "outlying time": [("hot", 2_000_000_000 if i == 0 else rnd.randint(0, 500), i % 7, i) for i in range(n)],
        "no time": [("hot", None, i % 7, i) for i in range(n)],
        "one time": [("hot", 5, i % 7, i) for i in range(n)],
        "one copied point": [("hot", 5, 1, 1)] * n,
        "no key": [(None, rnd.randint(0, 500), i % 7, i) for i in range(n)],
    }[shape] + [("cold", t, t, 20_000 + t) for t in range(30)]
    pts = spark.createDataFrame(rows, POINTS).repartition(4)
    got = series.secondary_sort_rows(pts, "series_key", "t", "point_id")
    assert got.columns == ["series_key", "t", "v", "point_id", "pos"]
    low = -(1 << 40)
    for key in (rows[0][0], "cold"):
        want = sorted((r for r in rows if r[0] == key), key=lambda r: (low if r[1] is None else r[1], r[3]))
        found = got.where(F.col("series_key").eqNullSafe(key)).orderBy("pos").collect()
        assert [tuple(r) for r in found] == [(*r, i + 1) for i, r in enumerate(want)]
    pieces = range_pieces(pts.select("*", *nullable_key(F.col("series_key"), "", "k")), ["k_nn", "k_v", "t", "point_id"])
    sizes = [r["count"] for r in pieces.groupBy("_piece").count().collect()]
    assert max(sizes) < 2 * n / len(sizes)


def test_gaps_of_known_series(spark):
    rows = [("k", 0, 1, 1), ("k", 0, 1, 1), ("k", 3600, 1, 2), ("k", 7201, 1, 3), ("k", None, 1, 4), ("one", 5, 1, 5), (None, 1, 1, 6)]
    got = {r.series_key: tuple(r)[1:] for r in series.gap_report(spark.createDataFrame(rows, POINTS), "series_key", "t", "point_id", "v").collect()}
    assert got == {"k": (3, 1, 3601), "one": (1, 0, None)}


def test_pieces_of_a_dominant_key_are_small_and_in_order(spark, tables):
    from keyrank.plans.points import SERIES_SKEW_SPLIT_POSITIONS_SQL, series_skew_split_sort
    from tests.compare import assert_same_rows, duck_rows, spark_rows

    got = series_skew_split_sort(spark, tables)
    assert_same_rows(spark_rows(got.drop("piece")), duck_rows(tables, SERIES_SKEW_SPLIT_POSITIONS_SQL))
    rows = got.collect()
    pieces: dict = {}
    for r in sorted(rows, key=lambda r: r.pos):
        pieces.setdefault(r.series_key, []).append(r.piece)
    for numbers in pieces.values():
        assert numbers == sorted(numbers) and set(numbers) == set(range(1, numbers[-1] + 1))
        assert max(map(numbers.count, set(numbers))) <= -(-len(rows) // 10)
