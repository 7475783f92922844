"""Operators along the time axis equal trying every pair, however the rows are cut up."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from keyrank.operators.timelines import as_of_join, running_total, silent_series
from keyrank.plans.day_summaries import range_summary, summarise_days
from keyrank.session import new_run_dir

POINTS = "point_id long, series_key string, t int, v int"


def _made_up_points(rnd, n, first_id=0):
    """One key holds most points, many of them at one time; some fields are missing and
    some rows repeat."""
    rows = []
    for i in range(n):
        key = rnd.choice(["hot", "hot", "hot", "a", "A", "", None])
        t = rnd.choice([500, 500, rnd.randint(0, 90_000), rnd.randint(0, 90_000), None])
        rows.append((first_id + i, key, t, rnd.choice([None, rnd.randint(-9, 9)])))
    return rows + rows[:: n // 10 or 1]


@pytest.mark.parametrize("seed", [1, 2])
def test_as_of_join_equals_trying_all_pairs(spark, seed):
    rnd = random.Random(seed)
    points, reference = _made_up_points(rnd, 500), _made_up_points(rnd, 400, first_id=200)
    want = []
    for row in sorted(set(points), key=str):
        _, key, t, _ = row
        fits = [(rt, i, rv) for i, k, rt, rv in reference if None not in (k, rt, rv, key, t) and k == key and rt <= t]
        at, _, value = max(fits) if fits else (None, None, None)
        want.append((*row, at, value))
    frames = [spark.createDataFrame(rows, POINTS).repartition(5) for rows in (points, reference)]
    got = as_of_join(*frames, "series_key", "t", "point_id", "v")
    assert got.columns[-2:] == ["ref_t", "ref_v"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_as_of_join_without_reference_rows_keeps_every_point(spark):
    points = spark.createDataFrame([(1, "a", 5, 1), (2, None, None, None)], POINTS)
    got = as_of_join(points, points.limit(0), "series_key", "t", "point_id", "v").collect()
    assert sorted((r.point_id, r.ref_t, r.ref_v) for r in got) == [(1, None, None), (2, None, None)]


def test_running_total_over_many_pieces(spark):
    df = spark.range(1000).select("id", (F.col("id") % 7).alias("x"))
    got = {r.id: r.total for r in running_total(df, "id", "x", "total").collect()}
    assert got == {i: sum(k % 7 for k in range(i + 1)) for i in range(1000)}


def test_silent_series_count_every_moment(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abcde"), rnd.randint(0, 400)) for _ in range(60)] + [(None, 3), ("a", None)]
    times = {}
    for key, t in rows:
        if key and t is not None:
            times.setdefault(key, set()).add(t)
    silent = lambda at: sum(any(a + 20 <= at < b and b - a > 20 for a, b in zip(sorted(ts), sorted(ts)[1:])) for ts in times.values())
    counts = [silent(at) for at in range(-1, 500)]
    want = [(at, counts[at + 1]) for at in range(0, 499) if counts[at + 1] != counts[at]]
    df = spark.createDataFrame(rows + rows, "k string, t int")
    assert sorted(map(tuple, silent_series(df, "k", "t", gap=20).collect())) == want
    assert silent_series(df.where("k = 'none'"), "k", "t").collect() == []


def test_ranges_are_answered_from_day_summaries(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice(["", f"k{rnd.randrange(3000)}"]), day * 86_400 + rnd.randrange(86_400), int(rnd.gauss(0, 900))) for day in [0, 1, 2, 5, 11] for _ in range(4000)]
    points = spark.createDataFrame(rows + [(None, 1, 1), ("x", None, 1), ("x", 950_000, None)], "series_key string, t int, v int")
    store = new_run_dir(spark, "summaries")
    summarise_days(points.where("t < 86400 * 3"), store)
    summarise_days(points.where("t >= 86400"), store)  # two days once more
    got = range_summary(spark, store).collect()
    assert sorted(r.day for r in got) == [0, 1, 2, 5, 11]
    for r in got:
        week = [(k, v) for k, t, v in rows if r.day - 6 <= t // 86_400 <= r.day]
        series, values = len({k for k, _ in week}), sorted(v for _, v in week)
        assert r.n == len(week) and abs(r.n_series - series) <= 0.05 * series
        assert bisect_left(values, r.median_v) < 0.51 * r.n and bisect_right(values, r.median_v) >= 0.49 * r.n
        assert r.median_v in values
