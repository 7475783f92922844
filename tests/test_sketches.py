"""Estimates stay within their stated error bounds (checked by brute force)."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from keyrank.operators import sketches


def test_heavy_hitters_meet_the_bounds(spark):
    rnd = random.Random(11)
    # Made-up skewed keys: one key holds a third, a few near the 1% threshold.
    keys = ["big"] * 20000 + [f"k{i}" for i in range(12) for _ in range(rnd.choice([590, 610, 640]))]
    keys += [f"tail{rnd.randint(0, 5000)}" for _ in range(30000)] + [None] * 500
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "series_key string").repartition(6)
    counts = Counter(k for k in keys if k is not None)
    n = sum(counts.values())
    for method in ("summary", "aggregate"):
        got = {r.series_key: r.n_est for r in sketches.heavy_hitters(df, "series_key", counters=999, method=method).collect()}
        for key, c in counts.items():
            if c >= 0.01 * n:
                assert key in got
            if key in got:
                assert c >= (0.01 - 1 / 1000) * n
                assert abs(got[key] - c) <= n / 1000
        if method == "aggregate":
            assert got == {k: c for k, c in counts.items() if c >= 0.01 * n}


def test_quantiles_and_distinct_counts(spark):
    values = [random.Random(2).randint(-1000, 1000) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 10, "weight int")
    qs = (0.01, 0.5, 0.99)
    got = {r.q: r.weight for r in sketches.approx_quantiles(df, "weight", qs).collect()}
    srt = sorted(values)
    for q in qs:
        below = sum(1 for v in srt if v < got[q])
        at_most = sum(1 for v in srt if v <= got[q])
        assert below < q * len(srt) + 0.01 * len(srt) and at_most >= q * len(srt) - 0.01 * len(srt)
    keys = spark.range(50000).select((F.col("id") % 7777).cast("string").alias("k"))
    est = sketches.approx_distinct(keys, "k").first()[0]
    assert abs(est - 7777) <= 0.05 * 7777
