"""Distinct-weight rankings: overall, per group, and merged from parts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from keyrank.operators import formatting, ranking
from keyrank.sources.lines import parse_items
from tests.samples import TOP10, as_lines

ITEMS = "id string, weight int, seq long"


def _items(spark, pairs):
    return spark.createDataFrame([(i, w, s) for s, (i, w) in enumerate(pairs, start=1)], ITEMS)


def test_top_ten_of_the_sample_listed_smallest_first(spark):
    items = parse_items(as_lines(spark, TOP10))
    top = ranking.top_n(items, "weight", "id", "line_id", n=10)
    listing = [r.line for r in top.orderBy(F.desc("rnk")).select(formatting.format_ranking(F.col("weight"), F.col("id")).alias("line")).collect()]
    assert listing == [
        "67 -> cat67", "100 -> cat100", "200 -> cat200", "300 -> cat300", "400 -> cat400",
        "500 -> cat500", "555 -> c5", "1000 -> cat1000", "1001 -> cat1001", "2000 -> cat2000",
    ]


def test_partial_rankings_of_the_two_sample_splits(spark):
    items = parse_items(as_lines(spark, TOP10)).withColumn("grp", F.when(F.col("line_id") <= 10, 0).otherwise(1))
    parts = ranking.top_n_per_group(items, "grp", "weight", "id", "line_id", n=10)
    kept = {g: sorted(r.weight for r in parts.where(F.col("grp") == g).collect()) for g in (0, 1)}
    assert kept[0] == [10, 12, 13, 14, 15, 67, 100, 200, 300, 1001]
    assert kept[1] == [2, 3, 4, 22, 23, 400, 500, 555, 1000, 2000]
    merged = ranking.merge_top_n(parts, "weight", "id", "line_id", n=10)
    assert [r.weight for r in merged.orderBy("rnk").collect()][:3] == [2000, 1001, 1000]


def test_equal_weights_collapse_and_the_latest_id_wins(spark):
    top = ranking.top_n(_items(spark, [("z", 5), ("b", 3), ("a", 5), ("c", 1)]), "weight", "id", "seq", n=2)
    assert [(r.weight, r.id) for r in top.orderBy(F.desc("rnk")).collect()] == [(3, "b"), (5, "a")]
    same_id = ranking.top_n(_items(spark, [("a", 1), ("a", 2)]), "weight", "id", "seq")
    assert sorted((r.weight, r.id) for r in same_id.collect()) == [(1, "a"), (2, "a")]
    assert ranking.top_n(spark.createDataFrame([], ITEMS), "weight", "id", "seq").count() == 0


def test_null_weights_are_ignored_and_null_ids_kept(spark):
    items = spark.createDataFrame([("a", None, 1), ("b", 1, 2), (None, 1, 3), ("c", None, 4)], ITEMS)
    assert [(r.weight, r.id) for r in ranking.top_n(items, "weight", "id", "seq").collect()] == [(1, None)]
    assert [(r.weight, r.id, r.seq) for r in ranking.dedup_by_weight(items, "weight", "id", "seq").collect()] == [(1, None, 3)]


def test_merge_equals_global_ranking_for_any_sharding_and_order(spark):
    rnd = random.Random(3)
    # Made-up records: heavy ties, negative weights and a repeated maximum.
    pairs = [(f"i{rnd.randint(0, 50)}", rnd.choice([rnd.randint(-20, 40), 40, 39])) for _ in range(800)]
    items = _items(spark, pairs)
    want = [tuple(r) for r in ranking.top_n(items, "weight", "id", "seq").select("rnk", "weight", "id").collect()]
    for shards in (1, 3, 7):
        sharded = items.withColumn("shard", (F.col("seq") * 7919) % shards)
        parts = ranking.top_n_per_group(sharded, "shard", "weight", "id", "seq", n=10)
        pieces = [parts.where(F.col("shard") == s) for s in reversed(range(shards))]
        got = ranking.merge_top_n(pieces, "weight", "id", "seq").select("rnk", "weight", "id")
        assert [tuple(r) for r in got.collect()] == want
    single = ranking.merge_top_n([ranking.top_n(items, "weight", "id", "seq")], "weight", "id", "seq")
    assert [tuple(r) for r in single.select("rnk", "weight", "id").collect()] == want
    two = ranking.merge_top_n([_items(spark, [("z", 5)]), _items(spark, [("z", 5), ("a", 5)]).where("id = 'a'")], "weight", "id", "seq")
    assert [(r.weight, r.id) for r in two.collect()] == [(5, "a")]


def test_per_group_ranking_is_independent_of_partitioning(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["g", "G", "g ", None]), rnd.randint(0, 30), f"i{k}", k) for k in range(600)]
    df = spark.createDataFrame(rows, "grp string, weight int, id string, seq long")
    base = sorted((tuple(r) for r in ranking.top_n_per_group(df, "grp", "weight", "id", "seq", n=5).collect()), key=str)
    again = sorted((tuple(r) for r in ranking.top_n_per_group(df.repartition(7), "grp", "weight", "id", "seq", n=5).collect()), key=str)
    assert base == again
    assert {r[0] for r in base} == {"g", "G", "g ", None}


def test_heavily_copied_top_record_gives_the_same_ranking(spark):
    rnd = random.Random(21)
    # Made-up records; one top record is redelivered hundreds of times.
    rows = [(f"i{k}", rnd.randint(0, 10_000), k) for k in range(2000)]
    rows += [("hot", 50_000, 99_999)] * 700
    df = spark.createDataFrame(rows, ITEMS).repartition(5)
    best: dict = {}
    for i, w, s in set(rows):
        if w not in best or s > best[w][1]:
            best[w] = (i, s)
    want = [(w, best[w][0]) for w in sorted(best, reverse=True)[:10]]
    got = [(r.weight, r.id) for r in ranking.top_n(df, "weight", "id", "seq").orderBy("rnk").collect()]
    assert got == want
    grouped = df.withColumn("grp", F.when(F.col("seq") % 2 == 0, "even").otherwise("odd"))
    per = ranking.top_n_per_group(grouped, "grp", "weight", "id", "seq", n=3).where("grp = 'odd'").orderBy("rnk")
    assert [r.weight for r in per.collect()][0] == 50_000
