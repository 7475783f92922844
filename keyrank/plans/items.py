"""Queries over ``item_weights``: typed weighted-item records.

Columns: ``rec_id`` (input order; a redelivered record repeats as an identical
row), ``item_id``, ``weight`` and ``category`` (all nullable, verbatim),
``shard`` (the source shard) and ``recorded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrank.operators import formatting, ranking, sketches
from keyrank.sources.tables import read_table

TABLE = "item_weights"


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def dedup_by_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct weight with the item of its latest record."""
    items = _items(spark, tables_dir).select("weight", "item_id", "rec_id")
    return ranking.dedup_by_weight(items, "weight", "item_id", "rec_id").select("weight", "rec_id", "item_id")


DEDUP_BY_WEIGHT_SQL = """
SELECT weight, max(rec_id) AS rec_id, arg_max_null(item_id, rec_id) AS item_id
FROM item_weights WHERE weight IS NOT NULL GROUP BY weight
"""


def top_n(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest distinct weights, each with its latest record's item."""
    items = _items(spark, tables_dir).select("weight", "item_id", "rec_id")
    return ranking.top_n(items, "weight", "item_id", "rec_id", n=n).select("rnk", "weight", "item_id")


TOP_N_SQL = """
WITH d AS (SELECT weight, arg_max_null(item_id, rec_id) AS item_id FROM item_weights
           WHERE weight IS NOT NULL GROUP BY weight)
SELECT CAST(row_number() OVER (ORDER BY weight DESC) AS INTEGER) AS rnk, weight, item_id
FROM d ORDER BY weight DESC LIMIT 10
"""


def top_n_per_group(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per category (verbatim, NULL its own group), the ``n`` largest distinct weights."""
    items = _items(spark, tables_dir).select("category", "weight", "item_id", "rec_id")
    return ranking.top_n_per_group(items, "category", "weight", "item_id", "rec_id", n=n).select(
        "category", "rnk", "weight", "item_id"
    )


def _top_n_per_group_sql(n: int) -> str:
    return f"""
WITH d AS (SELECT category, weight, arg_max_null(item_id, rec_id) AS item_id FROM item_weights
           WHERE weight IS NOT NULL GROUP BY category, weight),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY weight DESC) AS INTEGER) AS rnk FROM d)
SELECT category, rnk, weight, item_id FROM r WHERE rnk <= {n}
"""


TOP_N_PER_GROUP_SQL = _top_n_per_group_sql(10)


def top_n_per_group_large(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the thousand largest distinct weights: a deep ranking
    whose per-partition limit still runs before the shuffle."""
    return top_n_per_group(spark, tables_dir, n=1000)


TOP_N_PER_GROUP_LARGE_SQL = _top_n_per_group_sql(1000)


def shard_rankings(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Partial rankings: each shard's ``n`` largest distinct weights."""
    items = _items(spark, tables_dir).select("shard", "weight", "item_id", "rec_id")
    return ranking.top_n_per_group(items, "shard", "weight", "item_id", "rec_id", n=n)


def merge_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overall top 10 merged from the per-shard partial rankings alone."""
    partials = shard_rankings(spark, tables_dir)
    return ranking.merge_top_n(partials, "weight", "item_id", "rec_id", n=10).select("rnk", "weight", "item_id")


MERGE_TOP_N_SQL = TOP_N_SQL


def format_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final top 10 as ``weight -> item`` lines; listed by ``rnk``
    descending they run smallest weight first."""
    top = top_n(spark, tables_dir)
    return top.select("rnk", formatting.format_ranking(F.col("weight"), F.col("item_id")).alias("line"))


FORMAT_RANKING_SQL = """
WITH d AS (SELECT weight, arg_max_null(item_id, rec_id) AS item_id FROM item_weights
           WHERE weight IS NOT NULL GROUP BY weight)
SELECT CAST(row_number() OVER (ORDER BY weight DESC) AS INTEGER) AS rnk,
       CAST(weight AS VARCHAR) || ' -> ' || coalesce(item_id, '') AS line
FROM d ORDER BY weight DESC LIMIT 10
"""

# Quantiles reported by the weight-distribution estimate.
WEIGHT_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_weight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight quantiles with rank error below 1/10000 of the records."""
    items = _items(spark, tables_dir).select("weight")
    return sketches.approx_quantiles(items, "weight", WEIGHT_QUANTILES, accuracy=10_000)


def item_totals_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the ten items with the largest summed weight; copies of a record
    count once."""
    records = read_table(spark, tables_dir, "hot_item_weights").select("rec_id", "category", "item_id", "weight").distinct()
    return ranking.top_totals_per_group(records, "category", "item_id", "weight")


ITEM_TOTALS_TOP_SQL = """
WITH r AS (SELECT DISTINCT rec_id, category, item_id, weight FROM hot_item_weights
           WHERE item_id IS NOT NULL AND weight IS NOT NULL),
s AS (SELECT category, item_id, CAST(sum(weight) AS BIGINT) AS total, count(*) AS n FROM r GROUP BY category, item_id),
k AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY total DESC, item_id) AS INTEGER) AS rnk,
             item_id, total, n FROM s)
SELECT * FROM k WHERE rnk <= 10
"""
