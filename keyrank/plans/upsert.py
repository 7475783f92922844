"""Idempotent merge of delivered points into a table keyed by ``point_id``.

The table is a Parquet folder partitioned by ``id_block`` (``point_id`` divided
by a block size).  Point ids grow with arrival, so a delivery touches only a
few recent blocks.  Their numbers are gathered first (a trillion points have about 7,500
blocks), so that the anti-join against the table reads only those blocks' ``point_id``.  Merging appends the delivery's points that the
table does not hold yet: a delivery merged twice, or deliveries merged in any
order, leave exactly one row per point.  A merge that failed halfway is
completed by merging the same delivery again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINT_COLUMNS = ("point_id", "series_key", "t", "v", "arrived_at")

# Points per id block of the target table.
BLOCK_SIZE = 1 << 27


def _existing(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException:
        return None


def held_ids(target: DataFrame, blocks: list[int]) -> DataFrame:
    """Ids the table holds in ``blocks``; other blocks are not read."""
    return target.where(F.col("id_block").isin(blocks)).select("id_block", "point_id")


def merge_points(spark: SparkSession, delivery: DataFrame, table_dir: str, block_size: int = BLOCK_SIZE) -> None:
    """Merge one delivery of points into the table at ``table_dir``."""
    incoming = delivery.select(*POINT_COLUMNS).distinct().withColumn("id_block", F.floor(F.col("point_id") / F.lit(block_size)))
    target = _existing(spark, table_dir)
    if target is not None:
        touched = delivery.select(F.floor(F.col("point_id") / F.lit(block_size)).alias("id_block")).distinct()
        held = held_ids(target, [r.id_block for r in touched.collect()])
        incoming = incoming.join(held, ["id_block", "point_id"], "left_anti")
    incoming.write.mode("append").partitionBy("id_block").parquet(table_dir)


def points_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged table: one row per point."""
    return spark.read.parquet(table_dir).select(*POINT_COLUMNS)
