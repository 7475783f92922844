"""A table of the items' current weights that keeps every version and what it changed.

Deliveries of records are merged one after another, each as one version.  Below the
table's folder lie

* ``records-…``: one folder per version with the records that became current in it, each
  with the weight it replaced,
* ``versions``: one small file per version that names its folder.

That file appears in a single step, so a version is there as a whole or not at all.  A
merge that stopped halfway left no such file, and the next one does the work anew.  A
record without a weight withdraws its item; it is kept, so that older records delivered
later don't bring the item back.  One merge into a table runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = "item_id string, recorded_at timestamp, rec_id long, weight int, old_weight int, version int"


def versions(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder of each version merged so far."""
    try:
        return {r.version: r.folder for r in spark.read.schema("version int, folder string").parquet(f"{table_dir}/versions").collect()}
    except AnalysisException:
        return {}  # nothing has been merged yet


def _records(spark: SparkSession, table_dir: str, up_to: int | None = None) -> DataFrame:
    folders = [f"{table_dir}/{folder}" for version, folder in versions(spark, table_dir).items() if up_to is None or version <= up_to]
    return spark.read.schema(RECORDS).parquet(*folders) if folders else spark.createDataFrame([], RECORDS)


def _latest(records: DataFrame) -> DataFrame:
    """The latest record of each item as ``latest``.  Repeated items collapse before the shuffle."""
    return records.groupBy("item_id").agg(F.max(F.struct("recorded_at", "rec_id", "weight")).alias("latest"))


def merge_delivery(spark: SparkSession, table_dir: str, version: int, delivery: DataFrame) -> None:
    """Merge the records of ``delivery`` (item_id, recorded_at, rec_id, weight) as ``version``.

    The record with the latest ``recorded_at`` counts, of equal ones that with the largest
    ``rec_id``.  Records without an item are left out.  A version that is there already
    stays as it is; a missing one below the newest is an error, because later versions
    were worked out without it.
    """
    done = versions(spark, table_dir)
    if version in done:
        return
    if done and version < max(done):
        raise ValueError(f"version {version} comes after version {max(done)}")
    held = _latest(_records(spark, table_dir)).withColumnRenamed("latest", "held")
    newer = (
        _latest(delivery.where("item_id IS NOT NULL"))
        .join(held, "item_id", "left")
        .where("held IS NULL OR struct(latest.recorded_at, latest.rec_id) > struct(held.recorded_at, held.rec_id)")
        .select("item_id", "latest.*", F.col("held.weight").alias("old_weight"), F.lit(version).alias("version"))
    )
    folder = f"records-{uuid.uuid4().hex[:12]}"
    newer.write.parquet(f"{table_dir}/{folder}")
    named = spark.createDataFrame([(version, folder)], "version int, folder string")
    named.coalesce(1).write.mode("append").parquet(f"{table_dir}/versions")


def current_weights(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """(item_id, weight) of the newest version or of an earlier one."""
    return _latest(_records(spark, table_dir, version)).select("item_id", "latest.weight").where("weight IS NOT NULL")


def weight_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each version changed: version, item_id, change (``insert``, ``update`` or
    ``delete``), old_weight, new_weight.  A newer record of the same weight changes nothing."""
    change = F.when(F.col("old_weight").isNull(), "insert").when(F.col("weight").isNull(), "delete").otherwise("update")
    changed = _records(spark, table_dir).where("NOT old_weight <=> weight")
    return changed.select("version", "item_id", change.alias("change"), "old_weight", F.col("weight").alias("new_weight"))
