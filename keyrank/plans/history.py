"""The items of ``item_weights`` as a table with a history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrank.session import new_run_dir
from keyrank.sources.tables import read_table
from keyrank.streaming.weight_history import merge_delivery, weight_changes


def item_weight_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the records shard by shard into a table of current weights, and return what
    each shard changed, for systems that follow the table."""
    table = new_run_dir(spark, "item-weights")
    records = read_table(spark, tables_dir, "item_weights")
    for shard in sorted(r.shard for r in records.select("shard").distinct().collect()):
        merge_delivery(spark, table, shard, records.where(F.col("shard") == shard))
    return weight_changes(spark, table).withColumnRenamed("version", "shard")


ITEM_WEIGHT_HISTORY_SQL = """
WITH best AS (
    SELECT item_id, shard, max(struct_pack(recorded_at := recorded_at, rec_id := rec_id, weight := weight)) AS record
    FROM item_weights WHERE item_id IS NOT NULL GROUP BY item_id, shard
),
current AS (SELECT item_id, shard, (max(record) OVER (PARTITION BY item_id ORDER BY shard)).weight AS new_weight FROM best),
steps AS (SELECT *, lag(new_weight) OVER (PARTITION BY item_id ORDER BY shard) AS old_weight FROM current)
SELECT shard, item_id,
       CASE WHEN old_weight IS NULL THEN 'insert' WHEN new_weight IS NULL THEN 'delete' ELSE 'update' END AS change,
       old_weight, new_weight
FROM steps WHERE old_weight IS DISTINCT FROM new_weight
"""
