"""Streaming rankings of distinct weights.

* :func:`start_top_n` keeps the top ``n`` distinct weights (overall or per
  group) current: each micro-batch is reduced to its own top ``n`` and merged
  into a versioned ranking store (:mod:`keyrank.streaming.ranking_store`).
  The state is the ranking itself, ``n`` rows per group, however long the
  stream runs.
* :func:`start_weight_file_ranking` does the same for landed ``id,weight``
  text lines, quarantining malformed lines.
* :func:`start_current_weights` follows the weight that each item has now, which may
  fall or be withdrawn; :func:`current_weight_ranking` ranks them.
* :func:`start_windowed_top_n` ranks each hour of record time separately and
  emits an hour's top ``n`` once the event-time watermark closes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyrank.operators.ranking import top_n
from keyrank.sources.lines import classify_weight_lines
from keyrank.streaming.ranking_store import merge_into_ranking, read_ranking
from keyrank.streaming.sources import ITEM_SCHEMA, LINE_SCHEMA, append_once, log_changes, read_landed, start


def start_top_n(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    n: int = 10,
    by: Sequence[str] = (),
    trigger: dict | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the top ``n`` distinct weights of the item stream (per ``by``)."""
    records = read_landed(spark, landing_dir, ITEM_SCHEMA, max_files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The ranking reads the micro-batch twice (threshold, then rows), so keep it.
        kept = batch.persist()
        try:
            merge_into_ranking(spark, store_dir, batch_id, kept, "weight", "item_id", "rec_id", n=n, by=by)
        finally:
            kept.unpersist()

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return start(spark, writer, trigger)


def current_ranking(spark: SparkSession, store_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """The stored ranking: ``by`` columns, ``rnk``, ``weight`` and ``item_id``."""
    ranking = read_ranking(spark, store_dir)
    if ranking is None:
        schema = ", ".join([*(f"{b} STRING" for b in by), "rnk INT", "weight INT", "item_id STRING"])
        return spark.createDataFrame([], schema)
    return ranking.select(*by, "rnk", "weight", "item_id")


def start_current_weights(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep each item's current record: the one recorded last, equal times by the largest
    ``rec_id``.  A record that arrives late replaces no newer one, and a redelivered one
    changes nothing.  The state holds one record per item; rows without an item are left
    out."""
    records = read_landed(spark, landing_dir, ITEM_SCHEMA, max_files_per_batch).where("item_id IS NOT NULL")
    current = records.groupBy("item_id").agg(F.max(F.struct("recorded_at", "rec_id", "weight")).alias("latest"))
    return log_changes(current, log_dir, checkpoint_dir, trigger)


def current_weight_ranking(spark: SparkSession, log_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest distinct weights that items have now: rnk, weight, item_id.

    An item whose current weight is NULL is withdrawn.  Replaced weights don't rank, so an
    item pushed out of the ranking returns when those above it fall.  Of items with the
    same weight the one with the newest ``rec_id`` stands for all.
    """
    current = spark.read.parquet(log_dir).groupBy("item_id").agg(F.max("latest").alias("latest")).select("item_id", "latest.*")
    return top_n(current, "weight", "item_id", "rec_id", n).select("rnk", "weight", "item_id")


def start_weight_file_ranking(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    n: int = 10,
    trigger: dict | None = None,
    max_files_per_batch: int | None = None,
    max_bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the top ``n`` distinct weights of landed ``id,weight`` lines (the
    id of each weight's largest line id wins); malformed lines go to the
    quarantine with their reason."""
    lines = read_landed(spark, landing_dir, LINE_SCHEMA, max_files_per_batch, max_bytes_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        malformed = F.col("reason").isNotNull()
        # The text is kept of malformed lines only: the ranking has no use for it.
        text = [F.when(malformed, F.col(c)).alias(c) for c in ("file_name", "line")]
        classified = classify_weight_lines(batch).select("line_id", "id", "weight", "reason", *text).persist()
        try:
            bad = classified.where(malformed).select("line_id", "file_name", "line", "reason")
            append_once(spark, bad, quarantine_dir, batch_id, ["line_id", "file_name"])
            good = classified.where(F.col("reason").isNull()).select("weight", "id", "line_id")
            merge_into_ranking(spark, store_dir, batch_id, good, "weight", "id", "line_id", n=n)
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return start(spark, writer, trigger)


def start_windowed_top_n(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    n: int = 10,
    delay: str = "1 hour",
    trigger: dict | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Per hour of ``recorded_at``, the top ``n`` distinct weights, emitted once
    the watermark (trailing the latest record time by ``delay``) passes the
    hour.  Records arriving after their hour closed are dropped."""
    records = read_landed(spark, landing_dir, ITEM_SCHEMA, max_files_per_batch)
    per_weight = (
        records.where(F.col("weight").isNotNull())
        .withWatermark("recorded_at", delay)
        .groupBy(F.window("recorded_at", "1 hour"), "weight")
        .agg(F.max_by("item_id", "rec_id").alias("item_id"), F.max("rec_id").alias("rec_id"))
    )

    def emit(closed: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("window").orderBy(F.desc("weight"))
        ranked = closed.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= n)
        ranked.select(
            F.col("window.start").alias("hour_start"), "rnk", "weight", "item_id", F.lit(batch_id).cast("long").alias("batch_id")
        ).write.mode("append").parquet(out_dir)

    writer = per_weight.writeStream.outputMode("append").foreachBatch(emit).option("checkpointLocation", checkpoint_dir)
    return start(spark, writer, trigger)


def windowed_rankings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Emitted hourly rankings: ``hour_start``, ``rnk``, ``weight``, ``item_id``."""
    return spark.read.parquet(out_dir).select("hour_start", "rnk", "weight", "item_id").distinct()
