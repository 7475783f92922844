"""Streaming jobs over landed time-series points.

* :func:`start_point_dedup` passes each point on exactly once: either Spark's
  streaming deduplication remembers every ``point_id`` in the state store
  (a redelivery may come much later, so ids are kept unless a redelivery
  window is given; use the RocksDB state store provider for large state) and
  the file sink commits each micro-batch once, or each micro-batch is merged
  into the table, which then is the memory of seen ids.  The same clean table backs :func:`sorted_series`, the
  secondary sort kept current as points arrive.
* :func:`start_group_sizes` keeps running distinct-point counts per key in the
  state store and appends each micro-batch's changed counts to a changelog;
  counts only grow, so the current count of a key is its largest logged one,
  and a replayed micro-batch logs the same values again.
* :func:`start_late_counts` does so for the points that arrived late, and forgets
  points once the arrival-time watermark has passed them.
* :func:`start_sessions` cuts each series into stretches of activity; a late point may
  join two of them.
* :func:`start_time_buckets` emits hourly per-key summaries once the event-time
  watermark passes the end of the hour; later points for a closed hour are
  dropped, as are redeliveries within the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyrank.operators.series import secondary_sort_rows
from keyrank.plans.upsert import merge_points
from keyrank.streaming.sources import POINT_SCHEMA, log_changes, read_landed, start


def _unique(points: DataFrame, redelivery_window: str | None) -> DataFrame:
    if redelivery_window:
        return points.withWatermark("arrived_at", redelivery_window).dropDuplicatesWithinWatermark(["point_id"])
    return points.dropDuplicates(["point_id"])


def start_point_dedup(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_batch: int | None = None,
    redelivery_window: str | None = None,
    method: str = "state",
) -> StreamingQuery:
    """Append each distinct point of the stream to ``table_dir`` exactly once.

    With ``method="state"`` Spark's streaming deduplication remembers the ids.
    By default every id is kept for ever, since a redelivery may come
    arbitrarily late; when redeliveries are known to arrive within
    ``redelivery_window`` (for example ``"3 days"``) of the first delivery, ids
    are forgotten once the arrival-time watermark passes them.

    With ``method="merge"`` each micro-batch is merged into the table with
    :func:`keyrank.plans.upsert.merge_points`: copies collapse in the batch's
    partial aggregate before any shuffle (so one point redelivered very often
    never crowds a single task), the table itself is the memory of seen ids,
    and only the id blocks the batch touches are read.  A replayed micro-batch
    adds nothing.
    """
    points = read_landed(spark, landing_dir, POINT_SCHEMA, max_files_per_batch)
    if method == "merge":

        def merge(batch: DataFrame, batch_id: int) -> None:
            merge_points(spark, batch, table_dir)

        return start(spark, points.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir), trigger)
    if method != "state":
        raise ValueError(f"method must be 'state' or 'merge', not {method!r}")
    writer = (
        _unique(points, redelivery_window)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return start(spark, writer, trigger)


def clean_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of a deduplicated points table (either method)."""
    return spark.read.parquet(table_dir).select("point_id", "series_key", "t", "v", "arrived_at")


def sorted_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct point so far with its position in its key's time order
    (NULL time first, equal times by point id)."""
    pts = clean_points(spark, table_dir)
    rows = secondary_sort_rows(pts, "series_key", "t", "point_id")
    return rows.select("series_key", "pos", "t", "v", "point_id")


def start_group_sizes(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_batch: int | None = None,
    redelivery_window: str | None = None,
) -> StreamingQuery:
    """Keep distinct-point counts per key (NULL key its own group).  See
    :func:`start_point_dedup` for ``redelivery_window``."""
    points = read_landed(spark, landing_dir, POINT_SCHEMA, max_files_per_batch)
    return _log_counts(_unique(points, redelivery_window), "n", log_dir, checkpoint_dir, trigger)


def _log_counts(points: DataFrame, n: str, log_dir: str, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    """Count the rows of each key and append the counts that a micro-batch changed."""
    return log_changes(points.groupBy("series_key").agg(F.count(F.lit(1)).alias(n)), log_dir, checkpoint_dir, trigger)


def group_sizes(spark: SparkSession, log_dir: str) -> DataFrame:
    """Current distinct-point count per key from a group-size changelog."""
    return spark.read.parquet(log_dir).groupBy("series_key").agg(F.max("n").alias("n"))


def start_late_counts(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    epoch: str,
    lateness: int = 3600,
    delay: str = "1 hour",
    trigger: dict | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep counts per key (NULL key its own group) of the distinct points that arrived
    more than ``lateness`` seconds after their own time, ``epoch`` plus ``t`` seconds.

    The watermark follows ``arrived_at``, not the point's own time, so being late never
    loses a point; files must land in about the order of arrival, at most ``delay``
    apart.  A redelivered copy carries the same ``arrived_at``: it is known for as long
    as the watermark has not passed it, and dropped as old from then on.
    """
    own_time = F.timestamp_seconds(F.unix_seconds(F.lit(epoch).cast("timestamp")) + F.col("t"))
    late = (
        read_landed(spark, landing_dir, POINT_SCHEMA, max_files_per_batch)
        .where(F.unix_micros("arrived_at") - F.unix_micros(own_time) > lateness * 1_000_000)
        .withWatermark("arrived_at", delay)
        .dropDuplicates(["point_id", "arrived_at"])
    )
    return _log_counts(late, "n_late", log_dir, checkpoint_dir, trigger)


def late_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Current number of late points per key; keys without any have no row."""
    return spark.read.parquet(log_dir).groupBy("series_key").agg(F.max("n_late").alias("n_late"))


def start_sessions(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    gap: int = 3600,
    trigger: dict | None = None,
    max_files_per_batch: int | None = None,
    redelivery_window: str | None = None,
) -> StreamingQuery:
    """Keep what :func:`series_sessions` needs to cut each series where two consecutive
    points lie more than ``gap`` seconds apart.

    Points within one cell of ``gap`` seconds always share a session, so the state holds
    a cell's first and last time and its number of distinct points, however many there
    are.  Cells never close: a point counts however late it is.  Rows without key or time
    are left out.  See :func:`start_point_dedup` for ``redelivery_window``.
    """
    points = read_landed(spark, landing_dir, POINT_SCHEMA, max_files_per_batch).where("series_key IS NOT NULL AND t IS NOT NULL")
    cells = (
        _unique(points, redelivery_window)
        .groupBy("series_key", F.floor(F.col("t") / gap).alias("cell"))
        .agg(F.min("t").alias("start_t"), F.max("t").alias("end_t"), F.count(F.lit(1)).alias("n"))
    )
    return log_changes(cells, log_dir, checkpoint_dir, trigger)


def series_sessions(spark: SparkSession, log_dir: str, gap: int = 3600) -> DataFrame:
    """All sessions so far: series_key, start_t, end_t and n, its distinct points.
    ``gap`` must be that of :func:`start_sessions`."""
    cells = spark.read.parquet(log_dir).groupBy("series_key", "cell").agg(F.min("start_t").alias("start_t"), F.max("end_t").alias("end_t"), F.max("n").alias("n"))
    along = Window.partitionBy("series_key").orderBy("cell")
    opens = F.coalesce(F.col("start_t").cast("long") - F.lag("end_t").over(along) > gap, F.lit(True))
    numbered = cells.withColumn("opens", opens).withColumn("session", F.sum(F.col("opens").cast("int")).over(along))
    return (
        numbered.groupBy("series_key", "session")
        .agg(F.min("start_t").alias("start_t"), F.max("end_t").alias("end_t"), F.sum("n").alias("n"))
        .drop("session")
    )


def start_time_buckets(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    epoch: str,
    delay: str = "1 hour",
    trigger: dict | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Hourly per-key summaries (points, points with a value, min, max and sum
    of values), emitted once the watermark closes each hour.

    A point's event time is ``epoch`` plus ``t`` seconds; the watermark trails
    the largest event time seen by ``delay``.  Copies count once.  A late point
    still counts as long as its hour is open.
    """
    points = read_landed(spark, landing_dir, POINT_SCHEMA, max_files_per_batch)
    timed = points.where(F.col("series_key").isNotNull() & F.col("t").isNotNull()).withColumn(
        "event_time", F.timestamp_seconds(F.unix_seconds(F.lit(epoch).cast("timestamp")) + F.col("t"))
    )
    hourly = (
        timed.withWatermark("event_time", delay)
        .withColumn("window", F.window("event_time", "1 hour"))
        .drop("event_time")
        .dropDuplicates(["window", "point_id"])
        .groupBy("window", "series_key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("v").alias("n_v"),
            F.min("v").alias("min_v"),
            F.max("v").alias("max_v"),
            F.sum(F.col("v").cast("long")).alias("sum_v"),
        )
    )
    out = hourly.select(
        "series_key",
        (F.unix_seconds(F.col("window.start")) - F.unix_seconds(F.lit(epoch).cast("timestamp"))).alias("bucket_start"),
        "n",
        "n_v",
        "min_v",
        "max_v",
        "sum_v",
    )
    writer = (
        out.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return start(spark, writer, trigger)
