"""Fixed schemas of landed files, the streaming readers for them, and writes that a
replayed micro-batch does not repeat.

A landing folder receives Parquet files over time (possibly in
``key=value`` subfolders); each file is one delivery and is read whole, so a
micro-batch never holds part of a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from keyrank.sources.text import locate_lines

# Raw lines of landed text files: id (a later line of a file has a larger id),
# source file path and the line without its terminator.
LINE_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"

# Typed time-series points; a redelivered point repeats as an identical row.
POINT_SCHEMA = "point_id BIGINT, series_key STRING, t INT, v INT, arrived_at TIMESTAMP"

# Typed weighted-item records; a redelivered record repeats as an identical row.
ITEM_SCHEMA = "rec_id BIGINT, item_id STRING, weight INT, category STRING, shard INT, recorded_at TIMESTAMP"


def _batches_of(reader: DataStreamReader, files: int | None, size: int | None) -> DataStreamReader:
    """Limit micro-batches to a number of files or to a size in bytes.  A size keeps the
    number of micro-batches in step with the data when files are many and small."""
    if files:
        reader = reader.option("maxFilesPerTrigger", files)
    return reader.option("maxBytesPerTrigger", size) if size else reader


def read_landed(
    spark: SparkSession, landing_dir: str, schema: str, max_files_per_batch: int | None = None, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing in ``landing_dir``,
    with exactly the columns of ``schema``.  Give one of the two limits at most."""
    reader = _batches_of(spark.readStream.schema(schema), max_files_per_batch, max_bytes_per_batch)
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    return reader.parquet(landing_dir).select(*columns)


def read_landed_text(
    spark: SparkSession, landing_dir: str, max_files_per_batch: int | None = None, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the lines of the text files landing below
    ``landing_dir``; number them per micro-batch with
    :func:`keyrank.sources.text.number_lines`.  See :func:`read_landed` for the limits."""
    reader = _batches_of(spark.readStream.option("recursiveFileLookup", "true"), max_files_per_batch, max_bytes_per_batch)
    return locate_lines(reader.text(landing_dir), landing_dir)


def batch_rows(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame | None:
    """What :func:`append_once` wrote for one micro-batch, or None.  Only its own folder is
    listed, so a batch costs the same however many came before."""
    try:
        return spark.read.option("basePath", table_dir).parquet(f"{table_dir}/batch_id={batch_id}")
    except AnalysisException:
        return None


def append_once(spark: SparkSession, rows: DataFrame, table_dir: str, batch_id: int, keys: Sequence[str], by: Sequence[str] = ()) -> None:
    """Append the rows of a micro-batch that ``table_dir`` does not hold yet, told apart
    by ``keys``.  A batch that runs again after a stop finds its own rows there and adds
    the rest.  The table is partitioned by ``batch_id`` and then ``by``."""
    held = batch_rows(spark, table_dir, batch_id)
    if held is not None:
        rows = rows.join(held.select(*keys), list(keys), "left_anti").select(*rows.columns)
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch_id", *by).parquet(table_dir)


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}
"""State on disk with bounded memory.  Spark's default store holds every key in the heap of
its task, which grows with the stream.  Each micro-batch writes its state out at its end: a
changelog would leave it in memory, and the partitions that are done would take the memory
of those at work, which then write in tiny pieces."""


def start(spark: SparkSession, writer: DataStreamWriter, trigger: dict | None) -> StreamingQuery:
    """Start a stream writer with ``trigger`` (for example
    ``{"availableNow": True}`` or ``{"processingTime": "1 minute"}``).  Its state is kept by
    ``STATE_STORE``, unless the session names a store or the checkpoint began with another."""
    chosen = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    ours = {} if chosen else {name: value for name, value in STATE_STORE.items() if spark.conf.get(name, None) is None}
    for name, value in ours.items():
        spark.conf.set(name, value)
    try:
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        for name in ours:
            spark.conf.unset(name)


def log_changes(groups: DataFrame, log_dir: str, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    """Start a running aggregation and append to ``log_dir`` the groups that each
    micro-batch changed.  A batch that runs again after a stop logs the same values
    again, so readers must take a group's largest or newest values, never their sum."""

    def log(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(log_dir)

    return start(groups.sparkSession, groups.writeStream.outputMode("update").foreachBatch(log).option("checkpointLocation", checkpoint_dir), trigger)
