"""Loads of landed text lines into typed tables, once per file.

Lines are read as a stream over the landing folder, validated with the strict
positional rules of :mod:`keyrank.sources.lines`, and written by Spark's file
sink into one table partitioned by ``status``: ``valid`` rows carry the typed
fields, ``quarantined`` rows the original text and the first rule broken.
The sink's metadata log commits each micro-batch exactly once and the
checkpoint records which files were read, so a load that is rerun, or stopped
and restarted, never loads a file twice, and a micro-batch (whole files) is
either committed entirely or not at all.

Run with ``{"availableNow": True}`` it is a batch load of everything landed so
far; with ``{"processingTime": ...}`` it ingests files continuously as they
land.  Readers must read the table folder itself (not its subfolders), so that
only committed files are seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyrank.sources import lines as parsing
from keyrank.sources.text import number_lines
from keyrank.streaming.ranking_store import merge_into_ranking
from keyrank.streaming.sources import LINE_SCHEMA, append_once, batch_rows, read_landed, read_landed_text, start

VALID = "valid"
QUARANTINED = "quarantined"

_FORMATS = {
    "series": (parsing.classify_series_lines, ["key", "time", "value"]),
    "weight": (parsing.classify_weight_lines, ["id", "weight"]),
    "triple": (parsing.classify_triple_lines, ["a", "b", "c"]),
}


def classify_for_load(lines: DataFrame, kind: str, place: Sequence[str] = ("line_id", "file_name")) -> DataFrame:
    """Classified lines as stored by the load: the columns ``place``, typed fields for
    valid lines, text and reason for quarantined ones, and ``status``."""
    classify, typed = _FORMATS[kind]
    return _with_status(classify(lines), list(place), typed)


def _with_status(classified: DataFrame, place: list[str], typed: list[str]) -> DataFrame:
    ok = F.col("reason").isNull()
    return classified.select(
        *place,
        *typed,
        F.when(~ok, F.col("line")).alias("line"),
        "reason",
        F.when(ok, F.lit(VALID)).otherwise(F.lit(QUARANTINED)).alias("status"),
    )


def start_line_load(
    spark: SparkSession,
    kind: str,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_batch: int | None = None,
    max_bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start loading ``kind`` lines (``series``, ``weight`` or ``triple``) from
    ``landing_dir`` into ``table_dir``."""
    lines = read_landed(spark, landing_dir, LINE_SCHEMA, max_files_per_batch, max_bytes_per_batch)
    writer = (
        classify_for_load(lines, kind)
        .writeStream.format("parquet")
        .partitionBy("status")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return start(spark, writer, trigger)


def load_lines(
    spark: SparkSession,
    kind: str,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_batch: int | None = None,
    max_bytes_per_batch: int | None = None,
) -> None:
    """Load every file landed so far that earlier runs have not loaded, then return."""
    query = start_line_load(spark, kind, landing_dir, table_dir, checkpoint_dir, {"availableNow": True}, max_files_per_batch, max_bytes_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_text_load(
    spark: SparkSession,
    kind: str,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    ranking_dir: str | None = None,
    trigger: dict | None = None,
    max_files_per_batch: int | None = None,
    max_bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start loading the text files landing below ``landing_dir``, each once.

    Rows carry ``file_name`` and ``line_no``; otherwise the table is that of
    :func:`start_line_load`, partitioned by micro-batch as well.  For ``weight`` lines,
    ``ranking_dir`` keeps the ten largest distinct weights current, each with its last
    id in order of file name and line.
    """
    classify, typed = _FORMATS[kind]
    place = F.concat("file_name", F.lit("\u0000"), F.lpad(F.col("line_no").cast("string"), 19, "0"))

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = _with_status(classify(number_lines(batch)), ["file_name", "line_no"], typed)
        append_once(spark, rows, table_dir, batch_id, ["file_name", "line_no"], by=["status"])
        written = batch_rows(spark, table_dir, batch_id) if ranking_dir else None
        if written is not None:
            good = written.where(F.col("status") == VALID).select("weight", "id", place.alias("place"))
            merge_into_ranking(spark, ranking_dir, batch_id, good, "weight", "id", "place")

    lines = read_landed_text(spark, landing_dir, max_files_per_batch, max_bytes_per_batch)
    return start(spark, lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir), trigger)


def file_ledger(spark: SparkSession, table_dir: str, total: str) -> DataFrame:
    """What every file of a text load held: ``file_name``, ``n_lines``, ``n_valid``,
    ``n_malformed`` and the sum ``total`` of the named number field over valid lines."""
    valid = F.col("status") == VALID
    return (
        spark.read.parquet(table_dir)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(valid).alias("n_valid"),
            F.count_if(~valid).alias("n_malformed"),
            F.coalesce(F.sum(F.when(valid, F.col(total).cast("long"))), F.lit(0)).alias("total"),
        )
    )


def loaded(spark: SparkSession, table_dir: str, status: str = VALID) -> DataFrame:
    """Committed rows of one status of a load table."""
    return spark.read.parquet(table_dir).where(F.col("status") == status).drop("status")


def loaded_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed points of a series load: line id, file, key, time, value."""
    return loaded(spark, table_dir).select("line_id", "file_name", "key", "time", "value")


def loaded_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed items of a weight load: line id, file, id, weight."""
    return loaded(spark, table_dir).select("line_id", "file_name", "id", "weight")


def quarantined(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantined lines of a load table with the first rule each breaks."""
    return loaded(spark, table_dir, QUARANTINED).select("line_id", "file_name", "line", "reason")
