"""Compaction of a points table that a stream left in many small files.

Below the table's folder lie

* ``landed``: the files that the stream writes, left as they are,
* ``compacted``: few files per UTC day of ``arrived_at``, written by compactions,
* ``snapshots``: one small file per compaction, naming the folder that holds each day
  and the landed files whose rows are in there.

The table is what the newest snapshot names, plus the landed files it does not name.
That one file appears in a single step, so readers see the table as before or as after.
Files that land meanwhile are in neither list and keep counting.  A compaction that
stopped halfway left no snapshot: nothing changed, and the next one does the work anew.
Replaced files are not deleted here; :func:`replaced_files` lists them for the owner.
One compaction of a table runs at a time; of two, the later one to finish fails.
"""

from __future__ import annotations

import uuid
from collections import Counter
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrank.streaming.sources import POINT_SCHEMA

SNAPSHOT = "version long, day date, folder string, replaced string"
ROWS_PER_FILE = 1_000_000
POINTS = [column.split()[0] for column in POINT_SCHEMA.split(", ")]


def _landed_files(spark: SparkSession, table_dir: str) -> set[str]:
    try:
        return set(spark.read.parquet(f"{table_dir}/landed").inputFiles())
    except AnalysisException:
        return set()  # nothing has landed yet


def _snapshot(spark: SparkSession, table_dir: str) -> tuple[int, dict, set[str]]:
    """Number of the newest snapshot, the folder of each day, and the replaced files."""
    try:
        rows = spark.read.parquet(f"{table_dir}/snapshots").select("version", "day", "folder", "replaced")
    except AnalysisException:
        return 0, {}, set()
    newest = rows.agg(F.max("version")).first()[0]
    rows = rows.where(F.col("version") == newest).collect()
    return newest, {r.day: r.folder for r in rows if r.folder}, {r.replaced for r in rows if r.replaced}


def _read(spark: SparkSession, files: list[str]) -> DataFrame:
    """The rows of Parquet files, with the day each arrived and where it is stored."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86_400).cast("int"))
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    return spark.read.schema(POINT_SCHEMA).parquet(*files).select(*POINTS, day.alias("day"), *place)


def _current(spark: SparkSession, table_dir: str) -> DataFrame:
    _, folders, replaced = _snapshot(spark, table_dir)
    parts = [sorted(folders.values()), sorted(_landed_files(spark, table_dir) - replaced)]
    return reduce(DataFrame.union, [_read(spark, files) for files in parts if files])


def current_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of the table, each exactly once whatever has been compacted."""
    return _current(spark, table_dir).select(*POINTS)


def replaced_files(spark: SparkSession, table_dir: str) -> list[str]:
    """Landed files that no reader starting now looks at."""
    return sorted(_snapshot(spark, table_dir)[2] & _landed_files(spark, table_dir))


def _write_days(rows: DataFrame, sizes: Counter, folder: str, rows_per_file: int) -> None:
    """Write ``rows`` with one subfolder per day, in at most one file per started
    ``rows_per_file`` of the day's rows, which ``sizes`` counts."""
    files = F.create_map(*[F.lit(x) for day, n in sizes.items() for x in (day, -(-n // rows_per_file))])
    # A row goes by where it was stored, so a repeated task deals it to the same file.
    part = F.pmod(F.xxhash64("file", "row"), files[F.col("day")])
    dealt = rows.withColumn("part", part).repartition("day", "part")
    dealt.select(*POINTS, "day").write.partitionBy("day").parquet(folder)


def _publish(spark: SparkSession, table_dir: str, version: int, folders: dict, replaced: set[str]) -> None:
    """Make a snapshot the newest one, by a single file."""
    rows = [(version, day, folder, None) for day, folder in folders.items()] + [(version, None, None, file) for file in sorted(replaced)]
    snapshot = spark.createDataFrame(rows, SNAPSHOT).coalesce(1)
    snapshot.write.mode("errorifexists").parquet(f"{table_dir}/snapshots/number={version}")


def compact(spark: SparkSession, table_dir: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Move the rows of all landed files into few files per day.  Only days that got new
    rows are written again.  Rows are kept as they are, copies and NULLs included;
    ``arrived_at`` must not be NULL."""
    version, folders, replaced = _snapshot(spark, table_dir)
    landed = _landed_files(spark, table_dir)
    new = sorted(landed - replaced)
    if not new:
        return
    rows = _read(spark, new)
    sizes = Counter(dict(rows.groupBy("day").count().collect()))
    touched = [folders[day] for day in sizes if day in folders]
    if touched:
        held = _read(spark, touched)
        sizes.update(dict(held.groupBy("day").count().collect()))
        rows = rows.union(held)
    folder = f"{table_dir}/compacted/{uuid.uuid4().hex}"
    _write_days(rows, sizes, folder, rows_per_file)
    written = {day: f"{folder}/day={day}" for day in sizes}
    _publish(spark, table_dir, version + 1, folders | written, (replaced & landed) | set(new))


def files_per_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each UTC day of ``arrived_at``: its rows ``n``, the landed files that hold or
    held them, and the files that hold them now."""
    landed = _read(spark, [f"{table_dir}/landed"]).groupBy("day").agg(F.count_distinct("file").alias("files_before"))
    now = _current(spark, table_dir).groupBy("day").agg(F.count("*").alias("n"), F.count_distinct("file").alias("files_after"))
    return now.join(landed, "day").select("day", "n", "files_before", "files_after")
