"""A load of ``id,weight`` text files in which a file sent again replaces its old content.

A file counts as sent again when its size or time of change differs from the last load.
Spark's readers pass over files of no bytes, so a file that is to lose all its lines must be
sent with an empty one.  Files that are gone keep their last content.

Below the table's folder lie

* ``load-…``: one folder per load with the classified ``lines`` of the files it read, and
  in ``tops`` the ranking of each of these files by itself,
* ``loads``: one small file per load that names its folder, and the files read with their
  size and time of change.

That file appears in a single step and switches all its files to their new content at
once.  A load that stopped halfway left no such file, and the next one reads the same
files anew.  The ranking merges those of the latest content of every file, so a
correction reads nothing but the files sent again.  One load into a table runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrank.operators.ranking import merge_top_n, top_n_per_group
from keyrank.sources.text import locate_lines, number_lines, relative_name
from keyrank.streaming.loads import QUARANTINED, VALID, classify_for_load

LOADS = "load int, folder string, file_name string, size long, changed timestamp"
LINES = "file_name string, line_no long, id string, weight int, line string, reason string, status string, folder string"
TOPS = "file_name string, weight int, id string, place struct<file_name: string, line_no: long>, folder string"


def _loads(spark: SparkSession, table_dir: str) -> DataFrame:
    try:
        return spark.read.schema(LOADS).parquet(f"{table_dir}/loads")
    except AnalysisException:
        return spark.createDataFrame([], LOADS)  # nothing has been loaded yet


def _latest(loads: DataFrame) -> DataFrame:
    """The last load of every file."""
    return loads.groupBy("file_name").agg(F.max(F.struct("load", "folder", "size", "changed")).alias("last")).select("file_name", "last.*")


def load_files(spark: SparkSession, landing_dir: str, table_dir: str, n: int = 10) -> int:
    """Load the files below ``landing_dir`` that are new or were sent again, and return
    their number.  Rankings keep the ``n`` largest distinct weights."""
    loads = _loads(spark, table_dir)
    about = [F.col(f"_metadata.{name}") for name in ("file_path", "file_size", "file_modification_time")]
    there = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_dir)
    there = there.select(relative_name(landing_dir).alias("file_name"), *[c.alias(name) for c, name in zip(about, ("path", "size", "changed"))])
    sent = there.join(_latest(loads), ["file_name", "size", "changed"], "left_anti").collect()
    if not sent:
        return 0
    folder = f"load-{uuid.uuid4().hex[:12]}"
    text = spark.read.option("recursiveFileLookup", "true").text(landing_dir).where(F.col("_metadata.file_path").isin([f.path for f in sent]))
    lines = classify_for_load(number_lines(locate_lines(text, landing_dir)), "weight", ["file_name", "line_no"])
    lines.withColumn("folder", F.lit(folder)).write.parquet(f"{table_dir}/{folder}/lines")
    items = spark.read.schema(LINES).parquet(f"{table_dir}/{folder}/lines").where(F.col("status") == VALID)
    tops = top_n_per_group(items.withColumn("place", F.struct("file_name", "line_no")), "file_name", "weight", "id", "place", n)
    tops.drop("rnk").withColumn("folder", F.lit(folder)).write.parquet(f"{table_dir}/{folder}/tops")
    number = (loads.agg(F.max("load")).first()[0] or 0) + 1
    named = spark.createDataFrame([(number, folder, f.file_name, f.size, f.changed) for f in sent], LOADS)
    named.coalesce(1).write.mode("append").parquet(f"{table_dir}/loads")
    return len(sent)


def _current(spark: SparkSession, table_dir: str, part: str, schema: str) -> DataFrame:
    """Rows of ``part`` that belong to the latest content of their file."""
    latest = _latest(_loads(spark, table_dir)).select("file_name", "folder")
    folders = [f"{table_dir}/{row.folder}/{part}" for row in latest.select("folder").distinct().collect()]
    rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return rows.join(latest, ["file_name", "folder"], "left_semi").drop("folder")


def current_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """The valid lines: file_name, line_no, id, weight."""
    return _current(spark, table_dir, "lines", LINES).where(F.col("status") == VALID).select("file_name", "line_no", "id", "weight")


def current_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The malformed lines with the first rule each breaks: file_name, line_no, line, reason."""
    return _current(spark, table_dir, "lines", LINES).where(F.col("status") == QUARANTINED).select("file_name", "line_no", "line", "reason")


def current_ranking(spark: SparkSession, table_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest distinct weights (at most as many as loads keep), each with the id
    of its last line by file name and place in the file: rnk, weight, id, place."""
    return merge_top_n(_current(spark, table_dir, "tops", TOPS), "weight", "id", "place", n)
