"""File jobs: read landed lines, validate every line, write text outputs.

Each job first writes a *classified* Parquet table below its output folder,
partitioned by ``status`` (``valid`` or ``quarantined``): one scan of the raw
lines yields both the typed rows and the quarantine (line id, file name,
text and the first rule broken).  The text outputs are then written from that
table, which also cuts the lineage back to the raw files, so a lost executor
recomputes from the written table rather than from the raw scan.

Output folders, below ``out_dir``:

* ``classified/status=valid``, ``classified/status=quarantined``
* series sort: ``first_records`` (the first five valid records) and ``blocks``
  (each key's block: the key, ``time,value`` lines in time order, ``----``)
* top ten: ``partials`` (Parquet rows ``file_name, weight, text``: each file's top ten
  as ``weight:id``, files in name order and smallest weight first) and ``ranking`` (``weight -> id``, smallest first)
* triple transform: ``outputs/kind=scaled``, ``kind=field``, ``kind=suffixed``
* series map report: ``report`` (one ``(key,{t=>v, ...})`` line per key)

The ``blocks`` folder is written from a global sort of one row per output line,
so a key's block may span several files and no block is ever built as a single
value; read in file-name order the folder gives the blocks key by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrank.functions.fields import wrap_int32
from keyrank.functions.render import join_text, plain
from keyrank.operators import formatting, ranking, series
from keyrank.plans import lines as lines_plans
from keyrank.session import new_run_dir
from keyrank.sources import lines as parsing
from keyrank.sources.tables import read_table
from keyrank.sources.text import in_file_order, read_lines

VALID = "valid"
QUARANTINED = "quarantined"


def write_classified(classified: DataFrame, typed: list[str], path: str) -> None:
    """Write classified lines partitioned by ``status``; valid rows keep the
    typed fields, quarantined rows the original text and reason."""
    ok = F.col("reason").isNull()
    out = classified.select(
        "line_id",
        "file_name",
        *typed,
        F.when(~ok, F.col("line")).alias("line"),
        "reason",
        F.when(ok, F.lit(VALID)).otherwise(F.lit(QUARANTINED)).alias("status"),
    )
    out.write.mode("errorifexists").partitionBy("status").parquet(path)


def read_status(spark: SparkSession, path: str, status: str) -> DataFrame:
    """Rows of one status from a classified table (the other partition is pruned)."""
    return spark.read.parquet(path).where(F.col("status") == status).drop("status")


def quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines of a classified table."""
    return read_status(spark, path, QUARANTINED).select("line_id", "file_name", "line", "reason")


def _written(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` and return them as read from ``path``, so that a job's text output
    and its returned rows come from one computation."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# -- series sort ------------------------------------------------------------


def sort_series_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The secondary-sort job: validate ``key,time,value`` lines, quarantine
    the malformed ones, report the first five valid records, and write each
    key's points in time order (equal times by line id) as text blocks.
    Returns the blocks as rows of ``key`` and ``block``."""
    classified_path = f"{out_dir}/classified"
    write_classified(parsing.classify_series_lines(lines), ["key", "time", "value"], classified_path)
    points = read_status(spark, classified_path, VALID).select("line_id", "key", "time", "value")

    first = ranking.take_first(points, "line_id", n=5).select(
        "line_id", formatting.format_records(F.col("key"), F.col("time"), F.col("value")).alias("line")
    )
    first.coalesce(1).sortWithinPartitions("line_id").select("line").write.text(f"{out_dir}/first_records")

    write_blocks(points, f"{out_dir}/blocks")

    sorted_ = series.secondary_sort(points, "key", "time", "line_id", ["value"])
    return sorted_.select("key", formatting.format_series_blocks(F.col("key"), F.col("points"), "time", "value").alias("block"))


def write_blocks(points: DataFrame, path: str) -> None:
    """Write the blocks as lines in one global sort on (key, part, time,
    line id): range partitioning splits a hot key over many tasks."""
    point_lines = points.select(
        "key",
        F.lit(1).alias("_part"),
        "time",
        "line_id",
        F.concat(plain(F.col("time")), F.lit(","), plain(F.col("value"))).alias("text"),
    )
    keys = points.select("key").distinct()
    edges = keys.select(
        "key", F.explode(F.array(F.lit(0), F.lit(2))).alias("_part")
    ).select(
        "key",
        "_part",
        F.lit(None).cast("int").alias("time"),
        F.lit(None).cast("long").alias("line_id"),
        F.when(F.col("_part") == 0, plain(F.col("key"))).otherwise(F.lit("----")).alias("text"),
    )
    in_file_order(point_lines.unionByName(edges), ["key", "_part", "time", "line_id"]).select("text").write.text(path)


def series_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the secondary-sort job over ``series_lines`` into a new run folder."""
    lines = read_table(spark, tables_dir, "series_lines").select("line_id", "file_name", "line")
    return sort_series_files(spark, lines, new_run_dir(spark, "series_sort_job"))


# -- series map report --------------------------------------------------------


def report_series_map(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Validate ``key,time,value`` lines and write the map report: one
    ``(key,{time=>value, ...})`` line per key, points in time order."""
    classified_path = f"{out_dir}/classified"
    write_classified(parsing.classify_series_lines(lines), ["key", "time", "value"], classified_path)
    points = read_status(spark, classified_path, VALID).select("line_id", "key", "time", "value")
    sorted_ = series.secondary_sort(points, "key", "time", "line_id", ["value"])
    report = sorted_.select("key", formatting.format_series_map(F.col("key"), F.col("points"), "time", "value").alias("line"))
    report = _written(report, f"{out_dir}/report_rows")
    report.select("line").write.text(f"{out_dir}/report")
    return report


def series_map_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the map-report job over ``series_lines`` into a new run folder."""
    lines = read_table(spark, tables_dir, "series_lines").select("line_id", "file_name", "line")
    return report_series_map(spark, lines, new_run_dir(spark, "series_map_report_job"))


# -- top ten ------------------------------------------------------------------


def rank_weight_files(spark: SparkSession, lines: DataFrame, out_dir: str, n: int = 10) -> DataFrame:
    """The top-ten job: validate ``id,weight`` lines, quarantine the malformed
    ones, write each file's partial ranking as ``weight:id`` lines and the final
    ranking of the ``n`` largest distinct weights as ``weight -> id`` lines,
    smallest first.  Returns ``rnk``, ``weight``, ``id`` and ``line``."""
    classified_path = f"{out_dir}/classified"
    write_classified(parsing.classify_weight_lines(lines), ["id", "weight"], classified_path)
    items = read_status(spark, classified_path, VALID).select("line_id", "file_name", "id", "weight")

    partials = ranking.top_n_per_group(items, "file_name", "weight", "id", "line_id", n=n)
    partials = partials.select("file_name", "weight", formatting.format_ranking(F.col("weight"), F.col("id"), sep=":").alias("text"))
    in_file_order(partials, ["file_name", "weight"]).write.parquet(f"{out_dir}/partials")

    final = ranking.top_n(items, "weight", "id", "line_id", n=n).select(
        "rnk", "weight", "id", formatting.format_ranking(F.col("weight"), F.col("id")).alias("line")
    )
    final = _written(final, f"{out_dir}/ranking_rows")
    final.coalesce(1).sortWithinPartitions("weight").select("line").write.text(f"{out_dir}/ranking")
    return final


def top_ten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the top-ten job over ``weight_lines`` into a new run folder."""
    lines = read_table(spark, tables_dir, "weight_lines").select("line_id", "file_name", "line")
    return rank_weight_files(spark, lines, new_run_dir(spark, "top_ten_job"))


# -- triple transform -----------------------------------------------------------


def _kind_row(kind: str, pos: int, text: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.lit(pos).alias("pos"), text.alias("text"))


def transform_triple_files(spark: SparkSession, lines: DataFrame, out_dir: str, factor: int = 2, suffix: str = "test") -> DataFrame:
    """The row-transform job: quarantine lines that do not parse, and write
    three text folders: the doubled lines (wrapping at 32 bits), the doubled
    fields one per line, and every original line with ``suffix``.  Returns
    rows of ``kind``, ``line_id``, ``pos`` and ``text``."""
    classified_path = f"{out_dir}/classified"
    classified = parsing.classify_triple_lines(lines)
    ok = F.col("reason").isNull()
    classified.select(
        "line_id", "file_name", "a", "b", "c", "line", "reason",
        F.when(ok, F.lit(VALID)).otherwise(F.lit(QUARANTINED)).alias("status"),
    ).write.mode("errorifexists").partitionBy("status").parquet(classified_path)

    rows = _triple_outputs(spark.read.parquet(classified_path), factor, suffix)
    rows.select("kind", "text").write.partitionBy("kind").text(f"{out_dir}/outputs")
    return rows


def _triple_outputs(classified: DataFrame, factor: int, suffix: str) -> DataFrame:
    doubled = [wrap_int32(F.col(f).cast("long") * F.lit(factor)) for f in ("a", "b", "c")]
    suffixed = _kind_row("suffixed", 0, F.concat(F.col("line"), F.lit(suffix)))
    produced = F.when(
        F.col("status") == VALID,
        F.array(
            _kind_row("scaled", 0, join_text(",", *doubled)),
            *[_kind_row("field", i, plain(d)) for i, d in enumerate(doubled)],
            suffixed,
        ),
    ).otherwise(F.array(suffixed))
    return classified.select("line_id", F.inline(produced)).select("kind", "line_id", "pos", "text")


def triple_transform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the row-transform job over ``triple_lines`` into a new run folder."""
    lines = read_table(spark, tables_dir, "triple_lines").select("line_id", "file_name", "line")
    return transform_triple_files(spark, lines, new_run_dir(spark, "triple_transform_job"))


# -- jobs over text folders --------------------------------------------------------

TEXT_JOBS = {
    "series_sort": sort_series_files,
    "series_map_report": report_series_map,
    "top_ten": rank_weight_files,
    "triple_transform": transform_triple_files,
}


def run_text_job(spark: SparkSession, job: str, input_dir: str, out_dir: str) -> DataFrame:
    """Run one of ``TEXT_JOBS`` over the text files below ``input_dir``.

    Input order is file name, then position in the file: it orders equal times, and the
    last id of an equal weight wins across files.  Besides the job's own outputs,
    ``out_dir`` receives ``quarantine``: every malformed line with its file, line number
    and the first rule it breaks.
    """
    lines = read_lines(spark, input_dir, numbering="folder").select(F.col("pos").alias("line_id"), "file_name", "line")
    result = TEXT_JOBS[job](spark, lines, out_dir)
    classified = f"{out_dir}/classified"
    starts = spark.read.parquet(classified).groupBy("file_name").agg(F.min("line_id").alias("first"))
    quarantine(spark, classified).join(starts, "file_name").select(
        "file_name", (F.col("line_id") - F.col("first") + 1).alias("line_no"), "line", "reason"
    ).write.parquet(f"{out_dir}/quarantine")
    return result


def run_text_folders(spark: SparkSession, series_dir: str, weights_dir: str, triples_dir: str, out_dir: str) -> DataFrame:
    """Run all four jobs and return every published record with the output it is in:
    ``sorted``, ``report``, ``ranking``, ``scaled``, ``field`` or ``suffixed``."""
    record = lambda df, name, col: df.select(F.lit(name).alias("output"), F.col(col).alias("record"))
    return (
        record(run_text_job(spark, "series_sort", series_dir, f"{out_dir}/series_sort"), "sorted", "block")
        .union(record(run_text_job(spark, "series_map_report", series_dir, f"{out_dir}/series_map_report"), "report", "line"))
        .union(record(run_text_job(spark, "top_ten", weights_dir, f"{out_dir}/top_ten"), "ranking", "line"))
        .union(
            run_text_job(spark, "triple_transform", triples_dir, f"{out_dir}/triple_transform").select(
                F.col("kind").alias("output"), F.col("text").alias("record")
            )
        )
    )


# -- reference SQL ----------------------------------------------------------------

SERIES_SORT_JOB_SQL = (
    lines_plans.SERIES_LINES_CLASSIFIED_CTE
    + """
SELECT key, concat_ws(chr(10), key,
                      string_agg(CAST(time AS VARCHAR) || ',' || CAST(value AS VARCHAR), chr(10) ORDER BY time, line_id),
                      '----') AS block
FROM c WHERE reason IS NULL GROUP BY key
"""
)

SERIES_MAP_REPORT_JOB_SQL = (
    lines_plans.SERIES_LINES_CLASSIFIED_CTE
    + """
SELECT key, '(' || key || ',{' ||
       string_agg(CAST(time AS VARCHAR) || '=>' || CAST(value AS VARCHAR), ', ' ORDER BY time, line_id) || '})' AS line
FROM c WHERE reason IS NULL GROUP BY key
"""
)

TOP_TEN_JOB_SQL = (
    lines_plans.WEIGHT_LINES_CLASSIFIED_CTE
    + """,
d AS (SELECT weight, arg_max_null(id, line_id) AS id FROM c WHERE reason IS NULL GROUP BY weight)
SELECT CAST(row_number() OVER (ORDER BY weight DESC) AS INTEGER) AS rnk, weight, id,
       CAST(weight AS VARCHAR) || ' -> ' || id AS line
FROM d ORDER BY weight DESC LIMIT 10
"""
)

TRIPLE_TRANSFORM_JOB_SQL = (
    lines_plans.TRIPLE_LINES_CLASSIFIED_CTE
    + """,
w AS (SELECT line_id, line, reason,
             {a} AS da, {b} AS db, {c} AS dc FROM c)
SELECT 'scaled' AS kind, line_id, 0 AS pos, concat_ws(',', da, db, dc) AS text FROM w WHERE reason IS NULL
UNION ALL
SELECT 'field', line_id, unnest([0, 1, 2]), unnest([CAST(da AS VARCHAR), CAST(db AS VARCHAR), CAST(dc AS VARCHAR)])
FROM w WHERE reason IS NULL
UNION ALL
SELECT 'suffixed', line_id, 0, line || 'test' FROM w
""".format(
        a=lines_plans.WRAP32_DOUBLE_SQL_EXPR.format(x="a"),
        b=lines_plans.WRAP32_DOUBLE_SQL_EXPR.format(x="b"),
        c=lines_plans.WRAP32_DOUBLE_SQL_EXPR.format(x="c"),
    )
)
