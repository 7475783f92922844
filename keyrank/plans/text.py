"""Text round trips over the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrank.operators.formatting import format_records
from keyrank.session import new_run_dir
from keyrank.sources.tables import read_table
from keyrank.sources.text import read_lines, write_lines as write_text_lines


def write_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every stored point as a ``key,t,v`` line, ordered by key (binary,
    NULL first), time (NULL first) and point id, into a new text folder; read
    the folder back as ``pos`` (1-based position in file-name order) and
    ``line``."""
    points = read_table(spark, tables_dir, "series_points")
    rendered = points.select(
        "series_key", "t", "point_id", format_records(F.col("series_key"), F.col("t"), F.col("v")).alias("line")
    )
    folder = f"{new_run_dir(spark, 'write_lines')}/lines"
    write_text_lines(
        rendered,
        folder,
        order_by=[F.asc_nulls_first("series_key"), F.asc_nulls_first("t"), F.asc("point_id")],
    )
    return read_lines(spark, folder, numbering="folder").select("pos", "line")


WRITE_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY series_key ASC NULLS FIRST, t ASC NULLS FIRST, point_id) AS BIGINT) AS pos,
       concat_ws(',', coalesce(series_key, ''), coalesce(CAST(t AS VARCHAR), ''), coalesce(CAST(v AS VARCHAR), '')) AS line
FROM series_points
"""
