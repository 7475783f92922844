"""Queries over the raw line tables ``series_lines``, ``weight_lines`` and
``triple_lines``: one row per text line with ``line_id`` (a later line of a
file has a larger id), ``file_name`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrank.operators import formatting, ranking, transforms
from keyrank.operators.partitions import map_partitions, suffix_lines
from keyrank.sources import lines as parsing
from keyrank.sources.tables import read_table

SERIES_LINES = "series_lines"
WEIGHT_LINES = "weight_lines"
TRIPLE_LINES = "triple_lines"

# Shared DuckDB fragments: a valid number field, and the classified lines.
_NUM = "regexp_full_match({f}, '[+-]?[0-9]+') AND try_cast({f} AS INTEGER) IS NOT NULL"
SERIES_LINES_CLASSIFIED_CTE = f"""
WITH s AS (SELECT line_id, file_name, line, string_split(line, ',') AS f FROM series_lines),
c AS (SELECT line_id, file_name, line, f[1] AS key,
             CASE WHEN {_NUM.format(f="f[2]")} THEN CAST(f[2] AS INTEGER) END AS time,
             CASE WHEN {_NUM.format(f="f[3]")} THEN CAST(f[3] AS INTEGER) END AS value,
             CASE WHEN regexp_full_match(line, '[ \\t]*') THEN 'blank'
                  WHEN len(f) < 3 THEN 'too_few_fields'
                  WHEN NOT ({_NUM.format(f="f[2]")}) THEN 'bad_time'
                  WHEN NOT ({_NUM.format(f="f[3]")}) THEN 'bad_value' END AS reason
      FROM s)
"""
WEIGHT_LINES_CLASSIFIED_CTE = f"""
WITH s AS (SELECT line_id, file_name, line, string_split(line, ',') AS f FROM weight_lines),
c AS (SELECT line_id, file_name, line, f[1] AS id,
             CASE WHEN {_NUM.format(f="f[2]")} THEN CAST(f[2] AS INTEGER) END AS weight,
             CASE WHEN regexp_full_match(line, '[ \\t]*') THEN 'blank'
                  WHEN len(f) < 2 THEN 'too_few_fields'
                  WHEN NOT ({_NUM.format(f="f[2]")}) THEN 'bad_weight' END AS reason
      FROM s)
"""
TRIPLE_LINES_CLASSIFIED_CTE = f"""
WITH s AS (SELECT line_id, file_name, line, string_split(line, ',') AS f FROM triple_lines),
c AS (SELECT line_id, file_name, line,
             CASE WHEN {_NUM.format(f="f[1]")} THEN CAST(f[1] AS BIGINT) END AS a,
             CASE WHEN {_NUM.format(f="f[2]")} THEN CAST(f[2] AS BIGINT) END AS b,
             CASE WHEN {_NUM.format(f="f[3]")} THEN CAST(f[3] AS BIGINT) END AS c,
             CASE WHEN regexp_full_match(line, '[ \\t]*') THEN 'blank'
                  WHEN len(f) < 3 THEN 'too_few_fields'
                  WHEN NOT ({_NUM.format(f="f[1]")}) THEN 'bad_a'
                  WHEN NOT ({_NUM.format(f="f[2]")}) THEN 'bad_b'
                  WHEN NOT ({_NUM.format(f="f[3]")}) THEN 'bad_c' END AS reason
      FROM s)
"""
# 32-bit two's-complement doubling in DuckDB.
WRAP32_DOUBLE_SQL_EXPR = "CAST(((2 * {x} + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER)"


def _lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name).select("line_id", "file_name", "line")


# -- series lines ---------------------------------------------------------


def parse_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ``key,time,value`` lines as typed points."""
    pts = parsing.parse_series(_lines(spark, tables_dir, SERIES_LINES))
    return pts.select("line_id", "key", "time", "value")


PARSE_SERIES_SQL = SERIES_LINES_CLASSIFIED_CTE + "SELECT line_id, key, time, value FROM c WHERE reason IS NULL"


def validate_series_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed series lines with the first rule each breaks."""
    bad = parsing.validate_series_lines(_lines(spark, tables_dir, SERIES_LINES))
    return bad.select("line_id", "file_name", "line", "reason")


VALIDATE_SERIES_LINES_SQL = SERIES_LINES_CLASSIFIED_CTE + "SELECT line_id, file_name, line, reason FROM c WHERE reason IS NOT NULL"


def take_first(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` valid series records in line order."""
    pts = parsing.parse_series(_lines(spark, tables_dir, SERIES_LINES)).select("line_id", "key", "time", "value")
    return ranking.take_first(pts, "line_id", n=n)


TAKE_FIRST_SQL = SERIES_LINES_CLASSIFIED_CTE + "SELECT line_id, key, time, value FROM c WHERE reason IS NULL ORDER BY line_id LIMIT 5"


def series_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines per key (the empty key is a key)."""
    pts = parsing.parse_series(_lines(spark, tables_dir, SERIES_LINES))
    return pts.groupBy("key").agg(F.count(F.lit(1)).alias("n"))


SERIES_GROUP_SIZES_SQL = SERIES_LINES_CLASSIFIED_CTE + "SELECT key, count(*) AS n FROM c WHERE reason IS NULL GROUP BY key"


# -- weight lines ---------------------------------------------------------


def parse_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ``id,weight`` lines as typed items."""
    items = parsing.parse_items(_lines(spark, tables_dir, WEIGHT_LINES))
    return items.select("line_id", "id", "weight")


PARSE_ITEMS_SQL = WEIGHT_LINES_CLASSIFIED_CTE + "SELECT line_id, id, weight FROM c WHERE reason IS NULL"


def validate_weight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed weight lines with the first rule each breaks."""
    bad = parsing.validate_weight_lines(_lines(spark, tables_dir, WEIGHT_LINES))
    return bad.select("line_id", "file_name", "line", "reason")


VALIDATE_WEIGHT_LINES_SQL = WEIGHT_LINES_CLASSIFIED_CTE + "SELECT line_id, file_name, line, reason FROM c WHERE reason IS NOT NULL"


def split_top_n(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per source file, its local top-``n`` distinct weights as ``weight:id``."""
    items = parsing.parse_items(_lines(spark, tables_dir, WEIGHT_LINES)).select("file_name", "weight", "id", "line_id")
    ranked = ranking.top_n_per_group(items, "file_name", "weight", "id", "line_id", n=n)
    return ranked.select(
        "file_name", "rnk", "weight", "id", formatting.format_ranking(F.col("weight"), F.col("id"), sep=":").alias("line")
    )


SPLIT_TOP_N_SQL = WEIGHT_LINES_CLASSIFIED_CTE + """,
d AS (SELECT file_name, weight, arg_max_null(id, line_id) AS id FROM c WHERE reason IS NULL GROUP BY file_name, weight),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY weight DESC) AS INTEGER) AS rnk FROM d)
SELECT file_name, rnk, weight, id, CAST(weight AS VARCHAR) || ':' || id AS line FROM r WHERE rnk <= 10
"""


# -- triple lines ---------------------------------------------------------


def _triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.parse_triples(_lines(spark, tables_dir, TRIPLE_LINES))


def validate_triple_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triple lines that do not parse, with the first rule each breaks."""
    bad = parsing.validate_triple_lines(_lines(spark, tables_dir, TRIPLE_LINES))
    return bad.select("line_id", "file_name", "line", "reason")


VALIDATE_TRIPLE_LINES_SQL = TRIPLE_LINES_CLASSIFIED_CTE + "SELECT line_id, file_name, line, reason FROM c WHERE reason IS NOT NULL"


def scale_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsing line with its three fields doubled, wrapping at 32 bits."""
    return transforms.scale_fields(_triples(spark, tables_dir), factor=2)


SCALE_FIELDS_SQL = TRIPLE_LINES_CLASSIFIED_CTE + f"""
SELECT line_id, concat_ws(',', {WRAP32_DOUBLE_SQL_EXPR.format(x="a")}, {WRAP32_DOUBLE_SQL_EXPR.format(x="b")}, {WRAP32_DOUBLE_SQL_EXPR.format(x="c")}) AS line
FROM c WHERE reason IS NULL
"""


def scale_fields_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsing line with exact 64-bit doubled fields."""
    return transforms.scale_fields_wide(_triples(spark, tables_dir), factor=2).select("line_id", "a", "b", "c", "line")


SCALE_FIELDS_WIDE_SQL = TRIPLE_LINES_CLASSIFIED_CTE + """
SELECT line_id, 2 * a AS a, 2 * b AS b, 2 * c AS c, concat_ws(',', 2 * a, 2 * b, 2 * c) AS line
FROM c WHERE reason IS NULL
"""


def explode_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three rows per parsing line, one per doubled field."""
    return transforms.explode_fields(_triples(spark, tables_dir), factor=2).select("line_id", "pos", "value")


EXPLODE_FIELDS_SQL = TRIPLE_LINES_CLASSIFIED_CTE + f"""
SELECT line_id, unnest([0, 1, 2]) AS pos,
       unnest([{WRAP32_DOUBLE_SQL_EXPR.format(x="a")}, {WRAP32_DOUBLE_SQL_EXPR.format(x="b")}, {WRAP32_DOUBLE_SQL_EXPR.format(x="c")}]) AS value
FROM c WHERE reason IS NULL
"""


def append_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every original line followed by ``test``."""
    lines = read_table(spark, tables_dir, TRIPLE_LINES).select("line_id", "line")
    return transforms.append_suffix(lines, "test")


APPEND_SUFFIX_SQL = "SELECT line_id, line || 'test' AS line FROM triple_lines"


def partition_map_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The suffix appended by a user function called once per partition."""
    lines = read_table(spark, tables_dir, TRIPLE_LINES).select("line_id", "line")
    return map_partitions(lines, suffix_lines("test"), "line_id long, line string")


PARTITION_MAP_SUFFIX_SQL = APPEND_SUFFIX_SQL
