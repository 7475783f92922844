"""Series of ``series_points`` that go by several spellings of one key."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keyrank.sources.tables import read_table


@F.pandas_udf(StringType())
def composed(keys: pd.Series) -> pd.Series:
    """Keys in Unicode form NFC, for which Spark has no function."""
    return keys.map(lambda key: unicodedata.normalize("NFC", key), na_action="ignore")


def series_key_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of one series key that differ only in case, Unicode form or surrounding
    spaces and quotes, with their numbers of points, so that the series can be joined
    before it is sorted.  The most used spelling is the main one.

    Points are counted first, so Python sees each distinct key once."""
    points = read_table(spark, tables_dir, "series_points").where("series_key IS NOT NULL")
    sizes = points.select("series_key", "point_id").distinct().groupBy("series_key").agg(F.count("*").alias("n"))
    series = Window.partitionBy("clean_key")
    return (
        sizes.withColumn("clean_key", F.btrim(F.lower(composed("series_key")), F.lit(' "')))
        .where("clean_key != ''")
        .withColumn("spellings", F.count("*").over(series))
        .where("spellings > 1")
        .withColumn("is_main", F.row_number().over(series.orderBy(F.desc("n"), "series_key")) == 1)
        .select("clean_key", "series_key", "n", "is_main")
    )


SERIES_KEY_SPELLINGS_SQL = """
WITH sizes AS (
    SELECT trim(lower(nfc_normalize(series_key)), ' "') AS clean_key, series_key, count(DISTINCT point_id) AS n
    FROM series_points WHERE series_key IS NOT NULL GROUP BY series_key
)
SELECT clean_key, series_key, n, row_number() OVER (PARTITION BY clean_key ORDER BY n DESC, series_key) = 1 AS is_main
FROM sizes WHERE clean_key <> '' QUALIFY count(*) OVER (PARTITION BY clean_key) > 1
"""
