"""Small summaries of single days, from which any range of days is answered.

A day's summary holds its number of points and two sketches: of the series that were
active and of the values.  Their size has a bound however many points a day has, and
sketches of several days merge into that of the whole range.  The store is a Parquet
folder to which every run appends; of a day summarised again the newest summary counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrank.session import new_run_dir
from keyrank.sources.tables import read_table

DAY = 86_400
# Expected errors: 0.8% of the number of series, 0.3% of the rank of a value.
SERIES_BITS = 14
VALUE_SIZE = 1000


def summarise_days(points: DataFrame, store_dir: str) -> None:
    """Append a summary of each day of ``points`` (series_key, t, v) to the store.  Rows
    with a NULL in any of the three are left out.  Each day must be complete."""
    known = points.where("series_key IS NOT NULL AND t IS NOT NULL AND v IS NOT NULL")
    # A sketch takes no notice of empty strings, and an empty key is a series too.
    named = F.concat(F.lit("="), F.col("series_key"))
    days = known.groupBy(F.floor(F.col("t") / DAY).alias("day")).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(named, SERIES_BITS).alias("series"),
        F.kll_sketch_agg_bigint(F.col("v").cast("long"), VALUE_SIZE).alias("values"),
    )
    days.withColumn("summarised_at", F.current_timestamp()).write.mode("append").parquet(store_dir)


def range_summary(spark: SparkSession, store_dir: str, days: int = 7) -> DataFrame:
    """For each stored day the range of ``days`` days that ends with it: the exact number
    ``n`` of points, and estimates of the number of active series and the median value."""
    newest = F.max_by(F.struct("n", "series", "values"), "summarised_at").alias("s")
    stored = spark.read.parquet(store_dir).groupBy("day").agg(newest).select("day", "s.*")
    ranges = stored.select(F.explode(F.sequence("day", F.col("day") + days - 1)).alias("end"), "n", "series", "values")
    merged = ranges.groupBy("end").agg(
        F.sum("n").alias("n"), F.hll_union_agg("series").alias("series"), F.kll_merge_agg_bigint("values").alias("values")
    )
    return merged.join(stored.select(F.col("day").alias("end")), "end", "left_semi").select(
        F.col("end").alias("day"),
        "n",
        F.hll_sketch_estimate("series").cast("double").alias("n_series"),
        F.kll_sketch_get_quantile_bigint("values", F.lit(0.5)).cast("int").alias("median_v"),
    )


def weekly_series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active series and median value of the week up to each day, from stored summaries."""
    store = f"{new_run_dir(spark, 'day_summaries')}/store"
    summarise_days(read_table(spark, tables_dir, "series_points"), store)
    return range_summary(spark, store)
