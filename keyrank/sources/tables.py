"""Named Parquet tables in a folder, one ``<name>.parquet`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.  Projections and filters applied
    later reach the Parquet scan, so only the needed columns are read."""
    return spark.read.parquet(table_path(tables_dir, name))
