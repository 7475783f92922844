"""Intermediate tables in the shared folder of the session, and rows inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyrank.session import new_run_dir


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    This cuts lineage, so a lost executor costs no earlier stage again, and it
    gives the optimizer the table's true size for choosing join strategies.
    The files stay until the owner of the folder clears it, because the
    returned DataFrame reads them lazily.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python workers ``rows`` rows at a time, for jobs that run within the block.
    Meant for tables with large rows.  The setting holds for the whole session meanwhile."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches`` in slices of at most ``rows``, so that a task turns few
    texts at a time into Python objects.  Python workers outlive their tasks, so what
    Arrow holds in reserve is given back at the end."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    batch = None
    pa.default_memory_pool().release_unused()
