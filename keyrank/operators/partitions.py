"""Per-partition functions: a user function called once per partition.

:func:`map_partitions` hands a function the rows of one partition as an
iterator of pandas DataFrames (Arrow batches) and collects whatever rows it
yields.  The function may keep state across batches of its partition.  This is
the only operator that runs Python on executors; everything else stays in the
JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PartitionFunction = Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]


def map_partitions(df: DataFrame, fn: PartitionFunction, schema: StructType | str) -> DataFrame:
    """Call ``fn`` once per partition of ``df``; its output rows, in
    ``schema``, form the result."""
    return df.mapInPandas(fn, schema)


def suffix_lines(suffix: str = "test", line: str = "line", keep: tuple[str, ...] = ("line_id",)) -> PartitionFunction:
    """A partition function that emits each line of its partition followed by
    ``suffix``, with the ``keep`` columns."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[list(keep)].copy()
            out[line] = batch[line].astype(object) + suffix
            yield out

    return run
