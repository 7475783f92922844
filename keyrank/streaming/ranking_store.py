"""A persisted top-n ranking of distinct weights, kept current batch by batch.

The store is a Parquet folder partitioned by ``version``.  Merging a batch
reads the latest complete version before the batch's own, merges the batch's
top ``n`` into it (see :func:`keyrank.operators.ranking.merge_top_n`: exact,
because weights only accumulate and each keeps its largest sequence value),
and writes the result as the batch's version.  Earlier batches are never
reread.

A version is the same rows whoever computes it, so a rerun after a failure
appends identical rows; readers take distinct rows.  Each row carries
``n_rows``, the size of its version, and a version counts as complete only
when that many distinct rows are present, so a half-written version is never
read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyrank.operators.ranking import dedup_by_weight, keep_top_distinct


def _versions(spark: SparkSession, store_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(store_dir)
    except AnalysisException:
        return None


def _complete(store: DataFrame, before: int | None) -> DataFrame:
    rows = store if before is None else store.where(F.col("version") < F.lit(before))
    return rows.distinct()


def _complete_versions(store: DataFrame, before: int | None) -> DataFrame:
    rows = _complete(store, before)
    sizes = rows.groupBy("version").agg(F.count(F.lit(1)).alias("_have"), F.max("n_rows").alias("_want"))
    return sizes.where(F.col("_have") == F.col("_want")).select("version")


def latest_version(spark: SparkSession, store_dir: str, before: int | None = None) -> int | None:
    """The newest complete version (below ``before`` when given), or None."""
    store = _versions(spark, store_dir)
    if store is None:
        return None
    return _complete_versions(store, before).agg(F.max("version")).first()[0]


def _version(spark: SparkSession, store_dir: str, version: int) -> DataFrame | None:
    """Rows of one version if it is present and complete, else None."""
    try:
        rows = spark.read.option("basePath", store_dir).parquet(f"{store_dir}/version={version}").distinct()
    except AnalysisException:
        return None
    have = rows.agg(F.count(F.lit(1)).alias("have"), F.max("n_rows").alias("want")).first()
    if not have["have"] or have["have"] != have["want"]:
        return None
    return rows.drop("version", "n_rows")


def read_ranking(spark: SparkSession, store_dir: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest complete version (below ``before`` when given); None
    when the store does not exist yet.

    With ``before``, version ``before - 1`` is tried first by its own path, so
    a store kept by a long-running stream is not rescanned on every batch; only
    when that version is missing or half written are all versions scanned,
    and then the version is chosen by a scalar subquery inside the read.
    """
    if before is not None and before > 0:
        previous = _version(spark, store_dir, before - 1)
        if previous is not None:
            return previous
    store = _versions(spark, store_dir)
    if store is None:
        return None
    newest = _complete_versions(store, before).agg(F.max("version")).scalar()
    return store.where(F.col("version") == newest).distinct().drop("version", "n_rows")


def top_distinct(
    df: DataFrame, weight: str, id: str, seq: str, n: int, by: Sequence[str] = (), rnk: str = "rnk", early: bool = True
) -> DataFrame:
    """The ``n`` largest distinct weights (per ``by`` group), each with the id
    of its largest ``seq``; ``rnk`` 1 is the largest."""
    by = list(by)
    kept = keep_top_distinct(df, weight, n, by=by) if early else df
    deduped = dedup_by_weight(kept, weight, id, seq, by=by)
    w = Window.partitionBy(*by).orderBy(F.desc(weight)) if by else Window.orderBy(F.desc(weight))
    return deduped.withColumn(rnk, F.row_number().over(w)).where(F.col(rnk) <= n).select(*by, rnk, weight, id, seq)


def merge_into_ranking(
    spark: SparkSession,
    store_dir: str,
    version: int,
    batch: DataFrame,
    weight: str,
    id: str,
    seq: str,
    n: int = 10,
    by: Sequence[str] = (),
) -> None:
    """Merge ``batch`` into the stored ranking and persist it as ``version``.

    The batch is reduced to its own top ``n`` (per group) before the merge, so
    the merge itself touches at most ``n`` rows per group from each side.
    """
    by = list(by)
    cols = [*by, weight, id, seq]
    current = top_distinct(batch.select(*cols), weight, id, seq, n, by).select(*cols)
    previous = read_ranking(spark, store_dir, before=version)
    if previous is not None:
        current = current.unionByName(previous.select(*cols))
    merged = top_distinct(current, weight, id, seq, n, by, early=False)
    merged = merged.withColumn("n_rows", F.count(F.lit(1)).over(Window.partitionBy())).withColumn(
        "version", F.lit(version).cast("long")
    )
    merged.coalesce(1).write.mode("append").partitionBy("version").parquet(store_dir)


def merge_batches(
    spark: SparkSession,
    store_dir: str,
    batches: Sequence[tuple[int, DataFrame]],
    weight: str,
    id: str,
    seq: str,
    n: int = 10,
    by: Sequence[str] = (),
) -> None:
    """Merge numbered batches in order, skipping those already stored, so a
    stopped run resumes from the last stored ranking without rereading the
    batches merged before."""
    done = latest_version(spark, store_dir)
    for version, batch in batches:
        if done is not None and version <= done:
            continue
        merge_into_ranking(spark, store_dir, version, batch, weight, id, seq, n=n, by=by)
