"""Where jobs write: folders below the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names shared storage that every executor
and the driver can reach, so written tables, stream checkpoints and lineage
cuts live there.  The library never invents a machine-local folder: when the
setting is missing it stops with an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).

    When neither is set and Spark runs in local mode, a fresh folder under the
    system temporary directory is created and registered; on a cluster the
    setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; point it at shared storage for job outputs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/keyrank/{name}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return it as read from there, so that every
    use sees the same rows in the same partitions and none is worked out twice."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
