"""Session helpers: where to cut lineage and how to size-check a broadcast."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor must reach.

    A session without the setting, or a checkpoint directory of its own, raises RuntimeError."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return its folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run's tables."""
    return os.path.join(checkpoint_root(spark), "panelflow", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it
    back, so lost executors and later steps never replay the plan behind it.

    Unlike an RDD checkpoint this computes the plan a single time and keeps the
    columnar format, so later scans prune columns and push filters. The table goes when
    the application ends.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    context = df.sparkSession.sparkContext
    table = context._jvm.org.apache.hadoop.fs.Path(path)
    table.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(table)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a small input table only after checking its row count.

    Meant for hand-kept tables (manual figures, region sets) that are read directly from
    storage, where counting is cheap. Above ``max_rows`` the join falls back to a shuffle
    join chosen by the optimizer.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
