"""Reliable checkpoints: where they go, and cutting a plan's lineage with them.

Iterative jobs (pointer doubling, Newton steps, streaming merges) checkpoint
their intermediate tables so a lost executor recomputes one step, not the
whole history. The directory is the session's spark.checkpoint.dir, which a
cluster points at shared storage. Only a session in local mode without that
setting gets a folder in the warehouse (spark.sql.warehouse.dir) instead. Spark
removes old checkpoints when spark.cleaner.referenceTracking.cleanCheckpoints
is true.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, making sure the context uses it."""
    current = spark.sparkContext.getCheckpointDir()
    root = current or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (shared storage) before running jobs that checkpoint")
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints-{uuid.uuid4().hex}"
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut(df: DataFrame) -> DataFrame:
    """df materialised as a reliable checkpoint, with its lineage cut.

    Spark deletes shuffle files once the JVM has collected the plans that made
    them. Asking for a collection before each checkpoint, first in Python, whose
    objects hold those plans, keeps the files of earlier steps from filling
    the executors' disks during a long iterative job.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return df.checkpoint()
