"""Parquet sinks and the job's scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def sink_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with ``df`` as unpartitioned Parquet and return it read back.

    Overwrite mode drops everything the location held before, including the
    files of an earlier, interrupted write, so a rerun always leaves exactly
    this table.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh location under the cluster's shared checkpoint directory.

    Jobs that must write intermediate or output tables of their own (state,
    streaming checkpoints, rebuilt warehouses) put them here. The directory
    is the one the cluster names in ``spark.checkpoint.dir``; it must be set,
    because a machine-local folder would not survive a lost executor.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/runway-{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory (``spark.checkpoint.dir``).

    A cluster must name a shared folder. Only a local-mode session, where
    driver and executors share one machine, gets a fresh temporary folder
    when none is set.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = sc.getCheckpointDir()
    return base
