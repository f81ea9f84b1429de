"""Session helpers: where a job keeps its intermediate and output tables.

Jobs that land files (snapshots, warehouse versions, stream progress) place
them under the shared folder the cluster names in ``spark.checkpoint.dir``, so
every executor can read what another wrote and a lost executor loses nothing.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Where none is configured, a session that runs in one process gets a
    temporary folder; on a cluster that is an error.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    active = spark.sparkContext.getCheckpointDir()
    if active:
        return active.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="haulmart-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor shares"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write into the shared folder."""
    folder = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/haulmart/{label}-{stamp}-{uuid.uuid4().hex[:10]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table under the shared folder and read it back.

    Its size is then known when a join with it is planned, so Spark broadcasts it
    if it is under the session's threshold, without shuffling the other side first.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
