"""Where jobs keep their intermediate and output tables.

Everything a job writes (saved models, per-task results, checkpoints, stream
state) goes below the shared folder named by ``spark.checkpoint.dir``.  On a
cluster that setting names a shared file system, so work written there
survives the loss of any executor.  The setting is read from the session; the
library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str):
    """Write ``df`` once as Parquet below the work folder and read it back.

    Used for the state of iterative fitters and for inputs they scan many
    times: the lineage is cut, the data lives on shared storage (so a lost
    executor loses nothing), and unlike ``checkpoint()`` the input is
    computed only once.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
