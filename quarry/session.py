"""Where jobs keep their working tables: the cluster's shared checkpoint folder.

Jobs that must write (text hand-offs, incremental tables, streaming checkpoints) and
plans that cut a long lineage need a folder every executor can reach. The cluster names
it in ``spark.checkpoint.dir``; this module reads that setting and never falls back to a
machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, or else the folder given to
    ``SparkContext.setCheckpointDir``; fails when neither is set."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder and return that folder."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/rdd")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and start a new lineage.

    Used by iterative plans so that a lost executor does not force recomputation of
    every earlier iteration, and so that the plan does not grow with each step.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
