"""Where jobs keep their intermediate and output folders.

Jobs that cut lineage, keep streaming checkpoints or write result tables need a folder that every
executor can reach. That folder is the one the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a fresh temporary folder, so that tests and single-machine
runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session: ``spark.checkpoint.dir``.

    Without the setting, a local session gets a new temporary folder, which also becomes its
    checkpoint folder. A cluster session without it is an error: a machine-local folder would
    lose data when an executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors (HDFS, S3, ...)"
        )
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` and ALS checkpoints have a reliable folder to write to."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = work_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def new_dir(spark: SparkSession, label: str) -> str:
    """A path under the work folder that no earlier run has used (not yet created)."""
    return f"{work_root(spark)}/tessera/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return a DataFrame reading it.

    Iterative jobs call this every few rounds so that plans and lineage stay bounded and a lost
    executor only costs the work since the last checkpoint. The input is cached while the
    checkpoint is written, since writing the checkpoint files would otherwise compute it a
    second time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved
