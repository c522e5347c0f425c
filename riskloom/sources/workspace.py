"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import RiskloomError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` and set it as the SparkContext's checkpoint directory.

    If the config is unset, use the checkpoint directory already set by the application. Fall back
    to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RiskloomError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if current_dir is None or urlparse(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path for a single job run."""
    return f"{resolve_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    resolve_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to fully parallelize a shuffle stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_task_slots(spark)
    )
