"""Intermediate results, persisted to the cluster's shared directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session in a single process may do without one. It gets a temporary folder that goes when it exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pennant-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if f"{urlsplit(checkpoint_dir).path}/" not in f"{sc.getCheckpointDir()}/":
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` to a reliable checkpoint. Use for results that are read more than once."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(rows: DataFrame, *metrics: Column) -> tuple:
    """Checkpoint `rows` and return the result, followed by the aggregate `metrics` observed in the same pass."""
    observation = Observation()
    checkpointed = pin(
        rows.observe(
            observation, *(metric.alias(f"m{i}") for i, metric in enumerate(metrics))
        )
    )
    return checkpointed, *observation.get.values()


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and return the result with its row count."""
    return checkpoint_with_metrics(rows, count("*"))
