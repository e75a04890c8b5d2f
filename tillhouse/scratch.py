"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import Location

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_STEP_DIR_KEY = "tillhouse.scratch.step"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    spark.conf.set(CHECKPOINT_DIR_CONFIG_KEY, checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique directory on shared storage, scoped to the current ``step`` or application."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _STEP_DIR_KEY
    ) or get_checkpoint_dir(spark)
    return (
        Location(spark, parent_dir)
        .make_temporary_child(_generate_unique_name(purpose))
        .url
    )


@contextmanager
def step(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running jobs don't accumulate them."""
    sc = spark.sparkContext
    previous_step_dir = sc.getLocalProperty(_STEP_DIR_KEY)
    with Location(spark, get_checkpoint_dir(spark)).temporary_child(
        _generate_unique_name("step")
    ) as step_dir:
        sc.setLocalProperty(_STEP_DIR_KEY, step_dir.url)
        try:
            yield
        finally:
            sc.setLocalProperty(_STEP_DIR_KEY, previous_step_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Best for narrow rows that are read in full."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table and read it back.

    Unlike a checkpoint, this allows column pruning downstream and gives Spark accurate size
    statistics for deciding whether to broadcast the table.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _generate_unique_name(purpose: str) -> str:
    return f"tillhouse-{purpose}-{uuid.uuid4().hex}"
