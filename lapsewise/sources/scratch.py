"""Scratch space in the folder that the cluster shares through ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lapsewise.sources.filesystem import SharedPath
from lapsewise.sources.tables import save_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_subfolder = ContextVar("scratch_subfolder", default=f"lapsewise-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, initializing it if needed.

    Local sessions fall back to a temporary directory. Clusters must configure one explicitly.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="lapsewise-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch space."""
    return (
        f"{ensure_checkpoint_dir(spark)}/{_subfolder.get()}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Create an isolated scratch directory for the context and delete it on exit.

    DataFrames created in the context must not be used after it exits. Scratch tables written
    outside this context manager are not cleaned up.
    """
    dir_name = f"lapsewise-{uuid.uuid4().hex}"
    scratch_dir = SharedPath(spark, f"{ensure_checkpoint_dir(spark)}/{dir_name}")
    scratch_dir.make_folder()
    token = _subfolder.set(dir_name)
    try:
        yield
    finally:
        _subfolder.reset(token)
        scratch_dir.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to scratch space and read it back to avoid recomputation.

    The copy survives executor loss, allows column pruning downstream, and gives the planner
    accurate size statistics for choosing between broadcast and shuffle joins.
    """
    return save_table(df, scratch_path(df.sparkSession, prefix))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame. Unlike ``materialize``, this preserves partitioning and order."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
