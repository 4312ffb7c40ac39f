"""Intermediate data, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabwinnow.session import CODEGEN_SETTINGS, with_default_settings
from tabwinnow.sources.storage import Folder, RunFolder


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tabwinnow-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a temporary subfolder of the shared folder and delete it on exit."""
    folder = RunFolder(Folder(spark, shared_folder(spark)), purpose)
    try:
        yield folder
    finally:
        folder.discard()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint that survives executor loss."""
    shared_folder(df.sparkSession)
    with with_default_settings(df.sparkSession, CODEGEN_SETTINGS):
        return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, *agg_exprs: str) -> tuple:
    """Checkpoint a DataFrame and return it, followed by the aggregate values observed in the same pass."""
    observation = Observation()
    metric_cols = [
        F.expr(f"{agg_expr} AS measure_{i}") for i, agg_expr in enumerate(agg_exprs)
    ]
    checkpointed_df = checkpoint(df.observe(observation, *metric_cols))
    metrics = observation.get
    return checkpointed_df, *(metrics[f"measure_{i}"] for i in range(len(agg_exprs)))
