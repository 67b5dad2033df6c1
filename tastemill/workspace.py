"""Intermediate results that outlive any executor, kept in the folder named by ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tastemill.session import configured

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str = "") -> str:
    """Set and return the checkpoint directory, which must be accessible to all executors.

    Uses the session config, then ``fallback``, then the directory already in use. If none is set, creates a
    temporary directory in local mode and raises an error otherwise.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or fallback or current_dir or ""
    ).rstrip("/")
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tastemill-")
    if not current_dir or f"{urlparse(checkpoint_dir).path}/" not in f"{current_dir}/":
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and truncate its lineage with a reliable checkpoint."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and compute aggregate metrics over all its rows in the same pass."""
    observation = Observation()
    materialized = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Like ``materialize``, but writes Parquet. Prefer this for ratings-sized data that benefits from column pruning."""
    path = new_scratch_path(frame.sparkSession, "spool")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` inside a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files after each materialized step inside a ``with`` block.

    If cleanup is left to garbage collection, shuffle files from many steps can fill the executors' disks.
    """
    return configured(spark, {_SHUFFLE_CLEANUP_KEY: "true"})


@contextmanager
def iterating(*invariants: DataFrame) -> Iterator[None]:
    """Cache loop-invariant DataFrames and enable shuffle cleanup for a loop of materialized steps."""
    with ExitStack() as stack:
        for frame in invariants:
            stack.enter_context(cached(frame)).count()
        with shuffle_cleanup_enabled(invariants[0].sparkSession):
            yield
