"""Spark session configuration and the resource limits that operators use for planning."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.tastemill.broadcastBytes"
BLOCK_BYTES_KEY = "spark.tastemill.blockBytes"
HOT_KEY_ROWS_KEY = "spark.tastemill.hotKeyRows"

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class ResourceLimits:
    """Per-task size limits and available cluster parallelism."""

    cores: int
    shuffle_partitions: int
    broadcast_bytes: int
    block_bytes: int
    hot_key_rows: int


def get_resource_limits(spark: SparkSession) -> ResourceLimits:
    """Read the resource limits from the session. They affect how work is partitioned, never the results."""
    return ResourceLimits(
        cores=spark.sparkContext.defaultParallelism,
        shuffle_partitions=int(spark.conf.get("spark.sql.shuffle.partitions")),
        broadcast_bytes=int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20))),
        block_bytes=int(spark.conf.get(BLOCK_BYTES_KEY, str(192 << 20))),
        hot_key_rows=int(spark.conf.get(HOT_KEY_ROWS_KEY, "100000")),
    )


def build_session(app_name: str) -> SparkSession:
    """Get or create a session for a command-line job. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Recording the Python call site of every column expression makes building a plan several times slower.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Apply session settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool so that their short Spark jobs run concurrently."""
    with ThreadPoolExecutor(4) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
