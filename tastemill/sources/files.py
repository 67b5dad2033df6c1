"""Utilities for any Hadoop-compatible file system. This module never deletes data."""

import uuid
from typing import Any

from pyspark.sql import SparkSession

_PARQUET_MAGIC = b"PAR1"
_MARKER = "_COMPLETE"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def prepare_output_paths(
    spark: SparkSession, root: str, *names: str, overwrite: bool = False
) -> list[str]:
    """Return the output path ``root/name`` for each name, ensuring that none of them exists.

    Raises ``FileExistsError`` before making any changes if a path already exists. With ``overwrite``, existing output
    is instead renamed to ``_replaced-...``, which Spark's readers skip, so a failed rerun loses no data.
    """
    root = root.rstrip("/")
    existing = [name for name in names if exists(spark, f"{root}/{name}")]
    if existing and not overwrite:
        raise FileExistsError(
            f"{root} already holds {', '.join(existing)}. Ask to overwrite, or choose another folder."
        )
    for name in existing:
        fs, hadoop_path = _get_fs_and_path(spark, f"{root}/{name}")
        _, backup_path = _get_fs_and_path(
            spark, f"{root}/_replaced-{uuid.uuid4().hex[:8]}-{name.replace('=', '-')}"
        )
        if not fs.rename(hadoop_path, backup_path):
            raise OSError(f"Could not set {root}/{name} aside.")
    return [f"{root}/{name}" for name in names]


def mark_complete(spark: SparkSession, folder: str, label: str = "") -> None:
    """Atomically create a marker file indicating that ``folder`` has been fully written."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{_MARKER}{label}")
    fs.create(marker_path).close()


def is_complete(spark: SparkSession, folder: str, label: str = "") -> bool:
    """Return whether ``folder`` contains the marker that ``mark_complete`` writes for ``label``."""
    return exists(spark, f"{folder}/{_MARKER}{label}")


def is_parquet_path(spark: SparkSession, path: str) -> bool:
    """Return whether a file, directory or glob pattern is Parquet rather than text, by extension or magic bytes."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    for file_uri in spark.read.text(path).inputFiles()[:1]:
        fs, hadoop_path = _get_fs_and_path(spark, spark._jvm.java.net.URI(file_uri))
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readNBytes(len(_PARQUET_MAGIC))) == _PARQUET_MAGIC
        finally:
            stream.close()
    return False


def _get_fs_and_path(spark: SparkSession, path: Any) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects, for which PySpark has no wrapper."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
