"""A versioned, keyed table that supports atomic upserts on plain Parquet."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.operators.blocks import union_all
from tastemill.sources import files


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as numbered directories under ``root``, each a full ``snapshot`` or incremental ``changes``.

    Versions are immutable and only become visible once committed with a completion marker, so a failed write
    leaves the previous version readable. Concurrent writers are not supported. Directories older than the latest
    snapshot are no longer read; deleting them is left to the owner's retention policy.
    """

    spark: SparkSession
    root: str
    schema: str
    key: Sequence[str]
    changes_per_snapshot: int = 8

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max(self._live_folders(), default=-1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest version lower than ``before`` if given."""
        version_paths = self._live_folders(before)
        if not version_paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema)
        snapshot = reader.parquet(version_paths.pop(min(version_paths)))
        if not version_paths:
            return snapshot
        changelog = union_all(
            *(
                reader.parquet(path).withColumn("_version", F.lit(n))
                for n, path in version_paths.items()
            )
        )
        latest_changes = changelog.groupBy(*self.key).agg(
            F.max_by(F.struct(*snapshot.columns), "_version").alias("row")
        )
        return self._overlay(snapshot, latest_changes.select("row.*"))

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the table with ``df``. No-op if ``version`` is already committed."""
        self._write(version, "snapshot", df)

    def upsert(self, version: int, updates: DataFrame) -> None:
        """Insert ``updates``, replacing existing rows with the same key. No-op if ``version`` is already committed."""
        if 0 < len(self._live_folders(version)) <= self.changes_per_snapshot:
            self._write(version, "changes", updates)
        else:
            self._write(version, "snapshot", self._overlay(self.read(version), updates))

    def _overlay(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.join(updates, list(self.key), "anti")
            .select(*existing.columns)
            .unionByName(updates)
        )

    def _write(self, version: int, kind: str, df: DataFrame) -> None:
        if version > self.latest_version():
            [path] = files.prepare_output_paths(
                self.spark, self.root, f"{version:010d}-{kind}", overwrite=True
            )
            df.select(*StructType.fromDDL(self.schema).names).write.parquet(path)
            files.mark_complete(self.spark, path)

    def _live_folders(self, before: int | None = None) -> dict[int, str]:
        """Return the paths of the latest committed snapshot and the committed changes after it, keyed by version."""
        version_paths = {}
        for name in sorted(files.list_directory(self.spark, self.root), reverse=True):
            match = re.fullmatch(r"(\d+)-(snapshot|changes)", name)
            path = f"{self.root}/{name}"
            if (
                match
                and (before is None or int(match[1]) < before)
                and files.is_complete(self.spark, path)
            ):
                version_paths[int(match[1])] = path
                if match[2] == "snapshot":
                    break
        return version_paths
