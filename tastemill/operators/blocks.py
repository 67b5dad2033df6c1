"""Utilities for partitioning rows into bounded-size blocks with Spark and processing each block with NumPy."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.functions.draws import uniform_hash
from tastemill.functions.vectors import to_matrix
from tastemill.session import configured, get_resource_limits

MAX_PARTITIONS = 1 << 17

# Estimated memory footprint of a row with a few numeric columns during a Spark sort or aggregation.
_NARROW_ROW_BYTES = 128


class VectorTableShape(NamedTuple):
    """Row count and dimensionality of a vector table."""

    rows: int
    dims: int

    @property
    def n_bytes(self) -> int:
        return self.rows * 8 * (self.dims + 1)


class VectorSample(NamedTuple):
    """A bounded sample of vectors from a table with ``population`` rows."""

    ids: np.ndarray
    vectors: np.ndarray
    population: int


def compute_shapes(*dfs: DataFrame) -> list[VectorTableShape]:
    """Compute the shapes of several tables in one job. All ``features`` vectors must have the same length."""
    tagged = (
        df.select(F.lit(i), F.size("features")).toDF("table", "dims")
        for i, df in enumerate(dfs)
    )
    stats = (
        union_all(*tagged)
        .groupBy("table")
        .agg(F.count("*"), F.min("dims"), F.max("dims"))
        .collect()
    )
    lengths = {length for _, _, *min_max in stats for length in min_max}
    if len(lengths) > 1:
        raise ValueError(
            f"Vectors must be equally long, but lengths include {sorted(lengths)}."
        )
    row_counts = {i: count for i, count, _, _ in stats}
    return [
        VectorTableShape(row_counts.get(i, 0), max(lengths, default=0))
        for i in range(len(dfs))
    ]


def collect_sample(
    vectors: DataFrame, population: int, sample_size: int, seed: int, salt: str
) -> VectorSample:
    """Collect up to ``sample_size`` vectors, in random order, from a table with ``population`` rows."""
    random_key = uniform_hash(F.col("id"), seed, salt)
    sample = (
        vectors.select("id", "features")
        .where(random_key < 1.25 * sample_size / population)
        .orderBy(random_key)
        .limit(sample_size)
        .toArrow()
    )
    return VectorSample(
        sample["id"].to_numpy(), to_matrix(sample["features"]), population
    )


def sum_batch_summaries(
    vectors: DataFrame,
    summarize: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``summarize`` to each batch of ``features`` and sum the resulting arrays of the given ``shape``.

    Arrays are summed within each partition first, then element-wise across partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (summarize(to_matrix(batch["features"])) for batch in batches),
            np.zeros(shape),
        )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.flat[nonzero_indices]}
        )

    partial_sums = vectors.select("features").mapInArrow(
        sum_partition, "cell long, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def count_partitions(total_size: float, partition_size: float) -> int:
    """Return the number of partitions of at most ``partition_size`` needed for ``total_size``, at least one."""
    return max(1, int(-(-total_size // max(partition_size, 1))))


def estimate_num_tasks(
    spark: SparkSession, n_rows: int, row_bytes: int = _NARROW_ROW_BYTES
) -> int:
    """Estimate the tasks needed for ``n_rows`` at one block per task, rounded up to a multiple of the core count."""
    limits = get_resource_limits(spark)
    return min(
        count_partitions(n_rows * row_bytes, limits.block_bytes * limits.cores)
        * limits.cores,
        MAX_PARTITIONS,
    )


def parallelism_for_rows(
    spark: SparkSession, n_rows: int, row_bytes: int = _NARROW_ROW_BYTES
) -> AbstractContextManager[None]:
    """Return a context manager that runs scans and shuffles with at least ``estimate_num_tasks`` tasks.

    Only affects steps that are materialized inside the ``with`` block.
    """
    return min_parallelism(spark, estimate_num_tasks(spark, n_rows, row_bytes))


def min_parallelism(spark: SparkSession, n_tasks: int) -> AbstractContextManager[None]:
    """Like ``parallelism_for_rows``, but with an explicit task count for when counting rows would be expensive."""
    limits = get_resource_limits(spark)
    conf = {
        "spark.sql.files.minPartitionNum": n_tasks,
        "spark.sql.shuffle.partitions": max(n_tasks, limits.shuffle_partitions),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": n_tasks,
    }
    return configured(spark, conf if n_tasks > limits.cores else {})


def ensure_parallelism(materialized_df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique ``key`` if at least half the cores would be idle. Use before expensive per-row work."""
    cores = get_resource_limits(materialized_df.sparkSession).cores
    return (
        materialized_df.repartition(cores, key)
        if 2 * materialized_df.rdd.getNumPartitions() <= cores
        else materialized_df
    )


def partition_by_block(df: DataFrame, n_partitions: int) -> DataFrame:
    """Assign blocks to partitions round-robin by ``block`` id, avoiding the collisions of hash partitioning."""
    return df.repartitionById(min(n_partitions, MAX_PARTITIONS), "block")


def map_blocks(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str, *group_cols: str
) -> DataFrame:
    """Apply ``func`` to each block of a block-partitioned DataFrame, optionally subdivided by ``group_cols``."""

    def apply(table: pa.Table) -> pa.Table:
        return func(table)

    return df.groupBy("block", *group_cols).applyInArrow(apply, schema)


def cogroup_blocks(
    left: DataFrame, right: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each block of ``left`` and the matching block of the co-partitioned ``right``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return (
            func(left_block, right_block).cast(arrow_schema)
            if len(left_block)
            else arrow_schema.empty_table()
        )

    return (
        left.groupBy("block")
        .cogroup(right.groupBy("block"))
        .applyInArrow(apply, schema)
    )


def replicate_to_blocks(
    vectors: DataFrame, n_partitions: int, offset: Column | int = 0
) -> DataFrame:
    """Replicate each ``id, features`` row to every block in its ``readers``, adding ``offset`` to the block ids."""
    exploded = vectors.select("*", F.explode("readers").alias("reader"))
    return partition_by_block(
        exploded.select((F.col("reader") + offset).alias("block"), "id", "features"),
        n_partitions,
    )


def with_reader_blocks(vectors: DataFrame, block_refs: DataFrame) -> DataFrame:
    """Add a ``readers`` column listing the blocks that reference each id in ``block_refs`` (``block, id``).

    Unreferenced ids are dropped.
    """
    readers = (
        block_refs.distinct()
        .groupBy("id")
        .agg(F.collect_list("block").alias("readers"))
    )
    return vectors.join(readers, "id")
