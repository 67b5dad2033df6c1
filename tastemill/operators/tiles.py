"""Tiled cross join that co-locates every query vector with every candidate vector in tiles of bounded size.

Both tables are hashed into buckets, and a *tile* pairs one query bucket with one candidate bucket. Tiles are numbered
in row-major order from ``first_tile``. Rows store their grid in ``GRID_COLUMNS``, so one table can feed several grids.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.draws import hash_bucket
from tastemill.operators.blocks import (
    MAX_PARTITIONS,
    VectorTableShape,
    count_partitions,
    partition_by_block,
)
from tastemill.session import ResourceLimits

GRID_COLUMNS = ("first_tile", "query_parts", "candidate_parts")

_MAX_REPLICAS_PER_STAGE = 32
_MIN_QUERIES_PER_TILE = 64
# Each marked (query, candidate) pair is held in memory as a row, a filtered copy and several index arrays.
_BYTES_PER_PAIR = 256


class TilingPlan(NamedTuple):
    """Maximum query buckets (``down``) and candidate buckets (``across``) of any grid, and the partition count."""

    down: int
    across: int
    partitions: int

    def on_one_grid(self, df: DataFrame) -> DataFrame:
        """Add the ``GRID_COLUMNS`` for a single grid of this size."""
        return df.withColumns(
            dict(zip(GRID_COLUMNS, map(F.lit, (0, self.down, self.across))))
        )

    def place_queries(self, queries_df: DataFrame) -> DataFrame:
        """Replicate each query to every tile in its grid row."""
        replicated_df = self._copied(
            queries_df,
            _first_tile_in_row("id"),
            F.col("candidate_parts"),
            F.lit(1),
            self.across,
        )
        return partition_by_block(replicated_df, self.partitions)

    def place_candidates(
        self, candidates_df: DataFrame, pairs_df: DataFrame | None = None
    ) -> DataFrame:
        """Replicate each candidate, as ``match, vector``, to every tile in its grid column.

        Each ``id, match`` pair in ``pairs_df`` is added to the tile that compares it, as a row with an empty vector.
        """
        start_block = F.col("first_tile") + _tile_column_index("id")
        replicated_df = self._copied(
            candidates_df,
            start_block,
            F.col("query_parts"),
            F.col("candidate_parts"),
            self.down,
        )
        tiled_df = replicated_df.select(
            "block", F.col("id").alias("match"), F.col("features").alias("vector")
        )
        if pairs_df is not None:
            # Use an empty vector rather than null: Spark converts long runs of null arrays to Arrow in quadratic time.
            markers_df = pairs_df.select(
                _first_tile_in_row("id") + _tile_column_index("match"),
                "match",
                F.array(),
                "id",
            )
            tiled_df = tiled_df.withColumn("id", F.lit(None)).union(markers_df)
        return partition_by_block(tiled_df, self.partitions)

    def _copied(
        self,
        df: DataFrame,
        start_block: Column,
        n_replicas: Column,
        step: Column,
        max_replicas: int,
    ) -> DataFrame:
        """Replicate rows to ``n_replicas`` blocks ``step`` apart. Large fan-outs run in stages to spread the work."""
        df = df.withColumn("block", start_block).withColumn(
            "_last", F.col("block") + (n_replicas - 1) * step
        )
        stride = 1
        while stride * _MAX_REPLICAS_PER_STAGE < max_replicas:
            stride *= _MAX_REPLICAS_PER_STAGE
        while stride:
            end_block = F.least(
                "_last",
                F.col("block")
                + (_MAX_REPLICAS_PER_STAGE - 1) * stride * step.cast("long"),
            )
            df = df.withColumn(
                "block",
                F.explode(F.sequence("block", end_block.cast("int"), stride * step)),
            )
            if stride > 1:
                df = df.repartition(min(self.partitions, MAX_PARTITIONS), "block")
            stride //= _MAX_REPLICAS_PER_STAGE
        return df.drop("_last", *GRID_COLUMNS)


def compute_tile_capacity(limits: ResourceLimits, dims: int, k: int) -> tuple[int, int]:
    """Return the maximum number of queries (with ``k`` results each) and of candidates per tile."""
    budget_bytes = limits.block_bytes // 4
    return budget_bytes // (8 * dims + 16 * k), budget_bytes // (8 * dims + 8)


def plan_tiling(
    limits: ResourceLimits,
    query_shape: VectorTableShape,
    candidate_shape: VectorTableShape,
    k: int,
    n_pairs: int = 0,
) -> TilingPlan:
    """Plan a grid that keeps the cores busy and whose tiles fit in a task with their share of ``n_pairs`` marked pairs."""
    max_queries, max_candidates = compute_tile_capacity(limits, query_shape.dims, k)
    n_candidate_buckets = count_partitions(candidate_shape.rows, max_candidates)
    # Once a tile has more queries than candidates, adding queries costs memory and saves little replication.
    max_queries = min(max_queries, max(candidate_shape.rows, max_queries // 4))
    n_query_buckets = max(
        count_partitions(query_shape.rows, max_queries),
        count_partitions(
            n_pairs * _BYTES_PER_PAIR / n_candidate_buckets, limits.block_bytes
        ),
        min(
            count_partitions(limits.cores, n_candidate_buckets),
            count_partitions(query_shape.rows, _MIN_QUERIES_PER_TILE),
        ),
    )
    return TilingPlan(
        n_query_buckets, n_candidate_buckets, n_query_buckets * n_candidate_buckets
    )


def _first_tile_in_row(query_id_col: str) -> Column:
    return F.col("first_tile") + hash_bucket(
        F.col("query_parts"), query_id_col
    ) * F.col("candidate_parts")


def _tile_column_index(candidate_id_col: str) -> Column:
    return hash_bucket(F.col("candidate_parts"), candidate_id_col)
