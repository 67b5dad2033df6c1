"""Exact item-item Jaccard similarity over each movie's set of raters, robust to heavy raters.

A self-join on the user would emit a row for every pair of movies that a user rated, which is millions of rows
for a single heavy rater. Instead, movies are hashed into parts and users into shards. Each task counts
co-occurrences for one tile (a pair of parts) within one shard, using a fixed-size matrix. Shards are merged by
tree aggregation, and only each movie's top-k neighbors are emitted from a fully merged matrix.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.closeness import top_k_indices_per_row
from tastemill.functions.draws import hash_bucket
from tastemill.functions.ratings import integer_divide
from tastemill.functions.vectors import flatten_values, list_offsets, to_list_array
from tastemill.operators.blocks import (
    MAX_PARTITIONS,
    map_blocks,
    count_partitions,
    partition_by_block,
    estimate_num_tasks,
)
from tastemill.operators.ordering import top_k_per_group
from tastemill.operators.skew import (
    count_rows_per_key,
    skew_aware_join,
    measure_table_size,
)
from tastemill.session import get_resource_limits
from tastemill.workspace import materialize_with_metrics

_SHARDS_PER_MERGE = 8
_BYTES_PER_CELL = 96
_BYTES_PER_RATING = 48
_SIMILARITY_SCALE = 10**9
_TILE_KEY = ("low", "high")
_COUNTS_SCHEMA = """low int, high int, shard int, left_ids array<long>, left_sizes array<long>,
    right_ids array<long>, right_sizes array<long>, cells array<int>, counts array<long>"""


class _CooccurrenceCounts(NamedTuple):
    """Rater counts for two ascending lists of movie ids, and the number of common raters for each movie pair."""

    left_ids: np.ndarray
    left_sizes: np.ndarray
    right_ids: np.ndarray
    right_sizes: np.ndarray
    common: np.ndarray


def find_corating_neighbors(ratings: DataFrame, k: int) -> DataFrame:
    """Return each movie's ``k`` most similar movies, breaking ties by lower id.

    Output columns: ``movie_id, pos, neighbor_id, n_common, similarity``.
    """
    limits = get_resource_limits(ratings.sparkSession)
    movie_counts = count_rows_per_key(ratings, "movie_id")
    n_parts = count_partitions(
        movie_counts.n_keys, math.isqrt(limits.block_bytes // _BYTES_PER_CELL)
    )
    # Size shards for the part with the most ratings, which may be far above the average.
    part_sizes = movie_counts.frame.groupBy(hash_bucket(n_parts, "movie_id")).agg(
        F.sum("n_rows").alias("load")
    )
    max_part_size = part_sizes.agg(F.max("load")).first()[0] or 0
    n_shards = count_partitions(
        2 * max_part_size, limits.block_bytes // _BYTES_PER_RATING
    )

    audiences = ratings.groupBy(
        "movie_id", hash_bucket(n_shards, "user_id").alias("shard")
    )
    audiences = audiences.agg(F.collect_set("user_id").alias("users")).withColumn(
        "part", hash_bucket(n_parts, "movie_id")
    )
    # Similarity is symmetric, so each unordered pair of parts is computed only once.
    tile_rows = audiences.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))
    )
    tile_rows = tile_rows.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    )

    gather = _count_cooccurrences
    while n_shards > 1:
        partial_counts = _map_tiles(
            tile_rows,
            n_parts,
            n_shards,
            partial(_serialize_partial_counts, gather),
            _COUNTS_SCHEMA,
        )
        n_shards = count_partitions(n_shards, _SHARDS_PER_MERGE)
        tile_rows = partial_counts.withColumn("shard", F.col("shard") % n_shards)
        gather = _merge_counts
    schema = "movie_id long, neighbor_id long, n_common long, similarity double"
    candidates = _map_tiles(
        tile_rows, n_parts, 1, partial(_top_k_in_tile, gather, k), schema
    )
    top_neighbors = top_k_per_group(
        candidates, ["movie_id"], [F.desc("similarity"), "neighbor_id"], k
    )
    return top_neighbors.select(
        "movie_id", "pos", "neighbor_id", "n_common", "similarity"
    )


def recommend_by_corating(
    watched: DataFrame, neighbors: DataFrame, length: int
) -> DataFrame:
    """Rank each user's unseen movies by their summed similarity to the movies the user has watched.

    ``watched`` must have distinct ``user_id, movie_id`` rows, and ``neighbors`` is the output of
    ``find_corating_neighbors``. Similarities are summed as integers scaled by 1e9, so scores and ties do not depend
    on summation order. Rows are partitioned by user before the neighbor lists are exploded, so the exploded rows
    are never shuffled.

    Output columns: ``user_id, pos, movie_id, score``.
    """
    weighted_neighbor = F.struct(
        "neighbor_id", F.floor(F.col("similarity") * _SIMILARITY_SCALE).alias("votes")
    )
    neighbor_lists = neighbors.groupBy("movie_id").agg(
        F.collect_list(weighted_neighbor).alias("ballot")
    )
    neighbor_lists, metrics = materialize_with_metrics(
        neighbor_lists, longest=F.max(F.size("ballot"))
    )
    neighbor_lists = measure_table_size(neighbor_lists, stored=True)
    n_tasks = estimate_num_tasks(
        watched.sparkSession, watched.count() * (metrics["longest"] or 1)
    )
    if neighbor_lists.broadcastable:
        joined = skew_aware_join(
            watched.repartition(n_tasks, "user_id"), neighbor_lists, "movie_id"
        )
    else:
        joined = skew_aware_join(watched, neighbor_lists, "movie_id").repartition(
            n_tasks, "user_id"
        )
    # An entry with null ``votes`` marks the watched movie itself as seen.
    seen_marker = F.array(
        F.struct(
            F.col("movie_id").alias("neighbor_id"),
            F.lit(None).cast("long").alias("votes"),
        )
    )
    exploded = joined.select(
        "user_id", F.inline(F.coalesce(F.concat("ballot", seen_marker), seen_marker))
    )
    score = (F.sum("votes") / _SIMILARITY_SCALE).alias("score")
    is_seen = F.bool_or(F.col("votes").isNull()).alias("seen")
    unseen = (
        exploded.groupBy("user_id", F.col("neighbor_id").alias("movie_id"))
        .agg(score, is_seen)
        .filter(~F.col("seen"))
    )
    top_movies = top_k_per_group(
        unseen, ["user_id"], [F.desc("score"), "movie_id"], length
    )
    return top_movies.select("user_id", "pos", "movie_id", "score")


def _map_tiles(
    df: DataFrame, n_parts: int, n_shards: int, func: partial, schema: str
) -> DataFrame:
    """Apply ``func`` to each tile (pair of parts) within each shard."""
    tile_index = integer_divide(
        F.col("high").cast("long") * (F.col("high") + 1), 2
    ) + F.col("low")
    with_block = df.withColumn(
        "block", ((tile_index * n_shards + F.col("shard")) % MAX_PARTITIONS).cast("int")
    )
    return map_blocks(
        partition_by_block(with_block, math.comb(n_parts + 1, 2) * n_shards),
        func,
        schema,
        *_TILE_KEY,
        "shard"
    )


def _count_cooccurrences(audiences: pa.Table) -> _CooccurrenceCounts:
    """Count the common raters of each pair of left and right movies within one shard."""
    left, right = (
        audiences.filter(pc.equal(audiences["part"], audiences[key])).sort_by(
            "movie_id"
        )
        for key in _TILE_KEY
    )
    left_offsets = list_offsets(left["users"])
    right_sizes = np.diff(list_offsets(right["users"]))
    left_raters = flatten_values(left["users"])
    right_raters = flatten_values(right["users"])
    user_order = np.argsort(right_raters)
    right_movie_indices = np.repeat(np.arange(len(right)), right_sizes)[user_order]
    starts, ends = (
        np.searchsorted(right_raters[user_order], left_raters, side)
        for side in ("left", "right")
    )

    common = np.zeros((len(left), len(right)), np.int64)
    for row, (start, stop) in enumerate(pairwise(left_offsets)):
        lengths = ends[start:stop] - starts[start:stop]
        cumulative_lengths = np.cumsum(lengths)
        rating_indices = np.repeat(
            ends[start:stop] - cumulative_lengths, lengths
        ) + np.arange(cumulative_lengths[-1])
        common[row] = np.bincount(
            right_movie_indices[rating_indices], minlength=len(right)
        )
    left_ids = left["movie_id"].to_numpy()
    right_ids = right["movie_id"].to_numpy()
    return _CooccurrenceCounts(
        left_ids, np.diff(left_offsets), right_ids, right_sizes, common
    )


def _merge_counts(shards: pa.Table) -> _CooccurrenceCounts:
    """Sum partial counts across shards, aligning by movie id since each shard has only the movies its users rated."""
    left_ids = np.unique(flatten_values(shards["left_ids"]))
    right_ids = np.unique(flatten_values(shards["right_ids"]))
    common = np.zeros((len(left_ids), len(right_ids)), np.int64)
    total = _CooccurrenceCounts(
        left_ids, np.zeros_like(left_ids), right_ids, np.zeros_like(right_ids), common
    )
    for i in range(len(shards)):
        shard = {
            name: shards[name][i].values.to_numpy()
            for name in (*_CooccurrenceCounts._fields[:4], "cells", "counts")
        }
        rows = np.searchsorted(left_ids, shard["left_ids"])
        columns = np.searchsorted(right_ids, shard["right_ids"])
        total.left_sizes[rows] += shard["left_sizes"]
        total.right_sizes[columns] += shard["right_sizes"]
        shard_rows, shard_columns = np.divmod(shard["cells"], max(len(columns), 1))
        common[rows[shard_rows], columns[shard_columns]] += shard["counts"]
    return total


def _serialize_partial_counts(
    gather: Callable[[pa.Table], _CooccurrenceCounts], group: pa.Table
) -> pa.Table:
    """Serialize a group's non-zero counts into one row for the next level of the tree aggregation."""
    arrays = gather(group)._asdict()
    common = arrays.pop("common").ravel()
    cells = np.flatnonzero(common)
    arrays |= {"cells": cells.astype(np.int32), "counts": common[cells]}
    keys = {name: group[name][:1] for name in (*_TILE_KEY, "shard")}
    return pa.table(
        keys | {name: to_list_array(values[None]) for name, values in arrays.items()}
    )


def _top_k_in_tile(
    gather: Callable[[pa.Table], _CooccurrenceCounts], k: int, group: pa.Table
) -> pa.Table:
    """Return the top ``k`` neighbors per row of a fully merged tile, and also per column for off-diagonal tiles."""
    left_ids, left_sizes, right_ids, right_sizes, common = gather(group)
    similarity = common / (left_sizes[:, None] + right_sizes - common)
    if group["low"][0] == group["high"][0]:
        np.fill_diagonal(similarity, 0)
        return _top_k_per_row(left_ids, right_ids, common, similarity, k)
    views = (left_ids, right_ids, common, similarity), (
        right_ids,
        left_ids,
        common.T,
        similarity.T.copy(),
    )
    return pa.concat_tables(_top_k_per_row(*view, k) for view in views)


def _top_k_per_row(
    row_ids: np.ndarray,
    column_ids: np.ndarray,
    common: np.ndarray,
    similarity: np.ndarray,
    k: int,
) -> pa.Table:
    threshold = (
        np.partition(similarity, -k, axis=1)[:, -k, None] if len(column_ids) > k else 0
    )
    rows, columns = np.nonzero((similarity >= threshold) & (similarity > 0))
    top_indices = top_k_indices_per_row(rows, -similarity[rows, columns], k)
    cells = rows[top_indices], columns[top_indices]
    arrays = row_ids[cells[0]], column_ids[cells[1]], common[cells], similarity[cells]
    return pa.table(list(arrays), ["movie_id", "neighbor_id", "n_common", "similarity"])
