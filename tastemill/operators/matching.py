"""Exact top-k search between two vector tables, each with a unique ``id`` and ``features``.

Each task scores a bounded block of queries against a bounded block of candidates by matrix multiplication and emits
only the top ``k`` per query, so the cross join is never materialized. If the measured candidate table is small, as
most catalogs are, it is broadcast to avoid shuffling the queries. Otherwise both sides are partitioned by ``tiles``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.closeness import (
    SimilarityMetric,
    find_top_k_candidates,
    count_higher_ranked,
    compute_paired_scores,
)
from tastemill.functions.vectors import to_list_array, to_matrix
from tastemill.operators.blocks import (
    MAX_PARTITIONS,
    cogroup_blocks,
    compute_shapes,
    ensure_parallelism,
)
from tastemill.operators.skew import skew_aware_join, measure_table_size
from tastemill.operators.tiles import TilingPlan, plan_tiling
from tastemill.session import get_resource_limits

_MATCHES_SCHEMA = "id long, matches array<long>, values array<double>"
_ENTRIES_PER_BATCH = 1 << 19


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    measure: SimilarityMetric,
    *,
    barred: DataFrame | None = None,
    skip_self: bool = False,
) -> DataFrame:
    """For each query ``id``, return the ids (``matches``) and ``values`` of its top ``k`` candidates, best first.

    Ties are broken by lower id. Pairs in ``barred`` (``id, match``) are excluded before the top-k selection, so a
    list is shorter than ``k`` only if too few candidates remain. Both tables are read twice and should be stored
    or materialized.
    """
    if k < 1:
        raise ValueError("A list must have at least one position.")
    queries = queries.select("id", "features")
    candidates = candidates.select("id", "features")
    spark = queries.sparkSession
    limits = get_resource_limits(queries.sparkSession)
    query_shape, candidate_shape = compute_shapes(queries, candidates)
    tiling = plan_tiling(
        limits, query_shape, candidate_shape, k, 0 if barred is None else barred.count()
    )
    if barred is not None:
        barred = tiling.on_one_grid(
            _filter_pairs_with_vectors(barred, queries, candidates)
        )
    elif (
        not skip_self
        and tiling.across == 1
        and candidate_shape.n_bytes <= limits.broadcast_bytes
    ):
        broadcast_candidates = spark.sparkContext.broadcast(
            candidates.toDF("match", "vector").toArrow()
        )
        return ensure_parallelism(queries, "id").mapInArrow(
            partial(_match_broadcast, k, measure, broadcast_candidates), _MATCHES_SCHEMA
        )
    grid_inputs = tiling.on_one_grid(queries), tiling.on_one_grid(candidates)
    return match_in_tiles(
        tiling, *grid_inputs, k, measure, barred=barred, skip_self=skip_self
    )


def find_nearest_neighbors(vectors: DataFrame, k: int) -> DataFrame:
    """Run ``find_top_matches`` for each vector against all other vectors, using Euclidean distance."""
    return find_top_matches(
        vectors, vectors, k, SimilarityMetric.DISTANCE, skip_self=True
    )


def rank_targets(targets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the rank of each row of ``targets`` (``id, features, target, target_features``) among all candidates.

    Each tile only counts higher-ranked candidates, so no sort is needed.

    Output columns: ``id, target, score, full_rank, rank_share``.
    """
    tiling = plan_tiling(
        get_resource_limits(targets.sparkSession),
        *compute_shapes(targets, candidates),
        k=1,
    )
    counts = cogroup_blocks(
        tiling.place_queries(tiling.on_one_grid(targets)),
        tiling.place_candidates(tiling.on_one_grid(candidates)),
        _count_higher_ranked_in_tile,
        "id long, target long, score double, better long, compared long",
    )
    rank = F.sum("better") + 1
    return counts.groupBy("id", "target").agg(
        F.max("score").alias("score"),
        rank.alias("full_rank"),
        (rank / F.sum("compared")).alias("rank_share"),
    )


def explode_matches(
    matches: DataFrame, id_col: str, match_col: str, value_col: str
) -> DataFrame:
    """Explode ``find_top_matches`` output into one row per list position ``pos``, using the given column names."""
    entries = matches.select(
        "id", F.posexplode(F.arrays_zip("matches", "values")).alias("at", "entry")
    )
    return entries.select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).cast("long").alias("pos"),
        F.col("entry.matches").alias(match_col),
        F.col("entry.values").alias(value_col),
    )


def match_in_tiles(
    tiling: TilingPlan,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    measure: SimilarityMetric,
    *,
    barred: DataFrame | None = None,
    skip_self: bool = False,
) -> DataFrame:
    """Find each query's top ``k`` matches among the candidates in its grid. Rows must have ``tiles.GRID_COLUMNS``."""
    match_func = partial(_match_tile, k, measure, skip_self)
    tile_matches = cogroup_blocks(
        tiling.place_queries(queries),
        tiling.place_candidates(candidates, barred),
        match_func,
        _MATCHES_SCHEMA,
    )
    return (
        _merge_top_matches(tile_matches, k, measure, tiling.partitions)
        if tiling.across > 1
        else tile_matches
    )


def _merge_top_matches(
    tile_matches: DataFrame, k: int, measure: SimilarityMetric, n_partitions: int
) -> DataFrame:
    """Merge each query's per-tile lists into one top-k list, with the same parallelism that produced them."""
    tile_matches = tile_matches.repartition(min(n_partitions, MAX_PARTITIONS), "id")
    tile_matches = tile_matches.withColumn(
        "costs", F.transform("values", lambda value: measure.sign * value)
    )
    entries = F.sort_array(
        F.flatten(F.collect_list(F.arrays_zip("costs", "matches", "values")))
    )
    merged = tile_matches.groupBy("id").agg(F.slice(entries, 1, k).alias("entries"))
    return merged.select("id", "entries.matches", "entries.values")


def _filter_pairs_with_vectors(
    pairs: DataFrame, queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the distinct ``pairs`` with a vector on both sides, so a tile never receives more pairs than cells."""
    pairs = pairs.select("id", "match").distinct()
    for join_key, table in (("match", candidates), ("id", queries)):
        pairs = skew_aware_join(
            pairs,
            measure_table_size(table.select(F.col("id").alias(join_key)), stored=True),
            join_key,
            how="semi",
        )
    return pairs


def _match_broadcast(
    k: int,
    measure: SimilarityMetric,
    candidates: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(1, _ENTRIES_PER_BATCH // k)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from _match_tile(
                k,
                measure,
                False,
                pa.table(batch.slice(start, chunk_size)),
                candidates.value,
            ).to_batches()


def _match_tile(
    k: int,
    measure: SimilarityMetric,
    skip_self: bool,
    queries: pa.Table,
    offered: pa.Table,
) -> pa.Table:
    has_vector = pc.greater(pc.list_value_length(offered["vector"]), 0)
    candidates = offered.filter(has_vector).sort_by("match")
    lengths = np.zeros(len(queries), int)
    matches = np.zeros(0, np.int64)
    values = np.zeros(0)
    if len(queries) and len(candidates):
        excluded_indices = [np.zeros((2, 0), int)]
        if skip_self:
            excluded_indices.append(
                _locate_pairs_in_tile(queries["id"], queries["id"], queries, candidates)
            )
        if len(candidates) < len(offered):
            excluded_pairs = offered.filter(pc.invert(has_vector))
            excluded_indices.append(
                _locate_pairs_in_tile(
                    excluded_pairs["id"], excluded_pairs["match"], queries, candidates
                )
            )
        lengths, columns, values = find_top_k_candidates(
            to_matrix(queries["features"]),
            to_matrix(candidates["vector"]),
            k,
            measure,
            np.hstack(excluded_indices),
        )
        matches = candidates["match"].to_numpy()[columns]
    return pa.table(
        {
            "id": queries["id"],
            "matches": to_list_array(matches, lengths),
            "values": to_list_array(values, lengths),
        }
    )


def _locate_pairs_in_tile(
    query_ids: pa.ChunkedArray,
    match_ids: pa.ChunkedArray,
    queries: pa.Table,
    candidates: pa.Table,
) -> np.ndarray:
    """Return the row and column indices of the id pairs that fall within the tile."""
    positions = pa.table(
        [
            pc.index_in(query_ids, queries["id"]),
            pc.index_in(match_ids, candidates["match"]),
        ],
        ["row", "column"],
    )
    return np.array(
        [indices.to_numpy() for indices in positions.drop_null().columns], int
    )


def _count_higher_ranked_in_tile(targets: pa.Table, candidates: pa.Table) -> pa.Table:
    queries = to_matrix(targets["features"])
    scores = compute_paired_scores(queries, to_matrix(targets["target_features"]))
    n_higher_ranked = np.zeros(len(targets), int)
    if len(candidates):
        candidate_vectors = to_matrix(candidates["vector"])
        candidate_ids = candidates["match"].to_numpy()
        n_higher_ranked = count_higher_ranked(
            queries,
            scores,
            targets["target"].to_numpy(),
            candidate_vectors,
            candidate_ids,
        )
    counts = {
        "score": scores,
        "better": n_higher_ranked,
        "compared": np.full(len(targets), len(candidates)),
    }
    return pa.table({"id": targets["id"], "target": targets["target"], **counts})
