"""Near-duplicate vector detection using an inverted multi-index (Babenko and Lempitsky, 2012).

Normalized vectors are split into two subvectors, each with its own codebook, and a pair of codes identifies a cell.
Each vector is indexed in its nearest cell and probes nearby cells in multi-sequence order. Candidate pairs are
verified by exact cosine similarity.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.centers import refine_centroids
from tastemill.llm import arrays
from tastemill.llm.batches import map_groups, map_slices
from tastemill.llm.components import (
    connected_components,
    all_partition_ids,
    assign_partition,
    compute_spanning_edges,
)
from tastemill.operators.skew import skew_aware_join, measure_table_size
from tastemill.workspace import materialize_as_parquet

_CALIBRATION_PAIRS = 2000


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.97,
    sample_rows: int = 20_000,
    cell_rows: int = 64,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``vec_id, embedding`` rows and return ``vec_id, n_links, component_id, kept`` for each.

    Codebooks are fitted on at most ``sample_rows`` distinct vectors, and all rows are indexed. The probe depth is
    calibrated to reach ``recall`` for pairs exactly at the threshold; recall is higher for more similar pairs. Null,
    empty, zero and non-finite vectors are never linked, nor are vectors of different dimensions. Repeated rows count
    as duplicates of each other. Large cells are split into tiles, which emit only link counts and spanning edges.
    """
    embedding_col = F.col("embedding")
    is_finite = F.forall(embedding_col, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = is_finite & F.exists(embedding_col, lambda x: x != 0)
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long"), F.when(is_valid, embedding_col).alias("embedding")
    )
    vectors_df = materialize_as_parquet(
        vectors_df.withColumn("digest", F.unhex(F.md5(embedding_col.cast("string"))))
    )
    distinct_df = vectors_df.dropna(subset="digest").groupBy("digest")
    distinct_df = distinct_df.agg(
        F.first(embedding_col).alias("embedding"),
        F.count("*").alias("n"),
        F.min("vec_id").alias("first"),
    )
    distinct_df = materialize_as_parquet(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )

    matches_df = embeddings.sparkSession.createDataFrame(
        [], "node long, root long, n_links long"
    )
    for dims, count in distinct_df.groupBy(F.size(embedding_col)).count().collect():
        same_dims_df = distinct_df.filter(F.size(embedding_col) == dims)
        sample = _normalize_rows(
            same_dims_df.orderBy("digest")
            .limit(sample_rows)
            .select(embedding_col)
            .toArrow()[0]
            .combine_chunks()
        )
        rng = np.random.default_rng(seed)
        codebooks = _fit_codebooks(sample, math.ceil(math.sqrt(count / cell_rows)), rng)
        probe_depth = _calibrate_probe_depth(recall, threshold, sample, codebooks, rng)
        matches_df = matches_df.union(
            _search_cells(same_dims_df, codebooks, probe_depth, threshold, tile_rows)
        )
    matches_df = materialize_as_parquet(matches_df)

    link_counts_df = matches_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = distinct_df.join(link_counts_df, "node", "left").join(
        connected_components(matches_df.dropna(subset="root")), "node", "left"
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("n") - 1
    components_df = materialize_as_parquet(
        components_df.select(
            "digest",
            "first",
            n_links.alias("links"),
            F.coalesce("root", "node").alias("root"),
        )
    )
    components_df = skew_aware_join(
        components_df,
        measure_table_size(
            components_df.groupBy("root").agg(F.min("first").alias("lowest"))
        ),
        "root",
    )
    component_id = F.coalesce("lowest", "vec_id")
    return skew_aware_join(
        vectors_df.select("vec_id", "digest"),
        measure_table_size(components_df),
        "digest",
    ).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def iter_nearest_cells(
    vectors: np.ndarray, codebooks: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield one cell id per vector at each step, nearest first, using a vectorized multi-sequence traversal."""
    distances = [
        (codebook**2).sum(axis=1) - 2 * subvectors @ codebook.T
        for subvectors, codebook in zip(_split_subvectors(vectors), codebooks)
    ]
    first_codes, second_codes = (
        np.argsort(dists, axis=1, kind="stable") for dists in distances
    )
    first_dists, second_dists = (np.sort(dists, axis=1) for dists in distances)
    second_dists = np.column_stack([second_dists, np.full(len(vectors), np.inf)])
    rows = np.arange(len(vectors))
    frontier = np.zeros(first_dists.shape, int)
    for step in range(1, len(codebooks[0]) * len(codebooks[1]) + 1):
        best = (
            first_dists[:, :step] + second_dists[rows[:, None], frontier[:, :step]]
        ).argmin(axis=1)
        yield first_codes[rows, best] * len(codebooks[1]) + second_codes[
            rows, frontier[rows, best]
        ]
        frontier[rows, best] += 1


def _split_subvectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (
        vectors[:, : max(vectors.shape[1] // 2, 1)],
        vectors[:, vectors.shape[1] // 2 :],
    )


def _normalize_rows(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy().astype(float).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit_codebooks(
    sample: np.ndarray, n_codes: int, rng: np.random.Generator
) -> list[np.ndarray]:
    return [
        refine_centroids(subvectors, rng.permutation(subvectors)[:n_codes], 10)
        for subvectors in _split_subvectors(sample)
    ]


def _calibrate_probe_depth(
    recall: float,
    threshold: float,
    sample: np.ndarray,
    codebooks: list[np.ndarray],
    rng: np.random.Generator,
) -> int:
    """Return the number of cells to probe to reach ``recall`` on synthetic pairs exactly at the cosine threshold."""
    vectors = sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]
    orthogonal = (
        rng.normal(size=vectors.shape) * 0.01 + rng.permutation(vectors) - vectors
    )
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    neighbors = threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal
    nearest_cells = [
        next(iter_nearest_cells(side, codebooks)) for side in (vectors, neighbors)
    ]
    is_found = np.zeros(len(vectors), bool)
    for probe_depth, probed_cells in enumerate(
        zip(
            iter_nearest_cells(vectors, codebooks),
            iter_nearest_cells(neighbors, codebooks),
        ),
        1,
    ):
        is_found |= (probed_cells[0] == nearest_cells[1]) | (
            probed_cells[1] == nearest_cells[0]
        )
        if is_found.mean() >= recall:
            break
    return probe_depth


def _search_cells(
    vectors_df: DataFrame,
    codebooks: list[np.ndarray],
    probe_depth: int,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    def assign_probe_cells(batch: pa.RecordBatch) -> tuple:
        cells = np.column_stack(
            list(
                islice(
                    iter_nearest_cells(_normalize_rows(batch["embedding"]), codebooks),
                    probe_depth,
                )
            )
        )
        return *batch.columns, arrays.build_list_array(
            probe_depth * np.arange(len(batch) + 1), cells.ravel()
        )

    vectors_df = vectors_df.select("node", "n", "embedding")
    assigned_df = materialize_as_parquet(
        map_slices(
            vectors_df,
            assign_probe_cells,
            f"{vectors_df.schema.toDDL()}, cells array<long>",
        )
    )
    probes_df = assigned_df.select("*", F.posexplode("cells").alias("step", "cell"))
    partition_counts_df = probes_df.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("step") == 0) / tile_rows).alias("n_home"),
        F.ceil(F.count("*") / tile_rows).alias("n_away"),
    )
    probes_df = skew_aware_join(
        probes_df,
        measure_table_size(partition_counts_df.filter(F.col("n_home") > 0)),
        "cell",
        how="inner",
    )
    indexed_df = probes_df.filter(F.col("step") == 0).withColumn(
        "home", assign_partition("node", "n_home")
    )
    indexed_df = indexed_df.withColumn(
        "away", F.explode(all_partition_ids("n_away"))
    ).withColumn("resident", F.lit(True))
    queries_df = probes_df.withColumns(
        {"away": assign_partition("node", "n_away"), "cells": F.slice("cells", 1, 1)}
    )
    queries_df = queries_df.withColumn(
        "home", F.explode(all_partition_ids("n_home"))
    ).withColumn("resident", F.lit(False))
    tiles_df = indexed_df.unionByName(queries_df).drop("step", "n_home", "n_away")
    schema = "node long, root long, n_links long"
    return map_groups(
        tiles_df, ["cell", "home", "away"], partial(_verify_tile, threshold), schema
    )


def _verify_tile(threshold: float, tile: pa.Table) -> tuple:
    """Return the tile's spanning edges, followed by per-node link counts in rows with a null root."""
    is_indexed, nodes, copy_counts = (
        tile[name].to_numpy() for name in ("resident", "node", "n")
    )
    vectors = _normalize_rows(tile["embedding"].combine_chunks())
    probe_lists = tile["cells"].combine_chunks()
    indexed_rows = np.flatnonzero(is_indexed)
    query_rows = np.flatnonzero(~is_indexed)
    match_rows, match_cols = np.nonzero(
        vectors[indexed_rows] @ vectors[query_rows].T >= threshold
    )
    indexed_rows = indexed_rows[match_rows]
    query_rows = query_rows[match_cols]
    # Vectors that probe each other's cells match twice, so count the pair only where the lower node id is indexed.
    cells = probe_lists.values.to_numpy()
    offsets = probe_lists.offsets.to_numpy()
    is_mutual = np.zeros(len(indexed_rows), bool)
    indexed_offsets = offsets[indexed_rows]
    query_nearest_cells = cells[offsets[query_rows]]
    for step in range(np.diff(offsets).max()):
        is_mutual |= cells[indexed_offsets + step] == query_nearest_cells
    keep_mask = ~is_mutual | (nodes[indexed_rows] < nodes[query_rows])
    indexed_rows = indexed_rows[keep_mask]
    query_rows = query_rows[keep_mask]
    n_links = np.bincount(
        indexed_rows, copy_counts[query_rows], len(nodes)
    ) + np.bincount(query_rows, copy_counts[indexed_rows], len(nodes))
    linked_rows = np.flatnonzero(n_links)
    children, roots = compute_spanning_edges(nodes[indexed_rows], nodes[query_rows])
    link_counts = np.concatenate([np.zeros(len(roots)), n_links[linked_rows]]).astype(
        np.int64
    )
    return (
        np.concatenate([children, nodes[linked_rows]]),
        roots.tolist() + [None] * len(linked_rows),
        link_counts,
    )
