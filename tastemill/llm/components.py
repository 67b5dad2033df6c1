"""Connected components of similarity graphs, without materializing every edge of a dense group."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.batches import map_groups, map_slices
from tastemill.operators.blocks import count_partitions
from tastemill.operators.skew import skew_aware_join, measure_table_size
from tastemill.workspace import materialize, materialize_with_metrics

EDGE_SCHEMA = "node long, root long"
_TILE_BYTES = 4 << 20
_CONTRACTION_BYTES = 64 << 20
_EDGES_PER_TASK = 1 << 19

LinkPredicate = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one edge from each non-root node to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is the minimum node in its component.

    Large-star and small-star steps (Kiveris et al., 2014) alternate with per-task contraction until every component
    is a star. Neighborhoods are aggregated with ``min`` and never collected. The partition count is based on the edge
    count: small partitions barely contract, and each extra iteration adds query planning, checkpoints and broadcasts.
    """

    def contract(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return compute_spanning_edges(
            batch["node"].to_numpy(), batch["root"].to_numpy()
        )

    def with_min_neighbor(edges_df: DataFrame) -> DataFrame:
        min_neighbors = edges_df.groupBy("node").agg(
            F.least(F.min("root"), F.col("node")).alias("lowest")
        )
        return skew_aware_join(edges_df, measure_table_size(min_neighbors), "node")

    while True:
        edges, metrics = materialize_with_metrics(
            edges.select("node", "root"), n=F.count("*")
        )
        n_partitions = count_partitions(metrics["n"], _EDGES_PER_TASK)
        edges = edges.repartition(n_partitions, "node", "root").distinct()
        edges = materialize(
            map_slices(edges, contract, EDGE_SCHEMA, _CONTRACTION_BYTES)
        )
        symmetric_edges = edges.union(edges.select("root", "node"))
        is_root_smaller = F.col("root") < F.col("node")
        neighbor_bounds = symmetric_edges.groupBy("node").agg(
            F.min("root").alias("root"), F.max("root").alias("highest")
        )
        if neighbor_bounds.filter(
            is_root_smaller & (F.col("highest") != F.col("root"))
        ).isEmpty():
            return edges.repartition(n_partitions, "node", "root").distinct()
        large_star = materialize(
            with_min_neighbor(symmetric_edges)
            .filter(~is_root_smaller)
            .select("root", "lowest")
            .toDF("node", "root")
            .distinct()
        )
        edges = (
            with_min_neighbor(large_star)
            .select(F.explode(F.array("node", "root")), "lowest")
            .toDF("node", "root")
        )


def assign_partition(key_col: str, n_partitions_col: str) -> Column:
    """Return a row's partition id: the hash of ``key_col`` modulo the count in ``n_partitions_col``."""
    return F.pmod(F.xxhash64(key_col), F.col(n_partitions_col))


def all_partition_ids(n_partitions_col: str) -> Column:
    """Return an array of all zero-based partition ids for the count in ``n_partitions_col``."""
    return F.sequence(F.lit(0).cast("long"), F.col(n_partitions_col) - 1)


def connected_components_in_groups(
    members: DataFrame, linked: LinkPredicate, rows_per_tile: int
) -> DataFrame:
    """Compute ``connected_components`` of the graph whose edges are same-group pairs that satisfy ``linked``.

    ``members`` holds materialized ``group, node, payload`` rows; ``linked(payloads, left, right)`` returns a boolean
    matrix. A large group is split into tiles and its minimum node is replicated to each, which connects a group of
    duplicates in linear time. Only members outside their group's largest component are then compared with the whole
    group, tile by tile. A pair is therefore skipped only if it is already connected.
    """
    n_tiles = F.ceil(
        F.greatest(
            F.count("*") / rows_per_tile, F.sum(F.octet_length("payload")) / _TILE_BYTES
        )
    )
    large_groups = members.groupBy("group").agg(
        n_tiles.alias("n_tiles"), F.min("node").alias("pivot")
    )
    large_groups = measure_table_size(large_groups.filter(F.col("n_tiles") > 1))
    assigned_tile = F.array(F.coalesce(assign_partition("node", "n_tiles"), F.lit(0)))
    tile_ids = F.when(
        F.col("node") == F.col("pivot"), all_partition_ids("n_tiles")
    ).otherwise(assigned_tile)
    tiled = skew_aware_join(members, large_groups, "group").select(
        "group", "node", "payload", F.explode(tile_ids).alias("tile")
    )
    roots = connected_components(
        map_groups(
            tiled, ["group", "tile"], partial(_compute_tile_edges, linked), EDGE_SCHEMA
        )
    )
    if large_groups.frame.isEmpty():
        return roots

    labeled = skew_aware_join(
        skew_aware_join(members, large_groups, "group", how="inner"),
        measure_table_size(roots),
        "node",
    )
    labeled = labeled.withColumn("root", F.coalesce("root", "node"))
    component_sizes = labeled.groupBy("group", "root").agg(
        F.count("*").alias("n"), F.sum(F.octet_length("payload")).alias("size")
    )
    largest = F.max(F.struct("n", "size", "root"))
    n_residual_tiles = F.ceil(
        F.greatest(
            (F.sum("n") - largest["n"]) / rows_per_tile,
            (F.sum("size") - largest["size"]) / _TILE_BYTES,
        )
    )
    disconnected_groups = component_sizes.groupBy("group").agg(
        largest["root"].alias("main"), n_residual_tiles.alias("n_rest")
    )
    disconnected_groups = measure_table_size(
        disconnected_groups.filter(F.col("n_rest") > 0)
    )
    if disconnected_groups.frame.isEmpty():
        return roots

    labeled = skew_aware_join(labeled, disconnected_groups, "group", how="inner")
    all_members = labeled.withColumns(
        {"tile": assign_partition("node", "n_tiles"), "outside": F.lit(False)}
    )
    all_members = all_members.withColumn(
        "rest_tile", F.explode(all_partition_ids("n_rest"))
    )
    residual = labeled.filter(F.col("root") != F.col("main"))
    residual = residual.withColumns(
        {"rest_tile": assign_partition("node", "n_rest"), "outside": F.lit(True)}
    )
    residual = residual.withColumn("tile", F.explode(all_partition_ids("n_tiles")))
    keys = ["group", "tile", "rest_tile"]
    tiled = all_members.unionByName(residual).select(
        *keys, "node", "payload", "outside"
    )
    return connected_components(
        roots.union(
            map_groups(tiled, keys, partial(_compute_tile_edges, linked), EDGE_SCHEMA)
        )
    )


def _compute_tile_edges(
    linked: LinkPredicate, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    nodes = tile["node"].to_numpy()
    left = right = np.arange(len(nodes))
    if "outside" in tile.column_names:
        is_residual = tile["outside"].to_numpy()
        left = left[is_residual]
        right = right[~is_residual]
    rows, columns = np.nonzero(linked(tile["payload"].combine_chunks(), left, right))
    return compute_spanning_edges(nodes[left[rows]], nodes[right[columns]])
