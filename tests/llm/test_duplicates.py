"""Test near-duplicate detection for texts and vectors against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tastemill.llm.components import EDGE_SCHEMA, connected_components
from tastemill.llm.minhash import find_near_duplicates
from tastemill.llm.multi_index import find_near_duplicate_vectors, iter_nearest_cells
from tastemill.session import configured
from tests.llm.corpus import (
    frame,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
    words,
)


def test_connected_components_merges_chains_across_partitions(spark):
    nodes = random.Random(0).sample(range(1000), 60)
    edges = [edge for i, edge in enumerate(zip(nodes, nodes[1:])) if i != 20]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = connected_components(
            spark.createDataFrame(edges, EDGE_SCHEMA)
        ).collect()
    assert sorted(map(tuple, result)) == sorted(
        (a, b) for a, b in find_connected_components(nodes, edges).items() if a != b
    )


@pytest.mark.parametrize("tile_rows", [512, 8])
def test_text_components_match_brute_force(spark, tile_rows):
    source_words = generate_text(1, 400).split()
    passage = generate_text(2, 60)
    sliding_windows = [" ".join(source_words[i : i + 100]) for i in range(0, 300, 10)]
    borderline_texts = [f"{passage} {generate_text(i, 4 + i % 9)}" for i in range(40)]
    texts = [
        *sliding_windows,
        *borderline_texts,
        *[generate_text(3, 50)] * 20,
        generate_text(3, 50).upper(),
        "a b",
        "A\tb",
        "b a",
        "",
    ]
    rows = [(i, text, "aa") for i, text in enumerate(texts)] + make_edge_case_rows()
    tokens_by_doc = {doc_id: words(text) for doc_id, text, _ in rows}
    shingles = {
        doc_id: {
            tuple(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1)) if tokens
        }
        for doc_id, tokens in tokens_by_doc.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 100 * len(shingles[a] & shingles[b])
        >= 80 * len(shingles[a] | shingles[b])
        > 0
    ]
    component_ids = find_connected_components(shingles, edges)
    result = (
        find_near_duplicates(frame(spark, rows), width=4, tile_rows=tile_rows)
        .drop("digest")
        .collect()
    )
    assert len(result) == len(rows)
    assert set(map(tuple, result)) == {
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    }


def test_cells_are_visited_in_order_of_distance():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(9, 6))
    codebooks = [rng.normal(size=(n, 3)) for n in (4, 5)]
    centroids = np.array([[*a, *b] for a in codebooks[0] for b in codebooks[1]])
    expected = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    assert (
        np.column_stack(list(iter_nearest_cells(vectors, codebooks))) == expected
    ).all()


def test_vector_matches_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    centers = np.repeat(rng.normal(size=(301, 32)), [3] * 300 + [300], axis=0)
    vectors = (
        centers
        + rng.normal(size=centers.shape) * np.repeat([0.2, 0.01], [900, 300])[:, None]
    )
    vectors[1] = vectors[0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [0.0] * 32,
        [None] * 32,
        [float("nan")] * 32,
        [float("inf")] * 32,
        [1.0],
        [1.0, 2.0],
    ]
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist() + invalid_vectors)),
        "vec_id long, embedding array<double>",
    )
    result = (
        find_near_duplicate_vectors(df, cell_rows=8, tile_rows=100)
        .orderBy("vec_id")
        .collect()
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_counts = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    actual_counts = np.array([row.n_links for row in result[:1200]])
    assert (actual_counts <= expected_counts).all() and actual_counts[
        :900
    ].sum() >= 0.95 * expected_counts[:900].sum() > 0
    assert {(row.n_links, row.component_id) for row in result[900:1200]} == {(299, 900)}
    assert result[1].component_id == 0 and not result[1].kept
    assert [(row.n_links, row.kept) for row in result[1200:]] == [(0, True)] * len(
        invalid_vectors
    )


def test_empty_vector_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], "vec_id long, embedding array<float>")
        ).collect()
        == []
    )
