"""Tests that task size and shuffle volume stay bounded as the input grows."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemill.functions.closeness import SimilarityMetric
from tastemill.functions.vectors import to_list_array
from tastemill.operators import matching
from tastemill.operators.audits import measure_time_leakage
from tastemill.operators.biases import fit_biases
from tastemill.operators.blocks import VectorTableShape
from tastemill.operators.cohorts import SplitConfig
from tastemill.operators.corating import recommend_by_corating
from tastemill.operators.holdout import draw_split, label_ratings
from tastemill.operators.matching import find_nearest_neighbors
from tastemill.operators.tiles import plan_tiling
from tastemill.plans.diagnosis import analyze_errors
from tastemill.plans.split import split_ratings
from tastemill.plans.study import run_study
from tastemill.session import (
    BLOCK_BYTES_KEY,
    BROADCAST_BYTES_KEY,
    ResourceLimits,
    configured,
)
from tests import helpers


def test_corating_candidate_scores_are_not_shuffled(spark):
    watched_df = spark.range(2000).selectExpr(
        "id div 2 AS user_id", "id % 2 * 50 AS movie_id"
    )
    neighbors_df = spark.range(1, 51).selectExpr(
        "0L AS movie_id", "id AS neighbor_id", "id / 64 AS similarity"
    )
    with helpers.recorded_stages(spark) as stages:
        actual = helpers.rows(recommend_by_corating(watched_df, neighbors_df, 2))
    assert actual == [
        (user, pos, 50 - pos, (50 - pos) / 64) for user in range(1000) for pos in (1, 2)
    ]
    assert helpers.count_shuffled_rows(stages) < 2 * 2000


def test_top_k_lists_are_merged_across_tiles_without_exploding(spark):
    points = np.random.default_rng(4).normal(size=(600, 32))
    with configured(spark, {BLOCK_BYTES_KEY: 400_000}), helpers.recorded_stages(
        spark
    ) as stages:
        actual = helpers.rows(
            find_nearest_neighbors(helpers.make_vectors_df(spark, points), 40)
        )
    assert [matches for _, matches, _ in actual] == helpers.pairwise_distances(
        points, points
    ).argsort(axis=1)[:, 1:41].tolist()
    assert helpers.count_shuffled_rows(stages) < 600 * 40


def test_long_match_lists_are_emitted_in_bounded_arrow_batches():
    vectors = to_list_array(np.random.default_rng(5).normal(size=(3000, 2)))
    catalog_broadcast = SimpleNamespace(
        value=pa.table({"match": np.arange(500), "vector": vectors[:500]})
    )
    user_batch = pa.record_batch({"id": np.arange(3000), "features": vectors})
    batches = list(
        matching._match_broadcast(
            500, SimilarityMetric.SCORE, catalog_broadcast, iter([user_batch])
        )
    )
    assert pa.Table.from_batches(batches)["id"].to_pylist() == list(range(3000))
    assert max(batch.nbytes for batch in batches) < 10_000_000


def test_users_and_seen_movies_per_tile_are_bounded_for_small_catalog():
    limits = ResourceLimits(
        cores=12,
        shuffle_partitions=12,
        broadcast_bytes=64 << 20,
        block_bytes=192 << 20,
        hot_key_rows=1,
    )
    for n_users, n_seen in ((10**6, 5 * 10**7), (10**7, 10**10)):
        tiling = plan_tiling(
            limits,
            VectorTableShape(n_users, 64),
            VectorTableShape(5000, 64),
            100,
            n_seen,
        )
        assert n_users / tiling.down < 8000 and n_seen / tiling.down < 10**6


@pytest.fixture
def few_partitions(spark):
    """Configure two shuffle partitions and a block size that fits 1,000 ratings."""
    settings = {
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    with configured(spark, settings | {BLOCK_BYTES_KEY: 128_000}):
        yield


def test_time_leakage_is_counted_in_tasks_of_bounded_size(spark, few_partitions):
    ratings_pdf = helpers.make_dense_ratings(2000).eval("ts = 64 * ts")
    split = draw_split(spark.createDataFrame(ratings_pdf).localCheckpoint())
    with helpers.recorded_stages(spark) as stages:
        actual = helpers.rows(
            measure_time_leakage(split), "user_id", "recency_rank", "n_all_later"
        )
    held_out = helpers.rows(split.held_out, "user_id", "recency_rank", "ts")
    held_out_ts = np.array([ts for *_, ts in held_out])
    assert actual == [
        (*key, (ratings_pdf["ts"] > ts).sum() - (held_out_ts > ts).sum())
        for *key, ts in held_out
    ]
    assert helpers.max_avg_rows_per_task(stages) <= 2000


def assert_labelled_in_bounded_tasks(spark, ratings_pdf, split_config):
    ratings_df = spark.createDataFrame(ratings_pdf).localCheckpoint()
    with helpers.recorded_stages(spark) as stages:
        actual = helpers.rows(
            label_ratings(ratings_df, split_config),
            *ratings_pdf.columns,
            "recency_rank",
        )
    sorted_pdf = ratings_pdf.sort_values(
        ["ts", "movie_id", "rating"], ascending=[False, True, False]
    )
    expected_pdf = sorted_pdf.assign(
        recency_rank=sorted_pdf.groupby("user_id").cumcount() + 1
    )
    assert actual == sorted(expected_pdf.itertuples(index=False, name=None))
    assert helpers.max_avg_rows_per_task(stages) <= 2000


def test_ratings_are_ranked_in_tasks_of_bounded_size(spark, few_partitions):
    assert_labelled_in_bounded_tasks(
        spark, helpers.make_dense_ratings(2000), SplitConfig()
    )


def test_skewed_user_is_ranked_in_tasks_of_bounded_size(spark, few_partitions):
    ratings_pdf = helpers.make_dense_ratings(2000)
    ratings_pdf.loc[:20_000, "user_id"] = 1
    assert_labelled_in_bounded_tasks(spark, ratings_pdf, SplitConfig("random"))


def test_split_is_written_in_tasks_of_bounded_size(
    spark, few_partitions, tmp_path, out
):
    helpers.make_dense_ratings(2000).to_parquet(
        ratings_path := str(tmp_path / "ratings.parquet")
    )
    with helpers.recorded_stages(spark) as stages:
        assert split_ratings(spark, ratings_path, out).count() == 24_000
    assert helpers.max_avg_rows_per_task(stages) <= 2000


@pytest.fixture
def tags(tmp_path):
    return helpers.write_lines(
        tmp_path / "tags.csv", "userId,movieId,tag,timestamp", "1,7,quiet,5"
    )


def test_study_compresses_split_and_prediction_outputs(spark, tags, tmp_path, out):
    helpers.make_dense_ratings(500, 40).to_parquet(
        ratings_path := str(tmp_path / "ratings.parquet")
    )
    counts = dict(
        helpers.rows(
            run_study(spark, ratings_path, tags, out, rank=2, iterations=1),
            "artifact",
            "n_rows",
        )
    )
    assert [counts[name] for name in ("train", "val", "test", "predictions")] == [
        19_400,
        300,
        300,
        100,
    ]
    for subdir, n_rows in (
        ("split/split=train", 19_400),
        ("export/prediction_lines", 100),
    ):
        compressed = b"".join(
            path.read_bytes() for path in Path(out, subdir).glob("part-*")
        )
        text = gzip.decompress(compressed)
        assert (
            sum(not line.startswith(b"user_id,") for line in text.splitlines())
            == n_rows
        )
        assert 2 * len(compressed) < len(text)


def test_error_analysis_joins_predictions_once_for_hits_and_misses(
    spark, tags, tmp_path, out
):
    predictions = np.random.default_rng(6).integers(1 << 62, size=(200, 500))
    predictions[:150, 0] = 7
    predictions_dir = str(tmp_path / "dump")
    for user, movies in enumerate(predictions.tolist()):
        helpers.write_lines(
            Path(predictions_dir, f"{user}.txt"),
            f"Row(userId={user}, movieId={movies})",
        )
    ground_truth_path = helpers.write_lines(
        tmp_path / "truth.csv",
        helpers.RATINGS_CSV_HEADER,
        *(f"{user},7,4,9" for user in range(200)),
    )
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), helpers.recorded_stages(spark) as stages:
        actual = helpers.rows(
            analyze_errors(spark, predictions_dir, ground_truth_path, tags, out),
            "outcome",
            "term",
            "n",
        )
    assert actual == [("hit", "quiet", 150), ("missed", "quiet", 50)]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 2.5 * predictions.nbytes


def test_bias_fit_iterations_share_one_broadcast_limit(spark, monkeypatch):
    ratings_df = spark.createDataFrame(
        helpers.make_dense_ratings(100)
    ).localCheckpoint()
    expected = helpers.rows(fit_biases(ratings_df, sweeps=3))
    broadcast_keys = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_keys.append(df.columns[0]) or original_broadcast(df),
    )
    with configured(spark, {BROADCAST_BYTES_KEY: 5000}):
        assert helpers.rows(fit_biases(ratings_df, sweeps=3)) == [
            pytest.approx(row) for row in expected
        ]
    assert broadcast_keys == ["movie_id"] * 3
