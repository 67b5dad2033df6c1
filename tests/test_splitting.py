"""Test cohort assignment, the holdout split and the popularity baseline on hand-checkable cases."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tastemill.operators.cohorts import SplitConfig, assign_cohorts
from tastemill.operators.holdout import (
    Split,
    draw_split,
    label_ratings,
    rank_by_recency,
)
from tastemill.operators.popularity import aggregate_ratings, top_movies
from tastemill.queries.dataset import Dataset
from tests.helpers import make_ratings_df, rows


@pytest.mark.parametrize(
    ("rule", "activity", "sizes"),
    [
        (SplitConfig("random"), [1] * 7, (4, 1, 2)),
        (SplitConfig("activity"), [5] * 7, (5, 1, 1)),
        (SplitConfig("activity"), [5] * 3 + [4] * 7, (7, 2, 1)),
        (SplitConfig("activity"), [4] * 10, (10, 0, 0)),
        (SplitConfig("random", (0.29, 0.57, 0.14)), [1] * 100, (29, 57, 14)),
        (SplitConfig("random", (1, 0, 0)), [1] * 5, (5, 0, 0)),
    ],
)
def test_cohort_sizes_are_exact(spark, rule, activity, sizes):
    ratings = make_ratings_df(
        spark,
        [
            (user, i, 3.0, i)
            for user, count in enumerate(activity)
            for i in range(count)
        ],
    )
    counts = Counter(row["cohort"] for row in assign_cohorts(ratings, rule).collect())
    assert (counts["train"], counts["val"], counts["test"]) == sizes


def test_cohorts_follow_hash_order_when_hash_prefixes_collide(spark):
    ratings = spark.range(30_000).toDF("user_id")
    cohorts = dict(
        rows(
            assign_cohorts(ratings, SplitConfig("random", seed=9)), "user_id", "cohort"
        )
    )
    users_by_hash = sorted(
        cohorts, key=lambda user: hashlib.md5(f"9:{user}".encode()).hexdigest()
    )
    assert [cohorts[user] for user in users_by_hash] == ["train"] * 18_000 + [
        "val"
    ] * 6000 + ["test"] * 6000


@pytest.mark.parametrize(
    "settings",
    [
        {"fractions": (0.6, 0.2, 0.3)},
        {"fractions": (1.2, -0.2, 0)},
        {"mode": "time"},
        {"held_out": 0},
    ],
)
def test_invalid_split_config_raises(settings):
    with pytest.raises(ValueError):
        SplitConfig(**settings)


@pytest.mark.parametrize(
    "rule",
    [
        SplitConfig("random", seed=3, held_out=6),
        SplitConfig(frequent_from=12, held_out=1),
    ],
)
def test_draw_split_matches_label_ratings(spark, odd_dir, rule):
    ratings = Dataset(spark, odd_dir).ratings
    labeled = label_ratings(ratings, rule)
    split = draw_split(ratings.repartition(5, "ts"), rule)
    assert rows(split.held_out) == rows(
        labeled.filter("split != 'train'"), *split.held_out.columns
    )
    keys = "user_id", "movie_id", "ts"
    assert rows(split.train_totals(*keys)) == rows(
        aggregate_ratings(labeled.filter("split = 'train'"), *keys)
    )


@pytest.mark.parametrize("ts", ["id", "5L"], ids=["distinct_rows", "identical_rows"])
def test_rank_by_recency_distributes_hot_user_across_partitions(spark, cramped, ts):
    n = 1_000_000
    ratings = spark.range(n).selectExpr(
        "1L AS user_id", "2L AS movie_id", "3D AS rating", f"{ts} AS ts"
    )
    stats = (
        rank_by_recency(ratings)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("recency_rank"))
        .collect()
    )
    assert sum(rank_sum for *_, rank_sum in stats) == n * (n + 1) // 2
    assert max(count for _, count, _ in stats) < n / 2


@pytest.fixture
def hand_split(spark):
    histories = {
        1: [
            (10, 5.0, 100),
            (20, 4.0, 200),
            (30, 3.0, 300),
            (40, 2.0, 300),
            (50, 1.0, 400),
            (60, 4.5, 500),
        ],
        2: [
            (10, 4.0, 100),
            (30, 2.0, 200),
            (20, 5.0, 300),
            (60, 3.0, 400),
            (80, 4.0, 500),
        ],
        3: [(10, 4.5, 100), (20, 3.0, 200), (30, 4.0, 300), (70, 5.0, 400)],
        4: [(10, 3.5, 100)],
    }
    ranked = rank_by_recency(
        make_ratings_df(
            spark, [(user, *row) for user in histories for row in histories[user]]
        )
    )
    is_held_out = (F.col("user_id") <= 2) & (F.col("recency_rank") <= 3)
    held_out = ranked.filter(is_held_out).withColumn(
        "split", F.when(F.col("user_id") == 1, "val").otherwise("test")
    )
    return Split.of_rows(ranked.filter(~is_held_out), held_out)


def test_timestamp_ties_are_broken_by_lower_movie_id(hand_split):
    assert rows(hand_split.val, "movie_id") == [(30,), (50,), (60,)]


def test_damping_lowers_rank_of_movie_with_single_five_star_rating(hand_split):
    def rank_movies(prior):
        return [
            movie
            for _, movie in rows(
                top_movies(hand_split.train_totals("movie_id"), prior),
                "pos",
                "movie_id",
            )
        ]

    assert rank_movies(1) == [10, 70, 20, 30, 40]
    assert rank_movies(5) == [10, 20, 30, 70, 40]
