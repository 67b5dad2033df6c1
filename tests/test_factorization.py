"""Tests for least-squares solutions against NumPy and for the invariants of trained models."""

import numpy as np
import pandas as pd
import pytest
from tastemill.operators.evaluation import build_ground_truth
from tastemill.operators.popularity import aggregate_ratings
from tastemill.queries.dataset import (
    DELIVERED_RATINGS_CTE,
    SPLIT_CTE,
    VALID_RATINGS_CTE,
)
from tastemill.queries.streams import stream_newcomer_vectors
from tests.helpers import (
    assert_same_vectors,
    solve_ridge_per_key,
    rows,
    run_sql,
    query_vectors,
)

USABLE_RATINGS_SQL = (
    f"WITH {VALID_RATINGS_CTE} FROM valid SEMI JOIN movie_vectors USING (movie_id)"
)


def load_movie_vectors(data_dir):
    return dict(zip(*query_vectors(data_dir, "FROM movie_vectors")))


def load_train_and_holdout(data_dir):
    labelled_pdf = run_sql(data_dir, f"WITH {SPLIT_CTE} FROM labelled").to_pandas()
    return (
        labelled_pdf[labelled_pdf["split"] == "train"],
        labelled_pdf[labelled_pdf["split"] != "train"],
    )


def compute_residuals(ratings, user_factors, movie_factors):
    predictions = [
        user_factors[user] @ movie_factors[movie]
        for user, movie in zip(ratings["user_id"], ratings["movie_id"])
    ]
    return ratings["rating"].to_numpy() - predictions


def rms(values):
    return np.sqrt(np.mean(np.square(values)))


def movie_mean_rmse(train):
    return rms(train["rating"] - train.groupby("movie_id")["rating"].transform("mean"))


def assert_folded_in(
    result_df, ratings, fixed_factors, key_col="user_id", fixed_key_col="movie_id"
):
    grouped = result_df.toPandas().sort_values("dim").groupby(key_col)
    actual = {key: group["factor_value"].to_numpy() for key, group in grouped}
    assert_same_vectors(
        actual,
        solve_ridge_per_key(ratings, key_col, fixed_key_col, fixed_factors, 0.001),
    )
    assert (
        grouped["n_ratings"].max().to_dict()
        == ratings.groupby(key_col).size().to_dict()
    )


def test_streaming_fold_in_of_new_users_matches_ridge_solution(spark, odd_dir):
    sql = f"WITH {DELIVERED_RATINGS_CTE} FROM delivered ANTI JOIN user_vectors USING (user_id)"
    ratings_pdf = run_sql(
        odd_dir, f"{sql} SEMI JOIN movie_vectors USING (movie_id)"
    ).to_pandas()
    assert_folded_in(
        stream_newcomer_vectors(spark, odd_dir),
        ratings_pdf,
        load_movie_vectors(odd_dir),
    )
