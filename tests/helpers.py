"""Helpers for building small DataFrames and comparing results with SQL and NumPy reference implementations."""

from contextlib import contextmanager
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from tastemill.session import BLOCK_BYTES_KEY, BROADCAST_BYTES_KEY, HOT_KEY_ROWS_KEY
from tastemill.sources.tables import RATINGS_SCHEMA
from tests.odd_data import SCHEMAS

# Limits low enough that a few hundred rows are too many to broadcast, or to sort or solve in a single task.
LOW_LIMITS_CONF = {
    BROADCAST_BYTES_KEY: 0,
    BLOCK_BYTES_KEY: 60_000,
    HOT_KEY_ROWS_KEY: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

RATINGS_CSV_HEADER = "userId,movieId,rating,timestamp"


def write_lines(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("\n".join(lines).encode())
    return str(path)


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def make_vectors_df(spark, matrix, ids=None):
    ids = np.arange(len(matrix)) if ids is None else ids
    features = pa.array(np.asarray(matrix).tolist(), pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"id": pa.array(ids, pa.int64()), "features": features})
    )


def rows(df, *columns):
    """Collect the rows as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))


def collect_vectors(df):
    """Collect ``features`` into a dict of NumPy arrays keyed by ``id``."""
    return {
        key: np.array(features)
        for key, features in df.select("id", "features").collect()
    }


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def query_vectors(data_dir, sql):
    """Run a query that selects an ID and a vector, and return the sorted IDs and the matrix of vectors."""
    ids, vectors = run_sql(data_dir, f"FROM ({sql}) ORDER BY 1").columns
    return ids.to_numpy(), np.array(vectors.to_pylist())


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    columns_floats_last = sorted(
        actual.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    sort_keys = [(column.name, "ascending") for column in columns_floats_last]
    left = actual.sort_by(sort_keys)
    right = expected.sort_by(sort_keys)
    for column in actual.schema:
        if pa.types.is_floating(column.type):
            pd.testing.assert_series_equal(
                *(t[column.name].to_pandas() for t in (left, right)),
                rtol=1e-9,
                atol=1e-11,
            )
        else:
            assert left[column.name].equals(right[column.name]), column.name


def solve_ridge(factors, ratings, reg):
    """Solve the ridge regression of ``ratings`` on ``factors``, with ``reg`` scaled by the number of ratings."""
    factors = np.asarray(factors, np.float64)
    return np.linalg.solve(
        factors.T @ factors + reg * len(factors) * np.eye(factors.shape[1]),
        factors.T @ np.asarray(ratings),
    )


def solve_ridge_per_key(ratings, key_col, factor_id_col, fixed_factors, reg):
    """Apply ``solve_ridge`` to each ``key_col`` group of a pandas DataFrame."""
    groups = ratings.groupby(key_col)
    return {
        key: solve_ridge(
            [fixed_factors[i] for i in group[factor_id_col]], group["rating"], reg
        )
        for key, group in groups
    }


def assert_same_vectors(actual, expected, tolerance=1e-8):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), atol=tolerance
    )


def compute_pca_coordinates(matrix, k):
    centered = matrix - matrix.mean(axis=0)
    components = np.linalg.svd(centered, full_matrices=False)[2][:k]
    return (
        centered
        @ np.array(
            [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in components]
        ).T
    )


def pairwise_distances(left, right):
    squared_distances = (
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def make_dense_ratings(n_users, n_movies=12):
    """Build a pandas DataFrame in which each user rates about two thirds of the movies, some more than once."""
    rng = np.random.default_rng(7)
    users = np.repeat(np.arange(n_users), n_movies)
    movies = rng.integers(n_movies, size=n_users * n_movies)
    ratings = rng.integers(1, 11, len(users)) / 2
    timestamps = rng.integers(1 << 24, size=len(users))
    return pd.DataFrame(
        {
            "user_id": users + (1 << 40),
            "movie_id": 7 * movies,
            "rating": ratings,
            "ts": timestamps,
        }
    )


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with the metrics of the stages that ran inside the ``with`` block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = (
        scala_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())


def count_shuffled_rows(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages)


def max_avg_rows_per_task(stages):
    """Return the highest per-stage average of shuffle records read per task."""
    return max(
        stage.shuffleReadRecords() / stage.numCompleteTasks() for stage in stages
    )
