"""Test that results are robust to data size, malformed lines and replayed input."""

import numpy as np
import pytest
from tastemill.operators.clusters import cluster_vectors
from tastemill.operators.popularity import aggregate_ratings
from tastemill.plans import diagnosis, refresh
from tastemill.plans.split import split_ratings
from tastemill.sources import tables
from tests.helpers import rows, make_vectors_df

RATINGS_CSV_HEADER = "userId,movieId,rating,timestamp"


def write(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def test_every_csv_record_is_loaded_or_quarantined(spark, tmp_path, out):
    # Synthetic test data with deliberately malformed lines.
    malformed = [
        "7;8;4.0;9",
        "x,y,four,z",
        "3,77,3,5,1700000000",
        '1,10,"4,5',
        "1,10,4",
    ]
    write(
        tmp_path / "in" / "a.csv",
        RATINGS_CSV_HEADER,
        "1,10,4,5\r",
        "",
        RATINGS_CSV_HEADER,
        *malformed,
    )
    write(
        tmp_path / "in" / "b.csv",
        "movieId,note,timestamp,userId,rating",
        "20,x,6,2,3.5",
    )
    split_df = split_ratings(spark, str(tmp_path / "in"), out)
    assert rows(split_df, "user_id", "movie_id", "rating", "ts") == [
        (1, 10, 4.0, 5),
        (2, 20, 3.5, 6),
    ]
    assert sorted(
        row.line for row in spark.read.parquet(f"{out}/invalid").collect()
    ) == sorted(malformed)


def test_tag_with_unclosed_quote_parses_as_null_row(spark, tmp_path):
    tags_path = write(
        tmp_path / "tags.csv",
        "userId,movieId,tag,timestamp",
        '1,10,"never closed,1700000000',
    )
    assert rows(tables.read_tags(spark, tags_path)) == [(None, None, None, None)]


def test_replaying_earlier_batch_keeps_latest_rating(spark, tmp_path, out):
    history_path = write(tmp_path / "history.csv", RATINGS_CSV_HEADER)
    first = write(tmp_path / "a.csv", "1,10,3,9")
    second = write(tmp_path / "b.csv", "1,10,5,9")
    merged = [
        rows(refresh.upsert_ratings(spark, history_path, batch, out))
        for batch in (first, second, first)
    ]
    assert merged == [
        [(1, 10, 3.0, 9, "inserted")],
        [(1, 10, 5.0, 9, "updated")],
        [(1, 10, 5.0, 9, "kept")],
    ]


def test_error_analysis_uses_all_ground_truth_rows(spark, tmp_path, out):
    dump_path = write(tmp_path / "lists", "Row(userId=1, movieId=[1, 2, 3, 4, 5])")
    truth_path = write(
        tmp_path / "truth.csv",
        RATINGS_CSV_HEADER,
        *(f"1,{movie},4,{movie}" for movie in range(1, 6)),
    )
    tags_path = write(
        tmp_path / "tags.csv", "userId,movieId,tag,timestamp", "9,1,oldest,1"
    )
    assert rows(
        diagnosis.analyze_errors(spark, dump_path, truth_path, tags_path, out),
        "outcome",
    ) == [("hit",)]


def test_umap_projection_separates_two_user_clusters(spark, tmp_path, out):
    points = (
        np.random.default_rng(0).normal(size=(40, 4))
        + 30 * (np.arange(40) % 2)[:, None]
    )
    dump_path = write(
        tmp_path / "users",
        *(f"Row(id={i}, features={row})" for i, row in enumerate(points.tolist())),
    )
    ratings_path = write(
        tmp_path / "ratings.csv",
        RATINGS_CSV_HEADER,
        *(f"{user},1,4,9" for user in range(40)),
    )
    projected = diagnosis.map_users(
        spark, dump_path, ratings_path, out, method="umap", neighbors=8
    )
    is_positive_x = np.array(rows(projected, "user_id", "x"))[:, 1] > 0
    assert is_positive_x.tolist() == [is_positive_x[0], not is_positive_x[0]] * 20


def test_small_outlier_group_forms_separate_cluster(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(200_000, 4))
        + 10 * rng.normal(size=(19, 4))[np.arange(200_000) % 19]
    )
    points[:10] += 1000
    outliers = cluster_vectors(
        make_vectors_df(spark, points, list(range(len(points)))), 20
    ).filter("id < 10")
    assert set(rows(outliers, "cluster_id", "cluster_size")) == {(1, 10)}
