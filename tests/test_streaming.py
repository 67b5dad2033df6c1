"""Test that streaming output is independent of batch boundaries, arrival order, restarts and batch replays."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastemill.queries import streams
from tastemill.sources import files
from tastemill.streaming.ingest import follow_deliveries
from tastemill.streaming.monitoring import follow_hit_rate
from tastemill.streaming.popular import follow_monthly_popular, follow_popular
from tastemill.streaming.runner import (
    build_foreach_batch_writer,
    run_streams,
    stream_ratings,
)
from tastemill.streaming.users import follow_latest_ratings, follow_newcomers
from tests.helpers import (
    RATINGS_CSV_HEADER,
    assert_same_table,
    solve_ridge,
    rows,
    run_sql,
    query_vectors,
    write_lines,
)


def delete_last_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(output_dir).rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "extras", "sql"),
    [
        (follow_deliveries, "rating_lines", [], streams.STREAM_RATINGS_INGEST_SQL),
        (
            follow_hit_rate,
            "rating_lines",
            ["prediction_lines"],
            streams.STREAM_LIST_HIT_RATE_SQL,
        ),
        (follow_popular, "movie_ratings", [], streams.STREAM_POPULAR_TOP_100_SQL),
        (
            follow_monthly_popular,
            "movie_ratings",
            [],
            streams.STREAM_MONTHLY_POPULAR_SQL,
        ),
        (follow_latest_ratings, "movie_ratings", [], streams.STREAM_LATEST_RATINGS_SQL),
    ],
    ids=["deliveries", "hit_rate", "popular", "monthly_popular", "latest_ratings"],
)
def test_out_of_order_stream_with_replay_matches_batch_result(
    spark, odd_dir, tmp_path, out, job, table, extras, sql
):
    source = pq.read_table(f"{odd_dir}/{table}.parquet")
    input_dir = tmp_path / "inbox"
    batch_indices = np.array_split(np.random.default_rng(1).permutation(len(source)), 3)
    job_args = str(input_dir), *(f"{odd_dir}/{name}.parquet" for name in extras), out
    input_dir.mkdir()
    for batch_id in (0, 1):
        pq.write_table(
            source.take(batch_indices[batch_id]), input_dir / f"{batch_id}.parquet"
        )
    job(spark, *job_args, files_per_batch=1)
    delete_last_commit(out)
    pq.write_table(source.take(batch_indices[2]), input_dir / "2.parquet")
    assert_same_table(
        job(spark, *job_args, files_per_batch=1).toArrow(), run_sql(odd_dir, sql)
    )


def test_csv_ingest_deduplicates_ratings_and_quarantines_malformed_lines(
    spark, tmp_path, out
):
    # Synthetic test data, including the malformed line.
    write_lines(
        tmp_path / "inbox" / "a.csv", RATINGS_CSV_HEADER, "1,10,4.0,5", "1,10,four,5"
    )
    follow_deliveries(spark, str(tmp_path / "inbox"), out)
    write_lines(tmp_path / "inbox" / "b.csv", '"1","10","4","5"\r', "1,10,4.0,2")
    assert rows(follow_deliveries(spark, str(tmp_path / "inbox"), out)) == [
        (1, 10, 4.0, 2),
        (1, 10, 4.0, 5),
    ]
    assert rows(spark.read.parquet(f"{out}/quarantine")) == [
        (None, "a.csv", "1,10,four,5", "bad_value")
    ]


def test_csv_stream_skips_malformed_lines(spark, tmp_path, out):
    # Synthetic test data with deliberately malformed lines.
    write_lines(
        tmp_path / "inbox" / "a.csv",
        RATINGS_CSV_HEADER,
        "1,10,4.0,5",
        "3,77,3,5,17",
        "7;8;4.0;9",
        '1,11,4,"5',
    )
    assert rows(
        follow_popular(spark, str(tmp_path / "inbox"), out), "movie_id", "n_ratings"
    ) == [(10, 1)]


def test_stream_on_empty_input_dir_uses_specified_format(spark, odd_dir, tmp_path, out):
    source = pq.read_table(f"{odd_dir}/movie_ratings.parquet")
    input_dir = tmp_path / "inbox"
    counts = []
    input_dir.mkdir()
    stream = stream_ratings(spark, str(input_dir), 1, "parquet")
    pq.write_table(source, input_dir / "late.parquet")
    run_streams(
        spark,
        build_foreach_batch_writer(
            stream, out, lambda batch_df, _: counts.append(batch_df.count())
        ),
    )
    assert counts == [len(source)]


def test_new_user_vector_is_updated_after_crash_between_table_commits(
    spark, odd_dir, tmp_path, out, monkeypatch
):
    input_dir = tmp_path / "inbox"
    original_mark_complete = files.mark_complete
    write_lines(
        input_dir / "a.csv", "500,10,5,1", "501,11,2,1", "1,10,3,1", "502,4,3,1"
    )
    follow_newcomers(spark, str(input_dir), odd_dir, out)

    def fail_on_vectors_commit(session, folder):
        if folder.startswith(f"{out}/vectors"):
            raise InterruptedError
        original_mark_complete(session, folder)

    write_lines(input_dir / "b.csv", "500,10,4,0", "500,13,1,2")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "mark_complete", fail_on_vectors_commit)
        follow_newcomers(spark, str(input_dir), odd_dir, out)
    updated, unchanged = rows(follow_newcomers(spark, str(input_dir), odd_dir, out))
    assert (updated[:2], unchanged[:2]) == ((500, 3), (501, 1))
    movie_vectors = dict(zip(*query_vectors(odd_dir, "FROM movie_vectors")))
    np.testing.assert_allclose(
        updated[2],
        solve_ridge([movie_vectors[key] for key in (10, 10, 13)], [5, 4, 1], 0.001),
    )
