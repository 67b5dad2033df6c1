"""Tests for batch job outputs, validation and resumption. All CSV lines, including malformed ones, are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tastemill import cli
from tastemill.operators.evaluation import build_ground_truth
from tastemill.plans import diagnosis, export, ingest, refresh, study
from tastemill.plans.split import split_ratings
from tastemill.queries.baseline import BASELINE_EXPERIMENT_JOB_SQL
from tastemill.queries.dataset import SPLIT_CTE
from tastemill.sources.splits import read_split
from tests.helpers import RATINGS_CSV_HEADER, rows, run_sql, write_lines


def read_csv_rows(spark, path):
    return rows(spark.read.csv(path, header=True, inferSchema=True))


def test_split_job_reads_csv_quarantines_invalid_rows_and_requires_overwrite_flag(
    spark, tmp_path, out
):
    lines = [f"{user},{movie},4.0,{movie}" for user in range(10) for movie in range(5)]
    ratings_path = write_lines(
        tmp_path / "ratings.csv",
        RATINGS_CSV_HEADER,
        *lines,
        RATINGS_CSV_HEADER,
        "3,1,45,1",
        "3,,4,1",
    )
    assert rows(split_ratings(spark, ratings_path, out).groupBy("split").count()) == [
        ("test", 6),
        ("train", 38),
        ("val", 6),
    ]
    assert spark.read.parquet(f"{out}/invalid").count() == 2
    assert (
        next(Path(out, "split=val").glob("*.csv"))
        .read_text()
        .startswith("user_id,movie_id,rating,ts,recency_rank")
    )
    with pytest.raises(FileExistsError):
        split_ratings(spark, ratings_path, out)
    with pytest.raises(ValueError, match="sum to 1"):
        split_ratings(
            spark, ratings_path, out, fractions=(0.5, 0.2, 0.2), overwrite=True
        )
    overwritten_df = split_ratings(
        spark, ratings_path, out, fractions=(1, 0, 0), overwrite=True
    )
    assert rows(overwritten_df.groupBy("split").count()) == [("train", 50)]


def test_ingest_quarantines_malformed_lines_with_reason(spark, tmp_path, out, caplog):
    batch_path = write_lines(
        tmp_path / "day.csv",
        RATINGS_CSV_HEADER,
        "1,10,4,5\r",
        "",
        '1,"10,4,5',
        "1,10,four,5",
    )
    assert rows(ingest.ingest_ratings(spark, batch_path, out)) == [(2, 1, 10, 4.0, 5)]
    expected = [
        (4, "day.csv", '1,"10,4,5', "bad_shape"),
        (5, "day.csv", "1,10,four,5", "bad_value"),
    ]
    assert rows(spark.read.parquet(f"{out}/ratings_quarantine")) == expected
    assert "Set 2 unusable rows aside" in caplog.text


def test_upsert_ratings_is_idempotent(spark, tmp_path, out):
    history_path = write_lines(
        tmp_path / "history.csv", RATINGS_CSV_HEADER, "1,10,2,5", "1,10,3,5", "1,20,4,9"
    )
    batch_path = write_lines(
        tmp_path / "day.csv", "1,10,5,5", "1,10,1,5", "1,20,1,8", "2,10,4,1"
    )
    expected = [(1, 10, 1.0, 5), (1, 20, 4.0, 9), (2, 10, 4.0, 1)]
    first_run_df = refresh.upsert_ratings(spark, history_path, batch_path, out)
    assert rows(first_run_df) == [
        (*row, change) for row, change in zip(expected, ("updated", "kept", "inserted"))
    ]
    output_paths = sorted(Path(out).rglob("*"))
    assert rows(refresh.upsert_ratings(spark, "never read", batch_path, out)) == [
        (*row, "kept") for row in expected
    ]
    assert sorted(Path(out).rglob("*")) == output_paths


def test_daily_refresh_counts_late_and_replayed_batches_once(spark, tmp_path, out):
    history_path = write_lines(tmp_path / "history.csv", RATINGS_CSV_HEADER, "1,10,4,5")
    late_paths = [
        write_lines(tmp_path / f"r_2025-01-01_{part}.csv", "2,20,5,6") for part in "ab"
    ]
    second_day_path = write_lines(tmp_path / "r_2025-01-02.csv", "2,10,5,7")
    refresh.refresh_popular(spark, history_path, second_day_path, out, prior=1)
    for batch_path in late_paths:
        refresh.refresh_popular(spark, "never read", batch_path, out, prior=1)
    assert rows(
        refresh.refresh_popular(spark, "never read", second_day_path, out, prior=1)
    ) == [
        ("2025-01-01", 1, 20, 2, 10 / 3),
        ("2025-01-01", 2, 10, 1, 2.0),
        ("2025-01-02", 1, 20, 2, 10 / 3),
        ("2025-01-02", 2, 10, 2, 3.0),
    ]


def test_error_analysis_from_text_files(spark, tmp_path, out):
    predictions = {1: [10, 20, 30], 2: [20, 10, 30], 3: [10, 20, 30], 4: [10, 20, 30]}
    predictions_path = write_lines(
        tmp_path / "lists",
        *(f"Row(userId={user}, movieId={predictions[user]})" for user in predictions),
        "Row(us",
    )
    rating_lines = [
        "1,10,4,1",
        "1,40,4,1",
        RATINGS_CSV_HEADER,
        "2,10,4,1",
        "3,30,4,1",
        "4,40,4,1",
        "4,50,4,1",
    ]
    ground_truth_path = write_lines(
        tmp_path / "test.csv", RATINGS_CSV_HEADER, *rating_lines
    )
    tag_lines = [
        "9,10,The Heist,1",
        '9,10,"heist, comedy",1',
        "9,40,slow,1",
        "9,40,,1",
        "9,30,neither,1",
    ]
    tags_path = write_lines(
        tmp_path / "tags.csv", "userId,movieId,tag,timestamp", *tag_lines
    )
    diagnosis.analyze_errors(
        spark,
        predictions_path,
        ground_truth_path,
        tags_path,
        out,
        depth=2,
        stop_words=["Comedy"],
    )
    assert read_csv_rows(spark, f"{out}/hit_terms") == [
        ("heist", 4, 1.0),
        ("the", 2, 0.5),
    ]
    assert read_csv_rows(spark, f"{out}/missed_terms") == [("slow", 1, 1.0)]
    assert rows(spark.read.parquet(f"{out}/lists_quarantine"), "line") == [("Row(us",)]


def test_map_movies_reads_exported_model(spark, small_dir, out):
    split_ratings(spark, f"{small_dir}/movie_ratings.parquet", out)
    export.export_model(spark, out, small_dir, out, length=5)
    projection_df = diagnosis.map_movies(
        spark,
        f"{out}/movie_sample",
        f"{out}/popularity",
        f"{small_dir}/movies.parquet",
        out,
    )
    assert projection_df.count() == spark.read.text(f"{out}/movie_sample").count() > 0
    assigned_counts = dict(
        rows(projection_df.dropna(subset="genre").groupBy("genre").count())
    )
    assert read_csv_rows(spark, f"{out}/picked_genres") == [
        (*entry, len(assigned_counts)) for entry in sorted(assigned_counts.items())
    ]
    total_counts = dict(read_csv_rows(spark, f"{out}/genre_counts"))
    assert all(
        total_counts[genre] >= assigned_counts[genre] for genre in assigned_counts
    ) and sum(total_counts.values()) > sum(assigned_counts.values())
    with pytest.raises(FileExistsError):
        export.export_popularity(spark, out, out)


def test_exports_recommendations_for_user_subset(spark, odd_dir, tmp_path, out):
    users_path = write_lines(tmp_path / "users.csv", "userId", "3", "3", "4", "123456")
    assert rows(
        export.export_lists(spark, odd_dir, out, users_path, length=2), "user_id"
    ) == [(3,), (3,), (4,), (4,)]


def test_study_resumes_after_mid_stage_interruption(spark, small_dir, out, monkeypatch):
    def run():
        input_paths = (
            f"{small_dir}/movie_ratings.parquet",
            f"{small_dir}/movie_tags.parquet",
        )
        return study.run_study(spark, *input_paths, out, rank=20, iterations=2)

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(export, "export_samples", raise_interrupted)
        run()
    assert Path(out, "export", "popularity").exists()
    for completed_stage in ("split_ratings", "tune_baseline", "train_model"):
        monkeypatch.setattr(study, completed_stage, raise_interrupted)
    actual = {
        artifact: (n_rows, test_map) for artifact, n_rows, test_map in run().collect()
    }

    counts_sql = f"WITH {SPLIT_CTE} SELECT count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM train"
    n_train, n_users, n_movies = (
        column[0].as_py() for column in run_sql(small_dir, counts_sql).columns
    )
    baseline_map = (
        run_sql(small_dir, BASELINE_EXPERIMENT_JOB_SQL)
        .to_pandas()
        .query("split == 'test'")["mean_ap"]
        .item()
    )
    n_predictions, model_map = actual.pop("predictions")
    assert n_predictions == n_users // 5 and model_map > 0
    assert actual == {
        "train": (n_train, None),
        "val": (3 * n_predictions, None),
        "test": (3 * n_predictions, None),
        "baseline_trials": (6, pytest.approx(baseline_map)),
        "popularity": (n_movies, None),
        "movie_factors": (n_movies, None),
        "user_factors": (n_users, None),
    }
    assert read_csv_rows(spark, f"{out}/diagnosis/hit_terms")
    with pytest.raises(InterruptedError):
        study.run_study(
            spark,
            f"{small_dir}/movie_ratings.parquet",
            f"{small_dir}/movie_tags.parquet",
            out,
            seed=1,
        )


def test_cli_runs_jobs_and_queries(spark, odd_dir, out, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    options = ["--mode", "random", "--fractions", "0", "0", "1", "--held-out", "1"]
    cli.main(
        [
            "split-ratings",
            "--ratings",
            f"{odd_dir}/movie_ratings.parquet",
            "--output",
            out,
            *options,
        ]
    )
    assert rows(
        read_split(spark, out).held_out.agg(
            F.max("recency_rank"), F.collect_set("split")
        )
    ) == [(1, ["test"])]
    cli.main(
        [
            "run-query",
            "--name",
            "ratings_quality_report",
            "--data",
            odd_dir,
            "--output",
            out,
        ]
    )
    assert (
        "off_scale" in capsys.readouterr().out
        and Path(out, "ratings_quality_report").exists()
    )
    with pytest.raises(SystemExit, match="already holds"):
        cli.main(
            [
                "run-query",
                "--name",
                "ratings_quality_report",
                "--data",
                odd_dir,
                "--output",
                out,
            ]
        )


@pytest.mark.parametrize(
    "arguments", [[], *([job.__name__.replace("_", "-")] for job in cli.JOBS)], ids=str
)
def test_every_command_prints_help(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*arguments, "--help"])
    assert "usage: tastemill" in capsys.readouterr().out
