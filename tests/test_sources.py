"""Test read/write round trips and that reruns or failures lose no stored data. All test data is synthetic."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tastemill.operators.model import sample_vectors
from tastemill.queries.dataset import Dataset
from tastemill.queries.recommendations import factor_sample_export
from tastemill.session import configured
from tastemill.sources import dumps, files, tables
from tastemill.sources.lines import read_lines
from tastemill.sources.models import save_model
from tastemill.sources.versions import VersionedTable
from tastemill.workspace import ensure_checkpoint_dir
from tests.helpers import rows, make_vectors_df


def test_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    lines_by_file = {
        "a.csv": [f"a{i}\r" for i in range(400)],
        "b c.csv": ["", *(f"b{i}" for i in range(900))],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        actual = rows(read_lines(spark, str(tmp_path)))
    expected = [(name, line) for name, lines in lines_by_file.items() for line in lines]
    assert actual == [
        (line_number, *row) for line_number, row in enumerate(expected, start=1)
    ]


def test_merged_csv_drops_repeated_headers_and_keeps_invalid_rows(spark, tmp_path):
    header = "userId,movieId,rating,timestamp,row_number\n"
    (tmp_path / "merged.csv").write_text(
        f'{header}1,10,4.0,5,1\n{header}"2","20","four",6,1\n'
    )
    assert rows(tables.read_ratings(spark, str(tmp_path))) == [
        (1, 10, 4.0, 5),
        (2, 20, None, 6),
    ]


def test_quoted_text_round_trips_through_csv_and_parquet(spark, out):
    texts = ['say "hi", twice', " padded ", "back\\", "NA", "null", "静🍿", None]
    tags = spark.createDataFrame(
        [(i, 10, text, 5) for i, text in enumerate(texts)], tables.TAGS_SCHEMA
    )
    assert (
        rows(tables.write_csv(tags, f"{out}/text"))
        == rows(tables.write_parquet(tags, f"{out}/table"))
        == rows(tags)
    )
    assert (
        rows(tables.read_tags(spark, f"{out}/text"))
        == rows(tables.read_tags(spark, f"{out}/table"))
        == rows(tags)
    )


def test_serialized_vectors_round_trip_without_precision_loss(spark, out):
    extremes = np.array(
        [[0.1, -1.25e-5, 3.4e38, 1e-45], [0.0, -0.0, 1e7, 1 / 3]], np.float32
    )
    df = make_vectors_df(spark, extremes, [7, 2**63 - 1]).withColumn(
        "features", F.col("features").cast("array<float>")
    )
    dumps.serialize_vectors(df).write.text(out)
    assert rows(
        dumps.latest_vectors(dumps.parse_vectors(read_lines(spark, out)))
    ) == rows(df)


def test_serialized_lists_round_trip_in_order(spark, out):
    lists = spark.createDataFrame(
        [(1, [30, 10, 30]), (2, []), (2**40, [5])],
        "user_id long, recommended array<long>",
    )
    dumps.serialize_lists(lists).write.text(out)
    assert rows(dumps.latest_lists(dumps.parse_lists(read_lines(spark, out)))) == rows(
        lists
    )


def test_saved_model_loads_unchanged(spark, odd_dir, out):
    model = Dataset(spark, odd_dir).model
    loaded = save_model(model, out)
    assert (rows(loaded.users), rows(loaded.movies)) == (
        rows(model.users),
        rows(model.movies),
    )


def test_exported_samples_have_expected_size_and_match_saved_factors(spark, medium_dir):
    exported = factor_sample_export(spark, medium_dir)
    for (side, factors), fraction in zip(
        Dataset(spark, medium_dir).model.sides().items(), (0.01, 0.1)
    ):
        parsed = rows(
            dumps.parse_vectors(exported.filter(F.col("side") == side).select("line")),
            "id",
            "features",
        )
        expected_count = factors.count() * fraction
        assert abs(len(parsed) - expected_count) < 4 * np.sqrt(expected_count)
        assert parsed == rows(
            sample_vectors(factors.repartition(7), fraction, 42, side)
        )
        assert parsed != rows(sample_vectors(factors, fraction, 43, side))


def test_existing_output_is_rejected_by_default_and_backed_up_on_overwrite(
    spark, tmp_path
):
    (tmp_path / "second").write_text("earlier")
    with pytest.raises(FileExistsError, match="second"):
        files.prepare_output_paths(spark, str(tmp_path), "first", "second")
    paths = files.prepare_output_paths(
        spark, str(tmp_path), "first", "second", overwrite=True
    )
    assert not any(Path(path).exists() for path in paths)
    assert [path.read_text() for path in tmp_path.glob("_replaced-*")] == ["earlier"]


def make_fake_cluster_session(conf, checkpoint_dirs):
    """Return a fake cluster session that records each ``setCheckpointDir`` call in ``checkpoint_dirs``."""
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_checkpoint_dir_or_fallback():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_fake_cluster_session({}, [None]))
    assert (
        ensure_checkpoint_dir(
            make_fake_cluster_session({}, [None]), fallback="hdfs:/other"
        )
        == "hdfs:/other"
    )


@pytest.mark.parametrize(
    ("before", "after"),
    [
        (None, "hdfs:/shared"),
        ("file:/local/1", "hdfs:/shared"),
        ("hdfs://host/shared/1", "hdfs://host/shared/1"),
    ],
)
def test_configured_checkpoint_dir_takes_precedence(before, after):
    checkpoint_dirs = [before]
    session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:/shared/"}, checkpoint_dirs
    )
    assert (
        ensure_checkpoint_dir(session, fallback="hdfs:/other") == "hdfs:/shared"
        and checkpoint_dirs[-1] == after
    )


@pytest.fixture
def table(spark, out):
    return VersionedTable(
        spark, out, "id long, value long", ["id"], changes_per_snapshot=2
    )


def test_upserts_read_consistently_across_snapshots(spark, table):
    expected, history = {}, []
    for version in range(5):
        history.append(sorted(expected.items()))
        table.upsert(
            version,
            spark.range(version, version + 3).withColumn(
                "value", F.lit(version).cast("long")
            ),
        )
        expected |= dict.fromkeys(range(version, version + 3), version)
    assert rows(table.read()) == sorted(expected.items())
    assert [rows(table.read(before=version)) for version in range(5)] == history
    assert len(list(Path(table.root).glob("*-snapshot"))) == 2


def test_upsert_is_atomic_and_idempotent_per_version(spark, table):
    table.replace(0, spark.range(2).withColumn("value", F.col("id")))
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            1, spark.range(1).withColumn("value", F.raise_error("stopped").cast("long"))
        )
    assert rows(table.read()) == [(0, 0), (1, 1)]
    for value in (7, 8):
        table.upsert(1, spark.range(1).withColumn("value", F.col("id") + value))
    assert rows(table.read()) == [(0, 7), (1, 1)]
