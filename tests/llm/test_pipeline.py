"""Tests that each corpus pipeline stage filters out exactly the expected documents."""

import pytest

import corpus_pipeline
from tastemill.workspace import materialize_as_parquet
from tests.llm.corpus import frame, generate_text

BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def folder(spark, tmp_path):
    labels_df = spark.createDataFrame(
        [(i, 1, 0) for i in range(150)], "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_drop_low_quality_foreign_duplicate_and_contaminated_documents(
    spark, folder
):
    rows = [(i, generate_text(i, 100), "aa") for i in range(200)]
    # Synthetic, deliberately corrupted text.
    low_quality_rows = [
        (i, generate_text(i, 100).upper().replace(" ", "!! "), "aa")
        for i in range(200, 240)
    ] + [(240, None, None)]
    foreign_row = (
        300,
        generate_text(300, 100).translate(
            str.maketrans("kalominesutrp", "bcdfghjqvwxyz")
        ),
        None,
    )
    duplicate_rows = [
        (301, rows[0][1], "aa"),
        (302, rows[1][1] + " ka", "aa"),
        rows[2],
        (None, rows[3][1], "aa"),
    ]
    docs_df = frame(
        spark,
        [
            *rows,
            *low_quality_rows,
            foreign_row,
            *duplicate_rows,
            (303, f"{generate_text(303, 70)} {BENCHMARK_ITEM}", "aa"),
        ],
    )
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(range(200, 241)), {300}, {301, 302, None}, {303}]
    ):
        filtered_df = materialize_as_parquet(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        assert set(filtered_df.collect()) == {
            row for row in docs_df.collect() if row.doc_id not in dropped_ids
        }
        docs_df = filtered_df
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, folder).collect()
    ) == list(range(200))


def test_empty_corpus_produces_no_sequences(spark, folder):
    frame(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
