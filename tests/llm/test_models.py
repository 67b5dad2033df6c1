"""Tests for the language, quality and language ID models on held-out, edge-case and empty input."""

import math
import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.llm.context_mixing import score_texts
from tastemill.llm.language import fit_language_profiles
from tastemill.llm.quality import fit_quality_model
from tastemill.llm.queries import language_model_scores
from tests.conftest import get_test_data_dir
from tests.llm.corpus import frame, make_edge_case_rows, generate_text, words

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("broadcast_units", [200, 500_000])
def test_unigram_scores_are_exact_and_context_mixing_favors_in_domain_text(
    spark, broadcast_units
):
    rows = [
        (i, generate_text(i, 80) + " good morning dear friend", "aa")
        for i in range(100)
    ] + make_edge_case_rows()
    held_out_texts = [
        generate_text("new", 80),
        generate_text("new", 80, "bb"),
        "good morning dear friend",
        "friend dear morning good",
    ]
    rows += [(-1 - i, text, None) for i, text in enumerate(held_out_texts)]
    actual = score_texts(
        frame(spark, rows), F.col("doc_id") < 0, broadcast_units
    ).collect()
    train_counts = Counter(
        token
        for doc_id, text, _ in rows
        if (doc_id or 0) >= 0
        for token in [*words(text), None]
    )
    rows_by_id = {row.doc_id: row for row in actual}
    assert len(actual) == len(rows)
    for doc_id, text, _ in rows:
        row, token_counts = rows_by_id[doc_id], [
            train_counts[token] for token in [*words(text), None]
        ]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            train_counts.total(),
        )
        unigram_score = sum(
            math.log10((count + 1) / (train_counts.total() + len(train_counts) + 1))
            for count in token_counts
        )
        assert (
            row.base_score == pytest.approx(unigram_score) and -math.inf < row.score < 0
        )
    assert rows_by_id[-1].bits_per_byte < 2.2 < 4 < rows_by_id[-2].bits_per_byte
    assert rows_by_id[-3].score > rows_by_id[-4].score + 1


def test_context_mixing_outperforms_unigrams_on_held_out_documents(spark):
    scores_df = language_model_scores(spark, get_test_data_dir("sf0.1")).filter(
        "held_out"
    )
    mixing_score, unigram_score = scores_df.agg(
        F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")
    ).first()
    assert unigram_score < mixing_score < 0


def test_unseen_contexts_get_no_counts_from_a_large_vocabulary(spark):
    # Synthetic random strings. The held-out texts differ only in the order of bytes absent from the training data.
    rng = random.Random(0)
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=10))
        for _ in range(120_000)
    ]
    rows = [(i, " ".join(vocabulary[i::100]), None) for i in range(100)]
    rows += [
        (-1 - i, "!!!" + "".join(rng.sample("#$%&()*+<=>?", 12)), None)
        for i in range(30)
    ]
    scores = [
        row.score
        for row in score_texts(frame(spark, rows), F.col("doc_id") < 0)
        .filter("held_out")
        .collect()
    ]
    assert len(scores) == 30 and np.ptp(scores) < 1e-4


def test_quality_model_trains_without_negative_labels(spark):
    # Synthetic, deliberately corrupted text.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: (text.split()[0] + " ") * 90,
    ]
    rows = [
        (
            i,
            (
                generate_text(i, 90)
                if i < 400
                else corruptions[i % 3](generate_text(i, 90))
            ),
            "aa",
        )
        for i in range(500)
    ]
    docs_df = frame(spark, rows + make_edge_case_rows())
    model = fit_quality_model(docs_df, spark.range(0, 400, 2).toDF("doc_id"))
    scores = dict(model.score(docs_df).collect())
    assert model.prior == pytest.approx(0.8, abs=0.06)
    assert np.mean([(scores[i] >= 0.3) == (i < 400) for i in range(1, 500, 2)]) >= 0.98
    assert scores[10_000] == scores[10_001] == 0 and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_identifies_language_of_held_out_documents(spark):
    rows = [
        (i, generate_text(i, 25, lang), lang)
        for i, lang in enumerate(["aa", "bb"] * 40)
    ] + make_edge_case_rows()
    docs_df = frame(spark, rows)
    actual = (
        fit_language_profiles(docs_df.filter("doc_id < 20 or lang is null"))
        .identify(docs_df)
        .collect()
    )
    predicted = {row.doc_id: row.lang_pred for row in actual}
    assert all(predicted[doc_id] == lang for doc_id, _, lang in rows if lang)
    assert {doc_id for doc_id, lang in predicted.items() if lang == "und"} == set(
        range(10_000, 10_004)
    )
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
