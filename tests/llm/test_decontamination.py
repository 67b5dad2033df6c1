"""Test that benchmark items injected into documents are detected without false positives."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemill.llm.decontamination import (
    ContaminationConfig,
    lcs_length,
    find_contamination,
)
from tests.llm.corpus import frame, make_edge_case_rows, generate_text

SEQUENCE_STRATEGY = st.lists(st.integers(0, 4), max_size=80)


@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY)
def test_bit_parallel_lcs_matches_dynamic_programming(item, text):
    row = [0] * (len(text) + 1)
    for word in item:
        prev_row, row = row, [0]
        for i, text_word in enumerate(text):
            row.append(
                prev_row[i] + 1 if word == text_word else max(prev_row[i + 1], row[i])
            )
    position_masks = {
        word: sum(1 << i for i, item_word in enumerate(item) if item_word == word)
        for word in item
    }
    assert lcs_length(position_masks, len(item), text) == row[-1]


def test_detects_verbatim_and_reworded_items_across_shards(spark):
    items = [generate_text(f"item {i}", 12 + i) for i in range(60)]

    def make_leaked_text(i):
        reworded = " ".join(
            "other" if pos % 5 == 2 else word
            for pos, word in enumerate(items[i].split())
        )
        return [items[i], items[i].upper().replace(" ", ", "), reworded][i % 3]

    rows = [
        (
            i,
            f"{generate_text(i, 7 * i)} {make_leaked_text(i)} {generate_text(i + 99, i % 4 * 30)}",
            "aa",
        )
        for i in range(60)
    ]
    rows += [
        (100 + i, " ".join(reversed(item.split())), "aa")
        for i, item in enumerate(items)
    ] + make_edge_case_rows()
    benchmark = spark.createDataFrame(
        [*enumerate(items), (60, None), (61, ""), (62, "ka")],
        "item_id long, text string",
    )
    matches = find_contamination(
        frame(spark, rows), benchmark, ContaminationConfig(rank=48, shard_bytes=10_000)
    ).collect()
    assert sorted((row.doc_id, row.item_id) for row in matches) == [
        (i, i) for i in range(60)
    ]


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    question = "which river flows through the old capital of the northern kingdom today"
    paraphrase = "what river runs through the ancient capital of the northern realm"
    benchmark = spark.createDataFrame(
        [(1, question, "Lomi Su")], "item_id long, text string, answer string"
    )
    rows = [
        (1, f"{paraphrase}? Lomi Su.", "aa"),
        (2, f"{paraphrase}? Nobody knows.", "aa"),
    ]
    rows += [(i, generate_text(i, 30), "aa") for i in range(3, 90)]
    assert [
        (row.doc_id, row.has_answer)
        for row in find_contamination(frame(spark, rows), benchmark).collect()
    ] == [(1, True)]


def pad_with_rare_words(doc_id, text):
    filler = [f"w{doc_id}x{pos}" for pos in range(60)]
    return " ".join([*filler[: 12 + doc_id % 25], text, *filler[12 + doc_id % 25 :]])


@pytest.mark.parametrize("n_words, reworded", [(5, False), (15, False), (15, True)])
def test_detects_short_item_with_high_document_frequency(spark, n_words, reworded):
    item = generate_text("widespread", n_words)
    leaked_text = " ".join(
        "other" if reworded and pos % 5 == 2 else word
        for pos, word in enumerate(item.split())
    )
    rows = [
        (i, pad_with_rare_words(i, leaked_text * (i % 3 == 0)), "aa")
        for i in range(600)
    ]
    matches = find_contamination(
        frame(spark, rows),
        spark.createDataFrame([(1, item)], "item_id long, text string"),
    )
    contaminated_ids = sorted(row.doc_id for row in matches.collect())
    assert len(contaminated_ids) == 200 and contaminated_ids == list(range(0, 600, 3))


def test_detects_excerpts_of_long_items_but_not_short_phrases(spark):
    items = [generate_text("medium", 59).split(), generate_text("lengthy", 300).split()]
    excerpts = [
        (0, 0, 40),
        (1, 70, 100),
        *((1, start, 35) for start in range(0, 266, 5)),
    ]
    snippets = [
        items[item_id][start : start + length] for item_id, start, length in excerpts
    ]
    snippets += [items[1][start : start + 12] for start in range(0, 289, 4)] + [
        items[1][::-1]
    ]
    rows = [
        (i, pad_with_rare_words(i, " ".join(snippet)), "aa")
        for i, snippet in enumerate(snippets)
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    matches = find_contamination(frame(spark, rows), benchmark).collect()
    assert len(matches) == len(excerpts)
    assert {(row.doc_id, row.item_id): row.overlap for row in matches} == {
        (i, item_id): length / len(items[item_id])
        for i, (item_id, _, length) in enumerate(excerpts)
    }


@pytest.mark.parametrize("n_items", [0, 12])
def test_searches_all_shards_in_one_scan(spark, capsys, n_items):
    items = [(i, generate_text(f"item {i}", 30)) for i in range(n_items)]
    docs = frame(
        spark,
        [(i, pad_with_rare_words(i, item), "aa") for i, item in [*items, (99, "")]],
    )
    matches = find_contamination(
        docs,
        spark.createDataFrame(items, "item_id long, text string"),
        ContaminationConfig(shard_bytes=500),
    )
    matches.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert sorted((row.doc_id, row.item_id) for row in matches.collect()) == [
        (i, i) for i in range(n_items)
    ]
