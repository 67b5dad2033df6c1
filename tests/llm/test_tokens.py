"""Tests for token counting and sequence packing, using the tokenizers library as the reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tastemill.llm.packing import (
    _CachingEncoder,
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_chunk,
    refine_packing,
    pack_sequences,
)
from tastemill.llm.token_counts import CountingTransducer, count_tokens
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
)

FRAGMENT_STRATEGY = st.sampled_from(
    [
        *"'' \n\t \x85\x1cstrvelmdA1!é日",
        "  ",
        "'ll",
        "'re",
        "<|endoftext|>",
        "word" * 20,
    ]
)
PUNCTUATION_STRATEGY = st.sampled_from([*'.,;:!?)"~\u0301', "e.g.", "end."])
TEXT_STRATEGY = st.lists(FRAGMENT_STRATEGY | st.text(max_size=2), max_size=60).map(
    "".join
)


@pytest.fixture(scope="module")
def transducer():
    return CountingTransducer(
        Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).to_str()
    )


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_transducer_counts_match_reference_tokenizer(transducer, texts):
    assert transducer.count(texts).tolist() == [
        len(transducer.tokenizer.encode(text)) for text in texts
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_token_counts(spark, transducer, rows):
    actual = count_tokens(
        frame(spark, rows), get_tokenizer_path("byte_bpe_50k.json")
    ).collect()
    encode = transducer.tokenizer.encode
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text, _ in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    rows = [
        (i, generate_text(i, i) + " It's <|endoftext|>", "aa") for i in range(80)
    ] + make_edge_case_rows()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    packed_df = pack_sequences(
        tokenize_and_chunk(frame(spark, rows), get_tokenizer_path(name), 256, 1),
        256,
        shard_rows=200,
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    ]
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text, _ in rows
    ]
    expected = [
        (doc_id, start, *ids[start : start + 256])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 256)
    ]
    assert Counter(actual) == Counter(expected)
    sequence_lengths = [len(ids) for ids in sequences.values()]
    assert max(sequence_lengths) <= 256 and sum(sequence_lengths) == sum(
        len(ids) for _, ids in encoded
    ) > 0.98 * 256 * len(sequence_lengths)


def test_word_is_tokenized_once_regardless_of_trailing_punctuation(monkeypatch):
    encoder = _CachingEncoder(get_tokenizer_path("word_bpe_49k.json"))
    tokenized_texts = []
    original_tokenize = encoder._ids
    monkeypatch.setattr(
        encoder,
        "_ids",
        lambda text: tokenized_texts.append(text) or original_tokenize(text),
    )
    for texts in (["a heron, a heron.", "", "the heron"], ["no heron!! one heron?"]):
        assert encoder.encode(pa.array(texts)) == [
            original_tokenize(text) for text in texts
        ]
    assert "".join(tokenized_texts).count("heron") == 1


@pytest.fixture(
    scope="module",
    params=["as given", "marks stay on words", "added token with a mark"],
)
def encoder(request, tmp_path_factory):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    if request.param == "marks stay on words":
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    if request.param == "added token with a mark":
        tokenizer.add_tokens(["e.g."])
    tokenizer.save(path := str(tmp_path_factory.mktemp("tokenizer") / "tokenizer.json"))
    return _CachingEncoder(path)


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.lists(FRAGMENT_STRATEGY | PUNCTUATION_STRATEGY, max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoder, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
    ]
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("n_pieces", [1200, 4000])
def test_underfilled_sequences_are_merged_across_shards(spark, n_pieces):
    packed_rows = pack_sequences(
        spark.range(n_pieces, numPartitions=2).withColumn("length", F.lit(25)),
        100,
        shard_rows=200,
    ).collect()
    sequence_ids = {row.sequence_id for row in packed_rows}
    assert len(sequence_ids) == n_pieces // 4
    assert sorted(row.id for row in packed_rows) == list(range(n_pieces))
    expected_positions = {
        (sequence_id, offset)
        for sequence_id in sequence_ids
        for offset in range(0, 100, 25)
    }
    assert {(row.sequence_id, row.offset) for row in packed_rows} == expected_positions


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = np.array([5, 4, 3, 3, 3, 2])
    initial_bins = best_fit_decreasing(lengths, 10)
    assert len(set(initial_bins)) == 3
    assert sorted(
        filter(None, np.bincount(refine_packing(lengths, initial_bins, 10), lengths))
    ) == [10, 10]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=40).map(np.array))
def test_local_search_never_exceeds_bin_capacity(lengths):
    assert (
        np.bincount(refine_packing(lengths, np.arange(len(lengths)), 30), lengths).max()
        <= 30
    )
