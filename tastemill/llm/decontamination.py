"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

Items and documents are split into overlapping passages and weighted by TF-IDF, with corpus-wide document frequencies.
A randomized SVD (Halko, Martinsson and Tropp, 2011), run as one task per benchmark shard, defines the latent space
into which every corpus passage is projected. Passages with high cosine similarity become candidates, which are then
verified by longest common subsequence (LCS) and by checking for the item's answer.

Contamination makes an item's words more frequent in the corpus, so a term's benchmark IDF is a lower bound on its
weight. Each benchmark passage also has an *anchor*, its highest-weighted 5-gram. An anchor match produces a candidate
at any cosine similarity, so verbatim copies are found regardless of the weights and the SVD rank.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm import arrays
from tastemill.llm.batches import (
    map_groups,
    map_slices,
    split_batches,
    sum_arrays,
    prepare_texts,
)
from tastemill.operators import blocks
from tastemill.operators.skew import skew_aware_join, measure_table_size
from tastemill.workspace import materialize, materialize_as_parquet

_TERM_HASH_BITS = 20
_STRIDE = 12
_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_CHUNK_SIZE = 1024
_SCAN_BYTES = 32 << 20
_MIN_WORDS = 5
# Lower bound on the item count used for IDF, since a smaller benchmark cannot show that a term is rare.
_MIN_ITEMS = 100


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for candidate retrieval, and the fraction of an item's words that must appear in order for a match.

    Matching ``min_passage_overlap`` of one full-length passage of the item also counts, regardless of item length.
    """

    rank: int = 128
    min_cosine: float = 0.35
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    shard_bytes: int = 1 << 20
    seed: int = 0
    min_passage_overlap: float = 0.9


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id, item_id, cosine, overlap, has_answer``, with one row per matching document and item.

    ``benchmark`` has ``item_id, text`` and an optional ``answer``, which defaults to the last quarter of the item.
    Case and punctuation are ignored. Null texts and items shorter than five words never match. Rows with the same id
    count as one document. A single corpus scan searches each benchmark shard (about ``shard_bytes``) in turn.
    An excerpt matches if it covers a full passage, which any 35 consecutive words do; ``overlap`` is still measured
    against the whole item.
    """
    texts = prepare_texts(docs)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        "text",
        F.coalesce(answer, F.lit("")).alias("answer"),
    )
    items = materialize_as_parquet(items.dropna(subset="text").distinct())
    shards = _broadcast_shard_indexes(items, _compute_idf(texts, items), rules)
    schema = (
        "doc_id long, item_id long, cosine double, overlap double, has_answer boolean"
    )
    matches = map_slices(
        texts, partial(_search_shards, shards, rules), schema, _SCAN_BYTES
    )
    max_aggs = (F.max(name).alias(name) for name in ("cosine", "overlap", "has_answer"))
    return matches.groupBy("doc_id", "item_id").agg(*max_aggs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` whose text contains no benchmark item. Rows are keyed by text hash, not by id."""
    keyed_docs = docs.select(
        F.xxhash64("text").alias("doc_id"), "text", F.struct("*").alias("row")
    )
    contaminated_ids = measure_table_size(
        find_contamination(keyed_docs, benchmark, rules).select("doc_id").distinct()
    )
    return skew_aware_join(
        keyed_docs.drop("text"), contaminated_ids, "doc_id", how="anti"
    ).select("row.*")


def lcs_length(positions: dict[int, int], length: int, words: list[int]) -> int:
    """Compute the LCS length with the bit-parallel algorithm (Hyyrö, 2004).

    ``positions`` maps each word to a bitmask of its positions in the item.
    """
    row = full_mask = (1 << length) - 1
    for word_mask in filter(None, map(positions.get, words)):
        matched = row & word_mask
        row = (row + matched | row - matched) & full_mask
    return length - row.bit_count()


class _BenchmarkItem:
    """A benchmark item preprocessed for LCS and answer matching."""

    def __init__(self, item_id: int | None, words: np.ndarray, answer: np.ndarray):
        self.item_id = item_id
        self.words = words
        self.length = len(words)
        self.positions = {}
        self.answer = (
            answer if len(answer) else words[-max(len(words) // 4, _MIN_WORDS) :]
        ).tobytes()
        for position, word in enumerate(words.tolist()):
            self.positions[word] = self.positions.get(word, 0) | 1 << position

    def check(
        self, words: np.ndarray, position: int, min_overlap: float
    ) -> tuple[float, bool]:
        """Return the best overlap near ``position`` and whether the answer appears there.

        Overlap is measured over windows of 1.5 times the item length. Returns ``(0.0, False)`` early if the
        surrounding text as a whole does not reach ``min_overlap``.
        """
        window_size = self.length * 3 // 2
        step = max(self.length // 4, 1)
        context = words[
            max(position - window_size, 0) : position
            + 2 * _STRIDE
            + window_size
            + len(self.answer) // 8
        ]
        context_words = context.tolist()
        if (
            lcs_length(self.positions, self.length, context_words)
            < min_overlap * self.length
        ):
            return 0.0, False
        windows = (
            context_words[start : start + window_size]
            for start in range(0, len(context_words), step)
        )
        max_lcs = max(
            lcs_length(self.positions, self.length, window) for window in windows
        )
        return max_lcs / self.length, self.answer in context.tobytes()

    def has_passage(
        self, start: int, words: np.ndarray, position: int, min_overlap: float
    ) -> bool:
        """Return whether at least ``min_overlap`` of the item's passage at ``start`` appears near ``position``.

        A short final passage is extended backwards to full length.
        """
        passage = _BenchmarkItem(
            self.item_id,
            self.words[: start + 2 * _STRIDE][-2 * _STRIDE :],
            self.words[:0],
        )
        return (
            passage.length == 2 * _STRIDE
            and passage.check(words, position, min_overlap)[0] >= min_overlap
        )


class _Passages:
    """Texts split into segments of ``_STRIDE`` words with zero-weight padding. A passage is two adjacent segments."""

    def __init__(self, words: arrays.WordHashes, idf: np.ndarray):
        n_words = np.diff(words.offsets)
        n_segments = np.where(n_words > 0, np.maximum(-(-n_words // _STRIDE), 2), 0)
        flat_indices = np.repeat(
            arrays.lengths_to_offsets(n_segments)[:-1] * _STRIDE, n_words
        ) + arrays.element_positions(n_words)
        self.terms = np.zeros((n_segments.sum(), _STRIDE), np.int32)
        self.weights = np.zeros(self.terms.shape, np.float32)
        self.terms.ravel()[flat_indices] = terms = _hash_terms(words)
        self.weights.ravel()[flat_indices] = idf[terms]
        rows = arrays.element_row_indices(n_segments)
        self.first = np.flatnonzero(rows[1:] == rows[:-1])
        self.rows, self.starts = (
            rows[self.first],
            arrays.element_positions(n_segments)[self.first] * _STRIDE,
        )
        self.offsets = words.offsets[self.rows] + self.starts

    def paired(self, segment_values: np.ndarray) -> np.ndarray:
        return np.hstack([segment_values[self.first], segment_values[self.first + 1]])

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return each TF-IDF vector's L2 norm. A term's k-th occurrence contributes 2k - 1 times its squared weight."""
        terms = np.sort(self.paired(np.where(self.weights > 0, self.terms, -1)), axis=1)
        positions = np.arange(terms.shape[1], dtype=np.int8)
        prior_counts = positions - np.maximum.accumulate(
            positions * (np.diff(terms, prepend=np.int32(-2)) != 0), axis=1
        )
        return np.sqrt(
            (idf[terms] ** 2 * (2 * prior_counts + 1) * (terms >= 0)).sum(axis=1)
        )

    def project(self, columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """Project the TF-IDF vectors onto ``basis``, where term ``t`` maps to row ``columns[t]``."""
        segment_vectors = np.empty((len(self.terms), 1, basis.shape[1]), basis.dtype)
        for start in range(0, len(segment_vectors), _CHUNK_SIZE // 8):
            chunk = slice(start, start + _CHUNK_SIZE // 8)
            np.matmul(
                self.weights[chunk, None],
                basis.take(columns.take(self.terms[chunk]), axis=0),
                out=segment_vectors[chunk],
            )
        return (segment_vectors[:-1, 0] + segment_vectors[1:, 0])[self.first]


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one benchmark shard: the latent basis, plus a query vector, item and anchor per passage."""

    idf: np.ndarray
    columns: np.ndarray
    basis: np.ndarray
    queries: np.ndarray
    item_of: np.ndarray
    items: list[_BenchmarkItem]
    item_terms: np.ndarray
    filled: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray


def _hash_terms(words: arrays.WordHashes) -> np.ndarray:
    return (words.hashes >> 64 - _TERM_HASH_BITS).astype(np.int64)


def _hash_ngrams(words: arrays.WordHashes) -> np.ndarray:
    """Hash the n-gram of ``_MIN_WORDS`` words starting at each position."""
    padded = np.pad(words.hashes, (0, _MIN_WORDS))
    ngrams = words.hashes
    for offset in range(1, _MIN_WORDS):
        ngrams = ngrams * arrays.GOLDEN_RATIO_64 + padded[offset : offset + len(ngrams)]
    return ngrams


def _select_anchors(words: arrays.WordHashes, passages: _Passages) -> np.ndarray:
    """Return the hash of the highest-weighted n-gram fully contained in each passage."""
    weights = np.lib.stride_tricks.sliding_window_view(
        passages.paired(passages.weights), _MIN_WORDS, axis=1
    )
    return _hash_ngrams(words)[
        passages.offsets + (weights.sum(axis=2) * (weights[..., -1] > 0)).argmax(axis=1)
    ]


def _compute_idf(texts: DataFrame, items: DataFrame) -> np.ndarray:
    """Compute each term's corpus IDF, using its benchmark IDF as a lower bound if it occurs in the benchmark."""

    def accumulate_doc_freqs(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        words = arrays.hash_alphanumeric_tokens(batch["text"])
        doc_term_keys, _ = arrays.value_counts(
            words.rows << _TERM_HASH_BITS | _hash_terms(words)
        )
        np.add.at(acc, doc_term_keys & (1 << _TERM_HASH_BITS) - 1, 1.0)
        acc[-1] += len(batch)

    corpus_freqs, item_freqs = (
        sum_arrays(df, accumulate_doc_freqs, ((1 << _TERM_HASH_BITS) + 1,))
        for df in (texts, items)
    )
    min_idf = np.log(max(item_freqs[-1], _MIN_ITEMS) / (item_freqs[:-1] + 1)) * (
        item_freqs[:-1] > 0
    )
    return np.maximum(
        np.log((corpus_freqs[-1] + 2) / (corpus_freqs[:-1] + 1)), min_idf
    ).astype(np.float32)


def _broadcast_shard_indexes(
    items: DataFrame, idf: np.ndarray, rules: ContaminationConfig
) -> list[Broadcast]:
    """Index each shard in a task, then stream the pickled indexes into separate broadcasts, which can spill to disk."""

    def build_pickled_index(shard: pa.Table) -> list:
        index = _build_index(shard, idf, rules)
        return [[cloudpickle.dumps(index)] if index else []]

    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("text", "answer")))).first()[0] or 0
    )
    n_shards = blocks.count_partitions(n_bytes, rules.shard_bytes)
    sharded_items = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)).cast("int")
    )
    indexes = materialize(
        map_groups(
            blocks.partition_by_block(sharded_items, n_shards),
            ["block"],
            build_pickled_index,
            "pickled binary",
        )
    )
    return [
        items.sparkSession.sparkContext.broadcast(row.pickled)
        for row in indexes.toLocalIterator()
    ]


def _build_index(
    shard: pa.Table, idf: np.ndarray, rules: ContaminationConfig
) -> _BenchmarkIndex | None:
    table = shard.sort_by([("item_id", "ascending"), ("text", "ascending")])
    words, answers = (
        arrays.hash_alphanumeric_tokens(table[name].combine_chunks())
        for name in ("text", "answer")
    )
    passages = _Passages(words, idf)
    n_words = np.diff(words.offsets)
    is_valid = n_words[passages.rows] >= _MIN_WORDS
    if not is_valid.any():
        return None
    # Out-of-vocabulary terms map to row 0 of the basis, which is all zeros.
    vocab = np.unique(_hash_terms(words))
    columns = np.zeros(len(idf), np.int32)
    columns[vocab] = np.arange(1, len(vocab) + 1)
    basis = _randomized_svd(passages, idf, columns, rules)
    latent = passages.project(columns, basis) / passages.norms(idf)[:, None]
    # Rescale the queries to compensate for SVD truncation and for short items that fill only part of a passage.
    fill_factors = np.sqrt(np.minimum(n_words[passages.rows] / (2 * _STRIDE), 1))
    queries = (
        latent / np.maximum((latent**2).sum(axis=1) * fill_factors, 1e-9)[:, None]
    ).astype(np.float32)
    hashes_by_item = (
        np.split(tokens.hashes, tokens.offsets[1:-1]) for tokens in (words, answers)
    )
    items = [
        _BenchmarkItem(*fields)
        for fields in zip(table["item_id"].to_pylist(), *hashes_by_item)
    ]
    item_terms = np.zeros((len(items), len(vocab) // 8 + 1), np.uint8)
    word_columns = columns[_hash_terms(words)]
    np.bitwise_or.at(
        item_terms,
        (words.rows, word_columns >> 3),
        (1 << (word_columns & 7)).astype(np.uint8),
    )
    item_indices = passages.rows[is_valid]
    anchors = _select_anchors(words, passages)[is_valid]
    starts = passages.starts[is_valid]
    return _BenchmarkIndex(
        idf,
        columns,
        basis,
        queries[is_valid],
        item_indices,
        items,
        item_terms,
        fill_factors[is_valid],
        anchors,
        starts,
    )


def _randomized_svd(
    passages: _Passages,
    idf: np.ndarray,
    columns: np.ndarray,
    rules: ContaminationConfig,
) -> np.ndarray:
    """Compute the top right singular vectors of the row-normalized TF-IDF matrix ``A`` by iterating ``AᵀA Q``."""
    product = np.random.default_rng(rules.seed).normal(
        size=(columns.max() + 1, rules.rank + _OVERSAMPLING)
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.pad(np.linalg.qr(product[1:]).Q, ((1, 0), (0, 0)))
        latent = passages.project(columns, basis) / passages.norms(idf)[:, None] ** 2
        product = np.zeros(basis.shape)
        for terms, weights in zip(
            passages.paired(passages.terms).T, passages.paired(passages.weights).T
        ):
            np.add.at(product, columns[terms], weights[:, None] * latent)
    return (
        basis @ np.linalg.eigh(basis.T @ product).eigenvectors[:, -rules.rank :]
    ).astype(np.float32)


def _find_anchor_matches(
    index: _BenchmarkIndex, words: arrays.WordHashes, passages: _Passages
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage and query indices of all pairs where the query's anchor starts in the passage."""
    ngrams = _hash_ngrams(words)
    order = np.argsort(index.anchors)
    hits = np.flatnonzero(
        pc.is_in(pa.array(ngrams), pa.array(index.anchors)).to_numpy(
            zero_copy_only=False
        )
    )
    start, end = (
        np.searchsorted(index.anchors[order], ngrams[hits], side)
        for side in ("left", "right")
    )
    passage_indices = np.searchsorted(passages.offsets, hits, "right") - 1
    return (
        np.repeat(passage_indices, end - start),
        order[np.repeat(start, end - start) + arrays.element_positions(end - start)],
    )


def _generate_candidates(
    index: _BenchmarkIndex,
    rules: ContaminationConfig,
    words: arrays.WordHashes,
    passages: _Passages,
) -> Iterator[tuple]:
    """Yield ``passage, query, cosine`` for each pair with a high cosine similarity or an anchor match."""
    latent = (
        passages.project(index.columns, index.basis)
        / passages.norms(index.idf)[:, None]
    )
    columns = index.columns.take(passages.paired(passages.terms))
    squared_weights = passages.paired(passages.weights) ** 2
    anchor_passages, anchor_queries = _find_anchor_matches(index, words, passages)
    for start in range(0, len(latent), _CHUNK_SIZE):
        cosines = latent[start : start + _CHUNK_SIZE] @ index.queries.T
        similar_pairs = np.flatnonzero(cosines >= rules.min_cosine)
        n_queries = len(index.queries)
        passage_indices = start + similar_pairs // n_queries
        query_indices = similar_pairs % n_queries
        # SVD truncation also inflates cosines. The true cosine is at most the square root of the fraction of squared
        # weight on shared terms.
        is_shared = (
            index.item_terms[
                index.item_of[query_indices, None], columns[passage_indices] >> 3
            ]
            >> (columns[passage_indices] & 7)
            & 1
        )
        min_shared_weight = (
            rules.min_cosine * index.filled[query_indices]
        ) ** 2 * squared_weights[passage_indices].sum(axis=1)
        in_chunk = (start <= anchor_passages) & (anchor_passages < start + _CHUNK_SIZE)
        anchor_pairs = (anchor_passages[in_chunk] - start) * n_queries + anchor_queries[
            in_chunk
        ]
        candidates = np.union1d(
            similar_pairs[
                (squared_weights[passage_indices] * is_shared).sum(axis=1)
                >= min_shared_weight
            ],
            anchor_pairs,
        )
        yield from zip(
            start + candidates // n_queries,
            candidates % n_queries,
            cosines.ravel()[candidates].clip(0, 1).tolist(),
        )


def _search_index(
    index: _BenchmarkIndex, rules: ContaminationConfig, batch: pa.RecordBatch
) -> list[tuple]:
    words = arrays.hash_alphanumeric_tokens(batch["text"])
    passages = _Passages(words, index.idf)
    min_overlap = min(rules.min_overlap, rules.min_overlap_with_answer)
    matches = []
    for passage, query, cosine in _generate_candidates(index, rules, words, passages):
        row = passages.rows[passage]
        item = index.items[index.item_of[query]]
        doc_words = words.hashes[words.offsets[row] : words.offsets[row + 1]]
        position = passages.starts[passage]
        min_excerpt_overlap = rules.min_passage_overlap * 2 * _STRIDE / item.length
        overlap, has_answer = item.check(
            doc_words, position, min(min_overlap, min_excerpt_overlap)
        )
        is_item_match = overlap >= (min_overlap if has_answer else rules.min_overlap)
        if is_item_match or (
            overlap
            and item.has_passage(
                index.starts[query], doc_words, position, rules.min_passage_overlap
            )
        ):
            matches.append(
                (
                    batch["doc_id"][row].as_py(),
                    item.item_id,
                    round(cosine, 4),
                    overlap,
                    has_answer,
                )
            )
    return matches


def _search_shards(
    shards: list[Broadcast], rules: ContaminationConfig, texts: pa.RecordBatch
) -> list:
    matches = []
    for shard in shards:
        index = cloudpickle.loads(shard.value)
        # Workers cache every broadcast value they read. Evict this one; it is reloaded from disk when needed.
        vars(shard).pop("_value", None)
        for batch in split_batches([texts]):
            matches += _search_index(index, rules, batch)
    return [list(column) for column in zip(*matches)] or [[]] * 5
