"""Pack tokenized documents into training sequences using best-fit decreasing and swap-based local search.

Chunks are hash-partitioned into shards of bounded size, and best-fit decreasing produces an initial packing for each
shard. Local search then moves or swaps chunks (one for one or two for one) between underfilled sequences while the
sum of squared fills increases, which tends to eliminate the least-filled sequences. The least-filled sequences left
in each shard are then repartitioned into progressively fewer shards and repacked.
"""

from bisect import bisect_left, insort
from functools import partial
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastemill.llm import arrays
from tastemill.llm.batches import map_groups, map_slices, prepare_texts
from tastemill.operators.blocks import count_partitions, union_all
from tastemill.workspace import materialize_as_parquet

_MAX_CACHED_WORDS = 1_000_000
_SLICE_BYTES = 4 << 20
_ID_BYTES = 4
_WORDS_PER_CALL = 128
_SEPARATOR = "~"
_PUNCTUATION = '.,;:!?)"'
_LETTER, _MARK, _SPACE = 1, 2, 3
_EMPTY_WORD_CACHE = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
_SHARDS_PER_MERGE = 8


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split the result only if it exceeds ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids`` per chunk, where ``ids`` holds little-endian unsigned 32-bit
    integers. A null or empty text yields only ``eos_token_id``. Duplicate rows produce duplicate chunks.
    """
    # Broadcast the encoder so that its word cache persists across tasks on the same Python worker.
    encoder = docs.sparkSession.sparkContext.broadcast(_CachingEncoder(tokenizer_path))
    eos_bytes = eos_token_id.to_bytes(_ID_BYTES, "little")
    max_chunk_bytes = capacity * _ID_BYTES

    def chunk_batch(batch: pa.RecordBatch) -> list:
        chunks = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"])
        ):
            ids += eos_bytes
            for chunk_idx, start in enumerate(range(0, len(ids), max_chunk_bytes)):
                chunk = ids[start : start + max_chunk_bytes]
                chunks.append(
                    (
                        doc_id,
                        chunk_idx,
                        chunk_idx * capacity,
                        len(chunk) // _ID_BYTES,
                        chunk,
                    )
                )
        return [list(column) for column in zip(*chunks)]

    return map_slices(
        prepare_texts(docs),
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
        _SLICE_BYTES,
    )


def pack_sequences(
    chunks_df: DataFrame, capacity: int, shard_rows: int = 20_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` so that the chunks of a sequence are contiguous.

    Each ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are
    overwritten; all other columns are passed through.
    """
    rows_df = chunks_df.drop("sequence_id", "offset")
    rows_df = materialize_as_parquet(
        rows_df.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
        )
    )
    n_shards = max(-(-rows_df.count() // shard_rows), 1)
    rows_df = rows_df.select(
        "*", "row.length", F.pmod(F.xxhash64("serial"), F.lit(n_shards)).alias("shard")
    )
    schema = f"{rows_df.select('row', 'serial').schema.toDDL()}, sequence_id long, offset long, loose boolean"
    packed_df = map_groups(
        rows_df, ["shard"], partial(_pack_shard, capacity, n_shards), schema
    )
    finalized_dfs = []
    while n_shards > 1:
        packed_df = materialize_as_parquet(packed_df)
        finalized_dfs.append(packed_df.filter(~F.col("loose")))
        n_shards = count_partitions(n_shards, _SHARDS_PER_MERGE)
        shard_col = F.pmod(F.xxhash64("sequence_id"), F.lit(n_shards)).alias("shard")
        underfilled_df = packed_df.filter("loose").select("*", "row.length", shard_col)
        packed_df = map_groups(
            underfilled_df, ["shard"], partial(_repack_shard, capacity), schema
        )
    return union_all(*finalized_dfs, packed_df).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``sequence_id, ids`` training sequences. Requires the ``ids`` column."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated_ids = F.aggregate(
        sorted_chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return packed_df.groupBy("sequence_id").agg(concatenated_ids.alias("ids"))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each chunk's bin, assigning chunks longest first to the fullest bin that can hold them."""
    bins = np.empty(len(lengths), np.int64)
    open_bins = []
    n_bins = 0
    for chunk_idx in np.argsort(-lengths, kind="stable"):
        length = int(lengths[chunk_idx])
        if (pos := bisect_left(open_bins, (length, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(pos)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[chunk_idx] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def refine_packing(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Swap chunks until no swap increases the sum of squared fills or the bin count reaches its lower bound."""
    bins, fills = bins.copy(), np.bincount(bins, lengths).astype(np.int64)
    min_bins = max(
        -(-lengths.sum() // capacity), np.count_nonzero(2 * lengths > capacity)
    )
    movable = np.argsort(lengths, kind="stable")
    changed = True
    while changed:
        changed = False
        for source_bin in np.argsort(fills, kind="stable"):
            while (
                0 < fills[source_bin] < capacity and np.count_nonzero(fills) > min_bins
            ):
                movable = movable[fills[bins[movable]] < capacity]
                if not _apply_best_swap(
                    source_bin, movable, lengths, bins, fills, capacity
                ):
                    break
                changed = True
    return bins


def _apply_best_swap(
    source_bin: int,
    movable: np.ndarray,
    lengths: np.ndarray,
    bins: np.ndarray,
    fills: np.ndarray,
    capacity: int,
) -> bool:
    """Apply the best improving swap of one or two ``source_bin`` chunks for at most one other; return True if found."""
    in_source = bins[movable] == source_bin
    source_chunks, other_chunks = movable[in_source], movable[~in_source]
    if not len(other_chunks):
        return False
    # Chunks are sorted by length. Keep at most two per length, since more would add no new candidate swaps.
    source_chunks = source_chunks[
        np.arange(len(source_chunks))
        - np.searchsorted(lengths[source_chunks], lengths[source_chunks])
        < 2
    ]
    first, second = (
        source_chunks[indices] for indices in np.triu_indices(len(source_chunks))
    )
    outgoing_lengths, pair_indices = np.unique(
        lengths[first] + lengths[second] * (first != second), return_index=True
    )
    target_bins = np.tile(bins[other_chunks], 2)
    incoming_lengths = np.append(
        np.zeros(len(other_chunks), np.int64), lengths[other_chunks]
    )
    largest_fit = (
        np.searchsorted(
            outgoing_lengths,
            incoming_lengths + capacity - fills[target_bins],
            side="right",
        )
        - 1
    )
    fill_deltas = np.where(
        largest_fit >= 0,
        np.maximum(outgoing_lengths[largest_fit] - incoming_lengths, 0),
        0,
    )
    gains = fill_deltas * (fills[target_bins] - fills[source_bin] + fill_deltas)
    if gains[best := gains.argmax()] <= 0:
        return False
    pair_idx = pair_indices[largest_fit[best]]
    bins[[first[pair_idx], second[pair_idx]]] = target_bins[best]
    if best >= len(other_chunks):
        bins[other_chunks[best - len(other_chunks)]] = source_bin
    fills[[source_bin, target_bins[best]]] += [-fill_deltas[best], fill_deltas[best]]
    return True


def _pack_shard(capacity: int, n_shards: int, shard: pa.Table) -> tuple:
    shard = shard.sort_by("serial")
    lengths = shard["length"].to_numpy()
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    bins = refine_packing(lengths, best_fit_decreasing(lengths, capacity), capacity)
    return _assign_offsets(shard, bins * n_shards + shard["shard"][0].as_py(), capacity)


def _repack_shard(capacity: int, shard: pa.Table) -> tuple:
    """Repack a shard of whole sequences, reusing their ids and never increasing the sequence count."""
    shard = shard.sort_by("serial")
    lengths = shard["length"].to_numpy()
    sequence_ids, bins = np.unique(shard["sequence_id"].to_numpy(), return_inverse=True)
    initial_bins = min(bins, best_fit_decreasing(lengths, capacity), key=np.max)
    return _assign_offsets(
        shard, sequence_ids[refine_packing(lengths, initial_bins, capacity)], capacity
    )


def _assign_offsets(shard: pa.Table, sequence_ids: np.ndarray, capacity: int) -> tuple:
    """Sort chunks by sequence, compute their offsets, and flag the least-filled sequences for repacking."""
    order = np.argsort(sequence_ids, kind="stable")
    shard = shard.take(order)
    sequence_ids = sequence_ids[order]
    cumulative_lengths = arrays.lengths_to_offsets(shard["length"].to_numpy())
    _, starts, n_chunks = np.unique(sequence_ids, return_index=True, return_counts=True)
    fills = cumulative_lengths[starts + n_chunks] - cumulative_lengths[starts]
    fill_order = np.argsort(fills, kind="stable")
    needs_repack = fills < capacity
    needs_repack[fill_order] &= arrays.lengths_to_offsets(n_chunks[fill_order])[
        :-1
    ] * _SHARDS_PER_MERGE < len(sequence_ids)
    offsets = cumulative_lengths[:-1] - np.repeat(cumulative_lengths[starts], n_chunks)
    return (
        shard["row"],
        shard["serial"],
        sequence_ids,
        offsets,
        np.repeat(needs_repack, n_chunks),
    )


class _CachingEncoder:
    """Encode texts as token id bytes, caching the ids of each distinct word if the tokenizer discards whitespace.

    If the tokenizer also splits off trailing punctuation, so does the encoder, so "word," reuses the entry for "word".
    """

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.by_word = self._ids(" a \t\n\v\f\rb. ! ") == self._ids("a") + self._ids(
            "b."
        ) + self._ids("!")
        self.kinds = np.zeros(256, np.uint8)
        self.kinds[list(ascii_letters.encode())] = _LETTER
        self.kinds[[ord(mark) for mark in _PUNCTUATION if self._ends_word(mark)]] = (
            _MARK
        )
        self.kinds[~arrays.IS_NON_WHITESPACE] = _SPACE
        self.separator = self._ids(_SEPARATOR)
        self.known = _EMPTY_WORD_CACHE

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return [self._ids(text) for text in texts.to_pylist()]
        data, offsets = arrays.to_byte_buffer(texts)
        byte_classes = self.kinds[data]
        is_word_start = np.append(byte_classes == _SPACE, True)
        is_word_start[1:-1] |= (byte_classes[:-1] == _LETTER) & (
            byte_classes[1:] == _MARK
        )
        is_word_start[offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        words = arrays.from_byte_buffer(data, word_starts).dictionary_encode()
        ids, id_offsets = arrays.to_byte_buffer(
            self._look_up(words.dictionary).take(words.indices)
        )
        ids_per_text = arrays.from_byte_buffer(
            ids, id_offsets[np.searchsorted(word_starts, offsets)]
        )
        return ids_per_text.to_numpy(zero_copy_only=False).tolist()

    def _ends_word(self, mark: str) -> bool:
        """Return whether the tokenizer splits between a letter and ``mark`` exactly as it does at a space."""
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalizer = self.tokenizer.normalizer
        if pre_tokenizer is None or any(
            mark in token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ):
            return False

        def pre_tokenize_sample(separator: str) -> list[str]:
            text = "".join(
                f"{letter}{separator}{mark}{suffix}"
                for letter in ascii_letters
                for suffix in ("", " ", "1", mark)
            )
            return [
                pre_token
                for pre_token, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text) if normalizer else text
                )
            ]

        return pre_tokenize_sample("") == pre_tokenize_sample(" ")

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct ``words``. They are cached in Arrow columns, which cost far less than a dict."""
        if len(self.known) > _MAX_CACHED_WORDS:
            self.known = _EMPTY_WORD_CACHE
        word_indices = pc.index_in(self.known["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        uncached_words = words.take(miss_indices)
        uncached_list = uncached_words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            uncached_list[start : start + _WORDS_PER_CALL]
            for start in range(0, len(miss_indices), _WORDS_PER_CALL)
        )
        new_ids = pa.array(
            list(chain.from_iterable(map(self._ids_of_each, batches))), pa.binary()
        )
        ids = pa.concat_arrays(
            [*self.known["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        self.known = pa.concat_tables(
            [self.known, pa.table({"word": uncached_words, "ids": new_ids})]
        )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _ids_of_each(self, words: list[bytes]) -> list[bytes]:
        """Encode ``words`` in one call, falling back to one call per word if their ids collide with the separator's."""
        ids_per_word = self._ids(
            f" {_SEPARATOR} ".encode().join(map(bytes.lstrip, words)).decode()
        ).split(self.separator)
        is_valid_split = len(ids_per_word) == len(words) and not any(
            length % _ID_BYTES for length in set(map(len, ids_per_word))
        )
        return (
            ids_per_word
            if is_valid_split
            else [self._ids(word.decode()) for word in words]
        )

    def _ids(self, text: str) -> bytes:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        ).tobytes()
