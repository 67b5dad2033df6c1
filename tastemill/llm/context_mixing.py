"""Score texts with a bit-level logistic context-mixing model (after Mahoney, 2005).

Each predictor looks up bit counts for its own context. The logits are mixed with a weight set gated on how many
contexts have been seen and how often, and an adaptive probability map (APM) refines the result. The mixer and APM are
trained online in each task and their weights are averaged. They are frozen for scoring, so a text's score does not
depend on neighboring rows.

A token and its trailing space are encoded as three *units*. The *link* encodes the first byte given the end of the
previous token, the *head* encodes the next two bytes, and the *word* encodes the rest given its prefix. Link and head
are also conditioned on the *register*, a hash of the text's most frequent word so far, which indicates its language
and style. Identical units have the same cost, so bits are predicted once per distinct unit in the corpus. Costs are
broadcast for a bounded number of frequent units and joined for the rest, which avoids shuffling texts or hot keys.

Counts are keyed by a 56-bit context hash and grow with the corpus, so no task holds all of them. Units are
hash-partitioned into blocks of bounded size. Each block sends its partial counts for a context to the block that owns
that context, and receives the totals across all blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm import arrays
from tastemill.llm.batches import map_slices, prepare_texts
from tastemill.operators.blocks import (
    map_blocks,
    cogroup_blocks,
    count_partitions,
    partition_by_block,
)
from tastemill.operators.skew import skew_aware_join, measure_table_size
from tastemill.session import configured
from tastemill.workspace import shuffle_cleanup_enabled, materialize_as_parquet

_END_MARKER = "\n"
_CONTEXT_ORDERS = (1, 2, 3, 5)
_N_PREDICTORS = len(_CONTEXT_ORDERS) + 1
_KINDS = _WORD, _LINK, _HEAD = range(3)
_TAIL_BYTES = 2
_HEAD_BYTES = 3
# Number of leading context-only bytes for each unit kind. The first byte of a unit stores its kind.
_CONTEXT_PREFIX_BYTES = 1 + np.array([_HEAD_BYTES, _TAIL_BYTES + 1, 2])
_MIN_REGISTER_COUNT = 3
# Counts are quantized to one byte: small counts are exact, larger ones use a geometric scale.
_EXACT_COUNTS = 32
_QUANTIZATION_LEVELS = np.append(
    np.arange(_EXACT_COUNTS), np.geomspace(_EXACT_COUNTS, 1e15, 256 - _EXACT_COUNTS)
).astype(np.float32)
_CONFIDENCE_EDGES = (2, 6, 30)
_N_GATES = len(_KINDS) * (len(_CONFIDENCE_EDGES) + 1) * (_N_PREDICTORS + 1)
_N_KNOTS = 25
_LOGIT_LIMIT = 12
_MINIBATCH_BYTES = 2048
_BLOCK_BYTES = 4 << 20
_MAX_BROADCAST_UNIT_BYTES = 32
_UNITS_PER_LEARNER = 100_000
_BYTES_PER_LEARNER = 2 << 20
_KEYS_PER_ROW = 256
_COUNTS_SCHEMA = "block int, sender int, start long, keys binary, counts binary"
_TOTALS_SCHEMA = "block int, start long, levels binary"


def score_texts(
    docs: DataFrame, held_out: Column, broadcast_units: int = 500_000
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``. Texts are split
    on ASCII whitespace, with A-Z lowercased and an end token appended. ``score`` is the log10 probability under the
    model, and ``base_score`` under a unigram model with add-one smoothing. A null or empty text has only the end token,
    duplicate rows are each counted, and a null ``held_out`` is treated as false. With no training data, every bit
    costs one bit. ``broadcast_units`` limits the number of units broadcast and does not affect the result.
    """
    texts = prepare_texts(docs, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    partial_counts = map_slices(
        texts, _count_units, "unit binary, n long, uses long", _BLOCK_BYTES
    )
    with shuffle_cleanup_enabled(docs.sparkSession):
        units = materialize_as_parquet(
            partial_counts.groupBy("unit").agg(
                F.sum("n").alias("n"), F.sum("uses").alias("uses")
            )
        )
    in_train, is_word = F.col("n") > 0, _is_word()
    n_units, n_words, n_train, n_bytes = units.agg(
        F.count_if(in_train),
        F.count_if(in_train & is_word),
        F.sum(F.when(is_word, F.col("n"))),
        F.sum(F.octet_length("unit")),
    ).first()
    n_blocks = max(
        count_partitions(n_units, _UNITS_PER_LEARNER),
        count_partitions(n_bytes or 0, _BYTES_PER_LEARNER),
    )
    totals = _sum_text_costs(
        texts, _compute_unit_costs(units, n_blocks), broadcast_units
    )
    return totals.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(n_train or 0).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            - F.col("n_tokens") * F.log10(F.lit((n_train or 0) + n_words + 1))
        ).alias("base_score"),
        (-F.col("bits") * F.log10(F.lit(2))).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _is_word() -> Column:
    return F.substring("unit", 1, 1) == F.lit(bytes([_WORD]))


def _sum_text_costs(
    texts: DataFrame, unit_costs: DataFrame, broadcast_units: int
) -> DataFrame:
    """Sum the unit costs of each text, using a broadcast lookup for frequent units and a join for the rest."""
    freq_bucket = F.floor(F.log2("uses"))
    is_short = F.octet_length("unit") <= _MAX_BROADCAST_UNIT_BYTES
    histogram = sorted(
        unit_costs.filter(is_short).groupBy(freq_bucket).count().collect(), reverse=True
    )
    cumulative_counts = np.cumsum([count for _, count in histogram])
    is_frequent = is_short & freq_bucket.isin(
        [
            bucket
            for (bucket, _), total in zip(histogram, cumulative_counts)
            if total <= broadcast_units
        ]
    )
    broadcast_costs = texts.sparkSession.sparkContext.broadcast(
        unit_costs.filter(is_frequent).drop("uses").toArrow().combine_chunks()
    )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_bytes long, "
        "n_known long, log_counts double, bits double, rare array<binary>"
    )
    totals = map_slices(
        texts, partial(_sum_block_costs, broadcast_costs), schema, _BLOCK_BYTES
    )
    totals = materialize_as_parquet(
        totals.withColumn("row", F.monotonically_increasing_id())
    )
    rare_units = (
        totals.select("row", F.explode("rare").alias("unit"))
        .groupBy("row", "unit")
        .count()
    )
    rare_units = skew_aware_join(
        rare_units,
        measure_table_size(unit_costs.filter(~is_frequent).drop("uses"), stored=True),
        "unit",
        how="inner",
    )
    word_count = F.when(_is_word(), F.col("count"))
    rare_metrics = {
        "n_known": word_count * F.least("n", F.lit(1)),
        "log_counts": word_count * F.log10(F.col("n") + 1),
        "bits": F.col("count") * F.col("bits").cast("double"),
    }
    rare_totals = rare_units.groupBy("row").agg(
        F.struct(
            *(F.sum(value).alias(name) for name, value in rare_metrics.items())
        ).alias("rest")
    )
    combined_metrics = {
        name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0))
        for name in rare_metrics
    }
    return (
        totals.drop("rare")
        .join(rare_totals, "row", "left")
        .withColumns(combined_metrics)
    )


class _Block:
    """A block of units in pseudorandom order, with corpus-wide counts for each of their bits."""

    def __init__(self, units: pa.Table, totals: pa.Table):
        self.units = units.sort_by("draw")
        self.n = self.units["n"].to_numpy()
        self.rows, self.kinds, keys = _build_context_keys(
            self.units["unit"].combine_chunks()
        )
        self.values = keys[0].astype(np.uint8)
        self.key_of = _factorize_sorted(keys.ravel())[1].reshape(keys.shape)
        self.levels = _concat_buffers(
            totals.sort_by("start")["levels"], np.uint8
        ).reshape(-1, 8, 2)

    def events(self, fewest_uses: int = 0) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield minibatches with the unit index, unit kind, context counts and value of each encoded bit."""
        byte_indices = np.flatnonzero(self.n[self.rows] >= fewest_uses)
        for start in range(0, len(byte_indices), _MINIBATCH_BYTES):
            batch_indices = byte_indices[start : start + _MINIBATCH_BYTES]
            counts = _QUANTIZATION_LEVELS.take(
                self.levels.take(self.key_of[:, batch_indices], axis=0)
            ).reshape(_N_PREDICTORS, -1, 2)
            yield np.repeat(self.rows[batch_indices], 8), np.repeat(
                self.kinds[batch_indices], 8
            ), counts, np.unpackbits(self.values[batch_indices])


@dataclass
class _Mixer:
    """Gated logistic mixer. ``weights`` has one row per gate: the predictor weights, then the APM knots."""

    weights: np.ndarray

    def costs(self, block: _Block) -> np.ndarray:
        """Return the code length of each unit in bits."""
        total = np.zeros(len(block.units))
        for rows, kinds, counts, bits in block.events():
            *_, refined = self._predict(counts, kinds)
            code_lengths = np.log2(1 + np.exp(np.where(bits, -refined, refined)))
            total[rows[0] : rows[-1] + 1] += np.bincount(rows - rows[0], code_lengths)
        return total.astype(np.float32)

    def learn(self, block: _Block) -> None:
        """Run one online AdaGrad pass, using leave-one-out counts so that the inputs resemble unseen text."""
        sample_weights = block.n
        squared_grad_sum = np.full(self.weights.shape, 1.0)
        for rows, kinds, counts, bits in block.events(fewest_uses=1):
            loo_counts = np.maximum(counts - np.column_stack([1 - bits, bits]), 0)
            inputs, gates, knots, mixed, refined = self._predict(loo_counts, kinds)
            errors = sample_weights[rows] * (bits - arrays.sigmoid(mixed))
            mixer_grad = [
                np.bincount(gates, errors * logits, _N_GATES) for logits in inputs
            ]
            errors = sample_weights[rows] * (bits - arrays.sigmoid(refined))
            apm_grad = np.bincount(
                gates * _N_KNOTS + knots, errors, _N_GATES * _N_KNOTS
            ).reshape(_N_GATES, -1)
            gradient = np.column_stack([*mixer_grad, apm_grad])
            squared_grad_sum += gradient**2
            self.weights += 0.1 * gradient / np.sqrt(squared_grad_sum)

    def _predict(self, counts: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, ...]:
        zeros, ones = counts[..., 0], counts[..., 1]
        inputs = np.log((ones + 0.2) / (zeros + 0.2))
        context_counts = zeros + ones
        confidence = sum(context_counts[-1] >= edge for edge in _CONFIDENCE_EDGES)
        gates = (len(_KINDS) * confidence + kinds) * (_N_PREDICTORS + 1) + (
            context_counts > 0
        ).sum(axis=0)
        mixed = np.einsum(
            "pb,bp->b",
            inputs,
            self.weights[:, :_N_PREDICTORS].astype(np.float32).take(gates, axis=0),
        )
        mixed = mixed.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)
        knots = np.rint(mixed).astype(int) + _LOGIT_LIMIT
        return (
            inputs,
            gates,
            knots,
            mixed,
            mixed + self.weights[gates, _N_PREDICTORS + knots],
        )


def _compute_unit_costs(units: DataFrame, n_blocks: int) -> DataFrame:
    """Fit the model to the training counts ``n`` and materialize the units with their cost in a ``bits`` column."""
    unit_hash = F.xxhash64("unit")
    blocks = partition_by_block(
        units.withColumn("block", F.pmod(unit_hash, F.lit(n_blocks)).cast("int")),
        n_blocks,
    )
    hashed_blocks = blocks.withColumn("draw", unit_hash)
    with shuffle_cleanup_enabled(units.sparkSession):
        partial_counts = partition_by_block(
            map_blocks(
                blocks, partial(_partition_key_counts, n_blocks), _COUNTS_SCHEMA
            ),
            n_blocks,
        )
        # Most contexts are rare, so nearly all quantized counts are 0 or 1 and compress well with an entropy coder.
        with configured(
            units.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
        ):
            totals = partition_by_block(
                materialize_as_parquet(
                    map_blocks(partial_counts, _aggregate_key_counts, _TOTALS_SCHEMA)
                ),
                n_blocks,
            )
        mixer = _fit_mixer(hashed_blocks, totals)

        def compute_block_costs(
            block_units: pa.Table, block_totals: pa.Table
        ) -> pa.Table:
            block = _Block(block_units, block_totals)
            return block.units.drop_columns(["block", "draw"]).append_column(
                "bits", pa.array(mixer.costs(block))
            )

        return materialize_as_parquet(
            cogroup_blocks(
                hashed_blocks,
                totals,
                compute_block_costs,
                f"{units.schema.toDDL()}, bits float",
            )
        )


def _fit_mixer(blocks: DataFrame, totals: DataFrame) -> _Mixer:
    initial_weights = np.zeros((_N_GATES, _N_PREDICTORS + _N_KNOTS))
    initial_weights[:, :_N_PREDICTORS] = 1 / _N_PREDICTORS

    def fit_block(block_units: pa.Table, block_totals: pa.Table) -> pa.Table:
        mixer = _Mixer(initial_weights.copy())
        block = _Block(block_units, block_totals)
        mixer.learn(block)
        fitted_weights = pa.table(
            {"cell": np.arange(initial_weights.size), "weight": mixer.weights.ravel()}
        )
        return fitted_weights if block.n.any() else fitted_weights.slice(0, 0)

    weights = initial_weights.copy()
    for cell, weight in (
        cogroup_blocks(blocks, totals, fit_block, "cell long, weight double")
        .groupBy("cell")
        .avg("weight")
        .collect()
    ):
        weights.flat[cell] = round(weight, 6)
    return _Mixer(weights)


def _partition_key_counts(n_blocks: int, units: pa.Table) -> pa.Table:
    """Pack a block's sorted distinct keys and their training counts into rows, partitioned by owner block."""
    rows, _, keys = _build_context_keys(units["unit"].combine_chunks())
    keys, key_indices = _factorize_sorted(keys.ravel())
    counts = np.bincount(
        key_indices, np.tile(units["n"].to_numpy()[rows], _N_PREDICTORS)
    )
    owner_blocks = ((keys >> 32) * n_blocks >> 32).astype(np.int32)
    starts = np.union1d(
        np.flatnonzero(np.diff(owner_blocks)) + 1,
        np.arange(0, len(keys), _KEYS_PER_ROW),
    )
    offsets = 8 * np.append(starts, len(keys))
    keys, counts = (
        arrays.from_byte_buffer(values.view(np.uint8), offsets)
        for values in (keys, counts)
    )
    senders = pa.repeat(units["block"][0], len(starts))
    return pa.table(
        {
            "block": owner_blocks[starts],
            "sender": senders,
            "start": starts,
            "keys": keys,
            "counts": counts,
        }
    )


def _aggregate_key_counts(sent: pa.Table) -> pa.Table:
    """Sum the partial counts and return to each sender the quantized zero and one counts per key and bit position."""
    keys, key_indices = _factorize_sorted(_concat_buffers(sent["keys"], np.uint64))
    counts = np.bincount(key_indices, _concat_buffers(sent["counts"], np.float64))
    values = keys.astype(np.uint8)
    levels = np.empty((len(keys), 8, 2), np.uint8)
    changed_bits = np.append(np.uint64(256), keys[1:] ^ keys[:-1])
    for bit in range(8):
        # Keys are sorted, so those with the same context and preceding bits are contiguous.
        starts = np.flatnonzero(changed_bits >= 256 >> bit)
        lengths = np.diff(starts, append=len(keys))
        ones = counts * (values >> 7 - bit & 1)
        for bit_value, bit_counts in enumerate((counts - ones, ones)):
            levels[:, bit, bit_value] = np.repeat(
                _quantize_counts(np.add.reduceat(bit_counts, starts)), lengths
            )
    offsets = (
        arrays.lengths_to_offsets(pc.binary_length(sent["keys"]).to_numpy() // 8)
        * levels[0].size
    )
    packed_levels = arrays.from_byte_buffer(
        levels.take(key_indices, axis=0).ravel(), offsets
    )
    return pa.table(
        {"block": sent["sender"], "start": sent["start"], "levels": packed_levels}
    )


def _factorize_sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them. Deduplicates before sorting."""
    distinct, key_indices = arrays.factorize(keys)
    order = np.argsort(distinct)
    ranks = np.empty(len(distinct), np.int32)
    ranks[order] = np.arange(len(order))
    return distinct[order], ranks[key_indices]


def _concat_buffers(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    levels = np.minimum(counts, _EXACT_COUNTS).astype(np.uint8)
    large_indices = np.flatnonzero(counts > _EXACT_COUNTS)
    levels[large_indices] = np.searchsorted(
        (_QUANTIZATION_LEVELS[1:] + _QUANTIZATION_LEVELS[:-1]) / 2,
        counts[large_indices],
    )
    return levels


def _build_context_keys(units: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each encoded byte's unit index, unit kind and per-predictor keys (context hash followed by the byte)."""
    data, offsets = arrays.to_byte_buffer(units)
    rows = arrays.element_row_indices(np.diff(offsets))
    positions = arrays.element_positions(np.diff(offsets))
    kinds = data[offsets[:-1]][rows]
    byte_hashes = arrays.splitmix64((positions * 256 + data + 1).astype(np.uint64))
    prefix_sums = np.cumsum(byte_hashes) - byte_hashes
    byte_indices = np.flatnonzero(positions >= _CONTEXT_PREFIX_BYTES[kinds])
    history = kind = kinds[byte_indices].astype(np.uint64) + 1
    contexts = []
    positions = positions[byte_indices]
    values = data[byte_indices]
    for order in range(1, max(_CONTEXT_ORDERS) + 1):
        history = history << 8 | data.take(byte_indices - order, mode="clip") * (
            order <= positions
        )
        if order in _CONTEXT_ORDERS:
            contexts.append(history)
    contexts.append(
        prefix_sums[byte_indices] - prefix_sums[byte_indices - positions] + kind
    )
    return (
        rows[byte_indices],
        kinds[byte_indices],
        np.array([arrays.splitmix64(context) << 8 | values for context in contexts]),
    )


def _compute_registers(
    words: pa.Array, tokens: np.ndarray, n_tokens: np.ndarray
) -> np.ndarray:
    """Return, for each token, a one-byte hash of the most frequent preceding word in its text.

    The value is 0 until some word has occurred ``_MIN_REGISTER_COUNT`` times.
    """
    data, offsets = arrays.to_byte_buffer(words)
    byte_hashes = arrays.splitmix64(
        (arrays.element_positions(np.diff(offsets)) * 256 + data + 1).astype(np.uint64)
    )
    word_hashes = (np.add.reduceat(byte_hashes, offsets[:-1]) % 255 + 1).astype(
        np.int64
    )
    rows = arrays.element_row_indices(n_tokens)
    positions = np.arange(len(tokens))
    order = np.sort(tokens.astype(np.int64) << 32 | positions) & 0xFFFFFFFF
    is_first_occurrence = (
        np.diff(rows[order] * len(words) + tokens[order], prepend=-1) != 0
    )
    running_counts = np.empty(len(tokens), np.int64)
    running_counts[order] = (
        positions - np.maximum.accumulate(positions * is_first_occurrence) + 1
    )
    running_max = np.maximum.accumulate(
        rows << 40
        | running_counts << 8
        | word_hashes[tokens] * (running_counts >= _MIN_REGISTER_COUNT)
    )
    registers = np.roll(running_max, 1).astype(np.uint8)
    registers[arrays.lengths_to_offsets(n_tokens)[:-1]] = 0
    return registers


def _build_link_and_head_units(
    words: pa.Array, tokens: np.ndarray, registers: np.ndarray
) -> tuple[list[pa.Array], list[np.ndarray]]:
    """Return a block's distinct links and heads, and each token's link and head index into all of the block's units."""
    data, offsets = arrays.to_byte_buffer(words)
    tails = np.zeros(len(words), np.int64)
    for lookback in range(_TAIL_BYTES + 1, 1, -1):
        tails = tails << 8 | data.take(offsets[1:] - lookback, mode="clip") * (
            lookback <= np.diff(offsets)
        )
    # Every text ends with the end token, so np.roll puts one before each text, including the first.
    links, link_indices = arrays.factorize(
        (tails[np.roll(tokens, 1)] << 8 | registers) << 8 | data[offsets[:-1]][tokens]
    )
    prefixes = pc.binary_slice(words, 0, _HEAD_BYTES).dictionary_encode()
    heads, head_indices = arrays.factorize(
        prefixes.indices.to_numpy().astype(np.int64)[tokens] << 8 | registers
    )
    heads = pc.binary_join_element_wise(
        _low_bytes(heads, 1), prefixes.dictionary.take(heads >> 8), b""
    )
    return [_low_bytes(links, _TAIL_BYTES + 2), heads], [
        len(words) + link_indices,
        len(words) + len(links) + head_indices,
    ]


def _low_bytes(numbers: np.ndarray, width: int) -> pa.Array:
    big_endian_bytes = numbers.astype(">i8").view(np.uint8).reshape(-1, 8)[:, -width:]
    return arrays.from_byte_buffer(
        big_endian_bytes.flatten(), width * np.arange(len(numbers) + 1)
    )


def _encode_units(texts: pa.Array) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the distinct units in ``texts``, each token's unit index per kind, and the token count of each text."""
    word_lists = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts), " ", "")
    )
    encoded = word_lists.flatten().dictionary_encode()
    end_indices = word_lists.offsets.to_numpy()[1:] - 1
    # The appended space leaves a trailing empty word in each text, used as the end token. Drop all other empty words.
    tokens = encoded.indices.to_numpy()
    keep_mask = tokens != tokens[-1]
    keep_mask[end_indices] = True
    tokens = tokens[keep_mask]
    n_tokens = np.diff(np.cumsum(keep_mask)[end_indices], prepend=0)
    words = encoded.dictionary
    words = pc.if_else(
        pc.equal(words, ""), _END_MARKER, pc.binary_join_element_wise(words, " ", "")
    ).cast(pa.binary())
    link_head_units, link_head_indices = _build_link_and_head_units(
        words, tokens, _compute_registers(words, tokens, n_tokens)
    )
    units = [
        pc.binary_join_element_wise(bytes([kind]), values, b"")
        for kind, values in zip(_KINDS, (words, *link_head_units))
    ]
    return pa.concat_arrays(units), [tokens, *link_head_indices], n_tokens


def _count_units(part: pa.RecordBatch) -> tuple:
    units, indices_by_kind, n_tokens = _encode_units(part["text"])
    train_mask = np.repeat(~part["held_out"].to_numpy(zero_copy_only=False), n_tokens)
    count = partial(np.bincount, minlength=len(units))
    return (
        units,
        sum(count(indices[train_mask]) for indices in indices_by_kind),
        sum(map(count, indices_by_kind)),
    )


def _sum_block_costs(prices: Broadcast, part: pa.RecordBatch) -> tuple:
    """Return each text's totals over the units in the broadcast cost table, plus a list of its unmatched units."""
    units, indices_by_kind, n_tokens = _encode_units(part["text"])
    lookup_indices = pc.index_in(units, prices.value["unit"])
    counts, bits = (
        prices.value[name].take(lookup_indices).fill_null(0).to_numpy()
        for name in ("n", "bits")
    )
    offsets = arrays.lengths_to_offsets(n_tokens)
    word_indices = indices_by_kind[_WORD]
    sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
    interleaved_indices = np.column_stack(indices_by_kind).ravel()
    rare_positions = np.flatnonzero(
        lookup_indices.is_null().to_numpy(zero_copy_only=False)[interleaved_indices]
    )
    return (
        part["doc_id"],
        part["held_out"],
        n_tokens,
        sum_per_text((np.diff(arrays.to_byte_buffer(units)[1]) - 1)[word_indices]),
        sum_per_text(np.sign(counts)[word_indices]),
        sum_per_text(np.log10(counts + 1)[word_indices]),
        sum(sum_per_text(bits[indices], dtype=float) for indices in indices_by_kind),
        arrays.build_list_array(
            np.searchsorted(rare_positions, len(_KINDS) * offsets),
            units.take(interleaved_indices[rare_positions]),
        ),
    )
