"""Exact token counts for byte-level BPE tokenizers, using a finite-state transducer.

The pre-tokenizer regex is compiled to a deterministic transducer over character classes that emits pre-token
boundaries. The set of possible pre-tokens is unbounded, so each one's token count is computed from the BPE merges
on first use and cached. Text is split into chunks at arbitrary positions. Each chunk maps start states to end
states, and a parallel prefix scan composes these maps so that all chunks can be processed in parallel.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastemill.llm import arrays
from tastemill.llm.batches import map_slices, prepare_texts

# Character classes. The first four are the letters of the contractions 's 't 'm 'd 're 've 'll.
(
    _STMD,
    _RV,
    _E,
    _L,
    _LETTER,
    _DIGIT,
    _SYMBOL,
    _APOSTROPHE,
    _SPACE,
    _WHITE,
    _END,
    _UNSEEN,
) = range(12)
_NAMED_CLASSES = {
    "stmd": _STMD,
    "rv": _RV,
    "e": _E,
    "l": _L,
    "'": _APOSTROPHE,
    " ": _SPACE,
}
# States, named after the contents of the current pre-token.
_STATES = (
    _NOTHING,
    _LETTERS,
    _DIGITS,
    _SYMBOLS,
    _SPACED,
    _BLANKS,
    _QUOTE,
    _QUOTE_RV,
    _QUOTE_L,
) = range(9)
# Output flags: a pre-token starts at the current character, or at the previous one.
_CUT_HERE, _CUT_BEFORE = 1, 2

_CHUNK_SIZE = 64
_MAX_COMPILED_PIECES = 1_000_000


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, including duplicates. Null text is treated as empty.

    No special tokens are added. A special token that appears in the text counts as one token.
    """
    transducer = CountingTransducer(Path(tokenizer_file).read_text(encoding="utf-8"))
    texts = prepare_texts(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )

    def count_batch(batch: pa.RecordBatch) -> tuple:
        return (
            batch["doc_id"],
            batch["n_bytes"],
            transducer.count(batch["text"].to_pylist()),
        )

    return map_slices(texts, count_batch, "doc_id long, n_bytes long, n_tokens long")


class CountingTransducer:
    """Token counter compiled from a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        if config["normalizer"] or not is_standard:
            raise ValueError(
                "Only byte-level tokenizers with the standard split and no normalizer can be compiled."
            )
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        transitions = np.array(
            [
                _transition(state, char_class)
                for char_class in range(_UNSEEN)
                for state in _STATES
            ],
            np.uint8,
        )
        self.targets, self.outputs = transitions.T.copy()
        self.classes = np.full(0x110000, _UNSEEN, np.uint8)
        for characters, char_class in _NAMED_CLASSES.items():
            self.classes[arrays.code_points(characters)] = char_class
        # Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
        self.spelling = {
            byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])
        }
        self.emitted: dict[bytes, int] = {}

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        split_texts = [self.specials.split(text) for text in texts]
        n_segments = np.array([len(parts) for parts in split_texts])
        segments = [part for parts in split_texts for part in parts]
        joined = "\0".join(segments) + "\0"
        segment_ends = np.cumsum([len(segment) + 1 for segment in segments]) - 1
        char_classes = self._classify(arrays.code_points(joined))
        char_classes[segment_ends] = _END
        starts = self._piece_starts(char_classes)
        data = np.frombuffer(joined.encode(), np.uint8)
        offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80)[starts], len(data))
        pretokens = arrays.from_byte_buffer(data, offsets).dictionary_encode()
        counts = self._emissions(
            pretokens.dictionary.to_numpy(zero_copy_only=False).tolist()
        )[pretokens.indices.to_numpy()]
        # Each segment terminator counts as one special token, except the last one in each text.
        end_indices = np.searchsorted(starts, segment_ends)
        counts[end_indices] = 1
        return (
            np.diff(
                np.cumsum(counts)[end_indices[np.cumsum(n_segments) - 1]], prepend=0
            )
            - 1
        )

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Unseen characters are classified by probing the tokenizer, whose Unicode tables may differ from Python's.
        """
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[self.classes.take(code_points) == _UNSEEN]
        ):
            probes = (("a", _LETTER), ("1", _DIGIT), ("!", _SYMBOL))
            self.classes[code_point] = next(
                (
                    char_class
                    for prefix, char_class in probes
                    if len(pre_tokenize(prefix + chr(code_point))) == 1
                ),
                _WHITE,
            )
        return self.classes.take(code_points)

    def _piece_starts(self, char_classes: np.ndarray) -> np.ndarray:
        padded = np.pad(
            char_classes, (0, -len(char_classes) % _CHUNK_SIZE), constant_values=_END
        )
        steps = np.ascontiguousarray(padded.reshape(-1, _CHUNK_SIZE).T) * np.uint8(
            len(_STATES)
        )
        state_maps = np.repeat(
            np.array(_STATES, np.uint8)[:, None], steps.shape[1], axis=1
        )
        for step in steps:
            state_maps = self.targets.take(step + state_maps)
        stride = 1
        while stride < state_maps.shape[1]:
            state_maps[:, stride:] = np.take_along_axis(
                state_maps[:, stride:], state_maps[:, :-stride], axis=0
            )
            stride *= 2
        states = np.append(_NOTHING, state_maps[_NOTHING, :-1])
        outputs = np.empty_like(steps)
        for i, step in enumerate(steps):
            outputs[i], states = self.outputs.take(step + states), self.targets.take(
                step + states
            )
        outputs = outputs.T.ravel()[: len(char_classes)]
        return np.flatnonzero(outputs & _CUT_HERE | np.roll(outputs & _CUT_BEFORE, -1))

    def _emissions(self, pretokens: list[bytes]) -> np.ndarray:
        if len(self.emitted) > _MAX_COMPILED_PIECES:
            self.emitted.clear()
        cache = self.emitted
        tokenize = self.tokenizer.model.tokenize

        def count_and_cache(pretoken: bytes) -> int:
            return cache.setdefault(
                pretoken,
                len(tokenize(pretoken.decode("latin-1").translate(self.spelling))),
            )

        return np.array(
            [cache.get(pretoken) or count_and_cache(pretoken) for pretoken in pretokens]
        )


def _transition(state: int, char_class: int) -> tuple[int, int]:
    """Return the next state and boundary flags. ``_CUT_BEFORE`` emulates the regex's lookahead."""
    state_by_class = {_DIGIT: _DIGITS, _SPACE: _SPACED, _WHITE: _BLANKS, _END: _NOTHING}
    run_state = (
        _LETTERS if char_class <= _LETTER else state_by_class.get(char_class, _SYMBOLS)
    )
    start_state = _QUOTE if char_class == _APOSTROPHE else run_state
    if state in (_QUOTE_RV, _QUOTE_L):
        if char_class == (_E if state == _QUOTE_RV else _L):
            return _NOTHING, 0
        next_state, flags = _transition(_LETTERS, char_class)
        return next_state, flags | _CUT_BEFORE
    if state == _QUOTE:
        contractions = {_STMD: _NOTHING, _RV: _QUOTE_RV, _L: _QUOTE_L}
        return (
            (contractions[char_class], 0)
            if char_class in contractions
            else _transition(_SYMBOLS, char_class)
        )
    if state in (_SPACED, _BLANKS) and char_class != _END:
        if char_class in (_SPACE, _WHITE):
            return run_state, 0
        return (
            (run_state, _CUT_BEFORE)
            if state == _SPACED
            else (start_state, _CUT_BEFORE | _CUT_HERE)
        )
    return (
        (run_state, 0) if state == run_state != _NOTHING else (start_state, _CUT_HERE)
    )
