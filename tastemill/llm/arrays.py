"""NumPy helpers for ragged arrays, hashing and tokenization."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
IS_NON_WHITESPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class WordHashes(NamedTuple):
    """The 64-bit word hashes of a batch of texts. Text ``i`` maps to ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return element_row_indices(np.diff(self.offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def element_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def element_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element within its row, given the row lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    return np.unique(values, return_counts=True)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values in order of appearance and each value's index."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def build_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_whitespace_tokens(texts: pa.Array) -> WordHashes:
    """Split on ASCII whitespace and hash each token, lowercasing only A-Z."""
    return _hash_tokens(pc.ascii_lower(texts), IS_NON_WHITESPACE)


def hash_alphanumeric_tokens(texts: pa.Array) -> WordHashes:
    """Hash each alphanumeric token, ignoring case and punctuation."""
    return _hash_tokens(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        ),
        _ALPHANUMERIC,
    )


def _hash_tokens(texts: pa.Array, is_token_byte: np.ndarray) -> WordHashes:
    data, offsets = to_byte_buffer(texts)
    in_token = is_token_byte.take(data)
    is_continuation = np.concatenate([[False], in_token[1:] & in_token[:-1], [False]])[
        : len(data) + 1
    ]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_token & ~is_continuation[:-1])
    lengths = np.flatnonzero(in_token & ~is_continuation[1:]) + 1 - starts
    # Read tokens in 8-byte chunks through a strided view that has a uint64 starting at every byte offset.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    n_chunks = (lengths + 7) // 8
    chunk_offsets = 8 * element_positions(n_chunks)
    remaining_bytes = np.repeat(lengths, n_chunks) - chunk_offsets
    chunks = uint64_view[np.repeat(starts, n_chunks) + chunk_offsets] << (
        8 * np.maximum(8 - remaining_bytes, 0)
    ).astype(np.uint64)
    prefix_sums = np.cumsum(
        splitmix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)
    )[np.cumsum(n_chunks) - 1]
    return WordHashes(
        np.diff(prefix_sums, prepend=np.uint64(0)), np.searchsorted(starts, offsets)
    )
