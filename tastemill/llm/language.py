"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. A trigram vector is the element-wise product (binding) of its letter
vectors, each rotated by its position. A text profile is the sum (bundling) of its trigram vectors, and a language
profile is the sum over all of its training texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm import arrays
from tastemill.llm.batches import map_slices, sum_arrays, make_text_udf, prepare_texts

UNDETERMINED = "und"
_MAX_LANGUAGES = 4096
_NGRAM_ORDER = 3
_CODE_POINT_BITS = 21
_CHUNK_SIZE = 2048


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in alphabetical order, with one L2-normalized prototype row per language."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each row and return ``doc_id, lang_pred, score``.

        The score is the cosine similarity to the nearest prototype, clipped at 0. Ties resolve to the first language.
        Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model is empty.
        """
        schema = "doc_id long, lang_pred string, score double"
        return map_slices(
            prepare_texts(docs),
            lambda batch: (batch["doc_id"], *self._nearest(batch["text"])),
            schema,
        )

    def keep_recognized(self, docs: DataFrame, min_score: float = 0.05) -> DataFrame:
        """Filter ``docs`` to rows whose language score exceeds ``min_score``. The default is near the noise floor."""
        return docs.filter(
            make_text_udf(lambda texts: self._nearest(texts)[1])("text") > min_score
        )

    def _nearest(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        profiles = bundle_trigrams(
            texts, np.arange(len(texts)), len(texts), self.prototypes.shape[1]
        )
        norms = np.linalg.norm(profiles, axis=1)
        similarities = profiles @ self.prototypes.T / np.maximum(norms, 1)[:, None]
        predictions = np.where(
            norms > 0,
            np.array(self.languages)[similarities.argmax(axis=1)],
            UNDETERMINED,
        )
        return predictions.tolist(), similarities.max(axis=1).clip(0, 1).round(12)


def fit_language_profiles(docs: DataFrame, dims: int = 1024) -> LanguageProfiles:
    """Fit one profile per non-null ``lang``. Languages whose texts contain no letters are skipped."""
    labelled_df = docs.filter(F.col("lang").isNotNull())
    languages = sorted(
        lang
        for [lang] in labelled_df.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    )
    if len(languages) > _MAX_LANGUAGES or dims % 64:
        raise ValueError(
            f"Profiles need at most {_MAX_LANGUAGES} languages and a multiple of 64 dimensions."
        )

    def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        lang_indices, group_ids = arrays.factorize(
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        )
        acc[lang_indices] += bundle_trigrams(
            batch["text"], group_ids, len(lang_indices), dims
        )

    profiles = sum_arrays(
        prepare_texts(labelled_df, "lang"), accumulate_batch, (len(languages), dims)
    )
    norms = np.linalg.norm(profiles, axis=1)
    nonzero_rows = np.flatnonzero(norms)
    return LanguageProfiles(
        [languages[i] for i in nonzero_rows],
        profiles[nonzero_rows] / norms[nonzero_rows, None],
    )


def bundle_trigrams(
    texts: pa.Array, group_ids: np.ndarray, n_groups: int, dims: int
) -> np.ndarray:
    """Sum the vectors of all trigrams centered on a letter, per group of texts. Non-letters are treated as spaces."""
    texts = pc.utf8_lower(texts)
    code_points = arrays.code_points(f" {' '.join(texts.to_pylist())}  ")
    letter_lookup = np.zeros(code_points.max() + 1, np.int64)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        letter_lookup[code_point] = code_point if chr(code_point).isalpha() else 0
    code_points = letter_lookup.take(code_points)
    is_letter = code_points[1:-1] > 0
    trigrams = (
        code_points[:-2] << 2 * _CODE_POINT_BITS
        | code_points[1:-1] << _CODE_POINT_BITS
        | code_points[2:]
    )[is_letter]
    unique_trigrams, col_indices = arrays.factorize(trigrams)
    row_indices = np.repeat(group_ids, pc.utf8_length(texts).to_numpy() + 1)[is_letter]
    flat_indices, counts = arrays.value_counts(
        col_indices.astype(np.int64) * n_groups + row_indices
    )
    profiles = np.zeros((n_groups, dims))
    for start in range(0, len(unique_trigrams), _CHUNK_SIZE):
        vectors = _bind_trigrams(unique_trigrams[start : start + _CHUNK_SIZE], dims)
        chunk_slice = slice(
            *np.searchsorted(
                flat_indices, [start * n_groups, (start + _CHUNK_SIZE) * n_groups]
            )
        )
        weights = np.zeros(len(vectors) * n_groups, np.float32)
        weights[flat_indices[chunk_slice] - start * n_groups] = counts[chunk_slice]
        profiles += weights.reshape(-1, n_groups).T @ vectors
    return profiles


def _bind_trigrams(trigrams: np.ndarray, dims: int) -> np.ndarray:
    """Return each trigram's vector. Signs are bit-packed, so binding is XOR and rotation moves whole 64-bit words."""
    word_indices = np.arange(dims // 64, dtype=np.uint64)
    bits = np.zeros((len(trigrams), len(word_indices)), np.uint64)
    for position in range(_NGRAM_ORDER):
        letters = (
            trigrams >> position * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
        ).astype(np.uint64)
        bits ^= np.roll(
            arrays.splitmix64(
                (letters[:, None] * len(word_indices) + word_indices + 1)
                * arrays.GOLDEN_RATIO_64
            ),
            position,
            axis=1,
        )
    return (1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )
