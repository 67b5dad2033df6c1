"""Text quality classifier trained with non-negative positive-unlabelled (PU) risk (Kiryo et al., 2017).

Each text is represented by a few binned surface features. Spark aggregates document counts per combination of bins
(a grid cell), so the risk covers the whole corpus while the optimizer's input is bounded by the fixed grid size.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm import arrays
from tastemill.llm.batches import map_slices, make_text_udf, prepare_texts
from tastemill.operators.skew import skew_aware_join, measure_table_size

# Bin edges for each feature.
_FEATURE_BIN_EDGES = {
    "symbol_share": (0.01, 0.03, 0.06, 0.1, 0.2),
    "capital_share": (0.08, 0.15, 0.3, 0.5),
    "digit_share": (0.05, 0.15, 0.3),
    "stutter_share": (0.05, 0.1, 0.2, 0.4, 0.7),
    "repeated_pair_share": (0.1, 0.25, 0.5, 0.75),
    "word_length": (3, 4.5, 7, 9, 14),
    "n_words": (0, 5, 20, 80),
}
_GRID_SHAPE = tuple(len(edges) + 1 for edges in _FEATURE_BIN_EDGES.values())
_BYTE_CLASSES = {
    "symbol_share": b"!#$%&*+/<=>?@[\\]^_`{|}~",
    "capital_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit_share": b"0123456789",
}
_TRAINING_STEPS = 800


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights and the class prior (the estimated fraction of high-quality texts)."""

    weights: np.ndarray
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` with each row's probability of being high quality. Null or blank texts score 0."""
        return prepare_texts(docs).select(
            "doc_id", make_text_udf(self._chances)("text").alias("score")
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``threshold``."""
        return docs.filter(make_text_udf(self._chances)("text") >= threshold)

    def _chances(self, texts: pa.Array) -> np.ndarray:
        cells = _bin_features(texts)
        has_words = np.unravel_index(cells, _GRID_SHAPE)[-1] > 0
        return (
            arrays.sigmoid(_build_design_matrix(cells) @ self.weights).round(12)
            * has_words
        )


def fit_quality_model(
    docs: DataFrame, positives_df: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit on all ``docs`` as unlabelled examples, using those whose ``doc_id`` is in ``positives_df`` as positives.

    The class ``prior`` is estimated unless given. With no positive examples, all texts that contain words score 0.5.
    """
    cells = map_slices(
        prepare_texts(docs),
        lambda batch: (batch["doc_id"], _bin_features(batch["text"])),
        "doc_id long, cell long",
    )
    positive_ids = measure_table_size(
        positives_df.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    )
    counts_df = (
        skew_aware_join(cells, positive_ids, "doc_id")
        .groupBy("cell")
        .agg(F.count("trusted"), F.count("*"))
    )
    cells, n_positive, n_total = (
        column.to_numpy() for column in counts_df.toArrow().sort_by("cell").columns
    )
    design_matrix = _build_design_matrix(cells)
    if not n_positive.any():
        return QualityModel(np.zeros(design_matrix.shape[1]), 0.5)
    positive_mass = n_positive / n_positive.sum()
    unlabelled_mass = n_total / n_total.sum()
    l2_penalty = 1e-4 + 0.5 / n_positive.sum()
    if prior is None:
        prior = _estimate_prior(
            design_matrix, positive_mass, unlabelled_mass, n_positive.sum(), l2_penalty
        )

    def compute_risk_gradient(logits: np.ndarray) -> np.ndarray:
        probs = arrays.sigmoid(logits)
        negative_mass = unlabelled_mass - prior * positive_mass
        negative_risk = negative_mass @ np.logaddexp(0, logits)
        return (
            prior * positive_mass * (probs - 1) + negative_mass * probs
            if negative_risk >= 0
            else -negative_mass * probs
        )

    return QualityModel(
        _minimize_with_adam(design_matrix, compute_risk_gradient, l2_penalty), prior
    )


def _estimate_prior(
    design_matrix: np.ndarray,
    positive_mass: np.ndarray,
    unlabelled_mass: np.ndarray,
    n_positive: int,
    l2_penalty: float,
) -> float:
    """Estimate the class prior by best-bin estimation (Garg et al., 2021).

    In a region that contains only positives, the ratio of unlabelled to positive mass equals the prior.
    """
    weights = _minimize_with_adam(
        design_matrix,
        lambda logits: (positive_mass + unlabelled_mass) * arrays.sigmoid(logits)
        - positive_mass,
        l2_penalty,
    )
    order = np.argsort(-design_matrix @ weights, kind="stable")
    cum_positive = np.maximum(np.cumsum(positive_mass[order]), 1e-12)
    cum_unlabelled = np.cumsum(unlabelled_mass[order])
    best = ((cum_unlabelled + 2 / np.sqrt(n_positive)) / cum_positive).argmin()
    return float(np.clip(cum_unlabelled[best] / cum_positive[best], 0.01, 0.99))


def _minimize_with_adam(
    design_matrix: np.ndarray,
    grad_fn: Callable[[np.ndarray], np.ndarray],
    l2_penalty: float,
) -> np.ndarray:
    """Minimize a risk with Adam, given its gradient with respect to the logits. The intercept is not regularized."""
    weights, first_moment, second_moment = np.zeros((3, design_matrix.shape[1]))
    for step in range(_TRAINING_STEPS):
        gradient = grad_fn(
            design_matrix @ weights
        ) @ design_matrix + l2_penalty * np.append(0, weights[1:])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights = weights - 0.1 * (1 - step / _TRAINING_STEPS) * first_moment / (
            np.sqrt(second_moment) + 1e-4
        )
    return weights


def _build_design_matrix(cells: np.ndarray) -> np.ndarray:
    """Build an intercept column, then one indicator column per bin edge that is 1 where the feature exceeds it."""
    indicators = (
        bins[:, None] > np.arange(n_bins - 1)
        for bins, n_bins in zip(np.unravel_index(cells, _GRID_SHAPE), _GRID_SHAPE)
    )
    return np.column_stack([np.ones(len(cells)), *indicators])


def _bin_features(texts: pa.Array) -> np.ndarray:
    (data, offsets), words = arrays.to_byte_buffer(
        texts
    ), arrays.hash_whitespace_tokens(texts)
    n_bytes = np.diff(offsets)
    n_words = np.diff(words.offsets)
    row_indices = words.rows
    features = {"n_words": n_words, "word_length": n_bytes / np.maximum(n_words, 1)}
    for name, class_bytes in _BYTE_CLASSES.items():
        match_positions = np.flatnonzero(
            np.isin(np.arange(256), list(class_bytes)).take(data)
        )
        features[name] = np.diff(
            np.searchsorted(match_positions, offsets)
        ) / np.maximum(n_bytes, 1)
    is_same_row = row_indices[1:] == row_indices[:-1]
    first = words.hashes[:-1][is_same_row]
    second = words.hashes[1:][is_same_row]
    row_indices = row_indices[1:][is_same_row]
    bigram_keys, counts = arrays.value_counts(
        row_indices << 40
        | ((first * arrays.GOLDEN_RATIO_64 + second) >> 24).astype(np.int64)
    )
    features["stutter_share"] = np.bincount(
        row_indices[first == second], minlength=len(texts)
    ) / np.maximum(n_words, 1)
    features["repeated_pair_share"] = np.bincount(
        bigram_keys >> 40, counts - 1, len(texts)
    ) / np.maximum(n_words, 1)
    return np.ravel_multi_index(
        [
            np.searchsorted(edges, features[name])
            for name, edges in _FEATURE_BIN_EDGES.items()
        ],
        _GRID_SHAPE,
    )
