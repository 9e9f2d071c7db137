"""Text quality classifier using ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed features gives each text a latent quality score, and ordered thresholds split that
scale into grades: P(grade >= k) = sigmoid(quality - threshold k). The tail probabilities are therefore always
monotonic, and every rating contributes to the same weights.

The features are words, word shapes (``Aa,`` for "Hello,") and shape bigrams with a flag for repeated words. Each
value is the square root of the feature count divided by the word count, so length alone does not affect the score.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, xxhash64

from lanewise.functions.columns import column
from lanewise.llm.batches import get_byte_buffer, get_offsets, apply_text_kernel
from lanewise.llm.fitting import SPARSE_ROW_TYPE, SparseRows, minimize_scaled, sigmoid
from lanewise.llm.samples import SampleLimits, sample_labelled_docs
from lanewise.llm.words import IS_NON_WHITESPACE_BYTE, Words, combine_hashes

# Words and shapes use separate hash ranges so that a rare word cannot collide with a heavily weighted shape.
_WORD_SLOTS, _SHAPE_SLOTS = 1 << 17, 1 << 15
_NUM_HASH_BUCKETS = _WORD_SLOTS + _SHAPE_SLOTS
# The loss of a well-fitted example is nearly flat. This curvature estimate affects only convergence speed.
_TYPICAL_CURVATURE = 3e-4

_BYTE_TO_SHAPE = np.arange(256, dtype=np.uint8)
_BYTE_TO_SHAPE[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
_BYTE_TO_SHAPE[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_TO_SHAPE[list(string.digits.encode())] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ascending ``grades``, lower ``thresholds`` for all but the first, and shared ``weights``."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray

    def latent(self, text: Column | str) -> Column:
        """Return the latent quality score of the full text, or negative infinity if it has no words."""

        def kernel(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts)
            return pa.array(
                np.where(
                    np.diff(features.offsets), features.times(self.weights), -np.inf
                )
            )

        return apply_text_kernel(text, lambda: kernel, "double")

    def tail(self, latent: Column, grade: float) -> Column:
        """Return the probability of ``grade`` or higher. Accepts any of the model's grades except the lowest."""
        return 1 / (1 + exp(self.thresholds[self.grades[1:].index(grade)] - latent))

    def expected_grade(self, latent: Column) -> Column:
        """Return the probability-weighted mean of the grades."""
        grade_pairs = zip(self.grades, self.grades[1:])
        return sum(
            (
                (grade - lower) * self.tail(latent, grade)
                for lower, grade in grade_pairs
            ),
            lit(self.grades[0]),
        )


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grades: Sequence[float],
    grade_col: str = "grade",
    l2_penalty: float = 0.003,
    limits: SampleLimits = SampleLimits(rows=10_000, text_bytes=32 << 20),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model on a sample of rated documents, bounded by ``limits``. Requires at least two ``grades``.

    Ratings that are null or not in ``grades`` are ignored, and each document's highest rating is used. One
    featureless pseudo-example is added per grade for smoothing, so an unobserved grade has a small but nonzero
    probability, and all grades are equally likely when there are no ratings.
    """
    grades = sorted(set(grades))
    if len(grades) < 2:
        raise ValueError("a scale needs at least two grades")
    sample = sample_labelled_docs(
        docs,
        ratings.filter(column(grade_col).isin(grades)),
        grade_col,
        limits,
        id_col,
        text_col,
    )
    features = apply_text_kernel(
        "text",
        lambda: lambda texts: _extract_features(texts).to_arrow(),
        SPARSE_ROW_TYPE,
    )
    examples = (
        sample.select(xxhash64("*").alias("order"), "label", features.alias("text"))
        .toArrow()
        .sort_by("order")
    )
    X = SparseRows.from_arrow(examples["text"])
    num_thresholds = len(grades) - 1
    levels = np.append(
        np.searchsorted(grades, examples["label"].to_numpy()), np.arange(len(grades))
    )

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        # The first threshold is unconstrained and the gaps are exponentiated, which keeps the thresholds ordered.
        return np.cumsum(np.append(params[0], np.exp(params[1:num_thresholds])))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[num_thresholds:]
        edges = np.concatenate(([-np.inf], compute_thresholds(params), [np.inf]))
        latent = np.append(X.times(weights), np.zeros(len(grades)))
        lower = edges[levels] - latent
        upper = edges[levels + 1] - latent
        gaps = np.diff(edges)[levels]
        # Factor sigmoid(upper) - sigmoid(lower) into a product for numerical stability in the tails.
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(-np.expm1(-gaps))
        )
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        edge_grad = np.bincount(levels, sigmoid(lower) + gap_term, len(edges))
        edge_grad -= np.bincount(levels + 1, sigmoid(-upper) + gap_term, len(edges))
        gap_grad = np.cumsum(edge_grad[1:-1][::-1])[::-1] * np.append(
            1, np.exp(params[1:num_thresholds])
        )
        weight_grad = X.transposed_times(
            (sigmoid(-upper) - sigmoid(lower))[: -len(grades)], _NUM_HASH_BUCKETS
        )
        return loss + l2_penalty * weights @ weights, np.append(
            gap_grad, weight_grad + 2 * l2_penalty * weights
        )

    sum_squares = np.append(
        np.full(num_thresholds, len(levels)),
        np.bincount(X.features, X.values**2, _NUM_HASH_BUCKETS),
    )
    params = minimize_scaled(
        objective, _TYPICAL_CURVATURE * sum_squares + l2_penalty, tolerance=1e-3
    )
    return QualityModel(
        tuple(grades),
        tuple(compute_thresholds(params).tolist()),
        params[num_thresholds:],
    )


def with_quality(
    docs: DataFrame,
    model: QualityModel,
    least_grade: float,
    confidence: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``least_grade`` or higher) and ``selected`` columns.

    A row is selected if that probability is at least ``confidence``. Null, empty and blank texts get the lowest
    grade with probability 1. Rows are scored independently, and existing columns with these names are overwritten.
    """
    latent = model.latent(column(text_col))
    tail_prob = model.tail(latent, least_grade)
    return docs.withColumns(
        {
            "expected_grade": model.expected_grade(latent),
            "tail_probability": tail_prob,
            "selected": tail_prob >= confidence,
        }
    )


def _extract_features(texts: pa.Array) -> SparseRows:
    words = Words.of(pc.ascii_lower(texts))
    text_indices = words.owners()
    word_hashes = words.hashes()
    shape_hashes = _extract_word_shapes(texts).hashes()
    is_repeat = (word_hashes[1:] == word_hashes[:-1]).astype(np.uint64)
    is_same_text = text_indices[1:] == text_indices[:-1]
    bigrams = combine_hashes([shape_hashes[:-1], shape_hashes[1:], is_repeat])[
        is_same_text
    ]
    buckets = np.concatenate(
        (
            word_hashes % _WORD_SLOTS,
            _WORD_SLOTS + np.append(shape_hashes, bigrams) % _SHAPE_SLOTS,
        )
    )
    row_indices = np.concatenate(
        (text_indices, text_indices, text_indices[1:][is_same_text])
    )
    counts = SparseRows.counting(row_indices, buckets.view(np.int64), len(texts))
    return replace(
        counts, values=np.sqrt(counts.values / counts.per_entry(np.diff(words.offsets)))
    )


def _extract_word_shapes(texts: pa.Array) -> Words:
    """Return word shapes, collapsing each run of lowercase, uppercase, digits or the same symbol to one character."""
    char_classes = _BYTE_TO_SHAPE.take(get_byte_buffer(texts))
    offsets = get_offsets(texts)
    is_run_start = np.ones(len(char_classes) + 1, bool)
    is_run_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    return Words(
        char_classes[run_starts],
        np.searchsorted(run_starts, offsets),
        IS_NON_WHITESPACE_BYTE,
    )
