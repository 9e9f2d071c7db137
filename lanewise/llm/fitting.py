"""Numerical utilities for fitting small linear models: sparse matrices and L-BFGS."""

import warnings
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lanewise.llm.batches import (
    lengths_to_offsets,
    get_offsets,
    expand_ranges,
    struct_array,
)

SPARSE_ROW_TYPE = "array<struct<feature: int, value: float>>"

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix with row ``offsets``, column indices (``features``) and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, row_indices: np.ndarray, features: np.ndarray, row_count: int
    ) -> "SparseRows":
        """Build a count matrix from (row index, feature) pairs."""
        packed_keys, counts = np.unique(
            row_indices << 32 | features, return_counts=True
        )
        offsets = np.searchsorted(packed_keys, np.arange(row_count + 1) << 32)
        return cls(
            offsets,
            (packed_keys & 0xFFFFFFFF).astype(np.int32),
            counts.astype(np.float32),
        )

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> "SparseRows":
        """Build a matrix from an Arrow column of ``SPARSE_ROW_TYPE``."""
        combined = rows.combine_chunks()
        features, values = combined.flatten().flatten()
        return cls(get_offsets(combined), features.to_numpy(), values.to_numpy())

    def to_arrow(self) -> pa.Array:
        """Convert the matrix to an Arrow column of ``SPARSE_ROW_TYPE``."""
        entries = struct_array(
            feature=self.features, value=self.values.astype(np.float32)
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), entries)

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def thinned(self, row_indices: np.ndarray, keep_probs: np.ndarray) -> "SparseRows":
        """Select the given rows and subsample their entries with per-row probabilities, using a fixed seed."""
        lengths = np.diff(self.offsets)[row_indices]
        sampled = np.flatnonzero(
            np.random.default_rng(0).random(lengths.sum())
            < np.repeat(keep_probs, lengths)
        )
        entries = expand_ranges(self.offsets[row_indices], lengths)[sampled]
        return SparseRows(
            np.searchsorted(sampled, lengths_to_offsets(lengths)),
            self.features[entries],
            self.values[entries],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        sums = np.zeros(len(self.offsets) - 1)
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_rows] = np.add.reduceat(
            weights.take(self.features) * self.values, self.offsets[nonempty_rows]
        )
        return sums

    def transposed_times(self, row_values: np.ndarray, num_features: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector, returning ``num_features`` values."""
        return np.bincount(
            self.features, self.per_entry(row_values) * self.values, num_features
        ).astype(float)


def minimize(
    objective: Objective,
    initial_point: np.ndarray,
    tolerance: float = 1e-5,
    max_steps: int = 2000,
) -> np.ndarray:
    """Minimize a smooth function that returns its value and gradient, using L-BFGS with backtracking line search.

    Stops when the relative improvement over five steps is within ``tolerance``. Warns if it does not converge.
    """
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_values = deque([np.inf], maxlen=6)
    for _ in range(max_steps):
        recent_values.append(value)
        if recent_values[0] - value <= tolerance * max(abs(value), 1):
            return point
        step = -_newton_direction(gradient, history)
        while not (trial := objective(point + step))[0] <= value + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 1e-12:
            history.append((step, grad_diff))
        else:
            history.clear()
        point, (value, gradient) = point + step, trial
    warnings.warn(
        f"the fit had not settled after {max_steps} steps", RuntimeWarning, stacklevel=2
    )
    return point


def minimize_scaled(
    objective: Objective, curvatures: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run :func:`minimize` from zero, with diagonal preconditioning by approximate per-coordinate ``curvatures``."""
    scales = curvatures**-0.5

    def scaled_objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = objective(point * scales)
        return value, gradient * scales

    return minimize(scaled_objective, np.zeros(len(scales)), tolerance) * scales


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
