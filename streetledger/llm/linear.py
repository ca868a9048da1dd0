"""Sparse multinomial logistic regression for classifiers trained on a bounded sample.

Training uses follow-the-regularised-leader (FTRL) with per-coordinate learning rates and elastic-net penalties
(McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). The L1 term keeps most weights at exactly zero.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from streetledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_sums,
    mix64,
)

_TEMPERATURE_GRID = np.geomspace(0.05, 20, 121)


class SparseRows(NamedTuple):
    """A CSR matrix: row ``n`` is the slice ``offsets[n]:offsets[n + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, cells: np.ndarray, num_rows: int, column_bits: int
    ) -> "SparseRows":
        """Build a count matrix from cell coordinates packed as ``row << column_bits | column``."""
        cells = np.sort(cells)
        boundaries = run_offsets(cells)
        distinct = cells[boundaries[:-1]]
        offsets = np.searchsorted(
            distinct, np.arange(num_rows + 1, dtype=cells.dtype) << column_bits
        )
        return cls(
            offsets,
            (distinct & (2**column_bits - 1)).astype(np.intp),
            np.diff(boundaries).astype(np.float32),
        )

    @classmethod
    def stacking(cls, matrices: list["SparseRows"]) -> "SparseRows":
        """Stack matrices vertically."""
        offsets, columns, values = zip(*matrices)
        lengths = np.concatenate(
            [np.diff(matrix_offsets) for matrix_offsets in offsets]
        )
        return cls(
            lengths_to_offsets(lengths), np.concatenate(columns), np.concatenate(values)
        )

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with each row of ``weights``."""
        return np.stack(
            [
                run_sums(w.take(self.columns) * self.values, self.offsets)
                for w in weights
            ],
            axis=1,
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """An FTRL optimiser and its hyperparameters."""

    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2
    batch_size: int = 32

    def _leader(self, linear_term: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the penalties."""
        soft_thresholded = np.sign(linear_term) * np.maximum(
            np.abs(linear_term) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(grad_sq_sum)) / self.learning_rate + self.l2
        )

    def fit(
        self,
        examples: SparseRows,
        labels: np.ndarray,
        num_classes: int,
        num_features: int,
    ) -> np.ndarray:
        """Fit one row of ``num_features`` weights per class. Each step updates only the features in its batch."""
        linear_term, grad_sq_sum = np.zeros((2, num_classes, num_features), np.float32)
        for epoch in range(self.epochs):
            order = np.argsort(mix64(np.arange(len(labels)) + epoch * len(labels)))
            for start in range(0, len(order), self.batch_size):
                batch_indices = order[start : start + self.batch_size]
                batch = examples.take(batch_indices)
                active, columns = np.unique(batch.columns, return_inverse=True)
                old_sum = grad_sq_sum[:, active]
                weights = self._leader(linear_term[:, active], old_sum)
                errors = softmax(batch._replace(columns=columns).scores(weights))
                errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
                entry_grads = (
                    np.repeat(errors.T, np.diff(batch.offsets), axis=1) * batch.values
                )
                gradient = np.stack(
                    [
                        np.bincount(columns, class_grads, len(active))
                        for class_grads in entry_grads
                    ]
                )
                grad_sq_sum[:, active] = new_sum = old_sum + gradient**2
                linear_term[:, active] += (
                    gradient
                    - (np.sqrt(new_sum) - np.sqrt(old_sum))
                    / self.learning_rate
                    * weights
                )
        return self._leader(linear_term, grad_sq_sum)


def calibration_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Compute cross-entropy with one example's worth of label smoothing, as a finite sample can't justify certainty."""
    label_smoothing = 1 / (len(labels) + 1)
    log_probs = np.log(np.maximum(softmax(logits), np.finfo(float).tiny))
    return -(
        (1 - label_smoothing) * log_probs[np.arange(len(labels)), labels].mean()
        + label_smoothing * log_probs.mean()
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises calibration loss on held-out examples, or 1 if there are none."""
    if not len(labels):
        return 1.0
    return float(
        min(
            _TEMPERATURE_GRID,
            key=lambda temperature: calibration_loss(logits / temperature, labels),
        )
    )
