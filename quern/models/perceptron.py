"""Exact batch perceptron training on integer features.

Every round needs all misclassified rows, but only rows near the decision boundary change sides between rounds. Upcoming
rounds are therefore computed speculatively from a bounded number of such rows, then verified against the full table in
a single pass. Only verified rounds are kept, and every pass completes at least one round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from quern.functions.columns import ColumnOrName, as_column
from quern.models.blocks import BlockTable
from quern.models.matrices import dense_matrix, downcast_matrix, to_numpy

# More rows cross the boundary in larger tables, so speculation uses a fraction of the table, within the limits below.
BOUNDARY_FRACTION = 1 / 64
MIN_BOUNDARY_ROWS = 512
MAX_BOUNDARY_VALUES = 32_000_000
MAX_SPECULATIVE_ROUNDS = 64
_STEP_VALUES = 100_000


class RoundResult(NamedTuple):
    """The number of misclassified rows in a round, and the updated weights."""

    mistakes: int
    weights: np.ndarray


class _TrainingBlock(NamedTuple):
    """A block of training rows: features (downcast where possible, excluding ``bias``) and class labels of 1 or -1."""

    features: np.ndarray
    signs: np.ndarray
    bias: int

    def __add__(self, other: _TrainingBlock) -> _TrainingBlock:
        return _TrainingBlock(
            np.vstack([self.features, other.features]),
            np.append(self.signs, other.signs),
            self.bias,
        )

    def play(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each weight vector, compute every row's margin and the signed sum of the misclassified rows."""
        margins, update = [], np.zeros_like(weights)
        max_abs_value = max(
            int(self.features.max()), -int(self.features.min()), abs(self.bias)
        )
        for batch, signs in self._steps():
            margins.append(_dot_products(batch, weights, max_abs_value) * signs)
            misclassified = margins[-1] <= 0
            error_indices = np.flatnonzero(misclassified.any(axis=0))
            update += (
                (misclassified * signs)[:, error_indices].astype(float)
                @ batch[error_indices]
            ).astype(np.int64)
        return np.hstack(margins), update

    def _steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches sized to fit the CPU cache. The buffer is reused, so each batch overwrites the previous one."""
        batch_size = max(1, _STEP_VALUES // (self.features.shape[1] + 1))
        buffer = np.full((batch_size, self.features.shape[1] + 1), float(self.bias))
        for start in range(0, len(self.signs), batch_size):
            signs = self.signs[start : start + batch_size]
            buffer[: len(signs), 1:] = self.features[start : start + batch_size]
            yield buffer[: len(signs)], signs


def train_perceptron(
    df: DataFrame,
    key: str,
    features_col: str,
    is_positive: ColumnOrName,
    bias: int = 1,
    max_rounds: int = 1000,
) -> list[RoundResult]:
    """Train a batch perceptron until no row is misclassified or ``max_rounds`` is reached.

    Weights start at zero, and each round adds all misclassified rows, signed by their class. ``features_col`` is an
    integer array column, to which the constant ``bias`` is prepended.
    """

    def pack_block(block: pa.Table) -> _TrainingBlock:
        return _TrainingBlock(
            downcast_matrix(dense_matrix(block[features_col])),
            np.where(to_numpy(block["positive"]), 1, -1),
            bias,
        )

    train_df = df.select(key, features_col, as_column(is_positive).alias("positive"))
    num_rows, num_weights = train_df.agg(
        count("*"), F.max(size(features_col)) + 1
    ).first()
    history: list[RoundResult] = []
    weights = np.zeros(num_weights or 0, np.int64)
    num_candidates = 2

    def should_continue() -> bool:
        return len(history) < max_rounds and history[-1].mistakes > 0

    with BlockTable.pack(
        train_df, key, num_rows, num_weights, pack_block
    ).pinned() as blocks:
        while True:
            result, candidates = _speculate_rounds(blocks, weights, num_candidates)
            history.append(result)
            verified = (
                _verify_speculative_rounds(blocks, candidates)
                if should_continue()
                else []
            )
            history += verified
            if not should_continue():
                return history[:max_rounds]
            weights, num_candidates = history[-1].weights, min(
                2 * len(verified) + 2, MAX_SPECULATIVE_ROUNDS
            )


def _dot_products(
    rows: np.ndarray, weights: np.ndarray, max_abs_value: float
) -> np.ndarray:
    """Compute the dot product of each weight vector with each row, whose values are bounded by ``max_abs_value``.

    Products are recomputed with exact integer arithmetic wherever rounding error could affect the sign.
    """
    products = weights.astype(float) @ rows.T
    upper_bound = np.abs(weights).sum(axis=1, dtype=float).max() * max_abs_value
    if upper_bound >= 2**53:
        for weight_idx, row_idx in np.argwhere(
            np.abs(products) <= upper_bound * rows.shape[1] * 2.0**-52
        ):
            products[weight_idx, row_idx] = sum(
                int(w) * int(x) for w, x in zip(weights[weight_idx], rows[row_idx])
            )
    return products


def _verify_speculative_rounds(
    blocks: BlockTable, candidates: np.ndarray
) -> list[RoundResult]:
    """Run a round from each candidate weight vector and return the results up to convergence or the first mismatch.

    The first candidate is known to be correct. Each later one must equal the weights produced by the previous round.
    """

    def evaluate_block(block: _TrainingBlock) -> tuple[np.ndarray, np.ndarray]:
        margins, updates = block.play(candidates)
        return (margins <= 0).sum(axis=1), updates

    verified: list[RoundResult] = []
    for weights, mistakes, update in zip(candidates, *blocks.sum(evaluate_block)):
        if verified and not (
            verified[-1].mistakes and np.array_equal(verified[-1].weights, weights)
        ):
            break
        verified.append(RoundResult(int(mistakes), weights + update))
    return verified


def _speculate_rounds(
    blocks: BlockTable, weights: np.ndarray, num_candidates: int
) -> tuple[RoundResult, np.ndarray]:
    """Run one exact round from ``weights`` and return its result with candidate weights for the following rounds.

    The first candidate is that round's output. The rest assume that only rows near the decision boundary cross it.
    """
    target_rows = min(
        max(BOUNDARY_FRACTION * blocks.rows, MIN_BOUNDARY_ROWS),
        MAX_BOUNDARY_VALUES / len(weights),
    )
    fraction = target_rows / blocks.rows

    def evaluate_block(block: _TrainingBlock) -> tuple[int, np.ndarray, _TrainingBlock]:
        (margins,), (update,) = block.play(weights[None])
        # Blocks are random samples, so each holds about the same fraction of the rows nearest the boundary.
        closest = np.argsort(np.abs(margins), kind="stable")[
            : math.ceil(fraction * len(margins))
        ]
        return (
            int((margins <= 0).sum()),
            update,
            _TrainingBlock(block.features[closest], block.signs[closest], block.bias),
        )

    mistakes, update, boundary_block = blocks.sum(evaluate_block)

    def compute_boundary_update(current_weights: np.ndarray) -> np.ndarray:
        return boundary_block.play(current_weights[None])[1][0]

    fixed_update = update - compute_boundary_update(weights)
    candidates = [weights + update]
    while len(candidates) < num_candidates:
        candidates.append(
            candidates[-1] + fixed_update + compute_boundary_update(candidates[-1])
        )
    return RoundResult(mistakes, candidates[0]), np.array(candidates)
