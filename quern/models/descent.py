"""Linear regression by gradient descent.

The squared-error gradient depends on the data only through its Gram matrix. Batch descent therefore needs one scan for
any number of steps, and one scan grouped by mini-batch covers several epochs of mini-batch descent.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod

from quern.functions.draws import SEED, row_hash
from quern.models.linear import LinearModel
from quern.models.moments import Moments, moments_by

BATCHES_PER_EPOCH = 32
EPOCHS_PER_SCAN = 8


class ElasticNetPenalty(NamedTuple):
    """Regularization that adds ``l1 * sum(|w|) + l2 * sum(w**2) / 2`` to half the mean squared error."""

    l1: float = 0.0
    l2: float = 0.0

    def objective(self, model: LinearModel, moments: Moments) -> float:
        """Return the regularized loss of ``model`` on the rows summarized by ``moments``."""
        weights = model.weights
        return float(
            model.mse(moments) / 2
            + self.l1 * np.abs(weights).sum()
            + self.l2 * (weights @ weights) / 2
        )


@dataclass
class DescentState:
    """Training state for one fit: the current and best models, and the epochs since validation loss last improved."""

    penalty: ElasticNetPenalty
    current: LinearModel
    best: LinearModel
    best_objective: float = np.inf
    epochs: int = 0
    stalled: int = 0


def _zero_model(features: Sequence[str], target: str) -> LinearModel:
    return LinearModel(tuple(features), target, 0.0, np.zeros(len(features)))


def _gradient_step(
    model: LinearModel,
    batch: Moments,
    learning_rate: float,
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
) -> LinearModel:
    """Take one gradient step on half the mean squared error of ``batch``, then apply elastic net shrinkage."""
    theta = np.concatenate([[model.intercept], model.weights])
    theta -= learning_rate * (batch.gram[:-1] @ np.append(theta, -1)) / batch.n
    weights = (
        np.sign(theta[1:])
        * np.maximum(np.abs(theta[1:]) - learning_rate * penalty.l1, 0)
        / (1 + learning_rate * penalty.l2)
    )
    return LinearModel(model.features, model.target, float(theta[0]), weights)


def batch_descent(
    moments: Moments, features: Sequence[str], target: str, learning_rate: float = 0.1
) -> Iterator[LinearModel]:
    """Yield the model after each full-batch gradient step on the MSE, starting from zero and running indefinitely."""
    moments = moments.select([*features, target])
    model = _zero_model(features, target)
    while True:
        model = _gradient_step(model, moments, 2 * learning_rate)
        yield model


def minibatch_descent(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    penalties: Mapping[str, ElasticNetPenalty],
    max_epochs: int = 1000,
    patience: int = 5,
    tolerance: float = 0.001,
    seed: int = SEED,
) -> tuple[dict[str, DescentState], Moments]:
    """Fit one model per penalty on standardized features, using the rows whose ``split`` is ``train``.

    The learning rate at step t is at most ``20 / (t + 100)``. A fit stops early once ``patience`` consecutive epochs
    fail to improve the loss on the held-out rows by ``tolerance``. Also returns the standardized moments of all rows.
    """
    columns = [*features, target]
    moments_by_is_train = moments_by(df, col("split") == "train", columns)
    total_moments = reduce(add, moments_by_is_train.values())
    validation_moments = moments_by_is_train.get(False, total_moments).standardized(
        features, like=total_moments
    )
    initial_model = _zero_model(features, target)
    states = {
        name: DescentState(penalty, initial_model, initial_model)
        for name, penalty in penalties.items()
    }
    step_counter = count()
    for batches in islice(
        _shuffled_epochs(df.filter(col("split") == "train"), key, columns, seed),
        max_epochs,
    ):
        active_states = [state for state in states.values() if state.stalled < patience]
        for batch in batches:
            batch = batch.standardized(features, like=total_moments)
            # Cap the learning rate at the inverse curvature to avoid overshooting on batches with outliers.
            learning_rate = min(
                20 / (next(step_counter) + 100),
                batch.n / np.linalg.norm(batch.gram[:-1, :-1], 2),
            )
            for state in active_states:
                state.current = _gradient_step(
                    state.current, batch, learning_rate, state.penalty
                )
        for state in active_states:
            objective = state.penalty.objective(state.current, validation_moments)
            state.epochs += 1
            state.stalled = (
                0 if objective < state.best_objective - tolerance else state.stalled + 1
            )
            if objective < state.best_objective:
                state.best, state.best_objective = state.current, objective
        if all(state.stalled >= patience for state in active_states):
            break
    return states, total_moments.standardized(features)


def _shuffled_epochs(
    train_df: DataFrame, key: str, columns: list[str], seed: int
) -> Iterator[list[Moments]]:
    """Yield the mini-batch moments for each epoch, reassigning rows to batches every epoch."""
    for first_epoch in count(0, EPOCHS_PER_SCAN):
        epochs = range(first_epoch, first_epoch + EPOCHS_PER_SCAN)
        exploded = train_df.withColumn("_epoch", explode(lit(list(epochs))))
        batch_idx = pmod(row_hash("batch", seed, "_epoch", key), lit(BATCHES_PER_EPOCH))
        batch_moments = moments_by(
            exploded, col("_epoch") * BATCHES_PER_EPOCH + batch_idx, columns
        )
        for epoch in epochs:
            yield [
                batch_moments[batch_id]
                for batch_id in sorted(batch_moments)
                if batch_id // BATCHES_PER_EPOCH == epoch
            ]
