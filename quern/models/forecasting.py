"""One-step-ahead forecasting from lag features, using a neural network with one hidden tanh layer.

Both training methods need only sums over the examples: the squared error, its gradient and, for Newton steps, the
cross-products of the Jacobian. A short series is therefore trained in a single task, while a long one is partitioned
into blocks whose partial sums Spark aggregates at every step. Both paths give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, arrow_udf, col, count, pmod, xxhash64
from pyspark.sql.types import StructType

from quern.functions.draws import SEED
from quern.models.blocks import BlockTable
from quern.models.matrices import dense_matrix, to_numpy
from quern.operators.lookup import Lookup
from quern.runtime import (
    create_local_df,
    materialize,
    ship_package,
    get_parallelism,
    union_all,
)

# Maximum number of examples from one series that a single task holds.
CHUNK_EXAMPLES = 250_000
# Training stops early once the sum of squared errors falls below this threshold.
ERROR_LIMIT = 0.02
MAX_TRIES = 20
# Number of progressively smaller steps evaluated in one pass after a step is rejected.
_STEPS_PER_PASS = 4
_LONG_SERIES_PER_BATCH = 256
_SLICE_EXAMPLES = 2048
_FIT_SCHEMA = "method STRING, weights ARRAY<DOUBLE>, errors ARRAY<DOUBLE>"


@dataclass(frozen=True)
class Forecaster:
    """Network architecture. ``direct`` adds skip connections from the lags to the output.

    Weights are stored as a flat vector: the lag weights and bias of each hidden unit, then the output layer's weights
    and bias, then the skip connection weights.
    """

    lags: int = 10
    hidden: int = 5
    direct: bool = True

    @property
    def _first_layer(self) -> int:
        return self.hidden * (self.lags + 1)

    def random_weights(self, seed: int) -> np.ndarray:
        """Draw initial weights uniformly between -0.25 and 0.25."""
        num_weights = self._first_layer + self.hidden + 1 + self.lags * self.direct
        return np.random.default_rng(seed).uniform(-0.25, 0.25, num_weights)

    def forecast(self, weights: Column) -> Column:
        """Forecast the next value from the ``lags`` column, using each row's ``weights`` array."""

        @arrow_udf("double")
        def forward(lag_arrays: pa.Array, weight_arrays: pa.Array) -> pa.Array:
            lags = dense_matrix(lag_arrays)
            w_hidden, w_output = np.hsplit(
                dense_matrix(weight_arrays), [self._first_layer]
            )
            ones = np.ones((len(lags), 1))
            activations = np.tanh(
                np.vecdot(
                    w_hidden.reshape(len(lags), self.hidden, -1),
                    np.hstack([lags, ones])[:, None],
                )
            )
            return pa.array(
                np.vecdot(
                    w_output, np.hstack([activations, ones, lags][: 2 + self.direct])
                )
            )

        return forward("lags", weights)

    def squared_error(self, weights: np.ndarray, examples: np.ndarray) -> float:
        """Return the sum of squared errors. Each column of ``examples`` holds the lags followed by the target."""
        *_, residuals = self._forward(weights, examples)
        return residuals @ residuals

    def _forward(
        self, weights: np.ndarray, examples: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        ones = np.ones((1, examples.shape[1]))
        lags = examples[:-1]
        inputs = np.vstack([lags, ones])
        activations = np.tanh(
            weights[: self._first_layer].reshape(self.hidden, -1) @ inputs
        )
        output_features = np.vstack([activations, ones, lags][: 2 + self.direct])
        return (
            inputs,
            activations,
            output_features,
            examples[-1] - weights[self._first_layer :] @ output_features,
        )

    def sums(
        self, weights: np.ndarray, examples: np.ndarray, cross_products: bool
    ) -> np.ndarray:
        """Return the example count, sum of squared errors, ``J'e`` and optionally ``J'J`` as a flat vector.

        Each column of ``examples`` holds the lags followed by the target.
        """
        inputs, activations, output_features, residuals = self._forward(
            weights, examples
        )
        w_output = weights[self._first_layer :]
        hidden_grads = (1 - activations * activations) * w_output[: self.hidden, None]
        stats = [
            [len(residuals), residuals @ residuals],
            ((hidden_grads * residuals) @ inputs.T).ravel(),
            output_features @ residuals,
        ]
        if cross_products:
            jacobian = np.vstack(
                [
                    (hidden_grads[:, None] * inputs).reshape(self._first_layer, -1),
                    output_features,
                ]
            )
            stats.append((jacobian @ jacobian.T).ravel())
        return np.concatenate(stats)


@dataclass
class Trainer:
    """Base trainer with backtracking. A step that lowers the error ends the epoch; otherwise a smaller step is tried.

    An epoch also ends after ``MAX_TRIES`` rejections. Each backtracking pass evaluates only the error of several
    candidate steps, and derivatives are computed only for the first one that lowers it. ``errors`` holds the mean
    squared error after each epoch.
    """

    network: Forecaster
    weights: np.ndarray
    max_epochs: int
    errors: list[float] = field(default_factory=list)
    step: np.ndarray | float = 0.0
    sums: np.ndarray | None = None
    tries: int = 0
    shorter: list[np.ndarray] = field(default_factory=list)

    method: ClassVar[str]

    @property
    def done(self) -> bool:
        """Whether training has reached the error threshold or the maximum number of epochs."""
        return (self.sums is not None and self.sums[1] < ERROR_LIMIT) or len(
            self.errors
        ) >= self.max_epochs

    def measure(self, examples: np.ndarray) -> np.ndarray:
        """Compute partial sums over a subset of the examples for the current candidate step or steps."""
        network = self.network
        batches = np.array_split(
            examples, math.ceil(examples.shape[1] / _SLICE_EXAMPLES), axis=1
        )
        if self.shorter:
            errors = [
                [
                    network.squared_error(self.weights + step, batch)
                    for step in self.shorter
                ]
                for batch in batches
            ]
            return np.sum(errors, axis=0)
        return sum(
            network.sums(
                self.weights + self.step, batch, isinstance(self, NewtonTrainer)
            )
            for batch in batches
        )

    def advance(self, totals: np.ndarray) -> None:
        """Accept or reject the candidate steps and choose the next, given ``measure`` summed over all examples."""
        if self.sums is None:
            self.sums = totals
            self.step = self._rates() * self._pull
            return
        improved = False
        for error in totals if self.shorter else totals[1:2]:
            if improved := error < self.sums[1]:
                break
            self._reject()
        if improved and not self.shorter:
            self._adapt(self.sums[1] - totals[1])
            self.weights, self.sums = self.weights + self.step, totals
            self.step = self._rates() * self._pull
            self._end_epoch()
        elif self.tries >= MAX_TRIES:
            self._end_epoch()
        self.shorter = [] if improved else self._shorter_steps()

    def _reject(self) -> None:
        self._adapt(-math.inf)
        self.tries += 1
        self.step = self._rates() * self._pull

    def _end_epoch(self) -> None:
        self.tries = 0
        self.errors.append(float(self.sums[1] / self.sums[0]))

    def _shorter_steps(self) -> list[np.ndarray]:
        """Generate backtracking candidates by simulating further rejections on a copy of the trainer."""
        trainer_copy, steps = replace(self), []
        for _ in range(min(_STEPS_PER_PASS, MAX_TRIES - self.tries)):
            steps.append(trainer_copy.step)
            trainer_copy._reject()
        return steps

    @property
    def _pull(self) -> np.ndarray:
        return self.sums[2 : 2 + len(self.weights)]

    def _adapt(self, error_reduction: float) -> None:
        raise NotImplementedError

    def _rates(self) -> np.ndarray | float:
        raise NotImplementedError


@dataclass
class NewtonTrainer(Trainer):
    """Damped Newton trainer. Per-weight learning rates are the diagonal of ``inverse(J'J / n + damping * I)``."""

    damping: float = 0.1
    method = "newton"

    def _adapt(self, error_reduction: float) -> None:
        self.damping = min(self.damping * (0.1 if error_reduction > 0 else 10), 1e300)

    def _rates(self) -> np.ndarray:
        num_weights = len(self.weights)
        curvature = (
            self.sums[2 + num_weights :].reshape(num_weights, num_weights)
            / self.sums[0]
        )
        return np.diag(np.linalg.inv(curvature + self.damping * np.eye(num_weights)))


@dataclass
class BackpropTrainer(Trainer):
    """Batch gradient descent on the summed gradient. The learning rate is halved whenever a step overshoots."""

    rate: float = 0.001
    method = "backprop"

    def _adapt(self, error_reduction: float) -> None:
        # The error falls by twice this dot product for a small enough step, and by zero at the divergence threshold.
        if not error_reduction > 0.25 * (self.step @ self._pull):
            self.rate = self._rates() / 2

    def _rates(self) -> float:
        # The output bias alone has a curvature of n, so no learning rate above 2 / n can be stable.
        return min(self.rate, 2 / self.sums[0])


def fit_pooled(
    examples: DataFrame,
    series_col: str,
    network: Forecaster,
    epochs: int = 200,
    seed: int = SEED,
) -> Trainer:
    """Fit a single network to the ``build_lag_features`` output of all series.

    Uses backpropagation at the highest stable learning rate.
    """
    keyed_df = examples.select(
        xxhash64(series_col, "position").alias("example"), _example().alias("values")
    )
    blocks = BlockTable.pack(
        keyed_df,
        "example",
        examples.count(),
        4 * network.lags,
        lambda block: _to_transposed_matrix(block["values"]),
    )
    trainer = BackpropTrainer(
        network, network.random_weights(seed), epochs, rate=math.inf
    )
    with blocks.pinned():
        while not trainer.done:
            trainer.advance(blocks.sum(trainer.measure))
    return trainer


def fit_each_series(
    examples: DataFrame,
    series_col: str,
    network: Forecaster,
    epochs: int = 50,
    seed: int = SEED,
) -> DataFrame:
    """Fit one network per series with each training method, starting from the same initial weights.

    Returns ``(<series_col>, method, weights, errors)``.
    """
    spark = examples.sparkSession
    ship_package(spark)

    def create_trainers() -> list[Trainer]:
        return [
            trainer_cls(network, network.random_weights(seed), epochs)
            for trainer_cls in (NewtonTrainer, BackpropTrainer)
        ]

    def train_series(group_key: tuple, table: pa.Table) -> pa.Table:
        matrix = _to_transposed_matrix(table.sort_by("position")["values"])
        trainers = create_trainers()
        for trainer in trainers:
            while not trainer.done:
                trainer.advance(trainer.measure(matrix))
        return pa.Table.from_struct_array(_fits_to_arrow(trainers)).add_column(
            0, series_col, pa.array([group_key[0]] * len(trainers))
        )

    values_df = examples.select(series_col, "position", _example().alias("values"))
    lengths_df = values_df.groupBy(series_col).agg(count("*").alias("length"))
    long_series = Lookup.of(lengths_df.filter(col("length") > CHUNK_EXAMPLES))
    values_df = long_series.join(values_df, [series_col], "left")
    short_series_df = values_df.filter(col("length").isNull()).repartition(
        4 * get_parallelism(spark), series_col
    )
    schema = StructType(
        [examples.schema[series_col], *StructType.fromDDL(_FIT_SCHEMA)]
    ).toNullable()
    short_fits_df = short_series_df.groupBy(series_col).applyInArrow(
        train_series, schema
    )
    num_batches = math.ceil(long_series.rows / _LONG_SERIES_PER_BATCH)
    long_batches = (
        values_df.filter(
            col("length").isNotNull() & (pmod(xxhash64(series_col), num_batches) == i)
        )
        for i in range(num_batches)
    )
    return union_all(
        [
            short_fits_df,
            *(
                _fit_in_blocks(batch_df, create_trainers, network, schema)
                for batch_df in long_batches
            ),
        ]
    )


def _fit_in_blocks(
    rows: DataFrame,
    create_trainers: Callable[[], list[Trainer]],
    network: Forecaster,
    schema: StructType,
) -> DataFrame:
    """Train a batch of long series. Each iteration makes one pass over their blocks, shared by all active trainers."""

    def pack_block(block: pa.Table) -> dict[object, np.ndarray]:
        series_ids = to_numpy(block[series_col])
        matrix = _to_transposed_matrix(block["values"])
        return {
            series_id: matrix[:, series_ids == series_id]
            for series_id in np.unique(series_ids).tolist()
        }

    def compute_partial_sums(
        active_trainers: dict[tuple, Trainer], block: dict[object, np.ndarray]
    ) -> dict[tuple, np.ndarray]:
        return {
            key: trainer.measure(block[key[0]])
            for key, trainer in active_trainers.items()
            if key[0] in block
        }

    series_col = schema.names[0]
    lengths = dict(rows.select(series_col, "length").distinct().collect())
    trainers = {
        (series_id, trainer.method): trainer
        for series_id in lengths
        for trainer in create_trainers()
    }
    if lengths:
        keyed_df = rows.select(
            xxhash64(series_col, "position").alias("_example"), series_col, "values"
        )
        with BlockTable.pack(
            keyed_df, "_example", sum(lengths.values()), 4 * network.lags, pack_block
        ).pinned() as blocks:
            while active_trainers := {
                key: trainer for key, trainer in trainers.items() if not trainer.done
            }:
                for key, totals in blocks.sum(
                    partial(compute_partial_sums, active_trainers)
                ).items():
                    trainers[key].advance(totals)
    results = [
        (*key, trainer.weights, trainer.errors) for key, trainer in trainers.items()
    ]
    return materialize(create_local_df(rows.sparkSession, results, schema))


def _example() -> Column:
    return array_append("lags", col("target"))


def _to_transposed_matrix(examples: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.ascontiguousarray(dense_matrix(examples).T)


def _fits_to_arrow(trainers: list[Trainer]) -> pa.StructArray:
    list_type = pa.list_(pa.float64())
    struct_type = pa.struct(
        [("method", pa.string()), ("weights", list_type), ("errors", list_type)]
    )
    return pa.array(
        [(trainer.method, trainer.weights, trainer.errors) for trainer in trainers],
        struct_type,
    )
