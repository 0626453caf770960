"""Handwritten digit classification with dense neural networks."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from quern.functions.arrays import argmax
from quern.functions.draws import SEED
from quern.functions.labels import encode_labels
from quern.models.blocks import BlockTable
from quern.models.networks import Dense
from quern.models.search import LogUniform, random_draws, successive_halving
from quern.models.training import (
    Model,
    Steps,
    input_sums,
    pack_rows,
    train,
    with_predictions,
    with_predictive_spread,
)
from quern.operators.metrics import rule_metrics
from quern.operators.splitting import assign_splits, per_stratum_sizes
from quern.plans.digits import DIGITS, FULL_INK, IMAGE, SIDE
from quern.runtime import create_local_df, materialize
from quern.sources.outputs import JobOutputs
from quern.sources.tables import read_images

NUM_PIXELS = SIDE * SIDE
DIGIT_NAMES = [
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
]
TRANSFER_DIGITS = [5, 6]
VALIDATION_SPLIT = 0


def dense_network(
    spark: SparkSession, source: str, output: str | None = None, epochs: int = 30
) -> DataFrame:
    """Train a network with hidden layers of 300 and 100 units and classify the test images.

    Reports the training history and test metrics.
    """
    model = Model.new(_build_classifier([300, 100]), Steps(), held_out=VALIDATION_SPLIT)
    (model,) = train(_load_train_validation_blocks(spark, source), [model], epochs)
    predictions_df = materialize(_classify_test_images(spark, source, model))
    JobOutputs(spark, output).reports(
        history=model.history_table(spark),
        test_metrics=_compute_test_metrics(predictions_df),
    )
    return predictions_df.withColumn(
        "predicted_name", get(lit(DIGIT_NAMES), col("predicted"))
    )


def transfer_network(
    spark: SparkSession, source: str, output: str | None = None, examples: int = 200
) -> DataFrame:
    """Compare transfer learning with training from scratch on a 5-vs-6 task with only a few ``examples``.

    Saves the base network, which is pretrained on the other digits, and reports the test accuracy of both models.
    """
    outputs = JobOutputs(spark, output)
    train_df = read_images(spark, source, "train")
    is_transfer_digit = col("label").isin(TRANSFER_DIGITS)
    is_six = col("label") == 6
    base_digits = [digit for digit in DIGITS if digit not in TRANSFER_DIGITS]
    base_model = Model.new(
        _build_classifier([300, 100, 50, 50, 50], len(base_digits), activation="selu")
    )
    (base_model,) = train(
        pack_rows(
            train_df.filter(~is_transfer_digit),
            IMAGE,
            "pixels",
            encode_labels("label", base_digits),
        ),
        [base_model],
        20,
    )
    base_model.save(spark, outputs.path("base.npz"))

    few_shot_blocks = pack_rows(
        materialize(train_df.filter(is_transfer_digit).orderBy(IMAGE).limit(examples)),
        IMAGE,
        "pixels",
        is_six,
    )
    step_config = Steps(batch_rows=32)
    transfer_model = Model.load(spark, outputs.path("base.npz")).with_new_output(
        1, "sigmoid", replace(step_config, rate=0.01)
    )
    transfer_model, scratch_model = train(
        few_shot_blocks,
        [transfer_model, Model.new(transfer_model.network, step_config, seed=SEED + 1)],
        4,
    )
    transfer_model, scratch_model = train(
        few_shot_blocks, [replace(transfer_model, steps=step_config), scratch_model], 16
    )

    test_df = read_images(spark, source, "test").filter(is_transfer_digit)
    test_df = with_predictions(
        with_predictions(test_df, "pixels", transfer_model, "transfer"),
        "pixels",
        scratch_model,
        "scratch",
    )
    probability_cols = (
        col(name)[0].alias(f"{name}_probability") for name in ("transfer", "scratch")
    )
    scored_df = materialize(
        test_df.select(IMAGE, is_six.alias("is_six"), *probability_cols)
    )
    rules = {name: col(f"{name}_probability") > 0.5 for name in ("transfer", "scratch")}
    outputs.reports(
        test_accuracy=rule_metrics(scored_df, "is_six", rules).selectExpr(
            "rule AS model", "accuracy"
        )
    )
    return scored_df


def dropout_uncertainty(
    spark: SparkSession, source: str, epochs: int = 10, samples: int = 100
) -> DataFrame:
    """Estimate uncertainty per test image with Monte Carlo dropout; a higher deviation means lower confidence."""
    blocks = pack_rows(read_images(spark, source, "train"), IMAGE, "pixels", "label")
    sums, sums_of_squares = blocks.sum(input_sums)
    mean = sums / blocks.rows
    stddev = np.sqrt(np.maximum(sums_of_squares / blocks.rows - mean**2, 0))
    scale = np.divide(1, stddev, out=np.zeros(NUM_PIXELS), where=stddev > 0)
    network = replace(
        _build_classifier([300, 100], activation="elu"),
        dropout=0.2,
        centre=mean,
        scale=scale,
    )
    (model,) = train(blocks, [Model.new(network)], epochs)
    return with_predictive_spread(
        read_images(spark, source, "test"), IMAGE, "pixels", model, samples
    ).select(
        IMAGE,
        col("mean").alias("mean_probabilities"),
        col("deviation").alias("deviations"),
        argmax("mean").alias("predicted"),
    )


def halving_search(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Tune hyperparameters with successive halving.

    Trains nine random candidates for 2 epochs, the top three up to 4, and the best of those up to 10. Saves the trials
    and the best model, and reports that model's test metrics.
    """
    outputs = JobOutputs(spark, output)
    blocks = _load_train_validation_blocks(spark, source)
    search_space = {
        "hidden_layers": range(9),
        "units": range(16, 257),
        "learning_rate": LogUniform(0.0001, 0.01),
    }
    sampled_params = [
        tuple(params.values()) for params in random_draws(search_space, trials=9)
    ]
    models = [
        Model.new(
            _build_classifier([units] * layers), Steps(learning_rate), VALIDATION_SPLIT
        )
        for layers, units, learning_rate in sampled_params
    ]

    def train_to_epoch(model: Model, epochs: int) -> tuple[Model, float]:
        (model,) = train(blocks, [model], epochs - len(model.history))
        return model, model.history[-1].validation_accuracy

    with blocks.pinned():
        trials = successive_halving(spark, models, train_to_epoch, budgets=[2, 4, 10])
    trials_df = create_local_df(
        spark,
        [
            (
                t.stage,
                t.rank,
                t.budget,
                t.candidate,
                *sampled_params[t.candidate - 1],
                t.score,
            )
            for t in trials
        ],
        "stage INT, rank INT, epochs INT, candidate INT, hidden_layers INT, units INT, learning_rate DOUBLE, "
        "validation_accuracy DOUBLE",
    )
    best_model = trials[-1].state
    best_model.save(spark, outputs.path("best.npz"))
    outputs.reports(
        trials=trials_df,
        test_metrics=_compute_test_metrics(
            _classify_test_images(spark, source, best_model)
        ),
    )
    return trials_df


def _build_classifier(
    hidden: list[int], num_classes: int = len(DIGITS), activation: str = "relu"
) -> Dense:
    return Dense(
        NUM_PIXELS, hidden, num_classes, "softmax", activation, scale=1 / FULL_INK
    )


def _load_train_validation_blocks(spark: SparkSession, source: str) -> BlockTable:
    """Load the training images as blocks, assigning a random 1/12 (rounded up) to ``VALIDATION_SPLIT``."""
    split_sizes = per_stratum_sizes(lambda row_count: [math.ceil(row_count / 12)])
    split_df = assign_splits(
        read_images(spark, source, "train"), IMAGE, split_sizes, "part"
    )
    return pack_rows(split_df, IMAGE, "pixels", "label", col("part"))


def _classify_test_images(spark: SparkSession, source: str, model: Model) -> DataFrame:
    scored_df = with_predictions(
        read_images(spark, source, "test"), "pixels", model, "probabilities"
    )
    return scored_df.select(
        IMAGE, "label", "probabilities", argmax("probabilities").alias("predicted")
    )


def _compute_test_metrics(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.selectExpr(
        "avg(-ln(greatest(probabilities[label], 1e-300))) AS loss",
        "avg(CAST(predicted = label AS INT)) AS accuracy",
    )
