"""Held-out predictions and learning curves for any ``pyspark.ml`` estimator or pipeline, including custom ones.

Each fit, including its preprocessing, uses only its own training rows. Evaluate the results with
``quern.operators.metrics``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit

from quern.models.estimators import TooFewRows
from quern.runtime import cached, map_concurrently, create_local_df, union_all


def held_out_predictions(
    estimator: Estimator, df: DataFrame, num_splits: int, parallelism: int = 4
) -> DataFrame:
    """For each ``split``, score the rows whose ``test_in`` contains it, using a model fitted on all other rows.

    ``test_in`` comes from ``assign_repeated_holdouts``, or from ``held_out_by_fold`` for cross-validation.
    """

    def predict_split(split: int) -> DataFrame:
        is_test = array_contains("test_in", split)
        return (
            estimator.fit(df.filter(~is_test))
            .transform(df.filter(is_test))
            .withColumn("split", lit(split))
        )

    with cached(df):
        return union_all(
            map_concurrently(
                df.sparkSession, predict_split, range(num_splits), parallelism
            )
        )


def doubling_sizes(num_rows: int, initial_size: int = 20) -> list[int]:
    """Return sizes that double from ``initial_size`` while below ``num_rows``, followed by ``num_rows`` itself."""
    return [
        *(
            initial_size << i
            for i in range(num_rows.bit_length())
            if initial_size << i < num_rows
        ),
        num_rows,
    ]


def learning_curves(
    estimators: Mapping[str, Estimator],
    train_df: DataFrame,
    validation_df: DataFrame,
    train_sizes: Sequence[int],
    metric: Column,
) -> DataFrame:
    """Refit each estimator at each training size and return ``(model, train_rows, train_score, validation_score)``.

    Each size selects the training rows up to that 1-based ``position``. ``metric`` is an aggregate expression over the
    scored rows. Both scores are NULL if the estimator raises ``TooFewRows``.
    """

    def fit_and_score(task: tuple[str, int]) -> tuple:
        name, size = task
        subset_df = train_df.filter(col("position") <= size)
        try:
            model = estimators[name].fit(subset_df)
        except TooFewRows:
            return name, size, None, None
        return (
            name,
            size,
            *(
                model.transform(df).agg(metric).first()[0]
                for df in (subset_df, validation_df)
            ),
        )

    spark = train_df.sparkSession
    results = map_concurrently(spark, fit_and_score, product(estimators, train_sizes))
    return create_local_df(
        spark,
        results,
        "model STRING, train_rows BIGINT, train_score DOUBLE, validation_score DOUBLE",
    )
