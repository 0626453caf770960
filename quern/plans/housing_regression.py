"""House value regression: least squares, its regularized and iterative variants, and a small neural network.

These jobs use districts with no missing values in the target or the eight housing features.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import islice, pairwise
from operator import add

import numpy as np
from pyspark.ml import Estimator, Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, expr, lit, try_divide

from quern.functions.columns import as_double_array
from quern.models.descent import ElasticNetPenalty, batch_descent, minibatch_descent
from quern.models.estimators import LeastSquares
from quern.models.linear import INTERCEPT, least_squares, penalized, ridge
from quern.models.moments import Moments, compute_moments, moments_by
from quern.models.networks import Dense
from quern.models.training import (
    Model,
    Steps,
    pack_rows,
    train_until_stalled,
    with_predictions,
)
from quern.models.validation import doubling_sizes, learning_curves
from quern.operators.cleaning import drop_incomplete
from quern.operators.features import (
    Assemble,
    Polynomial,
    Rescale,
    Standardize,
    get_feature_names,
)
from quern.operators.metrics import rmse
from quern.operators.ordering import add_row_numbers
from quern.operators.splitting import (
    assign_splits,
    per_stratum_sizes,
    random_split,
    compute_split_size,
)
from quern.plans.housing import DISTRICT_ID, HOUSE_VALUE
from quern.runtime import create_local_df, materialize
from quern.sources.outputs import JobOutputs
from quern.sources.tables import HOUSING_FEATURES, read_table

# Iterative fits divide the target by this unit so its scale is close to that of the standardized features.
VALUE_UNIT = 100_000
MODEL_COLUMNS = [*HOUSING_FEATURES, HOUSE_VALUE]
PENALTIES = {
    "none": ElasticNetPenalty(),
    "l2": ElasticNetPenalty(l2=1.0),
    "l1": ElasticNetPenalty(l1=0.1),
    "elastic_net": ElasticNetPenalty(0.05, 0.05),
}
COEFFICIENT_TOLERANCE = 1e-6
EARLY_STOPPING_PATIENCE = 10


def gram_matrix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the feature Gram matrix and its inverse, and report its determinant and eigenpairs."""
    moments = compute_moments(read_table(spark, source, "districts"), HOUSING_FEATURES)
    terms = [INTERCEPT, *HOUSING_FEATURES]
    gram = moments.gram
    inverse = moments.gram_inverse()
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    JobOutputs(spark, output).reports(
        determinant=create_local_df(
            spark, [(moments.n * np.linalg.det(moments.scatter),)], "determinant DOUBLE"
        ),
        eigenpairs=create_local_df(
            spark,
            zip(eigenvalues, eigenvectors.T.tolist()),
            "eigenvalue DOUBLE, eigenvector ARRAY<DOUBLE>",
        ),
    )
    rows = [
        (terms[i], terms[j], product, None if inverse is None else inverse[i, j])
        for (i, j), product in np.ndenumerate(gram)
    ]
    return create_local_df(
        spark, rows, "term_a STRING, term_b STRING, product DOUBLE, inverse DOUBLE"
    )


def polynomial_regression(
    spark: SparkSession, source: str, degree: int = 2
) -> DataFrame:
    """Fit least squares on a polynomial expansion of the standardized features up to ``degree``."""
    districts = _read_districts(spark, source, VALUE_UNIT)
    stages = [
        Standardize(inputCols=HOUSING_FEATURES),
        Polynomial(inputCols=HOUSING_FEATURES, degree=degree),
    ]
    expanded_df = Pipeline(stages=stages).fit(districts).transform(districts)
    terms = get_feature_names(expanded_df, "polynomial")
    moments = compute_moments(
        expanded_df, [*terms, HOUSE_VALUE], array_append("polynomial", col(HOUSE_VALUE))
    )
    model = least_squares(moments, terms, HOUSE_VALUE)
    rows = [(*term, model.r2(moments)) for term in model.terms.items()]
    return create_local_df(spark, rows, "term STRING, coefficient DOUBLE, r2 DOUBLE")


def penalized_regression(spark: SparkSession, source: str) -> DataFrame:
    """Return ridge, lasso and elastic net coefficients on standardized features, flagging nonzero ones as selected."""
    moments = _compute_standardized_moments(spark, source)
    models = {
        "ridge": ridge(moments, HOUSING_FEATURES, HOUSE_VALUE, alpha=1.0),
        "lasso": penalized(moments, HOUSING_FEATURES, HOUSE_VALUE, *PENALTIES["l1"]),
        "elastic_net": penalized(
            moments, HOUSING_FEATURES, HOUSE_VALUE, *PENALTIES["elastic_net"]
        ),
    }
    rows = [
        (name, term, coefficient if abs(coefficient) >= COEFFICIENT_TOLERANCE else 0.0)
        for name, model in models.items()
        for term, coefficient in model.terms.items()
    ]
    coefficients_df = create_local_df(
        spark, rows, "model STRING, term STRING, coefficient DOUBLE"
    )
    return coefficients_df.withColumn("selected", col("coefficient") != 0)


def batch_gradient_descent(
    spark: SparkSession, source: str, steps: int = 1000, rate: float = 0.1
) -> DataFrame:
    """Return the coefficients and MSE after each step of full-batch gradient descent."""
    moments = _compute_standardized_moments(spark, source)
    iterates = islice(
        batch_descent(moments, HOUSING_FEATURES, HOUSE_VALUE, rate), steps
    )
    rows = [
        (step, list(model.terms.values()), model.mse(moments))
        for step, model in enumerate(iterates, 1)
    ]
    return create_local_df(spark, rows, "step INT, theta ARRAY<DOUBLE>, mse DOUBLE")


def minibatch_gradient_descent(spark: SparkSession, source: str) -> DataFrame:
    """Fit one linear model per penalty by mini-batch gradient descent, with early stopping on a 30% holdout set."""
    districts = random_split(
        _read_districts(spark, source, VALUE_UNIT), DISTRICT_ID, test=0.3
    )
    fits, total_moments = minibatch_descent(
        districts, DISTRICT_ID, HOUSING_FEATURES, HOUSE_VALUE, PENALTIES
    )
    rows = [
        (
            name,
            fit.epochs,
            fit.best.intercept,
            fit.best.weights,
            fit.penalty.objective(fit.best, total_moments),
        )
        for name, fit in fits.items()
    ]
    schema = "penalty STRING, epochs INT, intercept DOUBLE, weights ARRAY<DOUBLE>, objective DOUBLE"
    return create_local_df(spark, rows, schema)


def learning_curve(spark: SparkSession, source: str) -> DataFrame:
    """Return the least squares training and validation RMSE as the training set grows in 10% increments.

    Rows are split into a validation set and ten training increments. One scan computes the moments for all ten fits.
    """

    def get_split_sizes(row_count: int) -> list[int]:
        validation_size = compute_split_size(row_count, 0.2)
        return [
            validation_size,
            *(
                end - start
                for start, end in pairwise(
                    (row_count - validation_size) * step // 10 for step in range(10)
                )
            ),
        ]

    splits_df = assign_splits(
        _read_districts(spark, source),
        DISTRICT_ID,
        per_stratum_sizes(get_split_sizes),
        "part",
    )
    moments_by_split = moments_by(splits_df, "part", MODEL_COLUMNS)
    rows = []
    for step in range(1, 11):
        increments = [
            moments_by_split[split_id]
            for split_id in range(1, step + 1)
            if split_id in moments_by_split
        ]
        rmse_values = [None, None]
        if (
            increments
            and (train_moments := reduce(add, increments))
            .select(HOUSING_FEATURES)
            .independent
        ):
            model = least_squares(train_moments, HOUSING_FEATURES, HOUSE_VALUE)
            rmse_values = [
                math.sqrt(model.mse(moments))
                for moments in (train_moments, moments_by_split[0])
            ]
        rows.append((step, sum(increment.n for increment in increments), *rmse_values))
    return create_local_df(
        spark,
        rows,
        "tenth INT, train_rows BIGINT, train_rmse DOUBLE, validation_rmse DOUBLE",
    )


def build_income_polynomial_pipeline(degree: int) -> Pipeline:
    """Build a polynomial regression pipeline on median income. Rescaling to [-1, 1] is only for numerical stability."""
    input_columns = ["median_income"]
    feature_stages = [
        Rescale(inputCols=input_columns),
        Polynomial(inputCols=input_columns, degree=degree),
    ]
    return Pipeline(
        stages=[
            *feature_stages,
            Assemble(inputCols=["polynomial"]),
            LeastSquares(labelCol=HOUSE_VALUE),
        ]
    )


def underfit_overfit_curves(
    spark: SparkSession,
    source: str,
    sizes: Sequence[int] | None = None,
    models: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Compute learning curves to diagnose underfitting and overfitting.

    Every fifth district in ID order is held out. Each model trains on the first N remaining rows for each N in
    ``sizes``, a doubling sequence by default. ``models`` are estimators that include their preprocessing, by default
    linear and degree-10 polynomial regressions on income. RMSE is NULL where there are too few rows to fit a model.
    """
    districts = drop_incomplete(
        read_table(spark, source, "districts"), ["median_income", HOUSE_VALUE]
    )
    numbered_df = materialize(add_row_numbers(districts, [DISTRICT_ID]))
    is_validation = col("position") % 5 == 0
    train_df = numbered_df.filter(~is_validation).withColumn(
        "position", expr("position - position DIV 5")
    )
    train_count = train_df.count()
    sizes = sorted(
        {min(size, train_count) for size in sizes or doubling_sizes(train_count)}
    )
    models = models or {
        "linear": build_income_polynomial_pipeline(1),
        "polynomial": build_income_polynomial_pipeline(10),
    }
    curves = learning_curves(
        models,
        train_df,
        numbered_df.filter(is_validation),
        sizes,
        rmse(HOUSE_VALUE, "prediction"),
    )
    return curves.toDF("model", "train_rows", "train_rmse", "validation_rmse")


def wide_deep_network(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_epochs: int = 100,
    resume: bool = False,
) -> DataFrame:
    """Predict house values with a wide and deep network, where the wide features bypass the hidden layers.

    Weights are checkpointed whenever validation loss improves, and the best weights are used for prediction. With
    ``resume``, training continues from the checkpoint in ``output``. Reports training loss, validation loss and
    their ratio per epoch.
    """
    outputs = JobOutputs(spark, output)
    districts = _read_districts(spark, source, VALUE_UNIT)
    districts = random_split(districts, DISTRICT_ID, test=0.25, validation=0.25)
    checkpoint_path = outputs.path("weights.npz")
    features = as_double_array(HOUSING_FEATURES)
    is_validation = col("split") == "validation"
    dataset = pack_rows(
        districts.filter("split != 'test'"),
        DISTRICT_ID,
        features,
        HOUSE_VALUE,
        is_validation,
    )
    model = (
        Model.load(spark, checkpoint_path)
        if resume
        else _init_network(districts.filter("split = 'train'"))
    )
    best_model, last_model = train_until_stalled(
        dataset,
        model,
        max_epochs,
        EARLY_STOPPING_PATIENCE,
        lambda improved_model: improved_model.save(spark, checkpoint_path),
    )

    losses = last_model.history_table(spark).select("epoch", "loss", "validation_loss")
    outputs.reports(
        history=losses.withColumn("ratio", try_divide("validation_loss", "loss"))
    )
    return with_predictions(districts, features, best_model, "outputs").select(
        DISTRICT_ID,
        "split",
        col(HOUSE_VALUE).alias("actual"),
        col("outputs")[0].alias("prediction"),
        lit(len(best_model.history)).alias("best_epoch"),
    )


def _read_districts(spark: SparkSession, source: str, unit: int = 1) -> DataFrame:
    complete_df = drop_incomplete(read_table(spark, source, "districts"), MODEL_COLUMNS)
    return complete_df.select(
        DISTRICT_ID, *HOUSING_FEATURES, (col(HOUSE_VALUE) / unit).alias(HOUSE_VALUE)
    )


def _compute_standardized_moments(spark: SparkSession, source: str) -> Moments:
    return compute_moments(
        _read_districts(spark, source, VALUE_UNIT), MODEL_COLUMNS
    ).standardized(HOUSING_FEATURES)


def _init_network(train_df: DataFrame) -> Model:
    moments = compute_moments(train_df, HOUSING_FEATURES)
    feature_indices = list(range(len(HOUSING_FEATURES)))
    network = Dense(
        inputs=len(feature_indices),
        hidden=[30, 30],
        outputs=1,
        loss="squared",
        deep=feature_indices[-6:],
        wide=feature_indices[:5],
        centre=moments.mean.tolist(),
        scale=moments.unit_scale.tolist(),
    )
    return Model.new(network, Steps(rate=0.01), held_out=1)
