"""District crime rate models: linear regression, k-nearest neighbours and multinomial logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, var_pop, when

from quern.functions.columns import as_double_array
from quern.models import selection
from quern.models.linear import summarize
from quern.models.logit import fit_logit
from quern.models.moments import compute_moments
from quern.models.neighbours import (
    nearest_neighbours,
    neighbour_means,
    with_neighbour_columns,
)
from quern.operators.alignment import complete_grid, union_tagged
from quern.operators.cleaning import drop_incomplete, add_quantile_labels
from quern.operators.splitting import random_split, split_each_class
from quern.runtime import create_local_df
from quern.sources.files import read_named_columns
from quern.sources.outputs import JobOutputs
from quern.sources.tables import SCHEMAS, TOWN_COLUMNS, read_table

DISTRICT_ID = "district_id"
CRIME_RATE = "crim"
MODEL_COLUMNS = [*TOWN_COLUMNS, CRIME_RATE]
CRIME_CLASSES = ["high", "low", "medium"]


def regression_study(
    spark: SparkSession, source: str, output: str | None = None, raw: bool = False
) -> DataFrame:
    """Fit linear models on a 66% training split: first after correlation pruning, then after backward elimination.

    Returns both predictions for every district, and reports both models with significance tests and intervals.
    """
    districts_df = random_split(
        _read_complete_districts(spark, source, raw), DISTRICT_ID, test=0.34
    )
    train_moments = compute_moments(
        districts_df.filter("split = 'train'"), MODEL_COLUMNS
    )
    feature_cols = selection.estimable(
        train_moments,
        selection.prune_redundant(train_moments.select(TOWN_COLUMNS), cutoff=0.5),
    )
    fits = {
        "pruned": summarize(train_moments, feature_cols, CRIME_RATE),
        "final": selection.backward_eliminate(train_moments, feature_cols, CRIME_RATE)[
            0
        ],
    }
    JobOutputs(spark, output).reports(
        models=union_tagged(
            {name: fit.table(spark) for name, fit in fits.items()}, "model"
        )
    )
    return districts_df.select(
        DISTRICT_ID,
        "split",
        CRIME_RATE,
        *(
            fit.model.prediction.alias(f"{name}_prediction")
            for name, fit in fits.items()
        ),
        *(
            _sorted_names_array(fit.model.features).alias(f"{name}_terms")
            for name, fit in fits.items()
        ),
    )


def prune_redundant(
    spark: SparkSession, source: str, cutoffs: Sequence[float] = (0.5, 0.6)
) -> DataFrame:
    """For each cutoff, drop predictors until no pairwise correlation exceeds it, and return the drop order."""
    moments = compute_moments(_read_complete_districts(spark, source), TOWN_COLUMNS)
    mean_correlations = selection.mean_absolute_correlations(moments)
    rows = []
    for cutoff in cutoffs:
        drop_order = {
            name: step
            for step, name in enumerate(selection.redundant_columns(moments, cutoff), 1)
        }
        rows += [
            (cutoff, name, mean, name not in drop_order, drop_order.get(name))
            for name, mean in mean_correlations.items()
        ]
    schema = "cutoff DOUBLE, column_name STRING, mean_abs_r DOUBLE, kept BOOLEAN, drop_order INT"
    return create_local_df(spark, rows, schema)


def backward_elimination(
    spark: SparkSession, source: str, alpha: float = 0.05
) -> DataFrame:
    """Drop the least significant predictor until all remaining predictors are significant.

    Returns each predictor's estimate and p-value from the last fit that included it.
    """
    moments = compute_moments(_read_complete_districts(spark, source), MODEL_COLUMNS)
    final_fit, dropped_tests = selection.backward_eliminate(
        moments, TOWN_COLUMNS, CRIME_RATE, alpha
    )
    coefficient_tests = [
        *enumerate(dropped_tests, 1),
        *((None, test) for test in final_fit.tests[1:]),
    ]
    return create_local_df(
        spark,
        [
            (test.term, step, test.estimate, test.p_value)
            for step, test in coefficient_tests
        ],
        "predictor STRING, dropped_in_round INT, estimate DOUBLE, p_value DOUBLE",
    )


def knn_leave_one_out(
    spark: SparkSession, source: str, output: str | None = None, largest_k: int = 3
) -> DataFrame:
    """Run leave-one-out cross-validation of k-NN regression of crime rate on rooms and highway access, for each k.

    Returns the sum of squared errors (PRESS) and predictive R-squared, and writes the per-district predictions.
    """
    complete_df = drop_incomplete(
        read_table(spark, source, "districts"), [CRIME_RATE, "rm", "rad"]
    )
    districts_df = complete_df.select(
        DISTRICT_ID, CRIME_RATE, as_double_array(["rm", "rad"]).alias("place")
    )
    n, variance = districts_df.agg(
        count("*"), when(F.min(CRIME_RATE) < F.max(CRIME_RATE), var_pop(CRIME_RATE))
    ).first()
    neighbours_df = nearest_neighbours(
        districts_df, districts_df, DISTRICT_ID, "place", largest_k, exclude_self=True
    )
    means_df = neighbour_means(
        with_neighbour_columns(neighbours_df, districts_df, DISTRICT_ID, [CRIME_RATE]),
        DISTRICT_ID,
        CRIME_RATE,
    )
    predictions_df = JobOutputs(spark, output).table(
        "predictions", means_df.join(districts_df.drop("place"), DISTRICT_ID)
    )

    errors_df = predictions_df.groupBy("k").agg(
        F.sum((col("prediction") - col(CRIME_RATE)) ** 2).alias("press")
    )
    predictive_r2 = 1 - col("press") / n / lit(variance).cast("double")
    k_grid_df = complete_grid(errors_df, k=range(1, largest_k + 1))
    return k_grid_df.select(
        "k",
        lit(n).cast("long").alias("n"),
        "press",
        predictive_r2.alias("predictive_r2"),
    )


def class_logit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict each district's probability of being in the top quartile, bottom quartile or middle half by crime rate.

    Trains on a 66% stratified split. Reports the coefficients (reference class ``high``), deviance and AIC.
    """
    labelled_df = add_quantile_labels(
        _read_complete_districts(spark, source), CRIME_RATE, "crime_class"
    )
    districts_df = split_each_class(labelled_df, DISTRICT_ID, "crime_class")
    train_df = districts_df.filter("split = 'train'")
    feature_cols = selection.prune_redundant(
        compute_moments(train_df, TOWN_COLUMNS), cutoff=0.6
    )
    model = fit_logit(train_df, DISTRICT_ID, feature_cols, "crime_class", CRIME_CLASSES)
    JobOutputs(spark, output).reports(
        coefficients=model.table(spark),
        fit=create_local_df(
            spark, [(model.deviance, model.aic)], "residual_deviance DOUBLE, aic DOUBLE"
        ),
    )
    probability_cols = [f"p_{label}" for label in CRIME_CLASSES]
    terms = _sorted_names_array(feature_cols).alias("terms")
    return model.with_probabilities(districts_df).select(
        DISTRICT_ID, "crime_class", "split", *probability_cols, terms
    )


def _read_complete_districts(
    spark: SparkSession, source: str, raw: bool = False
) -> DataFrame:
    if raw:
        return drop_incomplete(
            read_named_columns(spark, source, SCHEMAS["districts"], DISTRICT_ID),
            MODEL_COLUMNS,
        )
    return drop_incomplete(read_table(spark, source, "districts"), MODEL_COLUMNS)


def _sorted_names_array(names: Sequence[str]) -> Column:
    return lit(sorted(names)).cast("array<string>")
