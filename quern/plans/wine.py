"""Jobs that analyze and predict wine color and quality from chemical features."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, get, lit
from pyspark.sql.types import StructType

from quern.functions.columns import as_double_array
from quern.functions.labels import cut
from quern.models.ensembles import ForestSpec, repartition_deterministically
from quern.models.examples import ExampleDataset, held_out_by_fold
from quern.models.forests import out_of_bag_curve
from quern.models.kept_forests import fit_forest
from quern.models.linear import summarize
from quern.models.moments import compute_moments
from quern.models.selection import backward_eliminate, estimable
from quern.models.validation import held_out_predictions
from quern.operators import cleaning, correlation, profiling
from quern.operators.alignment import complete_grid, union_tagged
from quern.operators.features import Assemble, Standardize, ToVector
from quern.operators.metrics import (
    classification_report,
    confusion_matrix,
    regression_metrics,
)
from quern.operators.splitting import assign_folds, random_split, split_each_class
from quern.runtime import map_concurrently, materialize, repartition_if_small
from quern.sources.files import read_delimited
from quern.sources.outputs import JobOutputs
from quern.sources.tables import SCHEMAS, WINE_FEATURES, read_table

SAMPLE_ID = "sample_id"
COLORS = ["red", "white"]
NUMERIC_COLUMNS = [*WINE_FEATURES, "quality"]
# Density and total sulfur dioxide are largely redundant with other features.
PREDICTORS = [
    name for name in WINE_FEATURES if name not in ("density", "total_sulfur_dioxide")
]
GRADES = ["poor", "fair", "good"]
GRADE_EDGES = [-math.inf, 5, 6, math.inf]
# Model name -> (target column, feature columns, hyperparameters).
FOREST_CONFIGS = {
    "color": ("color_white", PREDICTORS, ForestSpec(split_features="sqrt")),
    "quality": ("quality", [*PREDICTORS, "color_white"], ForestSpec(min_leaf=5)),
}


def files_load(
    spark: SparkSession,
    red: str,
    white: str,
    output: str | None = None,
    separator: str = ";",
) -> DataFrame:
    """Union the red and white wine files with a ``color`` column, and report missing value counts per color."""
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(SCHEMAS["wine_samples"])
            if field.name != "color"
        ]
    )
    color_dfs = (
        read_delimited(spark, path, schema, separator, header=True, missing="NA")
        for path in (red, white)
    )
    samples = union_tagged(dict(zip(COLORS, color_dfs)), "color").select(
        SAMPLE_ID, "color", *NUMERIC_COLUMNS
    )
    JobOutputs(spark, output).reports(
        missing_values=profiling.count_missing(samples, ["color"])
    )
    return samples


def color_means(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean of each numeric column per color, excluding samples with missing values."""
    return profiling.group_means(
        _read_samples(spark, source), ["color"], NUMERIC_COLUMNS
    ).withColumnRenamed("n", "samples")


def box_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics for each numeric column and color."""
    return profiling.box_summary(
        _read_samples(spark, source), NUMERIC_COLUMNS, ["color"]
    )


def correlations_by_color(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns for red, white and all wines."""
    scoped = repartition_if_small(_read_samples(spark, source)).withColumn(
        "scope", explode(array("color", lit("all")))
    )
    matrices = correlation.correlation_matrix(scoped, NUMERIC_COLUMNS, ["scope"])
    return complete_grid(
        matrices,
        scope=[*COLORS, "all"],
        column_a=NUMERIC_COLUMNS,
        column_b=NUMERIC_COLUMNS,
    ).fillna(0, ["n"])


def trend_lines(spark: SparkSession, source: str) -> DataFrame:
    """Fit a simple least squares regression of quality on each feature."""
    lines = correlation.trend_lines(
        _read_samples(spark, source), WINE_FEATURES, "quality"
    )
    return lines.withColumnRenamed("feature", "measure")


def iqr_filter(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Drop samples with an IQR outlier in any numeric column, and report the remaining count per color."""
    inliers = cleaning.iqr_filter(_read_samples(spark, source), NUMERIC_COLUMNS)
    JobOutputs(spark, output).reports(
        remaining=inliers.groupBy("color").agg(count("*").alias("samples"))
    )
    return inliers


def regression_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarize an OLS fit of quality on all features and color, with significance tests; report residual statistics."""
    samples = _with_color_flag(_read_samples(spark, source))
    terms = [*WINE_FEATURES, "color_white"]
    summary = summarize(compute_moments(samples, [*terms, "quality"]), terms, "quality")
    residuals = samples.select(
        (col("quality") - summary.model.prediction).alias("residual")
    )
    JobOutputs(spark, output).reports(
        residuals=profiling.describe(residuals, ["residual"])
    )
    return summary.table(spark)


def quality_regression(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict quality with a linear model selected by backward elimination on a 66% training split of the inliers.

    Reports the correlation matrix, the selected terms with their confidence intervals, and the test metrics.
    """
    samples = random_split(_read_inliers(spark, source), SAMPLE_ID, test=0.34)
    terms = [*PREDICTORS, "color_white"]
    train_moments = compute_moments(
        samples.filter("split = 'train'"), [*terms, "quality"]
    )
    summary, _ = backward_eliminate(
        train_moments, estimable(train_moments, terms), "quality"
    )
    selected_terms = (
        lit(sorted(summary.model.features)).cast("array<string>").alias("terms")
    )
    predictions = samples.select(
        SAMPLE_ID,
        "split",
        "quality",
        summary.model.prediction.alias("prediction"),
        selected_terms,
    )
    JobOutputs(spark, output).reports(
        correlations=correlation.correlation_matrix(samples, NUMERIC_COLUMNS),
        final_terms=summary.table(spark),
        test_metrics=regression_metrics(
            predictions.filter("split = 'test'"), "quality", "prediction"
        ),
    )
    return predictions


def forests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_depth: int | None = None,
) -> DataFrame:
    """Predict color and quality with two random forests, and report test metrics for the color classifier."""
    samples = split_each_class(_read_inliers(spark, source), SAMPLE_ID, "color")
    for name, (_, features, _) in FOREST_CONFIGS.items():
        samples = VectorAssembler(
            inputCols=features, outputCol=f"{name}_features"
        ).transform(samples)
    train_df = materialize(samples.filter("split = 'train'"))

    def fit(name: str) -> Model:
        target, _, spec = FOREST_CONFIGS[name]
        column_params = {
            "featuresCol": f"{name}_features",
            "predictionCol": f"predicted_{name}",
        }
        return fit_forest(
            replace(spec, max_depth=max_depth),
            train_df,
            SAMPLE_ID,
            target,
            name == "color",
            **column_params,
        )

    for model in map_concurrently(spark, fit, FOREST_CONFIGS):
        samples = model.transform(samples)
    predicted_color = get(lit(COLORS), col("predicted_color").cast("int")).alias(
        "predicted_color"
    )
    predictions = materialize(
        samples.select(
            SAMPLE_ID, "split", "color", "quality", predicted_color, "predicted_quality"
        )
    )

    metric_args = predictions.filter("split = 'test'"), "color", "predicted_color"
    JobOutputs(spark, output).reports(
        color_confusion=confusion_matrix(*metric_args, COLORS),
        color_metrics=classification_report(*metric_args).withColumnRenamed(
            "recall", "sensitivity"
        ),
    )
    return predictions


def out_of_bag_curves(
    spark: SparkSession, source: str, max_depth: int | None = None
) -> DataFrame:
    """Compute each forest's out-of-bag error by tree count, to help choose the number of trees."""
    train_df = split_each_class(
        _read_inliers(spark, source), SAMPLE_ID, "color"
    ).filter("split = 'train'")

    def compute_curve(name: str) -> DataFrame:
        target, features, spec = FOREST_CONFIGS[name]
        # Trees share no splits, to avoid leaking information from their out-of-bag rows.
        spec = replace(spec, max_depth=max_depth, groves=spec.trees)
        examples = train_df.withColumns(
            {
                "features": as_double_array(features),
                "test_in": array().cast("array<int>"),
            }
        )
        return out_of_bag_curve(
            ExampleDataset.build(examples, SAMPLE_ID, {name: target}, range(1)),
            spec,
            classify=name == "color",
        )

    curves = union_tagged(
        dict(
            zip(FOREST_CONFIGS, map_concurrently(spark, compute_curve, FOREST_CONFIGS))
        ),
        "model",
    )
    return curves.select("model", "trees", "rows_judged", "oob_error")


def grade_softmax(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    c: float = 10.0,
    folds: int = 3,
) -> DataFrame:
    """Predict out-of-fold grade probabilities (poor, fair, good) with softmax regression; report metrics per grade.

    Each fit minimizes ``c`` times the total loss plus half the squared L2 norm of the weights, on standardized features.
    """
    complete = cleaning.drop_incomplete(_read_samples(spark, source))
    labeled = complete.withColumn(
        "label", cut("quality", GRADE_EDGES, range(len(GRADES)))
    )
    samples = repartition_deterministically(
        held_out_by_fold(assign_folds(labeled, SAMPLE_ID, folds, ["label"])), SAMPLE_ID
    )
    reg_param = folds / (c * (folds - 1) * samples.count())
    softmax = LogisticRegression(
        family="multinomial", regParam=reg_param, standardization=False
    )
    stages = [
        Standardize(inputCols=WINE_FEATURES),
        Assemble(inputCols=WINE_FEATURES),
        ToVector(),
        softmax,
    ]
    predictions = held_out_predictions(Pipeline(stages=stages), samples, folds).select(
        SAMPLE_ID,
        "fold",
        get(lit(GRADES), col("label")).alias("grade"),
        vector_to_array(col("probability")).alias("probabilities"),
        get(lit(GRADES), col("prediction").cast("int")).alias("predicted_grade"),
    )
    predictions = materialize(predictions)
    JobOutputs(spark, output).reports(
        grade_metrics=classification_report(predictions, "grade", "predicted_grade")
    )
    return predictions


def _read_samples(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "wine_samples")


def _with_color_flag(samples: DataFrame) -> DataFrame:
    return samples.withColumn("color_white", (col("color") == "white").cast("double"))


def _read_inliers(spark: SparkSession, source: str) -> DataFrame:
    return _with_color_flag(
        cleaning.iqr_filter(_read_samples(spark, source), NUMERIC_COLUMNS)
    )
