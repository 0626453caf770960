"""Model evaluation metrics. Operators take a DataFrame of predictions; use ``by`` to group by model, run or fold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from quern.functions.columns import ColumnOrName, as_column
from quern.functions.numeric import safe_divide
from quern.operators.alignment import melt_numbers
from quern.runtime import create_local_df, materialize

CONFUSION_COUNTS = ["tp", "fp", "tn", "fn"]
BINARY_METRICS = ["accuracy", "precision", "recall", "f1"]
REGRESSION_METRICS = ["mse", "rmse", "mae", "r2"]
CLASS_METRICS = ["precision", "recall", "f1", "specificity", "balanced_accuracy"]


def _confusion_counts(actual: ColumnOrName, predicted: ColumnOrName) -> list[Column]:
    actual_pos = as_column(actual).cast("boolean")
    pred_pos = as_column(predicted).cast("boolean")
    conditions = (
        actual_pos & pred_pos,
        ~actual_pos & pred_pos,
        ~actual_pos & ~pred_pos,
        actual_pos & ~pred_pos,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COUNTS, conditions)
    ]


def _rates(names: Sequence[str]) -> dict[str, Column]:
    """Build metric expressions from the ``CONFUSION_COUNTS`` columns. A zero denominator yields 0."""
    tp, fp, tn, fn = map(col, CONFUSION_COUNTS)
    recall = safe_divide(tp, tp + fn)
    specificity = safe_divide(tn, tn + fp)
    rates = {
        "accuracy": safe_divide(tp + tn, tp + fp + tn + fn),
        "error_rate": safe_divide(fp + fn, tp + fp + tn + fn),
        "precision": safe_divide(tp, tp + fp),
        "recall": recall,
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        "specificity": specificity,
        "balanced_accuracy": (recall + specificity) / 2,
    }
    return {name: rates[name] for name in names}


def f1_score(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return an aggregate expression for the binary F1 score. A zero denominator yields 0."""
    tp, fp, _, fn = _confusion_counts(actual, predicted)
    return safe_divide(2 * tp, 2 * tp + fp + fn)


def log_loss(actual: ColumnOrName, log_odds: ColumnOrName) -> Column:
    """Return an aggregate expression for the mean negative log-likelihood. Uses log odds, so no clipping is needed."""
    neg_margin = when(
        as_column(actual).cast("boolean"), -as_column(log_odds)
    ).otherwise(as_column(log_odds))
    return avg(greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin))))


def rmse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg((as_column(predicted) - as_column(actual)) ** 2))


def binary_metrics(
    df: DataFrame, actual: ColumnOrName, predicted: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``test_rows``, ``CONFUSION_COUNTS`` and ``BINARY_METRICS`` for boolean or 0/1 predictions."""
    counts = df.groupBy(*by).agg(
        count("*").alias("test_rows"), *_confusion_counts(actual, predicted)
    )
    return counts.withColumns(_rates(BINARY_METRICS))


def rule_metrics(
    df: DataFrame,
    actual: ColumnOrName,
    rules: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute counts and metrics for named decision rules, such as thresholds or a constant baseline, in one scan."""
    structs = (
        struct(lit(name).alias("rule"), *_confusion_counts(actual, rule))
        for name, rule in rules.items()
    )
    counts = (
        df.groupBy(*by)
        .agg(array(*structs).alias("_rules"))
        .select(*by, inline("_rules"))
    )
    return counts.withColumns(
        _rates(["accuracy", "error_rate", "precision", "recall", "f1"])
    )


def confusion_matrix(
    df: DataFrame, actual: ColumnOrName, predicted: ColumnOrName, classes: Sequence
) -> DataFrame:
    """Return the count ``n`` for each class pair, with ``actual_total`` and the ``error_share`` of that total."""
    pairs = df.select(
        as_column(actual).alias("actual"), as_column(predicted).alias("predicted")
    )
    grid = create_local_df(
        df.sparkSession, product(classes, classes), pairs.schema
    ).withColumn("n", lit(0))
    counts = (
        pairs.withColumn("n", lit(1))
        .unionByName(grid)
        .groupBy("actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )
    error_count = when(col("actual") != col("predicted"), col("n"))
    with_totals = counts.withColumn(
        "actual_total", F.sum("n").over(Window.partitionBy("actual"))
    )
    return with_totals.withColumn(
        "error_share", safe_divide(error_count, "actual_total")
    )


def classification_report(
    df: DataFrame, actual: ColumnOrName, predicted: ColumnOrName
) -> DataFrame:
    """Compute ``support`` and ``CLASS_METRICS`` per observed ``label``, plus ``macro`` and ``weighted`` averages.

    Overall ``accuracy`` and Cohen's ``kappa`` are repeated on every row.
    """
    pairs = df.groupBy(
        as_column(actual).alias("a"), as_column(predicted).alias("p")
    ).agg(count("*").alias("n"))
    stacked = pairs.selectExpr(
        "stack(2, a, n, 0L, if(a = p, n, 0L), p, 0L, n, 0L) AS (label, support, flagged, tp)"
    )
    sums = (F.sum(name).alias(name) for name in ("support", "flagged", "tp"))
    counts = materialize(
        stacked.groupBy(col("label").cast("string").alias("label")).agg(*sums)
    )
    totals = counts.selectExpr(
        "sum(support)", "sum(tp)", "sum(CAST(support AS DOUBLE) * flagged)"
    ).first()
    n, n_correct, marginal_product_sum = (total or 0 for total in totals)
    accuracy, expected_accuracy = (
        (n_correct / n, marginal_product_sum / n**2) if n else (0.0, 0.0)
    )
    kappa = (
        (accuracy - expected_accuracy) / (1 - expected_accuracy)
        if expected_accuracy < 1
        else 0.0
    )

    confusion = counts.selectExpr(
        "*",
        "flagged - tp AS fp",
        "support - tp AS fn",
        f"{n} - support - flagged + tp AS tn",
    )
    per_class = confusion.withColumns(_rates(CLASS_METRICS)).select(
        "label", "support", *CLASS_METRICS
    )
    report = per_class
    for label, weight in (("macro", lit(1)), ("weighted", col("support"))):
        means = (
            safe_divide(F.sum(weight * col(name)), F.sum(weight))
            for name in CLASS_METRICS
        )
        report = report.union(per_class.agg(lit(label), lit(n).cast("long"), *means))
    return report.withColumns({"accuracy": lit(accuracy), "kappa": lit(kappa)})


def regression_metrics(
    df: DataFrame, actual: ColumnOrName, predicted: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``test_rows``, ``REGRESSION_METRICS`` and ``squared_correlation``, which unlike ``r2`` ignores bias."""
    actual = as_column(actual).cast("double")
    predicted = as_column(predicted)
    error = predicted - actual
    mse = avg(error * error)
    covariance = covar_pop(actual, predicted)
    return df.groupBy(*by).agg(
        count(error).alias("test_rows"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        (1 - try_divide(mse, var_pop(actual))).alias("r2"),
        try_divide(covariance * covariance, var_pop(actual) * var_pop(predicted)).alias(
            "squared_correlation"
        ),
    )


def average_metrics(
    per_run: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Average each metric across a group's runs or folds, preserving the column names."""
    return per_run.groupBy(*by).agg(*(avg(name).alias(name) for name in metrics))


def unpivot_metrics(
    per_run: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the metric columns to long format: ``(*by, metric, value)``."""
    return melt_numbers(per_run, metrics, by).withColumnRenamed("column_name", "metric")


def summarize_runs(
    per_run: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return the number of ``runs``, ``mean`` and population standard ``deviation`` per group and ``metric``."""
    aggs = (
        count("value").alias("runs"),
        avg("value").alias("mean"),
        stddev_pop("value").alias("deviation"),
    )
    return unpivot_metrics(per_run, by, metrics).groupBy(*by, "metric").agg(*aggs)


def average_history(
    logs: DataFrame, run_col: str, metrics: Sequence[str] = ("loss", "validation_loss")
) -> DataFrame:
    """Return the number of ``runs`` and ``mean_<metric>`` for each ``epoch`` reached by all runs.

    If ``metrics`` includes both losses, also add ``validation_ratio``: mean validation loss divided by mean training
    loss, which increases as a model overfits.
    """
    min_epochs = (
        logs.groupBy(run_col)
        .agg(F.max("epoch").alias("epochs"))
        .agg(F.min("epochs"))
        .first()[0]
        or 0
    )
    means = (avg(name).alias(f"mean_{name}") for name in metrics)
    history = (
        logs.filter(col("epoch") <= min_epochs)
        .groupBy("epoch")
        .agg(count("*").alias("runs"), *means)
    )
    if {"loss", "validation_loss"} <= set(metrics):
        return history.withColumn(
            "validation_ratio", try_divide("mean_validation_loss", "mean_loss")
        )
    return history
