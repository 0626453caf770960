"""Fever screening metrics for individual readings, and agreement between the fast oral thermometer and the monitor."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quern.functions.columns import as_double
from quern.functions.labels import cut
from quern.operators import curves
from quern.operators.alignment import complete_grid, melt_numbers
from quern.operators.cleaning import drop_incomplete
from quern.operators.metrics import (
    classification_report,
    confusion_matrix,
    rule_metrics,
)
from quern.plans.thermal import FEVER_DEGREES
from quern.sources.tables import (
    ORAL_TEMPERATURE_COLUMNS,
    SCAN_NUMERIC_COLUMNS,
    SKIN_TEMPERATURE_COLUMNS,
    read_table,
)

MAX_FACE_TEMPERATURE = "t_max1"
FAST, MONITOR = ORAL_TEMPERATURE_COLUMNS
ALARM_THRESHOLDS = [36.0, 36.5, 37.0, 37.5]
BAND_EDGES = [35, 36, 37, 38, 39, math.inf]


def score_curves(
    spark: SparkSession, source: str, reading: str = MAX_FACE_TEMPERATURE
) -> DataFrame:
    """Compute ROC and precision-recall curves using ``reading`` as the fever score, one point per distinct value."""
    return curves.score_curve(
        _read_scans(spark, source), _has_fever(MONITOR), reading
    ).select(*curves.CURVE_COLUMNS)


def operating_points(
    spark: SparkSession, source: str, at_least: float = 0.9
) -> DataFrame:
    """For each skin reading, find one alarm threshold that meets the target precision and one for the target recall."""
    long_df = melt_numbers(
        _read_scans(spark, source), SKIN_TEMPERATURE_COLUMNS, [MONITOR]
    ).withColumnRenamed("column_name", "reading")
    curve_df = curves.score_curve(long_df, _has_fever(MONITOR), "value", ["reading"])
    target_metrics = ["precision", "recall"]
    points_df = curves.operating_points(curve_df, target_metrics, at_least, ["reading"])
    return complete_grid(
        points_df, reading=SKIN_TEMPERATURE_COLUMNS, goal=target_metrics
    )


def auc_by_reading(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact ROC AUC of every reading against the fever label from each thermometer."""
    readings_df = melt_numbers(
        _read_scans(spark, source), SCAN_NUMERIC_COLUMNS, ORAL_TEMPERATURE_COLUMNS
    )
    scores_df = readings_df.withColumnsRenamed(
        {"column_name": "reading", "value": "score"}
    )
    long_df = melt_numbers(
        scores_df, ORAL_TEMPERATURE_COLUMNS, ["reading", "score"]
    ).withColumnRenamed("column_name", "target")
    group_cols = ["reading", "target"]
    auc_df = curves.area_under_roc(
        curves.score_curve(long_df, _has_fever("value"), "score", group_cols),
        group_cols,
    )
    return complete_grid(
        auc_df, reading=SCAN_NUMERIC_COLUMNS, target=ORAL_TEMPERATURE_COLUMNS
    ).fillna(0, ["positives", "negatives"])


def threshold_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate fixed alarm thresholds on the maximum face temperature, alongside an always-negative baseline."""
    rules = {
        f"above_{threshold}": col(MAX_FACE_TEMPERATURE) > threshold
        for threshold in ALARM_THRESHOLDS
    }
    scans_df = drop_incomplete(
        _read_scans(spark, source), [MAX_FACE_TEMPERATURE, MONITOR]
    )
    return rule_metrics(scans_df, _has_fever(MONITOR), {**rules, "never": lit(False)})


def band_confusion(spark: SparkSession, source: str) -> DataFrame:
    """Compute the confusion matrix of one-degree bands: fast thermometer (predicted) versus monitor (actual)."""
    matrix_df = confusion_matrix(
        _read_temperature_bands(spark, source),
        "actual",
        "predicted",
        range(1, len(BAND_EDGES)),
    )
    return matrix_df.select(
        "actual", "predicted", col("n").alias("scans"), "error_share"
    )


def band_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the fast thermometer's precision, recall and related metrics per band, plus their averages."""
    return classification_report(
        _read_temperature_bands(spark, source), "actual", "predicted"
    ).withColumnRenamed("label", "band")


def _read_scans(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "thermal_scans")


def _has_fever(temperature_col: str) -> Column:
    return as_double(temperature_col) >= FEVER_DEGREES


def _read_temperature_bands(spark: SparkSession, source: str) -> DataFrame:
    band_cols = cut(MONITOR, BAND_EDGES).alias("actual"), cut(FAST, BAND_EDGES).alias(
        "predicted"
    )
    return _read_scans(spark, source).select(*band_cols).dropna()
