"""Exact ROC and precision-recall curves, with a point at every distinct score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from quern.functions.columns import ColumnOrName, as_column
from quern.functions.numeric import safe_divide
from quern.operators.ordering import add_running_totals

CURVE_COLUMNS = ["threshold", "tp", "fp", "recall", "fpr", "precision"]


def score_curve(
    df: DataFrame, actual: ColumnOrName, score: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``CURVE_COLUMNS``, predicting positive when ``score >= threshold`` and skipping incomplete rows.

    Also returns the class totals (``positives``, ``negatives``) and the counts exactly at each threshold
    (``tied_positives``, ``tied_negatives``), which ``area_under_roc`` needs.
    """
    is_positive = col("_positive")
    scored = df.select(
        *by,
        as_column(actual).cast("boolean").alias("_positive"),
        as_column(score).alias("threshold"),
    )
    tie_counts = (
        scored.dropna(subset=["_positive", "threshold"])
        .groupBy(*by, "threshold")
        .agg(
            count_if(is_positive).alias("tied_positives"),
            count_if(~is_positive).alias("tied_negatives"),
        )
    )
    cumulative = add_running_totals(
        tie_counts, [desc("threshold")], ["tied_positives", "tied_negatives"], by
    ).withColumnsRenamed(
        {
            "tied_positives_so_far": "tp",
            "tied_negatives_so_far": "fp",
            "tied_positives_total": "positives",
            "tied_negatives_total": "negatives",
        }
    )
    predicted_pos = col("tp") + col("fp")
    return cumulative.withColumns(
        {
            "recall": safe_divide("tp", "positives"),
            "fpr": safe_divide("fp", "negatives"),
            "precision": safe_divide("tp", predicted_pos),
        }
    )


def area_under_roc(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``auc``, the fraction of concordant positive-negative pairs (ties count half); NULL if no pairs exist."""
    concordant_pairs = F.sum(
        col("tied_negatives") * (col("tp") - col("tied_positives") / 2)
    )
    positives = F.max("positives")
    negatives = F.max("negatives")
    auc = try_divide(concordant_pairs, positives.cast("double") * negatives)
    return curve.groupBy(*by).agg(
        positives.alias("positives"), negatives.alias("negatives"), auc.alias("auc")
    )


def operating_points(
    curve: DataFrame,
    metrics: Sequence[str] = ("precision", "recall"),
    min_value: float = 0.9,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the operating point where each metric (``goal``) reaches ``min_value``, or NULLs if it never does.

    For ``precision``, selects the lowest qualifying threshold, which maximizes recall. For ``recall`` or ``fpr``,
    selects the highest, which minimizes the number of predicted positives.
    """
    point = struct("threshold", "precision", "recall", "fpr")
    point_exprs = (
        struct(
            lit(metric).alias("goal"),
            (F.min if metric == "precision" else F.max)(
                when(col(metric) >= min_value, point)
            ).alias("_point"),
        )
        for metric in metrics
    )
    points = (
        curve.groupBy(*by)
        .agg(array(*point_exprs).alias("_goals"))
        .select(*by, inline("_goals"))
    )
    return points.select(*by, "goal", "_point.*")
