"""Correlations and trend lines for column pairs, computed over pairwise-complete rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    covar_pop,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from quern.functions.columns import number_sql
from quern.functions.student import two_sided_p_value
from quern.operators.alignment import complete_grid
from quern.operators.cleaning import drop_incomplete
from quern.runtime import create_local_df

# Treat |r| at or above this threshold as a perfect correlation, allowing for floating-point error.
_PERFECT_CORRELATION_THRESHOLD = 1 - 1e-14


def pair_statistics(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, Pearson's ``r``, and the ``slope`` and ``intercept`` of b on a, per group and column pair.

    Constant columns are detected by comparing min and max, because their computed variance may not be exactly 0.
    """
    stack_args = ", ".join(
        f"{i}, {number_sql(a)}, {number_sql(b)}" for i, (a, b) in enumerate(pairs)
    )
    stacked = df.selectExpr(*by, f"stack({len(pairs)}, {stack_args}) AS (_pair, a, b)")
    complete = stacked.selectExpr(
        *by, "_pair", "if(b IS NULL, NULL, a) AS a", "if(a IS NULL, NULL, b) AS b"
    )
    a_varies = F.min("a") < F.max("a")
    b_varies = F.min("b") < F.max("b")
    covariance = when(b_varies, covar_pop("a", "b")).otherwise(0.0)
    r = try_divide(covariance, sqrt(var_pop("a")) * sqrt(var_pop("b")))
    slope = when(a_varies, try_divide(covariance, var_pop("a")))
    summary = complete.groupBy(*by, "_pair").agg(
        count("a").alias("n"),
        when(a_varies & b_varies, greatest(least(r, lit(1.0)), lit(-1.0))).alias("r"),
        slope.alias("slope"),
        (avg("b") - slope * avg("a")).alias("intercept"),
    )
    name_a, name_b = (get(lit(list(names)), col("_pair")) for names in zip(*pairs))
    return summary.select(
        *by,
        name_a.alias("column_a"),
        name_b.alias("column_b"),
        "n",
        "r",
        "slope",
        "intercept",
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and ``r`` per group for every ordered column pair; ``r`` is NULL if either column is constant."""
    a, b = col("column_a"), col("column_b")
    symmetric_pairs = array_distinct(
        array(struct(a, b), struct(b.alias("column_a"), a.alias("column_b")))
    )
    r = when((a == b) & col("r").isNotNull(), 1.0).otherwise(col("r"))
    upper_triangle = pair_statistics(
        df, list(combinations_with_replacement(columns, 2)), by
    )
    return upper_triangle.select(*by, inline(symmetric_pairs), "n", r.alias("r"))


def complete_correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the correlation matrix over complete rows, with 1 on the diagonal and 0 for other undefined entries."""
    matrix = correlation_matrix(drop_incomplete(df, columns), columns, by)
    return matrix.withColumn(
        "r", expr("if(column_a = column_b, 1.0D, coalesce(r, 0.0D))")
    )


def trend_lines(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Fit a simple linear regression of ``target`` on each ``feature`` and return its coefficients and ``r2``."""
    stats = pair_statistics(df, [(name, target) for name in columns])
    return _ensure_feature_rows(stats, columns).selectExpr(
        "feature", "n", "slope", "intercept", "r * r AS r2"
    )


def target_correlations(
    df: DataFrame, columns: Sequence[str], target: str, alpha: float = 0.05
) -> DataFrame:
    """Rank features by correlation with ``target``; ``kept`` marks those significant in a two-sided t-test."""
    stats = _ensure_feature_rows(
        pair_statistics(df, [(name, target) for name in columns]), columns
    )
    results = [
        (row.feature, row.n, *_test_correlation(row.r, row.n))
        for row in stats.collect()
    ]
    results.sort(
        key=lambda result: (math.inf if result[2] is None else -result[2], result[0])
    )
    return create_local_df(
        df.sparkSession,
        [
            (*result, result[4] is not None and result[4] < alpha, rank)
            for rank, result in enumerate(results, 1)
        ],
        "feature STRING, n BIGINT, r DOUBLE, t DOUBLE, p_value DOUBLE, kept BOOLEAN, rank INT",
    )


def _ensure_feature_rows(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``feature``, even if the input was empty."""
    return complete_grid(
        stats.withColumnRenamed("column_a", "feature"), feature=columns
    ).fillna(0, ["n"])


def _test_correlation(
    r: float | None, n: int
) -> tuple[float | None, float | None, float | None]:
    if r is None or n < 3:
        return None, None, None
    if abs(r) >= _PERFECT_CORRELATION_THRESHOLD:
        return math.copysign(1.0, r), None, 0.0
    t = r * math.sqrt((n - 2) / (1 - r * r))
    return r, t, two_sided_p_value(t, n - 2)
