"""Column selection, derived columns, and handling of missing values, duplicates and outliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    count,
    lit,
    min_by,
    stack,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, NumericType

from quern.functions.columns import (
    as_column,
    as_double,
    number_sql,
    quote_identifier,
    with_columns_once,
)
from quern.operators.alignment import anti_join, summarize_columns
from quern.operators.quantiles import column_quantiles

# Widen the IQR fences slightly so that floating-point error cannot turn a boundary value into an outlier.
FENCE_TOLERANCE = 1e-9


def select_columns(
    df: DataFrame,
    keep: Sequence[str | int] | None = None,
    drop: Sequence[str | int] = (),
    kind: type[DataType] = DataType,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select or drop columns by name or position, filter them by data type (e.g. ``NumericType``), and rename them."""
    dropped = {df.schema[column].name for column in drop}
    fields = (
        df.schema.fields if keep is None else [df.schema[column] for column in keep]
    )
    names = [
        field.name
        for field in fields
        if field.name not in dropped and isinstance(field.dataType, kind)
    ]
    return df.select(*map(as_column, names)).withColumnsRenamed(dict(rename or {}))


def numeric_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return select_columns(df, drop=without, kind=NumericType).columns


def add_ratios(df: DataFrame, ratios: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a ratio column per ``name: (numerator, denominator)``; NULL if either is missing or the denominator is 0."""
    return df.withColumns(
        {
            name: try_divide(as_double(num), as_double(denom))
            for name, (num, denom) in ratios.items()
        }
    )


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate that is true for rows with no NULL or NaN in ``columns`` (default: all columns)."""
    dtypes = dict(df.dtypes)
    names = columns or df.columns
    not_null = [f"{quote_identifier(name)} IS NOT NULL" for name in names]
    not_nan = [
        f"NOT isnan({quote_identifier(name)})"
        for name in names
        if dtypes[name] in ("double", "float")
    ]
    return F.expr(" AND ".join(not_null + not_nan))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with missing values.

    Unlike ``dropna``, this uses one predicate per column. That allows predicate pushdown and avoids a single
    condition over many derived columns, whose optimization time doubles with each column.
    """
    return df.filter(is_complete(df, columns))


def incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the rows with at least one missing value."""
    return (
        with_columns_once(df, {"_complete": is_complete(df, columns)})
        .filter("NOT _complete")
        .drop("_complete")
    )


def deduplicate(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Deduplicate on ``columns``, keeping the row with the lowest ``key`` and adding the group size as ``copies``.

    Uses an aggregation instead of a ranking window, so partial aggregation reduces skewed groups before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (key, *columns)]
    first_values = (min_by(as_column(name), key).alias(name) for name in other_columns)
    grouped = df.groupBy(*map(as_column, columns)).agg(
        F.min(key).alias(key), *first_values, count("*").alias("copies")
    )
    return grouped.select(*map(as_column, df.columns), "copies")


def duplicate_rows(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return the rows that ``deduplicate`` removes: every occurrence after the first."""
    return anti_join(df, deduplicate(df, columns, key), key)


def count_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the extra occurrences (``repeats``) of each duplicated combination of ``columns``; needs no unique key."""
    return (
        df.groupBy(*columns)
        .agg((count("*") - 1).alias("repeats"))
        .filter("repeats > 0")
    )


def zscore_outliers(
    df: DataFrame, key: str, columns: Sequence[str], threshold: float = 2.5
) -> DataFrame:
    """Find values more than ``threshold`` population standard deviations from their column's mean.

    Returns ``(key, column_name, value, z, outlier_cells)``, where ``outlier_cells`` counts the source row's outliers.
    """
    stats = summarize_columns(
        df,
        columns,
        mean="avg({0})",
        spread="if(min({0}) < max({0}), stddev_pop({0}), NULL)",
    )
    z_scores = {
        name: (as_double(name) - mean) / lit(stddev).cast("double")
        for name, mean, stddev in stats.collect()
    }
    outlier_count = sum(
        (when(F.abs(z) > threshold, 1).otherwise(0) for z in z_scores.values()), lit(0)
    )
    outliers_df = with_columns_once(df, {"outlier_cells": outlier_count}).filter(
        "outlier_cells > 0"
    )
    stack_args = (
        arg for name, z in z_scores.items() for arg in (lit(name), as_double(name), z)
    )
    unpivoted = stack(lit(len(z_scores)), *stack_args).alias(
        "column_name", "value", "z"
    )
    return outliers_df.select(key, unpivoted, "outlier_cells").filter(
        F.abs("z") > threshold
    )


def iqr_fences(q1: float, q3: float, multiplier: float = 1.5) -> tuple[float, float]:
    """Return the lower and upper Tukey fences, ``multiplier`` interquartile ranges outside the quartiles."""
    margin = multiplier * (q3 - q1) + FENCE_TOLERANCE
    return q1 - margin, q3 + margin


def iqr_filter(
    df: DataFrame, columns: Sequence[str], multiplier: float = 1.5
) -> DataFrame:
    """Keep the rows within every column's ``iqr_fences``, computed once on the unfiltered input.

    Rows with missing values are also dropped. Raises ``ValueError`` if no rows remain.
    """
    quartiles = column_quantiles(df, columns, (0.25, 0.75))
    predicates = (
        (
            as_column(name).between(*iqr_fences(*quartiles[name], multiplier))
            if name in quartiles
            else lit(False)
        )
        for name in columns
    )
    filtered_df = df.filter(reduce(and_, predicates))
    if filtered_df.isEmpty():
        raise ValueError(
            "No row remains after removing outliers; check the input or widen the fences."
        )
    return filtered_df


def add_quantile_labels(
    df: DataFrame, column: str, name: str, low: float = 0.25, high: float = 0.75
) -> DataFrame:
    """Add label column ``name``: ``low`` below the lower quantile, ``high`` above the upper, otherwise ``medium``."""
    lower, upper = column_quantiles(df, [column], (low, high)).get(column, (0.0, 0.0))
    value = as_double(column)
    return df.withColumn(
        name,
        when(value > upper, "high")
        .when(value >= lower, "medium")
        .when(value < lower, "low"),
    )


def add_row_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the row-wise non-missing count (``present``), ``minimum``, ``mean`` and ``range`` of ``columns``."""
    value_exprs = [number_sql(name) for name in columns]
    non_null_count = F.expr(
        " + ".join(f"CAST({expr} IS NOT NULL AS INT)" for expr in value_exprs)
    )
    total = F.expr(" + ".join(f"coalesce({expr}, 0)" for expr in value_exprs))
    values = array(*map(F.expr, value_exprs))
    return df.withColumns(
        {
            "present": non_null_count,
            "minimum": array_min(values),
            "mean": try_divide(total, non_null_count),
            "range": array_max(values) - array_min(values),
        }
    )
