"""Column profiling and summary tables for histograms, box plots and density maps."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from quern.functions.columns import as_column, as_double
from quern.functions.labels import EDGE_TOLERANCE, bin_index
from quern.operators.alignment import melt_numbers, melt_text, summarize_columns
from quern.operators.cleaning import drop_incomplete, iqr_fences, is_complete
from quern.operators.lookup import Lookup
from quern.operators.quantiles import column_quantiles, group_quantiles
from quern.runtime import create_local_df, materialize

_SUMMARY_AGGREGATES = {
    "mean": "avg({0})",
    "stddev": "stddev_samp({0})",
    "minimum": "min({0})",
    "maximum": "max({0})",
}


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, sum, mean, sample standard deviation, min, max, exact quartiles and range per numeric column."""
    quartiles = create_local_df(
        df.sparkSession,
        [(name, *values) for name, values in column_quantiles(df, columns).items()],
        "column_name STRING, q1 DOUBLE, median DOUBLE, q3 DOUBLE",
    )
    summary = summarize_columns(
        df, columns, n="count({0})", total="sum({0})", **_SUMMARY_AGGREGATES
    )
    return summary.join(broadcast(quartiles), "column_name", "left").selectExpr(
        *"column_name n total mean stddev minimum q1 median q3 maximum".split(),
        "maximum - minimum AS value_range",
    )


def profile_columns(
    df: DataFrame, data_dict: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Join each numeric column's counts and summary statistics to its ``(kind, description)`` data dictionary entry."""
    metadata = create_local_df(
        df.sparkSession,
        [(name, *entry) for name, entry in data_dict.items()],
        "column_name STRING, kind STRING, description STRING",
    )
    summary = summarize_columns(
        df,
        list(data_dict),
        present="count({0})",
        missing="count(*) - count({0})",
        **_SUMMARY_AGGREGATES,
    )
    return broadcast(metadata).join(summary, "column_name")


def count_missing(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``data_type`` and the ``present`` and ``missing`` counts per group, for columns of any type."""
    structs = []
    for name, dtype in df.drop(*by).dtypes:
        present_count = count_if(is_complete(df, [name]))
        structs.append(
            struct(lit(name), lit(dtype), present_count, count("*") - present_count)
        )
    counts = df.groupBy(*by).agg(array(*structs).alias("_rows"))
    return counts.select(
        *by, inline("_rows").alias("column_name", "data_type", "present", "missing")
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-null, null and distinct counts and the mode per column. Ties resolve to the smallest value."""
    counts = (
        melt_text(df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )
    zero_counts = create_local_df(
        df.sparkSession, [(name, None, 0) for name in columns], counts.schema
    )
    is_not_null = col("value").isNotNull()
    mode = F.min(when(is_not_null, struct((-col("n")).alias("order"), "value")))
    return (
        counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(when(is_not_null, col("n")).otherwise(0)).alias("present"),
            F.sum(when(is_not_null, 0).otherwise(col("n"))).alias("missing"),
            count("value").alias("distinct_values"),
            mode["value"].alias("top_value"),
            coalesce(-mode["order"], lit(0)).alias("top_count"),
        )
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` and ``share`` of each distinct non-null value, per group and column."""
    values = melt_text(df, columns, by).filter(col("value").isNotNull())
    counts = values.groupBy(*by, "column_name", "value").agg(
        count("*").alias("row_count")
    )
    counts = materialize(counts.withColumn("_group", struct(*by, "column_name")))
    totals = Lookup.of(counts.groupBy("_group").agg(F.sum("row_count").alias("_total")))
    shares = totals.join(counts, ["_group"]).withColumn(
        "share", col("row_count") / col("_total")
    )
    return shares.drop("_group", "_total")


def group_means(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute the ``mean`` and row count ``n`` per group and column, excluding rows missing any of ``columns``."""
    return summarize_columns(
        drop_incomplete(df, columns), columns, by, n="count(*)", mean="avg({0})"
    )


def compute_min_max(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return ``(min, max)`` for each column, omitting columns with no values."""
    rows = summarize_columns(df, columns, low="min({0})", high="max({0})").collect()
    return {name: (low, high) for name, low, high in rows if low is not None}


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 50,
    widths: Mapping[str, float] | None = None,
) -> DataFrame:
    """Count values in equal-width bins starting at each column's minimum, including empty bins.

    For columns in ``widths``, the number of bins is derived from the given width instead of ``bins``.
    """
    if bins < 1 or any(width <= 0 for width in (widths or {}).values()):
        raise ValueError("The number of bins and every bin width must be positive.")

    def build_bin_spec(name: str, low: float, high: float) -> tuple:
        if widths and name in widths:
            return (
                name,
                low,
                float(widths[name]),
                max(1, math.ceil((high - low) / widths[name] - EDGE_TOLERANCE)),
            )
        return name, low, (high - low) / bins, bins

    bin_specs = create_local_df(
        df.sparkSession,
        [
            build_bin_spec(name, *bounds)
            for name, bounds in compute_min_max(df, columns).items()
        ],
        "column_name STRING, low DOUBLE, width DOUBLE, bins INT",
    )
    values = (
        melt_numbers(df, columns)
        .filter(col("value").isNotNull())
        .join(broadcast(bin_specs), "column_name")
    )
    bin_id = bin_index(col("value"), col("low"), col("width"), col("bins"))
    counts = values.groupBy("column_name", bin_id.alias("bin")).agg(
        count("*").alias("n")
    )
    all_bins = bin_specs.withColumn("bin", explode(sequence(lit(0), col("bins") - 1)))
    return all_bins.join(counts, ["column_name", "bin"], "left").selectExpr(
        "column_name",
        "bin",
        "low + bin * width AS lower_edge",
        "low + (bin + 1) * width AS upper_edge",
        "coalesce(n, 0) AS n",
    )


def box_summary(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), reach: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers (min and max within the IQR fences) and outlier counts per group and column."""
    keys = [*by, "column_name"]
    values = melt_numbers(df, columns, by).filter(col("value").isNotNull())
    quartiles = {
        name: col("_points")[i] for i, name in enumerate(["q1", "median", "q3"])
    }
    is_inlier = col("value").between(
        *iqr_fences(quartiles["q1"], quartiles["q3"], reach)
    )
    return (
        group_quantiles(df, columns, by)
        .join(values.withColumn("_key", struct(*keys)), ["_key"])
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            *(F.min(quartile).alias(name) for name, quartile in quartiles.items()),
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            count_if(~is_inlier).alias("outliers"),
        )
    )


def density_grid(
    df: DataFrame, x: str, y: str, weight: str, value: str, bins: int = 50
) -> DataFrame:
    """Bin points over their bounding box and return ``n``, total ``weight`` and ``mean_value`` per non-empty cell."""
    points = drop_incomplete(df, [x, y])
    bounds = compute_min_max(points, [x, y])
    cell_cols = []
    for name, column in (("cell_x", x), ("cell_y", y)):
        low, high = bounds.get(column, (0.0, 0.0))
        cell_cols.append(
            bin_index(as_column(column), low, (high - low) / bins, bins).alias(name)
        )
    return points.groupBy(*cell_cols).agg(
        count("*").alias("n"),
        F.sum(as_double(weight)).alias(weight),
        avg(as_double(value)).alias("mean_value"),
    )
