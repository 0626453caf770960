"""Daily, monthly and yearly statistics. Each is a single group-by with partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format

from quern.functions.strings import period_key
from quern.operators.correlation import complete_correlation_matrix


def value_range(column: str) -> Column:
    """Return an aggregate expression for the maximum minus the minimum."""
    return F.max(column) - F.min(column)


def with_period(df: DataFrame, time_col: str, period: str) -> DataFrame:
    """Add a ``day``, ``month`` or ``year`` column derived from a date, timestamp or ``YYYYMMDD`` string."""
    day = (
        col(time_col)
        if dict(df.dtypes)[time_col] == "string"
        else date_format(time_col, "yyyyMMdd")
    )
    return df.withColumn(period, period_key(day, period))


def period_statistics(
    df: DataFrame, time_col: str, statistics: Sequence[Column], period: str = "day"
) -> DataFrame:
    """Compute the row count (``readings``) and the given aggregates per period. Supports streaming DataFrames."""
    return (
        with_period(df, time_col, period)
        .groupBy(period)
        .agg(count("*").alias("readings"), *statistics)
    )


def period_correlation(
    df: DataFrame, time_col: str, columns: Sequence[str], period: str = "month"
) -> DataFrame:
    """Compute the ``complete_correlation_matrix`` of the columns for each period."""
    return complete_correlation_matrix(
        with_period(df, time_col, period), columns, [period]
    )
