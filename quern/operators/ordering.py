"""Operators that depend on row order.

Spark processes each window partition in a single task, which does not scale to global windows or skewed groups. These
operators instead sort into evenly sized range partitions, compute within each, and add offsets from preceding ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from quern.functions.columns import ColumnOrName
from quern.functions.draws import SEED, row_hash
from quern.operators.lookup import Lookup
from quern.runtime import materialize, get_parallelism

LAG_CHUNK_ROWS = 16_384


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers within each group. If ``size`` is set, also add the group size under that name.

    Ties receive consecutive numbers in arbitrary order.
    """
    # Break ties by source partition ID so that many rows with the same sort key can span several range partitions.
    sorted_df = _range_partition_and_sort(
        df.withColumn("_source", spark_partition_id()), by, [*order_by, "_source"]
    )
    stats = sorted_df.groupBy("_group", "_range").agg(
        count("*").alias("_rows"), F.min("_slot").alias("_first")
    )
    with_offsets = _compute_partition_offsets(stats, ["_rows"]).join(
        sorted_df, ["_group", "_range"]
    )
    position = col("_rows_before") + col("_slot") - col("_first") + 1
    numbered = with_offsets.withColumns(
        {name: position} | ({size: col("_rows_total")} if size else {})
    )
    return numbered.drop(
        "_source", "_group", "_range", "_slot", "_first", "_rows_before", "_rows_total"
    )


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    values: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum ``<value>_so_far``, including the current row, and the group total ``<value>_total``.

    ``order_by`` should be unique within each group, for example after aggregating by those columns.
    """
    sorted_df = _range_partition_and_sort(df, by, order_by)
    partition_sums = sorted_df.groupBy("_group", "_range").agg(
        *(F.sum(value).alias(value) for value in values)
    )
    window = (
        Window.partitionBy("_group", "_range")
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        f"{value}_so_far": col(f"{value}_before") + F.sum(value).over(window)
        for value in values
    }
    joined = _compute_partition_offsets(partition_sums, values).join(
        sorted_df, ["_group", "_range"]
    )
    return joined.withColumns(totals).drop(
        "_group", "_range", "_slot", *(f"{value}_before" for value in values)
    )


def _range_partition_and_sort(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort and materialize the rows so that all downstream reads see the same sampled partition boundaries."""
    helper_cols = {
        # A struct makes the join key null-safe: unlike plain columns, NULL fields compare as equal.
        "_group": struct(lit(0).alias("_"), *by),
        "_range": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*by, *order_by).withColumns(helper_cols))


def _compute_partition_offsets(sums: DataFrame, values: Sequence[str]) -> Lookup:
    """Compute the sum over preceding partitions and the group total, given one row per group and partition."""
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = {
        f"{value}_before": coalesce(F.sum(value).over(preceding_window), lit(0))
        for value in values
    }
    totals = {f"{value}_total": F.sum(value).over(group_window) for value in values}
    return Lookup.of(sums.withColumns(offsets | totals).drop(*values))


def shuffle_rows(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Assign each row a ``position`` in a reproducible random order."""
    return add_row_numbers(df, [row_hash("shuffle", seed, key), key])


def slice_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    start: int = 1,
    stop: int | None = None,
    step: int = 1,
) -> DataFrame:
    """Return the rows at 1-based positions ``start``, ``start + step``, ... up to and including ``stop``.

    Each row includes its ``position`` and the input row count, ``all_rows``.
    """
    if start < 1 or step < 1:
        raise ValueError("start and step must be at least 1.")
    position = col("position")
    in_slice = position.between(start, col("all_rows") if stop is None else stop) & (
        (position - start) % step == 0
    )
    return add_row_numbers(df, order_by, size="all_rows").filter(in_slice)


def build_lag_features(
    df: DataFrame, series: str, value: str, lags: int = 10
) -> DataFrame:
    """Build forecasting examples ``(series, position, target, lags)``, with ``lags`` ordered most recent first.

    Requires a per-series ``position`` column from ``add_row_numbers``. To scale to any length, each series is split
    into overlapping chunks that include the last ``lags`` values of the previous chunk.
    """
    chunk_rows = max(LAG_CHUNK_ROWS, lags)
    position = col("position")
    chunk_ids = sequence(
        floor(position / chunk_rows), floor((position + lags) / chunk_rows)
    )
    chunked = df.select(
        series,
        "position",
        col(value).alias("target"),
        explode(chunk_ids).alias("_chunk"),
    )
    chunked = chunked.repartition(get_parallelism(df.sparkSession), series, "_chunk")
    window = Window.partitionBy(series, "_chunk").orderBy("position")
    lagged = chunked.withColumn(
        "lags",
        array(*(F.lag("target", lag).over(window) for lag in range(1, lags + 1))),
    )
    return lagged.filter(
        (position > lags) & (floor(position / chunk_rows) == col("_chunk"))
    ).drop("_chunk")


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task. This only
    applies for ``k`` up to ``windowGroupLimitThreshold``; above that, rows are prefiltered in salted partitions.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_window = Window.partitionBy(*by, pmod(xxhash64("*"), lit(256))).orderBy(
            *order_by
        )
        df = df.withColumn("rank", row_number().over(salted_window)).filter(
            col("rank") <= k
        )
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= k)
