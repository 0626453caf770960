"""Exact and approximate quantiles computed without collecting a column or group into a single task.

Spark's exact ``percentile`` holds every distinct value of a group in one buffer. This module uses a histogram to find
the bucket containing the target rank, then splits that bucket on each scan until it has one distinct value. A million
rows take three scans and a trillion about five. Each scan is a plain aggregation, so only bucket counts are shuffled.
If there are too many groups to collect their buckets to the driver, a sort-based fallback gives the same results.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from quern.operators.alignment import melt_numbers, summarize_columns
from quern.operators.lookup import Lookup
from quern.operators.ordering import add_row_numbers
from quern.runtime import TooManyRowsError, collect_bounded, create_local_df

QUARTILES = (0.25, 0.5, 0.75)
MAX_GROUPS = 4096
# Number of sub-buckets per split, reduced if a scan would otherwise return more than MAX_BUCKETS buckets.
BUCKET_PARTS = 2048
MAX_BUCKETS = 500_000

_BUCKET_AGGREGATES = ["min(value)", "max(value)", "count(*)"]
_BOUNDS_SCHEMA = "bucket INT, low DOUBLE, high DOUBLE, few BOOLEAN"

GroupKey = tuple


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values from one group, with observed minimum ``low`` and maximum ``high``."""

    group: GroupKey
    low: float
    high: float
    size: int


def compute_order_statistics(
    values: DataFrame,
    by: Sequence[str],
    rank_fn: Callable[[dict[GroupKey, int]], Mapping[GroupKey, Sequence[int]]],
    initial_buckets: Sequence[Column] = (),
) -> tuple[dict[GroupKey, int], dict[tuple[GroupKey, int], float]]:
    """Compute per-group order statistics of the ``value`` column, ignoring nulls.

    ``rank_fn`` maps group sizes to 0-based target ranks. Returns the sizes and the value for each ``(group, rank)``.
    Raises ``TooManyRowsError`` above ``MAX_GROUPS`` groups; see ``compute_order_statistics_by_sort``. If the value
    range is known, pass a bucketing expression in ``initial_buckets`` to save a scan.
    """
    values = values.filter(col("value").isNotNull())
    bucket_stats = values.groupBy(*by, *initial_buckets).agg(
        *map(expr, _BUCKET_AGGREGATES)
    )
    buckets = defaultdict(list)
    for row in collect_bounded(bucket_stats, MAX_BUCKETS, "groups"):
        if row[-1]:
            buckets[row[: len(by)]].append(_Bucket(row[: len(by)], *row[-3:]))
    if len(buckets) > MAX_GROUPS:
        raise TooManyRowsError(f"Expected at most {MAX_GROUPS:,} groups.")

    sizes = {
        group: sum(bucket.size for bucket in group_buckets)
        for group, group_buckets in buckets.items()
    }
    locations = {
        (group, rank): _find_bucket(buckets[group], rank)
        for group, ranks in rank_fn(sizes).items()
        for rank in ranks
    }
    while unresolved := {
        bucket for bucket, _ in locations.values() if bucket.low < bucket.high
    }:
        sub_buckets = _split_buckets(values, by, list(unresolved))
        locations = {
            key: _find_bucket(sub_buckets.get(bucket, [bucket]), rank)
            for key, (bucket, rank) in locations.items()
        }
    return sizes, {key: bucket.low for key, (bucket, _) in locations.items()}


def compute_order_statistics_by_sort(values: DataFrame, ranks: DataFrame) -> DataFrame:
    """Compute order statistics for any number of groups, at the cost of a sort.

    Takes ``(_key, value)`` rows and one ``(_key, ranks)`` row per group. Returns ``(_key, found)``, where ``found``
    holds the value at each 0-based rank, or NULL if the rank is out of range for the group.
    """
    ranked = add_row_numbers(values, ["value"], ["_key"]).withColumn(
        "rank", col("position") - 1
    )
    target_ranks = ranks.select(
        "_key", posexplode_outer("ranks").alias("place", "rank")
    )
    ordered_values = sort_array(collect_list(struct("place", "value")))["value"]
    return (
        target_ranks.join(ranked, ["_key", "rank"], "left")
        .groupBy("_key")
        .agg(ordered_values.alias("found"))
    )


def _find_bucket(buckets: list[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing ``rank`` and the relative rank within that bucket."""
    buckets.sort()
    for bucket in buckets:
        if rank < bucket.size:
            return bucket, rank
        rank -= bucket.size
    raise ValueError("The table changed between two scans.")


def _split_buckets(
    values: DataFrame, by: Sequence[str], buckets: list[_Bucket]
) -> dict[_Bucket, list[_Bucket]]:
    """Split each bucket into equal-width sub-buckets in one scan. Small buckets are split by distinct value."""
    fanout = max(2, min(BUCKET_PARTS, MAX_BUCKETS // len(buckets)))
    rows = [
        (*bucket.group, i, bucket.low, bucket.high, bucket.size <= fanout)
        for i, bucket in enumerate(buckets)
    ]
    schema = StructType(
        [*values.select(*by).schema, *StructType.fromDDL(_BOUNDS_SCHEMA)]
    )
    if by:
        bounds = (
            create_local_df(values.sparkSession, rows, schema)
            .withColumn("_group", struct(*by))
            .drop(*by)
        )
        with_bounds = values.select(struct(*by).alias("_group"), "value").join(
            broadcast(bounds), "_group"
        )
    else:
        literals = array(*(struct(*map(lit, row)) for row in rows))
        with_bounds = values.select("value", inline(literals).alias(*schema.names))
    # The min and max always get their own sub-buckets, which guarantees progress on every scan.
    sub_bucket_keys = (
        f"if(few, value, floor((value - low) / (high - low) * {fanout}))",
        "value = low",
        "value = high",
    )
    in_range = with_bounds.filter("value BETWEEN low AND high")
    bucket_stats = in_range.groupBy("bucket", *map(expr, sub_bucket_keys)).agg(
        *map(expr, _BUCKET_AGGREGATES)
    )
    sub_buckets = {bucket: [] for bucket in buckets}
    for i, *_, low, high, size in bucket_stats.collect():
        sub_buckets[buckets[i]].append(_Bucket(buckets[i].group, low, high, size))
    return sub_buckets


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    by: Sequence[str] = (),
) -> dict[GroupKey, list[float]]:
    """Return linearly interpolated quantiles keyed by ``(*by, column)``, skipping missing values and empty groups."""

    def get_bounding_ranks(size: int) -> list[int]:
        return [
            round_fn(p * (size - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(group: GroupKey, position: float) -> float:
        low = order_stats[group, math.floor(position)]
        high = order_stats[group, math.ceil(position)]
        return low + (high - low) * (position - math.floor(position))

    sizes, order_stats = compute_order_statistics(
        melt_numbers(df, columns, by),
        [*by, "column_name"],
        lambda counts: {
            group: get_bounding_ranks(size) for group, size in counts.items()
        },
    )
    return {
        group: [interpolate(group, p * (size - 1)) for p in probabilities]
        for group, size in sizes.items()
    }


def group_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
) -> Lookup:
    """Return exact quantiles for any number of groups as ``(_key, _points)``, keyed by ``struct(*by, column_name)``."""
    values = melt_numbers(df, columns, by).select(
        struct(*by, "column_name").alias("_key"), "value"
    )
    try:
        quantiles = exact_quantiles(df, columns, probabilities, by)
    except TooManyRowsError:
        return Lookup.of(
            _compute_quantiles_by_sort(
                values.filter(col("value").isNotNull()), probabilities
            )
        )
    schema = StructType([values.schema["_key"]]).add("_points", ArrayType(DoubleType()))
    return Lookup.listed(
        create_local_df(df.sparkSession, quantiles.items(), schema), len(quantiles)
    )


def _compute_quantiles_by_sort(
    values: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    def interpolate(index: int, position: Column) -> Column:
        low = col("found")[2 * index]
        high = col("found")[2 * index + 1]
        return low + (high - low) * (position - floor(position))

    sizes = values.groupBy("_key").count()
    positions = [p * (col("count") - 1) for p in probabilities]
    ranks = array(
        *(round_fn(position) for position in positions for round_fn in (floor, ceil))
    )
    order_stats = compute_order_statistics_by_sort(
        values, sizes.select("_key", ranks.alias("ranks"))
    ).join(sizes, "_key")
    return order_stats.select(
        "_key", array(*starmap(interpolate, enumerate(positions))).alias("_points")
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, list[float]]:
    """Return ungrouped ``exact_quantiles``, keyed by column name."""
    return {
        name: values
        for (name,), values in exact_quantiles(df, columns, probabilities).items()
    }


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int] = (25, 50, 75),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles to within ``rank_error`` in a single scan, returning ``(column_name, percent, n, value)``."""
    probabilities_sql = ", ".join(f"{percent / 100}D" for percent in percents)
    percentile_sql = f"percentile_approx({{0}}, array({probabilities_sql}), {math.ceil(2 / rank_error)})"
    summary = summarize_columns(df, columns, n="count({0})", points=percentile_sql)
    exploded = summary.select(
        "*", posexplode(lit(list(percents))).alias("_at", "percent")
    )
    return exploded.select(
        "column_name", "percent", "n", get("points", col("_at")).alias("value")
    )
