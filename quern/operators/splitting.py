"""Reproducible random splits and folds with exact sizes.

Each row gets a pseudorandom value derived from its key. Split boundaries are computed by scanning only the keys, and
rows are assigned by comparing their value to the boundaries, so the table itself is not sorted or shuffled. With too
many strata to collect to the driver, the values are sorted and the boundaries joined instead, with identical results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from quern.functions.draws import SEED, uniform
from quern.functions.numeric import safe_divide
from quern.operators.lookup import Lookup
from quern.operators.ordering import add_row_numbers, add_running_totals
from quern.operators.quantiles import (
    GroupKey,
    compute_order_statistics_by_sort,
    compute_order_statistics,
)
from quern.runtime import TooManyRowsError, create_local_df, materialize

_SAMPLING_BUCKETS = 128


class SplitSizes(NamedTuple):
    """Functions that map stratum sizes to split sizes. The last split is omitted because it takes the remaining rows.

    ``listed`` runs on the driver and receives a small number of strata in ascending key order. ``tabled`` is the
    distributed equivalent and adds a ``parts`` column to a ``(_key, size)`` DataFrame.
    """

    listed: Callable[[dict[GroupKey, int]], Mapping[GroupKey, Sequence[int]]]
    tabled: Callable[[DataFrame], DataFrame]


def compute_split_size(size: int, fraction: float) -> int:
    """Return ``ceil(fraction * size)``, treating ``fraction`` as an exact decimal to avoid floating-point error."""
    return math.ceil(Fraction(str(fraction)) * size)


def per_stratum_sizes(size_fn: Callable[[int], Sequence[int]]) -> SplitSizes:
    """Build a ``SplitSizes`` that applies ``size_fn`` to each stratum's row count independently."""

    def add_split_sizes(sizes: DataFrame) -> DataFrame:
        # Safe to collect: n rows yield fewer than sqrt(2n) distinct sizes, regardless of the number of strata.
        rows = [
            (row.size, list(size_fn(row.size)))
            for row in sizes.select("size").distinct().collect()
        ]
        return Lookup.of(
            create_local_df(sizes.sparkSession, rows, "size BIGINT, parts ARRAY<LONG>")
        ).join(sizes, ["size"])

    return SplitSizes(
        lambda sizes: {stratum: size_fn(size) for stratum, size in sizes.items()},
        add_split_sizes,
    )


def assign_splits(
    df: DataFrame,
    key: str,
    split_sizes: SplitSizes,
    name: str,
    strata: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign each row to a split within its stratum, storing the 0-based split index in column ``name``."""
    random_value = uniform(name, seed, key)
    random_df = df.select(*strata, random_value.alias("value"))
    if strata:
        bounds_lookup, num_bounds = _compute_boundaries_by_stratum(
            random_df, strata, split_sizes
        )
        with_bounds = bounds_lookup.join(
            df.withColumn("_stratum", struct(*strata)), ["_stratum"]
        )
    else:
        bounds = _compute_split_boundaries(random_df, (), split_sizes).get((), [])
        with_bounds, num_bounds = df.withColumn(
            "_cuts", lit(bounds).cast("array<double>")
        ), len(bounds)
    split_index = sum(
        ((random_value >= get("_cuts", i)).cast("int") for i in range(num_bounds)),
        lit(0),
    )
    return with_bounds.withColumn(name, split_index).drop("_stratum", "_cuts")


def _compute_boundaries_by_stratum(
    random_df: DataFrame, strata: Sequence[str], split_sizes: SplitSizes
) -> tuple[Lookup, int]:
    """Return split boundaries for any number of strata as ``(_stratum, _cuts)``, and the boundary count per stratum."""
    keyed = random_df.select(struct(*strata).alias("_key"), "value")
    try:
        bounds = _compute_split_boundaries(random_df, strata, split_sizes)
    except TooManyRowsError:
        sizes = split_sizes.tabled(
            materialize(keyed.groupBy("_key").agg(count("*").alias("size")))
        )
        start_ranks = expr(
            "transform(parts, (_, at) -> aggregate(slice(parts, 1, at + 1), 0L, (sum, n) -> sum + n))"
        )
        order_stats = compute_order_statistics_by_sort(
            keyed, sizes.select("_key", start_ranks.alias("ranks"))
        )
        lookup = Lookup.of(
            order_stats.selectExpr(
                "_key AS _stratum",
                "transform(found, cut -> coalesce(cut, 1D)) AS _cuts",
            )
        )
        return lookup, lookup.table.agg(F.max(F.size("_cuts"))).first()[0]
    schema = (
        StructType()
        .add("_stratum", keyed.schema["_key"].dataType)
        .add("_cuts", ArrayType(DoubleType()))
    )
    bounds_df = create_local_df(random_df.sparkSession, bounds.items(), schema)
    return Lookup.listed(bounds_df, len(bounds)), max(
        map(len, bounds.values()), default=0
    )


def _compute_split_boundaries(
    random_df: DataFrame, by: Sequence[str], split_sizes: SplitSizes
) -> dict[GroupKey, list[float]]:
    """Return, per group, the random value at which each split after the first starts, or 1.0 if no rows remain."""

    def get_start_ranks(sizes: dict[GroupKey, int]) -> dict[GroupKey, list[int]]:
        groups_nulls_first = sorted(
            sizes, key=lambda group: [(value is not None, value) for value in group]
        )
        split_counts = split_sizes.listed(
            {group: sizes[group] for group in groups_nulls_first}
        )
        return {
            group: list(accumulate(counts)) for group, counts in split_counts.items()
        }

    def get_valid_ranks(sizes: dict[GroupKey, int]) -> dict[GroupKey, list[int]]:
        return {
            group: [rank for rank in ranks if rank < sizes[group]]
            for group, ranks in get_start_ranks(sizes).items()
        }

    group_sizes, order_stats = compute_order_statistics(
        random_df, by, get_valid_ranks, [floor(col("value") * _SAMPLING_BUCKETS)]
    )
    return {
        group: [order_stats.get((group, rank), 1.0) for rank in ranks]
        for group, ranks in get_start_ranks(group_sizes).items()
    }


def _assign_named_splits(
    df: DataFrame,
    key: str,
    split_sizes: SplitSizes,
    names: list[str],
    strata: Sequence[str],
    seed: int,
) -> DataFrame:
    assigned = assign_splits(df, key, split_sizes, "split", strata, seed)
    return assigned.withColumn("split", get(lit(names), col("split")))


def bernoulli_split(key: str, test: float = 0.2, seed: int = SEED) -> Column:
    """Label rows ``test`` with the given probability, otherwise ``train``. Needs no scan, but sizes are approximate."""
    return when(uniform("split", seed, key) < test, "test").otherwise("train")


def random_split(
    df: DataFrame,
    key: str,
    test: float = 0.2,
    validation: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Add a train/validation/test ``split`` column.

    ``test`` is a fraction of all rows and ``validation`` is a fraction of the remainder. Both sizes are rounded up.
    """
    split_sizes = per_stratum_sizes(
        lambda size: [
            compute_split_size(size, test),
            compute_split_size(size - compute_split_size(size, test), validation),
        ]
    )
    return _assign_named_splits(
        df, key, split_sizes, ["test", "validation", "train"], (), seed
    )


def stratified_split(
    df: DataFrame, key: str, strata: Sequence[str], test: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a stratified train/test ``split`` column.

    The test size is the fraction ``test`` of all rows, rounded up. Strata contribute proportionally, to within one row.
    """

    def allocate_split_sizes(sizes: dict[GroupKey, int]) -> dict[GroupKey, list[int]]:
        quotas = {group: Fraction(str(test)) * size for group, size in sizes.items()}
        unallocated = math.ceil(sum(quotas.values())) - sum(
            map(math.floor, quotas.values())
        )
        rounded_up = set(
            sorted(quotas, key=lambda group: -(quotas[group] % 1))[:unallocated]
        )
        return {
            group: [math.floor(quota) + (group in rounded_up)]
            for group, quota in quotas.items()
        }

    def add_split_sizes(sizes: DataFrame) -> DataFrame:
        numerator, denominator = Fraction(str(test)).as_integer_ratio()
        quotient, remainder = (
            expr(f"size * {numerator}BD {operator} {denominator}BD")
            for operator in ("DIV", "%")
        )
        total_rows, allocated = sizes.agg(F.sum("size"), F.sum(quotient)).first()
        round_up = col("position") <= compute_split_size(total_rows, test) - allocated
        return add_row_numbers(sizes, [remainder.desc(), "_key"]).withColumn(
            "parts", array(quotient + round_up.cast("int"))
        )

    return _assign_named_splits(
        df,
        key,
        SplitSizes(allocate_split_sizes, add_split_sizes),
        ["test", "train"],
        strata,
        seed,
    )


def split_each_class(
    df: DataFrame, key: str, label: str, train: float = 0.66, seed: int = SEED
) -> DataFrame:
    """Add a train/test ``split`` using the fraction ``train`` of each class, rounded up so each has training rows."""
    split_sizes = per_stratum_sizes(lambda size: [compute_split_size(size, train)])
    return _assign_named_splits(df, key, split_sizes, ["train", "test"], [label], seed)


def assign_folds(
    df: DataFrame, key: str, folds: int, strata: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold`` column. Fold sizes differ by at most one, both overall and within each stratum."""

    def allocate_fold_sizes(sizes: dict[GroupKey, int]) -> dict[GroupKey, list[int]]:
        # Distribute each stratum's remainder rows round-robin, continuing from where the previous stratum stopped.
        offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
        return {
            group: [
                size // folds + ((fold - offsets[group]) % folds < size % folds)
                for fold in range(folds - 1)
            ]
            for group, size in sizes.items()
        }

    def add_fold_sizes(sizes: DataFrame) -> DataFrame:
        has_extra_row = f"pmod(fold - (size_so_far - size), {folds}) < size % {folds}"
        sizes_sql = f"transform(array_repeat(size DIV {folds}, {folds - 1}), (even, fold) -> even + int({has_extra_row}))"
        return add_running_totals(sizes, ["_key"], ["size"]).withColumn(
            "parts", expr(sizes_sql)
        )

    return assign_splits(
        df, key, SplitSizes(allocate_fold_sizes, add_fold_sizes), "fold", strata, seed
    )


def assign_folds_round_robin(
    df: DataFrame, key: str, folds: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based ``fold`` column, assigned round-robin within each stratum in ascending ``key`` order."""
    numbered = add_row_numbers(df, [key], strata, name="fold")
    return numbered.withColumn("fold", ((col("fold") - 1) % folds).cast("int"))


def assign_repeated_holdouts(
    df: DataFrame, key: str, runs: int, test: float, seed: int = SEED
) -> DataFrame:
    """Add ``test_in``, an array of the 0-based runs in which the row is held out.

    Each run independently samples the fraction ``test`` of the rows, rounded up.
    """
    run_ids = sequence(lit(0), lit(runs - 1))
    exploded = df.select(key, explode(run_ids).alias("_run"))
    bounds = _compute_split_boundaries(
        exploded.select("_run", uniform("holdout", seed, "_run", key).alias("value")),
        ["_run"],
        per_stratum_sizes(lambda size: [compute_split_size(size, test)]),
    )
    thresholds = lit([bounds.get((run,), [1.0])[0] for run in range(runs)])
    return df.withColumn(
        "test_in",
        F.filter(
            run_ids, lambda run: uniform("holdout", seed, run, key) < thresholds[run]
        ),
    )


def audit_stratification(
    df: DataFrame, stratum: str, test_sets: Mapping[str, Column]
) -> DataFrame:
    """Return each stratum's ``rows`` and ``overall_share``, plus its share and percent error in each named test set."""
    test_counts = [
        count_if(condition).alias(name) for name, condition in test_sets.items()
    ]
    counts = materialize(
        df.groupBy(stratum).agg(count("*").alias("rows"), *test_counts)
    )
    totals = counts.agg(
        *(F.sum(name).alias(name) for name in ["rows", *test_sets])
    ).first()
    shares = {
        name: safe_divide(name, lit(totals[name] or 0)) for name in ["rows", *test_sets]
    }
    return counts.select(
        stratum,
        "rows",
        shares["rows"].alias("overall_share"),
        *(shares[name].alias(f"{name}_share") for name in test_sets),
        *(
            (100 * shares[name] / shares["rows"] - 100).alias(f"{name}_error")
            for name in test_sets
        ),
    )
