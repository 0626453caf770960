"""Operators for joining, aligning and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from quern.functions.columns import number_sql, quote_identifier
from quern.runtime import create_local_df, union_all


def full_outer_join(
    left: DataFrame, right: DataFrame, join_key: str | list[str]
) -> DataFrame:
    """Full outer join two DataFrames, adding ``in_left`` and ``in_right`` flags for the sides that contain the key."""
    joined_df = left.withColumn("in_left", lit(True)).join(
        right.withColumn("in_right", lit(True)), join_key, "full"
    )
    return joined_df.fillna(False, ["in_left", "in_right"])


def semi_join(df: DataFrame, other: DataFrame, join_key: str | list[str]) -> DataFrame:
    """Return the rows whose join key has a match in ``other``."""
    return df.join(other, join_key, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, join_key: str | list[str]) -> DataFrame:
    """Return the rows whose join key has no match in ``other``."""
    return df.join(other, join_key, "left_anti")


def combine_aligned(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    operations: Mapping[str, Callable[[Column, Column], Column]],
) -> DataFrame:
    """Join two DataFrames and apply each operation to their common columns, producing ``<column>_<operation>``.

    A key present on only one side yields NULL: missing rows are not treated as zero.
    """
    common_cols = [
        name for name in left.columns if name in right.columns and name not in join_keys
    ]
    result_cols = (
        operation(
            col(f"a.{quote_identifier(name)}"), col(f"b.{quote_identifier(name)}")
        ).alias(f"{name}_{suffix}")
        for name in common_cols
        for suffix, operation in operations.items()
    )
    return (
        left.alias("a")
        .join(right.alias("b"), join_keys, "full")
        .select(*join_keys, *result_cols)
    )


def complete_grid(summary_df: DataFrame, **levels: Sequence) -> DataFrame:
    """Reindex a summary to one row per combination of the given key values, filling missing combinations with NULL."""
    grid_df = create_local_df(
        summary_df.sparkSession,
        product(*levels.values()),
        summary_df.select(*levels).schema,
    )
    return grid_df.join(summary_df, list(levels), "left")


def union_tagged(dfs: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, recording each row's source in ``tag_col``."""
    return union_all(
        df.select(lit(source).alias(tag_col), "*") for source, df in dfs.items()
    )


def melt_numbers(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into one ``(column_name, value)`` row per cell, with NULL for missing values."""
    id_cols = [quote_identifier(name) for name in id_cols]
    numeric_df = df.selectExpr(
        *id_cols,
        *(f"{number_sql(name)} AS {quote_identifier(name)}" for name in columns),
    )
    return numeric_df.unpivot(
        id_cols, [quote_identifier(name) for name in columns], "column_name", "value"
    )


def melt_text(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into one ``(column_name, value)`` row per cell, casting every value to string."""
    id_cols = [quote_identifier(name) for name in id_cols]
    string_df = df.selectExpr(
        *id_cols,
        *(
            f"CAST({quote_identifier(name)} AS STRING) AS {quote_identifier(name)}"
            for name in columns
        ),
    )
    return string_df.unpivot(
        id_cols, [quote_identifier(name) for name in columns], "column_name", "value"
    )


def summarize_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Aggregate numeric columns in a single scan, returning one row per group and ``column_name``.

    In each SQL aggregate, ``{0}`` is a placeholder for the numeric column. Aggregation runs on the wide table and only
    the result is unpivoted, so a column with no values still gets a row.
    """
    summary_structs = (
        struct(
            lit(name).alias("column_name"),
            *(
                expr(f"{template.format(number_sql(name))} AS {alias}")
                for alias, template in aggregates.items()
            ),
        )
        for name in columns
    )
    return (
        df.groupBy(*by)
        .agg(array(*summary_structs).alias("_rows"))
        .select(*by, inline("_rows"))
    )


def count_map(
    df: DataFrame, key: str, item_col: str, output_col: str = "counts"
) -> DataFrame:
    """For each key, build a map from each non-null item to its row count, with entries sorted by item."""
    counts_df = df.filter(col(item_col).isNotNull()).groupBy(key, item_col).count()
    entries = sort_array(collect_list(struct(item_col, "count")))
    return counts_df.groupBy(key).agg(map_from_entries(entries).alias(output_col))
