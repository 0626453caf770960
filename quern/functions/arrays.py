"""Dense and sparse vectors stored in array columns. Indices are zero-based.

A sparse vector is an array of ``(position, value)`` entries, sorted by position.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    from_json,
    get,
    greatest,
    lit,
    map_entries,
    map_from_entries,
    map_zip_with,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from quern.functions.columns import ColumnOrName, as_column


def gather(array: ColumnOrName, indices: Iterable[int]) -> Column:
    """Return the elements at ``indices``, in the given order."""
    array = as_column(array)
    return F.array(*(get(array, index) for index in indices))


def argmax(array: ColumnOrName) -> Column:
    """Return the index of the first occurrence of the maximum."""
    array = as_column(array)
    return (array_position(array, array_max(array)) - 1).cast("int")


def array_sum(array: ColumnOrName, dtype: str = "double") -> Column:
    """Sum the elements using an accumulator of SQL type ``dtype``."""
    return aggregate(as_column(array), lit(0).cast(dtype), lambda acc, x: acc + x)


def array_mean(array: ColumnOrName) -> Column:
    """Return the mean of the non-null elements, or NULL if there are none."""
    non_null = array_compact(as_column(array))
    return try_divide(array_sum(non_null), F.size(non_null))


def fill_with_mean(array: ColumnOrName) -> Column:
    """Impute null elements with the mean of the non-null elements."""
    array = as_column(array)
    return zip_with(
        array,
        array_repeat(array_mean(array), F.size(array)),
        lambda x, mean: coalesce(x, mean),
    )


def dot(left: ColumnOrName, right: ColumnOrName, dtype: str = "double") -> Column:
    """Compute the dot product in the SQL type ``dtype``."""
    return array_sum(
        zip_with(as_column(left), as_column(right), lambda a, b: a.cast(dtype) * b),
        dtype,
    )


def top_n_distinct(array: ColumnOrName, n: int) -> Column:
    """Return up to ``n`` of the largest distinct elements, in descending order."""
    return F.slice(sort_array(array_distinct(as_column(array)), asc=False), 1, n)


def pad_or_truncate(array: ColumnOrName, length: int, pad_value: Column) -> Column:
    """Resize an array to ``length`` elements by truncating on the left or padding on the right."""
    array = as_column(array)
    slice_start = greatest(F.size(array) - length, lit(0)) + 1
    return F.slice(concat(array, array_repeat(pad_value, length)), slice_start, length)


def collect_in_order(position: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate a group's non-null values into an array ordered by ``position``."""
    value = as_column(value)
    entry = when(
        value.isNotNull(),
        struct(as_column(position).alias("position"), value.alias("value")),
    )
    return sort_array(collect_list(entry))["value"]


def collect_sparse(position: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate a group's rows into a sparse vector, skipping rows with a NULL position."""
    position = as_column(position).cast("int")
    entry = struct(
        position.alias("position"), as_column(value).cast("double").alias("value")
    )
    return sort_array(collect_list(when(position.isNotNull(), entry)))


def is_sparse(df: DataFrame, column: str) -> bool:
    """Return whether an array column holds sparse vectors."""
    return isinstance(df.schema[column].dataType.elementType, StructType)


def interpolate(
    start: Column, end: Column, weight: Column, sparse: bool = False
) -> Column:
    """Linearly interpolate between two vectors: ``start + weight * (end - start)``."""
    if not sparse:
        return zip_with(start, end, lambda a, b: a + weight * (b - a))
    merged = map_zip_with(
        map_from_entries(start),
        map_from_entries(end),
        lambda _, a, b: (1 - weight) * coalesce(a, lit(0.0))
        + weight * coalesce(b, lit(0.0)),
    )
    return sort_array(map_entries(merged)).cast(
        "array<struct<position: int, value: double>>"
    )


def sparse_to_vector(entries: ColumnOrName, size: int) -> Column:
    """Convert a sparse vector to a ``pyspark.ml`` vector via JSON, since Spark has no direct cast."""
    entries = as_column(entries)
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries["position"].alias("indices"),
        entries["value"].alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector_struct.alias("vector"))), schema)["vector"]
