"""Apply user-defined Python functions to a DataFrame, for logic that column expressions cannot express.

Rows are sent to Python in Arrow batches. Select only the required columns first, and prefer built-in functions.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quern.runtime import ship_package

OUTPUT_BATCH_ROWS = 10_000
MAX_COMBINER_KEYS = 100_000

_Transform = Callable[[Iterator[tuple]], Iterator[tuple]]


@dataclass(frozen=True)
class Reducer:
    """A three-step aggregation that supports map-side combining and never buffers all rows for a key.

    ``start`` creates a state from one row's values, ``merge`` combines two states and must be associative and
    commutative, and ``finish`` converts the final state into a tuple matching ``schema``.
    """

    start: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    schema: str


def apply_rows(
    df: DataFrame,
    func: Callable[..., tuple | None],
    input_columns: Sequence[str],
    schema: str,
) -> DataFrame:
    """Append the ``schema`` columns by calling ``func`` on each row's ``input_columns``; None sets them all to NULL."""
    return_type = StructType.fromDDL(schema)
    arrow_type = pa.struct(list(to_arrow_schema(return_type)))

    @arrow_udf(return_type)
    def apply_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                func(*values)
                for values in zip(*(column.to_pylist() for column in columns))
            ],
            arrow_type,
        )

    ship_package(df.sparkSession)
    return (
        df.withColumn("_result", apply_batch(*input_columns))
        .select("*", "_result.*")
        .drop("_result")
    )


def flat_map_rows(
    df: DataFrame, mapper: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``mapper`` with each row's values to produce zero or more rows matching ``schema``."""
    return _map_partitions(df, _make_flat_mapper(mapper), StructType.fromDDL(schema))


def reduce_by_key(df: DataFrame, by: Sequence[str], reducer: Reducer) -> DataFrame:
    """Aggregate the non-key columns with ``reducer``, returning one row per group with its keys and result."""
    return _combine_and_reduce(df, df.schema, iter, by, reducer)


def map_reduce(
    df: DataFrame,
    mapper: Callable[..., Iterable[tuple]],
    schema: str,
    by: Sequence[str],
    reducer: Reducer,
) -> DataFrame:
    """Apply ``flat_map_rows`` then ``reduce_by_key``, combining the mapped rows before they leave the Python worker."""
    return _combine_and_reduce(
        df, StructType.fromDDL(schema), _make_flat_mapper(mapper), by, reducer
    )


def _make_flat_mapper(mapper: Callable[..., Iterable[tuple]]) -> _Transform:
    return lambda rows: (result for row in rows for result in mapper(*row))


def _combine_and_reduce(
    df: DataFrame,
    mapped_schema: StructType,
    map_rows: _Transform,
    by: Sequence[str],
    reducer: Reducer,
) -> DataFrame:
    num_key_cols = len(by)
    key_indices = [mapped_schema.names.index(name) for name in by]
    value_indices = [i for i in range(len(mapped_schema)) if i not in key_indices]

    def combine_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        states: dict[tuple, Any] = {}
        for record in map_rows(rows):
            get_field = record.__getitem__
            key = tuple(map(get_field, key_indices))
            state = reducer.start(*map(get_field, value_indices))
            states[key] = reducer.merge(states[key], state) if key in states else state
            if len(states) >= MAX_COMBINER_KEYS:
                yield from _flush_states(states)
        yield from _flush_states(states)

    def reduce_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:num_key_cols]):
            yield *key, *reducer.finish(
                reduce(
                    reducer.merge, (pickle.loads(row[num_key_cols]) for row in group)
                )
            )

    key_fields = [mapped_schema.toNullable()[name] for name in by]
    partial_states = _map_partitions(
        df, combine_partition, StructType(list(key_fields)).add("_state", "binary")
    )
    output_schema = StructType(key_fields + StructType.fromDDL(reducer.schema).fields)
    return _map_partitions(
        partial_states.repartition(*by).sortWithinPartitions(*by),
        reduce_partition,
        output_schema,
    )


def _flush_states(states: dict[tuple, Any]) -> Iterator[tuple]:
    while states:
        key, state = states.popitem()
        yield *key, pickle.dumps(state)


def _map_partitions(
    df: DataFrame, transform: _Transform, schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch))
        )
        while rows := list(islice(results, OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows, strict=True)],
                schema=arrow_schema,
            )

    ship_package(df.sparkSession)
    return df.mapInArrow(transform_batches, schema)
