"""Skew-aware joins between a large fact table and a lookup table that may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    first,
    greatest,
    lit,
    octet_length,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from quern.functions.arrays import collect_in_order
from quern.functions.columns import as_column, with_columns_once
from quern.runtime import materialize, materialize_with_totals, ship_package

BROADCAST_BYTES = 64 * 2**20
HOT_KEYS = 10_000
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with its row count and estimated size in bytes."""

    table: DataFrame
    rows: int
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Materialize ``df`` and record its row count and estimated size."""
        table, totals = materialize_with_totals(df, size=_estimate_row_bytes(df))
        return cls(table, totals["rows"], totals["size"])

    @classmethod
    def listed(cls, table: DataFrame, rows: int) -> Lookup:
        """Wrap a bounded ``create_local_df`` result. It is always broadcast, so its size is not estimated."""
        return cls(table, rows, 0)

    @property
    def small(self) -> bool:
        """Whether the entire lookup table is small enough to broadcast."""
        return self.size <= BROADCAST_BYTES

    def join(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        even_keys: bool = False,
    ) -> DataFrame:
        """Join ``facts`` to the lookup table with an ``inner`` or ``left`` join.

        Tables within ``BROADCAST_BYTES`` are broadcast. For larger tables, only the rows for the ``HOT_KEYS`` most
        frequent join keys are broadcast, so no shuffled key accounts for more than 1 / ``HOT_KEYS`` of the fact rows.
        Set ``even_keys`` to skip hot key detection when the keys are known not to be skewed.
        """
        on = list(on)
        if self.small:
            return facts.join(broadcast(self.table), on, how)
        if even_keys:
            return facts.join(self.table.hint("merge"), on, how)
        key_hash = xxhash64(*on)
        top_key_counts = (
            facts.groupBy(key_hash.alias("_hot"))
            .count()
            .orderBy(desc("count"))
            .limit(HOT_KEYS)
        )
        hot_keys = broadcast(materialize(top_key_counts.select("_hot")))
        is_hot = key_hash == col("_hot")
        hot_lookup = Lookup.of(self.table.join(hot_keys, is_hot, "left_semi"))
        # If even the hot entries are too large to broadcast, rely on AQE to split the skewed join partitions.
        hot_entries = (
            broadcast(hot_lookup.table)
            if hot_lookup.small
            else hot_lookup.table.hint("merge")
        )
        hot_facts = facts.join(hot_keys, is_hot, "left_semi").join(hot_entries, on, how)
        other_facts = facts.join(hot_keys, is_hot, "left_anti").join(
            self.table.hint("merge"), on, how
        )
        return hot_facts.unionByName(other_facts)

    def translate(
        self, df: DataFrame, key: str, array_col: str, name: str, default: object = None
    ) -> DataFrame:
        """Replace ``array_col`` with ``name``, mapping each element from the lookup's first column to its second.

        Preserves order and duplicates. Elements that map to NULL are dropped; unmatched elements become ``default``,
        or stay unchanged if it is None. ``key`` must be unique. Tables within ``BROADCAST_BYTES`` are applied
        map-side; larger ones require exploding, joining and regrouping all elements.
        """
        source_col, target_col = self.table.columns
        if self.small:
            ship_package(df.sparkSession)
            broadcast_dict = self._entries

            @arrow_udf(ArrayType(self.table.schema[target_col].dataType))
            def look_up(arrays: pa.Array) -> pa.Array:
                return broadcast_dict.value.translate(arrays, default)

            return (
                with_columns_once(df, {"_new": look_up(array_col)})
                .drop(array_col)
                .withColumnRenamed("_new", name)
            )

        payload = struct(
            lit(0).alias("_"), *map(as_column, df.drop(key, array_col).columns)
        )
        # Attach the other columns to the first element only; this also preserves rows with empty arrays.
        zipped = arrays_zip(
            coalesce(array_col, array()).alias("element"), array(payload).alias("row")
        )
        exploded = df.select(
            key, posexplode(zipped).alias("_position", "_entry")
        ).select(
            key,
            "_position",
            col("_entry.row").alias("_row"),
            col("_entry.element").alias(source_col),
        )
        joined = replace(self, table=self.table.withColumn("_listed", lit(True))).join(
            exploded, [source_col], "left"
        )
        fallback = (
            col(source_col)
            if default is None
            else when(col(source_col).isNotNull(), default)
        )
        values = collect_in_order(
            "_position", when(col("_listed"), col(target_col)).otherwise(fallback)
        )
        regrouped = joined.groupBy(key).agg(
            first("_row", True).alias("_row"), values.alias(name)
        )
        return regrouped.select(key, "_row.*", name).drop("_")

    @cached_property
    def _entries(self) -> Broadcast:
        columns = (column.combine_chunks() for column in self.table.toArrow().columns)
        return self.table.sparkSession.sparkContext.broadcast(_BroadcastDict(*columns))


@dataclass(frozen=True)
class _BroadcastDict:
    """A broadcast key-value mapping whose index is built once per worker."""

    sources: pa.Array
    results: pa.Array

    def translate(self, arrays: pa.ListArray, default: object) -> pa.ListArray:
        elements = arrays.flatten()
        encoded = elements.dictionary_encode()
        positions = self._index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        match_indices = pa.array(positions, mask=positions < 0).take(encoded.indices)
        fallback = (
            elements if default is None else pa.scalar(default, self.results.type)
        )
        values = pc.if_else(
            match_indices.is_valid(), self.results.take(match_indices), fallback
        )
        valid_mask = pc.and_(values.is_valid(), elements.is_valid())
        lengths = np.bincount(
            arrays.value_parent_indices().filter(valid_mask), minlength=len(arrays)
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *lengths], dtype=np.int32), values.filter(valid_mask)
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.sources.to_numpy(zero_copy_only=False))


def _estimate_row_bytes(df: DataFrame) -> Column:
    size = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size += coalesce(octet_length(as_column(name)), lit(0))
        elif (
            "string" in dtype
            or "binary" in dtype
            or dtype.count("array") > 1
            or dtype.startswith("struct")
        ):
            size += coalesce(octet_length(to_json(as_column(name))), lit(0))
        elif dtype.startswith(("array", "map")):
            size += greatest(F.size(as_column(name)), lit(0)).cast("long") * (
                32 if "," in dtype else 8
            )
    return size
