"""A table packed into NumPy blocks, for iterative models that make many passes over the data.

Rows are hash-partitioned by key into blocks of bounded size, so the blocks and any model fitted on them depend only
on the data, not on its storage layout or the cluster size. Each pass is one Spark job.

Block aggregation is the only place where this library uses RDDs, as MLlib's optimizers do: training repeats the
same pass hundreds of times and gains nothing from having the query optimizer replan it.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, cached_property, partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quern.runtime import materialize, ship_package, get_parallelism

BLOCK_CELLS = 4_000_000
SMALL_BLOCK_ROWS = 400
SMALL_TABLE_BLOCKS = 8
# Use one task per block up to this many blocks; above it, tasks process multiple blocks.
SINGLE_BLOCK_TASKS = 4096
BLOCKS_PER_TASK = 16
FAN_IN = 8

Columns = Mapping[str, Any]

_PAYLOAD_SCHEMA = StructType().add("block", "integer").add("payload", "binary")


@dataclass(frozen=True)
class BlockTable:
    """Serialized blocks in shared storage. ``table`` has one ``(block, payload)`` row per block."""

    table: DataFrame
    rows: int

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        key: str,
        rows: int,
        cells_per_row: float,
        build_block: Callable[[pa.Table], Any],
    ) -> BlockTable:
        """Pack ``df``, which has ``rows`` rows of about ``cells_per_row`` values, calling ``build_block`` per block.

        ``build_block`` receives rows in a deterministic pseudorandom order, with each key's hash in ``row_hash``.
        """
        if not rows:
            raise ValueError("There are no rows to learn from.")
        min_parallel_blocks = min(
            SMALL_TABLE_BLOCKS, math.ceil(rows / SMALL_BLOCK_ROWS)
        )
        num_blocks = max(
            min_parallel_blocks, math.ceil(rows * cells_per_row / BLOCK_CELLS)
        )
        num_partitions = max(
            min(num_blocks, SINGLE_BLOCK_TASKS), num_blocks // BLOCKS_PER_TASK
        )
        if _summed_in_runs(df, num_partitions):
            num_partitions = FAN_IN * math.ceil(num_partitions / FAN_IN)

        def pack_block(group_key: tuple, table: pa.Table) -> pa.Table:
            return _payload_table(
                group_key[0].as_py(), build_block(table.sort_by("row_hash"))
            )

        ship_package(df.sparkSession)
        hashed_df = df.withColumns(
            {
                "row_hash": xxhash64(key),
                "block": pmod(xxhash64(key), num_blocks).cast("int"),
            }
        )
        packed_df = (
            hashed_df.repartitionById(num_partitions, "block")
            .groupBy("block")
            .applyInArrow(pack_block, _PAYLOAD_SCHEMA)
        )
        return cls(materialize(packed_df), rows)

    @cached_property
    def _run_length(self) -> int:
        """The number of partitions coalesced per ``sum`` task, since task startup can cost more than processing a block."""
        return (
            FAN_IN
            if self._partitions % FAN_IN == 0
            and _summed_in_runs(self.table, self._partitions)
            else 1
        )

    @cached_property
    def _partitions(self) -> int:
        return self.table.rdd.getNumPartitions()

    @cached_property
    def _contents(self) -> RDD:
        indexed_df = _with_partition_id(self.table)
        return _deserialize_payloads(
            indexed_df.coalesce(self._partitions // FAN_IN)
            if self._run_length > 1
            else indexed_df
        )

    @contextmanager
    def pinned(self) -> Iterator[BlockTable]:
        """Persist the blocks on the executors for repeated ``sum`` calls within the context. Lost blocks are re-read."""
        if self._contents.is_cached:
            yield self
            return
        self._contents.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield self
        finally:
            self._contents.unpersist()

    def map(self, func: Callable[[Any], Any]) -> BlockTable:
        """Lazily apply ``func`` to each block."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block in _unpack(batches):
                yield from _payload_table(block_id, func(block)).to_batches()

        return BlockTable(
            self.table.mapInArrow(map_partition, _PAYLOAD_SCHEMA), self.rows
        )

    def stored(self) -> BlockTable:
        """Materialize the blocks to shared storage."""
        return BlockTable(materialize(self.table), self.rows)

    def sum(self, func: Callable[[Any], Any]) -> Any:
        """Sum ``func(block)`` over all blocks. Tuples, lists and dicts are added element-wise."""
        return _tree_sum(self._contents.mapValues(func), self._run_length)

    def emit(
        self, func: Callable[[Any], Iterable[Columns]], schema: StructType | str
    ) -> DataFrame:
        """Build a DataFrame from the columns that ``func(block)`` yields for each block."""
        arrow_schema = _as_arrow_schema(schema)

        def emit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, block in _unpack(batches):
                for columns in func(block):
                    yield from pa.table(dict(columns), arrow_schema).to_batches()

        return self.table.mapInArrow(emit_partition, schema)

    def regroup(
        self,
        map_func: Callable[[Any], Iterable[tuple[int, Any]]],
        num_groups: int,
        reduce_func: Callable[[int, list], Iterable[Columns]],
        schema: StructType | str,
    ) -> DataFrame:
        """Shuffle parts of blocks by group id and emit ``reduce_func(group_id, parts)`` for each group.

        ``map_func(block)`` yields ``(group_id, part)`` pairs. The caller must ensure that each group fits in one task.
        """
        arrow_schema = _as_arrow_schema(schema)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block in _unpack(batches):
                for group_id, part in map_func(block):
                    keyed_part = _payload_table(block_id, part).append_column(
                        "group", pa.array([group_id], pa.int32())
                    )
                    yield from keyed_part.to_batches()

        def reduce_group(group_key: tuple, table: pa.Table) -> pa.Table:
            parts = [part for _, part in _unpack(table.sort_by("block").to_batches())]
            results = [
                pa.table(dict(columns), arrow_schema)
                for columns in reduce_func(group_key[0].as_py(), parts)
            ]
            return pa.concat_tables([arrow_schema.empty_table(), *results])

        num_partitions = max(
            min(num_groups, 16 * get_parallelism(self.table.sparkSession)),
            num_groups // BLOCKS_PER_TASK,
            1,
        )
        parts_df = self.table.mapInArrow(
            map_partition, StructType(list(_PAYLOAD_SCHEMA)).add("group", "integer")
        )
        return (
            parts_df.repartitionById(num_partitions, "group")
            .groupBy("group")
            .applyInArrow(reduce_group, schema)
        )


def sum_over_batches(df: DataFrame, func: Callable[[pa.RecordBatch], Any]) -> Any:
    """Like ``BlockTable.sum``, but for a single pass over an unpacked DataFrame. Returns None if it is empty."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _payload_table(
            0, reduce(_add, map(func, filter(len, batches)), None)
        ).to_batches()

    ship_package(df.sparkSession)
    return _tree_sum(
        _deserialize_payloads(
            _with_partition_id(df.mapInArrow(sum_partition, _PAYLOAD_SCHEMA))
        )
    )


def _payload_table(number: int, content: Any) -> pa.Table:
    return pa.table(
        {
            "block": pa.array([number], pa.int32()),
            "payload": [pickle.dumps(content, protocol=5)],
        }
    )


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Any]]:
    for batch in batches:
        for block_id, payload in zip(batch["block"], batch["payload"]):
            yield block_id.as_py(), pickle.loads(payload.as_buffer())


def _summed_in_runs(df: DataFrame, num_partitions: int) -> bool:
    return num_partitions >= FAN_IN * df.sparkSession.sparkContext.defaultParallelism


def _with_partition_id(payloads_df: DataFrame) -> DataFrame:
    return payloads_df.select(spark_partition_id().alias("partition"), "payload")


def _deserialize_payloads(numbered: DataFrame) -> RDD:
    return numbered.rdd.map(lambda row: (row.partition, pickle.loads(row.payload)))


def _as_arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _add(a: Any, b: Any) -> Any:
    if a is None or b is None:
        return b if a is None else a
    if isinstance(a, dict):
        return {key: _add(a.get(key), b.get(key)) for key in a | b}
    if type(a) in (tuple, list):
        return [_add(x, y) for x, y in zip(a, b, strict=True)]
    return a + b


def _parent_index(children: int, numbered: tuple[int, Any]) -> int:
    return numbered[0] // children


def _sum_siblings(
    numbered: Iterable[tuple[int, Any]], children: int
) -> Iterator[tuple[int, Any]]:
    for parent, siblings in groupby(numbered, partial(_parent_index, children)):
        yield parent, reduce(_add, (value for _, value in siblings))


def _sum_in_order(numbered: Iterable[tuple[int, Any]]) -> Any:
    sums = sorted(numbered, key=itemgetter(0))
    while len(sums) > 1:
        sums = list(_sum_siblings(sums, FAN_IN))
    return sums[0][1] if sums else None


def _sum_in_task(terms: Iterable[tuple[int, Any]]) -> Iterator[tuple[int, Any]]:
    """Sum each partition, then pre-aggregate runs of consecutive siblings that start at their parent's first child."""
    start_id = next_id = total = None
    for partition_id, partition_sum in _sum_siblings(terms, 1):
        if partition_id == next_id and start_id == partition_id - partition_id % FAN_IN:
            total = _add(total, partition_sum)
        else:
            if start_id is not None:
                yield start_id, total
            start_id, total = partition_id, partition_sum
        next_id = partition_id + 1
    if start_id is not None:
        yield start_id, total
    if TaskContext.get():
        _freeze_worker_gc()


@cache
def _freeze_worker_gc() -> None:
    """Freeze live objects so that the garbage collection a worker runs after every task skips loaded libraries."""
    gc.collect()
    gc.freeze()


def _tree_sum(terms: RDD, partitions_per_task: int = 1) -> Any:
    """Tree-reduce ``terms``, at most ``FAN_IN`` task results at a time, in a fixed order for reproducible rounding.

    The order follows the partition ids in ``terms``, not the tasks, which each cover ``partitions_per_task`` partitions.
    """
    sums = terms.mapPartitions(_sum_in_task)
    num_children = FAN_IN * partitions_per_task
    while sums.getNumPartitions() > FAN_IN:
        num_parents = math.ceil(sums.getNumPartitions() / FAN_IN)
        sums = sums.groupBy(
            partial(_parent_index, num_children), num_parents
        ).mapValues(_sum_in_order)
        num_children = FAN_IN
    return _sum_in_order(sums.collect())
