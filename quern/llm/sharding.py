"""Sharding by consistent hashing with bounded loads, using only DataFrame operations.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads" (2018).
"""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    floor,
    from_json,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

from quern.functions.columns import ColumnOrName, as_column
from quern.functions.draws import SEED, row_hash
from quern.operators.lookup import Lookup
from quern.operators.ordering import add_row_numbers
from quern.runtime import materialize

_ALLOCATIONS_SCHEMA = (
    "array<struct<lane: int, first: long, last: long, shard: int, first_slot: long>>"
)


def assign_shards(
    df: DataFrame,
    key: ColumnOrName,
    num_shards: int,
    order_by: ColumnOrName | None = None,
    slack: float = 0.0,
    virtual_nodes: int = 256,
    seed: int = SEED,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` in it, both zero-based. Pass only the columns you need.

    A row goes to the first virtual node clockwise from its hashed ``key`` whose shard has spare capacity. A shard
    holds at most ``1 + slack`` times the mean row count; with no slack, shard sizes differ by at most one. Adding a
    shard moves few rows beyond those assigned to the new shard.

    Duplicate keys are assigned first, so their rows are co-located unless they overflow the shard, as a hot key with
    a third of the rows will. Such rows are split in ``order_by`` order, with ties broken arbitrarily. NULL is treated
    as a regular key, duplicate rows each get a slot, empty input returns no rows, and existing ``shard`` or ``slot``
    columns are replaced. Only row counts per ring segment are collected to the driver.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Expected at least one shard and one virtual node, and no negative slack."
        )
    spark = df.sparkSession
    points, node_shards = _build_hash_ring(spark, num_shards, virtual_nodes, seed)
    data_columns = df.drop("shard", "slot").columns
    hashed = df.select(
        struct(*map(as_column, df.columns)).alias("row"),
        row_hash("ring key", seed, key).alias("point"),
        (lit(0) if order_by is None else as_column(order_by)).alias("turn"),
    )
    hashed = materialize(hashed)

    # Each ring segment has two buckets (lanes): duplicate keys and unique keys. Number each lane's rows in ring order.
    dup_keys = Lookup.of(hashed.groupBy("point").count().filter("count > 1"))
    lane = _find_ring_successor(col("point"), points) + when(
        col("count").isNull(), len(points)
    ).otherwise(0)
    numbered = add_row_numbers(
        dup_keys.join(hashed, ["point"], "left").withColumn("lane", lane),
        ["point", "turn"],
        ["lane"],
    )
    lane_counts = dict(numbered.groupBy("lane").count().collect())

    allocations = list(
        _allocate_clockwise(
            lane_counts,
            node_shards,
            _shard_capacities(sum(lane_counts.values()), num_shards, slack),
        )
    )
    allocations_df = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(allocations)), _ALLOCATIONS_SCHEMA))
    )
    assigned = numbered.join(broadcast(allocations_df), "lane").filter(
        "position BETWEEN first AND last"
    )
    slot = col("first_slot") + col("position") - col("first")
    return assigned.select(
        *(col("row")[name].alias(name) for name in data_columns),
        "shard",
        slot.alias("slot"),
    )


def _build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int, seed: int
) -> tuple[Sequence[int], Sequence[int]]:
    """Return the sorted virtual node hashes and the shard of each. A shard's hashes do not depend on other shards."""
    node = col("id")
    nodes = spark.range(num_shards * virtual_nodes).select(
        row_hash("ring node", seed, node), floor(node / virtual_nodes)
    )
    return tuple(zip(*sorted(nodes.collect())))


def _find_ring_successor(point: Column, points: Sequence[int]) -> Column:
    """Binary search for the index of the first node at or after ``point``, wrapping around at the end of the ring."""
    ring = from_json(lit(json.dumps(points)), "array<long>")
    strides = array(
        *(lit(1 << power) for power in reversed(range(len(points).bit_length())))
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            try_element_at(ring, index + stride) < point, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance) % len(points)


def _shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    total_capacity = num_rows + math.floor(num_rows * slack)
    return [
        total_capacity // num_shards + (shard < total_capacity % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_clockwise(
    lane_counts: Mapping[int, int],
    node_shards: Sequence[int],
    capacities: Sequence[int],
) -> Iterator[dict]:
    """Allocate each lane's row ranges to shards. Within a tier, all lanes try their own node before any overflow."""
    loads = [0] * len(capacities)
    for tier in (0, 1):
        queue = deque(
            (lane, lane, 1)
            for lane in sorted(lane_counts)
            if lane // len(node_shards) == tier
        )
        while queue:
            lane, node, first = queue.popleft()
            shard = node_shards[node % len(node_shards)]
            num_assigned = min(
                lane_counts[lane] - first + 1, capacities[shard] - loads[shard]
            )
            last = first + num_assigned - 1
            if num_assigned:
                yield {
                    "lane": lane,
                    "first": first,
                    "last": last,
                    "shard": shard,
                    "first_slot": loads[shard],
                }
                loads[shard] += num_assigned
            if last < lane_counts[lane]:
                queue.append((lane, node + 1, last + 1))
