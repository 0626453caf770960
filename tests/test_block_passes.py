"""Tests for block aggregation when blocks far outnumber cores."""

import numpy as np
import pytest
from pyspark import TaskContext

from quern.models import blocks


def test_coalesced_block_sum_is_identical_to_one_task_per_block(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    num_rows = 30 * (blocks.FAN_IN * num_cores + 3)
    monkeypatch.setattr(blocks, "BLOCK_CELLS", 30)
    block_table = blocks.BlockTable.pack(
        spark.range(num_rows), "id", num_rows, 1, lambda table: table["id"].to_numpy()
    )

    def compute_partial(ids: np.ndarray) -> tuple:
        return {TaskContext.get().partitionId(): len(ids)}, np.random.default_rng(
            ids
        ).normal(size=50)

    rows_per_task, coalesced_total = block_table.sum(compute_partial)
    assert (
        len(rows_per_task) == num_cores + 1 and sum(rows_per_task.values()) == num_rows
    )

    monkeypatch.setattr(blocks, "_summed_in_runs", lambda *_: False)
    rows_per_task, uncoalesced_total = blocks.BlockTable(
        block_table.table, num_rows
    ).sum(compute_partial)
    assert len(rows_per_task) == num_rows // 30 and np.array_equal(
        coalesced_total, uncoalesced_total
    )


@pytest.mark.parametrize("order", [np.arange(100), np.arange(100) * 3 % 100])
def test_sum_is_independent_of_partition_to_task_assignment(order):
    terms = np.random.default_rng(0).normal(size=(100, 50))
    partial_sums = [
        partial
        for partition_ids in np.array_split(order, 9)
        for partial in blocks._sum_in_task(zip(partition_ids, terms[partition_ids]))
    ]
    assert np.array_equal(
        blocks._sum_in_order(partial_sums), blocks._sum_in_order(enumerate(terms))
    )
