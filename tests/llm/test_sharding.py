"""Tests for shard assignment using consistent hashing with bounded loads."""

import bisect
import zlib

import pytest
from pyspark.sql.functions import expr, lit

from quern.functions.draws import SEED, row_hash
from quern.llm import jobs
from quern.llm.sharding import assign_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    read_texts,
    with_conflicting_columns,
    write_documents,
)
from tests.support import to_indexed_pandas


def assert_shards_balanced_and_contiguous(result, num_shards: int) -> None:
    counts = result.shard.value_counts().reindex(range(num_shards), fill_value=0)
    assert counts.sum() == len(result) and counts.max() - counts.min() <= 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result.slot.groupby(result.shard)
    )


@pytest.mark.parametrize("texts", ["tables", EDGE_CASE_TEXTS[1:], []])
def test_job_balances_shards_and_colocates_duplicates(spark, tables, tmp_path, texts):
    data_dir = tables if texts == "tables" else write_documents(tmp_path, texts)
    result = to_indexed_pandas(jobs.shard_assignment(spark, data_dir), "doc_id")
    encoded_texts = [text.encode() for _, text in sorted(read_texts(data_dir).items())]
    assert result["size"].tolist() == [len(text) + 1 for text in encoded_texts]
    assert result.text_crc32.tolist() == list(map(zlib.crc32, encoded_texts))
    assert (result.law == "rows").all() and result.grown_shard.isna().all()
    assert_shards_balanced_and_contiguous(result, 16)
    assert (result.groupby("text_crc32").shard.nunique() == 1).all()


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_ring_traversal_skips_only_full_shards(spark, slack):
    keys = spark.range(3_000).withColumn("at", row_hash("ring key", SEED, "id"))
    result = to_indexed_pandas(
        assign_shards(keys, "id", 7, slack=slack, virtual_nodes=3)
    )
    ring = sorted(
        spark.range(21)
        .select(row_hash("ring node", SEED, "id"), expr("id DIV 3"))
        .collect()
    )
    loads = result.shard.value_counts()
    capacity = 3_000 * (1 + slack) / 7
    assert loads.max() < capacity + 1
    num_skipped = 0
    for key_hash, shard in zip(result["at"], result.shard):
        node = bisect.bisect_left(ring, (key_hash,))
        while (owner := ring[node % 21][1]) != shard:
            assert loads[owner] > capacity - 1
            node, num_skipped = node + 1, num_skipped + 1
    assert num_skipped


def test_adding_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    keys = spark.range(20_000)
    baseline, repartitioned, scaled_out = (
        to_indexed_pandas(assign_shards(df, "id", num_shards), "id")
        for df, num_shards in ((keys, 16), (keys.repartition(3), 16), (keys, 17))
    )
    assert baseline.equals(repartitioned)
    assert (baseline.shard != scaled_out.shard).mean() < 2 / 17


def test_hot_key_spans_multiple_shards_and_null_rows_are_assigned(spark):
    texts = [
        (doc_id, "hot" if doc_id % 3 == 0 else str(doc_id)) for doc_id in range(900)
    ] + [(None, None)] * 100
    docs = with_conflicting_columns(documents(spark, texts)).withColumn(
        "shard", lit("old")
    )
    assigned_df = assign_shards(docs, "text", 8, order_by="doc_id")
    result = to_indexed_pandas(assigned_df)
    assert len(result) == 1_000 and result.query("text == 'hot'").shard.nunique() >= 3
    assert_shards_balanced_and_contiguous(result, 8)
    assert_conflicting_columns_preserved(assigned_df)
