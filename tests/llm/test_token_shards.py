"""Tests for the Feistel permutation and the on-disk contents of token shards."""

import hashlib
from pathlib import Path

import numpy as np
import pytest

from quern.llm import jobs
from quern.llm.feistel import FeistelPermutation
from quern.llm.token_shards import Manifest, read_token_shards, write_token_shards
from quern.operators import lookup
from quern.runtime import create_local_df
from tests.llm.corpora import read_texts, with_conflicting_columns
from tests.support import to_indexed_pandas, rows


def read_shard_bytes(shard_dir: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*.bin"))]


def make_tokens_df(spark, docs):
    packed_rows = [
        (doc_id, None if token_ids is None else np.array(token_ids, "<u4").tobytes())
        for doc_id, token_ids in docs
    ]
    return create_local_df(spark, packed_rows, "doc_id BIGINT, tokens BINARY")


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1_000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=7)
    positions = np.arange(size)
    assert (np.sort(permutation.forward(positions)) == positions).all()
    assert (permutation.backward(permutation.forward(positions)) == positions).all()


def test_permutation_depends_on_seed_and_supports_large_sizes():
    positions = np.arange(10_000)
    orderings = [
        positions,
        *(FeistelPermutation(10_000, seed).forward(positions) for seed in (1, 2)),
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.05
    permutation = FeistelPermutation(10**15, seed=1)
    assert (
        permutation.forward(positions).max() < 10**15
        and (permutation.backward(permutation.forward(positions)) == positions).all()
    )


def test_shards_contain_all_document_tokens(spark, tables, tmp_path, rank_library):
    shard_dir = tmp_path / "with space"
    shard_index = to_indexed_pandas(
        jobs.training_shards(
            spark, tables, str(shard_dir), sequence_length=512, shard_sequences=100
        ),
        "slot",
    )
    texts = [text for _, text in sorted(read_texts(tables).items())]
    expected = [
        token
        for text in texts
        for token in [*rank_library.encode_ordinary(text), 50_256]
    ]
    shards = read_shard_bytes(shard_dir)
    assert {len(shard) for shard in shards[:-1]} == {100 * 512 * 2}
    sequences = np.frombuffer(b"".join(shards), "<u2").reshape(-1, 512)
    token_stream = sequences[np.argsort(shard_index.sequence)].ravel().tolist()
    assert token_stream == expected + [50_256] * (-len(expected) % 512)
    assert shard_index.index.tolist() == list(
        range(len(sequences))
    ) and shard_index.n_tokens.sum() == len(expected)
    for row in shard_index.itertuples():
        assert (
            hashlib.sha256(shards[row.shard][row.byte_offset :][:1_024]).hexdigest()
            == row.tokens_sha256
        )


def test_edge_case_shards_are_plan_independent_and_reads_are_resumable(
    spark, tmp_path, monkeypatch
):
    docs = [
        (3, list(range(70_000, 70_050))),
        (1, []),
        (None, [5]),
        (2, None),
        *[(4, [8, 9])] * 30,
    ]
    shard_options = {
        "end_id": 99,
        "token_bytes": 4,
        "sequence_length": 4,
        "shard_sequences": 4,
    }
    manifest = write_token_shards(
        with_conflicting_columns(make_tokens_df(spark, docs)),
        str(tmp_path / "a"),
        **shard_options,
    )
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    write_token_shards(
        make_tokens_df(spark, docs[::-1]).repartition(5),
        str(tmp_path / "b"),
        **shard_options,
    )
    assert read_shard_bytes(tmp_path / "a") == read_shard_bytes(tmp_path / "b")
    assert manifest == Manifest.read(spark, str(tmp_path / "a")) and (
        manifest.tokens,
        manifest.shards,
    ) == (58, 4)

    sequences_df = read_token_shards(spark, str(tmp_path / "a"))
    token_stream = np.frombuffer(
        b"".join(to_indexed_pandas(sequences_df, "sequence").tokens), "<u4"
    ).tolist()
    assert token_stream == [5, 99, 99, 99, *range(70_000, 70_050), 99, 8, 9, 99, 99, 99]
    for start_slot in (6, 15, 40):
        assert (
            rows(read_token_shards(spark, str(tmp_path / "a"), start_slot))
            == rows(sequences_df)[start_slot:]
        )


def test_id_ranges_broadcast_one_offset_each_and_match_hash_partitioned_output(
    spark, tmp_path, monkeypatch
):
    def spy_join(lookup_table: lookup.Lookup, *args):
        if "start" in lookup_table.table.columns:
            offset_row_counts.append(lookup_table.rows)
        return original_join(lookup_table, *args)

    offset_row_counts = []
    original_join = lookup.Lookup.join
    monkeypatch.setattr(lookup.Lookup, "join", spy_join)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10_000)
    # Two partitions each hold two of the four ID ranges, in descending order. Each range exceeds one Arrow batch.
    doc_id_expr = (
        "array(3, 1, 2, 0)[int(id DIV 12000)] * 12000 + 11999 - id % 12000 AS doc_id"
    )
    tokens_expr = "unhex(repeat(lpad(hex(doc_id), 4, '0'), int(doc_id % 4))) AS tokens"
    docs_df = (
        spark.range(48_000, numPartitions=2)
        .selectExpr(doc_id_expr)
        .selectExpr("doc_id", tokens_expr)
    )
    for name, df in {
        "ranges": docs_df,
        "scattered": docs_df.repartition(3, "doc_id"),
    }.items():
        write_token_shards(
            df,
            str(tmp_path / name),
            end_id=0xFFFF,
            sequence_length=64,
            shard_sequences=500,
        )
    assert offset_row_counts == [4]
    assert read_shard_bytes(tmp_path / "ranges") == read_shard_bytes(
        tmp_path / "scattered"
    )
    token_stream = b"".join(
        to_indexed_pandas(
            read_token_shards(spark, str(tmp_path / "ranges")), "sequence"
        ).tokens
    )
    assert token_stream == b"".join(
        doc_id.to_bytes(2) * (doc_id % 4) + b"\xff\xff" for doc_id in range(48_000)
    )


def test_empty_input_writes_only_manifest_and_existing_output_is_rejected(
    spark, tmp_path
):
    assert (
        write_token_shards(make_tokens_df(spark, []), str(tmp_path), end_id=0).shards
        == 0
    )
    assert read_token_shards(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_shards(make_tokens_df(spark, []), str(tmp_path), end_id=0)
