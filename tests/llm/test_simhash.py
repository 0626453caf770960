"""Tests for SimHash fingerprints, Golay keys and connected components against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from quern.llm import jobs, simhash
from quern.llm.components import connected_components
from quern.llm.golay import fuzzy_keys, nearby_codewords
from quern.operators import lookup
from quern.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
    write_documents,
)
from tests.support import rows


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(
    labels: np.ndarray, fingerprints: np.ndarray, max_distance: int = 4
) -> np.ndarray:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while (
        (
            min_labels := np.where(adjacency, labels, 2**63 - 1).min(
                axis=1, initial=2**63 - 1
            )
        )
        != labels
    ).any():
        labels = min_labels
    return labels


@pytest.mark.parametrize(
    "texts",
    [
        "tables",
        [*EDGE_CASE_TEXTS * 2, "A b\x0bC", "a B c", "É", "é", generate_text(0, 70_000)],
        [],
    ],
)
def test_near_duplicate_groups_match_brute_force(spark, tables, tmp_path, texts):
    input_dir = tables if texts == "tables" else write_documents(tmp_path, texts)
    texts_by_id = dict(sorted(read_texts(input_dir).items()))
    fingerprints = np.array(
        [reference_simhash(text) for text in texts_by_id.values()], np.uint64
    )
    expected = zip(
        texts_by_id,
        (f"{value:016x}" for value in fingerprints),
        reference_connected_components(np.array(list(texts_by_id), int), fingerprints),
    )
    assert rows(jobs.near_duplicate_groups(spark, input_dir)) == list(expected)


def test_golay_code_is_perfect():
    codewords = nearby_codewords(np.arange(2**11, dtype=np.int32))
    assert np.bincount((codewords >= 0).sum(axis=1)).tolist() == [
        0,
        1 + 23 + 253,
        0,
        0,
        0,
        0,
        1_771,
    ]


def test_fingerprints_within_hamming_distance_four_share_key_on_opposite_sides():
    error_masks = np.array(
        [
            sum(bits)
            for n in range(5)
            for bits in combinations([1 << i for i in range(64)], n)
        ],
        "u8",
    )
    for masks in np.array_split(error_masks, 8):
        fingerprints = np.random.default_rng(masks[0]).integers(
            2**64, size=len(masks), dtype=np.uint64
        )
        (row, key, side), (row2, key2, side2) = (
            fuzzy_keys(batch.view(np.int64))
            for batch in (fingerprints, fingerprints ^ masks)
        )
        packed_keys = np.sort(
            np.concatenate([row << 32 | key * 2 + side, row2 << 32 | key2 * 2 + ~side2])
        )
        assert np.bincount(
            packed_keys[1:][np.diff(packed_keys) == 0] >> 32, minlength=len(masks)
        ).all()


@pytest.mark.parametrize(("tile_rows", "distance"), [(8_192, 4), (200, 4), (200, 2)])
def test_dense_cluster_yields_correct_components_with_bounded_edge_count(
    spark, monkeypatch, tile_rows, distance
):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        for _ in range(1_500)
    }
    fingerprints = np.array(
        [*cluster, *(rng.getrandbits(64) for _ in range(500))], np.uint64
    )
    node_ids = fingerprints.view(np.int64)
    edges_df = simhash.link_similar_fingerprints(
        create_local_df(spark, zip(node_ids.tolist()), "fingerprint BIGINT"), distance
    )
    expected = [
        (node, root)
        for node, root in zip(
            node_ids, reference_connected_components(node_ids, fingerprints, distance)
        )
        if node != root
    ]
    assert rows(connected_components(edges_df)) == sorted(expected)
    assert edges_df.count() < 20 * len(fingerprints)


def test_connected_components_handles_long_paths_and_star_graph(spark):
    nodes = random.Random(4).sample(range(-5_000, 5_000), 900)
    groups = [nodes[:300], sorted(nodes[300:600]), nodes[600:]]
    edges = [*zip(groups[0], groups[0][1:]), *zip(groups[1], groups[1][1:])]
    edges += [(max(groups[2]), node) for node in groups[2] if node != max(groups[2])]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "high BIGINT, low BIGINT"
    )
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert rows(connected_components(edges_df)) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_drop_near_duplicates_keeps_one_row_per_group(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    a, b, c, d = (generate_text(seed, 3_000) for seed in "abcd")
    texts = [
        (5, a),
        (2, a + " more"),
        (None, a),
        (7, b),
        (7, b),
        (7, c),
        (None, d),
        (None, d),
        (9, None),
        (8, " "),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(documents(spark, texts))
    )
    assert rows(deduplicated_df.select("doc_id", "text")) == [
        (None, d),
        (2, a + " more"),
        *sorted([(7, b), (7, c)]),
        (8, " "),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="up to 4"):
        simhash.find_near_duplicates(documents(spark, []), max_distance=5)
