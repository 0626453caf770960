"""SimHash deduplication: fingerprint, join on Golay-code keys, verify Hamming distance, find connected components."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from quern.functions.columns import ColumnOrName, as_column
from quern.llm.components import connected_components, union_components
from quern.llm.documents import document_key, unique_column_name, join_document_results
from quern.llm.golay import MAX_DISTANCE, fuzzy_keys
from quern.llm.ragged import batch_slices, run_starts
from quern.llm.texts import map_batches
from quern.models.matrices import expand_ranges
from quern.operators.lookup import Lookup
from quern.runtime import materialize, ship_package

TILE_ROWS = 8_192
_HASH_SEED = 42
_PAIRS_PER_BATCH = 2**19
_VOTES_PER_BATCH = 2**16 - 1


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Return each full text's SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Shingle words are joined by spaces, and duplicate shingles
    all count. Text with too few words forms a single shingle, and text that is NULL or has no words returns zero.
    """
    return map_batches(
        as_column(text).cast("binary"),
        "long",
        partial(_fingerprint_batch, shingle_words),
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(<key>, fingerprint, component_id)`` per row, labelling each connected component by its smallest id.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, even if they have no words.
    Duplicate rows get the same result, ``component_id`` is NULL only if every id in the component is NULL, other
    columns are ignored, and empty input returns no rows.
    """
    fingerprints, canonical = _cluster_documents(
        docs, shingle_words, max_distance, key, text
    )
    component = coalesce("head", "document")["id"].alias("component_id")
    return canonical.join(fingerprints, ["fingerprint"], "left").select(
        col("document.id").alias(key), "fingerprint", component
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id from each ``find_near_duplicates`` component, with all its columns."""
    fingerprints, canonical = _cluster_documents(
        docs, shingle_words, max_distance, key, text
    )
    members = canonical.join(fingerprints, ["fingerprint"]).withColumn(
        "stays", col("document") == col("head")
    )
    duplicates = Lookup.of(
        members.groupBy("document", "stays")
        .count()
        .filter("count > 1 OR NOT stays")
        .drop("count")
    )
    keep_col = unique_column_name(docs, "stays")
    flagged = join_document_results(
        docs, duplicates, key, text, lambda result: {keep_col: result}
    )
    deduplicated = flagged.filter(col(keep_col).isNull())
    if not duplicates.table.filter("stays").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter(col(keep_col)).dropDuplicates([key, text])
        )
    return deduplicated.drop(keep_col)


def link_similar_fingerprints(
    distinct_df: DataFrame, max_distance: int = 4
) -> DataFrame:
    """Return ``(high, low)`` edges between distinct fingerprints, with the same connectivity as all matching pairs.

    Both sides of a join key are joined within a task, which emits a spanning forest instead of every verified pair.
    For skewed keys with over ``TILE_ROWS`` rows, both sides are split into chunks and each chunk pair is its own tile.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find all pairs only up to {MAX_DISTANCE} differing bits."
        )
    ship_package(distinct_df.sparkSession)
    keyed = distinct_df.select("fingerprint").mapInArrow(
        _with_fuzzy_keys, "key int, side boolean, fingerprint long"
    )
    hot_keys = Lookup.of(
        keyed.groupBy("key")
        .agg(ceil(count("*") / TILE_ROWS).alias("chunks"))
        .filter("chunks > 1")
    )
    num_chunks = coalesce("chunks", lit(1))
    replicated = hot_keys.join(keyed, ["key"], "left").withColumn(
        "other", explode(sequence(lit(0), num_chunks - 1))
    )
    chunk = pmod(xxhash64("fingerprint"), num_chunks)
    other_chunk = col("other")
    salt = when(col("side"), other_chunk * num_chunks + chunk).otherwise(
        chunk * num_chunks + other_chunk
    )
    tiles = replicated.select(
        (shiftleft(salt, 28) + col("key")).alias("tile"), "side", "fingerprint"
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "side")
    return sorted_tiles.mapInArrow(
        partial(_join_and_verify, max_distance), "high long, low long"
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, key: str, text: str
) -> tuple[DataFrame, Lookup]:
    """Return ``(document, fingerprint)`` per row and a canonical document (``head``) lookup for multi-row clusters."""
    fingerprints = docs.select(
        document_key(key, text).alias("document"),
        simhash(text, shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints)
    first_doc = F.min(
        struct(col("document.id").isNull().alias("unnamed"), "document")
    ).alias("first")
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(first_doc, count("*").alias("rows"))
    )

    components = connected_components(
        link_similar_fingerprints(distinct_df, max_distance)
    )
    linked = components.select(
        explode(array("node", "root")).alias("fingerprint"), "root"
    ).distinct()
    clustered = distinct_df.join(linked, "fingerprint", "left").filter(
        "rows > 1 OR root IS NOT NULL"
    )
    clustered = materialize(
        clustered.select(
            "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
        )
    )
    canonical = Lookup.of(
        clustered.groupBy("root").agg(F.min("first")["document"].alias("head"))
    )
    return fingerprints, Lookup.of(
        canonical.join(clustered, ["root"]).select("fingerprint", "head")
    )


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> Iterator[pa.Array]:
    yield pa.array(
        (_fingerprint(text.as_py() or b"", shingle_words) for text in texts), pa.int64()
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _VOTES_PER_BATCH):
        bit_counts += (
            np.unpackbits(hashes[i : i + _VOTES_PER_BATCH].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _with_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        rows, keys, sides = fuzzy_keys(fingerprints)
        yield pa.record_batch(
            {"key": keys, "side": sides, "fingerprint": fingerprints[rows]}
        )


def _join_and_verify(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_tile(batches):
        tiles, sides, fingerprints = (column.to_numpy() for column in table.columns)
        values, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(values))
        left_nodes = nodes[~sides]
        right_nodes = nodes[sides]
        starts, stops = (
            np.searchsorted(tiles[sides], tiles[~sides], bound)
            for bound in ("left", "right")
        )
        counts = stops - starts
        for rows in batch_slices(counts, _PAIRS_PER_BATCH):
            left = np.repeat(left_nodes[rows], counts[rows])
            right = right_nodes[expand_ranges(starts[rows], counts[rows])]
            is_match = (
                np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                <= max_distance
            )
            union_components(roots, left[is_match], right[is_match])
        has_parent = roots != np.arange(len(values))
        yield pa.record_batch(
            {"high": values[has_parent], "low": values[roots[has_parent]]}
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile so that no tile spans a batch boundary."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_tile_start = np.flatnonzero(run_starts(table["tile"].to_numpy())).max(
            initial=0
        )
        pending = table.slice(last_tile_start).to_batches()
        yield table.slice(0, last_tile_start)
    if pending:
        yield pa.Table.from_batches(pending)
