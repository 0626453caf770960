"""Exact top-k inner product search with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning" (2024).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from quern.functions.columns import ColumnOrName, as_column
from quern.llm.ragged import RaggedArray, positions_in_runs, run_starts
from quern.operators.ordering import top_k_per_group
from quern.runtime import ship_package, get_parallelism

_NO_SCORE = np.iinfo(np.int64).min
_SCORES_PER_BATCH = 2**22


def quantize(vector: ColumnOrName, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return NULL if any component is NULL, NaN or infinite."""
    values = as_column(vector).cast("array<double>")
    return when(
        forall(values, lambda x: F.abs(x) < math.inf),
        transform(values, lambda x: floor(x * scale)),
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    exclude_self: bool = True,
    block_rows: int = 32,
    tile_values: int = 2**22,
) -> DataFrame:
    """Return ``(query_id, rank, <key>, score)`` for each query's top ``k`` inner products; ties go to the smaller key.

    Keys and vector components are integers. Both inputs are split into partitions of about ``tile_values`` components,
    and each tile pairs one query partition with one corpus partition, so neither side is broadcast and identical
    vectors cause no skew. Pruning is effective for sparse or clustered vectors, but does little for dense noise.

    Rows with a NULL key, vector or component are dropped, and short vectors are zero-padded. Duplicate keys keep the
    lexicographically smallest vector. A query with fewer than ``k`` candidates gets all of them, and empty input
    returns no rows. Other columns are ignored. An error is raised if scores could overflow a long.
    """
    spark = corpus.sparkSession
    ship_package(spark)
    queries, corpus = (
        _filter_valid_vectors(df, key, vector) for df in (queries, corpus)
    )
    query_parts = _required_partitions(queries, tile_values)
    corpus_parts = max(
        _required_partitions(corpus, tile_values),
        spark.sparkContext.defaultParallelism // query_parts,
    )

    def assign_tiles(
        df: DataFrame, num_parts: int, stride: int, num_copies: int, copy_stride: int
    ) -> DataFrame:
        replicated = df.withColumn(
            "copy", explode(sequence(lit(0), lit(num_copies - 1).cast("long")))
        )
        tile = pmod(xxhash64("id"), num_parts) * stride + col("copy") * copy_stride
        return replicated.select(tile.alias("tile"), "id", "vector").repartition(
            get_parallelism(spark), "tile"
        )

    def search_tile(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, corpus_table, k, exclude_self, block_rows)

    query_tiles = assign_tiles(queries, query_parts, 1, corpus_parts, query_parts)
    corpus_tiles = assign_tiles(corpus, corpus_parts, query_parts, query_parts, 1)
    tiles = query_tiles.groupBy("tile").cogroup(corpus_tiles.groupBy("tile"))
    candidates = tiles.applyInArrow(search_tile, "query_id long, id long, score long")
    top_k = top_k_per_group(candidates, ["query_id"], [desc("score"), "id"], k)
    return top_k.select("query_id", "rank", col("id").alias(key), "score")


@dataclass(frozen=True)
class BlockIndex:
    """Blocks of similar vectors, each with a ``forward`` index and per-term ``maxima``.

    Each dimension maps to two terms, one for positive query weights and one for negative ones.
    """

    ids: np.ndarray
    filled: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> BlockIndex:
        """Build an index from non-empty input. The last block is padded with duplicates, preserving its maxima."""
        order = _order_by_similarity(vectors, np.argsort(ids), block_rows)
        blocks = np.pad(order, (0, -len(order) % block_rows), "edge").reshape(
            -1, block_rows
        )
        forward = vectors[blocks]
        filled = np.arange(blocks.size).reshape(blocks.shape) < len(order)
        return cls(
            ids[blocks],
            filled,
            forward,
            np.hstack([forward.max(axis=1), -forward.min(axis=1)]),
        )

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids and scores for each query, and the number of blocks scored.

        Each query visits blocks in descending order of upper bound, doubling the batch size at each step, and stops
        at the first block that cannot beat its kth result.
        """
        bounds = (np.maximum(np.hstack([queries, -queries]), 0) @ self.maxima.T).astype(
            np.int64
        )
        min_ids = self.ids.min(axis=1)
        order = np.lexsort((np.broadcast_to(min_ids, bounds.shape), -bounds))
        top_k = _TopKResults(
            np.zeros((len(queries), k), np.int64), np.full((len(queries), k), _NO_SCORE)
        )
        active = np.arange(len(queries))
        num_visited = 0
        num_scored = 0
        while len(active) and num_visited < len(self.ids):
            next_blocks = order[active, num_visited : 2 * num_visited + 1]
            can_improve = top_k.beaten_by(
                active, min_ids[next_blocks], bounds[active[:, None], next_blocks]
            )
            query_rows = active[np.nonzero(can_improve)[0]]
            blocks = next_blocks[can_improve]
            ids = self.ids[blocks]
            scores = self._score(queries, query_rows, blocks)
            is_better = self.filled[blocks] & top_k.beaten_by(query_rows, ids, scores)
            if exclude_ids is not None:
                is_better &= ids != exclude_ids[query_rows, None]
            top_k = top_k.joined_by(
                query_rows[np.nonzero(is_better)[0]], ids[is_better], scores[is_better]
            )
            active = active[can_improve[:, -1]]
            num_visited = 2 * num_visited + 1
            num_scored = num_scored + len(blocks)
        return top_k.ids, top_k.scores, num_scored

    def _score(
        self, queries: np.ndarray, query_rows: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Score (query, block) pairs with one matrix multiplication against each block's forward index."""
        scores = np.empty((len(blocks), self.ids.shape[1]), np.int64)
        order = np.argsort(blocks)
        for group in np.split(order, np.flatnonzero(run_starts(blocks[order])))[1:]:
            scores[group] = (
                queries[query_rows[group]] @ self.forward[blocks[group[0]]].T
            )
        return scores


@dataclass(frozen=True)
class _TopKResults:
    """Running top-k results, one row per query, sorted by descending score."""

    ids: np.ndarray
    scores: np.ndarray

    def beaten_by(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        kth_ids = self.ids[query_rows, -1:]
        kth_scores = self.scores[query_rows, -1:]
        return (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))

    def joined_by(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> _TopKResults:
        num_queries, k = self.ids.shape
        query_rows = np.append(np.repeat(np.arange(num_queries), k), query_rows)
        ids = np.append(self.ids, ids)
        scores = np.append(self.scores, scores)
        order = np.lexsort((ids, ~scores, query_rows))
        top_indices = order[
            positions_in_runs(run_starts(query_rows[order])) < k
        ].reshape(num_queries, k)
        return _TopKResults(ids[top_indices], scores[top_indices])


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    rows = df.select(
        as_column(key).cast("long").alias("id"),
        as_column(vector).cast("array<long>").alias("vector"),
    )
    return rows.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _required_partitions(df: DataFrame, tile_values: int) -> int:
    num_rows, width = df.agg(count("*"), F.max(size("vector"))).first()
    return max(1, math.ceil(num_rows * (width or 1) / tile_values))


def _search_tile(
    query_table: pa.Table,
    corpus_table: pa.Table,
    k: int,
    exclude_self: bool,
    block_rows: int,
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(query_table) and len(corpus_table):
        arrays = [
            RaggedArray.of_lists(table["vector"].combine_chunks())
            for table in (query_table, corpus_table)
        ]
        width = max(vectors.lengths.max(initial=1) for vectors in arrays)
        query_ids, queries = _to_padded_matrix(
            query_table["id"].to_numpy(), arrays[0], width
        )
        ids, vectors = _to_padded_matrix(
            corpus_table["id"].to_numpy(), arrays[1], width
        )
        dtype = _select_exact_dtype(queries, vectors)
        index = BlockIndex.of(ids, vectors.astype(dtype), block_rows)
        step = max(1, _SCORES_PER_BATCH // len(ids))
        for i in range(0, len(queries), step):
            batch_ids = query_ids[i : i + step]
            hits, scores, _ = index.search(
                queries[i : i + step].astype(dtype),
                k,
                batch_ids if exclude_self else None,
            )
            has_score = scores != _NO_SCORE
            results.append(
                [
                    batch_ids[np.nonzero(has_score)[0]],
                    hits[has_score],
                    scores[has_score],
                ]
            )
    return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])


def _to_padded_matrix(
    ids: np.ndarray, vectors: RaggedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids and the lexicographically smallest vector for each, zero-padded to ``width``."""
    matrix = np.zeros((len(ids), width), np.int64)
    matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
    if len(np.unique(ids)) == len(ids):
        return ids, matrix
    order = np.lexsort((*matrix.T[::-1], ids))
    first_rows = order[run_starts(ids[order])]
    return ids[first_rows], matrix[first_rows]


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Prefer float64, which multiplies much faster than int64 and is exact as long as no sum can reach 2^53."""
    score_bound = (
        np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).max(axis=0)
    ).max()
    if score_bound >= 2**63:
        raise OverflowError(
            "Inner products of these vectors may not fit in a long; quantize them more coarsely."
        )
    return np.float64 if score_bound < 2**53 else np.int64


def _order_by_similarity(
    vectors: np.ndarray, rows: np.ndarray, block_rows: int
) -> np.ndarray:
    """Order rows by recursive bisection along the highest-variance dimension, which tightens the block-max bounds."""
    if len(rows) <= block_rows:
        return rows
    rows = rows[
        np.argsort(vectors[rows, vectors[rows].var(axis=0).argmax()], kind="stable")
    ]
    halves = np.split(rows, [math.ceil(len(rows) / block_rows / 2) * block_rows])
    return np.concatenate(
        [_order_by_similarity(vectors, half, block_rows) for half in halves]
    )
