"""Tests for top-k vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from quern.llm import jobs, jobs_sql
from quern.llm.search import BlockIndex, top_k_search
from quern.runtime import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, rows, run_sql


def vectors(spark, pairs):
    return create_local_df(spark, pairs, "vec_id BIGINT, vector ARRAY<BIGINT>")


def brute_force_search(
    queries: dict, corpus: dict, k: int, exclude_self: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        candidates = {
            vec_id: vector
            for vec_id, vector in corpus.items()
            if vec_id != query_id or not exclude_self
        }
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def test_job_matches_reference_sql(spark, tables):
    assert_same_rows(
        jobs.similar_vectors(spark, tables).toArrow(),
        run_sql(tables, jobs_sql.TOP_K_INNER_PRODUCTS_SQL),
    )


def test_excludes_invalid_embeddings(spark, tmp_path):
    embeddings = {
        0: [0.5, -0.3],
        50: None,
        100: [math.nan, 1],
        1: [None, 1],
        2: [-math.inf, 1],
        3: [-0.001],
        150: [],
    }
    table = pa.table(
        {
            "vec_id": list(embeddings),
            "embedding": pa.array(embeddings.values(), pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result = jobs.similar_vectors(spark, str(tmp_path))
    assert rows(result) == [
        (0, 1, 150, 0),
        (0, 2, 3, -128),
        (150, 1, 0, 0),
        (150, 2, 3, 0),
    ]
    assert_same_rows(
        result.toArrow(), run_sql(tmp_path, jobs_sql.TOP_K_INNER_PRODUCTS_SQL)
    )


@pytest.mark.parametrize(
    ("block_rows", "tile_values", "exclude_self"), [(4, 150, True), (32, 2**22, False)]
)
def test_matches_brute_force_with_ties_and_skew(
    spark, block_rows, tile_values, exclude_self
):
    values = np.random.default_rng(0).integers(-2, 3, (900, 5))
    values[::3] = 2
    corpus = dict(enumerate(values.tolist(), -400))
    queries = {vec_id: vector for vec_id, vector in corpus.items() if vec_id % 10 == 0}
    edge_case_df = with_conflicting_columns(
        vectors(
            spark, [*corpus.items(), *queries.items(), (None, [9] * 5), (5_000, None)]
        )
    )
    options = {
        "exclude_self": exclude_self,
        "block_rows": block_rows,
        "tile_values": tile_values,
    }
    result = top_k_search(vectors(spark, queries.items()), edge_case_df, 7, **options)
    assert rows(result) == brute_force_search(queries, corpus, 7, exclude_self)


def test_large_scores_are_exact_and_overflow_raises(spark):
    corpus = {vec_id: [2**30 + vec_id, 2**30 - 3 * vec_id, 1] for vec_id in range(40)}
    corpus_df = vectors(spark, corpus.items())
    assert rows(top_k_search(corpus_df, corpus_df, 2)) == brute_force_search(
        corpus, corpus, 2
    )
    overflow_df = vectors(spark, [(0, [2**40]), (1, [2**40])])
    with pytest.raises(PythonException, match="may not fit"):
        top_k_search(overflow_df, overflow_df, 1).collect()


def test_empty_queries_or_corpus_returns_no_rows(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        rows(top_k_search(non_empty_df, empty_df, 3))
        == rows(top_k_search(empty_df, non_empty_df, 3))
        == []
    )


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    values = rng.integers(-100, 100, (30, 16))[
        rng.integers(30, size=6_400)
    ] + rng.integers(-3, 4, (6_400, 16))
    ids, _, num_scored_blocks = BlockIndex.of(np.arange(6_400), values, 32).search(
        values[:50], 5, None
    )
    assert (ids == np.argsort(-values[:50] @ values.T, kind="stable")[:, :5]).all()
    assert num_scored_blocks < 0.2 * 50 * 200
