"""Tests for book loading and clustering against dense NumPy reference implementations."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from quern.models import canopies
from quern.plans import books, books_sql
from tests.awkward import write_table
from tests.support import to_indexed_pandas, read_report, rows, run_sql, read_tsv_rows


def build_document_term_matrix(input_dir: str) -> pd.DataFrame:
    weights = (
        run_sql(input_dir, books_sql.TFIDF_WEIGHTS).to_pandas().query("weight > 0")
    )
    return weights.pivot(index="file_name", columns="term", values="weight").fillna(0)


def distances(
    x: np.ndarray, centres: np.ndarray, measure: str = "cosine"
) -> np.ndarray:
    if measure == "cosine":
        return 1 - x @ centres.T / np.outer(
            np.linalg.norm(x, axis=1), np.linalg.norm(centres, axis=1)
        )
    return np.column_stack(
        [
            np.linalg.norm(x - centre, 1 if measure == "manhattan" else 2, 1)
            for centre in centres
        ]
    )


def fit_kmeans(
    x: np.ndarray, k: int, measure: str
) -> tuple[np.ndarray, np.ndarray, int]:
    centres = x[:k]
    for iteration in range(1, 21):
        labels = distances(x, centres, measure).round(12).argmin(axis=1)
        prev_centres = centres
        centres = np.array(
            [
                x[labels == i].mean(axis=0) if i in labels else centre
                for i, centre in enumerate(prev_centres)
            ]
        )
        if np.diag(distances(prev_centres, centres, measure)).max() <= 0.1:
            break
    return centres, distances(x, centres, measure).round(12), iteration


def compute_cluster_density(points: np.ndarray) -> float:
    pair_dists = np.array(
        [
            distances(points, points)[pair]
            for pair in combinations(range(len(points)), 2)
        ]
    )
    return (
        np.nan
        if len(points) < 3 or np.ptp(pair_dists) < 1e-9
        else (pair_dists.mean() - pair_dists.min()) / np.ptp(pair_dists)
    )


def select_representatives(centre: np.ndarray, members: np.ndarray) -> np.ndarray:
    representatives = [centre]
    distance_sums = np.zeros(len(members))
    for _ in range(min(10, len(members))):
        distance_sums += distances(members, representatives[-1][None])[:, 0]
        farthest_index = distance_sums.round(9).argmax()
        representatives.append(members[farthest_index])
        distance_sums[farthest_index] = -np.inf
    return np.array(representatives)


@pytest.fixture(params=["tables", "awkward_tables"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_folder_load_preserves_text_and_counts_lines(spark, tmp_path):
    files = {
        "a b+c%20.txt": ("x\r\n\ry\n", 3),
        "é[1].txt": ("﻿café", 1),
        "blank": ("\n\n", 2),
        "copy": ("\n\n", 2),
    }
    (tmp_path / "in").mkdir()
    for name, (text, _) in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    for _ in range(2):
        corpus_df = books.folder_load(spark, str(tmp_path / "in"), str(tmp_path))
    assert rows(corpus_df) == sorted((name, *fields) for name, fields in files.items())


def test_word_counts_reads_and_writes_text_files(spark, tmp_path):
    (tmp_path / "book.txt").write_text("a " * 3 + "B!\n" * 4 + "x9 " * 900)
    books.word_counts(spark, str(tmp_path / "book.txt"), str(tmp_path), raw=True)
    assert sorted(read_tsv_rows(tmp_path / "word_counts")) == [
        ["NOMBER", "800"],
        ["b", "4"],
    ]


def test_saved_vectors_and_dictionary_match_tfidf_weights(
    spark, awkward_tables, tmp_path
):
    weights = to_indexed_pandas(
        books.tfidf_vectors(spark, awkward_tables, str(tmp_path)), "file_name", "term"
    )
    dictionary = (
        pd.read_parquet(tmp_path / "dictionary").set_index("position").sort_index()
    )
    vectors = pd.read_parquet(tmp_path / "vectors").itertuples(index=False)
    entries = {
        (name, dictionary.term[e["position"]]): e["value"]
        for name, features in vectors
        for e in features
    }
    assert entries == pytest.approx(weights.weight[weights.weight > 0].to_dict())
    assert (
        dict(zip(dictionary.term, dictionary.documents))
        == weights.groupby("term").size().to_dict()
    )


def test_canopy_centres_are_separated_and_cover_all_books(spark, source, tmp_path):
    vectors = build_document_term_matrix(source)
    result = to_indexed_pandas(
        books.canopies(spark, source, str(tmp_path)), "file_name"
    )
    centres = result.index[result.is_centre]
    distance_matrix = distances(vectors.to_numpy(), vectors.loc[centres].to_numpy())
    assert result.index.equals(vectors.index)
    assert (distance_matrix[result.is_centre] + np.eye(len(centres)) >= 0.95).all()
    assert (distance_matrix.min(axis=1) < 0.95).all()
    assert np.allclose(result.nearest_distance, distance_matrix.min(axis=1))
    assert [list(names) for names in result.canopies] == [
        list(centres[row < 0.97]) for row in distance_matrix
    ]
    assert sorted(pd.read_parquet(tmp_path / "canopy_centres").file_name) == list(
        centres
    )


def test_canopies_are_independent_of_batch_size(spark, small_tables, monkeypatch):
    single_batch_rows = rows(
        books.canopies(spark, small_tables).drop("nearest_distance")
    )
    monkeypatch.setattr(canopies, "FIRST_BATCH", 4)
    assert (
        rows(books.canopies(spark, small_tables).drop("nearest_distance"))
        == single_batch_rows
    )


@pytest.mark.parametrize(
    ("loose", "tight"), [(0.5, 0.9), (0.9, 0.9), (2000, 1500), (0.5, -0.1)]
)
def test_rejects_invalid_canopy_thresholds(spark, tmp_path, loose, tight):
    with pytest.raises(ValueError, match="tight < loose"):
        books.canopies(
            spark, write_table(tmp_path, "books", []), loose=loose, tight=tight
        )


def test_clustering_finds_topics_and_resumes_from_stage(spark, tables, tmp_path):
    vectors = build_document_term_matrix(tables)
    result = to_indexed_pandas(
        books.clustering(spark, tables, str(tmp_path)), "file_name"
    )
    x = vectors.to_numpy()
    centres = vectors.groupby(result.cluster).mean()
    distance_matrix = distances(x, centres.to_numpy())
    labels = centres.index.get_indexer(result.cluster)
    assert np.allclose(
        result.distance, distance_matrix[np.arange(len(x)), labels], atol=1e-6
    )
    assert (distance_matrix.argmin(axis=1) == labels).mean() >= 0.9
    assert result.distance.mean() <= distances(x, x.mean(axis=0)[None]).mean() - 0.1
    for cluster, members in result.groupby("cluster"):
        top_term_weights = centres.loc[cluster][members.top_terms.iloc[0]]
        assert np.allclose(top_term_weights, centres.loc[cluster].nlargest(20))
        assert set(members.cluster_size) == {len(members)}
    assert read_report(tmp_path, "report").cluster_size.sum() == len(x)

    resumed_df = books.clustering(
        spark, "no tables are read", str(tmp_path), start_at="kmeans"
    )
    assert to_indexed_pandas(resumed_df, "file_name").cluster.equals(result.cluster)


def test_kmeans_matches_reference_for_each_distance_measure(spark, source):
    x = build_document_term_matrix(source).to_numpy()
    result = to_indexed_pandas(
        books.clusters_by_distance(spark, source), "measure", "file_name"
    )
    for measure in books.DISTANCE_MEASURES:
        _, distance_matrix, num_iterations = fit_kmeans(x, 10, measure)
        assert (
            result.loc[measure].cluster.tolist()
            == distance_matrix.argmin(axis=1).tolist()
        )
        assert np.allclose(result.loc[measure].distance, distance_matrix.min(axis=1))
        assert set(result.loc[measure].rounds) == {num_iterations}


def test_cluster_densities_match_reference_for_each_k(spark, source):
    x = build_document_term_matrix(source).to_numpy()
    result = to_indexed_pandas(books.cluster_count_sweep(spark, source), "k")
    for k in range(1, 11):
        centres, distance_matrix, _ = fit_kmeans(x, k, "cosine")
        labels = distance_matrix.argmin(axis=1)
        nonempty_clusters = np.unique(labels)
        intra_density = pd.Series(
            [
                compute_cluster_density(
                    select_representatives(centres[i], x[labels == i])
                )
                for i in nonempty_clusters
            ]
        ).mean()
        assert result.loc[k].tolist() == pytest.approx(
            [
                len(nonempty_clusters),
                compute_cluster_density(centres[nonempty_clusters]),
                intra_density,
            ],
            nan_ok=True,
        )


def test_folder_load_includes_hidden_files_and_special_file_names(spark, tmp_path):
    files = {
        "_a.txt": ("one\r\ntwo\rthree\n", 3),
        ".b.txt": ("\n\n", 2),
        "c.gz": ("not packed", 1),
        "d:1.txt": ("\ufeffé\u2028still one line", 1),
        "e +%20[*].txt": ("", 0),
    }
    input_dir = tmp_path / "some books"
    input_dir.mkdir()
    for name, (text, _) in files.items():
        (input_dir / name).write_bytes(text.encode())
    loaded_rows = books.folder_load(spark, str(input_dir)).collect()
    assert {name: (text, line_count) for name, text, line_count in loaded_rows} == files
