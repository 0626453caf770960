"""Tests for toxicity and quality classifiers: held-out accuracy and agreement with reference calculations."""

import math
import random
import zlib

import numpy as np
import pytest

from quern.llm import jobs
from quern.llm.documents import labelled_sample
from quern.llm.quality import fit_quality
from quern.llm.toxicity import FtrlConfig, fit_toxicity
from quern.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import roc_auc, to_indexed_pandas, rows, read_input_table

WORDS = generate_text("vocabulary", 300).split()


def make_labels_df(spark, pairs):
    return create_local_df(
        spark,
        [(doc_id, label, label) for doc_id, label in pairs],
        "doc_id BIGINT, toxic INT, quality INT",
    )


def scores(spark, model, texts) -> list[float]:
    return [
        score
        for _, score in rows(
            documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
        )
    ]


def generate_filler_text(seed: object, num_words: int = 15) -> str:
    return " ".join(random.Random(str(seed)).choices(WORDS, k=num_words))


@pytest.mark.parametrize(
    ("job", "label", "fold", "folds", "threshold", "least_auc"),
    [
        (jobs.toxicity_scores, "toxic", 1, 3, 0.7, 0.85),
        (jobs.quality_scores, "quality", 0, 5, 0.3, 0.97),
    ],
)
def test_held_out_auc_and_accuracy_meet_targets(
    spark, tables, job, label, fold, folds, threshold, least_auc
):
    result = to_indexed_pandas(job(spark, tables), "doc_id")
    docs = read_input_table(tables, "documents", "doc_id")
    assert result.index.equals(docs.index)
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in result.index
    ]
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= threshold)).all()
    )
    assert result.score.groupby(docs.text).agg(np.ptp).max() < 1e-9
    eval_set = result.join(
        read_input_table(tables, "labels", "doc_id")[label].dropna(), how="inner"
    ).query("held_out")
    assert roc_auc(eval_set[label], eval_set.score) > least_auc
    assert (eval_set.predicted == eval_set[label]).mean() > 0.93


@pytest.mark.parametrize(
    ("job", "fold", "folds"),
    [(jobs.toxicity_scores, 1, 3), (jobs.quality_scores, 0, 5)],
)
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, small_tables, tmp_path, job, fold, folds
):
    labels = read_input_table(small_tables, "labels")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in labels.doc_id
    ]
    labels.loc[held_out, ["toxic", "quality"]] = (
        1 - labels.loc[held_out, ["toxic", "quality"]]
    )
    labels.to_parquet(tmp_path / "labels.parquet", index=False)
    read_input_table(small_tables, "documents")[["doc_id", "text"]][::-1].to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    before, after = (
        to_indexed_pandas(job(spark, data_dir), "doc_id").score
        for data_dir in (small_tables, str(tmp_path))
    )
    assert np.allclose(before, after, atol=1e-9)


def test_ftrl_updates_match_hand_computed_values():
    ftrl = FtrlConfig(alpha=0.5, beta=1, l1=0.2, l2=1)
    state = np.zeros((2, 3))
    ftrl.learn(state, np.array([0, 1]), 1)
    assert state.tolist() == [[-0.5, -0.5, 0], [0.25, 0.25, 0]]
    assert ftrl.weights(*state) == pytest.approx([0.075, 0.075, 0])
    ftrl.learn(state, np.array([1]), 0)
    gradient = 1 / (1 + math.exp(-0.075))
    assert state[0, 1] == pytest.approx(
        -0.5 + gradient - (math.hypot(0.5, gradient) - 0.5) * 2 * 0.075
    )
    assert ftrl.weights(*state).tolist() == [pytest.approx(0.075), 0, 0]


def test_sharded_training_learns_sparse_bigram_and_skip_gram_weights(spark):
    # Harmless synthetic phrases replace toxic content. The two classes differ only in word order.
    def make_text(doc_id: int) -> str:
        skipped_word = generate_text(doc_id, 1)
        phrase = [
            "sour grapes",
            "grapes sour",
            f"go {skipped_word} away",
            f"away {skipped_word} go",
        ][doc_id % 4]
        return (
            f"{generate_filler_text(doc_id)} {phrase} {generate_filler_text(-doc_id)}"
        )

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(600)])
    model = fit_toxicity(
        docs,
        make_labels_df(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(600)]),
        shard_rows=200,
    )
    actual_scores = scores(
        spark,
        model,
        [
            *map(make_text, range(600, 640)),
            generate_filler_text("book", 200_000) + " SOUR, grapes",
        ],
    )
    assert [score >= 0.7 for score in actual_scores] == [
        doc_id % 2 == 0 for doc_id in range(41)
    ]
    assert len(model.weights) <= 10


def test_knn_scores_match_brute_force(spark, small_tables):
    docs, labels = (
        spark.read.parquet(f"{small_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_quality(docs, labels, neighbours=9)
    for vector, score in docs.select(
        model.space.embed("text"), model.score("text")
    ).collect():
        cosines = (
            model.vectors
            @ vector
            / np.linalg.norm(model.vectors, axis=1)
            / np.linalg.norm(vector)
        )
        nearest = cosines >= np.sort(cosines)[-9] - 1e-9
        assert score == pytest.approx(
            np.average(model.labels[nearest], weights=cosines[nearest])
        )


@pytest.mark.parametrize(
    ("fit", "unlearned"), [(fit_toxicity, 0.5), (fit_quality, 0.0)]
)
def test_handles_edge_case_rows_missing_labels_and_empty_input(spark, fit, unlearned):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 150_000)]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *enumerate(texts), (None, "no id")])
    )
    label_rows = [
        (doc_id, [0, 1, None, 7][doc_id % 4]) for doc_id in range(len(texts))
    ] * 2 + [(None, 1), (99, 1)]
    assert all(
        0 <= score <= 1
        for score in scores(spark, fit(docs, make_labels_df(spark, label_rows)), texts)
    )
    empty_model = fit(documents(spark, []), make_labels_df(spark, []))
    assert scores(spark, empty_model, [None, "some words"]) == [unlearned] * 2
    assert scores(spark, empty_model, []) == []


def test_labelled_sample_is_capped_per_label_and_deduplicated(spark):
    docs = documents(
        spark,
        [
            (doc_id, "the same" if doc_id < 30 else generate_filler_text(doc_id))
            for doc_id in range(200)
        ],
    )
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id < 35)) for doc_id in range(400)]
    )
    sample, label_counts = labelled_sample(
        docs, labels, "toxic", 50, 0, "doc_id", "text"
    )
    assert label_counts == [50, 6] and sample.count() == 56
