"""Tests for the number of data passes the exact perceptron needs as its input grows."""

import numpy as np
import pyarrow as pa

from quern.models import blocks, perceptron
from quern.models.matrices import list_column


def test_sample_size_scales_with_input_and_every_round_is_exact(spark, monkeypatch):
    rng = np.random.default_rng(0)
    pass_results = []
    original_sum = blocks.BlockTable.sum
    x = rng.integers(-300, 300, (64_000, 6), np.int16)
    is_positive = x[:, 0] + rng.normal(0, 80, len(x)) > 100
    df = spark.createDataFrame(
        pa.table({"id": np.arange(len(x)), "x": list_column(x), "y": is_positive})
    )
    monkeypatch.setattr(
        blocks.BlockTable,
        "sum",
        lambda *args: pass_results.append(original_sum(*args)) or pass_results[-1],
    )
    rounds = perceptron.train_perceptron(df, "id", "x", "y", bias=300, max_rounds=9)

    signed_features = (
        np.insert(x, 0, 300, axis=1) * np.where(is_positive, 1, -1)[:, None]
    )
    weights = np.zeros(7, int)
    for round_result in rounds:
        misclassified = signed_features @ weights <= 0
        weights = weights + misclassified @ signed_features
        assert round_result.mistakes == misclassified.sum() and np.array_equal(
            round_result.weights, weights
        )
    assert len(pass_results) <= len(rounds) == 9
    assert 1000 <= len(pass_results[0][-1].signs) <= 1008
