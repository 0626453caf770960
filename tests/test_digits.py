"""Tests for the digit classifiers."""

import numpy as np
import pandas as pd
import pytest
from quern.plans import digit_networks
from tests.support import to_indexed_pandas, read_report, read_input_table


@pytest.fixture(scope="module")
def images(tables) -> pd.DataFrame:
    return read_input_table(tables, "digit_images", "image_id")


def squared_distances(a: pd.Series, b: pd.Series) -> np.ndarray:
    a = np.stack(a).astype(float)
    b = np.stack(b).astype(float)
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T


def test_dense_network_classifies_test_images(spark, tables, images, tmp_path):
    result = to_indexed_pandas(
        digit_networks.dense_network(spark, tables, str(tmp_path)), "image_id"
    )
    probabilities = np.stack(result.probabilities)
    accuracy = (result.predicted == result.label).mean()
    assert result.label.equals(images.query("split == 'test'").label)
    assert accuracy > 0.8
    assert np.allclose(probabilities.sum(axis=1), 1, atol=1e-12)
    assert np.array_equal(probabilities.argmax(axis=1), result.predicted)
    assert set(result.predicted_name[result.predicted == 7]) == {"seven"}
    assert read_report(tmp_path, "test_metrics").accuracy.item() == pytest.approx(
        accuracy
    )
    assert read_report(tmp_path, "history").dropna().shape == (30, 5)


def test_dropout_uncertainty_is_higher_for_misclassified_images(spark, tables, images):
    result = to_indexed_pandas(
        digit_networks.dropout_uncertainty(spark, tables), "image_id"
    )
    means = np.stack(result.mean_probabilities)
    std_devs = np.stack(result.deviations)
    assert np.allclose(means.sum(axis=1), 1)
    assert (std_devs**2 <= means * (1 - means) + 1e-12).all()
    is_correct = result.predicted == images.label[result.index]
    uncertainty = std_devs[np.arange(len(result)), result.predicted]
    assert is_correct.mean() > 0.75
    assert uncertainty[~is_correct].mean() > uncertainty[is_correct].mean()
