"""Tests for the housing data splits and house value models."""

import math

import numpy as np
import pandas as pd
import pytest

from quern.models.ensembles import load_model
from quern.plans import housing, housing_regression
from quern.plans.housing import HOUSE_VALUE
from quern.sources.tables import HOUSING_FEATURES, read_table
from tests.support import (
    build_design_matrix,
    to_indexed_pandas,
    fit_least_squares,
    nearest,
    r2,
    read_report,
    read_input_table,
)


@pytest.fixture(scope="module")
def districts(tables) -> pd.DataFrame:
    return read_input_table(tables, "districts", "district_id")


@pytest.fixture(scope="module")
def standardized(districts) -> tuple[pd.DataFrame, np.ndarray]:
    complete_rows = districts[housing_regression.MODEL_COLUMNS].dropna()
    features = complete_rows[HOUSING_FEATURES]
    return (features - features.mean()) / features.std(ddof=0), complete_rows[
        HOUSE_VALUE
    ].to_numpy() / 100_000


def fit_elastic_net(x: np.ndarray, y: np.ndarray, l1: float, l2: float) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    covariance = x.T @ x / len(x)
    target_covariance = x.T @ (y - y.mean()) / len(x)
    for _ in range(20_000):
        updated_weights = weights - 0.1 * (
            covariance @ weights - target_covariance + l2 * weights
        )
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - 0.1 * l1, 0
        )
    return weights


def preprocess_features(df: pd.DataFrame, train_mask: pd.Series) -> np.ndarray:
    imputed = df[HOUSING_FEATURES].fillna(df.loc[train_mask, HOUSING_FEATURES].median())
    ratios = {
        name: imputed[a] / imputed[b].replace(0, np.nan)
        for name, (a, b) in housing.RATIOS.items()
    }
    numeric_df = imputed.assign(**ratios)
    scaled = (
        (numeric_df - numeric_df[train_mask].mean())
        / numeric_df[train_mask].std(ddof=0)
    ).fillna(0)
    indicators = (
        df.ocean_proximity == level for level in df.ocean_proximity[train_mask].unique()
    )
    return np.column_stack([scaled, *indicators])


def test_approximate_quartiles_are_within_rank_error_bound(spark, tables, districts):
    result = to_indexed_pandas(
        housing.approximate_quartiles(spark, tables), "column_name", "percent"
    )
    assert len(result) == 66
    for (name, percent), (n, value) in result.iterrows():
        values = districts[name].dropna()
        assert n == len(values)
        assert (values == value).any()
        assert (values < value).sum() <= (percent / 100 + 0.001) * n + 1
        assert (values <= value).sum() >= (percent / 100 - 0.001) * n - 1


def test_stratified_split_preserves_income_band_proportions(spark, tables, districts):
    result = to_indexed_pandas(housing.stratified_split(spark, tables), "district_id")
    bands = pd.cut(districts.median_income, housing.INCOME_EDGES, labels=False) + 1
    test_mask = result.split == "test"
    assert np.array_equal(result.income_band, bands, equal_nan=True)
    assert test_mask.sum() == math.ceil(len(test_mask) / 5)
    by_band = test_mask.groupby(bands.fillna(0))
    assert (by_band.sum() - by_band.size() / 5).abs().max() < 1

    audit = to_indexed_pandas(housing.split_audit(spark, tables), "income_band")
    assert audit.district_count.tolist() == bands.value_counts().sort_index().tolist()
    assert np.allclose(audit.filter(like="share").sum(), 1)
    assert np.allclose(
        audit.random_error, 100 * audit.random_share / audit.overall_share - 100
    )
    assert (
        audit.stratified_share * math.ceil(bands.count() / 5) - audit.district_count / 5
    ).abs().max() < 1


def test_cross_validation_returns_out_of_fold_predictions_for_each_model(
    spark, tables, districts, tmp_path
):
    labeled_df = districts.dropna(subset=HOUSE_VALUE)
    result = to_indexed_pandas(
        housing.model_cross_validation(spark, tables, str(tmp_path)), "district_id"
    )
    assert result.actual.equals(labeled_df[HOUSE_VALUE])
    assert np.ptp(result.fold.value_counts()) <= 1
    assert r2(result.actual, result.by_tree) > 0.45
    assert result.groupby("fold").by_tree.nunique().max() <= 16
    assert all(
        0.55 < r2(result.actual, result[name]) < 0.88
        for name in ("by_linear", "by_forest")
    )
    train_mask = result.fold != 7
    x = preprocess_features(labeled_df, train_mask)
    y = result.actual.to_numpy()
    assert np.array_equal(
        result.by_neighbour[~train_mask],
        y[train_mask][nearest(x[~train_mask], x[train_mask], 1)[0][:, 0]],
    )
    x = np.insert(x, 0, 1, axis=1)
    assert np.allclose(
        result.by_linear[~train_mask],
        x[~train_mask] @ np.linalg.lstsq(x[train_mask], y[train_mask])[0],
    )
    assert len(read_report(tmp_path, "fold_rmse")) == 40
    assert len(read_report(tmp_path, "mean_rmse")) == 4


def test_value_model_trains_from_csv_and_saves_pipeline(
    spark, tables, districts, tmp_path
):
    districts.to_csv(tmp_path / "districts.csv")
    result = to_indexed_pandas(
        housing.value_model(
            spark, str(tmp_path / "districts.csv"), str(tmp_path), raw=True
        ),
        "district_id",
    )
    test_df = result[result.split == "test"]
    candidates = read_report(tmp_path, "candidates").sort_values("rmse")
    assert len(result) == districts[HOUSE_VALUE].count()
    assert 0.5 < r2(test_df.actual, test_df.prediction) < 0.88
    assert len(candidates) == 18
    assert candidates.iloc[0, :3].tolist() == result.iloc[0, -3:].tolist()
    assert (
        read_report(tmp_path, "importances").query("rank == 1").feature.item()
        == "median_income"
    )
    rescored_df = load_model(str(tmp_path / "model")).transform(
        read_table(spark, tables, "districts").drop(HOUSE_VALUE)
    )
    reloaded_result = to_indexed_pandas(
        rescored_df.select("district_id", "prediction"), "district_id"
    )
    assert np.array_equal(reloaded_result.prediction[result.index], result.prediction)


def test_random_search_ranks_trials_and_saves_best_model(
    spark, tables, districts, tmp_path
):
    result = to_indexed_pandas(
        housing.random_search(spark, tables, str(tmp_path)), "trial"
    )
    assert (
        result.sort_values("rmse", kind="stable")["rank"].tolist()
        == list(result.index)
        == list(range(1, 11))
    )
    assert set(result.trees) == {20, 200}
    assert result.split_features.between(2, 15).all()
    assert (result.rmse / districts[HOUSE_VALUE].std()).between(0.35, 0.85).all()
    assert (tmp_path / "model" / "stages").is_dir()


def test_learning_curve_approaches_full_fit_rmse(spark, tables, standardized):
    features, y = standardized
    result = to_indexed_pandas(
        housing_regression.learning_curve(spark, tables), "tenth"
    )
    x = build_design_matrix(features, HOUSING_FEATURES)
    train_size = len(y) - math.ceil(len(y) / 5)
    assert result.train_rows.tolist() == [
        train_size * tenth // 10 for tenth in range(1, 11)
    ]
    assert np.allclose(
        result.iloc[-1, 1:],
        100_000 * np.std(y - x @ fit_least_squares(x, y)[0]),
        rtol=0.25,
    )


def test_rank_deficient_design_gives_null_rmse_and_inverse(spark, awkward_tables):
    assert (
        to_indexed_pandas(housing_regression.learning_curve(spark, awkward_tables))
        .train_rmse.isna()
        .tolist()
        == [True] * 10
    )
    assert (
        to_indexed_pandas(housing_regression.gram_matrix(spark, awkward_tables))
        .inverse.isna()
        .tolist()
        == [True] * 81
    )


def test_gram_matrix_and_inverse_match_numpy(spark, tables, districts, tmp_path):
    result = to_indexed_pandas(
        housing_regression.gram_matrix(spark, tables, str(tmp_path))
    )
    terms = ["intercept", *HOUSING_FEATURES]
    x = build_design_matrix(districts.dropna(subset=HOUSING_FEATURES), HOUSING_FEATURES)
    matrices = result.pivot(index="term_a", columns="term_b")
    assert np.allclose(matrices["product"].loc[terms, terms], x.T @ x, rtol=1e-12)
    assert np.allclose(
        matrices["inverse"].loc[terms, terms],
        np.linalg.pinv(x) @ np.linalg.pinv(x).T,
        atol=0,
    )
    assert read_report(tmp_path, "eigenpairs").eigenvalue.sum() == pytest.approx(
        np.trace(x.T @ x)
    )
    assert read_report(tmp_path, "determinant").determinant.item() == pytest.approx(
        np.linalg.det(x.T @ x)
    )


def test_polynomial_regression_matches_least_squares(spark, tables, standardized):
    features, y = standardized
    result = to_indexed_pandas(
        housing_regression.polynomial_regression(spark, tables), "term"
    )
    x = np.column_stack(
        [features.assign(intercept=1.0).eval(term) for term in result.index]
    )
    assert len(result) == 45
    assert np.allclose(result.coefficient, fit_least_squares(x, y)[0])
    assert np.allclose(result.r2, r2(y, x @ result.coefficient))


def test_penalized_regression_matches_reference_solver(spark, tables, standardized):
    features, y = standardized
    result = to_indexed_pandas(
        housing_regression.penalized_regression(spark, tables), "model", "term"
    )
    for model, penalty in {
        "ridge": (0, 1 / len(y)),
        "lasso": (0.1, 0),
        "elastic_net": (0.05, 0.05),
    }.items():
        actual = result.loc[model].loc[HOUSING_FEATURES]
        expected = fit_elastic_net(features.to_numpy(), y, *penalty)
        assert np.allclose(actual.coefficient, expected)
        assert actual.selected.tolist() == (expected != 0).tolist()
        assert result.coefficient[model, "intercept"] == pytest.approx(y.mean())


def test_batch_gradient_descent_matches_numpy_at_each_step(spark, tables, standardized):
    features, y = standardized
    result = to_indexed_pandas(
        housing_regression.batch_gradient_descent(spark, tables), "step"
    )
    x = build_design_matrix(features, HOUSING_FEATURES)
    theta = np.zeros(9)
    for step in range(1, 1001):
        theta = theta - 0.2 / len(y) * x.T @ (x @ theta - y)
        assert np.allclose(
            [*result.theta[step], result.mse[step]],
            [*theta, np.mean((x @ theta - y) ** 2)],
        )


def test_minibatch_gradient_descent_approaches_optimum_for_each_penalty(
    spark, tables, standardized
):
    x, y = standardized[0].to_numpy(), standardized[1]
    result = to_indexed_pandas(
        housing_regression.minibatch_gradient_descent(spark, tables), "penalty"
    )
    for name, (l1, l2) in {
        "none": (0, 0),
        "l2": (0, 1),
        "l1": (0.1, 0),
        "elastic_net": (0.05, 0.05),
    }.items():
        fits = (result.intercept[name], result.weights[name]), (
            y.mean(),
            fit_elastic_net(x, y, l1, l2),
        )
        objective, optimum = (
            np.mean((b + x @ w - y) ** 2) / 2 + l1 * np.abs(w).sum() + l2 / 2 * w @ w
            for b, w in fits
        )
        assert result.objective[name] == pytest.approx(objective)
        assert objective <= 1.2 * optimum
        assert 5 < result.epochs[name] < 1000


def test_wide_deep_network_restores_best_epoch_and_resumes_training(
    spark, tables, tmp_path
):
    result = to_indexed_pandas(
        housing_regression.wide_deep_network(spark, tables, str(tmp_path / "whole")),
        "district_id",
    )
    history = read_report(tmp_path / "whole", "history").set_index("epoch").sort_index()
    best_epoch = result.best_epoch.iloc[0]
    test_df = result[result.split == "test"]
    validation_df = result[result.split == "validation"]
    assert len(test_df) == math.ceil(len(result) / 4)
    assert len(validation_df) == math.ceil((len(result) - len(test_df)) / 4)
    assert history.validation_loss.idxmin() == best_epoch
    assert len(history) == min(best_epoch + 10, 100)
    validation_mse = np.mean((validation_df.actual - validation_df.prediction) ** 2)
    assert validation_mse == pytest.approx(history.validation_loss[best_epoch], 1e-4)
    assert r2(test_df.actual, test_df.prediction) > 0.5

    housing_regression.wide_deep_network(
        spark, tables, str(tmp_path / "parts"), max_epochs=2
    )
    housing_regression.wide_deep_network(
        spark, tables, str(tmp_path / "parts"), max_epochs=4, resume=True
    )
    assert np.allclose(
        read_report(tmp_path / "parts", "history").set_index("epoch").sort_index(),
        history.head(4),
    )


def test_fully_grown_tree_overfits_training_data(spark, tables, districts, tmp_path):
    result = to_indexed_pandas(
        housing.tree_overfitting(spark, tables, str(tmp_path)), "model", "district_id"
    )
    full = result.loc["full"]
    shallow = result.loc["shallow"]
    assert full.index.equals(
        districts.dropna(subset=HOUSE_VALUE).index
    ) and full.split.equals(shallow.split)
    train_df = districts.loc[full.index[full.split == "train"]]
    group_means = train_df.groupby(
        [*HOUSING_FEATURES, housing.PROXIMITY], dropna=False
    )[HOUSE_VALUE].transform("mean")
    assert np.allclose(full.prediction[train_df.index], group_means)
    assert shallow.prediction.nunique() <= 16
    test_mask = full.split == "test"
    assert 0.05 < r2(full.actual[test_mask], full.prediction[test_mask]) < 0.75
    assert r2(shallow.actual[test_mask], shallow.prediction[test_mask]) > 0.45
    expected_rmse = ((result.prediction - result.actual) ** 2).groupby(
        ["model", result.split]
    ).transform("mean") ** 0.5
    assert np.allclose(result.rmse, expected_rmse, atol=1e-6)
    report = read_report(tmp_path, "rmse").set_index("model")
    assert (
        report.train["full"] < report.train["shallow"]
        and report.train["full"] < report.test["full"] / 3
    )


def test_linear_and_polynomial_learning_curves_match_numpy(spark, tables, districts):
    result = to_indexed_pandas(
        housing_regression.underfit_overfit_curves(spark, tables), "model", "train_rows"
    )
    x, y = districts[["median_income", HOUSE_VALUE]].dropna().to_numpy().T
    holdout_mask = np.arange(1, len(x) + 1) % 5 == 0
    sizes = list(result.loc["linear"].index)
    assert (
        sizes[:3] == [20, 40, 80]
        and sizes[-2] < sizes[-1] == (~holdout_mask).sum() <= 2 * sizes[-2]
    )
    for (model, size), errors in result.iterrows():
        train_indices = np.flatnonzero(~holdout_mask)[:size]
        polynomial = np.polynomial.Chebyshev.fit(
            x[train_indices], y[train_indices], 1 if model == "linear" else 10
        )
        expected = [
            np.sqrt(np.mean((polynomial(x[rows]) - y[rows]) ** 2))
            for rows in (train_indices, holdout_mask)
        ]
        assert errors.tolist() == pytest.approx(expected, rel=1e-6)


def test_learning_curve_rmse_is_null_with_too_few_rows(spark, small_tables):
    result = to_indexed_pandas(
        housing_regression.underfit_overfit_curves(spark, small_tables, [0, 1, 10]),
        "model",
        "train_rows",
    )
    assert list(result.dropna(how="all").index) == [("linear", 10)]
