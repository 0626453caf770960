"""Tests for the wine and crime models against NumPy reference fits on the splits the jobs return."""

import math

import numpy as np
import pandas as pd
import pytest

from quern.plans import crime, wine, wine_sql
from quern.sources.tables import TOWN_COLUMNS, WINE_FEATURES
from tests.awkward import write_table
from tests.support import (
    build_design_matrix,
    run_backward_elimination,
    to_indexed_pandas,
    fit_least_squares,
    r2,
    read_report,
    rows,
    run_sql,
    read_input_table,
    two_sided_t_pvalue,
)


@pytest.fixture(scope="module")
def inliers(tables) -> pd.DataFrame:
    samples = (
        run_sql(tables, wine_sql.IQR_FILTERED_SAMPLES)
        .to_pandas()
        .set_index("sample_id")
        .sort_index()
    )
    return samples.assign(color_white=samples.color == "white")


@pytest.fixture(scope="module")
def towns(tables) -> pd.DataFrame:
    return read_input_table(tables, "districts", "district_id")[
        crime.MODEL_COLUMNS
    ].dropna()


def find_redundant_features(df: pd.DataFrame, cutoff: float) -> list[str]:
    abs_correlations = df[TOWN_COLUMNS].corr().abs() - np.eye(12)
    dropped = []
    for name in abs_correlations.sum().sort_values(ascending=False).index:
        if abs_correlations[name].drop(dropped).max() > cutoff:
            dropped.append(name)
    return dropped


def refit_and_predict(
    df: pd.DataFrame, train_mask: pd.Series, terms: list[str], target: str
) -> np.ndarray:
    x = build_design_matrix(df, terms)
    return x @ fit_least_squares(x[train_mask], df[target][train_mask])[0]


def test_files_load_unions_red_and_white_samples(spark, tmp_path):
    header = ";".join(
        f'"{name.replace("_", " ")}"' for name in ["sample_id", *wine.NUMERIC_COLUMNS]
    )
    (tmp_path / "red.csv").write_text(
        f"{header}\n1;NA{';0.30000000000000004' * 10};5\n"
    )
    (tmp_path / "white.csv").write_text(f"{header}\n2{';1' * 11};NA\n")
    result = wine.files_load(
        spark, str(tmp_path / "red.csv"), str(tmp_path / "white.csv"), str(tmp_path)
    )
    assert rows(result) == [
        (1, "red", None, *[0.1 + 0.2] * 10, 5),
        (2, "white", *[1.0] * 11, None),
    ]
    missing = read_report(tmp_path, "missing_values").query("missing > 0")
    assert sorted(zip(missing.color, missing.column_name)) == [
        ("red", "fixed_acidity"),
        ("white", "quality"),
    ]


def test_iqr_filter_raises_when_no_rows_remain(spark, tmp_path):
    with pytest.raises(ValueError, match="No row remains"):
        wine.iqr_filter(
            spark,
            write_table(tmp_path, "wine_samples", [(1, "red", None, *[1.0] * 10, 5)]),
        )


def test_regression_summary_matches_ols_statistics(spark, tables, tmp_path):
    samples = (
        read_input_table(tables, "wine_samples")
        .dropna()
        .eval("color_white = color == 'white'")
    )
    terms = [*WINE_FEATURES, "color_white"]
    dof = len(samples) - 13
    result = to_indexed_pandas(
        wine.regression_summary(spark, tables, str(tmp_path)), "term"
    ).loc[["intercept", *terms]]
    estimates, std_errors = fit_least_squares(
        build_design_matrix(samples, terms), samples.quality
    )
    residuals = samples.quality - build_design_matrix(samples, terms) @ estimates
    r_squared = 1 - residuals.var() / samples.quality.var()
    assert np.allclose(
        result[["estimate", "std_error", "t"]].T,
        [estimates, std_errors, estimates / std_errors],
        rtol=1e-7,
    )
    assert np.allclose(
        result.p_value,
        [two_sided_t_pvalue(t, dof) for t in result.t],
        rtol=1e-6,
        atol=1e-12,
    )
    assert [
        two_sided_t_pvalue(t, dof)
        for t in (result.ci_high - result.ci_low) / 2 / std_errors
    ] == pytest.approx([0.05] * 13)
    expected_fit_stats = [
        math.sqrt((residuals**2).sum() / dof),
        r_squared,
        1 - (1 - r_squared) * (len(samples) - 1) / dof,
        r_squared / 12 / (1 - r_squared) * dof,
    ]
    assert np.allclose(result.iloc[:, -4:], expected_fit_stats)
    residual_quantiles = read_report(tmp_path, "residuals")[
        ["minimum", "q1", "median", "q3", "maximum"]
    ]
    assert np.allclose(residual_quantiles, residuals.quantile([0, 0.25, 0.5, 0.75, 1]))


def test_significance_testing_jobs_raise_on_collinear_terms(spark, awkward_tables):
    for job in (wine.regression_summary, crime.backward_elimination):
        with pytest.raises(ValueError, match="cannot separate"):
            job(spark, awkward_tables)


def test_regression_jobs_drop_predictors_constant_in_training_split(
    spark, awkward_tables
):
    assert (
        "color_white"
        not in wine.quality_regression(spark, awkward_tables).first().terms
    )
    assert crime.regression_study(spark, awkward_tables).first().pruned_terms == [
        "indus",
        "rad",
        "rm",
        "zn",
    ]


def test_quality_regression_runs_backward_elimination_on_training_split(
    spark, tables, inliers, tmp_path
):
    result = to_indexed_pandas(
        wine.quality_regression(spark, tables, str(tmp_path)), "sample_id"
    )
    train_mask = result.split == "train"
    selected_terms, _ = run_backward_elimination(
        inliers[train_mask], [*wine.PREDICTORS, "color_white"], "quality"
    )
    assert train_mask.sum() == len(inliers) * 66 // 100
    assert result.terms.iloc[0].tolist() == sorted(selected_terms)
    assert np.allclose(
        result.prediction,
        refit_and_predict(inliers, train_mask, selected_terms, "quality"),
    )
    assert r2(result.quality[~train_mask], result.prediction[~train_mask]) > 0.12
    assert len(read_report(tmp_path, "correlations")) == 144
    assert len(read_report(tmp_path, "final_terms")) == len(selected_terms) + 1
    squared_correlation = result.quality[~train_mask].corr(result.prediction) ** 2
    assert read_report(
        tmp_path, "test_metrics"
    ).squared_correlation.item() == pytest.approx(squared_correlation)


def test_random_forests_predict_color_and_quality(spark, tables, inliers, tmp_path):
    result = to_indexed_pandas(wine.forests(spark, tables, str(tmp_path)), "sample_id")
    test_df = result[result.split == "test"]
    assert result.index.equals(inliers.index)
    assert test_df.color.value_counts().equals(inliers.color.value_counts() * 34 // 100)
    accuracy = (test_df.color == test_df.predicted_color).mean()
    assert accuracy > 0.92
    assert 0.1 < r2(test_df.quality, test_df.predicted_quality) < 0.55
    assert read_report(tmp_path, "color_confusion").n.sum() == len(test_df)
    assert np.allclose(read_report(tmp_path, "color_metrics").accuracy, accuracy)


def test_out_of_bag_error_decreases_with_more_trees(spark, tables, inliers):
    result = to_indexed_pandas(wine.out_of_bag_curves(spark, tables), "model", "trees")
    train_size = len(inliers) - (inliers.color.value_counts() * 34 // 100).sum()
    for model in ("color", "quality"):
        curve = result.loc[model]
        assert list(curve.index) == list(range(1, 101))
        assert curve.oob_error[100] < curve.oob_error[1]
        assert curve.rows_judged.is_monotonic_increasing
        assert curve.rows_judged[100] == train_size
        assert curve.rows_judged[1] / train_size == pytest.approx(1 / math.e, abs=0.05)
    assert result.oob_error["color", 100] < 0.08


def test_grade_softmax_out_of_fold_probabilities_match_numpy(spark, tables, tmp_path):
    samples = read_input_table(tables, "wine_samples", "sample_id").dropna()
    result = to_indexed_pandas(
        wine.grade_softmax(spark, tables, str(tmp_path)), "sample_id"
    )
    train_mask = result.fold != 1
    features = samples[WINE_FEATURES]
    x = build_design_matrix(
        (features - features[train_mask].mean()) / features[train_mask].std(ddof=0),
        WINE_FEATURES,
    )
    y_one_hot = np.eye(3)[(samples.quality.clip(5, 7) - 5).astype(int)]
    weights = np.zeros((12, 3))
    for _ in range(3000):
        probabilities = np.exp(x @ weights) / np.exp(x @ weights).sum(
            axis=1, keepdims=True
        )
        weights -= (
            x[train_mask].T @ (probabilities - y_one_hot)[train_mask]
            + np.diag([0] + [0.1] * 11) @ weights
        ) / train_mask.sum()
    assert np.allclose(
        np.stack(result.probabilities)[~train_mask],
        probabilities[~train_mask],
        atol=0.002,
    )
    assert np.allclose(
        read_report(tmp_path, "grade_metrics").accuracy,
        (result.grade == result.predicted_grade).mean(),
    )


def test_crime_regression_study_runs_on_raw_csv(spark, towns, tmp_path):
    towns.to_csv(tmp_path / "towns.csv", quoting=2)
    result = to_indexed_pandas(
        crime.regression_study(
            spark, str(tmp_path / "towns.csv"), str(tmp_path), raw=True
        ),
        "district_id",
    )
    train_mask = result.split == "train"
    pruned_terms = [
        name
        for name in TOWN_COLUMNS
        if name not in find_redundant_features(towns[train_mask], 0.5)
    ]
    assert train_mask.sum() == len(towns) * 66 // 100
    for model, terms in {
        "pruned": pruned_terms,
        "final": run_backward_elimination(towns[train_mask], pruned_terms, "crim")[0],
    }.items():
        assert result[f"{model}_terms"].iloc[0].tolist() == sorted(terms)
        assert np.allclose(
            result[f"{model}_prediction"],
            refit_and_predict(towns, train_mask, terms, "crim"),
        )
        assert set(
            read_report(tmp_path, "models").query(f"model == '{model}'").term
        ) == {"intercept", *terms}


def test_redundant_predictors_are_dropped_in_order(spark, tables, towns):
    result = to_indexed_pandas(
        crime.prune_redundant(spark, tables), "cutoff", "column_name"
    )
    for cutoff in (0.5, 0.6):
        assert list(
            result.loc[cutoff].query("not kept").sort_values("drop_order").index
        ) == find_redundant_features(towns, cutoff)
    assert np.allclose(
        result.loc[0.5].mean_abs_r[TOWN_COLUMNS],
        (towns[TOWN_COLUMNS].corr().abs().sum() - 1) / 11,
    )


def test_insignificant_predictors_are_dropped_in_order(spark, tables, towns):
    result = to_indexed_pandas(crime.backward_elimination(spark, tables), "predictor")
    selected_terms, dropped_terms = run_backward_elimination(
        towns, TOWN_COLUMNS, "crim"
    )
    assert list(result.dropped_in_round.dropna().sort_values().index) == dropped_terms
    assert result.dropped_in_round.notna().equals(result.p_value > 0.05)
    assert np.allclose(
        result.estimate[selected_terms],
        fit_least_squares(build_design_matrix(towns, selected_terms), towns.crim)[0][
            1:
        ],
    )


def test_class_logit_satisfies_likelihood_equations(spark, tables, towns, tmp_path):
    result = to_indexed_pandas(
        crime.class_logit(spark, tables, str(tmp_path)), "district_id"
    )
    q1, q3 = towns.crim.quantile([0.25, 0.75])
    assert (
        result.crime_class
        == np.select([towns.crim > q3, towns.crim < q1], ["high", "low"], "medium")
    ).all()
    train_mask = result.split == "train"
    assert (
        result.crime_class[~train_mask].value_counts()
        - result.crime_class.value_counts() * 34 // 100
        == 0
    ).all()
    terms = sorted(
        set(TOWN_COLUMNS) - set(find_redundant_features(towns[train_mask], 0.6))
    )
    assert result.terms.iloc[0].tolist() == terms

    probabilities = result.loc[train_mask, ["p_high", "p_low", "p_medium"]].to_numpy()
    y_one_hot = pd.get_dummies(result.crime_class[train_mask]).to_numpy()
    assert (
        np.abs(
            build_design_matrix(towns[train_mask], terms).T
            @ (y_one_hot - probabilities)
        ).max()
        < 1e-6 * train_mask.sum()
    )
    deviance = -2 * np.log(probabilities[y_one_hot]).sum()
    assert np.allclose(
        read_report(tmp_path, "fit"), [deviance, deviance + 4 * (len(terms) + 1)]
    )
    assert (read_report(tmp_path, "coefficients").std_error > 0).sum() == 2 * (
        len(terms) + 1
    )
