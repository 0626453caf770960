"""Tests for the diabetes and heart disease models."""

import math

import numpy as np
import pandas as pd
import pytest
from quern.operators.features import ToVector
from quern.plans import heart, heart_sql
from quern.sources.tables import HEART_FEATURES, read_table
from tests.support import (
    build_design_matrix,
    to_indexed_pandas,
    fit_least_squares,
    r2,
    read_report,
    run_sql,
    two_sided_t_pvalue,
)


@pytest.fixture(scope="module")
def patients(tables) -> pd.DataFrame:
    pdf = run_sql(tables, heart_sql.PATIENT_STATUS).to_pandas()
    return pdf[pdf.status == "clean"].set_index("patient_id").sort_index()


def test_patients_are_written_to_clean_rejected_and_outlier_tables(
    spark, awkward_tables, tmp_path
):
    status = to_indexed_pandas(
        heart.clean_table(spark, awkward_tables, str(tmp_path)), "patient_id"
    ).status
    outliers = to_indexed_pandas(
        heart.zscore_outliers(spark, awkward_tables, str(tmp_path))
    )
    assert sorted(pd.read_parquet(tmp_path / "clean").patient_id) == list(
        status.index[status == "clean"]
    )
    assert sorted(pd.read_parquet(tmp_path / "rejected").patient_id) == list(
        status.index[status != "clean"]
    )
    assert (
        sorted(pd.read_parquet(tmp_path / "outlier_rows").patient_id)
        == sorted(set(outliers.patient_id))
        != []
    )


def test_severity_correlations_are_ranked_and_tested_for_significance(
    spark, tables, patients
):
    result = to_indexed_pandas(heart.target_correlations(spark, tables), "rank")
    n = len(patients)
    r = patients[HEART_FEATURES].corrwith(patients.num).sort_values(ascending=False)
    t = r * np.sqrt((n - 2) / (1 - r**2))
    assert result.feature.tolist() == list(r.index)
    assert np.allclose(result.r, r)
    assert np.allclose(result.t, t)
    assert np.allclose(
        result.p_value,
        [two_sided_t_pvalue(value, n - 2) for value in t],
        rtol=1e-6,
        atol=1e-12,
    )
    assert result.kept.equals(result.p_value < 0.05)


def test_severity_regression_fits_on_training_split_only(
    spark, tables, patients, tmp_path
):
    result = to_indexed_pandas(
        heart.severity_regression(spark, tables, str(tmp_path)), "patient_id"
    )
    x = build_design_matrix(patients, HEART_FEATURES)
    is_test = result.split == "test"
    assert is_test.sum() == math.ceil(len(patients) / 5)
    assert np.allclose(
        result.prediction, x @ fit_least_squares(x[~is_test], patients.num[~is_test])[0]
    )
    assert read_report(tmp_path, "test_metrics").r2.item() == pytest.approx(
        r2(result.num[is_test], result.prediction[is_test])
    )
    assert r2(result.num[is_test], result.prediction[is_test]) > 0.35
