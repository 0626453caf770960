"""Heart disease jobs: join the feature and target tables, validate the records, and fit models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quern.functions.columns import nan_to_null
from quern.models.linear import least_squares
from quern.models.moments import moments_by
from quern.operators import cleaning, correlation
from quern.operators.alignment import full_outer_join, anti_join, semi_join
from quern.operators.splitting import random_split
from quern.runtime import create_local_df, materialize
from quern.sources.outputs import JobOutputs
from quern.sources.tables import HEART_FEATURES, read_table

PATIENT_ID = "patient_id"
SEVERITY = "num"


def clean_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Full outer join features and targets, adding a ``status`` column with ``clean`` or the rejection reason.

    Writes invalid rows to ``rejected`` and the remaining rows to ``clean``.
    """
    features_df = nan_to_null(read_table(spark, source, "heart_features"))
    joined_df = full_outer_join(features_df, _read_diagnoses(spark, source), PATIENT_ID)
    status = (
        when(~col("in_left"), "no_features")
        .when(~col("in_right"), "no_target")
        .when(~cleaning.is_complete(joined_df, HEART_FEATURES), "incomplete")
        .otherwise("clean")
    )
    patients = materialize(
        joined_df.select(PATIENT_ID, status.alias("status"), *HEART_FEATURES, SEVERITY)
    )
    rejected_df = patients.filter("status != 'clean'")
    JobOutputs(spark, output).tables(
        rejected=rejected_df,
        clean=anti_join(patients, rejected_df, PATIENT_ID).drop("status"),
    )
    return patients


def zscore_outliers(
    spark: SparkSession, source: str, output: str | None = None, threshold: float = 2.5
) -> DataFrame:
    """Return values whose absolute z-score exceeds ``threshold`` and write their full rows to ``outlier_rows``."""
    patients = materialize(_read_complete_patients(spark, source))
    outliers_df = cleaning.zscore_outliers(
        patients, PATIENT_ID, [*HEART_FEATURES, SEVERITY], threshold
    )
    JobOutputs(spark, output).table(
        "outlier_rows", semi_join(patients, outliers_df, PATIENT_ID)
    )
    return outliers_df


def target_correlations(
    spark: SparkSession, source: str, alpha: float = 0.05
) -> DataFrame:
    """Rank features by correlation with severity and flag those that are significant at level ``alpha``."""
    return correlation.target_correlations(
        _read_complete_patients(spark, source), HEART_FEATURES, SEVERITY, alpha
    )


def severity_regression(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict severity by least squares with an 80/20 train/test split, and report coefficients and test metrics."""
    patients = random_split(
        materialize(_read_complete_patients(spark, source)), PATIENT_ID, test=0.2
    )
    moments_by_split = moments_by(patients, "split", [*HEART_FEATURES, SEVERITY])
    model = least_squares(moments_by_split["train"], HEART_FEATURES, SEVERITY)
    test_moments = moments_by_split["test"]
    JobOutputs(spark, output).reports(
        coefficients=create_local_df(
            spark, model.terms.items(), "term STRING, coefficient DOUBLE"
        ),
        test_metrics=create_local_df(
            spark,
            [(model.mse(test_moments), model.r2(test_moments))],
            "mse DOUBLE, r2 DOUBLE",
        ),
    )
    return patients.select(
        PATIENT_ID, "split", SEVERITY, model.prediction.alias("prediction")
    )


def _read_diagnoses(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "heart_targets").dropDuplicates([PATIENT_ID])


def _read_complete_patients(spark: SparkSession, source: str) -> DataFrame:
    features_df = cleaning.drop_incomplete(read_table(spark, source, "heart_features"))
    return features_df.join(_read_diagnoses(spark, source), PATIENT_ID)
