"""Tests for Spark job counts when preprocessing cross-validation folds and loading saved stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline

from quern.models.examples import prepare_per_fold
from quern.operators import features
from tests.scratch import counted_jobs
from tests.support import to_indexed_pandas


@pytest.fixture
def table(spark):
    numeric_exprs = (
        "if(id % 7 = 0, NULL, round(sin(id), 1)) AS a",
        "double(id % 11) AS b",
    )
    category_expr = (
        "CASE WHEN id = 3 THEN 'rare' WHEN id % 3 > 0 THEN string(id % 3) END AS kind"
    )
    return spark.range(0, 120, numPartitions=2).selectExpr(
        "id", "int(id % 5) AS fold", *numeric_exprs, category_expr
    )


def test_preprocessing_five_folds_runs_no_more_jobs_than_single_fit(spark, table):
    pipeline = features.build_preprocessing_pipeline(
        ["a", "b"], ["kind"], {"ratio": ("a", "b")}
    )
    with counted_jobs(spark) as single_fit_jobs:
        pipeline.fit(table)
    with counted_jobs(spark) as shared_scan_jobs:
        prepare_per_fold(table, 5, pipeline)
    assert len(shared_scan_jobs) <= len(single_fit_jobs)


@pytest.mark.parametrize("strategy", ["median", "mean", "mode", 0])
def test_shared_scan_imputers_match_independent_fits(table, strategy):
    subsets = [
        table.where(predicate) for predicate in ("fold != 3", "id < 20", "id < 0")
    ]
    imputer = features.Impute(inputCols=["a", "b"], strategy=strategy)
    for shared_scan_model, df in zip(
        features.fit_each(imputer, subsets), subsets, strict=True
    ):
        assert shared_scan_model.getOrDefault("fills") == imputer.fit(df).getOrDefault(
            "fills"
        )


def test_shared_scan_pipelines_match_independent_fits(table):
    subsets = [table.where(predicate) for predicate in ("fold != 3", "id < 20")]
    stages = features.build_preprocessing_pipeline(
        ["a"], ["kind"], {"ratio": ("a", "b")}
    ).getStages()
    pipeline = Pipeline(stages=[features.Rescale(inputCols=["b"]), *stages])
    for shared_scan_model, df in zip(
        features.fit_each(pipeline, subsets), subsets, strict=True
    ):
        vectors = (
            np.stack(to_indexed_pandas(model.transform(table), "id").features)
            for model in (shared_scan_model, pipeline.fit(df))
        )
        assert np.array_equal(*vectors)


def test_loading_stage_triggers_no_spark_jobs(spark, tmp_path):
    saved = features.ImputeModel(fills={"a": 0.1, "b": None})
    saved.save(str(tmp_path / "stage"))
    with counted_jobs(spark) as jobs:
        loaded = features.ImputeModel.load(str(tmp_path / "stage"))
    assert (loaded.uid, loaded.getOrDefault("fills"), jobs) == (
        saved.uid,
        {"a": 0.1, "b": None},
        [],
    )
