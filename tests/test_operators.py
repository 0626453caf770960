"""Tests for DataFrame operators and column functions against hand-computed results."""

import datetime
import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType

from quern.functions import arrays, labels, numeric, strings, student
from quern.operators import (
    cleaning,
    correlation,
    curves,
    features,
    metrics,
    ordering,
    periods,
    profiling,
    text,
)
from quern.sources import files
from quern.sources.outputs import write_delimited
from tests.support import rows, two_sided_t_pvalue


def make_single_column_df(spark, values, data_type="DOUBLE"):
    return spark.createDataFrame([(value,) for value in values], f"x {data_type}")


def test_delimited_text_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, ' a;"b"\nc ', 0.1 + 0.2), (2, None, None)], "id INT, note STRING, x DOUBLE"
    )
    write_delimited(df, str(tmp_path / "out"), ";", header=True, missing="NA")
    assert rows(
        files.read_delimited(
            spark, str(tmp_path / "out"), df.schema, ";", True, "NA", True
        )
    ) == rows(df)


def test_generates_sequential_ids_when_key_column_is_missing(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"N","x"\n3.0,NA\n4,1.5\n')
    (tmp_path / "b.csv").write_text('"N","x"\n5,NaN\n')
    df = files.read_named_columns(
        spark, str(tmp_path), "id BIGINT, x DOUBLE, n INT, absent STRING", "id"
    )
    assert rows(df) == [(1, None, 3, None), (2, 1.5, 4, None), (3, None, 5, None)]


def test_parses_whitespace_delimited_fields(spark):
    lines_df = make_single_column_df(
        spark, ["  1700 \t 5.0", "year spots", "1701"], "STRING"
    )
    parsed_df = files.parse_positional(
        lines_df, [files.Field("year", 0), files.Field("spots", 1)], None, "x"
    )
    assert rows(parsed_df.drop("x")) == [(None, None), (1700, 5), (1701, None)]


def test_period_statistics_accepts_timestamps(spark):
    values = [(datetime.datetime(2007, 1, day), day) for day in (2, 9)]
    readings_df = spark.createDataFrame(values, "at TIMESTAMP_NTZ, x INT")
    assert rows(
        periods.period_statistics(
            readings_df, "at", [periods.value_range("x")], "month"
        )
    ) == [("200701", 2, 7)]


def test_selects_columns_by_position_and_type(spark):
    df = spark.createDataFrame([], "`a.b` INT, c STRING, d DOUBLE, e INT")
    assert cleaning.select_columns(
        df, drop=[3], kind=NumericType, rename={"d": "f"}
    ).columns == ["a.b", "f"]


def test_finds_incomplete_and_duplicate_rows(spark):
    df = spark.createDataFrame(
        [(4, 1.0), (2, 1.0), (3, None), (1, math.nan), (5, None)], "id INT, x DOUBLE"
    )
    assert rows(cleaning.incomplete_rows(df).select("id")) == [(1,), (3,), (5,)]
    assert rows(cleaning.duplicate_rows(df, ["x"], "id")) == [(4, 1.0), (5, None)]


def test_iqr_filter_removes_only_outliers(spark):
    assert rows(
        cleaning.iqr_filter(
            make_single_column_df(spark, [1, 2, 3, 4, 100], "INT"), ["x"]
        )
    ) == [(1,), (2,), (3,), (4,)]


def test_cut_uses_right_closed_intervals(spark):
    binned_df = make_single_column_df(spark, [0.0, 1.5, 1.6, math.nan]).select(
        labels.cut("x", [0, 1.5, math.inf], ["low", "high"])
    )
    assert [label for (label,) in binned_df.collect()] == [None, "low", "high", None]


def test_histogram_accepts_custom_bin_width(spark):
    histogram_df = profiling.histogram(
        make_single_column_df(spark, [0.0, 0.3, 0.9]), ["x"], widths={"x": 0.3}
    )
    assert rows(histogram_df.select("bin", "n")) == [(0, 1), (1, 1), (2, 1)]


def test_target_correlations_handles_constant_and_perfectly_correlated_columns(spark):
    df = spark.createDataFrame(
        [(1, 2, 0.1), (2, 4, 0.1), (3, 6, 0.1)], "x INT, y INT, z DOUBLE"
    )
    correlations_df = correlation.target_correlations(df, ["z", "x"], "y")
    assert rows(correlations_df) == [
        ("x", 3, 1.0, None, 0.0, True, 1),
        ("z", 3, None, None, None, False, 2),
    ]


def test_lag_features_are_ordered_most_recent_first(spark):
    series_df = ordering.add_row_numbers(
        make_single_column_df(spark, [3.0, 1.0, 4.0, 2.0]), ["x"]
    ).withColumn("s", lit(0))
    assert rows(ordering.build_lag_features(series_df, "s", "x", lags=2)) == [
        (0, 3, 3, [2, 1]),
        (0, 4, 4, [3, 2]),
    ]


def test_ngrams_do_not_cross_document_boundaries(spark):
    ngrams_df = text.top_ngrams(
        make_single_column_df(spark, ["a b", "c d e", "f", None], "STRING"),
        "x",
        [],
        {2: 9, 3: 9},
    )
    assert rows(ngrams_df.select("ngram")) == [("a b",), ("c d",), ("c d e",), ("d e",)]


def test_metrics_handle_tied_scores_and_no_positive_predictions(spark):
    scored_df = spark.createDataFrame(
        [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label INT, score DOUBLE"
    )
    assert rows(
        curves.area_under_roc(curves.score_curve(scored_df, "label", "score"))
    ) == [(2, 2, 0.875)]
    assert rows(metrics.binary_metrics(scored_df, "label", lit(False))) == [
        (4, 0, 0, 2, 2, 0.5, 0, 0, 0)
    ]


def test_average_history_truncates_to_shortest_run(spark):
    history_df = spark.createDataFrame(
        [
            ("a", 1, 4.0, 5.0),
            ("a", 2, 0.0, 1.0),
            ("a", 3, 9.0, 9.0),
            ("b", 1, 2.0, 7.0),
            ("b", 2, 0.0, 3.0),
        ],
        "run STRING, epoch INT, loss DOUBLE, validation_loss DOUBLE",
    )
    assert rows(metrics.average_history(history_df, "run")) == [
        (1, 2, 3, 6, 2),
        (2, 2, 0, 2, None),
    ]


@pytest.mark.parametrize(
    ("strategy", "fill"), [("median", 1.5), ("mean", 3.0), ("mode", 1.0), (7, 7.0)]
)
def test_missing_values_are_imputed(spark, strategy, fill):
    model = features.Impute(inputCols=["x"], strategy=strategy).fit(
        make_single_column_df(spark, [1.0, 1.0, 2.0, 8.0, None])
    )
    assert rows(
        model.transform(make_single_column_df(spark, [None, math.nan, 9.0]))
    ) == [(fill,), (fill,), (9.0,)]


def test_scalers_apply_fitted_parameters_to_unseen_data(spark):
    train_df = make_single_column_df(spark, [1.0, 3.0])
    test_df = make_single_column_df(spark, [None, 5.0])
    for stage, expected in [
        (features.Standardize(inputCols=["x"]), 3),
        (features.Rescale(inputCols=["x"]), 3),
        (features.Rescale(inputCols=["x"], low=0.0, bounds=[0, 10]), 0.5),
    ]:
        assert rows(stage.fit(train_df).transform(test_df)) == [(None,), (expected,)]


def test_preprocessing_stages_work_with_cross_validator(spark):
    df = spark.range(1, 41, numPartitions=2).selectExpr(
        "id AS a", "id % 7 + 1 AS b", "'c' AS c", "a / b AS label"
    )
    stages = features.build_preprocessing_pipeline(
        ["a", "b"], ["c"], {"ratio": ("b", "a")}
    ).getStages()
    param_grid = (
        ParamGridBuilder()
        .addGrid(stages[1].ratios, [{"ratio": ("b", "a")}, {"ratio": ("a", "b")}])
        .build()
    )
    pipeline = Pipeline(stages=[*stages, features.ToVector(), LinearRegression()])
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=param_grid,
        evaluator=RegressionEvaluator(),
        numFolds=2,
    )
    inverted_ratio_rmse, correct_ratio_rmse = cv.fit(df).avgMetrics
    assert correct_ratio_rmse < 1e-3 < inverted_ratio_rmse


def test_array_and_scalar_helpers(spark):
    values, pad_value = lit([2, 3, 4, 5]), lit(0)
    cases = [
        (arrays.pad_or_truncate(values, 3, pad_value), [3, 4, 5]),
        (arrays.pad_or_truncate(lit([2]), 3, pad_value), [2, 0, 0]),
        (arrays.fill_with_mean(lit([1.0, None, 5.0])), [1, 3, 5]),
        (arrays.argmax(lit([1, 7, 7])), 1),
        (numeric.floor_modulo(lit(7.0), -2.0), -1),
        (numeric.floor_divide(lit(1e300), 2.0), 5e299),
        (strings.find(lit("abc"), "x"), -1),
    ]
    assert list(spark.range(1).select(*(column for column, _ in cases)).first()) == [
        expected for _, expected in cases
    ]


@pytest.mark.parametrize("freedom", [1, 2, 7, 300, 20_000])
def test_student_t_p_values_match_numerical_integration(freedom):
    for t in (0.01, 0.7, -2.0, 6.0):
        assert student.two_sided_p_value(t, freedom) == pytest.approx(
            two_sided_t_pvalue(t, freedom), rel=1e-8
        )
    assert two_sided_t_pvalue(
        student.critical_value(0.95, freedom), freedom
    ) == pytest.approx(0.05)


@pytest.mark.parametrize("freedom", [10**7, 10**8, 10**12])
def test_student_t_p_values_converge_to_normal(freedom):
    for t in (0.3, 1.7, 1.96, 4.0):
        assert student.two_sided_p_value(t, freedom) == pytest.approx(
            math.erfc(t / math.sqrt(2)), rel=1e-4
        )


def test_summaries_handle_empty_dataframe(spark):
    empty_df = spark.createDataFrame([], "x DOUBLE, y DOUBLE").limit(0)
    assert rows(profiling.describe(empty_df, ["x"])) == [("x", 0, *[None] * 9)]
    assert rows(profiling.describe_categorical(empty_df, ["x"])) == [
        ("x", 0, 0, 0, None, 0)
    ]
    assert rows(correlation.trend_lines(empty_df, ["x"], "y")) == [
        ("x", 0, None, None, None)
    ]
    for result in (
        profiling.histogram(empty_df, ["x"]),
        profiling.box_summary(empty_df, ["x"]),
        profiling.value_counts(empty_df, ["x"]),
        ordering.add_row_numbers(empty_df, ["x"]),
        curves.score_curve(empty_df, "y", "x"),
    ):
        assert rows(result) == []
