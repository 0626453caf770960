"""Tests for code paths specific to large or skewed tables, triggered by lowering their thresholds."""

import sys
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, desc, explode, expr, spark_partition_id

from quern import runtime
from quern.models import (
    blocks,
    examples,
    forecasting,
    oversampling,
)
from quern.operators import (
    cleaning,
    lookup,
    ordering,
    profiling,
    quantiles,
    splitting,
    text,
)
from quern.plans import posts, posts_sql, weather, wine
from quern.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_examples_df,
    to_indexed_pandas,
    nearest,
    get_physical_plan,
    r2,
    rows,
    run_sql,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.fixture
def rng() -> np.random.Generator:
    return np.random.default_rng(0)


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and value, and one group key is null."""
    return spark.range(3000).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', nullif(string(id % 5), '4')) AS g",
        "if(id % 3 = 0, 0.5D, sin(id)) AS x",
    )


def test_row_numbers_and_running_totals_span_range_partitions(skewed, many_partitions):
    expected = (
        to_indexed_pandas(skewed, "id")
        .fillna("none")
        .sort_values(["x", "id"])
        .groupby("g")
        .x
    )
    numbered = to_indexed_pandas(
        ordering.add_row_numbers(skewed, ["x", "id"], ["g"], size="size"), "id"
    )
    assert np.array_equal(numbered.position, expected.cumcount().sort_index() + 1)
    assert np.array_equal(numbered["size"], expected.transform("size").sort_index())
    totals = to_indexed_pandas(
        ordering.add_running_totals(skewed, ["x", "id"], ["x"], ["g"]), "id"
    )
    assert np.allclose(totals.x_so_far, expected.cumsum().sort_index())


def test_tied_sort_keys_are_distributed_across_partitions(skewed, many_partitions):
    numbered = to_indexed_pandas(
        ordering.add_row_numbers(skewed, ["x"]).withColumn(
            "task", spark_partition_id()
        ),
        "position",
    )
    assert list(numbered.index) == list(range(1, 3001))
    assert numbered.x.is_monotonic_increasing
    assert numbered.task.value_counts().max() < 600


def test_lags_cross_chunk_boundaries(skewed, monkeypatch):
    series_df = ordering.add_row_numbers(skewed, ["id"], ["g"])
    expected = rows(ordering.build_lag_features(series_df, "g", "id"))
    monkeypatch.setattr(ordering, "LAG_CHUNK_ROWS", 13)
    assert rows(ordering.build_lag_features(series_df, "g", "id")) == expected


def test_top_k_per_group_uses_pre_shuffle_limit_or_salting(spark, skewed):
    assert (
        "Partial"
        in get_physical_plan(ordering.top_k_per_group(skewed, ["g"], ["id"], 5)).split(
            "Exchange"
        )[-1]
    )
    large_k_df = ordering.top_k_per_group(skewed, [col("id") < 2000], ["id"], 1200)
    assert sorted(to_indexed_pandas(large_k_df).id) == [
        *range(1200),
        *range(2000, 3000),
    ]


def test_quantiles_are_exact_after_repeated_bucket_splits(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKET_PARTS", 30)
    df = spark.range(200_000).selectExpr("if(id % 3 = 0, 1, exp(9 * sin(id))) AS x")
    probabilities = [0, 0.01, 0.25, 0.5, 0.9, 1]
    assert np.allclose(
        quantiles.column_quantiles(df, ["x"], probabilities)["x"],
        to_indexed_pandas(df).x.quantile(probabilities),
        1e-13,
    )


def test_splits_are_independent_of_partitioning_and_row_order(skewed):
    for split in (
        lambda df: splitting.stratified_split(df, "id", ["g"]),
        lambda df: splitting.assign_folds(df, "id", 7, ["g"]),
        lambda df: splitting.assign_repeated_holdouts(df, "id", 3, 0.33),
    ):
        assert rows(split(skewed)) == rows(
            split(skewed.repartition(3, "x").sortWithinPartitions(desc("id")))
        )


def test_folds_are_balanced_when_strata_exceed_max_groups(skewed, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_GROUPS", 2)
    assignments = to_indexed_pandas(
        splitting.assign_folds(skewed, "id", 7, ["g"]), "id"
    )
    fold_sizes = pd.crosstab(assignments.g.fillna("none"), assignments.fold).to_numpy()
    assert np.ptp(fold_sizes, axis=1).max() == np.ptp(fold_sizes.sum(axis=0)) == 1


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: splitting.stratified_split(df, "id", ["g", "h"], test=1 / 3),
        lambda df: splitting.split_each_class(df, "id", "h"),
        lambda df: splitting.assign_folds(df, "id", 7, ["h", "g"]),
        lambda df: profiling.box_summary(df, ["x", "id"], ["g", "h"], reach=0.2),
    ],
    ids=["stratified_split", "split_each_class", "assign_folds", "box_summary"],
)
def test_high_cardinality_fallback_returns_same_rows(
    skewed, many_partitions, monkeypatch, operator
):
    input_df = skewed.withColumn("h", expr("nullif(int(sqrt(id)) - 9, 3)"))
    expected = rows(operator(input_df))
    monkeypatch.setattr(quantiles, "MAX_GROUPS", 2)
    assert rows(operator(input_df)) == expected


def test_oversampling_balances_classes_across_many_skewed_groups(spark, monkeypatch):
    monkeypatch.setattr(oversampling, "SAMPLES_PER_BLOCK", 100)
    df = spark.range(9_000).selectExpr(
        "id",
        "int(least(id DIV 5, 1200)) AS fold",
        "id % 5 < 2 AS rare",
        "array(sin(id), cos(id)) AS features",
    )
    synthetic_df = oversampling.oversample_minority(
        df, "id", "features", "rare", by="fold", k=1
    )
    expected = [(fold, 1, True) for fold in range(1200)] + [
        (1200, sample_no, True) for sample_no in range(1, 601)
    ]
    assert rows(synthetic_df.select("fold", "sample_no", "rare")) == expected


@pytest.mark.parametrize("limit", [0, 150])
def test_lookup_above_broadcast_threshold_matches_plain_join(
    spark, skewed, monkeypatch, limit
):
    lookup_df = spark.createDataFrame(
        [("hot", "h"), ("0", "a"), ("1", "b"), ("2", "c"), ("9", "d")],
        "g STRING, n STRING",
    )
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(lookup, "HOT_KEYS", 2)
    for how in ("inner", "left"):
        assert rows(lookup.Lookup.of(lookup_df).join(skewed, ["g"], how)) == rows(
            skewed.join(lookup_df, "g", how)
        )


def test_padded_sequences_match_sql_without_broadcast(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    expected = run_sql(awkward_tables, posts_sql.PADDED_SEQUENCES)
    assert_same_rows(posts.padded_sequences(spark, awkward_tables).toArrow(), expected)


def test_tree_aggregation_handles_multiple_blocks_per_task(skewed, monkeypatch):
    for name, value in {
        "BLOCK_CELLS": 100,
        "SINGLE_BLOCK_TASKS": 10,
        "FAN_IN": 3,
    }.items():
        monkeypatch.setattr(blocks, name, value)
    block_table = blocks.BlockTable.pack(
        skewed, "id", 3000, 1, lambda table: table["id"].to_numpy()
    )
    total = block_table.sum(lambda ids: {"blocks": 1, "sums": (len(ids), ids.sum())})
    assert total == {"blocks": 30, "sums": [3000, 4498500]}


@pytest.fixture
def wavy(spark, rng) -> examples.ExampleDataset:
    x = rng.uniform(-2, 2, (1500, 4))
    y = np.sin(2 * x[:, 0]) + x[:, 1] + rng.normal(0, 0.2, 1500)
    return examples.ExampleDataset.build(
        make_examples_df(spark, x, y), "id", {"y": "y"}, range(2)
    )


def test_chunked_series_training_matches_single_task_training(spark, monkeypatch):
    series_df = spark.range(260).selectExpr(
        "id", "if(id < 200, 'long', 'short') AS s", "sin(id / 3) * cos(id) AS x"
    )
    lagged_df = runtime.materialize(
        ordering.build_lag_features(
            ordering.add_row_numbers(series_df, ["id"], ["s"]), "s", "x"
        )
    )

    def fit_models() -> pd.DataFrame:
        return to_indexed_pandas(
            forecasting.fit_each_series(
                lagged_df, "s", forecasting.Forecaster(), epochs=6
            ),
            "s",
            "method",
        )

    single_task_fits = fit_models()
    monkeypatch.setattr(forecasting, "CHUNK_EXAMPLES", 100)
    chunked_fits = fit_models()
    for column in ("weights", "errors"):
        assert np.allclose(
            np.stack(chunked_fits[column]), np.stack(single_task_fits[column])
        )


def test_scans_are_pruned_and_text_is_cleaned_without_shuffle(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr(runtime, "_SMALLEST_SPLIT_BYTES", 0)
    readings_df = weather.parse_dated_readings(
        read_table(spark, small_tables, "weather_lines"), ["humidity"]
    )
    assert "ReadSchema: struct<line:string>" in get_physical_plan(readings_df)
    assert (
        get_physical_plan(wine.color_means(spark, small_tables)).count("Exchange") == 1
    )
    test_posts_df = read_table(spark, small_tables, "posts").where("split = 'test'")
    tokens_df = text.TextCleaner(read_table(spark, small_tables, "lexicon")).tokenize(
        test_posts_df, "rewire_id", "text"
    )
    plan = get_physical_plan(tokens_df.select(explode("tokens")))
    assert "EqualTo(split,test)" in plan
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_null_filters_handle_many_derived_columns_and_are_pushed_down(
    spark, small_tables
):
    wide_df = spark.range(50).selectExpr(
        *(f"try_divide(1, id - {i}) AS c{i}" for i in range(40))
    )
    assert len(cleaning.drop_incomplete(wide_df).checkpoint().collect()) == 10
    assert len(cleaning.incomplete_rows(wide_df).checkpoint().collect()) == 40
    assert "PushedFilters: [IsNotNull(" in get_physical_plan(
        wine.color_means(spark, small_tables)
    )


def test_cluster_requires_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
