"""Census district housing jobs: profiling, feature preprocessing, and random forest tuning to predict house values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, explode, get, lit, when

from quern.functions.draws import SEED
from quern.functions.labels import cut
from quern.models.ensembles import (
    ForestSpec,
    load_model,
    feature_importances,
    save_model,
)
from quern.models.examples import ExampleDataset, prepare_per_fold
from quern.models.forests import candidate_scores, forest_scores
from quern.models.kept_forests import fit_forest
from quern.models.margins import fit_least_squares
from quern.models.neighbours import nearest_neighbours, with_neighbour_columns
from quern.models.search import Ranked, grid, random_draws, rank_forests
from quern.operators import profiling, splitting
from quern.operators.alignment import union_tagged
from quern.operators.cleaning import (
    add_ratios,
    drop_incomplete,
    numeric_columns,
    select_columns,
)
from quern.operators.features import (
    ToVector,
    get_feature_names,
    build_preprocessing_pipeline,
)
from quern.operators.metrics import regression_metrics, summarize_runs
from quern.operators.ordering import top_n_rows
from quern.operators.quantiles import approximate_quantiles
from quern.runtime import create_local_df, materialize, run_concurrently
from quern.sources.files import read_named_columns
from quern.sources.outputs import JobOutputs
from quern.sources.tables import HOUSING_FEATURES, SCHEMAS, read_table

DISTRICT_ID = "district_id"
HOUSE_VALUE = "median_house_value"
PROXIMITY = "ocean_proximity"
INCOME_EDGES = [0, 1.5, 3, 4.5, 6, math.inf]
RATIOS = {
    "rooms_per_household": ("total_rooms", "households"),
    "people_per_household": ("population", "households"),
    "bedrooms_per_room": ("total_bedrooms", "total_rooms"),
}
SEARCH_FOLDS = 5
SMALL_TREE = ForestSpec(trees=1, max_depth=4, split_features="all", bootstrap=False)
TREE_DEPTHS = {"full": None, "shallow": 4}
FOREST_GRID = [
    *grid(trees=[3, 10, 30], split_features=[2, 4, 6, 8], bootstrap=[True]),
    *grid(trees=[3, 10], split_features=[2, 3, 4], bootstrap=[False]),
]


def describe(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact summary statistics for every numeric housing column."""
    return profiling.describe(
        _read_districts(spark, source), [*HOUSING_FEATURES, HOUSE_VALUE]
    )


def approximate_quartiles(
    spark: SparkSession, source: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles for every numeric column in a single scan, each within ``rank_error`` of its true rank."""
    districts = _read_districts(spark, source)
    return approximate_quantiles(
        districts,
        numeric_columns(districts, without=[DISTRICT_ID]),
        rank_error=rank_error,
    )


def histograms(
    spark: SparkSession,
    source: str,
    bins: int = 50,
    widths: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute an equal-width histogram for every numeric housing column; ``widths`` overrides bin width per column."""
    return profiling.histogram(
        _read_districts(spark, source), [*HOUSING_FEATURES, HOUSE_VALUE], bins, widths
    )


def density_grid(spark: SparkSession, source: str, cells: int = 50) -> DataFrame:
    """Aggregate district count, population and mean house value for each non-empty longitude/latitude grid cell."""
    grid_df = profiling.density_grid(
        _read_districts(spark, source),
        "longitude",
        "latitude",
        "population",
        HOUSE_VALUE,
        cells,
    )
    return grid_df.withColumnRenamed("n", "district_count")


def top_crowded(spark: SparkSession, source: str, count: int = 100) -> DataFrame:
    """Return the top ``count`` districts by people per household."""
    valid_df = drop_incomplete(
        _read_districts(spark, source), ["population", "households"]
    ).filter("households > 0")
    output_columns = [
        DISTRICT_ID,
        PROXIMITY,
        "people_per_household",
        "bedrooms_per_room",
    ]
    ratios_df = select_columns(
        add_ratios(valid_df, RATIOS), keep=output_columns, rename={PROXIMITY: "place"}
    )
    return top_n_rows(ratios_df, [desc("people_per_household"), DISTRICT_ID], count)


def stratified_split(spark: SparkSession, source: str) -> DataFrame:
    """Assign districts to an 80/20 train/test split stratified by income band."""
    return _split_by_income(_read_districts(spark, source)).select(
        DISTRICT_ID, "income_band", "split"
    )


def split_audit(spark: SparkSession, source: str) -> DataFrame:
    """Compare the sampling error in income band proportions between a random and a stratified test set."""
    valid_df = _read_districts(spark, source).filter(
        cut("median_income", INCOME_EDGES).isNotNull()
    )
    stratified_df = _split_by_income(valid_df).withColumnRenamed(
        "split", "stratified_split"
    )
    splits_df = splitting.random_split(
        stratified_df, DISTRICT_ID, test=0.2, seed=SEED + 1
    )
    test_filters = {
        "random": col("split") == "test",
        "stratified": col("stratified_split") == "test",
    }
    return splitting.audit_stratification(
        splits_df, "income_band", test_filters
    ).withColumnRenamed("rows", "district_count")


def preparation() -> Pipeline:
    """Build the ``features`` pipeline: imputed and standardized columns and ratios, then one-hot encoded proximity."""
    return build_preprocessing_pipeline(HOUSING_FEATURES, [PROXIMITY], RATIOS)


def prepared_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return a feature vector per district and save the feature names, imputation medians and fitted pipeline."""
    districts = _read_districts(spark, source)
    outputs = JobOutputs(spark, output)
    preprocessor = preparation().fit(districts)
    features_df = preprocessor.transform(districts).select(
        DISTRICT_ID, "features", col(f"{PROXIMITY}_code").alias("proximity_code")
    )
    medians = preprocessor.stages[0].getOrDefault("fills")
    rows = [
        (index, name, medians.get(name))
        for index, name in enumerate(get_feature_names(features_df))
    ]
    metadata_df = create_local_df(
        spark, rows, "position INT, feature STRING, median DOUBLE"
    )
    run_concurrently(
        spark,
        lambda: save_model(preprocessor, outputs.path("preparation")),
        lambda: outputs.reports(features=metadata_df),
    )
    return features_df


def model_cross_validation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    folds: int = 10,
    max_depth: int | None = None,
) -> DataFrame:
    """Return out-of-fold predictions from linear, shallow tree, random forest and 1-NN models, and report each RMSE."""
    districts = materialize(
        splitting.assign_folds(
            _select_labeled_districts(_read_districts(spark, source)),
            DISTRICT_ID,
            folds,
        )
    )
    examples = _build_fold_examples(districts, folds)
    scorers = {
        "linear": lambda: fit_least_squares(examples).scores(),
        "tree": lambda: forest_scores(examples, SMALL_TREE),
        "forest": lambda: forest_scores(examples, ForestSpec(max_depth=max_depth)),
        "neighbour": lambda: _score_nearest_neighbor(examples, districts),
    }
    scores = union_tagged(
        dict(zip(scorers, run_concurrently(spark, *scorers.values()))), "model"
    )
    scores = materialize(scores.withColumnRenamed("split", "fold"))
    fold_rmse_df = regression_metrics(
        scores, "actual", "score", ["model", "fold"]
    ).select("model", "fold", "rmse")
    JobOutputs(spark, output).reports(
        fold_rmse=fold_rmse_df,
        mean_rmse=summarize_runs(fold_rmse_df, ["model"], ["rmse"]),
    )
    pivot_exprs = (
        F.max(when(col("model") == name, col("score"))).alias(f"by_{name}")
        for name in scorers
    )
    return scores.groupBy(DISTRICT_ID, "fold", "actual").agg(*pivot_exprs)


def tree_overfitting(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    depths: Mapping[str, int | None] = TREE_DEPTHS,
) -> DataFrame:
    """Return each district's prediction and its split's RMSE for a fully grown and a shallow tree to show overfitting.

    ``depths`` maps each model name to its maximum depth, or None for no limit. Reports train and test RMSE.
    """
    districts = _split_by_income(
        _select_labeled_districts(_read_districts(spark, source))
    )
    is_training = col("split") == "train"
    split_ids = array(lit(0))
    membership_columns = {
        "train_in": when(is_training, split_ids).otherwise(array()),
        "test_in": split_ids,
    }
    features_df = (
        preparation()
        .fit(districts.filter(is_training))
        .transform(districts)
        .withColumns(membership_columns)
    )
    specs = [
        replace(SMALL_TREE, max_depth=depth, exact=True) for depth in depths.values()
    ]
    scores = candidate_scores(
        ExampleDataset.build(
            features_df, DISTRICT_ID, {HOUSE_VALUE: HOUSE_VALUE}, range(1)
        ),
        specs,
    )

    model_name = get(lit(list(depths)), col("candidate")).alias("model")
    scores = scores.select(
        model_name, DISTRICT_ID, "actual", col("score").alias("prediction")
    )
    scores = materialize(
        scores.join(districts.select(DISTRICT_ID, "split"), DISTRICT_ID)
    )
    rmse_df = regression_metrics(
        scores, "actual", "prediction", ["model", "split"]
    ).select("model", "split", "rmse")
    rmse_df = materialize(rmse_df)
    JobOutputs(spark, output).reports(
        rmse=rmse_df.groupBy("model").pivot("split", ["train", "test"]).max("rmse")
    )
    joined_df = scores.join(broadcast(rmse_df), ["model", "split"])
    return joined_df.select(
        "model", DISTRICT_ID, "split", "actual", "prediction", "rmse"
    )


def value_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    raw: bool = False,
    max_depth: int | None = None,
) -> DataFrame:
    """Grid search random forests, refit and save the best as ``model``, and evaluate it on a 20% holdout set.

    Returns predictions from the reloaded model. Reports the search results, feature importances and test metrics.
    """
    outputs = JobOutputs(spark, output)
    districts = _split_by_income(
        _select_labeled_districts(_read_districts(spark, source, raw))
    )
    ranking = _tune_and_save_forest(
        districts.filter("split = 'train'"), FOREST_GRID, max_depth, outputs
    )
    model = load_model(outputs.path("model"))
    scored_df = model.transform(districts).withColumnRenamed(HOUSE_VALUE, "actual")
    predictions_df = materialize(
        scored_df.select(DISTRICT_ID, "split", "actual", "prediction")
    )

    feature_names = get_feature_names(
        PipelineModel(model.stages[:-2]).transform(districts)
    )
    search_results = [
        (*FOREST_GRID[entry.position].values(), math.sqrt(entry.mean))
        for entry in ranking
    ]
    outputs.reports(
        candidates=create_local_df(
            spark,
            search_results,
            "trees INT, split_features INT, bootstrap BOOLEAN, rmse DOUBLE",
        ),
        importances=feature_importances(
            spark, {"forest": model.stages[-1]}, feature_names
        ),
        test_metrics=regression_metrics(
            predictions_df.filter("split = 'test'"), "actual", "prediction"
        ),
    )
    return predictions_df.withColumns(
        {name: lit(value) for name, value in FOREST_GRID[ranking[0].position].items()}
    )


def random_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trials: int = 10,
    max_depth: int | None = None,
) -> DataFrame:
    """Rank randomly sampled forest hyperparameters by cross-validated RMSE; refit and save the best as ``model``."""
    train_df = _split_by_income(
        _select_labeled_districts(_read_districts(spark, source))
    ).filter("split = 'train'")
    candidates = random_draws(
        {"trees": [20, 200], "split_features": range(2, 16)}, trials
    )
    ranking = _tune_and_save_forest(
        train_df, candidates, max_depth, JobOutputs(spark, output)
    )
    return create_local_df(
        spark,
        [
            (
                entry.position + 1,
                *candidates[entry.position].values(),
                math.sqrt(entry.mean),
                entry.rank,
            )
            for entry in ranking
        ],
        "trial INT, trees INT, split_features INT, rmse DOUBLE, rank INT",
    )


def _read_districts(spark: SparkSession, source: str, raw: bool = False) -> DataFrame:
    if raw:
        return read_named_columns(spark, source, SCHEMAS["districts"], DISTRICT_ID)
    return read_table(spark, source, "districts")


def _select_labeled_districts(districts: DataFrame) -> DataFrame:
    return drop_incomplete(districts, [HOUSE_VALUE]).select(
        DISTRICT_ID, *HOUSING_FEATURES, PROXIMITY, HOUSE_VALUE
    )


def _split_by_income(districts: DataFrame) -> DataFrame:
    binned_df = districts.withColumn("income_band", cut("median_income", INCOME_EDGES))
    return splitting.stratified_split(binned_df, DISTRICT_ID, ["income_band"], test=0.2)


def _build_fold_examples(districts: DataFrame, folds: int) -> ExampleDataset:
    return ExampleDataset.build(
        prepare_per_fold(districts, folds, preparation()),
        DISTRICT_ID,
        {HOUSE_VALUE: HOUSE_VALUE},
        range(folds),
    )


def _score_nearest_neighbor(
    examples: ExampleDataset, districts: DataFrame
) -> DataFrame:
    test_df, train_df = (
        examples.rows.withColumn("split", explode(column))
        for column in ("test_in", "train_in")
    )
    neighbors_df = nearest_neighbours(
        test_df, train_df, DISTRICT_ID, "features", k=1, by="split"
    )
    scores = with_neighbour_columns(
        neighbors_df, districts, DISTRICT_ID, [HOUSE_VALUE]
    ).withColumnRenamed(HOUSE_VALUE, "score")
    labels_df = districts.select(
        DISTRICT_ID, lit(HOUSE_VALUE).alias("target"), col(HOUSE_VALUE).alias("actual")
    )
    return scores.select(DISTRICT_ID, "split", "score").join(labels_df, DISTRICT_ID)


def _tune_and_save_forest(
    train_df: DataFrame,
    candidates: Sequence[dict],
    max_depth: int | None,
    outputs: JobOutputs,
) -> list[Ranked]:
    """Cross-validate the candidates, refit the best on all training rows, and save it with its preprocessing stages."""
    folds_df = materialize(splitting.assign_folds(train_df, DISTRICT_ID, SEARCH_FOLDS))
    specs = [ForestSpec(max_depth=max_depth, **params) for params in candidates]
    ranking = rank_forests(_build_fold_examples(folds_df, SEARCH_FOLDS), specs)
    preprocessor = PipelineModel([*preparation().fit(folds_df).stages, ToVector()])
    best_model = fit_forest(
        ranking[0].spec,
        preprocessor.transform(folds_df).select(DISTRICT_ID, "features", HOUSE_VALUE),
        DISTRICT_ID,
        HOUSE_VALUE,
    )
    save_model(PipelineModel([*preprocessor.stages, best_model]), outputs.path("model"))
    return ranking
