"""MLlib random forests and gradient-boosted trees, for individual models that are reused, saved or explained."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from quern.functions.draws import SEED
from quern.runtime import create_local_df, materialize

PARTITION_ROWS = 250_000
SMALL_PARTITION_ROWS = 4_000
SMALL_TABLE_PARTITIONS = 4
MLLIB_DEPTH = 30
# Beyond this depth, caching each row's node ID is cheaper than sending the trees to executors on every pass.
_SHALLOW_DEPTH = 10


@dataclass(frozen=True)
class ForestSpec:
    """Random forest hyperparameters. ``split_features`` is a number, ``sqrt``, ``onethird`` or ``all``.

    ``min_split`` and ``min_leaf`` are sums of row weights, so a row sampled twice counts twice. Without a
    ``max_depth``, trees are grown fully, which in MLlib means to depth 30.

    The last four settings apply only to ``quern.models.forests``. Trees are divided into ``groves`` groups, each
    sharing the top-level splits that partition the data into at most ``part_rows`` rows per partition. With one group
    per tree nothing is shared, and ``part_rows`` does not affect the result. ``random_parts`` partitions rows randomly
    instead. Split thresholds fall between 64 quantiles of a dense feature or 8 fixed levels of a sparse one. With
    ``exact``, splits within a partition can fall between any two values of a dense feature.
    """

    trees: int = 100
    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    split_features: int | str = "onethird"
    bootstrap: bool = True
    positive_weight: float = 1.0
    groves: int = 5
    part_rows: int = 100_000
    random_parts: bool = False
    exact: bool = False

    @property
    def depth_limit(self) -> float:
        """``max_depth``, or infinity if it is not set."""
        return math.inf if self.max_depth is None else self.max_depth

    def features_per_split(self, num_features: int) -> int:
        """Return the number of candidate features to consider at each split."""
        subset_sizes = {
            "sqrt": math.sqrt(num_features),
            "onethird": num_features / 3,
            "all": num_features,
        }
        return (
            math.ceil(subset_sizes[self.split_features])
            if isinstance(self.split_features, str)
            else self.split_features
        )


@dataclass(frozen=True)
class BoostSpec:
    """Gradient boosting hyperparameters. ``subsample`` is the fraction of rows per tree and of features per split."""

    rounds: int = 100
    max_depth: int = 3
    rate: float = 0.1
    subsample: float = 1.0


def build_random_forest(
    spec: ForestSpec, label: str, classify: bool = False, seed: int = SEED, **params
) -> Estimator:
    """Build an MLlib random forest from a ``ForestSpec``. Pass ``weightCol`` in ``params`` to apply class weights."""
    if spec.min_split > 2 * spec.min_leaf or spec.positive_weight != 1:
        raise ValueError("MLlib has no min_split, and takes class weights as a column.")
    return (RandomForestClassifier if classify else RandomForestRegressor)(
        labelCol=label,
        numTrees=spec.trees,
        maxDepth=MLLIB_DEPTH if spec.max_depth is None else spec.max_depth,
        cacheNodeIds=spec.depth_limit > _SHALLOW_DEPTH,
        minInstancesPerNode=spec.min_leaf,
        featureSubsetStrategy=str(spec.split_features),
        bootstrap=spec.bootstrap,
        seed=seed,
        **params,
    )


def build_boosted_trees(
    spec: BoostSpec, label: str, classify: bool = False, seed: int = SEED
) -> Estimator:
    """Build an MLlib gradient-boosted trees estimator from a ``BoostSpec``."""
    return (GBTClassifier if classify else GBTRegressor)(
        labelCol=label,
        maxIter=spec.rounds,
        maxDepth=spec.max_depth,
        stepSize=spec.rate,
        subsamplingRate=spec.subsample,
        featureSubsetStrategy="all" if spec.subsample == 1 else str(spec.subsample),
        seed=seed,
    )


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Materialize the rows with a partitioning and sort order that depend only on their keys.

    MLlib seeds its sampling per partition, so this makes training reproducible regardless of the input layout.
    """
    row_count = df.count()
    if not row_count:
        raise ValueError("There are no rows to learn from.")
    min_partitions = min(
        SMALL_TABLE_PARTITIONS, math.ceil(row_count / SMALL_PARTITION_ROWS)
    )
    return materialize(
        df.repartition(
            max(min_partitions, math.ceil(row_count / PARTITION_ROWS)), key
        ).sortWithinPartitions(key)
    )


def positive_probability() -> Column:
    """Extract the probability of class 1 from the output of an MLlib classifier."""
    return vector_to_array(col("probability"))[1]


def feature_importances(
    spark: SparkSession, models: Mapping[str, Model], feature_names: Sequence[str]
) -> DataFrame:
    """Return ``(model, feature, importance, rank)`` for fitted tree models, ranked by descending importance."""
    rows = []
    for model_name, model in models.items():
        importances = model.featureImportances.toArray().tolist()
        if len(importances) != len(feature_names):
            raise ValueError(
                f"{model_name} has {len(importances)} importances, but there are {len(feature_names)} feature names."
            )
        ranked = sorted(
            zip(feature_names, importances), key=lambda entry: (-entry[1], entry[0])
        )
        rows += [(model_name, *entry, rank) for rank, entry in enumerate(ranked, 1)]
    return create_local_df(
        spark, rows, "model STRING, feature STRING, importance DOUBLE, rank INT"
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline with everything needed for scoring, overwriting any existing model."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by ``save_model``."""
    return PipelineModel.load(path)
