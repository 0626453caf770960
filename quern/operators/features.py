"""Feature preprocessing as ``pyspark.ml`` stages that support pipelines, cross-validation and persistence.

These cover cases where MLlib's built-in stages behave differently: its imputer does not interpolate the median, its
scaler uses the sample standard deviation, and its encoder drops the last level rather than the first.
"""

from __future__ import annotations

import json
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, groupby
from pkgutil import resolve_name

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    lit,
    transform,
    try_divide,
)

from quern.functions.columns import as_column, as_double, number_sql
from quern.operators.alignment import melt_numbers, summarize_columns, union_tagged
from quern.operators.cleaning import add_ratios
from quern.operators.lookup import Lookup
from quern.operators.profiling import compute_min_max
from quern.operators.quantiles import GroupKey, exact_quantiles
from quern.runtime import collect_bounded, map_concurrently
from quern.sources.storage import read_bytes, write_bytes

MAX_CATEGORIES = 10_000
_METADATA_FILE = "metadata/part-00000"


def declare_param(name: str, doc: str) -> Param:
    """Declare a class-level ``Param`` on a ``Stage``."""
    return Param(Params._dummy(), name, doc)


class Stage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for built-in and custom stages. Accepts params as keyword arguments and persists them on save."""

    defaults: Mapping[str, object] = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the stage in the standard MLlib format."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for stages saved with ``write``."""
        return _StageReader(cls)

    def save_tables(self, spark: SparkSession, path: str) -> None:
        """Save any fitted state not held in params under ``path``. No-op by default."""


class _StageWriter(DefaultParamsWriter):
    """Writes the single-line metadata file directly, avoiding the Spark job that MLlib's writer would launch."""

    def saveImpl(self, path: str) -> None:
        metadata = self._get_metadata_to_save(self.instance, self.sparkSession)
        write_bytes(self.sparkSession, f"{path}/{_METADATA_FILE}", metadata.encode())
        self.instance.save_tables(self.sparkSession, path)


class _StageReader(DefaultParamsReader):
    """Reads the single-line metadata file directly, avoiding the Spark job that MLlib's reader would launch."""

    def load(self, path: str) -> Stage:
        metadata = json.loads(read_bytes(self.sparkSession, f"{path}/{_METADATA_FILE}"))
        stage = resolve_name(metadata["class"])()._resetUid(metadata["uid"])
        self.getAndSetParams(stage, metadata)
        return stage


class _SharedScanEstimator(Stage, Estimator):
    """An estimator that can be fitted on multiple DataFrames using shared scans."""

    def _fit(self, dataset: DataFrame) -> Model:
        return self._fit_groups(dataset, [], [()])[0]

    def fit_each(self, datasets: Sequence[DataFrame]) -> list[Model]:
        """Fit one model per dataset."""
        inputs = {
            i: df.select(*map(as_column, self.getInputCols()))
            for i, df in enumerate(datasets)
        }
        return self._fit_groups(
            union_tagged(inputs, "_table"), ["_table"], [(i,) for i in inputs]
        )

    @abstractmethod
    def _fit_groups(
        self, dataset: DataFrame, by: list[str], groups: list[GroupKey]
    ) -> list[Model]:
        """Fit one model per key in ``groups``. Each key holds values of the ``by`` columns and may match no rows."""


def fit_each(estimator: Estimator, datasets: Sequence[DataFrame]) -> list[Model]:
    """Fit ``estimator`` on each dataset, such as the training split of each fold.

    ``Impute``, ``Standardize`` and ``Encode`` fit all datasets in one query, standalone or in a pipeline, so the driver
    avoids planning and tracking concurrent jobs for every dataset. Other estimators are fitted concurrently.
    """
    if isinstance(estimator, _SharedScanEstimator):
        return estimator.fit_each(datasets)
    if not isinstance(estimator, Pipeline):
        return map_concurrently(datasets[0].sparkSession, estimator.fit, datasets)
    stages, fitted = estimator.getStages(), []
    for i, stage in enumerate(stages):
        fitted.append(
            fit_each(stage, datasets)
            if isinstance(stage, Estimator)
            else [stage] * len(datasets)
        )
        if any(isinstance(downstream, Estimator) for downstream in stages[i + 1 :]):
            datasets = [model.transform(df) for model, df in zip(fitted[-1], datasets)]
    return [
        PipelineModel([models[i] for models in fitted]) for i in range(len(datasets))
    ]


class Impute(_SharedScanEstimator):
    """Compute a fill value per column for imputing missing values."""

    strategy = declare_param(
        "strategy", "median, mean, mode (the smallest among ties) or a constant number"
    )
    defaults = {"strategy": "median"}

    def _fit_groups(
        self, dataset: DataFrame, by: list[str], groups: list[GroupKey]
    ) -> list[ImputeModel]:
        columns = self.getInputCols()
        strategy = self.getOrDefault("strategy")
        if strategy == "median":
            fill_values = {
                key: median
                for key, (median,) in exact_quantiles(
                    dataset, columns, [0.5], by
                ).items()
            }
        elif strategy == "mean":
            fill_values = {
                row[:-1]: row.mean
                for row in summarize_columns(
                    dataset, columns, by, mean="avg({0})"
                ).collect()
            }
        elif strategy == "mode":
            counts = (
                melt_numbers(dataset, columns, by)
                .dropna()
                .groupBy(*by, "column_name", "value")
                .count()
            )
            modes = counts.groupBy(*by, "column_name").agg(
                expr("min_by(value, (-count, value))")
            )
            fill_values = {row[:-1]: row[-1] for row in modes.collect()}
        else:
            fill_values = {
                (*group, name): float(strategy) for group in groups for name in columns
            }
        return [
            ImputeModel(
                fills={name: fill_values.get((*group, name)) for name in columns}
            )
            for group in groups
        ]


class ImputeModel(Stage, Model):
    """Fills missing values in place."""

    fills = declare_param(
        "fills", "the value for each column; None if training had no value"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_values = self.getOrDefault("fills")
        return dataset.withColumns(
            {
                name: coalesce(as_double(name), lit(value))
                for name, value in fill_values.items()
            }
        )


class AddRatios(Stage, Transformer):
    """Append ratios of two columns; a zero denominator gives NULL."""

    ratios = declare_param("ratios", "the numerator and denominator of each new column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_ratios(dataset, self.getOrDefault("ratios"))


class Standardize(_SharedScanEstimator):
    """Standardize columns to zero mean and unit population standard deviation. Constant columns map to 0."""

    def _fit_groups(
        self, dataset: DataFrame, by: list[str], groups: list[GroupKey]
    ) -> list[ScaleModel]:
        columns = self.getInputCols()
        stats = summarize_columns(
            dataset,
            columns,
            by,
            mean="avg({0})",
            deviation="if(min({0}) < max({0}), stddev_pop({0}), 0D)",
        )
        scales = {
            group: {name: [None, 0.0, 0.0] for name in columns} for group in groups
        }
        for *group, name, mean, stddev in stats.collect():
            scales[tuple(group)][name] = [mean, stddev, 0.0]
        return [ScaleModel(scales=group_scales) for group_scales in scales.values()]


class Rescale(Stage, Estimator):
    """Min-max scale columns to ``[low, high]``. Constant columns map to the midpoint."""

    low = declare_param("low", "where the smallest value goes")
    high = declare_param("high", "where the largest value goes")
    bounds = declare_param(
        "bounds", "the known smallest and largest value, which spares a scan"
    )
    defaults = {"low": -1.0, "high": 1.0, "bounds": None}

    def _fit(self, dataset: DataFrame) -> ScaleModel:
        columns = self.getInputCols()
        low, high, bounds = map(self.getOrDefault, ("low", "high", "bounds"))
        min_max = (
            dict.fromkeys(columns, bounds)
            if bounds
            else compute_min_max(dataset, columns)
        )
        scales = {
            name: [(a + b) / 2, (b - a) / (high - low), (low + high) / 2]
            for name, (a, b) in min_max.items()
        }
        return ScaleModel(scales=scales)


class ScaleModel(Stage, Model):
    """Scales each column as ``(value - centre) / unit + offset``, preserving missing values."""

    scales = declare_param("scales", "centre, unit and offset of each column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def build_scale_sql(
            value: str, centre: float, unit: float, offset: float
        ) -> str:
            return (
                f"({value} - {centre!r}D) / {unit!r}D + {offset!r}D"
                if unit
                else f"{value} * 0 + {offset!r}D"
            )

        scales = self.getOrDefault("scales")
        return dataset.withColumns(
            {
                name: expr(build_scale_sql(number_sql(name), *scale))
                for name, scale in scales.items()
            }
        )


class Encode(_SharedScanEstimator):
    """Fit an ordinal and one-hot encoder on the sorted distinct values of each categorical column."""

    dropFirst = declare_param(
        "dropFirst", "whether the first level goes without an indicator"
    )
    defaults = {"dropFirst": False}

    def _fit_groups(
        self, dataset: DataFrame, by: list[str], groups: list[GroupKey]
    ) -> list[EncodeModel]:
        names = self.getInputCols()
        columns = list(map(as_column, names))
        level_counts = dataset.groupingSets(
            [[column, *by] for column in columns], *columns, *by
        ).count()
        rows = collect_bounded(level_counts, MAX_CATEGORIES * len(groups), "levels")

        def get_levels(group: GroupKey) -> dict[str, list]:
            group_rows = [row for row in rows if row[len(names) : -1] == group]
            return {
                name: sorted(row[i] for row in group_rows if row[i] is not None)
                for i, name in enumerate(names)
            }

        return [
            EncodeModel(
                levels=get_levels(group), dropFirst=self.getOrDefault("dropFirst")
            )
            for group in groups
        ]


class EncodeModel(Stage, Model):
    """Adds ``<column>_code``, the zero-based level index, and ``<column>_indicators``, a one-hot array.

    NULL and unseen values get a NULL code and an all-zero array. Indicators are named ``column=level``.
    """

    levels = declare_param("levels", "the sorted levels of each column")
    dropFirst = declare_param(
        "dropFirst", "whether the first level goes without an indicator"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        start_index = int(self.getOrDefault("dropFirst"))
        for name, levels in self.getOrDefault("levels").items():
            position = array_position(lit(levels), as_column(name))
            indicators_sql = ", ".join(
                f"if(_found = {i + 1}, 1D, 0D)" for i in range(start_index, len(levels))
            )
            metadata = {"names": [f"{name}={level}" for level in levels[start_index:]]}
            dataset = dataset.withColumn("_found", position).select(
                "*",
                expr("CAST(nullif(_found, 0) - 1 AS INT)").alias(f"{name}_code"),
                expr(f"CAST(array({indicators_sql}) AS ARRAY<DOUBLE>)").alias(
                    f"{name}_indicators", metadata=metadata
                ),
            )
        return dataset.drop("_found")


class Polynomial(Stage, Transformer):
    """Append ``polynomial``, the polynomial expansion of the inputs up to ``degree``, with terms named like ``a*b``."""

    degree = declare_param("degree", "the highest total power")
    defaults = {"degree": 2}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        degrees = range(1, self.getOrDefault("degree") + 1)
        terms = [
            term
            for degree in degrees
            for term in combinations_with_replacement(self.getInputCols(), degree)
        ]
        term_exprs = [" * ".join(map(number_sql, term)) for term in terms]
        num_linear = len(self.getInputCols())
        products = expr(f"array({', '.join(term_exprs[:num_linear])})")
        if higher_order_sql := ", ".join(term_exprs[num_linear:]):
            # The identity lambda disables whole-stage codegen, which would emit one method too large to JIT-compile.
            products = concat(
                transform(products, lambda value: value),
                expr(f"array({higher_order_sql})"),
            )
        return dataset.select(
            "*",
            products.alias(
                "polynomial", metadata={"names": ["*".join(t) for t in terms]}
            ),
        )


class Assemble(Stage, Transformer):
    """Concatenate numeric and named array columns into a ``features`` array, filling missing scalars with 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        arrays, names = [], []
        for is_array, group in groupby(
            self.getInputCols(), lambda name: "names" in dataset.schema[name].metadata
        ):
            columns = list(group)
            if is_array:
                arrays += map(as_column, columns)
                names += [
                    name
                    for column in columns
                    for name in get_feature_names(dataset, column)
                ]
            else:
                arrays.append(
                    array(
                        *(expr(f"coalesce({number_sql(name)}, 0D)") for name in columns)
                    )
                )
                names += columns
        return dataset.select(
            "*", concat(*arrays).alias("features", metadata={"names": names})
        )


class ToVector(Stage, Transformer):
    """Convert the ``features`` array to the vector type that MLlib estimators expect."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("features", array_to_vector(col("features")))


def get_feature_names(df: DataFrame, column: str = "features") -> list[str]:
    """Return the ordered feature names from an assembled array column's metadata."""
    return df.schema[column].metadata["names"]


def build_preprocessing_pipeline(
    numeric: Sequence[str],
    categorical: Sequence[str],
    ratios: Mapping[str, Sequence[str]],
) -> Pipeline:
    """Build a pipeline to impute medians, add ratios, standardize, encode categories, then assemble ``features``."""
    scaled_columns = [*numeric, *ratios]
    return Pipeline(
        stages=[
            Impute(inputCols=list(numeric)),
            AddRatios(ratios=dict(ratios)),
            Standardize(inputCols=scaled_columns),
            Encode(inputCols=list(categorical)),
            Assemble(
                inputCols=[
                    *scaled_columns,
                    *(f"{name}_indicators" for name in categorical),
                ]
            ),
        ]
    )


def rescale_per_group(df: DataFrame, by: str, column: str) -> DataFrame:
    """Min-max scale ``column`` to [-1, 1] within each group. Constant groups map to 0."""
    bounds = Lookup.of(
        df.groupBy(by).agg(F.min(column).alias("_low"), F.max(column).alias("_high"))
    )
    scaled = 2 * try_divide(col(column) - col("_low"), col("_high") - col("_low")) - 1
    return (
        bounds.join(df, [by])
        .withColumn(column, coalesce(scaled, lit(0.0)))
        .drop("_low", "_high")
    )
