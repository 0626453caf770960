"""One-step-ahead temperature forecasting for each weather station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, first, posexplode, when

from quern.functions.columns import double_array_sql
from quern.models.forecasting import Forecaster, fit_each_series, fit_pooled
from quern.operators.features import rescale_per_group
from quern.operators.lookup import Lookup
from quern.operators.ordering import build_lag_features, add_row_numbers
from quern.plans.weather import parse_observations
from quern.runtime import create_local_df, materialize
from quern.sources.outputs import JobOutputs
from quern.sources.tables import read_table

STATION_ID = "station_id"
TRAINING_METHODS = ["newton", "backprop"]


def temperature_examples(spark: SparkSession, source: str, lags: int = 10) -> DataFrame:
    """Build a ``target`` and ``lags`` lag features from each station's temperature time series, scaled to [-1, 1]."""
    observations = parse_observations(
        read_table(spark, source, "weather_lines"), ["dry_bulb"]
    ).filter("usable")
    order_cols = ["day", "minute_of_day", "dry_bulb"]
    series = add_row_numbers(
        observations.select(STATION_ID, *order_cols), order_cols, [STATION_ID]
    )
    return build_lag_features(
        rescale_per_group(series, STATION_ID, "dry_bulb"), STATION_ID, "dry_bulb", lags
    )


def newton_versus_backprop(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train one network per station, comparing the damped Newton method with standard backpropagation.

    Returns both forecasts for each example and writes the mean squared error per method and epoch to ``errors``.
    """
    examples = materialize(temperature_examples(spark, source))
    network = Forecaster()
    fit_results = materialize(fit_each_series(examples, STATION_ID, network))
    errors = fit_results.select(
        STATION_ID, "method", posexplode("errors").alias("epoch", "mse")
    )
    JobOutputs(spark, output).table(
        "errors", errors.withColumn("epoch", col("epoch") + 1)
    )

    weight_aggs = (
        first(when(col("method") == method, col("weights")), True).alias(method)
        for method in TRAINING_METHODS
    )
    weights = Lookup.of(fit_results.groupBy(STATION_ID).agg(*weight_aggs))
    forecast_cols = (
        network.forecast(col(method)).alias(f"{method}_forecast")
        for method in TRAINING_METHODS
    )
    return weights.join(examples, [STATION_ID]).select(
        STATION_ID, "position", "target", *forecast_cols
    )


def pooled_forecast(
    spark: SparkSession, source: str, output: str | None = None, epochs: int = 200
) -> DataFrame:
    """Train a single network on all stations, forecast each example and report the mean squared error per epoch."""
    examples = materialize(temperature_examples(spark, source))
    network = Forecaster(direct=False)
    fit_result = fit_pooled(examples, STATION_ID, network, epochs)
    JobOutputs(spark, output).reports(
        errors=create_local_df(
            spark, enumerate(fit_result.errors, 1), "epoch INT, mse DOUBLE"
        )
    )
    forecast_col = network.forecast(expr(double_array_sql(fit_result.weights)))
    return examples.select(
        STATION_ID, "position", "target", forecast_col.alias("forecast")
    )
