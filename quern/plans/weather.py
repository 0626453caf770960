"""Parse raw comma-separated hourly weather reports into a typed table and compute daily and monthly statistics.

A reading is valid if its field is a plain decimal number. Headers, truncated lines and codes such as ``M`` or ``5d``
are skipped rather than failing a job. Statistics are aggregated across all stations using the unparsed date string.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    var_pop,
    when,
)

from quern.functions.strings import DECIMAL_PATTERN, PYTHON_WHITESPACE
from quern.operators.custom import Reducer, map_reduce
from quern.operators.ordering import slice_rows
from quern.operators.periods import period_correlation, period_statistics, value_range
from quern.runtime import materialize, repartition_if_small
from quern.sources.files import Field, parse_positional, read_lines
from quern.sources.outputs import JobOutputs
from quern.sources.tables import read_table

# Zero-based positions of the date, time and measure fields in a report line.
FIELD_POSITIONS = {
    "day": 1,
    "minute_of_day": 2,
    "dry_bulb": 8,
    "dew_point": 9,
    "humidity": 11,
    "wind_speed": 12,
}
MEASURES = ["dry_bulb", "dew_point", "humidity", "wind_speed"]

_NUMBER_PATTERN = re.compile(
    f"[{PYTHON_WHITESPACE}]*({DECIMAL_PATTERN})[{PYTHON_WHITESPACE}]*"
)


def parse_observations(
    lines: DataFrame,
    measures: Sequence[str] = MEASURES,
    separator: str = ",",
    positions: Mapping[str, int] = FIELD_POSITIONS,
) -> DataFrame:
    """Parse ``day``, ``minute_of_day`` and measures. A row is ``usable`` if it has a date, a time and any measure."""
    field_types = {
        "day": "date",
        "minute_of_day": "minute_of_day",
        **dict.fromkeys(measures, "number"),
    }
    parsed = parse_positional(
        lines,
        [
            Field(name, positions[name], field_type)
            for name, field_type in field_types.items()
        ],
        separator,
    )
    has_timestamp = col("day").isNotNull() & col("minute_of_day").isNotNull()
    return parsed.withColumn("usable", has_timestamp & coalesce(*measures).isNotNull())


def parse_dated_readings(lines: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the raw ``date`` string and parsed measures, dropping rows where all measures are null."""
    fields = [
        Field("date", FIELD_POSITIONS["day"], "text"),
        *(Field(name, FIELD_POSITIONS[name]) for name in measures),
    ]
    return (
        parse_positional(lines, fields)
        .select("date", *measures)
        .filter(coalesce(*measures).isNotNull())
    )


def daily_aggregates() -> dict[str, list[Column]]:
    """Return the daily aggregate expressions for each measure."""
    return {
        "wind_speed": [value_range("wind_speed").alias("wind_range")],
        "humidity": [F.min("humidity").alias("min_humidity")],
        "dew_point": [
            avg("dew_point").alias("dew_mean"),
            var_pop("dew_point").alias("dew_variance"),
        ],
    }


def observations_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    separator: str = ",",
    positions: Mapping[str, int] = FIELD_POSITIONS,
) -> DataFrame:
    """Load the lines into a typed table and return its usable rows, including duplicates and corrections.

    Writes ``observations`` in a single scan, keeping the raw text of skipped lines in the ``usable=false`` partition.
    Usable and skipped row counts are reported in ``line_counts``.
    """
    outputs = JobOutputs(spark, output)
    is_usable = col("usable")
    observation_cols = ["station_id", "day", "minute_of_day", *MEASURES]
    parsed = parse_observations(
        _read_weather_lines(spark, source), MEASURES, separator, positions
    )
    observations = parsed.select(
        *observation_cols, when(~is_usable, col("line")).alias("skipped_line"), "usable"
    )
    stored = outputs.table("observations", observations, partition_by="usable")
    outputs.reports(
        line_counts=stored.agg(
            count_if(is_usable).alias("usable"), count_if(~is_usable).alias("skipped")
        )
    )
    return stored.filter(is_usable).select(*observation_cols)


def daily_wind_range(
    spark: SparkSession, source: str, output: str | None = None, raw: bool = False
) -> DataFrame:
    """Return the daily wind speed range (max minus min) and write it as tab-separated text."""
    return _build_daily_report(
        _read_weather_lines(spark, source, raw), "wind_speed", JobOutputs(spark, output)
    )


def daily_min_humidity(
    spark: SparkSession, source: str, output: str | None = None, raw: bool = False
) -> DataFrame:
    """Return the daily minimum relative humidity and write it as tab-separated text."""
    return _build_daily_report(
        _read_weather_lines(spark, source, raw), "humidity", JobOutputs(spark, output)
    )


def daily_dew_point(
    spark: SparkSession, source: str, output: str | None = None, raw: bool = False
) -> DataFrame:
    """Return the daily dew point mean and population variance and write them as tab-separated text."""
    return _build_daily_report(
        _read_weather_lines(spark, source, raw), "dew_point", JobOutputs(spark, output)
    )


def monthly_correlation(
    spark: SparkSession, source: str, output: str | None = None, raw: bool = False
) -> DataFrame:
    """Return monthly pairwise correlations of humidity, wind speed and temperature, using rows that have all three.

    The text output has one line per month and correlation matrix row.
    """
    measures = ["humidity", "wind_speed", "dry_bulb"]
    correlations = period_correlation(
        parse_dated_readings(_read_weather_lines(spark, source, raw), measures),
        "date",
        measures,
    )
    correlations = materialize(
        correlations.toDF("month", "measure_a", "measure_b", "readings", "r")
    )
    pivot_aggs = (
        F.max(when(col("measure_b") == name, col("r"))).alias(name) for name in measures
    )
    matrices = (
        correlations.repartition("month").groupBy("month", "measure_a").agg(*pivot_aggs)
    )
    row_order = array_position(lit(measures), col("measure_a"))
    JobOutputs(spark, output).text(
        "monthly_correlation", matrices.sortWithinPartitions("month", row_order)
    )
    return correlations


def emit_measures(
    station_id: int, line: str | None
) -> Iterator[tuple[int, str, float]]:
    """Example mapper that yields one record for each valid numeric measure in a line."""
    fields = (line or "").split(",")
    for name in MEASURES:
        if len(fields) > FIELD_POSITIONS[name] and (
            match := _NUMBER_PATTERN.fullmatch(fields[FIELD_POSITIONS[name]])
        ):
            yield station_id, name, float(match[1])


COUNT_AND_RANGE = Reducer(
    start=lambda value: (1, value, value),
    merge=lambda a, b: (a[0] + b[0], min(a[1], b[1]), max(a[2], b[2])),
    finish=lambda state: (state[0], state[2] - state[1]),
    schema="readings BIGINT, value_range DOUBLE",
)


def custom_map_reduce(
    spark: SparkSession,
    source: str,
    mapper: Callable[[int, str | None], Iterable[tuple]] = emit_measures,
    mapped_schema: str = "station_id BIGINT, measure STRING, value DOUBLE",
    keys: Sequence[str] = ("station_id", "measure"),
    reducer: Reducer = COUNT_AND_RANGE,
) -> DataFrame:
    """Run a custom mapper and reducer on station ids and lines. Defaults to count and range per station and measure."""
    return map_reduce(
        repartition_if_small(
            _read_weather_lines(spark, source).select("station_id", "line")
        ),
        mapper,
        mapped_schema,
        keys,
        reducer,
    )


def positional_slices(
    spark: SparkSession,
    source: str,
    start: int = 1,
    stop: int | None = None,
    step: int = 10,
) -> DataFrame:
    """Return every ``step``-th line in arrival order, labelling the first 6/7 of all lines train and the rest test."""
    sliced = slice_rows(
        _read_weather_lines(spark, source),
        ["received_at", "station_id", "line"],
        start,
        stop,
        step,
    )
    split_col = when(col("position") * 7 <= col("all_rows") * 6, "train").otherwise(
        "test"
    )
    return sliced.select("position", split_col.alias("split"), "station_id", "line")


def _read_weather_lines(
    spark: SparkSession, source: str, raw: bool = False
) -> DataFrame:
    return (
        read_lines(spark, source) if raw else read_table(spark, source, "weather_lines")
    )


def _build_daily_report(
    lines: DataFrame, measure: str, outputs: JobOutputs
) -> DataFrame:
    daily_stats = materialize(
        period_statistics(
            parse_dated_readings(lines, [measure]), "date", daily_aggregates()[measure]
        )
    )
    outputs.text(f"daily_{measure}", daily_stats.drop("readings"))
    return daily_stats
