"""Structured Streaming jobs over a directory of incoming Parquet files.

Each job processes the files added since its last run with the same ``output`` and returns the cumulative result. With
a trigger ``interval``, such as ``1 minute``, it keeps polling the directory until the query is stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quern.functions.strings import substring_after
from quern.models.bayes import BayesClassifier
from quern.operators.periods import period_statistics
from quern.operators.text import TextCleaner, filter_and_cap_counts, count_words
from quern.plans.sms import LINE, MESSAGE_CLEANING
from quern.plans.weather import daily_aggregates, parse_dated_readings
from quern.sources.outputs import JobOutputs
from quern.sources.tables import SCHEMAS
from quern.streaming.sinks import AppendTable, UpsertTable

MAX_FILES_PER_TRIGGER = 10_000


def daily_weather(
    spark: SparkSession, arrivals: str, output: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update the daily wind range, minimum humidity and dew point moments.

    There is no watermark, so late data is never dropped; the state is only a few values per day.
    """
    aggregates = daily_aggregates()
    readings = parse_dated_readings(
        _read_stream(spark, arrivals, "weather_lines"), list(aggregates)
    )
    daily_stats = period_statistics(
        readings,
        "date",
        [column for columns in aggregates.values() for column in columns],
    )
    return _upsert_stream(daily_stats, "day", JobOutputs(spark, output), interval)


def word_counts(
    spark: SparkSession, arrivals: str, output: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update corpus word counts. The state holds exact totals; only the output is filtered and capped."""
    counts = filter_and_cap_counts(count_words(_read_stream(spark, arrivals, "books")))
    return _upsert_stream(counts, "word", JobOutputs(spark, output), interval)


def score_spam(
    spark: SparkSession,
    arrivals: str,
    model: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Score each incoming line that contains a message exactly once, using the model saved by ``sms.train_filter``."""
    model_artifacts = JobOutputs(spark, model)
    outputs = JobOutputs(spark, output)
    classifier = BayesClassifier.load(model_artifacts)
    cleaner = TextCleaner(model_artifacts.read("lexicon"), MESSAGE_CLEANING)
    schema = StructType.fromDDL(
        f"{LINE} BIGINT, spam_probability DOUBLE, is_spam BOOLEAN"
    )
    table = AppendTable(spark, outputs.path("result"), schema)

    def score_batch(messages: DataFrame, batch_id: int) -> None:
        scored = classifier.score(cleaner.tokenize(messages, LINE, "message"), LINE)
        table.write(
            scored.select(LINE, "probability", col("probability") > 0.5).toDF(
                *schema.names
            ),
            batch_id,
        )

    lines = _read_stream(spark, arrivals, "sms_lines").filter(
        col("line").contains("\t")
    )
    _run(
        lines.select(LINE, substring_after("line", "\t").alias("message")),
        score_batch,
        outputs,
        interval,
    )
    return table.read()


def _read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
        .parquet(folder)
    )


def _upsert_stream(
    aggregated: DataFrame, key: str, outputs: JobOutputs, interval: str | None
) -> DataFrame:
    table = UpsertTable(outputs.spark, outputs.path("result"), aggregated.schema, key)
    _run(aggregated, table.write, outputs, interval)
    return table.read()


def _run(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    outputs: JobOutputs,
    interval: str | None,
) -> None:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    writer.option(
        "checkpointLocation", outputs.path("progress")
    ).start().awaitTermination()
