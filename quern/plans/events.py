"""Per-user summaries of an event log."""

from __future__ import annotations

from operator import add, mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    try_element_at,
)

from quern.functions.numeric import is_finite
from quern.operators.alignment import combine_aligned, count_map
from quern.sources.tables import read_table

USER_ID = "user_id"


def count_maps(spark: SparkSession, source: str) -> DataFrame:
    """Return a per-user map of event type to count, with its sorted entries, a click count and an error flag."""
    events_df = read_table(spark, source, "events").filter(col(USER_ID).isNotNull())
    return count_map(events_df, USER_ID, "event_type").select(
        USER_ID,
        "counts",
        map_keys("counts").alias("sorted_types"),
        map_values("counts").alias("sorted_counts"),
        try_element_at("counts", lit("click")).alias("clicks"),
        map_contains_key("counts", "error").alias("has_error"),
    )


def clicks_with_views(spark: SparkSession, source: str) -> DataFrame:
    """Return sums and products of each user's daily click and view aggregates; NULL if either side is missing."""
    events_df = (
        read_table(spark, source, "events")
        .dropna(subset=[USER_ID, "ts"])
        .filter(is_finite("value"))
    )
    clicks_df, views_df = (
        events_df.filter(col("event_type") == event_type)
        .groupBy(USER_ID, col("ts").cast("date").alias("day"))
        .agg(count("*").alias("n"), F.sum("value").alias("total"))
        for event_type in ("click", "view")
    )
    return combine_aligned(
        clicks_df, views_df, [USER_ID, "day"], {"sum": add, "product": mul}
    )
