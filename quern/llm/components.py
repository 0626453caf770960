"""Connected components: a distributed algorithm for graphs of any size, and a union-find for use within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, pmod, when, xxhash64

from quern.runtime import materialize, materialize_with_totals

_SALT_BUCKETS = 1_024


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in ``edges``. A component's root is its smallest node.

    ``edges`` has columns ``high`` and ``low``, with ``high > low``. Alternating large-star and small-star steps
    (Kiveris et al., 2014) never increases the edge count and collapses even a chain in a logarithmic number of steps.
    """
    high = col("high")
    low = col("low")
    min_low = col("least")
    edges = materialize(edges.distinct())
    while True:
        large_star_df, totals = materialize_with_totals(
            _large_star(edges), moved=col("moved").cast("long")
        )
        min_neighbours = large_star_df.groupBy("high").agg(
            F.min("low").alias("least"), count("*").alias("links")
        )
        if not totals["moved"] and min_neighbours.filter("links > 1").isEmpty():
            return large_star_df.select(high.alias("node"), low.alias("root"))
        # Small-star step: connect each node and its smaller neighbours to its minimum neighbour.
        rewired = large_star_df.join(min_neighbours, "high").select(
            when(low == min_low, high).otherwise(low), min_low
        )
        edges = rewired.toDF("high", "low").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it is smaller.

    The hub of a large component is the ``low`` endpoint of most edges, so the join key is salted to avoid skew.
    """
    salted = edges.withColumn("salt", pmod(xxhash64("high"), _SALT_BUCKETS))
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    salted_lookup = salted.select("low", "salt").distinct().join(min_neighbours, "low")
    rewired = salted.join(salted_lookup, ["low", "salt"], "left").withColumn(
        "low", coalesce("least", "low")
    )
    return rewired.groupBy("high", "low").agg(
        bool_or(col("least").isNotNull()).alias("moved")
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``(left, right)`` pair in place. ``roots`` maps each node to the smallest node in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
