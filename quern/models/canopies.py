"""Canopy clustering: approximate, overlapping clusters of sparse vectors by cosine distance (McCallum et al., 2000).

The classic algorithm scans rows sequentially and starts a canopy at each row outside the tight threshold of all earlier
centres. This implementation finds the same centres in batches: it selects centres from the next batch of uncovered
rows, then removes every row they cover with one join. Rows are only compared with centres or within a batch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    lit,
    sqrt,
    transform,
    when,
)

from quern.functions.arrays import array_sum
from quern.functions.draws import SEED, row_hash
from quern.operators.alignment import anti_join, semi_join
from quern.operators.lookup import Lookup
from quern.operators.ordering import top_n_rows
from quern.runtime import (
    materialize,
    materialize_with_totals,
    get_parallelism,
    union_all,
)

FIRST_BATCH = 256
MAX_BATCH_SIZE = 2048
# Limits aggregation state: a task keeps a running sum for each (row, centre) pair.
PAIRS_PER_TASK = 1_000_000


def validate_thresholds(loose: float, tight: float) -> None:
    """Validate the canopy thresholds. The cosine distance between non-negative vectors is at most 1."""
    if not 0 < tight < loose <= 1:
        raise ValueError(
            f"Canopies need 0 < tight < loose <= 1, but tight is {tight} and loose is {loose}."
        )


def canopy_centres(
    vectors: DataFrame, key: str, tight: float, seed: int = SEED
) -> DataFrame:
    """Return centres ``(key, features)`` at least ``tight`` apart, with every other row within ``tight`` of one."""
    uncovered = vectors
    batch_size = FIRST_BATCH
    centre_dfs = []
    while True:
        batch = materialize(
            top_n_rows(uncovered, [row_hash("canopy", seed, key), key], batch_size)
        )
        centres = batch.filter(
            col("rank").isin(_select_batch_centres(batch, tight))
        ).select(key, "features")
        centre_dfs.append(centres)
        close_pairs = _find_pairs_within_distance(
            _repartition_for_join(uncovered, centres, key), centres, key, tight
        )
        covered_keys = close_pairs.select(key).union(batch.select(key))
        remaining_keys, totals = materialize_with_totals(
            anti_join(uncovered.select(key), covered_keys, key)
        )
        if not totals["rows"]:
            return union_all(centre_dfs)
        uncovered = semi_join(vectors, remaining_keys, key)
        batch_size = min(2 * batch_size, MAX_BATCH_SIZE)


def canopy_members(
    vectors: DataFrame, centres: DataFrame, key: str, loose: float
) -> DataFrame:
    """Return ``(key, centre, distance)`` for every (row, centre) pair with a distance below ``loose``."""
    distance = when(col(key) == col("centre"), 0.0).otherwise(
        greatest("distance", lit(0.0))
    )
    return _find_pairs_within_distance(
        _repartition_for_join(vectors, centres, key), centres, key, loose
    ).withColumn("distance", distance)


def _select_batch_centres(batch: DataFrame, tight: float) -> list[int]:
    """Greedily select centres from a batch in rank order and return their ranks."""
    partitioned = batch.repartition(
        min(get_parallelism(batch.sparkSession), 64), "rank"
    )
    pairs = _find_pairs_within_distance(partitioned, batch, "rank", tight).filter(
        col("centre") <= col("rank")
    )
    centre_ranks: set[int] = set()
    for rank, neighbour_ranks in sorted(
        pairs.groupBy("rank").agg(collect_list("centre")).collect()
    ):
        if centre_ranks.isdisjoint(neighbour_ranks):
            centre_ranks.add(rank)
    return sorted(centre_ranks)


def _repartition_for_join(
    vectors: DataFrame, centres: DataFrame, key: str
) -> DataFrame:
    """Repartition the vectors if needed to keep each task within about ``PAIRS_PER_TASK`` (row, centre) pairs."""
    num_partitions = math.ceil(vectors.count() * centres.count() / PAIRS_PER_TASK)
    return (
        vectors.repartition(
            max(num_partitions, get_parallelism(vectors.sparkSession)), key
        )
        if num_partitions > 1
        else vectors
    )


def _find_pairs_within_distance(
    vectors: DataFrame, centres: DataFrame, key: str, threshold: float
) -> DataFrame:
    """Join vectors to centres on ``position`` and keep the pairs with a cosine distance below ``threshold``."""
    centre_entries = _normalized_entries(centres, key).toDF("centre", "position", "own")
    joined = Lookup.of(centre_entries).join(
        _normalized_entries(vectors, key), ["position"]
    )
    distances = joined.groupBy(key, "centre").agg(
        (1 - F.sum(col("value") * col("own"))).alias("distance")
    )
    return distances.filter(col("distance") < threshold)


def _normalized_entries(vectors: DataFrame, key: str) -> DataFrame:
    norm = sqrt(
        array_sum(transform("features", lambda entry: entry["value"] * entry["value"]))
    )
    entries = vectors.withColumn("length", norm).select(
        key, "length", inline("features")
    )
    return entries.select(
        key, "position", (col("value") / col("length")).alias("value")
    )
