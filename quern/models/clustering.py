"""K-means for sparse vectors with cosine, Euclidean or Manhattan distance, initialized from given rows.

MLlib's k-means supports neither initial centres nor Manhattan distance, and keeps dense centres in one process. Here
the centres are stored as a table with one row per vector position and joined to the vector entries, so the vocabulary
can be any size. Multiple runs are fitted together and share every pass over the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import accumulate, combinations, pairwise
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    broadcast,
    col,
    expr,
    inline,
    posexplode,
    transform,
)

from quern.functions.columns import double_array_sql
from quern.operators.lookup import Lookup
from quern.operators.ordering import top_k_per_group
from quern.runtime import (
    cached,
    create_local_df,
    materialize,
    materialize_with_totals,
    materialize_with_aggregates,
)

ENTRIES_PER_TASK = 4_000_000
# Distances below ZERO_DISTANCE are rounding errors; those within TIE_TOLERANCE of the minimum count as ties.
ZERO_DISTANCE = 1e-6
TIE_TOLERANCE = 1e-12

# SQL per distance measure: the term to sum over a vector's entries, where {w} is the centre's weight at that position,
# and the distance formula in terms of that total, the vector's sum of squares and the centre's norm.
_MEASURES = {
    "cosine": (
        "value * {w}",
        "1 - coalesce(try_divide(total, sqrt(squares) * norm), 0)",
    ),
    "euclidean": (
        "value * {w}",
        "sqrt(greatest(squares - 2 * total + norm * norm, 0))",
    ),
    "manhattan": ("abs(value - {w}) - abs({w})", "total + norm"),
}


class ClusteringConfig(NamedTuple):
    """The distance measure and number of centres for one k-means run."""

    measure: str
    k: int


def cached_by_key(vectors: DataFrame, key: str) -> AbstractContextManager[DataFrame]:
    """Materialize ``(key, features)`` and cache it partitioned by key to avoid a shuffle on every iteration."""
    materialized, totals = materialize_with_totals(
        vectors.select(key, "features"), entries=F.size("features")
    )
    num_partitions = max(
        vectors.sparkSession.sparkContext.defaultParallelism,
        totals["entries"] // ENTRIES_PER_TASK,
    )
    return cached(
        materialized.repartition(num_partitions, key).sortWithinPartitions(key)
    )


def _centre_index_ranges(runs: Sequence[ClusteringConfig]) -> list[range]:
    """Return each run's range of centre indices (slots), which are numbered consecutively across runs."""
    return [
        range(*bounds)
        for bounds in pairwise(accumulate((run.k for run in runs), initial=0))
    ]


@dataclass(frozen=True)
class Centres:
    """Cluster centres for multiple runs, stored as a ``weights`` array per ``position`` with one slot per centre.

    ``norms`` and ``moved`` hold each centre's norm and its shift in the last update, using its run's distance measure.
    """

    runs: tuple[ClusteringConfig, ...]
    weights: Lookup
    norms: list[float]
    moved: list[float]

    @classmethod
    def at_rows(
        cls,
        vectors: DataFrame,
        key: str,
        runs: Sequence[ClusteringConfig],
        keys_by_slot: Mapping[int, object],
    ) -> Centres:
        """Create centres from the vectors identified by ``keys_by_slot``."""
        schema = vectors.select(key).schema.add("slot", "integer")
        slots_df = create_local_df(
            vectors.sparkSession,
            [(row_key, slot) for slot, row_key in keys_by_slot.items()],
            schema,
        )
        return cls.from_entries(
            runs,
            vectors.join(broadcast(slots_df), key).select("slot", inline("features")),
        )

    @classmethod
    def from_entries(
        cls, runs: Sequence[ClusteringConfig], entries: DataFrame
    ) -> Centres:
        """Create centres from ``(slot, position, value)`` rows."""
        sums_sql = ", ".join(
            f"sum(if(slot = {slot}, value, 0))"
            for slots in _centre_index_ranges(runs)
            for slot in slots
        )
        weights_df = entries.groupBy("position").agg(
            expr(f"array({sums_sql}) AS weights")
        )
        return cls._measured(runs, weights_df.withColumn("before", col("weights")))

    @classmethod
    def _measured(
        cls, runs: Sequence[ClusteringConfig], weights_df: DataFrame
    ) -> Centres:
        """Materialize ``weights`` and compute each centre's norm and shift from the previous weights in ``before``."""
        lookup = Lookup.of(weights_df)
        new = col("pair.weights")
        old = col("pair.before")
        pairs = lookup.table.select(
            posexplode(arrays_zip("weights", "before")).alias("slot", "pair")
        )
        terms = (
            new * new,
            old * old,
            new * old,
            (new - old) * (new - old),
            F.abs(new),
            F.abs(new - old),
        )
        sums = {
            slot: values
            for slot, *values in pairs.groupBy("slot").agg(*map(F.sum, terms)).collect()
        }
        norms, shifts = [], []
        for slot, measure in enumerate(
            run.measure for run in runs for _ in range(run.k)
        ):
            (
                squared_norm,
                old_squared_norm,
                dot_product,
                squared_shift,
                l1_norm,
                l1_shift,
            ) = sums[slot]
            cosine_shift = 1 - dot_product / (
                math.sqrt(squared_norm * old_squared_norm) or 1
            )
            norms.append(l1_norm if measure == "manhattan" else math.sqrt(squared_norm))
            shifts.append(
                {
                    "cosine": cosine_shift,
                    "euclidean": math.sqrt(squared_shift),
                    "manhattan": l1_shift,
                }[measure]
            )
        return cls(
            tuple(runs),
            Lookup(lookup.table.drop("before"), lookup.rows, lookup.size // 2),
            norms,
            shifts,
        )

    def entries(self) -> DataFrame:
        """Return the non-zero weights as ``(run, cluster, position, value)``, with zero-based runs and clusters."""
        run_clusters_sql = ", ".join(
            f"({run_idx}, {cluster})"
            for run_idx, run in enumerate(self.runs)
            for cluster in range(run.k)
        )
        exploded = self.weights.table.select(
            "position", posexplode("weights").alias("slot", "value")
        )
        nonzero = exploded.filter("value != 0").withColumn(
            "owner", expr(f"array({run_clusters_sql})[slot]")
        )
        return nonzero.selectExpr(
            "owner.col1 AS run", "owner.col2 AS cluster", "position", "value"
        )

    def distances(self, vectors: DataFrame, key: str) -> DataFrame:
        """Return ``(key, distances)``, where ``distances[run][cluster]`` is the distance to that centre."""
        total_cols, distance_exprs = [], []
        for run_idx, (run, slots) in enumerate(
            zip(self.runs, _centre_index_ranges(self.runs))
        ):
            term, formula = _MEASURES[run.measure]
            sums_sql = ", ".join(
                f"sum({term.format(w=f'coalesce(weights[{slot}], 0)')})"
                for slot in slots
            )
            total_cols.append(expr(f"array({sums_sql}) AS totals_{run_idx}"))
            norms_sql = double_array_sql(self.norms[slot] for slot in slots)
            raw_distances_sql = (
                f"zip_with(totals_{run_idx}, {norms_sql}, (total, norm) -> {formula})"
            )
            distance_exprs.append(
                f"transform({raw_distances_sql}, d -> if(d < {ZERO_DISTANCE}, 0D, d))"
            )
        entries = self.weights.join(
            vectors.select(key, inline("features")), ["position"], "left"
        )
        aggregated = entries.groupBy(key).agg(
            expr("sum(value * value) AS squares"), *total_cols
        )
        return aggregated.select(
            key, expr(f"array({', '.join(distance_exprs)}) AS distances")
        )

    def nearest(self, vectors: DataFrame, key: str) -> DataFrame:
        """Return ``(key, clusters, distances)`` for the nearest centre in each run, breaking ties by lowest index."""
        is_nearest_sql = f"transform(own, d -> d <= least + {TIE_TOLERANCE})"
        clusters_sql = f"zip_with(distances, smallest, (own, least) -> CAST(array_position({is_nearest_sql}, true) - 1 AS INT))"
        distances_df = self.distances(vectors, key).withColumn(
            "smallest", transform("distances", array_min)
        )
        return distances_df.select(
            key, expr(f"{clusters_sql} AS clusters"), col("smallest").alias("distances")
        )

    def stepped(
        self, vectors: DataFrame, key: str, active_runs: Sequence[int]
    ) -> Centres:
        """Run one iteration for ``active_runs``, updating each centre to the mean of its assigned rows, if any."""
        run_clusters = [
            (run_idx, cluster)
            for run_idx, run in enumerate(self.runs)
            for cluster in range(run.k)
        ]
        member_conditions = [
            f"clusters[{run_idx}] = {cluster}" for run_idx, cluster in run_clusters
        ]
        sizes = expr(
            f"array({', '.join(f'count_if({condition})' for condition in member_conditions)})"
        )
        assignments, aggregates = materialize_with_aggregates(
            self.nearest(vectors, key).drop("distances"), sizes=sizes
        )
        divisors_sql = double_array_sql(
            size * (run_idx in active_runs)
            for (run_idx, _), size in zip(run_clusters, aggregates["sizes"])
        )

        entries = vectors.join(assignments.hint("merge"), key).select(
            "clusters", inline("features")
        )
        sums = expr(
            f"array({', '.join(f'sum(if({condition}, value, 0))' for condition in member_conditions)}) AS sums"
        )
        joined = (
            entries.groupBy("position")
            .agg(sums)
            .join(self.weights.table, "position", "full")
        )
        old_weights_sql = f"coalesce(weights, array_repeat(0D, {len(run_clusters)}))"
        means_sql = f"transform({divisors_sql}, (n, slot) -> coalesce(if(n > 0, sums[slot] / n, weights[slot]), 0))"
        return self._measured(
            self.runs,
            joined.selectExpr(
                "position", f"{means_sql} AS weights", f"{old_weights_sql} AS before"
            ),
        )


def kmeans(
    vectors: DataFrame,
    key: str,
    seed_keys: Sequence,
    runs: Sequence[ClusteringConfig],
    max_iterations: int = 20,
    tolerance: float = 0.1,
) -> tuple[Centres, list[int]]:
    """Fit each run from the first ``k`` of ``seed_keys`` and return the final centres and per-run iteration counts.

    A run converges once none of its centres moves more than ``tolerance`` in an iteration.
    """
    if not seed_keys:
        raise ValueError("There are no vectors to cluster.")
    runs = [ClusteringConfig(measure, min(k, len(seed_keys))) for measure, k in runs]
    keys_by_slot = {
        slot: seed_key
        for slots in _centre_index_ranges(runs)
        for slot, seed_key in zip(slots, seed_keys)
    }
    centres = Centres.at_rows(vectors, key, runs, keys_by_slot)
    iterations, active_runs = [0] * len(runs), list(range(len(runs)))
    while active_runs and max(iterations) < max_iterations:
        centres = centres.stepped(vectors, key, active_runs)
        iterations = [
            count + (run_idx in active_runs) for run_idx, count in enumerate(iterations)
        ]
        active_runs = [
            run_idx
            for run_idx in active_runs
            if any(
                centres.moved[slot] > tolerance
                for slot in _centre_index_ranges(runs)[run_idx]
            )
        ]
    return centres, iterations


def assign_clusters(vectors: DataFrame, key: str, centres: Centres) -> DataFrame:
    """Assign each vector to its nearest centre in every run, returning ``(key, run, cluster, distance)``."""
    pairs = arrays_zip(
        col("clusters").alias("cluster"), col("distances").alias("distance")
    )
    return (
        centres.nearest(vectors, key)
        .select(key, posexplode(pairs).alias("run", "_"))
        .select(key, "run", "_.*")
    )


class DensityMetrics(NamedTuple):
    """A run's number of non-empty ``clusters`` and its inter-cluster and intra-cluster densities."""

    clusters: int
    inter: float | None
    intra: float | None


def density(distances: Sequence[float]) -> float | None:
    """Return the min-max normalized mean distance, or None for fewer than three distances or a near-zero range."""
    if len(distances) < 3 or max(distances) - min(distances) < 1e-9:
        return None
    return (fmean(distances) - min(distances)) / (max(distances) - min(distances))


def cluster_densities(
    vectors: DataFrame, key: str, centres: Centres, num_representatives: int = 10
) -> list[DensityMetrics]:
    """Compute the ``density`` of each cosine run's centres and the mean density of its clusters' representatives.

    A good clustering has low inter-cluster density and high intra-cluster density.
    """
    intra_distances = _representative_distances(
        vectors, key, centres, num_representatives
    )
    nonempty_slots = [
        [slot for slot in slots if slot in intra_distances]
        for slots in _centre_index_ranges(centres.runs)
    ]
    inter_distances = _centre_distances(
        centres, [pair for slots in nonempty_slots for pair in combinations(slots, 2)]
    )
    results = []
    for slots in nonempty_slots:
        intra_densities = [
            value
            for slot in slots
            if (value := density(intra_distances[slot])) is not None
        ]
        inter_density = density(
            [inter_distances[pair] for pair in combinations(slots, 2)]
        )
        results.append(
            DensityMetrics(
                len(slots),
                inter_density,
                fmean(intra_densities) if intra_densities else None,
            )
        )
    return results


def _centre_distances(
    centres: Centres, pairs: list[tuple[int, int]]
) -> dict[tuple[int, int], float]:
    if not pairs:
        return {}
    exploded_pairs = expr(f"inline(array({', '.join(map(str, pairs))})) AS (a, b)")
    grouped = centres.weights.table.select("weights", exploded_pairs).groupBy("a", "b")
    rows = grouped.agg(expr("sum(weights[a] * weights[b])")).collect()
    return {
        (a, b): 1 - dot_product / (centres.norms[a] * centres.norms[b])
        for a, b, dot_product in rows
    }


def _representative_distances(
    vectors: DataFrame, key: str, centres: Centres, num_representatives: int
) -> dict[int, list[float]]:
    """Return the pairwise distances among each non-empty cluster's centre and representatives, keyed by slot.

    Each pass selects the member with the largest total distance (``gaps``) to the centre and earlier representatives.
    """
    slots_by_run = _centre_index_ranges(centres.runs)
    members = assign_clusters(vectors, key, centres).select(
        key, "run", "cluster", array("distance").alias("gaps")
    )
    farthest_first = [
        expr("round(aggregate(gaps, 0D, (total, gap) -> total + gap), 9)").desc(),
        key,
    ]
    distances_by_slot: dict[int, list[float]] = {}
    for remaining in reversed(range(num_representatives)):
        members = materialize(members)
        selected_rows = top_k_per_group(
            members, ["run", "cluster"], farthest_first, 1
        ).collect()
        selected_by_slot = {
            slots_by_run[row.run][row.cluster]: row for row in selected_rows
        }
        for slot, row in selected_by_slot.items():
            distances_by_slot.setdefault(slot, []).extend(row.gaps)
        if not selected_rows or not remaining:
            break
        representatives = Centres.at_rows(
            vectors,
            key,
            centres.runs,
            {slot: row[key] for slot, row in selected_by_slot.items()},
        )
        selected_keys = create_local_df(
            vectors.sparkSession,
            [(r[key], r.run) for r in selected_rows],
            members.select(key, "run").schema,
        )
        candidates = members.join(
            broadcast(selected_keys), [key, "run"], "left_anti"
        ).hint("merge")
        updated_distances = expr("array_append(gaps, distances[run][cluster]) AS gaps")
        members = (
            representatives.distances(vectors, key)
            .join(candidates, key)
            .select(key, "run", "cluster", updated_distances)
        )
    return distances_by_slot
