"""Toxicity scores from logistic regression on hashed word n-grams and skip-grams, trained with FTRL-proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log, pmod

from quern.functions.columns import ColumnOrName
from quern.functions.draws import SEED, row_hash
from quern.functions.hashing import combine_hashes
from quern.llm.documents import labelled_sample
from quern.llm.ragged import RaggedArray
from quern.llm.terms import to_term_ids, distinct_pairs, document_frequencies
from quern.llm.texts import Words, map_batches, iter_text_batches, sanitize_text
from quern.runtime import materialize

# Critical value of the G statistic at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83


@dataclass(frozen=True)
class FtrlConfig:
    """L1/L2 penalties and the per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the optimizer state. A weight is exactly zero unless ``abs(z)`` exceeds ``l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, coordinates: np.ndarray, label: int) -> None:
        """Update ``state`` (rows ``z`` and ``n``) in place with one example whose active features are ``coordinates``."""
        z, n = state[:, coordinates]
        weights = self.weights(z, n)
        gradient = _sigmoid(weights.sum()) - label
        new_n = n + gradient**2
        state[:, coordinates] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of hashed ``terms`` with nonzero ``weights``. Features are binary, so repeated terms count once."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that each text, taken as a whole, is toxic. Requires no shuffle.

        NULL or empty text is scored from the bias alone. The score depends only on the text, so duplicate rows get the
        same score. It is not length-normalized: a toxic term contributes equally in long and short texts.
        """
        return map_batches(sanitize_text(text), "double", self._scores)

    def coordinates(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield each text's active features as indices into ``terms``."""
        for _, content in iter_text_batches(texts):
            rows, terms = word_grams(content)
            indices = self._index.get_indexer(terms)
            rows, indices = distinct_pairs(rows[indices >= 0], indices[indices >= 0])
            yield RaggedArray.of_lengths(
                indices.astype(np.int32), np.bincount(rows, minlength=len(content))
            ).to_lists()

    def _scores(self, texts: pa.Array) -> Iterator[pa.Array]:
        for features in map(RaggedArray.of_lists, self.coordinates(texts)):
            yield pa.array(
                _sigmoid(
                    self.bias
                    + np.bincount(
                        features.owners, self.weights[features.values], len(features)
                    )
                )
            )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    per_class: int = 4_000,
    max_terms: int = 2**16,
    shard_rows: int = 2_000,
    rounds: int = 6,
    ftrl: FtrlConfig = FtrlConfig(),
    seed: int = SEED,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a model on a random sample of at most ``per_class`` documents per label.

    The features are terms significantly associated with the label, capped at the top ``max_terms`` to bound the
    broadcast size. In each of the ``rounds``, shards of about ``shard_rows`` examples run online updates in parallel
    from the shared state, and the resulting states are averaged. Scores reflect the class balance of the sample,
    which over-represents the minority class. With no training examples, every score is 0.5.
    """
    sample_df, class_counts = labelled_sample(
        docs, labels, label, per_class, seed, key, text
    )
    terms = _select_informative_terms(sample_df, class_counts, max_terms)
    untrained_model = ToxicityModel(terms, np.zeros(len(terms)))
    num_shards = max(1, math.ceil(sum(class_counts) / shard_rows))
    examples_df = sample_df.select(
        map_batches(
            sanitize_text("text"), "array<int>", untrained_model.coordinates
        ).alias("coordinates"),
        "label",
        row_hash("example", seed, "text", "label").alias("draw"),
    )
    examples_df = materialize(
        examples_df.repartitionById(num_shards, pmod("draw", num_shards).cast("int"))
    )

    state = np.zeros((2, len(terms) + 1))
    for epoch in range(rounds):
        train_shard = partial(
            _train_on_shard,
            ftrl,
            docs.sparkSession.sparkContext.broadcast(state),
            (seed, epoch),
        )
        deltas_df = (
            examples_df.mapInArrow(train_shard, "coordinate long, z double, n double")
            .groupBy("coordinate")
            .sum("z", "n")
        )
        coordinates, *delta_sums = (
            column.to_numpy() for column in deltas_df.toArrow().columns
        )
        state = state.copy()
        state[:, coordinates] += np.array(delta_sums) / num_shards

    *weights, bias = ftrl.weights(*state)
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        terms[nonzero_indices], np.array(weights)[nonzero_indices], float(bias)
    )


def word_grams(content: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word unigram, bigram and 1-skip bigram."""
    words = Words.of(content).hashes
    word_rows = words.owners
    rows, hashes = [word_rows], [words.values]
    for distance in (1, 2):
        starts = np.flatnonzero(word_rows[distance:] == word_rows[:-distance])
        rows.append(word_rows[starts])
        hashes.append(
            combine_hashes(
                combine_hashes(words.values[starts], distance),
                words.values[starts + distance],
            )
        )
    return np.concatenate(rows), to_term_ids(np.concatenate(hashes))


def _select_informative_terms(
    sample_df: DataFrame, class_counts: list[int], limit: int
) -> np.ndarray:
    """Select the terms most associated with the label, ranked by the G statistic of their 2x2 contingency tables."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    num_clean, num_toxic = map(lit, class_counts)
    doc_freq = col("documents")
    toxic_freq = col("positives")
    cell_sum = sum_xlogx(
        toxic_freq,
        doc_freq - toxic_freq,
        num_toxic - toxic_freq,
        num_clean - doc_freq + toxic_freq,
    )
    g_stat = 2 * (
        cell_sum
        - sum_xlogx(doc_freq, num_clean + num_toxic - doc_freq)
        - sum_xlogx(num_clean, num_toxic)
        + sum_xlogx(num_clean + num_toxic)
    )
    ranked_df = (
        document_frequencies(sample_df, word_grams)
        .where(g_stat > _G_TEST_CRITICAL_VALUE)
        .orderBy(-g_stat, "term")
    )
    return np.sort(ranked_df.limit(limit).select("term").toArrow()["term"].to_numpy())


def _train_on_shard(
    ftrl: FtrlConfig,
    start: Broadcast,
    seed: tuple[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train one epoch on a shard and yield the state deltas. The order is seeded, so task retries are deterministic."""
    if not (batches := list(batches)):
        return
    shard = pa.Table.from_batches(batches).sort_by("draw")
    features = RaggedArray.of_lists(shard["coordinates"].combine_chunks())
    labels = shard["label"].to_numpy()
    state = start.value.copy()
    bias_index = state.shape[1] - 1
    for row in np.random.default_rng(seed).permutation(len(features)):
        ftrl.learn(state, np.append(features[row], bias_index), labels[row])
    delta_z, delta_n = state - start.value
    updated_indices = np.flatnonzero(delta_n)
    yield pa.record_batch(
        {
            "coordinate": updated_indices,
            "z": delta_z[updated_indices],
            "n": delta_n[updated_indices],
        }
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
