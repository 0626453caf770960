"""Locality-sensitive hashing (LSH) for edit distance, with exact alignment to verify candidate matches.

Uses the embedding of Chakraborty, Goldenberg and Koucký (2016). Sampling its coordinates to build join keys follows
Zhang and Zhang, "EmbedJoin" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from quern.functions.hashing import combine_hashes, mix64

PADDING = np.uint64(1)
_KEYS_PER_WALK = 8
_COORDINATES_PER_KEY = 3
_WALKS_PER_TRIAL = 4
_TRIAL_PASSAGES = 300


@dataclass(frozen=True)
class Sketcher:
    """Generates LSH keys for sequences of ``length`` hashed symbols, using the random walk ids in ``walks``."""

    length: int
    walks: range
    seed: int

    @staticmethod
    @cache
    def reaching(recall: float, length: int, n_edits: int, seed: int) -> Sketcher:
        """Add walks until the target ``recall`` is reached on synthetic passages with ``n_edits`` random edits.

        A passage is recalled if it shares a key with its source. The estimate is conservative: recall is higher with
        fewer edits, and neighbouring windows can also match a passage.
        """
        sources, edited = _generate_trial_passages(
            np.random.default_rng([seed, length]), length, n_edits
        )
        n_walks = 0
        while not n_walks or len(sources) > (1 - recall) * _TRIAL_PASSAGES:
            sketcher = Sketcher(
                length, range(n_walks, n_walks + _WALKS_PER_TRIAL), seed
            )
            unmatched = (sketcher.keys(sources) != sketcher.keys(edited)).all(axis=1)
            sources = sources[unmatched]
            edited = edited[unmatched]
            n_walks = sketcher.walks.stop
        return Sketcher(length, range(n_walks), seed)

    @property
    def cells(self) -> int:
        """The number of elements in one sequence's embedding."""
        return 2 * self.length * len(self.walks)

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Compute the CGK embedding: the symbols visited, indexed by step, walk and sequence.

        A random bit derived from the step and the symbol decides whether the walk advances. Two walks misaligned by
        an edit therefore drift until they realign, and match from then on. A walk takes ``2 * length`` steps on
        average to traverse its sequence, and emits padding afterwards.
        """
        padded = np.column_stack([sequences, np.full(len(sequences), PADDING)]).ravel()
        positions = np.tile(
            np.arange(len(sequences)) * (self.length + 1), (len(self.walks), 1)
        )
        ends = positions + self.length
        embedding = np.empty((2 * self.length, *positions.shape), np.uint64)
        for symbols, multipliers in zip(embedding, self._draws(0, len(embedding)) | 1):
            symbols[:] = padded.take(positions)
            positions = np.minimum(
                positions + ((symbols * multipliers[:, None]).view(np.int64) < 0), ends
            )
        return embedding

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys per sequence. Each key hashes a few sampled coordinates of one walk."""
        embedding = self.embed(sequences)
        walks = np.arange(len(self.walks))
        keys = self._draws(1, _KEYS_PER_WALK)[:, :, None]
        for coordinate in range(_COORDINATES_PER_KEY):
            keys = combine_hashes(
                keys,
                embedding[
                    self._draws(2 + coordinate, _KEYS_PER_WALK) % len(embedding), walks
                ],
            )
        return keys.reshape(_KEYS_PER_WALK * len(walks), len(sequences)).T

    def _draws(self, namespace: int, n_rows: int) -> np.ndarray:
        """Generate ``n_rows`` rows of deterministic pseudorandom numbers, with one column per walk."""
        walk_seeds = mix64(
            combine_hashes(
                combine_hashes(np.array(self.walks, np.uint64) + 1, namespace),
                self.seed,
            )
        )
        return mix64(
            combine_hashes(np.arange(n_rows, dtype=np.uint64)[:, None], walk_seeds)
        )


def find_best_alignment(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return ``(distance, start, stop)`` for the first slice of ``text`` with minimum edit distance to ``pattern``."""
    # Each DP cell is packed as cost * base + start, so minimizing the cost also tracks the start offset.
    base = len(text) + 1
    insertion_costs = np.arange(base) * base
    dp_row = np.arange(base)
    for symbol in pattern:
        diagonal = dp_row[:-1] + (text != symbol) * base
        dp_row += base
        np.minimum(dp_row[1:], diagonal, out=dp_row[1:])
        dp_row = np.minimum.accumulate(dp_row - insertion_costs) + insertion_costs
    stop = int(np.argmin(dp_row // base))
    return *divmod(int(dp_row[stop]), base), stop


def _generate_trial_passages(
    rng: np.random.Generator, length: int, n_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate random sequences and, for each, a window of the same length that starts with an edited copy."""
    sources, noise, edited = rng.integers(
        2, 2**64, (3, _TRIAL_PASSAGES, length), np.uint64
    )
    edit_mask = rng.random(sources.shape).argsort(axis=1) < n_edits
    replaced, deleted, inserted = (
        rng.integers(3, size=sources.shape) == np.arange(3)[:, None, None]
    ) & edit_mask
    symbols = np.stack([noise, sources], axis=2).reshape(len(sources), -1)
    keep_mask = np.stack([replaced | inserted, ~replaced & ~deleted], axis=2).reshape(
        symbols.shape
    )
    for row, (row_symbols, row_mask) in enumerate(zip(symbols, keep_mask)):
        edited_row = row_symbols[row_mask][:length]
        edited[row, : len(edited_row)] = edited_row
    return sources, edited
