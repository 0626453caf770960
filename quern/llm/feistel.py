"""A seeded pseudorandom permutation of a range of any size, computed without a lookup table or a sort."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

from quern.functions.hashing import mix64

_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """Permutes ``0 .. size - 1`` with a Feistel network over the smallest even bit width that covers the range.

    Uses cycle-walking: an out-of-range value is passed through the network again until it is back in range.
    """

    size: int
    seed: int

    def forward(self, positions: np.ndarray) -> np.ndarray:
        """Apply the permutation to ``positions``."""
        return self._walk(positions, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to ``positions``."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.blake2b(str(self.seed).encode(), digest_size=8 * _ROUNDS).digest(),
            "<u8",
        )

    def _walk(self, positions: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(positions).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Expected positions from 0 to {self.size - 1}.")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)
