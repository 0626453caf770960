"""64-bit hashes of whole NumPy arrays, for repeatable draws inside tasks."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """The hashes of ordered pairs of hashes."""
    return first * GOLDEN_RATIO_64 + second


def derive_salts(numbers: np.ndarray, *context: int) -> np.ndarray:
    """An unrelated hash for each number, which any change of the ``context`` replaces."""
    return mix64(
        combine_hashes(
            np.asarray(numbers, np.uint64),
            np.random.SeedSequence(context).generate_state(1, np.uint64),
        )
    )
