"""Fuzzy join keys based on the Golay code. 64-bit fingerprints within Hamming distance 4 always share a key.

Each fingerprint is split into three segments. With at most four differing bits, either one segment is identical and
serves directly as a key, or two segments differ in exactly one bit each. The (23, 12) Golay code is perfect: every
23-bit word is within distance 3 of exactly one codeword. That codeword is therefore among the at most six codewords
within distance 4 of any word that differs by one bit. Of two such words, the one with even parity emits its nearest
codeword and the other emits all codewords within distance 4. The 12-bit codeword indices of the two segments are
concatenated to form a key.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 4
# The generator polynomial of the cyclic (23, 12) code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row, key and join side arrays with about 36 keys per fingerprint.

    Fingerprints within ``MAX_DISTANCE`` bits share at least one key on opposite sides.
    """
    rows = np.arange(len(fingerprints))
    segments = [
        (fingerprints >> offset & (1 << width) - 1).astype(np.int32)
        for offset, width in _SEGMENTS
    ]
    odd_parity = [np.bitwise_count(segment) % 2 == 1 for segment in segments]
    codewords = [nearby_codewords(segment) for segment in segments]
    for indices, is_odd in zip(codewords, odd_parity):
        indices[~is_odd, 1:] = -1

    entries = []
    for table_id, segment in enumerate(segments):
        entries += [
            (rows, table_id << 25 | segment, np.full(len(rows), side))
            for side in (False, True)
        ]
    for table_id, (a, b) in enumerate(
        combinations(range(len(segments)), 2), len(segments)
    ):
        key_rows, cols_a, cols_b = np.nonzero(
            (codewords[a] >= 0)[:, :, None] & (codewords[b] >= 0)[:, None, :]
        )
        # Matching fingerprints have opposite parity in both segments, so the XOR of the two parities is the same.
        parity_xor = (odd_parity[a] != odd_parity[b]).astype(np.int32)[key_rows]
        keys = (
            table_id << 25
            | parity_xor << 24
            | codewords[a][key_rows, cols_a] << _INDEX_BITS
            | codewords[b][key_rows, cols_b]
        )
        entries.append((key_rows, keys, odd_parity[a][key_rows]))
    return tuple(map(np.concatenate, zip(*entries)))


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of codewords within distance 4 of each 23-bit word, nearest first, padded to six with -1."""
    errors = _error_patterns()[_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome, its remainder modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _error_patterns() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of at most four bits, in ascending Hamming weight."""
    bit_combinations = (
        bits
        for weight in range(MAX_DISTANCE + 1)
        for bits in combinations(range(_WORD_BITS), weight)
    )
    patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int32
    )
    table = np.full((2**_CHECK_BITS, 6), -1, np.int32)
    counts = [0] * 2**_CHECK_BITS
    for pattern, syndrome in zip(patterns, _syndromes(patterns)):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table
