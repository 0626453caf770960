"""Pre-tokenization for byte-level BPE: split text into pieces that are encoded independently."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quern.llm.ragged import RaggedArray, run_starts
from quern.llm.texts import SPACE, character_kinds, decode, iter_text_batches

# The regex that byte-level vocabularies were trained with, and the English contraction suffixes it splits off.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")


def pretoken_starts(content: RaggedArray) -> np.ndarray:
    """Return the byte offset of each ``PRETOKEN_PATTERN`` match, vectorized over all texts using character classes."""
    characters, byte_offsets = decode(content)
    code_points = characters.values
    char_classes = character_kinds().take(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[characters.offsets] = True
    starts = is_text_start | np.append(run_starts(char_classes), True)

    # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next pre-token.
    is_whitespace = char_classes == SPACE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    starts[:-2] |= is_last_whitespace
    starts[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return byte_offsets[np.flatnonzero(starts[:-1])]


def distinct_pretokens(
    texts: pa.Array, joinable: np.ndarray
) -> tuple[RaggedArray, list[RaggedArray]]:
    """Dictionary-encode pre-tokens, returning the distinct byte sequences and the indices for each batch of texts.

    Pre-tokens are also split between bytes that are not ``joinable``, i.e. never adjacent in any token. No merge can
    cross such a boundary, so the tokens are unchanged while the pieces become shorter and deduplicate better.
    """
    pieces, offsets = [], []
    for _, content in iter_text_batches(texts):
        data = content.values
        boundaries = np.ones(len(data) + 1, bool)
        boundaries[1:-1] = ~joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        boundaries[pretoken_starts(content)] = True
        boundaries = np.flatnonzero(boundaries)
        pieces.append(RaggedArray(data, boundaries).to_binary())
        offsets.append(np.searchsorted(boundaries, content.offsets))
    # The system allocator frees the hash table's memory immediately; Arrow's default pool would keep it in the worker.
    encoded = pc.dictionary_encode(
        pa.chunked_array(pieces, pa.binary()), memory_pool=pa.system_memory_pool()
    ).chunks
    indices = (chunk.indices.to_numpy() for chunk in encoded if len(chunk))
    batches = [
        RaggedArray(next(indices) if bounds[-1] else np.empty(0, np.int32), bounds)
        for bounds in offsets
    ]
    return (
        RaggedArray.of_bytes(
            encoded[0].dictionary if encoded else pa.array([], pa.binary())
        ),
        batches,
    )
