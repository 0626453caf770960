"""Executor-side text processing: size-bounded batching, UTF-8 decoding and tokenization into word hashes."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from quern.functions.columns import ColumnOrName, as_column
from quern.functions.hashing import GOLDEN_RATIO_64, mix64
from quern.llm.ragged import RaggedArray, batch_slices, run_starts
from quern.models.matrices import expand_ranges
from quern.runtime import ship_package

OTHER, SPACE, LETTER, NUMBER = range(4)
# Small enough for a batch's intermediate arrays to fit in the CPU cache.
TEXT_BATCH_BYTES = 2**19
_ROW_BYTES = 256
_HASH_BATCH_SIZE = 2**19


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace invalid UTF-8 sequences and convert NULL to an empty string."""
    return make_valid_utf8(coalesce(as_column(text), lit("")))


def map_batches(
    column: Column, return_type: str, func: Callable[[pa.Array], Iterable[pa.Array]]
) -> Column:
    """Apply ``func`` to each Arrow batch of ``column``. It may yield its ``return_type`` values in any number of chunks.

    ``func`` is broadcast along with the model it is bound to, so each worker deserializes and indexes the model once.
    """
    spark = SparkSession.active()
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @arrow_udf(return_type)
    def apply_func(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from broadcast_func.value(batch)
            pa.default_memory_pool().release_unused()

    return apply_func(column)


def iter_text_batches(texts: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
    """Yield ``(row slice, bytes)`` batches of about ``TEXT_BATCH_BYTES``, without splitting any text."""
    content = RaggedArray.of_bytes(texts)
    for row_slice in batch_slices(content.lengths + _ROW_BYTES, TEXT_BATCH_BYTES):
        yield row_slice, content.part(row_slice)


def decode(content: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Decode UTF-8 texts, returning the code points and their byte offsets."""
    byte_offsets = _utf8_char_starts(content.values)
    code_points = np.frombuffer(
        str(content.values.data, "utf-8").encode("utf-32-le"), np.uint32
    )
    return (
        RaggedArray(code_points, np.searchsorted(byte_offsets, content.offsets)),
        byte_offsets,
    )


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table of each code point's Unicode class: ``LETTER``, ``NUMBER``, ``SPACE`` or ``OTHER``."""
    characters = _all_characters()
    kinds = np.full(len(characters), OTHER, np.uint8)
    for kind, predicate in {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        SPACE: pc.utf8_is_space,
    }.items():
        kinds[predicate(characters).to_numpy(zero_copy_only=False)] = kind
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    kinds[0x1C:0x20] = OTHER
    return kinds


@cache
def _lowercase_table() -> np.ndarray:
    return decode(RaggedArray.of_bytes(pc.utf8_lower(_all_characters())))[0].values


def _all_characters() -> pa.StringArray:
    """Return one string per code point, with surrogates mapped to the replacement character."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    data = np.frombuffer(
        str(code_points.data, "utf-32-le", "replace").encode(), np.uint8
    )
    return (
        RaggedArray(data, np.append(_utf8_char_starts(data), len(data)))
        .to_binary()
        .view(pa.string())
    )


def _utf8_char_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero((data & 0xC0) != 0x80)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words (runs of letters and digits), with case-insensitive hashes."""

    hashes: RaggedArray
    characters: RaggedArray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, content: RaggedArray, punctuation: bool = False) -> Words:
        """Tokenize UTF-8 texts. With ``punctuation``, runs of other non-whitespace characters also count as words."""
        characters, _ = decode(content)
        kinds = np.minimum(character_kinds().take(characters.values), LETTER)
        boundaries = np.append(run_starts(kinds), True)
        boundaries[characters.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        run_kinds = kinds[boundaries[:-1]]
        word_runs = np.flatnonzero(
            run_kinds != SPACE if punctuation else run_kinds == LETTER
        )
        starts = boundaries[word_runs]
        stops = boundaries[word_runs + 1]
        hashes = _hash_spans(_lowercase_table().take(characters.values), starts, stops)
        return cls(
            RaggedArray(hashes, np.searchsorted(starts, characters.offsets)),
            characters,
            starts,
            stops,
        )

    def letters(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the lowercased word characters of each text and their positions in ``characters.values``."""
        positions = expand_ranges(self.starts, self.stops - self.starts)
        lowercased = (
            _lowercase_table().take(self.characters.values[positions]).astype(np.uint64)
        )
        return (
            RaggedArray(
                lowercased, np.searchsorted(positions, self.characters.offsets)
            ),
            positions,
        )

    def capitals(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of which characters at ``positions`` are uppercase."""
        code_points = self.characters.values[positions]
        return _lowercase_table().take(code_points) != code_points


def _hash_spans(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a position-independent hash of each ``symbols[start:stop]`` using polynomial prefix sums."""
    powers, inverse_powers = _hash_base_powers()
    hashes = np.empty(len(starts), np.uint64)
    for spans in batch_slices(np.diff(starts, append=len(symbols)), _HASH_BATCH_SIZE):
        begin = starts[spans.start]
        end = stops[spans.stop - 1]
        prefix_sums = np.zeros(end - begin + 1, np.uint64)
        factors = (
            powers[: end - begin]
            if end - begin <= len(powers)
            else np.resize(powers, end - begin)
        )
        np.cumsum(symbols[begin:end] * factors, out=prefix_sums[1:])
        local_starts = starts[spans] - begin
        local_stops = stops[spans] - begin
        hashes[spans] = mix64(
            (prefix_sums[local_stops] - prefix_sums[local_starts])
            * inverse_powers[local_starts]
        )
    return hashes


@cache
def _hash_base_powers() -> list[np.ndarray]:
    return [
        np.cumprod(np.full(_HASH_BATCH_SIZE, base, np.uint64))
        for base in (GOLDEN_RATIO_64, pow(GOLDEN_RATIO_64, -1, 2**64))
    ]
