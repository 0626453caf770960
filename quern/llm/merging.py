"""Vectorized BPE tokenization: each step merges the lowest-ranked pair of every pre-token in a batch."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from quern.functions.columns import ColumnOrName
from quern.llm.pretokens import distinct_pretokens
from quern.llm.ragged import RaggedArray, positions_in_runs, batch_slices
from quern.llm.texts import map_batches, sanitize_text
from quern.llm.vocabulary import Vocabulary

_SYMBOLS_PER_BATCH = 2**17


def count_tokens(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Return the token count of each full text as a long, excluding BOS and EOS tokens. Requires no shuffle.

    NULL or empty text has zero tokens. Each special token in the vocabulary counts as one and splits the surrounding
    text. Rows are counted independently, so duplicate rows get the same count and other columns are ignored.
    """
    return map_batches(sanitize_text(text), "long", ArrayMerger(vocabulary).counts)


def packed_tokens(
    text: ColumnOrName, vocabulary: Vocabulary, token_bytes: int = 2
) -> Column:
    """Pack each full text's token ids as little-endian unsigned integers. Special tokens are treated as plain text."""
    if vocabulary.first_free_id > 256**token_bytes:
        raise ValueError(
            f"The ids of this vocabulary do not fit in {token_bytes} bytes."
        )
    return map_batches(
        sanitize_text(text),
        "binary",
        partial(ArrayMerger(vocabulary).packed, token_bytes),
    )


@dataclass(frozen=True)
class ArrayMerger:
    """Applies a vocabulary's BPE merges to ragged arrays of symbols."""

    vocabulary: Vocabulary

    def counts(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token count of each text."""
        special_tokens = sorted(self.vocabulary.specials, key=len, reverse=True)
        if not special_tokens:
            yield pa.array(self._ordinary_counts(texts))
            return
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, special_tokens))
        )
        counts = RaggedArray(
            self._ordinary_counts(segments.flatten()), segments.offsets.to_numpy()
        )
        yield pa.array(counts.sums() + counts.lengths - 1)

    def packed(self, token_bytes: int, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode each text as binary token ids, using ``token_bytes`` bytes per token."""
        pretokens, batches = distinct_pretokens(texts, self.vocabulary.joinable)
        merged = self.merge(pretokens)
        token_lookup = RaggedArray(
            merged.values.astype(f"<u{token_bytes}"), merged.offsets
        )
        return (batch.substitute(token_lookup).to_binary() for batch in batches)

    def merge(self, pretokens: RaggedArray) -> RaggedArray:
        """Apply BPE merges to non-empty byte sequences and return their token ids."""
        symbols = self.vocabulary.byte_ids.take(pretokens.values)
        keep_mask = np.ones(len(symbols), bool)
        for rows in batch_slices(pretokens.lengths, _SYMBOLS_PER_BATCH):
            span = slice(pretokens.offsets[rows.start], pretokens.offsets[rows.stop])
            self._merge_in_place(
                symbols[span], keep_mask[span], pretokens.part(rows).lengths
            )
        return RaggedArray.of_lengths(
            symbols[keep_mask], RaggedArray(keep_mask, pretokens.offsets).sums()
        )

    def _ordinary_counts(self, texts: pa.Array) -> np.ndarray:
        pretokens, batches = distinct_pretokens(texts, self.vocabulary.joinable)
        lengths = self.merge(pretokens).lengths
        return np.concatenate(
            [
                RaggedArray(lengths.take(batch.values), batch.offsets).sums()
                for batch in batches
            ]
        )

    def _merge_in_place(
        self, symbols: np.ndarray, keep_mask: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge pairs by overwriting the left symbol with the merged token and masking out the right one.

        ``active`` indexes the symbols of unfinished sequences, and ``ranks`` holds the rank of the pair starting at
        each. All occurrences of a sequence's lowest-ranked pair are merged at once, so long runs need few iterations.
        """
        no_merge_rank = len(self._merged)
        active = np.arange(len(symbols), dtype=np.int32)
        ranks = np.append(
            self._rank(symbols[:-1], symbols[1:]), np.int32(no_merge_rank)
        )
        ranks[np.cumsum(lengths) - 1] = end_marker = no_merge_rank + 1
        while len(active):
            starts = np.cumsum(lengths) - lengths
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks < no_merge_rank
            target_ranks = np.repeat(np.where(can_merge, min_ranks, -1), lengths)
            left = np.flatnonzero(ranks == target_ranks)
            # Pairs overlap in a run of identical symbols, so merge only every other pair.
            left = left[positions_in_runs(np.diff(left, prepend=-2) > 1) % 2 == 0]

            symbols[active[left]] = self._merged[ranks[left]]
            keep_mask[active[left + 1]] = False
            ranks[left] = ranks[left + 1]
            remaining = target_ranks >= 0
            remaining[left + 1] = False
            changed = np.zeros(len(active), bool)
            changed[left] = True
            remaining = np.flatnonzero(remaining)
            active = active[remaining]
            ranks = ranks[remaining]
            changed = changed[remaining]
            lengths = np.diff(np.flatnonzero(ranks == end_marker), prepend=-1)
            stale = np.flatnonzero(
                (changed[:-1] | changed[1:]) & (ranks[:-1] != end_marker)
            )
            ranks[stale] = self._rank(
                symbols[active[stale]], symbols[active[stale + 1]]
            )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    @cached_property
    def _pairs(self) -> pd.Index:
        left, right, _ = self.vocabulary.merges.T
        return pd.Index(left.astype(np.int64) << 32 | right)

    @cached_property
    def _pair_ranks(self) -> np.ndarray:
        """The merge rank of each pair, followed by a sentinel rank for pairs that cannot be merged."""
        return np.append(self.vocabulary.ranks, np.int32(len(self._merged)))

    @cached_property
    def _merged(self) -> np.ndarray:
        token_by_rank = np.zeros(self.vocabulary.ranks.max(initial=-1) + 1, np.int32)
        token_by_rank[self.vocabulary.ranks] = self.vocabulary.merges[:, 2]
        return token_by_rank
