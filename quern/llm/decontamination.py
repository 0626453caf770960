"""Benchmark decontamination: detect full or partial copies of benchmark items in documents, exact or fuzzy.

The search patterns are the items and their overlapping pieces. Each pattern-length window is embedded with random
walks (CGK embedding), keys sampled from the embedding select candidate patterns, and candidates are verified by exact
edit distance. Texts are compared at the word level, ignoring case, whitespace and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_min, col, concat, inline_outer

from quern.functions.columns import as_column
from quern.functions.draws import SEED
from quern.functions.hashing import combine_hashes
from quern.llm.cgk import PADDING, Sketcher, find_best_alignment
from quern.llm.documents import unique_column_name
from quern.llm.ragged import RaggedArray, batch_slices, run_starts
from quern.llm.texts import Words, map_batches, iter_text_batches, sanitize_text
from quern.models.matrices import expand_ranges
from quern.runtime import materialize

_CELLS_PER_BATCH = 2**21
_PAIRS_PER_BATCH = 2**18
_MAX_NGRAM_SIZE = 3
_MATCH_FIELDS = ["edits", "item_id", "item_words", "start", "stop"]
_MATCHES_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: long' for name in _MATCH_FIELDS)}>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and search settings.

    A passage matches an item, or a ``piece_words``-word piece of it, if their word-level edit distance is at most
    ``edit_rate`` times the length of that item or piece. Exact copies of an item or of any ``run_words`` consecutive
    words are always found. Passages at the threshold are found with probability at least ``recall``, and passages
    above it are never reported.

    Items shorter than ``min_words`` words require an exact match on their letters and digits, since fuzzy matching
    would give false positives. If they have fewer than ``min_characters`` of those, they must match the entire text.

    Each index holds about ``index_words`` words, including pieces, which limits the broadcast size. A larger benchmark
    takes one pass over the corpus per index, and the corpus is materialized between passes.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    min_words: int = 8
    index_words: int = 1_000_000
    seed: int = SEED
    piece_words: int = 16
    min_characters: int = 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate < 0.5 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(
                "Expected an edit rate below one half, a recall below 1, and items of at least a word."
            )
        if self.piece_words < 1 or self.min_characters < 1:
            raise ValueError(
                "Expected pieces of at least a word, and a floor of at least a character."
            )

    @property
    def run_words(self) -> int:
        """Minimum number of consecutive matching words that puts a passage within a piece's edit threshold."""
        return self.piece_words - int(self.edits(self.piece_words))

    def piece_starts(self, length: int) -> list[int]:
        """Return the start offsets of an item's pieces, spaced so that every ``run_words``-word run fits in one."""
        last_start = length - self.piece_words
        return (
            [*range(0, last_start, self.piece_words - self.run_words + 1), last_start]
            if last_start > 0
            else []
        )

    def edits(self, length: int | np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for items of ``length`` words."""
        return np.floor(np.asarray(length) * self.edit_rate + 1e-9).astype(np.int64)


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the best passage for each matching row and item as ``(<key>, edits, item_id, item_words, start, stop)``.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. The passage is the zero-based character range
    ``[start, stop)``. Full texts are searched without a shuffle. NULL and empty texts never match, and NULL ids are
    passed through. Duplicate documents each get their own matches, while duplicate items count once. Other columns are
    ignored, and the result is empty if either input is empty.

    ``edits`` is always the edit distance to the full item, so it exceeds the threshold when only a piece matches.
    """
    searched_df, matches_col = _with_matches(
        docs.select(as_column(key), as_column(text)), benchmark, matching, text
    )
    # Use inline_outer: with inline, the optimizer would insert a filter that runs the search a second time.
    return searched_df.select(as_column(key), inline_outer(matches_col)).where(
        col("edits").isNotNull()
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    text: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag, a ``matched_items`` count and the closest ``match`` (a struct or NULL) to each row.

    Existing columns with these names are overwritten. Ties go to the lowest item id. An empty benchmark flags nothing.
    """
    searched_df, matches_col = _with_matches(docs, benchmark, matching, text)
    match_count = F.size(matches_col)
    flags = {
        "contaminated": match_count > 0,
        "matched_items": match_count,
        "match": array_min(matches_col),
    }
    return searched_df.withColumns(flags).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    text: str = "text",
) -> DataFrame:
    """Drop the rows for which ``find_matches`` finds a match, keeping all input columns."""
    searched_df, matches_col = _with_matches(docs, benchmark, matching, text)
    return searched_df.where(F.size(matches_col) == 0).drop(matches_col)


@dataclass(frozen=True)
class _Postings:
    """Inverted index that maps sorted, distinct ``keys`` to posting lists of integers."""

    keys: np.ndarray
    lists: RaggedArray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> _Postings:
        order = np.lexsort((values, keys))
        order = order[run_starts(keys[order], values[order])]
        key_starts = np.flatnonzero(run_starts(keys[order]))
        return cls(
            keys[order[key_starts]],
            RaggedArray(
                values[order].astype(np.int32), np.append(key_starts, len(order))
            ),
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` and return (position in ``keys``, posting) pairs as parallel arrays."""
        rows = self._index.get_indexer(keys)
        positions = np.flatnonzero(rows >= 0)
        postings = self.lists.take(rows[positions])
        return positions[postings.owners], postings.values

    def known(self, keys: np.ndarray) -> np.ndarray:
        """Return the positions of the ``keys`` that exist in the index."""
        return np.flatnonzero(self._index.get_indexer(keys) >= 0)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)


class _ShortItemIndex:
    """Exact character-level index of short items. Also works for scripts without spaces between words."""

    def __init__(self, letters: RaggedArray, min_characters: int):
        self.letters, self.floor = letters, min_characters
        ngrams, items, starts = _sequence_ngrams(letters, min_characters)
        is_prefix = starts == letters.offsets[items]
        self.by_opening = _Postings.of(ngrams[is_prefix], items[is_prefix])
        self.by_whole_text = {}
        for item in np.flatnonzero(
            (letters.lengths > 0) & (letters.lengths < min_characters)
        ).tolist():
            self.by_whole_text.setdefault(letters[item].tobytes(), []).append(item)

    def search(self, words: Words) -> Iterator[tuple[int, ...]]:
        """Yield the row, item and character span of the first occurrence of each item in each text."""
        texts, positions = words.letters()
        match_starts = {}
        for row in np.flatnonzero(texts.lengths < self.floor).tolist():
            for item in self.by_whole_text.get(texts[row].tobytes(), ()):
                match_starts[row, item] = texts.offsets[row]
        ngrams, rows, starts = _sequence_ngrams(texts, self.floor)
        windows, items = self.by_opening.find(ngrams)
        for row, item, start in zip(
            rows[windows].tolist(), items.tolist(), starts[windows].tolist()
        ):
            suffix = texts.values[start : texts.offsets[row + 1]]
            pattern = self.letters[item]
            if (row, item) not in match_starts and np.array_equal(
                suffix[: len(pattern)], pattern
            ):
                match_starts[row, item] = start
        for (row, item), start in match_starts.items():
            first, last = (
                positions[[start, start + len(self.letters[item]) - 1]]
                - words.characters.offsets[row]
            )
            yield row, item, first, last + 1


class ItemIndex:
    """Index of benchmark items and their pieces by sketch key, with one lookup table per pattern length in words.

    Items shorter than ``min_words`` words are matched on their ``letters``, which are empty for all other items.
    """

    def __init__(
        self,
        ids: Sequence[int | None],
        words: RaggedArray,
        matching: MatchConfig,
        letters: RaggedArray | None = None,
    ):
        self.ids = pa.array(ids, pa.int64())
        self.words = words
        self.matching = matching
        self.short = (
            _ShortItemIndex(letters, matching.min_characters)
            if letters and len(letters.values)
            else None
        )
        self.items, self.patterns = _build_patterns(words, matching)
        lengths = self.patterns.lengths
        self.gram = int(
            (lengths // (matching.edits(lengths) + 1)).min(initial=_MAX_NGRAM_SIZE)
        )
        self.patterns_by_gram = _Postings.of(
            *_sequence_ngrams(self.patterns, self.gram)[:2]
        )
        self.patterns_by_run = _Postings.of(
            *_sequence_ngrams(self.patterns, matching.run_words)[:2]
        )
        self.tables = {
            length: self._table(length) for length in np.unique(lengths).tolist()
        }

    def matches(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield one Arrow array per batch, containing the list of matches for each text."""
        for _, content in iter_text_batches(texts):
            rows, items, length, edits, start, stop = (
                np.array(sorted(self.search(content)), np.int64).reshape(-1, 6).T
            )
            structs = pa.StructArray.from_arrays(
                [edits, self.ids.take(items), length, start, stop], _MATCH_FIELDS
            )
            yield pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(content) + 1)).astype(np.int32),
                structs,
            )

    def search(self, content: RaggedArray) -> Iterator[tuple[int, ...]]:
        """Yield the row, item, item length, edit distance and character span of each match in a batch of UTF-8 texts."""
        words = Words.of(content)
        for row, item, *span in self.short.search(words) if self.short else ():
            yield row, item, len(self.words[item]), 0, *span
        for (row, item), spans in self._candidates(words.hashes).items():
            align = partial(self._align, words.hashes, row)
            first_starts, last_starts = zip(*spans.values())
            is_full_match, edits, start, stop = align(
                self.words[item], min(first_starts), max(last_starts)
            )
            if not is_full_match:
                if not any(
                    align(self.patterns[pattern], *span)[0]
                    for pattern, span in spans.items()
                ):
                    continue
                # Unrelated words before a partial match cost the same as missing words. Align in reverse to trim them.
                _, rev_start, rev_stop = find_best_alignment(
                    self.words[item][::-1], words.hashes.values[start:stop][::-1]
                )
                start, stop = stop - rev_stop, stop - rev_start
            span = np.array([words.starts[start], words.stops[stop - 1]])
            yield row, item, len(self.words[item]), edits, *(
                span - words.characters.offsets[row]
            )

    def _align(
        self, texts: RaggedArray, row: int, pattern: np.ndarray, first: int, last: int
    ) -> tuple[bool, int, int, int]:
        """Return ``(is_match, edits, start, stop)`` for the best alignment around windows ``first`` to ``last``."""
        max_edits = self.matching.edits(len(pattern))
        margin = len(pattern) + max_edits
        low = max(first - margin, texts.offsets[row])
        high = min(last + len(pattern) + margin, texts.offsets[row + 1])
        edits, start, stop = find_best_alignment(pattern, texts.values[low:high])
        return edits <= max_edits, edits, low + start, low + stop

    def _table(self, length: int) -> tuple[Sketcher, _Postings]:
        matching = self.matching
        patterns = np.flatnonzero(self.patterns.lengths == length)
        sketcher = Sketcher.reaching(
            matching.recall, length, int(matching.edits(length)), matching.seed
        )
        starts = self.patterns.offsets[patterns]
        keys = np.concatenate(
            [keys for *_, keys in _window_keys(sketcher, self.patterns, starts)]
        )
        return sketcher, _Postings.of(keys.ravel(), np.repeat(patterns, keys.shape[1]))

    def _candidates(
        self, texts: RaggedArray
    ) -> dict[tuple[int, int], dict[int, tuple[int, int]]]:
        """Map each (row, item) to its candidate patterns, each with the first and last window that shares a key."""
        candidates = {}
        for rows, patterns, starts in self._shared_keys(texts):
            for row, item, pattern, start in np.column_stack(
                [rows, self.items[patterns], patterns, starts]
            ).tolist():
                spans = candidates.setdefault((row, item), {})
                first, last = spans.get(pattern, (start, start))
                spans[pattern] = min(first, start), max(last, start)
        return candidates

    def _shared_keys(self, texts: RaggedArray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the rows, patterns and window starts that share an exact word run (always found) or a sketch key."""
        runs, rows, starts = _sequence_ngrams(texts, self.matching.run_words)
        windows, patterns = self.patterns_by_run.find(runs)
        yield rows[windows], patterns, starts[windows]
        num_patterns = len(self.patterns)
        for starts, patterns in self._possible_windows(texts.values):
            lengths = self.patterns.lengths[patterns]
            candidate_pairs = _Postings.of(starts * num_patterns + patterns, patterns)
            for length in np.unique(lengths).tolist():
                sketcher, table = self.tables[length]
                for batch_starts, rows, keys in _window_keys(
                    sketcher, texts, np.unique(starts[lengths == length])
                ):
                    positions, hit_patterns = table.find(keys.ravel())
                    windows = positions // keys.shape[1]
                    valid = candidate_pairs.known(
                        batch_starts[windows] * num_patterns + hit_patterns
                    )
                    windows, hit_patterns = np.divmod(
                        np.unique(windows[valid] * num_patterns + hit_patterns[valid]),
                        num_patterns,
                    )
                    yield rows[windows], hit_patterns, batch_starts[windows]

    def _possible_windows(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (window start, pattern) pairs that pass an n-gram count filter, which has no false negatives.

        One edit changes at most ``gram`` of a pattern's ``gram``-word n-grams, so a match must contain the rest. The
        filter prunes almost all windows of a clean text before embedding, and chance key collisions in the others.
        """
        for positions, patterns in self._shared_grams(words):
            lengths = self.patterns.lengths[patterns]
            max_edits = self.matching.edits(lengths)
            min_ngrams = lengths - self.gram + 1 - max_edits * self.gram
            last_idx = np.arange(len(positions)) + min_ngrams - 1
            has_min_ngrams = last_idx < np.searchsorted(patterns, patterns, "right")
            min_starts = np.maximum(
                positions.take(last_idx, mode="clip") + self.gram - lengths - max_edits,
                0,
            )
            is_candidate = has_min_ngrams & (min_starts <= positions)
            max_starts = positions[is_candidate]
            patterns = patterns[is_candidate]
            range_starts = np.maximum(
                min_starts[is_candidate],
                np.where(run_starts(patterns), 0, np.roll(max_starts, 1) + 1),
            )
            yield expand_ranges(
                range_starts, max_starts - range_starts + 1
            ), patterns.repeat(max_starts - range_starts + 1)

    def _shared_grams(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (position, pattern) pairs that share an n-gram, batched by pattern and sorted by pattern and position."""
        ngrams = _hash_ngrams(words, self.gram)
        hit_positions = self.patterns_by_gram.known(ngrams)
        positions_by_ngram = _Postings.of(ngrams[hit_positions], hit_positions)
        ngram_indices, patterns = self.patterns_by_gram.find(positions_by_ngram.keys)
        ngrams_by_pattern = _Postings.of(patterns, ngram_indices)
        pair_counts = RaggedArray(
            positions_by_ngram.lists.lengths[ngrams_by_pattern.lists.values],
            ngrams_by_pattern.lists.offsets,
        ).sums()
        for batch in batch_slices(pair_counts, _PAIRS_PER_BATCH):
            positions = ngrams_by_pattern.lists.part(batch).substitute(
                positions_by_ngram.lists
            )
            patterns = ngrams_by_pattern.keys[batch].repeat(positions.lengths)
            yield positions.values[np.lexsort((positions.values, patterns))], patterns


def _build_patterns(
    words: RaggedArray, matching: MatchConfig
) -> tuple[np.ndarray, RaggedArray]:
    """Return the item index and word sequence of every search pattern."""
    spans = []
    for item, length in enumerate(words.lengths.tolist()):
        if length >= matching.min_words:
            spans.append((item, 0, length))
            spans.extend(
                (item, start, matching.piece_words)
                for start in matching.piece_starts(length)
            )
    items, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    return items, RaggedArray.of_lengths(
        words.values[expand_ranges(words.offsets[items] + starts, lengths)], lengths
    )


def _sequence_ngrams(
    sequences: RaggedArray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, sequence index and start of every ``size``-symbol n-gram that stays within one sequence."""
    ngrams = _hash_ngrams(sequences.values, size)
    sequence_ids = sequences.owners
    starts = np.flatnonzero(sequence_ids[: len(ngrams)] == sequence_ids[size - 1 :])
    return ngrams[starts], sequence_ids[starts], starts


def _hash_ngrams(words: np.ndarray, size: int) -> np.ndarray:
    ngrams = words
    for offset in range(1, size):
        ngrams = combine_hashes(ngrams[:-1], words[offset:])
    return ngrams


def _window_keys(
    sketcher: Sketcher, texts: RaggedArray, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield window starts, rows and sketch keys in batches. Windows that extend past their text are padded."""
    batch_size = max(1, _CELLS_PER_BATCH // sketcher.cells)
    for batch_starts in np.split(starts, range(batch_size, len(starts), batch_size)):
        rows = np.searchsorted(texts.offsets, batch_starts, "right") - 1
        positions = batch_starts[:, None] + np.arange(sketcher.length)
        windows = np.where(
            positions < texts.offsets[rows + 1, None],
            texts.values.take(positions, mode="clip"),
            PADDING,
        )
        yield batch_starts, rows, sketcher.keys(windows)


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig, text: str
) -> tuple[DataFrame, str]:
    """Add an array column of matches to ``docs`` and return the DataFrame and the column name."""
    matches_col = unique_column_name(docs, "matches")
    match_exprs = (
        map_batches(sanitize_text(text), _MATCHES_SCHEMA, index.matches)
        for index in _build_indexes(benchmark, matching)
    )
    searched_df = docs.withColumn(matches_col, next(match_exprs))
    for match_expr in match_exprs:
        searched_df = materialize(searched_df).withColumn(
            matches_col, concat(matches_col, match_expr)
        )
    return searched_df.withColumn(matches_col, array_distinct(matches_col)), matches_col


def _build_indexes(benchmark: DataFrame, matching: MatchConfig) -> Iterator[ItemIndex]:
    """Yield at least one index. Items are collected one partition at a time, and each index is freed once broadcast."""

    def to_ragged_array(rows: list[Row], column: str) -> RaggedArray:
        values = np.frombuffer(b"".join(row[column] for row in rows), np.uint64)
        return RaggedArray.of_lengths(
            values, [len(row[column]) // values.itemsize for row in rows]
        )

    def build_index(rows: list[Row]) -> ItemIndex:
        return ItemIndex(
            [row.item_id for row in rows],
            to_ragged_array(rows, "words"),
            matching,
            to_ragged_array(rows, "letters"),
        )

    words = map_batches(sanitize_text("text"), "binary", _word_hashes).alias("words")
    letters = map_batches(
        sanitize_text("text"),
        "binary",
        partial(_extract_short_text_letters, matching.min_words),
    ).alias("letters")
    rows, index_size = [], 0
    for row in benchmark.select(
        col("item_id").cast("long"), words, letters
    ).toLocalIterator():
        if not (item_size := len(row.words) // 8):
            continue
        item_size += (
            len(matching.piece_starts(item_size)) * matching.piece_words
            + len(row.letters) // 8
        )
        if rows and index_size + item_size > matching.index_words:
            yield build_index(rows)
            rows, index_size = [], 0
        rows.append(row)
        index_size += item_size
    yield build_index(rows)


def _extract_short_text_letters(min_words: int, texts: pa.Array) -> Iterator[pa.Array]:
    for _, content in iter_text_batches(texts):
        words = Words.of(content)
        yield pc.if_else(
            words.hashes.lengths < min_words, words.letters()[0].to_binary(), b""
        )


def _word_hashes(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        Words.of(content).hashes.to_binary() for _, content in iter_text_batches(texts)
    )
