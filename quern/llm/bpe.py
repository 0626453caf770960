"""Byte-level BPE implemented in SQL and run by an in-process DuckDB in each Spark task."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_compact

from quern.functions.columns import ColumnOrName, as_column
from quern.llm.pretokens import distinct_pretokens
from quern.llm.ragged import RaggedArray, batch_slices
from quern.llm.texts import map_batches, sanitize_text
from quern.llm.vocabulary import Vocabulary

_ROWS_PER_QUERY = 2**18

# One row per token: its word, its byte range from `start` to `stop`, and the next token. Each iteration merges the
# leftmost lowest-rank pair in every word. Later occurrences of that pair would be merged next anyway, so they are
# merged in the same iteration. A run of a million identical bytes then takes a few iterations instead of a million.
APPLY_MERGES_SQL = """
WITH RECURSIVE state(word, start, stop, token, follower, finished) AS (
    SELECT word, start, start + 1, token, follower, false FROM symbols
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT word, start, stop, rank, merged, token = follower AS doubled
            FROM state JOIN merges USING (token, follower) WHERE NOT finished
        ), lowest AS MATERIALIZED (
            SELECT word, min(rank) AS rank FROM pairs GROUP BY word
        ), best AS MATERIALIZED (
            SELECT start, stop, merged, doubled FROM pairs SEMI JOIN lowest USING (word, rank)
        ), runs AS (
            SELECT *, CASE WHEN lag(stop, 1, -1) OVER (ORDER BY start) <> start THEN start END AS run_start
            FROM best WHERE doubled
        ), chosen AS MATERIALIZED (
            SELECT start, stop, merged FROM best WHERE NOT doubled
            UNION ALL
            SELECT start, stop, merged FROM runs
            QUALIFY (start - max(run_start) OVER (ORDER BY start)) % (2 * (stop - start)) = 0
        )
        SELECT state.word, coalesce(own.start, state.start), state.stop, coalesce(own.merged, token),
               coalesce(ahead.merged, follower), lowest.word IS NULL
        FROM state
        ANTI JOIN chosen absorbed ON absorbed.start = state.start
        LEFT JOIN chosen own ON own.stop = state.start
        LEFT JOIN chosen ahead ON ahead.start = state.stop
        LEFT JOIN lowest ON lowest.word = state.word
        WHERE NOT finished
    )
)
SELECT word, token FROM state WHERE finished ORDER BY start
"""

# A token may end in the middle of a multi-byte character, so token bytes are concatenated as hex.
DECODE_TOKENS_SQL = """
SELECT document, unhex(string_agg(spelling, '' ORDER BY position)) AS content, count(*) AS known
FROM ids JOIN tokens USING (token) GROUP BY document
"""


def encode(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Encode each full text as an array of integer token ids. Requires no shuffle.

    NULL or empty text yields no ids, and special tokens are treated as plain text. Rows are encoded independently, so
    duplicate texts get identical ids regardless of other columns. Among pairs of equal rank, the leftmost merges first.
    """
    return map_batches(
        sanitize_text(text), "array<int>", partial(_encode_batch, vocabulary)
    )


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. NULL arrays and elements decode to empty bytes; unknown ids raise an error."""
    return map_batches(
        array_compact(as_column(ids).cast("array<int>")),
        "binary",
        partial(_decode_batch, vocabulary),
    )


def round_trip(
    text: ColumnOrName, vocabulary: Vocabulary, packed: bool = False
) -> Column:
    """Run ``encode`` and ``decode`` in one pass, returning a struct of the ``ids`` and their ``decoded`` bytes.

    If ``packed`` is set, the ids are returned as one binary value of little-endian unsigned 32-bit integers.
    """
    return_type = (
        f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: binary>"
    )
    return map_batches(
        sanitize_text(text), return_type, partial(_round_trip_batch, vocabulary, packed)
    )


def _encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> Iterator[pa.Array]:
    with _open_vocabulary_db(vocabulary) as conn:
        yield from (ids.to_lists() for ids in _encode(conn, vocabulary, texts))


def _decode_batch(vocabulary: Vocabulary, lists: pa.ListArray) -> Iterator[pa.Array]:
    ids = RaggedArray.of_lists(lists)
    with _open_vocabulary_db(vocabulary) as conn:
        yield from (
            _decode(conn, ids.part(rows))
            for rows in batch_slices(ids.lengths, _ROWS_PER_QUERY)
        )


def _round_trip_batch(
    vocabulary: Vocabulary, packed: bool, texts: pa.Array
) -> Iterator[pa.Array]:
    with _open_vocabulary_db(vocabulary) as conn:
        for ids in _encode(conn, vocabulary, texts):
            fields = [ids.to_binary() if packed else ids.to_lists(), _decode(conn, ids)]
            yield pa.StructArray.from_arrays(fields, ["ids", "decoded"])


@contextmanager
def _open_vocabulary_db(vocabulary: Vocabulary) -> Iterator[duckdb.DuckDBPyConnection]:
    """Load the vocabulary into in-memory tables. Queries never spill, and use one thread as Spark manages the cores."""
    left, right, merged = vocabulary.merges.T
    merges = {
        "token": left,
        "follower": right,
        "merged": merged,
        "rank": vocabulary.ranks,
    }
    hex_tokens = [token.hex() for token in vocabulary.tokens.values()]
    tokens = {
        "token": pa.array(vocabulary.tokens.keys(), pa.int32()),
        "spelling": hex_tokens,
    }
    # The planner cannot estimate recursive CTE cardinality, so joins run as written, with the small side on the right.
    settings = {
        "threads": 1,
        "temp_directory": "",
        "disabled_optimizers": "join_order,build_side_probe_side",
    }
    with duckdb.connect(config=settings) as conn:
        conn.from_arrow(pa.table(merges)).create("merges")
        conn.from_arrow(pa.table(tokens)).create("tokens")
        yield conn


def _encode(
    conn: duckdb.DuckDBPyConnection, vocabulary: Vocabulary, texts: pa.Array
) -> Iterator[RaggedArray]:
    """Return the token ids of ``texts`` in chunks. Merges are applied once per distinct word in the batch."""
    words, chunks = distinct_pretokens(texts, vocabulary.joinable)
    tokens = [np.empty(0, np.int32)]
    lengths = np.zeros(len(words), np.int32)
    for rows in batch_slices(words.lengths, _ROWS_PER_QUERY):
        batch = words.part(rows)
        symbols = vocabulary.byte_ids.take(batch.values)
        next_symbols = np.roll(symbols, -1)
        next_symbols[batch.offsets[1:] - 1] = -1
        # Leave a gap after each word so that tokens are never adjacent across a word boundary.
        positions = {
            "word": batch.owners,
            "start": batch.owners + np.arange(len(symbols), dtype=np.int32),
        }
        conn.register(
            "symbols",
            pa.table({**positions, "token": symbols, "follower": next_symbols}),
        )
        result = conn.execute(APPLY_MERGES_SQL).fetchnumpy()
        tokens.append(result["token"])
        lengths[rows] = np.bincount(result["word"])
    tokens_by_word = RaggedArray.of_lengths(np.concatenate(tokens), lengths)
    return (chunk.substitute(tokens_by_word) for chunk in chunks)


def _decode(conn: duckdb.DuckDBPyConnection, ids: RaggedArray) -> pa.Array:
    positions = np.arange(len(ids.values), dtype=np.int32)
    conn.register(
        "ids",
        pa.table({"document": ids.owners, "position": positions, "token": ids.values}),
    )
    result = pa.table(conn.sql(DECODE_TOKENS_SQL))
    if result["known"].to_numpy().sum() != len(positions):
        raise ValueError("Some token ids are not in the vocabulary.")
    row_indices = np.full(len(ids), -1)
    row_indices[result["document"].to_numpy()] = np.arange(len(result))
    return (
        result["content"]
        .combine_chunks()
        .take(pa.array(row_indices, mask=row_indices < 0))
        .fill_null(b"")
    )
