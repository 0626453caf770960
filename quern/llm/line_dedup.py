"""Deduplicate passages across a corpus using line-level content-defined chunking.

A rolling hash is computed over each pair of adjacent line hashes, and chunk boundaries are placed at its local minima.
Boundaries depend only on nearby lines, so the interior of a passage is chunked the same way wherever it appears. The
edges need extra handling, since most passages are only a few lines long. A line that is unique in the corpus cannot be
part of a duplicate, so it also ends a chunk. Because a passage may be adjacent to another duplicate, such as a footer,
a second chunking adds boundaries wherever adjacent lines have different occurrence counts. A short excerpt of a longer
duplicate may still be chunked differently from its source, so chunks are also compared with the span where their lines
first occur.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    bool_or,
    btrim,
    col,
    collect_set,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from quern.functions.columns import as_column
from quern.llm.documents import document_key, join_document_results
from quern.operators.lookup import Lookup
from quern.runtime import materialize

_SPAN_COLUMNS = ["document", "first", "last"]
# Maximum excerpt length per unit of radius. Longer excerpts share chunk boundaries with their source. The limit keeps
# the number of candidate spans in a source proportional to its length, even when many documents point to it.
_EXCERPT_LINES = 8


def remove_duplicate_chunks(
    docs: DataFrame,
    radius: int = 1,
    paragraph_words: int | None = 50,
    report: bool = True,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove chunks of text that occur earlier in the corpus, ordered by id and then position. All rows are kept.

    A boundary must have the minimum hash within ``radius`` line pairs, giving chunks of ``2 * radius + 1`` lines on
    average. Hashes only identify candidates: a chunk is removed only if it is byte-identical to an earlier one, so the
    first occurrence of every line is kept.

    A chunk is either multiple lines or a single line of more than ``paragraph_words`` words, so headings and other
    isolated lines are kept. Lines are split on line feeds. Blank lines are ignored and removed only inside a chunk. A
    text may become empty, and NULL stays NULL. NULL ids sort first, rows with the same id and text are treated as one
    document and get the same result, and empty input returns no rows. If ``report`` is set, the ``removed_lines``
    column is added or overwritten.
    """

    def build_columns(removed_indices: Column) -> dict[str, Column]:
        def join_kept_lines(lines: Column) -> Column:
            kept_indices = array_except(
                sequence(lit(0), size(lines) - 1), removed_indices
            )
            return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

        deduped_text = when(
            removed_indices.isNotNull(),
            _apply_to_lines(as_column(text), join_kept_lines),
        ).otherwise(as_column(text))
        return {
            text: deduped_text,
            **(
                {"removed_lines": zeroifnull(array_size(removed_indices))}
                if report
                else {}
            ),
        }

    if radius < 1:
        raise ValueError("radius must be at least 1.")
    texts_df = docs.select(
        document_key(key, text).alias("document"), as_column(text).alias("text")
    )
    chunks_df = materialize(
        _build_chunks(_find_duplicate_lines(texts_df, paragraph_words), radius)
    )
    candidates_df = chunks_df.select(_SPAN_COLUMNS).union(
        _find_candidate_sources(chunks_df, _EXCERPT_LINES * radius)
    )
    duplicates_df = chunks_df.join(
        _first_occurrences(texts_df, candidates_df), _SPAN_COLUMNS, "left_anti"
    )
    removed_lines_df = duplicates_df.select(
        "document", explode(sequence("first", "last")).alias("number")
    )
    return join_document_results(
        docs,
        Lookup.of(removed_lines_df.groupBy("document").agg(collect_set("number"))),
        key,
        text,
        build_columns,
    )


def _find_duplicate_lines(
    texts_df: DataFrame, paragraph_words: int | None
) -> DataFrame:
    """Return the lines whose hash occurs more than once in the corpus.

    ``copies`` is the occurrence count, ``number`` is the line number, ``ordinal`` is the position among non-blank
    lines, and ``origin`` is the document and line number of the first occurrence.
    """

    def build_line_metadata(line: Column, line_number: Column) -> Column:
        is_long = (
            substring_index(trim(line), " ", paragraph_words) != trim(line)
            if paragraph_words
            else False
        )
        metadata = struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            lit(is_long).alias("long"),
        )
        return when(btrim(line, lit(" \t\r")) != "", metadata)

    line_metadata = array_compact(transform(split("text", "\n"), build_line_metadata))
    lines_df = texts_df.select(
        "document", posexplode(line_metadata).alias("ordinal", "line")
    )
    lines_df = materialize(lines_df.select("document", "ordinal", "line.*"))
    first_seen, last_seen = (
        agg_fn(struct("document", "number")) for agg_fn in (F.min, F.max)
    )
    agg_exprs = (
        count("*").alias("copies"),
        first_seen.alias("origin"),
        (first_seen != last_seen).alias("shared"),
    )
    hash_stats_df = lines_df.groupBy("hash").agg(*agg_exprs)
    return (
        Lookup.of(hash_stats_df.filter("shared").drop("shared"))
        .join(lines_df, ["hash"])
        .distinct()
    )


def _build_chunks(lines_df: DataFrame, radius: int) -> DataFrame:
    """Group lines into possibly overlapping chunks and return ``(document, first, last, source)``.

    ``first`` and ``last`` are inclusive line numbers. No copy of a chunk can precede the first occurrence of any of
    its lines. ``source`` is the earliest location that satisfies this, as a document and a line offset (``shift``).
    """
    line_window = Window.partitionBy("document").orderBy("ordinal")

    def mark_boundary(pair_hash: Column) -> Column:
        is_local_min = lit(True)
        for offset in range(1, radius + 1):
            for offset_fn in (lag, lead):
                is_local_min &= pair_hash < offset_fn(pair_hash, offset).over(
                    line_window
                )
        return when(pair_hash.isNull() | is_local_min, col("number"))

    is_adjacent = lag("ordinal").over(line_window) == col("ordinal") - 1
    strategies = {
        "plain": is_adjacent,
        "strict": is_adjacent & (lag("copies").over(line_window) == col("copies")),
    }
    # The pair hash is NULL on the first line of a run, so no hash-based boundary is placed near the edge of a run.
    rolling_hash = xxhash64(lag("hash").over(line_window), "hash")
    pair_hashes_df = lines_df.withColumns(
        {
            name: when(continues_run, rolling_hash)
            for name, continues_run in strategies.items()
        }
    )
    boundaries_df = pair_hashes_df.withColumns(
        {name: mark_boundary(col(name)) for name in strategies}
    )
    chunk_starts = array(
        *(F.max(name).over(line_window) for name in strategies), "number"
    )
    chunk_lines_df = boundaries_df.withColumn("starts", chunk_starts).select(
        "*", posexplode("starts").alias("cutting", "first")
    )
    source = struct(
        "origin.document", (col("origin.number") - col("number")).alias("shift")
    )
    agg_exprs = (
        F.max("number").alias("last"),
        bool_or("long").alias("long"),
        F.max(source).alias("source"),
    )
    chunks_df = chunk_lines_df.groupBy("document", "cutting", "first").agg(*agg_exprs)
    return (
        chunks_df.filter("last > first OR long")
        .select(*_SPAN_COLUMNS, "source")
        .distinct()
    )


def _find_candidate_sources(chunks_df: DataFrame, max_lines: int) -> DataFrame:
    """Return the candidate source spans of short chunks. These are used only for comparison, not for removal."""
    spans_df = chunks_df.selectExpr(
        "source.document",
        "first + source.shift AS first",
        "last + source.shift AS last",
    )
    return spans_df.filter(f"first >= 0 AND last - first < {max_lines}")


def _first_occurrences(texts_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
    """Deduplicate chunks by content, keeping the first occurrence.

    Grouping by content compares exact bytes, and partial aggregation shuffles a frequent passage only once per task.
    """

    def extract_contents(lines: Column) -> Column:
        def add_content(span: Column) -> Column:
            span_lines = F.slice(
                lines, span["first"] + 1, span["last"] - span["first"] + 1
            )
            return span.withField("content", array_join(span_lines, "\n"))

        return transform("spans", add_content)

    spans_lookup = Lookup.of(
        chunks_df.groupBy("document").agg(
            collect_set(struct("first", "last")).alias("spans")
        )
    )
    joined_df = spans_lookup.join(texts_df, ["document"], even_keys=True)
    contents_df = joined_df.select(
        "document", inline(_apply_to_lines(col("text"), extract_contents))
    )
    return (
        contents_df.groupBy("content")
        .agg(F.min(struct(*chunks_df.columns)).alias("place"))
        .select("place.*")
    )


def _apply_to_lines(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the array of lines in ``text``, splitting only once however often the array is referenced."""
    return transform(array(split(text, "\n")), func)[0]
