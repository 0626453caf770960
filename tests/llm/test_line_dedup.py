"""Tests for deduplicating repeated chunks of lines."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quern.llm import jobs
from quern.llm.line_dedup import remove_duplicate_chunks
from quern.operators import lookup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import rows


def generate_lines(seed: object, count: int) -> list[str]:
    return [generate_text((seed, i), 6) for i in range(count)]


def run_line_dedup(spark, texts: list[list[str]], **options) -> list[list[str]]:
    docs = documents(spark, enumerate(map("\n".join, texts)))
    return [
        text.split("\n")
        for _, text in rows(remove_duplicate_chunks(docs, report=False, **options))
    ]


def reference_line_dedup(texts: dict[int, str]) -> list[tuple]:
    """Deduplicate chunks of lines sequentially as a reference. Assumes texts have no blank lines."""

    def hash_boundary(prev_line: str, next_line: str) -> int:
        digest = 42
        for line in (prev_line, next_line):
            digest = xxhash.xxh64_intdigest(
                xxhash.xxh64_intdigest(line.encode(), 42).to_bytes(8, "little"), digest
            )
        return digest - (digest >> 63 << 64)

    def find_chunk_spans(lines: list[str], strict: bool) -> set[tuple[int, int]]:
        def can_merge(a: str, b: str) -> bool:
            return min(line_counts[a], line_counts[b]) > 1 and (
                line_counts[a] == line_counts[b] or not strict
            )

        boundary_hashes = [
            None,
            *(
                hash_boundary(a, b) if can_merge(a, b) else None
                for a, b in pairwise(lines)
            ),
            None,
        ]
        candidates = [
            i
            for i in range(1, len(lines))
            if None not in boundary_hashes[i - 1 : i + 2]
        ]
        local_minima = {
            i
            for i in candidates
            if boundary_hashes[i] < min(boundary_hashes[i - 1], boundary_hashes[i + 1])
        }
        return set(
            pairwise(
                i
                for i, boundary_hash in enumerate(boundary_hashes)
                if boundary_hash is None or i in local_minima
            )
        )

    line_counts = Counter(line for text in texts.values() for line in text.split("\n"))
    first_occurrences = {}
    candidate_spans = {}
    source_spans = defaultdict(set)
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        first_positions = [
            first_occurrences.setdefault(line, (doc_id, i))
            for i, line in enumerate(lines)
        ]
        spans = (
            find_chunk_spans(lines, False)
            | find_chunk_spans(lines, True)
            | set(pairwise(range(len(lines) + 1)))
        )
        candidate_spans[doc_id] = {
            (start, stop)
            for start, stop in spans
            if stop - start > 1 or len(lines[start].split()) > 50
        }
        for start, stop in candidate_spans[doc_id]:
            source_id, source_start = max(
                (source_id, i - offset)
                for offset, (source_id, i) in enumerate(first_positions[start:stop])
            )
            if source_start >= 0 and stop - start <= 8:
                source_spans[source_id].add((source_start, source_start + stop - start))

    seen, result = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        for start, stop in sorted(candidate_spans[doc_id] | source_spans[doc_id]):
            chunk = tuple(lines[start:stop])
            if chunk in seen and (start, stop) in candidate_spans[doc_id]:
                removed_indices.update(range(start, stop))
            seen.add(chunk)
        result.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return result


def test_job_matches_reference_implementation(spark, tables):
    expected = reference_line_dedup(read_texts(tables))
    assert rows(jobs.deduplicated_lines(spark, tables).fillna("")) == expected
    assert 0 < sum(removed > 0 for *_, removed in expected) < len(expected) / 3


@pytest.mark.parametrize("radius", [1, 3])
def test_removes_duplicate_passages_at_any_offset_and_keeps_first_occurrence(
    spark, radius
):
    passages = [
        generate_lines("short", 2),
        generate_lines("long", 40),
        [generate_text("paragraph", 51)],
    ]
    unique_parts = [
        (
            generate_lines((doc_id, "head"), doc_id % 5),
            generate_lines((doc_id, "tail"), 1 + doc_id % 2),
        )
        for doc_id in range(30)
    ]
    texts = [
        head + passages[doc_id % 3] + tail
        for doc_id, (head, tail) in enumerate(unique_parts)
    ]
    assert run_line_dedup(spark, texts, radius=radius) == texts[:3] + [
        head + tail for head, tail in unique_parts[3:]
    ]


def test_removes_duplicate_passage_and_keeps_adjacent_footer(spark):
    passage = generate_lines("passage", 2)
    footers = generate_lines("footer", 3)
    texts = [
        [generate_text(doc_id, 5), *passage * (doc_id < 3), footers[doc_id % 3]]
        for doc_id in range(15)
    ]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        *([text[0], text[-1]] for text in texts[1:]),
    ]


def test_removes_excerpt_when_source_has_different_chunk_boundaries(spark):
    source = generate_lines("source", 12)
    excerpts = [[generate_text(i, 5), *source[i : i + 2]] for i in range(11)]
    reordered = [
        [source[11], source[0]],
        [source[1], source[0]],
        [source[5], source[7]],
    ]
    expected = [source, *(excerpt[:1] for excerpt in excerpts), *reordered]
    assert run_line_dedup(spark, [source, *excerpts, *reordered]) == expected


def test_chunk_boundaries_realign_after_insertion(spark):
    passage = generate_lines("passage", 200)
    edited = [*passage[:100], "inserted", *passage[100:]]
    _, deduped_copy, deduped_edited, _ = run_line_dedup(
        spark, [passage, passage, edited, edited]
    )
    assert (
        deduped_copy == [""]
        and "inserted" in deduped_edited
        and len(deduped_edited) < 12
    )


def test_preserves_isolated_short_lines_and_blank_lines(spark):
    fifty_words = generate_text("fifty", 50)
    texts = [
        [
            "Home",
            *generate_lines(doc_id, 2),
            "",
            "",
            fifty_words,
            " ",
            *generate_lines(-doc_id - 1, 1),
            "Imprint",
        ]
        for doc_id in range(4)
    ]
    assert run_line_dedup(spark, texts) == texts
    passage_with_blank = ["one line", "", "another line"]
    assert run_line_dedup(
        spark, [passage_with_blank, ["own", "", *passage_with_blank, "", "end"]]
    ) == [passage_with_blank, ["own", "", "", "end"]]


def test_preserves_distinct_chunks_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.hash(*columns) if len(columns) > 1 else lit(0)
    )
    texts = [generate_lines(0, 3), generate_lines(1, 3), generate_lines(0, 3)]
    assert run_line_dedup(spark, texts) == [*texts[:2], [""]]


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_handles_edge_case_rows_skew_and_long_text(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    hot_passage, duplicate_text, long_text = (
        "\n".join(generate_lines(seed, count))
        for seed, count in (("hot", 3), ("twice", 4), ("long", 20_000))
    )
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, hot_passage),
        (50, duplicate_text),
        (50, duplicate_text),
    ]
    before = [
        (50, hot_passage),
        (60, f"{long_text}\nmiddle\n{long_text}"),
        *((doc_id, f"{doc_id}\n{hot_passage}") for doc_id in range(100, 400)),
    ]
    after = [
        (50, ""),
        (60, f"{long_text}\nmiddle"),
        *((doc_id, str(doc_id)) for doc_id in range(100, 400)),
    ]
    result = remove_duplicate_chunks(
        with_conflicting_columns(documents(spark, unchanged + before))
    )
    assert rows(result.select("doc_id", "text")) == rows(
        documents(spark, unchanged + after)
    )
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []
