"""Tests for benchmark decontamination against a reference edit distance. Items and their edited copies are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quern.llm import jobs
from quern.llm.cgk import Sketcher, find_best_alignment
from quern.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    drop_contaminated,
    find_matches,
    flag_contaminated,
)
from quern.llm.ragged import RaggedArray
from quern.llm.texts import Words
from quern.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import to_indexed_pandas, get_physical_plan, rows


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def reference_edit_distance(pattern: list, text: list, anywhere: bool = True) -> int:
    costs = [0 if anywhere else i for i in range(len(text) + 1)]
    for pattern_token in pattern:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_token in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (pattern_token != text_token),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return min(costs) if anywhere else costs[-1]


def reference_match(
    item: list, text: list, config: MatchConfig = MatchConfig()
) -> bool:
    pieces = [
        item[start : start + config.piece_words]
        for start in config.piece_starts(len(item))
    ]
    return any(
        reference_edit_distance(pattern, text) <= config.edits(len(pattern))
        for pattern in [item, *pieces]
    )


def apply_random_edits(item: str, num_edits: int, rng: random.Random) -> str:
    tokens = item.split()
    for _ in range(num_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + 1] = rng.choice([[], [f"new{i}"], [f"new{i}", tokens[i]]])
    return " ".join(tokens)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id BIGINT, text STRING")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=7),
    st.lists(st.integers(0, 2), max_size=12),
)
def test_alignment_minimizes_edit_distance(pattern, text):
    edits, start, stop = find_best_alignment(np.array(pattern), np.array(text))
    assert (
        edits
        == reference_edit_distance(pattern, text)
        == reference_edit_distance(pattern, text[start:stop], anywhere=False)
    )


def test_cgk_embeddings_of_shifted_sequences_have_small_hamming_distance():
    sequences = np.random.default_rng(0).integers(2, 2**64, (20, 201), np.uint64)
    original = sequences[:, :200]
    shifted = np.delete(sequences, 10, axis=1)
    sketcher = Sketcher(200, range(10), seed=0)
    assert (original != shifted).mean() > 0.9
    assert (sketcher.embed(original) != sketcher.embed(shifted)).mean() < 0.2


def test_meets_target_recall_at_edit_limit():
    rng, config = random.Random(0), MatchConfig()
    items = [
        generate_text(item_id, length)
        for item_id, length in enumerate([8, 10, 14, 15, 20, 33, 60, 150] * 50)
    ]
    texts = [
        f"{generate_text(-1, rng.randrange(4))} {apply_random_edits(item, len(item.split()) // 5, rng)} end"
        for item in items
    ]
    index = ItemIndex(
        range(len(items)),
        Words.of(RaggedArray.of_bytes(pa.array(items))).hashes,
        config,
    )
    matches = {
        (row, item)
        for row, item, *_ in index.search(RaggedArray.of_bytes(pa.array(texts)))
    }
    assert all(row == item for row, item in matches) and len(
        matches
    ) >= config.recall * len(items)


def search(
    items: list[str], texts: list[str]
) -> dict[tuple[int, int], tuple[int, str]]:
    index = ItemIndex(
        range(len(items)),
        Words.of(RaggedArray.of_bytes(pa.array(items))).hashes,
        MatchConfig(),
    )
    matches = index.search(RaggedArray.of_bytes(pa.array(texts)))
    return {
        (row, item): (edits, texts[row][start:stop])
        for row, item, _, edits, start, stop in matches
    }


@pytest.mark.parametrize(
    "around", ["", generate_text("around", 20)], ids=["alone", "within"]
)
def test_matches_13_gram_overlap_but_not_12_gram_overlap(around):
    item = generate_text("item", 101)
    ngrams, short_ngrams = (
        [" ".join(item.split()[i : i + size]) for i in range(102 - size)]
        for size in (13, 12)
    )
    matches = search(
        [item], [f"{around} {ngram} {around}" for ngram in ngrams + short_ngrams]
    )
    assert matches == {(row, 0): (101 - 13, ngram) for row, ngram in enumerate(ngrams)}


def test_matches_edited_item_excerpt():
    item = generate_text("item", 200)
    excerpt = " ".join(
        "changed" if i % 8 == 4 else word for i, word in enumerate(item.split()[70:110])
    )
    text = f"{generate_text('before', 30)} {excerpt} {generate_text('after', 30)}"
    edits, passage = search([item], [text])[0, 0]
    assert excerpt in passage and edits == reference_edit_distance(
        words(item), words(text)
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(edit_rate=0.3, index_words=100)]
)
def test_find_matches_agrees_with_brute_force(spark, matching):
    rng = random.Random(1)
    items = {
        item_id: generate_text(item_id, rng.randint(10, 40)) for item_id in range(10)
    }
    passages = [apply_random_edits(items[i % 10], i // 10, rng) for i in range(90)]
    texts = {
        i: f"{generate_text(-i, i % 4)} {passage} {generate_text(i + 99, i % 3)}"
        for i, passage in enumerate(passages)
    }
    distances = [
        (
            doc_id,
            item_id,
            reference_edit_distance(words(items[item_id]), words(texts[doc_id])),
        )
        for doc_id in texts
        for item_id in items
    ]
    expected = [
        match
        for match in distances
        if reference_match(words(items[match[1]]), words(texts[match[0]]), matching)
    ]
    matches = find_matches(
        documents(spark, texts.items()),
        make_benchmark_df(spark, items.items()),
        matching,
    )
    assert (
        30 < len(expected) < 90
        and rows(matches.select("doc_id", "item_id", "edits")) == expected
    )


def test_job_flags_all_exact_copies_without_false_positives(spark, tables):
    result = to_indexed_pandas(jobs.benchmark_contamination(spark, tables), "doc_id")
    texts = read_texts(tables)
    items = read_texts(tables, "benchmark")
    exact_match_ids = [
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    ]
    assert (
        len(result) == len(texts)
        and exact_match_ids
        and result.contaminated[exact_match_ids].all()
    )
    for row in result.query("contaminated").itertuples():
        passage, item = words(texts[row.Index][int(row.start) : int(row.stop)]), words(
            items[row.item_id]
        )
        assert reference_edit_distance(item, passage, anywhere=False) == row.edits
        assert row.edits <= len(item) // 5 or reference_match(item, passage)


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text("item", 30)
    unicode_item = "Ünïcode " + generate_text("other", 12)
    halves = " ".join(item.split()[:15]), " ".join(item.split()[15:])
    short_excerpts = " ".join(item.split()[:12]), " ".join(item.split()[12:24])
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, short_excerpts[0]),
        (51, short_excerpts[1]),
        (None, "harmless"),
        (60, "much too short"),
    ]
    long_text = f"{generate_text('before', 100_000)} {item} {generate_text('after', 9)} {unicode_item.upper()}"
    contaminated = [
        (None, item),
        (60, item.replace(" ", ",\n ")),
        (61, item),
        (61, item),
        (62, long_text),
        *enumerate(halves, 63),
    ]
    contaminated.append((65, "too short"))
    docs = with_conflicting_columns(
        create_local_df(
            spark, clean + contaminated, "doc_id BIGINT, text STRING"
        ).coalesce(1)
    )
    items = make_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (None, unicode_item),
            (3, None),
            (4, ""),
            (5, "too short"),
        ],
    )

    clean_df = drop_contaminated(docs, items)
    assert rows(clean_df.select("doc_id", "text")) == rows(documents(spark, clean))
    assert_conflicting_columns_preserved(clean_df)
    flagged_df = (
        flag_contaminated(docs, items)
        .where("contaminated")
        .select("doc_id", "matched_items")
    )
    assert rows(flagged_df) == [
        (None, 1),
        (60, 1),
        (61, 1),
        (61, 1),
        (62, 2),
        (63, 1),
        (64, 1),
        (65, 1),
    ]
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == len(
        clean + contaminated
    )
    assert flag_contaminated(documents(spark, []), items).count() == 0


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(index_words=30)])
def test_short_items_match_exactly(spark, matching):
    question = "Which river flows through Zembla?"
    cjk_text = "架空の町を流れる川の名前とその長さを答えなさい"
    items = make_benchmark_df(
        spark,
        [
            (1, question),
            (2, cjk_text),
            (3, "Yes or no?"),
            (4, "?!"),
            (5, generate_text("long", 30)),
        ],
    )
    contaminated = [
        question,
        "Quiz: WHICH river\nflows through Zembla, then?",
        f"問題は{cjk_text}でした",
        " yes, or no",
    ]
    clean = [
        question.replace("Zembla", "Zenda"),
        question[:26],
        question[26:],
        cjk_text[:-1],
        "Say yes or no",
        "?!",
    ]
    docs = create_local_df(
        spark, enumerate(contaminated + clean), "doc_id BIGINT, text STRING"
    ).coalesce(1)
    assert rows(find_matches(docs, items, matching)) == [
        (0, 0, 1, 5, 0, 32),
        (1, 0, 1, 5, 6, 38),
        (2, 0, 2, 1, 3, 3 + len(cjk_text)),
        (3, 0, 3, 3, 1, 11),
    ]


def test_word_hash_is_independent_of_position_in_long_text():
    long_word = "x" * 600_000
    texts = pa.array(
        [f"{long_word} {'Word ' * 300_000} {long_word} {long_word}y", "word"]
    )
    hashes = Words.of(RaggedArray.of_bytes(texts)).hashes.values
    assert len(set(hashes)) == 3 and hashes[0] == hashes[-3] and hashes[1] == hashes[-1]


@pytest.mark.parametrize(
    "operator", [find_matches, flag_contaminated, drop_contaminated]
)
def test_searches_corpus_once_without_shuffle(spark, small_tables, operator):
    docs, items = (
        spark.read.parquet(f"{small_tables}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = get_physical_plan(operator(docs, items))
    assert plan.count("computed(") == 1 and "Exchange" not in plan
