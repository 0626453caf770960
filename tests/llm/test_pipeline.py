"""Pipeline integration tests using the input tables and a corpus with one injected case per stage."""

import pandas as pd
import pytest

import corpus_pipeline
from quern.runtime import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_indexed_pandas, read_input_table

STAGE_NAMES = [name for name, _ in corpus_pipeline.PIPELINE_STAGES]


def test_each_stage_handles_injected_case_and_preserves_clean_documents(
    spark, tables, tmp_path, rank_library
):
    docs, labels, benchmark = (
        read_input_table(tables, name) for name in ("documents", "labels", "benchmark")
    )
    passage = "\n".join(generate_text(("passage", i), 20) for i in range(3))
    # These texts, including the insults, are synthetic test data.
    injected_texts = {
        "clean": generate_text("clean", 200),
        "toxic": f"{generate_text('toxic', 40)} stupid worthless idiot",
        "first_passage": f"{generate_text('first', 80)}\n{passage}",
        "second_passage": f"{passage}\n{generate_text('second', 80)}",
        "original": generate_text("original", 4_000),
        "near_copy": generate_text("original", 4_000) + " appended",
        "leak": f"{generate_text('leak', 60)} {benchmark.text[0]}",
    }
    ids = {name: 10**9 + i for i, name in enumerate(injected_texts)}
    injected_docs = pd.DataFrame(
        {
            "doc_id": ids.values(),
            "text": injected_texts.values(),
            "n_chars": map(len, injected_texts.values()),
        }
    )
    for name, table in {
        "documents": pd.concat([docs, injected_docs]),
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        table.to_parquet(tmp_path / f"{name}.parquet", index=False)

    result = to_indexed_pandas(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")), "doc_id"
    )
    stage_outputs = [
        pd.read_parquet(tmp_path / "out" / name) for name in STAGE_NAMES[:-1]
    ]
    assert all(list(output.columns) == list(docs.columns) for output in stage_outputs)
    dropped_cases = [
        {name for name, doc_id in ids.items() if doc_id not in set(output.doc_id)}
        for output in stage_outputs
    ]
    assert dropped_cases == [
        {"toxic"},
        {"toxic"},
        {"toxic", "near_copy"},
        {"toxic", "near_copy", "leak"},
    ]
    final_docs = (
        stage_outputs[-1]
        .set_index("doc_id")
        .sort_index()
        .fillna({"text": "", "n_chars": 0})
    )
    assert final_docs.text[ids["second_passage"]] == generate_text("second", 80)
    assert all(
        final_docs.text[ids[name]] == injected_texts[name]
        for name in ("clean", "first_passage", "original")
    )
    assert (final_docs.n_chars == final_docs.text.str.len()).all() and len(
        final_docs
    ) > 0.7 * len(docs)
    assert result.index.equals(final_docs.index) and result.decodes_to_text.all()
    assert [list(tokens) for tokens in result.ids] == [
        rank_library.encode_ordinary(text) for text in final_docs.text
    ]


def test_detects_contamination_after_line_dedup_removes_inner_lines(spark, tmp_path):
    # The benchmark item and documents are synthetic test data.
    lines = [
        generate_text(("line", i), length) for i, length in enumerate([20, 30, 30, 10])
    ]
    item = "\n".join(lines)
    pd.DataFrame({"item_id": [0], "text": [item]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    contaminated_rows = [
        (
            doc_id,
            f"{generate_text(('before', doc_id), 30)} {item} {generate_text(('after', doc_id), 30)}",
        )
        for doc_id in range(3)
    ]
    docs = documents(spark, [*contaminated_rows, (3, generate_text("clean", 90))])

    deduped_df = materialize(
        corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    )
    assert [
        lines[1] in text for text in to_indexed_pandas(deduped_df, "doc_id").text
    ] == [True, False, False, False]
    assert list(
        to_indexed_pandas(
            corpus_pipeline.drop_benchmark_leaks(spark, deduped_df, str(tmp_path)),
            "doc_id",
        ).index
    ) == [3]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_tables, name, stage):
    edge_case_df = with_conflicting_columns(
        documents(
            spark,
            [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, None)],
        )
    )
    result = stage(spark, edge_case_df, small_tables)
    if name == STAGE_NAMES[-1]:
        assert result.where("decodes_to_text").count() == edge_case_df.count()
    else:
        assert result.columns == edge_case_df.columns
        assert_conflicting_columns_preserved(result)
    assert stage(spark, documents(spark, []), small_tables).count() == 0
