"""Tests for pre-tokenization, token counting, encoding and decoding against reference tokenizers."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from quern import runtime
from quern.llm import bpe, jobs
from quern.llm.merging import count_tokens, packed_tokens
from quern.llm.pretokens import PRETOKEN_PATTERN, pretoken_starts
from quern.llm.ragged import RaggedArray
from quern.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    write_documents,
)
from tests.support import get_physical_plan, rows

LONG_TEXTS = [
    "a" * 30_001,
    " " * 20_000 + "x",
    "ab" * 9_000,
    "=" * 5_003 + "0" * 777,
    generate_text("long", 120_000),
]


@pytest.fixture(scope="module", params=["tables", "odd", "empty", "wordless"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "tables":
        return request.getfixturevalue("tables")
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aaeet nnsd'0.-\né", k=rng.randint(0, 60)))
        for _ in range(2_000)
    ]
    edge_cases = (
        EDGE_CASE_TEXTS * 2
        + LONG_TEXTS
        + random_texts
        + [generate_text("unbroken", 600).replace(" ", "")]
    )
    texts = {"odd": edge_cases, "empty": [], "wordless": [None, ""]}[request.param]
    return write_documents(tmp_path_factory.mktemp(request.param), texts)


def split(texts: list[str]) -> list[str]:
    text_bytes = RaggedArray.of_bytes(pa.array(texts, pa.string()))
    return [
        pretoken.tobytes().decode()
        for pretoken in np.split(text_bytes.values, pretoken_starts(text_bytes))[1:]
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text("'stredvlm  \n\t 1½.!é漢", max_size=12), max_size=4))
def test_pretokenization_matches_regex(texts):
    assert split(texts) == [
        pretoken for text in texts for pretoken in regex.findall(PRETOKEN_PATTERN, text)
    ]


def test_unicode_character_classes_match_reference_tokenizer(json_library):
    text = "".join(
        chr(code_point)
        for code_point in range(0x32000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert split([text]) == [
        text[start:stop]
        for _, (start, stop) in json_library.pre_tokenizer.pre_tokenize_str(text)
    ]


def test_token_counts_match_reference_tokenizer(spark, folder, json_library):
    texts = read_texts(folder)
    counts = map(
        len, json_library.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 512)
        for (doc_id, text), count in zip(texts.items(), counts)
    ]
    assert rows(jobs.token_counts(spark, folder)) == sorted(expected)


def test_token_ids_match_reference_tokenizer_and_round_trip(
    spark, folder, rank_library
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = np.array(rank_library.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert rows(jobs.token_digests(spark, folder)) == sorted(
        build_expected_row(*row) for row in read_texts(folder).items()
    )


@pytest.mark.parametrize(
    "rank_library", [jobs.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"], indirect=True
)
def test_array_and_packed_encoders_match_and_decode_round_trips(spark, rank_library):
    vocabulary = Vocabulary.load(spark, rank_library.name)
    encoded_df = documents(
        spark, enumerate(EDGE_CASE_TEXTS + LONG_TEXTS[:-1])
    ).withColumns(
        {
            "ids": bpe.encode("text", vocabulary),
            "packed": packed_tokens("text", vocabulary),
        }
    )
    for row in encoded_df.withColumn(
        "decoded", bpe.decode("ids", vocabulary)
    ).collect():
        assert (
            row.ids
            == np.frombuffer(row.packed, "<u2").tolist()
            == rank_library.encode_ordinary(row.text or "")
        )
        assert row.decoded == (row.text or "").encode()


def test_decode_skips_nulls_and_rejects_unknown_ids(spark, ranks):
    token_ids_df = spark.createDataFrame(
        [(0, None), (1, [64, None, 65]), (2, [127])], "key INT, ids ARRAY<INT>"
    )
    assert rows(token_ids_df.select("key", bpe.decode("ids", ranks))) == [
        (0, b""),
        (1, b"ab"),
        (2, b"\xc3"),
    ]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.sql("SELECT array(1, 60000) AS ids").select(
            bpe.decode("ids", ranks)
        ).collect()


def test_invalid_utf8_is_counted_as_replacement_character(spark, ranks, rank_library):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert invalid_df.select(count_tokens("text", ranks)).first()[0] == len(
        rank_library.encode_ordinary("a�b")
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(spark, "word_bpe_49k.json")


@pytest.mark.parametrize("job", [jobs.token_counts, jobs.token_digests])
def test_tokenization_runs_in_single_pass_without_shuffle(
    spark, small_tables, job, monkeypatch
):
    monkeypatch.setattr(runtime, "_SMALLEST_SPLIT_BYTES", 0)
    plan = get_physical_plan(job(spark, small_tables))
    assert plan.count("computed(") == 1 and "Exchange" not in plan
