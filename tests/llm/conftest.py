"""Fixtures for vocabularies and reference tokenizer implementations."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from quern.llm.jobs import RANKS_FILE, TOKENIZER_FILE
from quern.llm.pretokens import PRETOKEN_PATTERN
from quern.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def ranks(spark) -> Vocabulary:
    return Vocabulary.load(spark, RANKS_FILE)


@pytest.fixture(scope="session")
def rank_library(request) -> tiktoken.Encoding:
    filename = getattr(request, "param", RANKS_FILE)
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        filename, pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def json_library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))
