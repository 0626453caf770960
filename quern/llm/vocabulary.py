"""Byte-level BPE vocabularies, loaded from a ``tokenizer.json`` or a tiktoken rank file."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import SparkSession

from quern.llm.ragged import RaggedArray
from quern.sources.storage import read_bytes

# tokenizer.json maps these bytes to the code point of the same value, and the rest to consecutive ones from U+0100.
_PRINTABLE_BYTES = (range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token id to bytes, plus the ``merges`` as rows of (left, right, merged) ids and their ``ranks``.

    ``specials`` are the special tokens: strings that encode to a single token wherever they occur.
    """

    tokens: Mapping[int, bytes]
    merges: np.ndarray
    ranks: np.ndarray
    specials: Sequence[str] = ()

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, directory: str | None = None
    ) -> Vocabulary:
        """Load a ``.json`` or ``.tiktoken`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        directory = (
            directory or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        )
        content = read_bytes(spark, f"{directory}/{name}")
        return (
            cls.from_json(content)
            if name.endswith(".json")
            else cls.from_ranks(content)
        )

    @classmethod
    def from_ranks(cls, content: bytes) -> Vocabulary:
        """Parse ``<base64 token> <rank>`` lines. Any pair that concatenates to another token merges at that token's rank."""
        fields = content.split()
        ids = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ids.items()
            for i in range(1, len(token))
        )
        merges = [
            (ids[left], ids[right], rank)
            for left, right, rank in splits
            if left in ids and right in ids
        ]
        merges = np.array(merges, np.int32).reshape(-1, 3)
        return cls(
            {rank: token for token, rank in ids.items()}, merges, merges[:, 2].copy()
        )

    @classmethod
    def from_json(cls, content: bytes) -> Vocabulary:
        """Parse a ``tokenizer.json``. Raises ``ValueError`` for unsupported settings that would affect tokenization."""
        tokenizer = json.loads(content)
        _validate_byte_level_bpe(tokenizer)
        ids = tokenizer["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in tokenizer["model"]["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        )
        specials = tuple(token["content"] for token in tokenizer["added_tokens"])
        non_printable = (
            byte
            for byte in range(256)
            if not any(byte in span for span in _PRINTABLE_BYTES)
        )
        byte_decoder = dict(enumerate(non_printable, 0x100))
        tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in ids.items()
            if token not in specials
        }
        return cls(
            tokens,
            merges.reshape(-1, 3),
            np.arange(len(merges), dtype=np.int32),
            specials,
        )

    @property
    def first_free_id(self) -> int:
        """The first id after the regular tokens, conventionally used for the end-of-text token."""
        return max(self.tokens) + 1

    @cached_property
    def byte_ids(self) -> np.ndarray:
        """A lookup table from byte value to token id."""
        byte_to_id = {
            token[0]: token_id
            for token_id, token in self.tokens.items()
            if len(token) == 1
        }
        return np.array([byte_to_id[byte] for byte in range(256)], np.int32)

    @cached_property
    def joinable(self) -> np.ndarray:
        """A mask of the byte pairs that are adjacent in any token, indexed by ``256 * first + second``."""
        tokens = self.tokens.values()
        token_bytes = RaggedArray.of_lengths(
            np.frombuffer(b"".join(tokens), np.uint8), [len(token) for token in tokens]
        )
        pair_starts = np.flatnonzero(np.diff(token_bytes.owners) == 0)
        table = np.zeros((256, 256), bool)
        table[token_bytes.values[pair_starts], token_bytes.values[pair_starts + 1]] = (
            True
        )
        return table.ravel()


def _validate_byte_level_bpe(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = [
        tokenizer.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in tokenizer["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Expected a plain byte-level BPE tokenizer, without a normalizer or a split of its own."
        )
