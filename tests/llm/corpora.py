"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quern.runtime import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "'",
    "it's we'RE I'll 'd ''s don't've 's",
    "two  spaces   three\t\ttabs \n mixed \r\n end  ",
    "no break em　wide\u0085next\x1cseparator​zero",
    "İstanbul STRASSE ß ǅ é ½ Ⅷ ٣٤ 12,345.67",
    "漢字かな交じり文 한국어 🙂👩‍👩‍👧 \U00010400",
    "nul\x00byte \x7f ﻿",
    "<|endoftext|>",
    "a <|endoftext|> b<|endoftext|><|endoftext|>'s <|endoftext",
]
# Names that collide with the operators' intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = "document Finding stays found id count hash first last spans tile lane point row position a.b c`d".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic random text that differs for each seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with three partitions."""
    return create_local_df(spark, rows, "doc_id BIGINT, text STRING").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, using each column's name as its literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that ``df`` is non-empty and ``CONFLICTING_COLUMNS`` are unchanged in every row."""
    records = df.toArrow().select(CONFLICTING_COLUMNS).to_pylist()
    assert records and all(list(row.values()) == CONFLICTING_COLUMNS for row in records)


def write_documents(data_dir: Path, texts: list[str | None]) -> str:
    """Write texts to the ``documents`` table with IDs starting at 0 and return the directory path."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def read_texts(data_dir: str, name: str = "documents") -> dict[int, str]:
    """Return a table's texts keyed by ID, replacing NULL text with an empty string."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].fill_null("").to_pylist()))
