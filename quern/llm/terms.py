"""Term hashing and document frequencies for labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quern.functions.hashing import mix64
from quern.llm.ragged import RaggedArray, run_starts
from quern.llm.texts import iter_text_batches, sanitize_text
from quern.runtime import ship_package

# Wide enough to avoid hash collisions with weighted terms in long texts, while leaving room for a row index in 63 bits.
TERM_BITS = 48

# Maps UTF-8 texts to the row index and hash of each term occurrence.
TermExtractor = Callable[[RaggedArray], tuple[np.ndarray, np.ndarray]]


def to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Reduce hashes to term ids of ``TERM_BITS`` bits."""
    return (mix64(hashes) >> (64 - TERM_BITS)).view(np.int64)


def distinct_pairs(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (row, term) pairs."""
    pairs = np.sort(rows.astype(np.int64) << TERM_BITS | terms)
    pairs = pairs[run_starts(pairs)]
    return pairs >> TERM_BITS, pairs & (2**TERM_BITS - 1)


def document_frequencies(sample: DataFrame, extract_terms: TermExtractor) -> DataFrame:
    """Return ``(term, documents, positives)``: total and label-1 document counts from ``(text, label)`` rows."""

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, content in iter_text_batches(batch["text"]):
                rows, terms = distinct_pairs(*extract_terms(content))
                yield pa.record_batch(
                    {"term": terms, "label": batch["label"][row_slice].take(rows)}
                )

    ship_package(sample.sparkSession)
    doc_terms = sample.select(sanitize_text("text").alias("text"), "label").mapInArrow(
        explode_terms, "term long, label int"
    )
    return doc_terms.groupBy("term").agg(
        count("*").alias("documents"), F.sum("label").alias("positives")
    )
