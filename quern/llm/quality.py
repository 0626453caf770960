"""Quality scoring by k-nearest-neighbour voting over labelled documents in a latent semantic (LSA) space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from quern.functions.columns import ColumnOrName
from quern.functions.draws import SEED
from quern.functions.hashing import combine_hashes
from quern.llm.documents import labelled_sample
from quern.llm.ragged import RaggedArray
from quern.llm.terms import to_term_ids, document_frequencies
from quern.llm.texts import (
    Words,
    character_kinds,
    map_batches,
    iter_text_batches,
    sanitize_text,
)
from quern.models.matrices import list_column

_BLOCK_ROWS = 64
_PARTIAL_SUMS = 6
# Cosine similarities within this tolerance are ties, so rounding error does not affect neighbour selection.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LatentSpace:
    """Computes TF-IDF vectors over ``terms`` and projects them onto ``axes``, the top singular vectors."""

    terms: np.ndarray
    idf: np.ndarray
    axes: np.ndarray | None = None

    def weights(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield a TF-IDF matrix for each batch of texts, with L2-normalized rows and one column per term."""
        num_terms = len(self.terms)
        for _, content in iter_text_batches(texts):
            rows, terms = surface_terms(content)
            columns = self._index.get_indexer(terms)
            counts = np.bincount(
                (rows * num_terms + columns)[columns >= 0],
                minlength=len(content) * num_terms,
            )
            yield _normalize_rows(
                np.sqrt(counts.reshape(len(content), num_terms)) * self.idf
            )

    def vectors(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return batches of L2-normalized latent vectors. A text with no known terms gets the zero vector."""
        return (_normalize_rows(weights @ self.axes) for weights in self.weights(texts))

    def embed(self, text: ColumnOrName) -> Column:
        """Return the latent vector of each full text."""
        return map_batches(sanitize_text(text), "array<double>", self._lists)

    def _lists(self, texts: pa.Array) -> Iterator[pa.Array]:
        return map(list_column, self.vectors(texts))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model over the latent ``vectors`` and 0/1 ``labels`` of training examples, with k = ``neighbours``."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, text: ColumnOrName) -> Column:
        """Score each full text as the cosine-weighted mean label of its nearest neighbours. Requires no shuffle.

        The search is exhaustive. Ties with the kth neighbour are included, and only positive similarities count.
        Texts with no such neighbours, including NULL or empty texts, score 0. Duplicate rows get the same score.
        """
        return map_batches(sanitize_text(text), "double", self._scores)

    def _scores(self, texts: pa.Array) -> Iterator[pa.Array]:
        for vectors in self.space.vectors(texts):
            blocks = (
                vectors[start : start + _BLOCK_ROWS]
                for start in range(0, len(vectors), _BLOCK_ROWS)
            )
            yield pa.array(np.concatenate([self._vote(block) for block in blocks]))

    def _vote(self, block: np.ndarray) -> np.ndarray:
        if not (k := min(self.neighbours, len(self.labels))):
            return np.zeros(len(block))
        similarities = block @ self.vectors.T
        thresholds = np.maximum(
            np.partition(similarities, -k, axis=1)[:, -k] - _TOLERANCE, _TOLERANCE
        )
        rows, nearest = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(self.labels)
        )
        weights = similarities[rows, nearest]
        positive, total = (
            np.bincount(rows, w, len(block))
            for w in (weights * self.labels[nearest], weights)
        )
        return positive / np.maximum(total, _TOLERANCE)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    per_class: int = 3_000,
    max_terms: int = 1_024,
    dimensions: int = 48,
    neighbours: int = 5,
    seed: int = SEED,
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit the latent space on a random sample of at most ``per_class`` documents per label, then embed the sample.

    The vocabulary is the top ``max_terms`` terms by document frequency, which bounds the broadcast size to
    ``(2 * per_class + max_terms) * dimensions`` values. With no training examples, every score is 0.
    """
    sample, counts = labelled_sample(docs, labels, label, per_class, seed, key, text)
    vocab = (
        document_frequencies(sample, surface_terms)
        .orderBy(desc("documents"), "term")
        .limit(max_terms)
        .toArrow()
    )
    space = LatentSpace(
        vocab["term"].to_numpy(),
        np.log((1 + sum(counts)) / (1 + vocab["documents"].to_numpy())) + 1,
    )
    space = replace(space, axes=_top_singular_vectors(sample, space, dimensions))
    embedded = sample.select(space.embed("text").alias("vector"), "label").toArrow()
    vectors = (
        embedded["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(embedded), space.axes.shape[1])
    )
    return QualityModel(space, vectors, embedded["label"].to_numpy(), neighbours)


def surface_terms(content: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and term ids for the unigram, shape and repetition features of words and punctuation runs.

    Shape and repetition features capture writing style independently of language or topic.
    """
    words = Words.of(content, punctuation=True)
    hashes = words.hashes.values
    rows = words.hashes.owners
    char_classes = character_kinds().take(words.characters.values[words.starts])
    case_flags = words.capitals(words.starts) + 2 * words.capitals(words.stops - 1)
    shapes = (
        np.minimum(words.stops - words.starts, 9) // 3 * 4 + case_flags
    ) * 4 + char_classes

    keys = combine_hashes(hashes, rows.astype(np.uint64))
    dup_words = np.flatnonzero(keys[1:] == keys[:-1])
    dup_trigrams = np.flatnonzero(
        pd.Index(
            combine_hashes(combine_hashes(keys[:-2], keys[1:-1]), keys[2:])
        ).duplicated()
    )
    style_ids = np.concatenate(
        [shapes + 2, np.zeros_like(dup_words), np.ones_like(dup_trigrams)]
    ).astype(np.uint64)
    return np.concatenate(
        [rows, rows, rows[dup_words], rows[dup_trigrams]]
    ), to_term_ids(np.concatenate([hashes, style_ids]))


def _top_singular_vectors(
    sample: DataFrame, space: LatentSpace, dimensions: int
) -> np.ndarray:
    """Compute the top right singular vectors of the sample's TF-IDF matrix from per-partition Gram matrices."""
    num_terms = len(space.terms)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_terms, num_terms))
        for batch in batches:
            for weights in space.weights(batch["text"]):
                total += weights.T @ weights
        yield pa.record_batch(
            {"triangle": [total[np.tril_indices(num_terms)].tobytes()]}
        )

    texts = sample.select(sanitize_text("text").alias("text")).coalesce(_PARTIAL_SUMS)
    partial_sums = texts.mapInArrow(compute_partial_gram, "triangle binary").collect()
    gram_matrix = np.zeros((num_terms, num_terms))
    gram_matrix[np.tril_indices(num_terms)] = sum(
        np.frombuffer(row.triangle) for row in partial_sums
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix, UPLO="L")
    return eigenvectors[:, eigenvalues > _TOLERANCE][:, ::-1][:, :dimensions].copy()


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > _TOLERANCE, norms, np.inf)
