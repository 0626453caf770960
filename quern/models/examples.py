"""Training examples shared across train/test splits.

Cross-validation and repeated holdouts fit dozens or hundreds of models to overlapping rows. ``ExampleDataset`` stores
each row once, along with the splits that train or test on it, so one pass over the data updates all models.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    col,
    concat,
    explode,
    get,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quern.functions.arrays import is_sparse
from quern.functions.columns import ColumnOrName, as_column
from quern.models.blocks import BlockTable
from quern.models.matrices import (
    Matrix,
    SparseRows,
    dense_matrix,
    membership_mask,
    to_numpy,
)
from quern.models.moments import Moments
from quern.operators.features import fit_each
from quern.operators.tfidf import (
    Vocabulary,
    count_terms,
    multi_hot,
    number_features,
    with_sparse_vectors,
)
from quern.runtime import materialize_with_totals, union_all

# Maximum number of coefficients, across all splits, sent to tasks at once.
MAX_PARAMETERS = 2**22
# Columns that follow the key in every model's predictions for each split's test rows.
SCORE_SCHEMA = "split INT, target INT, actual DOUBLE, score DOUBLE"


@dataclass(frozen=True)
class ExampleBatch:
    """One block of examples. ``targets`` has a column per target; the ``trains`` and ``tests`` masks one per split.

    ``flags`` are sparse indicators stored separately from the features and excluded from the row norm.
    """

    keys: np.ndarray
    hashes: np.ndarray
    features: Matrix
    targets: np.ndarray
    trains: np.ndarray
    tests: np.ndarray
    flags: SparseRows | None = None

    def row_scale(self, scale: np.ndarray) -> np.ndarray:
        """Return the L2 normalization factor per row and split after applying ``scale``, or 1 for dense rows."""
        if isinstance(self.features, np.ndarray):
            return np.ones((len(self.keys), len(scale)), scale.dtype)
        norms = np.sqrt(self.features**2 @ (scale**2).T)
        return np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)


@dataclass(frozen=True)
class ExampleDataset:
    """Rows of ``(key, features, targets, train_in, test_in)``, stored as a DataFrame and as ``ExampleBatch`` blocks.

    ``scale`` has one row per split, fitted on that split's training rows. Features are multiplied by it, so a 0 masks
    the feature. Sparse rows are then L2-normalized, which turns term counts and IDF weights into TF-IDF.
    Their last ``flags`` positions are unscaled indicator features, used only by linear models.
    """

    rows: DataFrame
    blocks: BlockTable
    key: str
    targets: tuple[str, ...]
    splits: range
    scale: np.ndarray
    row_cells: float
    split_rows: int
    flags: int = 0

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str,
        targets: Mapping[str, ColumnOrName],
        splits: range,
        scale: np.ndarray | float = 1.0,
        num_flags: int = 0,
    ) -> ExampleDataset:
        """Build a dataset from dense or sparse ``features`` and ``test_in``, the splits that hold out each row.

        All other splits train on the row, unless ``df`` lists the training splits explicitly in ``train_in``.
        """
        # Split membership distinguishes copies of a row. Exclude a derived train_in, which depends on the splits built.
        identity_cols = [
            key,
            *(column for column in ("train_in", "test_in") if column in df.columns),
        ]
        if "train_in" not in df.columns:
            all_splits = sequence(lit(splits.start), lit(splits.stop - 1))
            df = df.withColumn("train_in", array_except(all_splits, "test_in"))
        target_values = array(
            *(as_column(target).cast("double") for target in targets.values())
        )
        examples_df = df.select(
            key, "features", target_values.alias("targets"), "train_in", "test_in"
        )
        splits_per_row = size("train_in") + size("test_in")
        rows, totals = materialize_with_totals(
            examples_df, cells=size("features"), uses=splits_per_row
        )
        sparse = is_sparse(rows, "features")
        avg_entries_per_row = totals["cells"] / max(totals["rows"], 1)
        num_features = np.shape(scale)[-1] if sparse else round(avg_entries_per_row)

        def to_example_batch(block: pa.Table) -> ExampleBatch:
            features = (
                SparseRows.from_arrow(block["features"], num_features)
                if sparse
                else dense_matrix(block["features"])
            )
            return ExampleBatch(
                to_numpy(block[key]),
                to_numpy(block["row_hash"]).astype(np.uint64),
                (
                    features.only(features.positions < num_features - num_flags)
                    if num_flags
                    else features
                ),
                dense_matrix(block["targets"]),
                membership_mask(block["train_in"], splits),
                membership_mask(block["test_in"], splits),
                (
                    features.only(features.positions >= num_features - num_flags)
                    if num_flags
                    else None
                ),
            )

        rows_with_id = rows.withColumn("_row", xxhash64(*identity_cols))
        blocks = BlockTable.pack(
            rows_with_id,
            "_row",
            totals["rows"],
            avg_entries_per_row + len(splits) * len(targets),
            to_example_batch,
        )
        scale = np.broadcast_to(scale, (len(splits), num_features))
        return cls(
            rows,
            blocks,
            key,
            tuple(targets),
            splits,
            scale,
            avg_entries_per_row,
            totals["uses"] // len(splits),
            num_flags,
        )

    @property
    def sparse(self) -> bool:
        """Whether the features are sparse vectors."""
        return is_sparse(self.rows, "features")

    def without_flags(self) -> ExampleDataset:
        """Return a copy with the indicator features masked."""
        num_features = self.scale.shape[1]
        return replace(
            self,
            scale=self.scale * (np.arange(num_features) < num_features - self.flags),
        )

    def schema(self, columns_ddl: str) -> StructType:
        """Build a result schema with a ``key`` column followed by ``columns_ddl``."""
        return StructType.fromDDL(
            f"key {self.rows.schema[self.key].dataType.simpleString()}, {columns_ddl}"
        )

    def name_columns(self, result: DataFrame) -> DataFrame:
        """Map ``split`` and ``target`` indices to split numbers and target names, and restore the key column's name."""
        target_name = get(lit(list(self.targets)), col("target"))
        mapped = result.withColumns(
            {"split": col("split") + self.splits.start, "target": target_name}
        )
        return mapped.withColumnRenamed("key", self.key)

    def training_moments(self) -> list[Moments]:
        """Compute each split's training moments over the dense features (named by position), then the targets."""
        names = [
            *map(str, range(self.scale.shape[1])),
            *(f"target {name}" for name in self.targets),
        ]

        def compute_batch_moments(batch: ExampleBatch) -> list[Moments | None]:
            values = np.hstack([batch.features, batch.targets])
            return [
                Moments.of(names, values[train_mask]) if train_mask.any() else None
                for train_mask in batch.trains.T
            ]

        split_moments = self.blocks.sum(compute_batch_moments)
        if any(moments is None for moments in split_moments):
            raise ValueError("Every split needs at least one training row.")
        return split_moments

    def standardized(self, one_hot_ranges: Sequence[range] = ()) -> ExampleDataset:
        """Return a copy that scales features to unit standard deviation in each split.

        ``one_hot_ranges`` gives the positions of each fully one-hot encoded feature. These are not scaled; instead,
        each split masks the levels missing from its training rows and the first remaining (reference) level.
        """
        scale = np.array(
            [
                moments.unit_scale[: self.scale.shape[1]]
                for moments in self.training_moments()
            ]
        )
        for levels in one_hot_ranges:
            seen = scale[:, levels] > 0
            scale[:, levels] = seen & (seen.cumsum(axis=1) > 1)
        return replace(self, scale=scale)


def held_out_by_fold(df: DataFrame) -> DataFrame:
    """Add ``test_in`` for cross-validation, making each ``fold`` the test set of the split with the same number."""
    return df.withColumn("test_in", array("fold"))


def prepare_per_fold(
    df: DataFrame, num_folds: int, preprocessor: Estimator
) -> DataFrame:
    """Apply preprocessing beyond scaling to one copy of the rows per fold, fitting it only on the other folds."""

    def transform_fold(fold: int, model: Model) -> DataFrame:
        is_test = col("fold") == fold
        fold_array = array(lit(fold))
        membership_cols = {
            "train_in": when(~is_test, fold_array).otherwise(array()),
            "test_in": when(is_test, fold_array).otherwise(array()),
        }
        return model.transform(df).withColumns(membership_cols)

    models = fit_each(
        preprocessor, [df.filter(col("fold") != fold) for fold in range(num_folds)]
    )
    fold_dfs = [transform_fold(fold, model) for fold, model in enumerate(models)]
    feature_counts = [
        len(fold_df.schema["features"].metadata["names"]) for fold_df in fold_dfs
    ]
    # A fold whose training rows lack a rare level has fewer indicators, so zero-pad all vectors to the same size.
    return union_all(
        fold_df.withColumn(
            "features",
            concat(
                "features", array_repeat(lit(0.0), max(feature_counts) - num_features)
            ),
        )
        for fold_df, num_features in zip(fold_dfs, feature_counts)
    )


def training_sizes(df: DataFrame, num_splits: int) -> list[int]:
    """Count each split's training rows, meaning those not held out by ``test_in``."""
    counts_sql = ", ".join(
        f"count_if(NOT array_contains(test_in, {split}))" for split in range(num_splits)
    )
    return df.selectExpr(f"array({counts_sql})").first()[0]


def tfidf_examples(
    documents: DataFrame,
    key: str,
    label: str,
    num_splits: int,
    max_terms: int | None,
    tags: str | None = None,
) -> Iterator[ExampleDataset]:
    """Convert ``tokens`` to TF-IDF examples, fitting each split's vocabulary and IDF on its own training documents.

    Values in the array column ``tags`` become indicator features. Splits are grouped into as few datasets as possible
    (usually one), each with at most ``MAX_PARAMETERS`` coefficients. A vocabulary above that limit is fitted one split
    at a time and needs memory for a few values per term in every process, as MLlib's linear models do.
    """
    term_counts = count_terms(documents, [key, "test_in"])
    vocabularies = Vocabulary.fit_per_split(
        term_counts, training_sizes(documents, num_splits), max_terms
    ).terms.table
    term_index = number_features(vocabularies.select("term").distinct(), ["term"])
    num_terms, num_flags = max(term_index.rows, 1), 0
    entries = term_index.join(term_counts, ["term"]).select(
        key, "position", col("occurrences").alias("weight")
    )
    if tags:
        # All splits can share one tag index: a tag absent from a split's training rows keeps its initial weight of 0.
        tag_index = number_features(
            documents.select(explode(tags).alias("tag")).distinct(), ["tag"]
        )
        tag_entries = multi_hot(documents, key, tags, tag_index, "tag")
        entries = entries.union(
            tag_entries.select(key, col("position") + num_terms, "weight")
        )
        num_flags = tag_index.rows
    num_features = num_terms + num_flags
    splits_per_group = max(1, MAX_PARAMETERS // num_features)
    vectors = with_sparse_vectors(documents, entries, [key])
    for first_split in range(0, num_splits, splits_per_group):
        split_group = range(
            first_split, min(first_split + splits_per_group, num_splits)
        )
        idf_weights = term_index.join(
            vocabularies.filter(col("split").between(split_group[0], split_group[-1])),
            ["term"],
        )
        split, position, idf = map(
            to_numpy, idf_weights.select("split", "position", "idf").toArrow()
        )
        scale = np.zeros((len(split_group), num_features), np.float32)
        scale[split - first_split, position], scale[:, num_terms:] = idf, 1
        yield ExampleDataset.build(
            vectors, key, {label: label}, split_group, scale, num_flags
        )
