"""Column means and cross-products of a tall table.

These are sufficient statistics for least squares, its hypothesis tests, penalized regression and correlation pruning,
so one scan supports any number of such fits. Cross-products are mean-centred to keep them numerically stable for
columns far from 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quern.functions.columns import ColumnOrName, as_column, as_double_array
from quern.models.blocks import sum_over_batches
from quern.models.matrices import dense_matrix, to_numpy

# Columns are linearly dependent if an eigenvalue of their correlation matrix falls below this threshold.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Per-column mean, minimum and maximum of ``n`` rows, and their scatter matrix (summed products of deviations)."""

    names: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, names: Sequence[str], matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix, which must have at least one row."""
        mean = matrix.mean(axis=0)
        deviations = matrix - mean
        return cls(
            tuple(names),
            len(matrix),
            mean,
            deviations.T @ deviations,
            matrix.min(axis=0),
            matrix.max(axis=0),
        )

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(
            self.names, n, self.mean + delta * (other.n / n), scatter, low, high
        )

    def select(self, names: Sequence[str]) -> Moments:
        """Return the moments of the named columns, in the given order."""
        idx = np.array([self.names.index(name) for name in names], int)
        return Moments(
            tuple(names),
            self.n,
            self.mean[idx],
            self.scatter[np.ix_(idx, idx)],
            self.low[idx],
            self.high[idx],
        )

    @property
    def unit_scale(self) -> np.ndarray:
        """The reciprocal of each column's population standard deviation, or 0 for a constant column."""
        std = np.sqrt(np.diag(self.scatter) / self.n)
        return np.divide(
            1, std, out=np.zeros(len(std)), where=(self.low < self.high) & (std > 0)
        )

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix. All entries for a constant column are 0, including the diagonal."""
        return np.clip(
            self.scatter / self.n * np.outer(self.unit_scale, self.unit_scale), -1, 1
        )

    @property
    def independent(self) -> bool:
        """Whether no column is constant or a linear function of the others."""
        return bool((np.linalg.eigvalsh(self.correlation) > RANK_TOLERANCE).all())

    def standardized(
        self, names: Sequence[str], like: Moments | None = None
    ) -> Moments:
        """Return the moments after standardizing the named columns.

        Uses the means and standard deviations from ``like`` if given, otherwise the columns' own.
        """
        is_selected = np.isin(self.names, names)
        reference = like or self
        centre = np.where(is_selected, reference.mean, 0)
        scale = np.where(is_selected, reference.unit_scale, 1)
        mean, low, high = (
            (values - centre) * scale for values in (self.mean, self.low, self.high)
        )
        return Moments(
            self.names, self.n, mean, self.scatter * np.outer(scale, scale), low, high
        )

    @property
    def gram(self) -> np.ndarray:
        """The Gram matrix ``X'X`` of the uncentred columns, with an intercept column prepended."""
        means = np.concatenate([[1.0], self.mean])
        return np.pad(self.scatter, (1, 0)) + self.n * np.outer(means, means)

    def gram_inverse(self) -> np.ndarray | None:
        """Invert ``gram`` via the much better conditioned correlation matrix. Return None if it is singular."""
        if not self.independent:
            return None
        scatter_inverse = (
            np.linalg.inv(self.correlation)
            * np.outer(self.unit_scale, self.unit_scale)
            / self.n
        )
        uncentre = np.vstack([-self.mean, np.eye(len(self.names))])
        inverse = uncentre @ scatter_inverse @ uncentre.T
        inverse[0, 0] += 1 / self.n
        return (inverse + inverse.T) / 2


def moments_by(
    df: DataFrame,
    group_col: ColumnOrName,
    names: Sequence[str],
    values_col: ColumnOrName | None = None,
) -> dict[object, Moments]:
    """Compute per-group moments in a single scan, skipping rows with missing values.

    Intended for a small number of groups, such as splits. ``values_col`` is an array column whose elements correspond
    to ``names``. If it is omitted, ``names`` refers to columns of ``df``.
    """

    def compute_batch_moments(batch: pa.RecordBatch) -> dict[object, Moments]:
        matrix = dense_matrix(batch["values"])
        is_complete = ~np.isnan(matrix).any(axis=1)
        matrix = matrix[is_complete]
        group_keys = to_numpy(batch["group"])[is_complete]
        return {
            key: Moments.of(names, matrix[group_keys == key])
            for key in np.unique(group_keys).tolist()
        }

    array_col = (
        as_double_array(list(names)) if values_col is None else as_column(values_col)
    )
    group_moments = sum_over_batches(
        df.select(as_column(group_col).alias("group"), array_col.alias("values")),
        compute_batch_moments,
    )
    if not group_moments:
        raise ValueError("There are no complete rows to learn from.")
    return group_moments


def compute_moments(
    df: DataFrame, names: Sequence[str], values_col: ColumnOrName | None = None
) -> Moments:
    """Compute the moments of all rows without missing values."""
    return moments_by(df, lit(0), names, values_col)[0]
