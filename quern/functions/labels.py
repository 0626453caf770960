"""Column expressions for binning and label encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, least, lit, try_divide, when

from quern.functions.columns import ColumnOrName, as_column

# Prevents floating-point rounding from assigning a value on a bin edge to the lower bin.
EDGE_TOLERANCE = 1e-9


def cut(
    column: ColumnOrName, edges: Sequence[float], labels: Sequence | None = None
) -> Column:
    """Return the label of the value's ``(a, b]`` bin, or NULL if out of range. Default labels start at 1."""
    bins = list(pairwise(edges))
    if not bins or any(low >= high for low, high in bins):
        raise ValueError("Band edges must be at least two rising numbers.")
    value = as_column(column)
    labelled_bins = zip(bins, labels or range(1, len(edges)), strict=True)
    return coalesce(
        *(
            when((value > low) & (value <= high), label)
            for (low, high), label in labelled_bins
        )
    )


def bin_index(
    value: Column, low: Column | float, width: Column | float, n_bins: Column | int
) -> Column:
    """Return the zero-based equal-width bin index. Bins are left-closed, and the last also includes the maximum."""
    scaled = coalesce(try_divide(value - low, lit(width)), lit(0.0))
    return least(floor(scaled + EDGE_TOLERANCE), lit(n_bins - 1)).cast("int")


def map_values(column: ColumnOrName, mapping: Mapping) -> Column:
    """Recode values using a small static mapping; unmapped values become NULL."""
    value = as_column(column)
    return coalesce(*(when(value == old, new) for old, new in mapping.items()))


def encode_labels(column: ColumnOrName, classes: Sequence) -> Column:
    """Encode each label as its zero-based index in ``classes``; unknown labels become NULL."""
    return map_values(column, {label: index for index, label in enumerate(classes)})


def one_versus_rest(column: ColumnOrName, classes: Sequence) -> dict[str, Column]:
    """Return one boolean target column per class, keyed by class name."""
    return {str(label): as_column(column) == label for label in classes}
