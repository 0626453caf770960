"""Deterministic pseudorandom column expressions.

Each value is a hash of a seed and the row key. Unlike ``rand()``, it does not depend on row order or partitioning, so
a task retried after executor loss produces the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, transform, xxhash64

from quern.functions.columns import ColumnOrName, as_column

SEED = 42


def row_hash(namespace: str, seed: int, *keys: ColumnOrName) -> Column:
    """Return a seeded 64-bit hash of ``keys``. Different namespaces give independent values for the same seed."""
    return xxhash64(lit(f"{namespace}:{seed}"), *map(as_column, keys))


def uniform(namespace: str, seed: int, *keys: ColumnOrName) -> Column:
    """Sample uniformly from [0, 1) with the full 53-bit precision of a double."""
    return shiftrightunsigned(row_hash(namespace, seed, *keys), 11) / float(2**53)


def add_integer_noise(
    array: ColumnOrName,
    key: ColumnOrName,
    low: int = 0,
    high: int = 100,
    seed: int = SEED,
) -> Column:
    """Add an independent random integer from ``[low, high)`` to each element."""
    row_seed = row_hash("noise", seed, key)
    span = lit(high - low)
    return transform(
        as_column(array),
        lambda x, i: x + low + pmod(xxhash64(row_seed, i), span).cast("int"),
    )
