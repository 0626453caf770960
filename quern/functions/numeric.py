"""Arithmetic helpers whose semantics differ from Spark's operators, and neural network activation functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    expm1,
    floor,
    lit,
    signum,
    sqrt,
    tanh,
    try_divide,
    when,
)

from quern.functions.columns import ColumnOrName, as_column

# The self-normalizing constants of SELU (Klambauer et al., 2017) and the standard leaky ReLU slope.
SELU_SCALE = 1.0507009874
SELU_ALPHA = 1.6732632424
LEAKY_SLOPE = 0.01

ACTIVATIONS: dict[str, Callable[[Column], Column]] = {
    "step": lambda x: signum(x).cast("int"),
    "sigmoid": lambda x: 1 / (1 + exp(-x)),
    "tanh": tanh,
    "relu": lambda x: when(x <= 0, 0.0).otherwise(x),
    "leaky_relu": lambda x: when(x <= 0, LEAKY_SLOPE * x).otherwise(x),
    "elu": lambda x: when(x <= 0, expm1(x)).otherwise(x),
    "selu": lambda x: SELU_SCALE * when(x <= 0, SELU_ALPHA * expm1(x)).otherwise(x),
}


def activate(column: ColumnOrName, activation: str) -> Column:
    """Apply the named function from ``ACTIVATIONS`` to a column, preserving NULLs."""
    return ACTIVATIONS[activation](as_column(column))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is NULL."""
    return coalesce(try_divide(as_column(numerator), as_column(denominator)), lit(0.0))


def floor_divide(dividend: Column, divisor: Column | float) -> Column:
    """Return the quotient rounded towards negative infinity, as a double."""
    quotient = try_divide(dividend, lit(divisor))
    # Doubles of magnitude 2**53 or more are already integral, and Spark's floor would clamp them to the long range.
    return when(F.abs(quotient) < 2.0**53, floor(quotient).cast("double")).otherwise(
        quotient
    )


def floor_modulo(dividend: Column, divisor: Column | float) -> Column:
    """Return the remainder of ``floor_divide``. Unlike Spark's ``%`` and ``pmod``, it takes the divisor's sign."""
    return dividend - floor_divide(dividend, divisor) * divisor


def safe_sqrt(column: Column) -> Column:
    """Return the square root, or NULL instead of NaN for negative values."""
    return when(column >= 0, sqrt(column))


def is_finite(column: ColumnOrName) -> Column:
    """Return whether a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(as_column(column)) < float("inf")
