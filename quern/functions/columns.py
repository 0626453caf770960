"""Helpers for referencing columns and normalizing NaN to NULL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, struct

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a Column; return Column expressions unchanged."""
    return col(quote_identifier(column)) if isinstance(column, str) else column


def number_sql(name: str) -> str:
    """Build a SQL expression that casts a column to double and replaces NaN with NULL."""
    return f"nanvl(CAST({quote_identifier(name)} AS DOUBLE), NULL)"


def as_double(name: str) -> Column:
    """Cast a column to double, replacing NaN with NULL."""
    return expr(number_sql(name))


def as_double_array(names: list[str]) -> Column:
    """Combine columns into an array of doubles, in the given order."""
    return expr(f"array({', '.join(map(number_sql, names))})").cast("array<double>")


def double_array_sql(values: Iterable[float]) -> str:
    """Build a full-precision SQL array literal from finite numbers."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quote_identifier(name)}, NULL) AS {quote_identifier(name)}"
                if dtype in ("double", "float")
                else quote_identifier(name)
            )
            for name, dtype in df.dtypes
        )
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projected expression into every filter that references it. A generator prevents this.
    """
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
