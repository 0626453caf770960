"""Shared test assertions and NumPy reference implementations of the models."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(input_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_columns = sorted(
        actual.column_names,
        key=lambda name: "double" in str(actual.schema.field(name).type),
    )
    actual_rows, expected_rows = (
        sorted(
            table.to_pylist(),
            key=lambda row: repr([_round_if_float(row[name]) for name in sort_columns]),
        )
        for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            list(row.values()), list(expected_row.values())
        ), f"{row} differs from {expected_row}"


def _round_if_float(value):
    if isinstance(value, list):
        return [_round_if_float(element) for element in value]
    return float(f"{value + 0.0:.6g}") if isinstance(value, float) else value


def _is_close(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def make_examples_df(spark: SparkSession, x: np.ndarray, y: np.ndarray) -> DataFrame:
    """Build an ``(id, features, y, test_in)`` DataFrame, assigning rows to three folds round-robin."""
    ids = np.arange(len(x))
    folds = (ids[:, None] % 3).astype(np.int32)
    return spark.createDataFrame(
        pa.table({"id": ids, "features": list(x), "y": y * 1.0, "test_in": list(folds)})
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def to_indexed_pandas(df: DataFrame, *index_columns: str) -> pd.DataFrame:
    """Convert to pandas, indexed and sorted by ``index_columns`` if given. The index must be unique."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(index_columns), verify_integrity=True).sort_index()
        if index_columns
        else pdf
    )


def read_input_table(
    input_dir: str | Path, name: str, *index_columns: str
) -> pd.DataFrame:
    """Read a Parquet input table into pandas, indexed and sorted by ``index_columns`` if given."""
    pdf = pd.read_parquet(f"{input_dir}/{name}.parquet")
    return pdf.set_index(list(index_columns)).sort_index() if index_columns else pdf


def read_report(output_dir: Path, name: str) -> pd.DataFrame:
    """Read a job's TSV report into pandas."""
    parts = (
        pd.read_csv(part, sep="\t", float_precision="round_trip")
        for part in (output_dir / name).glob("part-*")
    )
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def read_tsv_rows(output_dir: Path) -> list[list[str]]:
    """Read a job's TSV part files, returning a list of fields for each line."""
    return [
        line.split("\t")
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def assert_consistent_metrics(result: pd.DataFrame) -> None:
    """Assert that the confusion matrix sums to the test row count and agrees with the reported metrics."""
    tp = result.tp
    fp = result.fp
    tn = result.tn
    fn = result.fn
    expected = [
        (tp + tn) / result.test_rows,
        tp / (tp + fp),
        tp / (tp + fn),
        2 * tp / (2 * tp + fp + fn),
    ]
    assert (tp + fp + tn + fn == result.test_rows).all()
    assert np.allclose(
        result[["accuracy", "precision", "recall", "f1"]].T, np.nan_to_num(expected)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def roc_auc(is_positive, scores) -> float:
    """Compute the area under the ROC curve from score ranks."""
    is_positive = np.asarray(is_positive, bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def r2(actual, predicted) -> float:
    """Compute the coefficient of determination (R-squared)."""
    return 1 - np.mean((actual - predicted) ** 2) / np.var(np.asarray(actual))


def build_design_matrix(pdf: pd.DataFrame, columns) -> np.ndarray:
    """Build a design matrix from ``columns`` with a leading intercept column."""
    return np.column_stack([np.ones(len(pdf)), pdf[list(columns)].to_numpy(float)])


def fit_least_squares(x: np.ndarray, y) -> tuple[np.ndarray, np.ndarray]:
    """Fit ordinary least squares and return the coefficients and their standard errors."""
    pseudoinverse = np.linalg.pinv(x)
    coefficients = pseudoinverse @ np.asarray(y, float)
    residual_variance = np.sum((y - x @ coefficients) ** 2) / (len(x) - x.shape[1])
    return coefficients, np.sqrt(residual_variance * (pseudoinverse**2).sum(axis=1))


def two_sided_t_pvalue(t: float, dof: int) -> float:
    """Compute the two-sided Student's t p-value by integrating the density with a trigonometric substitution."""
    nodes, weights = np.polynomial.legendre.leggauss(400)
    lower_bound = math.atan(abs(t) / math.sqrt(dof))
    half_width = (math.pi / 2 - lower_bound) / 2
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return (
        2
        * scale
        * half_width
        * weights
        @ np.cos(lower_bound + half_width * (nodes + 1)) ** (dof - 1)
    )


def run_backward_elimination(
    pdf: pd.DataFrame, columns, target: str
) -> tuple[list[str], list[str]]:
    """Run backward elimination at the 5% level; return the selected columns and the dropped ones in removal order."""
    selected, dropped = list(columns), []
    while selected:
        coefficients, standard_errors = fit_least_squares(
            build_design_matrix(pdf, selected), pdf[target]
        )
        abs_t_stats = np.abs(coefficients / standard_errors)[1:]
        if two_sided_t_pvalue(abs_t_stats.min(), len(pdf) - len(selected) - 1) <= 0.05:
            break
        dropped.append(selected.pop(abs_t_stats.argmin()))
    return selected, dropped


def fit_logistic_regression(
    x: np.ndarray, y, weight=1.0, penalty: float = 0.0
) -> np.ndarray:
    """Fit logistic regression using Newton's method. The first column is the unpenalized intercept."""
    coefficients = np.zeros(x.shape[1])
    ridge = penalty * np.diag(np.arange(x.shape[1]) > 0)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (weight * (p - y)) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            x.T @ (x * (weight * p * (1 - p))[:, None]) + ridge, gradient
        )
    return coefficients


def nearest(
    queries: np.ndarray, corpus: np.ndarray, k: int, skip_self: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and squared distances of each query's ``k`` nearest neighbours, breaking ties by lowest index."""
    indices, distances = [], []
    for i, query in enumerate(queries):
        squared_distances = ((corpus - query) ** 2).sum(axis=1).round(9)
        if skip_self:
            squared_distances[i] = np.inf
        indices.append(np.argsort(squared_distances, kind="stable")[:k])
        distances.append(squared_distances[indices[-1]])
    return np.array(indices), np.array(distances)
