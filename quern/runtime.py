"""Spark session setup, shared storage and common execution helpers."""

from __future__ import annotations

import io
import json
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quern.sources.storage import write_bytes

T = TypeVar("T")
R = TypeVar("R")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning a wide aggregate.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SMALLEST_SPLIT_BYTES = 4 * 2**20

_setup_lock = threading.RLock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("quern").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        if context.getCheckpointDir() is None:
            if not configured_dir and context.master.split("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="quern-")
            )
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in shared storage."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so tasks can import it without installing it."""
    context = spark.sparkContext
    with _setup_lock:
        if context.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_python_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        path = f"{new_temp_path(spark, __package__)}.zip"
        write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
        _shipped_app_ids.add(context.applicationId)


def _iter_python_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_python_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, then remove its upstream shuffle files without waiting for garbage collection."""
    checkpointed = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def materialize_with_aggregates(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and return it with the given global aggregates, computed in the same pass.

    This avoids ``Observation``: once a Spark 4.1 session has used one, its MLlib classifiers cannot be sent to tasks.
    """
    observation_name = uuid.uuid4().hex
    agg_exprs = [column.alias(label) for label, column in aggregates.items()]
    observed = df.observe(observation_name, *agg_exprs)
    checkpointed = materialize(observed)
    metrics = observed._jdf.queryExecution().observedMetrics().get(observation_name)
    return checkpointed, (
        json.loads(metrics.get().json())
        if metrics.isDefined()
        else checkpointed.agg(*agg_exprs).first().asDict()
    )


def materialize_with_totals(
    df: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint ``df`` and return it with its row count (``rows``) and the sum of each column in ``totals``."""
    sums = {name: coalesce(F.sum(column), lit(0)) for name, column in totals.items()}
    return materialize_with_aggregates(df, rows=count("*"), **sums)


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block and unpersist it on exit."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is so small that Spark would leave cores idle. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(cores) if estimated_bytes < cores * _SMALLEST_SPLIT_BYTES else df
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T], limit: int = 10
) -> list[R]:
    """Apply ``action`` to each item in a thread pool, so the Spark jobs run concurrently; return results in order."""
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run independent zero-argument callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


class TooManyRowsError(ValueError):
    """Raised when a result that must fit in a single process exceeds its row limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``TooManyRowsError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"Expected at most {limit:,} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, with size statistics available to the optimizer."""
    struct = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)
