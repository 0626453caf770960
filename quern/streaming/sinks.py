"""Idempotent streaming sinks backed by plain Parquet.

After a failure, Spark replays the last micro-batch with the same batch ID. Each batch therefore writes to a directory
named after its ID, so a replay overwrites the earlier attempt, and readers ignore uncommitted directories.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from quern.runtime import create_local_df
from quern.sources.storage import exists, list_directory, write_bytes

SNAPSHOT_EVERY = 16
_BATCH_PREFIX = "batch="
_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with tiered compaction.

    Every ``SNAPSHOT_EVERY``-th batch also stores the rows added since the previous snapshot, and snapshots are compacted
    into higher tiers the same way. Readers open only a few directories per tier, however long the stream has run.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows of micro-batch ``batch_id``, compacting earlier batches when a snapshot is due."""
        ids_to_compact = list(
            _find_covering_snapshots(
                batch_id + 1 - _count_batches_in_snapshot(batch_id), batch_id - 1
            )
        )
        self._store(
            (
                rows.unionByName(self._rows(ids_to_compact).drop("batch"))
                if ids_to_compact
                else rows
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._rows(
            list(_find_covering_snapshots(0, max(self._completed(), default=-1)))
        ).drop("batch")

    def _store(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.parquet(self._path(batch_id), mode="overwrite")
        write_bytes(self.spark, f"{self._path(batch_id)}/{_COMMIT_MARKER}", b"")

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{_BATCH_PREFIX}{batch_id}"

    def _completed(self) -> list[int]:
        batch_dirs = (
            name
            for name in list_directory(self.spark, self.folder)
            if name.startswith(_BATCH_PREFIX)
        )
        batch_ids = sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in batch_dirs)
        # Batches run sequentially, so only the last one can be uncommitted.
        return (
            batch_ids
            if not batch_ids
            or exists(self.spark, f"{self._path(batch_ids[-1])}/{_COMMIT_MARKER}")
            else batch_ids[:-1]
        )

    def _rows(self, batch_ids: Sequence[int]) -> DataFrame:
        read_schema = StructType(list(self.schema)).add("batch", "long")
        if not batch_ids:
            return create_local_df(self.spark, [], read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.folder)
            .parquet(*map(self._path, batch_ids))
        )


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read table in which each batch upserts rows by ``key``.

    A batch normally writes only its changes, and readers take the latest version of each key. Every
    ``SNAPSHOT_EVERY``-th batch writes a full snapshot, which bounds the number of batches a reader must merge.
    """

    key: str

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the rows changed by micro-batch ``batch_id``."""
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            previous_versions = self._rows(range(batch_id - SNAPSHOT_EVERY, batch_id))
            rows = self._latest(
                rows.withColumn("batch", lit(batch_id)).unionByName(previous_versions)
            )
        self._store(rows, batch_id)

    def read(self) -> DataFrame:
        """Return the latest committed row for each key."""
        committed_ids = self._completed()
        snapshot_id = max(committed_ids, default=0) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
        return self._latest(
            self._rows(
                [batch_id for batch_id in committed_ids if batch_id >= snapshot_id]
            )
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_values = (
            max_by(name, "batch").alias(name)
            for name in self.schema.names
            if name != self.key
        )
        return versions.groupBy(self.key).agg(*latest_values).select(*self.schema.names)


def _count_batches_in_snapshot(batch_id: int) -> int:
    num_batches = 1
    while (batch_id + 1) % (num_batches * SNAPSHOT_EVERY) == 0:
        num_batches *= SNAPSHOT_EVERY
    return num_batches


def _find_covering_snapshots(first: int, last: int) -> Iterator[int]:
    """Yield the batch IDs of the fewest ``AppendTable`` directories that cover batches ``first`` through ``last``."""
    while last >= first:
        yield last
        last -= _count_batches_in_snapshot(last)
