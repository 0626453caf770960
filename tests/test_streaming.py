"""Tests that streaming results match batch results regardless of micro-batch boundaries or failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from quern.plans import books_sql, weather_sql
from quern.streaming import jobs, sinks
from tests.support import assert_same_rows, rows, run_sql


def run_with_crash_and_restart(
    monkeypatch, tmp_path, source_dir: str, table_name: str, job
):
    """Stream a table in two batches, inject a failure after the second is written, then restart the job."""
    source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    input_dir = tmp_path / "arrivals"
    paths = (str(input_dir), str(tmp_path / "output"))
    original_store = sinks.AppendTable._store

    def store_then_fail(*args) -> None:
        original_store(*args)
        raise OSError("A failure made up for the test.")

    input_dir.mkdir()
    assert job(*paths).isEmpty()
    pq.write_table(source_table[::2], input_dir / "first.parquet")
    job(*paths)
    pq.write_table(source_table[1::2], input_dir / "second.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks.AppendTable, "_store", store_then_fail)
        job(*paths)
    return job(*paths).toArrow()


@pytest.mark.parametrize(
    ("table", "job", "sql"),
    [
        ("weather_lines", jobs.daily_weather, weather_sql.DAILY_STATISTICS),
        ("books", jobs.word_counts, books_sql.WORD_COUNTS),
    ],
    ids=["weather", "words"],
)
def test_aggregations_count_rows_exactly_once_after_restart(
    spark, awkward_tables, monkeypatch, tmp_path, table, job, sql
):
    result = run_with_crash_and_restart(
        monkeypatch, tmp_path, awkward_tables, table, lambda *paths: job(spark, *paths)
    )
    assert_same_rows(result, run_sql(awkward_tables, sql))


def test_upsert_table_retains_keys_across_snapshots_and_ignores_uncommitted_batches(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    table = sinks.UpsertTable(
        spark, str(tmp_path), StructType.fromDDL("k STRING, n INT"), "k"
    )
    for batch_id, changes in enumerate(
        [[("a", 1), ("b", 1)], [("b", None)], [("c", 3)], [], [("c", 4)], [("d", 5)]]
    ):
        table.write(spark.createDataFrame(changes, table.schema), batch_id)
    spark.createDataFrame([("a", 9)], table.schema).write.parquet(
        str(tmp_path / "batch=6")
    )
    assert rows(table.read()) == [("a", 1), ("b", None), ("c", 4), ("d", 5)]


def test_append_table_compacts_batches(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 3)
    table = sinks.AppendTable(spark, str(tmp_path), StructType.fromDDL("id BIGINT"))
    for batch_id in [*range(9), 8, 9]:
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert rows(table.read()) == [(batch_id,) for batch_id in range(10)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=8",
        "batch=9",
    }
