"""Readers for delimited files, positional records and text corpora."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    split,
    struct,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from quern.functions.columns import nan_to_null, with_columns_once
from quern.functions.strings import parse_date, parse_minute_of_day, parse_number, words
from quern.operators.ordering import add_row_numbers
from quern.runtime import create_local_df, ship_package
from quern.sources.storage import get_arrow_fs_and_path, qualify_path

_BYTES_PER_TASK = 128 * 2**20
_CHARS_PER_BATCH = 4 * 2**20

FIELD_PARSERS: dict[str, Callable[[Column], Column]] = {
    "text": lambda field: field,
    "number": parse_number,
    "date": parse_date,
    "minute_of_day": parse_minute_of_day,
}


@dataclass(frozen=True)
class Field:
    """A field in a positional record: its name, zero-based position and ``FIELD_PARSERS`` key."""

    name: str
    position: int
    kind: str = "number"


def parse_positional(
    lines: DataFrame,
    fields: Sequence[Field],
    separator: str | None = ",",
    column: str = "line",
) -> DataFrame:
    """Parse fields from each line by position and append them as typed columns; missing or malformed fields are NULL.

    If ``separator`` is None, lines are split on runs of whitespace.
    """
    if separator is None:
        tokens = words(column)
    else:
        # Stop splitting after the last requested field.
        tokens = split(
            column, re.escape(separator), max(field.position for field in fields) + 2
        )
    parsed = {
        field.name: FIELD_PARSERS[field.kind](get("_pieces", field.position))
        for field in fields
    }
    return with_columns_once(lines.withColumn("_pieces", tokens), parsed).drop(
        "_pieces"
    )


def read_lines(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """Read UTF-8 files with one ``line`` per row. If set, ``key`` names a column of row numbers in file order."""
    lines = spark.read.text(path)
    return (
        _add_row_numbers_in_file_order(lines, key) if key else lines
    ).withColumnRenamed("value", "line")


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    separator: str = ",",
    header: bool = True,
    missing: str = "",
    multiline: bool = False,
    key: str | None = None,
) -> DataFrame:
    """Read comma-, tab- or semicolon-delimited files with standard double-quote escaping.

    Columns are matched to ``schema`` by position; None infers the schema, which costs an extra scan. A malformed
    value fails the job instead of silently becoming NULL. ``multiline`` allows line breaks in quoted fields, but
    makes files non-splittable. If set, ``key`` names a column of row numbers in file order.
    """
    df = spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        sep=separator,
        header=header,
        nullValue=missing,
        multiLine=multiline,
        escape='"',
        mode="FAILFAST",
    )
    return nan_to_null(_add_row_numbers_in_file_order(df, key) if key else df)


def read_named_columns(
    spark: SparkSession, path: str, schema: str, key: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files, matching header names to ``schema`` case-insensitively and in any order.

    Missing columns are NULL, except for ``key``, which is filled with row numbers in file order. Values that
    cannot be cast to their type, such as ``NA``, become NULL.
    """
    raw_df = spark.read.csv(
        path, header=True, multiLine=multiline, escape='"', enforceSchema=False
    )
    if key not in (name.lower() for name in raw_df.columns):
        raw_df = _add_row_numbers_in_file_order(raw_df, key)
    available_columns = {name.lower() for name in raw_df.columns}

    def cast_field(field: StructField) -> Column:
        text = col(field.name) if field.name in available_columns else lit(None)
        if isinstance(field.dataType, IntegralType):
            # Many tools write integer columns that contain nulls as floats, e.g. 3.0.
            text = regexp_replace(text, r"\.0*\z", "")
        return text.try_cast(field.dataType).alias(field.name)

    return nan_to_null(raw_df.select(*map(cast_field, StructType.fromDDL(schema))))


def read_corpus(spark: SparkSession, path: str, whole_file: bool = True) -> DataFrame:
    """Read a UTF-8 file or a directory of them as ``(file_name, text)``, with one row per file or per line.

    Files are read as-is, regardless of name. Spark's built-in readers would skip ``_a`` and ``.b``, decompress ``c.gz``
    and fail on ``d:1``, so the driver lists the files and the tasks open them directly. LF, CRLF and CR are all line
    terminators, and invalid UTF-8 bytes become replacement characters.
    """

    def iter_records(file_names: Iterator[str]) -> Iterator[tuple[str, str]]:
        file_system, _ = get_arrow_fs_and_path(uri)
        for name in file_names:
            stream = file_system.open_input_stream(
                f"{directory}/{name}", compression=None
            )
            with io.TextIOWrapper(
                stream, "utf-8", "replace", newline="" if whole_file else None
            ) as file:
                texts = (
                    [file.read()]
                    if whole_file
                    else (line.removesuffix("\n") for line in file)
                )
                yield from ((name, text) for text in texts)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, num_chars = [], 0
        for name, text in iter_records(
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            rows.append({"file_name": name, "text": text})
            if (num_chars := num_chars + len(name) + len(text)) >= _CHARS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, num_chars = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    ship_package(spark)
    uri = qualify_path(spark, path)
    directory, file_sizes = _list_file_sizes(uri)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        sum(file_sizes.values()) // _BYTES_PER_TASK,
    )
    files_df = create_local_df(spark, zip(file_sizes), "file_name STRING").repartition(
        num_partitions, "file_name"
    )
    return files_df.mapInArrow(read_partition, "file_name STRING, text STRING")


def _list_file_sizes(uri: str) -> tuple[str, dict[str, int]]:
    """Return the directory containing the files at ``uri`` and a mapping of file name to size in bytes."""
    file_system, path = get_arrow_fs_and_path(uri)
    if (file_info := file_system.get_file_info(path)).is_file:
        return posixpath.dirname(path), {file_info.base_name: file_info.size}
    return path, {
        entry.base_name: entry.size
        for entry in file_system.get_file_info(fs.FileSelector(path))
        if entry.is_file
    }


def _add_row_numbers_in_file_order(df: DataFrame, key: str) -> DataFrame:
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return add_row_numbers(
        df.select("*", sort_key.alias("_place")), ["_place"], name=key
    ).drop("_place")
