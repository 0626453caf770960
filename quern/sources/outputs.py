"""Writers for job output tables and reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from quern.functions.columns import as_column
from quern.runtime import new_temp_path, map_concurrently

log = logging.getLogger(__name__)


def write_delimited(
    df: DataFrame,
    path: str,
    separator: str = "\t",
    header: bool = False,
    missing: str = "",
) -> None:
    """Overwrite ``path`` with ``df`` as delimited text, preserving whitespace and serializing nested columns as JSON."""
    nested_types = ("array", "map", "struct")
    serialized = df.withColumns(
        {
            name: to_json(as_column(name))
            for name, dtype in df.dtypes
            if dtype.startswith(nested_types)
        }
    )
    serialized.write.csv(
        path,
        mode="overwrite",
        sep=separator,
        header=header,
        nullValue=missing,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


class JobOutputs:
    """A job's output directory. ``folder`` defaults to a new temporary path in shared storage.

    Each result is written to a subdirectory named after it. A rerun overwrites only those subdirectories.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_temp_path(spark, "output")
        log.info("Writing results under %s", self.folder)

    def path(self, name: str) -> str:
        """Return the output path for the result ``name``."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table written by an earlier step."""
        return self.spark.read.parquet(self.path(name))

    def text(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as TSV without a header."""
        write_delimited(df, self.path(name))

    def tables(self, **tables: DataFrame) -> None:
        """Write multiple Parquet tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.table(name, tables[name]), tables
        )

    def reports(self, **tables: DataFrame) -> None:
        """Write multiple reports concurrently, each as TSV with a header."""
        map_concurrently(
            self.spark,
            lambda name: write_delimited(tables[name], self.path(name), header=True),
            tables,
        )
