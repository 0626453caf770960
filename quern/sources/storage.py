"""Small-file I/O on the session's configured file system: local, HDFS or an object store."""

from __future__ import annotations

from contextlib import closing

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so tasks can resolve it without the session."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def get_arrow_fs_and_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``qualify_path`` URI to an Arrow file system and path for use in tasks. Maps Hadoop's ``s3a`` to ``s3``."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to ``path``, overwriting any existing file."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire file at ``path`` as bytes."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def zip_folder(spark: SparkSession, source: str, target: str) -> None:
    """Stream all files under a directory into a new zip archive, possibly on another file system."""
    (source_fs, source_path), (target_fs, target_path) = _get_hadoop_fs_and_path(
        spark, source
    ), _get_hadoop_fs_and_path(spark, target)
    root_uri = source_fs.makeQualified(source_path).toUri()
    files = source_fs.listFiles(source_path, True)
    with closing(
        spark._jvm.java.util.zip.ZipOutputStream(target_fs.create(target_path, False))
    ) as archive:
        while files.hasNext():
            path = files.next().getPath()
            archive.putNextEntry(
                spark._jvm.java.util.zip.ZipEntry(
                    root_uri.relativize(path.toUri()).getPath()
                )
            )
            with closing(source_fs.open(path)) as stream:
                stream.transferTo(archive)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
