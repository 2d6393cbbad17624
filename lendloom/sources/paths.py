"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern, sorted by path."""
    file_system, glob = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    )


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether a table has the ``_SUCCESS`` marker of a completed write."""
    return bool(list_paths(spark, f"{table_path}/_SUCCESS"))


def get_size_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, path = _get_fs_and_path(spark, directory)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI, so that non-Hadoop code resolves the same location."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def delete_on_exit(spark: SparkSession, temp_dir: str) -> None:
    """Mark a directory for deletion on exit. Use only for directories this application just created."""
    file_system, path = _get_fs_and_path(spark, temp_dir)
    file_system.deleteOnExit(path)


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
