"""Versioned tables that can be replaced without affecting concurrent readers.

Each version is written to its own directory, and readers use the latest one with a ``_SUCCESS``
marker, so in-progress and failed writes are never visible. Older versions remain available to
in-flight readers until a retention job deletes them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from lendloom.sources.paths import list_paths

_VERSION_DIGITS = 8
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS


def get_next_version_path(spark: SparkSession, path: str) -> str:
    """Return the path for the table's next version, skipping any used by earlier write attempts."""
    versions = [
        int(directory[-_VERSION_DIGITS:])
        for directory in list_paths(spark, f"{path}/{_VERSION_GLOB}")
    ]
    return f"{path}/v{max(versions, default=0) + 1:0{_VERSION_DIGITS}d}"


def has_committed_version(spark: SparkSession, path: str) -> bool:
    """Return whether the table has at least one committed version."""
    return bool(list_paths(spark, f"{path}/{_VERSION_GLOB}/_SUCCESS"))


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the table's latest committed version."""
    success_markers = list_paths(spark, f"{path}/{_VERSION_GLOB}/_SUCCESS")
    if not success_markers:
        raise FileNotFoundError(f"There is no complete version of the table at {path}.")
    return success_markers[-1].removesuffix("/_SUCCESS")
