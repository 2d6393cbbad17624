"""Write-audit-publish: release a table version only if its profile is close to the current one.

A broken feed rarely fails a job. It produces fewer rows, or a column of nulls or defaults. The
metrics that reveal this are collected on write, so the audit never rescans the data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit, try_divide, when
from pyspark.sql.types import StructType

from lendloom.quality.observed import write_with_metrics
from lendloom.sources.files import read_parquet, write_parquet
from lendloom.sources.paths import is_complete
from lendloom.sources.scratch import create_small_df
from lendloom.sources.versions import (
    get_current_version_path,
    has_committed_version,
    get_next_version_path,
)

# Maximum fraction of rows that a version may lose, or that may become missing or zero in a column.
DEFAULT_SHIFT_TOLERANCE = 0.05

_RELEASE_SCHEMA = "version string, columns string"


def compare_profiles(
    baseline: DataFrame,
    candidate: DataFrame,
    tolerance: float = DEFAULT_SHIFT_TOLERANCE,
) -> DataFrame:
    """Compare two profiles and report each column's most severe ``finding``, or null if none.

    A shift is the change in the fraction of rows that are missing (null or NaN) or zero, and is
    null if either side has no rows. New columns and improvements produce no finding.
    """
    joined = candidate.alias("now").join(
        baseline.alias("before"), "column_name", "full"
    )

    def rate_shift(*count_cols: str) -> Column:
        candidate_rate, baseline_rate = (
            try_divide(
                sum(col(f"{side}.{name}") for name in count_cols), f"{side}.row_count"
            )
            for side in ["now", "before"]
        )
        return candidate_rate - baseline_rate

    candidate_count = col("now.row_count")
    baseline_count = col("before.row_count")
    missing_shift = rate_shift("null_count", "nan_count")
    zero_shift = rate_shift("zero_count")
    became_constant = expr(
        "now.min_value = now.max_value AND before.min_value < before.max_value"
    )
    finding = (
        when(candidate_count.isNull(), "column_lost")
        .when(
            baseline_count - candidate_count > baseline_count * tolerance, "rows_lost"
        )
        .when(missing_shift > tolerance, "more_missing")
        .when(zero_shift > tolerance, "more_zeros")
        .when(became_constant, "turned_constant")
    )
    return joined.select(
        "column_name",
        baseline_count.alias("rows_before"),
        candidate_count.alias("rows_now"),
        missing_shift.alias("missing_shift"),
        zero_shift.alias("zero_shift"),
        finding.alias("finding"),
    )


class AuditedTable:
    """A versioned table that stores the ``rows``, ``profile`` and ``audit`` of each version.

    Readers see the version referenced by the latest release. An unreleased version is retained for
    manual review and is not used as a baseline. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def is_released(self) -> bool:
        """Return whether any version has been released."""
        return has_committed_version(self.spark, f"{self.path}/releases")

    def submit(
        self,
        df: DataFrame,
        partition_col: str,
        columns: Sequence[str],
        tolerance: float = DEFAULT_SHIFT_TOLERANCE,
    ) -> DataFrame:
        """Write a version partitioned by ``partition_col``, and release it if the audit passes.

        Return the audit of the numeric ``columns``, with ``version`` and ``is_released`` added.
        The first version has no baseline to compare against.
        """
        version_path = get_next_version_path(self.spark, self.path)
        version = version_path.rpartition("/")[2]
        profile = write_with_metrics(df, f"{version_path}/rows", partition_col, columns)
        baseline = self.profile() if self.is_released() else profile.limit(0)
        write_parquet(profile, f"{version_path}/profile")
        audit = write_parquet(
            compare_profiles(baseline, profile, tolerance), f"{version_path}/audit"
        )
        entry = create_small_df(
            self.spark, [(version, df.schema.json())], _RELEASE_SCHEMA
        )
        write_parquet(entry, f"{version_path}/entry")
        if has_passed := audit.filter("finding IS NOT NULL").isEmpty():
            self.release(version)
        return audit.withColumns(
            {"version": lit(version), "is_released": lit(has_passed)}
        )

    def release(self, version: str) -> None:
        """Release a version regardless of its audit result, to accept a change or roll back."""
        entry_path = f"{self.path}/{version}/entry"
        if not is_complete(self.spark, entry_path):
            raise FileNotFoundError(
                f"Version {version} of {self.path} is not complete."
            )
        release_path = get_next_version_path(self.spark, f"{self.path}/releases")
        write_parquet(
            self.spark.read.schema(_RELEASE_SCHEMA).parquet(entry_path), release_path
        )

    def read(self) -> DataFrame:
        """Read the released version using the schema it was submitted with."""
        version, schema_json = self._newest_release()
        schema = StructType.fromJson(json.loads(schema_json))
        return read_parquet(self.spark, f"{self.path}/{version}/rows", schema)

    def profile(self) -> DataFrame:
        """Return the metrics collected when the released version was written."""
        return read_parquet(
            self.spark, f"{self.path}/{self._newest_release().version}/profile"
        )

    def _newest_release(self) -> Row:
        release_path = get_current_version_path(self.spark, f"{self.path}/releases")
        return self.spark.read.schema(_RELEASE_SCHEMA).parquet(release_path).first()
