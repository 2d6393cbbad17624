"""Profile a table on write using observed metrics, without an extra scan."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from lendloom.operators.rows import quoted
from lendloom.sources.scratch import create_small_df

# Metric name -> (data type, SQL aggregate over a double ``x``, default for empty input).
_PROFILE_METRICS = {
    "row_count": ("bigint", "count(*)", 0),
    "null_count": ("bigint", "count_if({x} IS NULL)", 0),
    "nan_count": ("bigint", "count_if(isnan({x}))", 0),
    "zero_count": ("bigint", "count_if({x} = 0)", 0),
    "min_value": ("double", "min(nanvl({x}, NULL))", None),
    "max_value": ("double", "max(nanvl({x}, NULL))", None),
}


def write_with_metrics(
    df: DataFrame, path: str, partition_col: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite a table partitioned by ``partition_col``, and profile its numeric ``columns``.

    The profile has one row per column; min and max exclude NaN. Metrics are collected in the write
    tasks, after the shuffle, where Spark counts each task once even if it is retried.
    """
    observation = Observation()
    aggregates = [
        expr(template.format(x=f"double({quoted(column)})")).alias(f"{metric}_{index}")
        for index, column in enumerate(columns)
        for metric, (_, template, _) in _PROFILE_METRICS.items()
    ]
    writer = (
        _copy_to_new_session(df)
        .hint("rebalance", partition_col)
        .observe(observation, *aggregates)
        .write
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_col
    )
    metrics = observation.get
    rows = [
        (
            column,
            *(
                metrics.get(f"{name}_{index}", default)
                for name, (*_, default) in _PROFILE_METRICS.items()
            ),
        )
        for index, column in enumerate(columns)
    ]
    metrics_schema = ", ".join(
        f"{name} {dtype}" for name, (dtype, *_) in _PROFILE_METRICS.items()
    )
    return create_small_df(
        df.sparkSession, rows, f"column_name string, {metrics_schema}"
    )


def _copy_to_new_session(df: DataFrame) -> DataFrame:
    """Return the DataFrame bound to a new session with the same configuration.

    A session is no longer serialisable once it has used an ``Observation``, which would break
    Spark ML models that hold a reference to it.
    """
    spark = df.sparkSession
    view_name = f"observed_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            new_session.conf.set(name, value)
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)
