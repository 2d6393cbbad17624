"""Tables bucketed by their join keys, so Spark can join them without a shuffle.

Spark reads bucketing metadata only from its catalog. The bucket spec is therefore stored in the
table's ``_buckets`` directory, and a session registers the table just long enough to open it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendloom.operators.rows import quoted
from lendloom.sources.files import write_parquet
from lendloom.sources.paths import list_paths, qualify_path
from lendloom.sources.scratch import create_small_df

_BUCKET_SPEC_SCHEMA = "columns string, keys array<string>, buckets int"


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Overwrite a table with one sorted file per bucket, and read it back."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=qualify_path(spark, path)
        )
    bucket_spec = df.schema.toNullable().toDDL(), list(keys), num_buckets
    write_parquet(
        create_small_df(spark, [bucket_spec], _BUCKET_SPEC_SCHEMA), f"{path}/_buckets"
    )
    return read_bucketed(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_bucketed`` in this or any other session."""
    spec_df = spark.read.schema(_BUCKET_SPEC_SCHEMA).parquet(
        f"{path}/_buckets/*.parquet"
    )
    schema_ddl, keys, num_buckets = spec_df.first()
    keys = ", ".join(map(quoted, keys))
    location = list_paths(spark, path)[0].replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet CLUSTERED BY ({keys}) "
            f"SORTED BY ({keys}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name).select("*")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name, and drop the table on exit, leaving its files intact."""
    table_name = f"lendloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
