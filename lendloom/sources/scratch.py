"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendloom.sources.paths import delete_on_exit

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or _create_temp_dir(spark))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the scratch directory."""
    return output_dir or f"{get_scratch_dir(spark)}/lendloom-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate or batch that a job reads in full several times."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Stage a large DataFrame as Parquet, so later scans get column pruning and predicate pushdown.

    The data is written to a new directory that is deleted when the application exits.
    """
    spark = df.sparkSession
    path = f"{get_scratch_dir(spark)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def stage_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Like ``stage``, but partition by ``partition_col`` to enable partition pruning."""
    spark = df.sparkSession
    path = f"{get_scratch_dir(spark)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=partition_col)
    delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. of fitted values) via Arrow, so reads need no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _create_temp_dir(spark: SparkSession) -> str:
    """Create a local temporary directory that is deleted when the application exits."""
    temp_dir = Path(tempfile.mkdtemp(prefix="lendloom-")).as_uri()
    delete_on_exit(spark, temp_dir)
    return temp_dir
