"""Sigma clipping: removing a group's extreme values again and again until none is left."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, stddev_samp
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendloom.operators.joins import LookupTable
from lendloom.operators.rows import union_by_name
from lendloom.session import ROWS_PER_TASK, get_setting
from lendloom.sources.scratch import checkpoint, stage

# A task that can take so many whole rows can take this many times as many bare numbers.
_NUMBERS_PER_ROW = 10

_SUMMARY_TYPES = {
    "rounds": "int",
    "kept_rows": "bigint",
    "removed_rows": "bigint",
    "min_value": "double",
    "max_value": "double",
    "mean_value": "double",
    "stddev_value": "double",
}


def sigma_clip(
    df: DataFrame, by: str, value: str, deviations: float = 3.0
) -> DataFrame:
    """One row per group, describing the finite values that survive clipping.

    Each pass removes at once all values more than ``deviations`` sample standard deviations from
    the mean of those still kept. Groups small enough for one task run all their passes there.
    Larger ones take a distributed aggregation per pass, which only narrows a stored interval.
    The group column may not be null.
    """
    rows = stage(df.select(by, col(value).cast("double").alias("_value")))
    most = get_setting(df.sparkSession, ROWS_PER_TASK) * _NUMBERS_PER_ROW
    sizes = rows.groupBy(by).agg(F.count("*").alias("_size"))
    large = LookupTable(sizes.where(col("_size") > most), [by])
    if large.is_empty:
        return _clip_with_arrow(rows, by, deviations)
    small = _clip_with_arrow(large.join(rows, "left_anti"), by, deviations)
    return small.unionByName(_clip_distributed(rows, large, by, deviations))


def _clip_with_arrow(rows: DataFrame, by: str, deviations: float) -> DataFrame:
    columns = {by: dict(rows.dtypes)[by], **_SUMMARY_TYPES}
    summary = StructType.fromDDL(", ".join(map(" ".join, columns.items())))
    schema = to_arrow_schema(summary)

    def clip(group: pa.Table) -> pa.Table:
        kept = np.sort(group["_value"].to_numpy())
        passes = 0
        while kept[0] < kept[-1]:
            extreme = np.abs(kept - kept.mean()) > deviations * kept.std(ddof=1)
            if not extreme.any():
                break
            kept, passes = kept[~extreme], passes + 1
        spread = kept.std(ddof=1) if len(kept) > 1 else None
        counts = [passes, len(kept), len(group) - len(kept)]
        row = [group[by][0].as_py(), *counts, kept[0], kept[-1], kept.mean(), spread]
        return pa.table([[cell] for cell in row], schema=schema)

    return rows.groupBy(by).applyInArrow(clip, summary)


def _clip_distributed(
    rows: DataFrame, groups: LookupTable, by: str, deviations: float
) -> DataFrame:
    value, mean = col("_value"), col("mean_value")
    low, high = col("min_value"), col("max_value")
    reach = deviations * col("stddev_value")
    has_extremes = (low < high) & (greatest(high - mean, mean - low) > reach)
    kept, settled = groups.join(rows, "inner"), []
    for passes in count():
        summary = checkpoint(
            kept.groupBy(by).agg(
                lit(passes).alias("rounds"),
                F.count("*").alias("kept_rows"),
                F.max("_size").alias("_size"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                avg(value).alias("mean_value"),
                stddev_samp(value).alias("stddev_value"),
            )
        )
        settled.append(summary.where(~has_extremes))
        unsettled = LookupTable(summary.where(has_extremes), [by])
        if unsettled.is_empty:
            break
        survives = value.between(low, high) & (F.abs(value - mean) <= reach)
        kept = unsettled.join(rows, "inner").where(survives).select(by, "_size", value)
    removed = col("_size") - col("kept_rows")
    return (
        union_by_name(settled)
        .withColumn("removed_rows", removed)
        .select(by, *_SUMMARY_TYPES)
    )
