"""Hot key detection and salting for skewed shuffles.

Adaptive query execution (AQE) splits a skewed join only when both inputs come directly from a
shuffle, and never splits the right side of a left join. That excludes chained joins on the same
key and joins with an aggregate, so the joins here salt their hot keys explicitly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lendloom.operators.rows import quoted, union_by_name
from lendloom.session import (
    ROWS_PER_TASK,
    map_in_parallel,
    compute_num_splits,
    get_setting,
)
from lendloom.sources.scratch import create_small_df, stage

# A key outside the top 10,000 has less than 1/10,000 of the rows, which is no more than an
# average task handles on a large cluster. Such keys are joined without salting.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key with exactly one task's worth of rows.
_MIN_SAMPLE_HITS = 50


@dataclass(frozen=True)
class HotKeys:
    """Keys too large for one task, with the number of splits each needs on each side of a join.

    The key list affects only partitioning, never which rows are processed. It is capped at
    ``MAX_HOT_KEYS`` entries, so it is safe to broadcast. An empty instance is falsy.
    """

    keys: Sequence[str] = ()
    split_sides: Sequence[int] = ()
    table: DataFrame | None = None

    @classmethod
    def find(cls, dfs: Sequence[DataFrame], keys: Sequence[str]) -> HotKeys:
        """Detect hot keys from a small sample of the inputs' key columns, in a single job."""
        spark = dfs[0].sparkSession
        rows_per_task = get_setting(spark, ROWS_PER_TASK)
        hits_per_split = min(_MIN_SAMPLE_HITS, rows_per_task)
        key_exprs = [f"{quoted(key)} AS {quoted(_hot_key_column(key))}" for key in keys]
        keys_df = union_by_name(
            df.selectExpr(*key_exprs, f"{i} AS _side") for i, df in enumerate(dfs)
        )
        counts = [expr(f"count_if(_side = {side})") for side in range(len(dfs))]
        top_keys_df = (
            keys_df.sample(hits_per_split / rows_per_task, seed=0)
            .groupBy(*map(_hot_key_column, keys))
            .agg(array(*counts).alias("_per_side"))
            .filter(f"array_max(_per_side) > {hits_per_split}")
            .orderBy(array_max("_per_side").desc())
            .limit(MAX_HOT_KEYS)
        )

        @cache
        def estimate_splits(hits: int) -> int:
            return compute_num_splits(spark, hits / hits_per_split * rows_per_task)

        key_splits = [
            (*key, list(map(estimate_splits, hits)))
            for *key, hits in top_keys_df.collect()
        ]
        if not key_splits:
            return cls()
        split_sides = [
            side
            for side in range(len(dfs))
            if any(splits[side] > 1 for *_, splits in key_splits)
        ]
        size_cols = [
            col("_per_side")[side].cast("int").alias(_parts(side))
            for side in split_sides
        ]
        hot_keys_df = create_small_df(spark, key_splits, top_keys_df.schema).select(
            *map(_hot_key_column, keys), *size_cols
        )
        return cls(keys, split_sides, hot_keys_df)

    def __bool__(self) -> bool:
        return self.table is not None

    @property
    def part_columns(self) -> list[str]:
        """Salt columns added by ``spread``, to be included in the join key."""
        return [f"_part_{side}" for side in self.split_sides]

    @property
    def size_columns(self) -> dict[int, str]:
        """Name of the split count column for each split side. The count is null for non-hot keys."""
        return {side: _parts(side) for side in self.split_sides}

    def of_side(self, side: int) -> HotKeys:
        """Return the keys that are hot on ``side``, for a join with that side as its first input."""
        if side not in self.split_sides:
            return HotKeys()
        num_splits = col(_parts(side))
        hot_keys_df = self.table.filter(num_splits > 1).select(
            *map(_hot_key_column, self.keys), num_splits.alias(_parts(0))
        )
        return HotKeys(self.keys, [0], hot_keys_df)

    def without_nulls(self) -> HotKeys:
        """Drop hot keys with a null in any key column, for joins where null keys never match."""
        non_null_df = (
            self.table.dropna(subset=list(map(_hot_key_column, self.keys)))
            if self
            else None
        )
        if non_null_df is None or non_null_df.isEmpty():
            return HotKeys()
        return HotKeys(self.keys, self.split_sides, non_null_df)

    def thin_out(self, dfs: Sequence[DataFrame]) -> tuple[list[DataFrame], HotKeys]:
        """Deduplicate hot-key rows, returning the new DataFrames and the keys that are still hot.

        Shuffling by key alone would send all duplicates to one task. Instead, each task
        deduplicates locally first, and the remaining rows are shuffled on all columns.
        """
        if not self:
            return list(dfs), self
        keys_by_side = [self.of_side(side) for side in range(len(dfs))]

        def dedupe_hot_rows(side: int) -> DataFrame:
            if not keys_by_side[side]:
                return dfs[side].limit(0)
            return stage(keys_by_side[side]._match(dfs[side], "left_semi").distinct())

        hot_dfs = map_in_parallel(dfs[0].sparkSession, dedupe_hot_rows, range(len(dfs)))
        deduped_dfs = [
            hot_keys._match(df, "left_anti").union(hot_df) if hot_keys else df
            for hot_keys, df, hot_df in zip(keys_by_side, dfs, hot_dfs)
        ]
        return deduped_dfs, HotKeys.find(hot_dfs, self.keys)

    def spread(self, df: DataFrame, side: int, keep_sizes: bool = False) -> DataFrame:
        """Salt hot-key rows across this side's splits and replicate them across the other sides'.

        Every combination of one row per side is then joined in exactly one task. A ``side`` index
        beyond the sampled inputs denotes a table with few rows per key, which is only replicated.
        """
        if not self:
            return df
        salted_df = self._match(df, "left")
        for split_side, salt_col in zip(self.split_sides, self.part_columns):
            num_splits = col(_parts(split_side))
            if split_side == side:
                salt = when(
                    num_splits > 1, pmod(_salt(df), num_splits).cast("int")
                ).otherwise(0)
            else:
                salt = explode(sequence(lit(0), coalesce(num_splits, lit(1)) - 1))
            salted_df = salted_df.withColumn(salt_col, salt)
        salted_df = salted_df.drop(*map(_hot_key_column, self.keys))
        return salted_df if keep_sizes else salted_df.drop(*self.size_columns.values())

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = [
            col(key).eqNullSafe(col(_hot_key_column(key))) for key in self.keys
        ]
        return df.join(broadcast(self.table), join_condition, how)


def _salt(df: DataFrame) -> Column:
    """Return a per-row hash for salting that is deterministic across task retries.

    The input partition ID separates identical rows. Floating-point columns are excluded because
    the low bits of a sum depend on the order of addition, and maps because Spark cannot hash them.
    """
    hash_cols = [
        name for name, dtype in df.dtypes if not re.search("double|float|map", dtype)
    ]
    return xxhash64(spark_partition_id(), *map(quoted, hash_cols))


def _hot_key_column(key: str) -> str:
    return f"_hot_{key}"


def _parts(side: int) -> str:
    return f"_parts_{side}"
