"""Skew-tolerant joins that keep partitions balanced by salting hot keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    octet_length,
    struct,
    to_json,
)

from lendloom.operators.rows import select_features, union_by_name, with_all
from lendloom.operators.skew import HotKeys
from lendloom.session import BROADCAST_BYTES, get_setting
from lendloom.sources.scratch import checkpoint


def join_snapshots(
    spine: DataFrame,
    others: Sequence[DataFrame],
    keys: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join tables to a spine on the same keys, so that all joins share one partitioning.

    Duplicate keys fan out, and null keys never match. Hot keys are detected unless ``hot`` is
    given; any table not included in that detection must have few rows per key.
    """
    validate_no_shared_columns([spine, *others], keys)
    others = [with_all(other, keys) for other in others]
    hot = HotKeys.find([spine, *others], keys) if hot is None else hot
    tables = [spine, *others]
    return join_salted(
        [hot.spread(df, i, i == 0) for i, df in enumerate(tables)], keys, hot
    )


def join_salted(
    tables: Sequence[DataFrame], keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Left-join tables already salted by ``hot``. The first must retain its salt count columns."""
    joined, *others = tables
    for side, df in enumerate(others, start=1):
        salt_count_col = hot.size_columns.get(side)
        df = df.withColumn("_matched", lit(True)) if salt_count_col else df
        joined = joined.join(df, [*keys, *hot.part_columns], "left")
        if salt_count_col:
            # A key is only salted on a side where it has rows, so an empty salt bucket must not
            # produce an unmatched row.
            is_unsalted = coalesce(salt_count_col, lit(1)) == 1
            joined = joined.filter(is_unsalted | col("_matched")).drop("_matched")
    return joined.drop(*hot.part_columns, *hot.size_columns.values())


def join_entity(
    df: DataFrame,
    other: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` many-to-one to ``other``, which must have one row per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Detecting hot keys scans
    ``df``; if that is expensive, pass the hot keys of the stored table it is derived from.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hot = HotKeys.find([df], keys) if hot is None else hot
    joined = hot.spread(df, 0).join(
        hot.spread(other, 1), [*keys, *hot.part_columns], how
    )
    return _select_left_columns_first(joined.drop(*hot.part_columns), df)


class LookupTable:
    """A table with one row per key that is usually, but not always, small enough to broadcast.

    The table is checkpointed and its size estimated once. It is broadcast if it fits the session's
    broadcast limit; otherwise joins fall back to a shuffle join with hot keys salted.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = checkpoint(table)
        size_bytes = self.table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[
            0
        ]
        self.is_empty = size_bytes is None
        self.is_small = (size_bytes or 0) <= get_setting(
            table.sparkSession, BROADCAST_BYTES
        )

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the table to ``df`` with the same semantics as ``join_entity``."""
        if self.is_small:
            return _select_left_columns_first(
                df.join(broadcast(self.table), self.keys, how), df
            )
        return join_entity(df, self.table, self.keys, how)

    def part(self, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Return a lookup over a subset of this table's rows and columns, reusing its size estimate."""
        subset = copy(self)
        subset.table, subset.keys = table, list(keys)
        return subset

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows whose key is in the table."""
        return self.join(df, "left_semi")


def join_as_of(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_date_col: str,
    state_date_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each event to its key's latest state on or before the event date, or nulls if none.

    ``states`` must have one row per key and date. The tables are unioned and the state is
    forward-filled per key, which avoids a range join. Hot keys are salted across several window
    partitions.
    """
    validate_no_shared_columns([events, states], [key])
    hot = HotKeys.find([events], [key]) if hot is None else hot
    state_cols = [name for name in states.columns if name != key]
    packed_states = with_all(states, [key, state_date_col]).select(
        key, col(state_date_col).alias("_date"), struct(*state_cols).alias("_state")
    )
    timeline = union_by_name(
        [
            hot.spread(events.withColumn("_date", col(event_date_col)), 0),
            hot.spread(packed_states, 1),
        ]
    ).withColumn("_is_event", col("_state").isNull())
    fill_window = (
        Window.partitionBy(key, *hot.part_columns)
        .orderBy("_date", "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_state", last("_state", ignorenulls=True).over(fill_window)
        )
        .filter("_is_event")
        .select(*events.columns, "_state.*")
    )


def validate_no_shared_columns(
    tables: Sequence[DataFrame], keys: Sequence[str]
) -> None:
    """Raise ``ValueError`` if the tables share any column name other than the join keys."""
    name_counts = Counter(name.lower() for table in tables for name in table.columns)
    shared = {name for name, count in name_counts.items() if count > 1} - {
        key.lower() for key in keys
    }
    if shared:
        raise ValueError(
            f"The columns {sorted(shared)} occur in more than one joined table."
        )


def _select_left_columns_first(joined: DataFrame, left: DataFrame) -> DataFrame:
    right_columns = joined.columns[len(left.columns) :]
    return select_features(joined, [*left.columns, *right_columns])
