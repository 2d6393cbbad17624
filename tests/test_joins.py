"""Tests that skew-aware joins match standard joins and keep partitions balanced."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, create_map, lit, spark_partition_id, when

from lendloom.operators.joins import (
    LookupTable,
    join_as_of,
    join_entity,
    join_snapshots,
)
from lendloom.operators.skew import HotKeys
from lendloom.plans.silver import build_silver
from lendloom.session import ROWS_PER_TASK
from lendloom.sources.scratch import create_small_df
from lendloom.sources.tables import Bronze
from tests.support import assert_tables_equal, physical_plan, create_session_with_conf


def table(spark, value_col, key_counts):
    rows = [
        (key, f"{value_col}{n % 50}")
        for key, count in key_counts.items()
        for n in range(count)
    ]
    return create_small_df(spark, rows, f"k string, {value_col} string")


def get_max_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with auto-broadcast and AQE disabled so they cannot mask skew."""
    conf = {
        ROWS_PER_TASK: "500",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    return create_session_with_conf(spark, conf)


def test_snapshot_join_matches_chained_left_joins(either):
    key_counts = {"left": 90, "right": 1, "both": 30, "alone": 45, "calm": 2, None: 60}
    spine = table(either, "a", key_counts)
    second_df = table(
        either, "b", {"left": 2, "right": 80, "both": 25, "orphan": 70, None: 60}
    )
    third_df = table(either, "c", {"right": 21, "both": 3, "calm": 2})
    expected_df = spine.join(second_df, "k", "left").join(third_df, "k", "left")
    assert_tables_equal(
        join_snapshots(spine, [second_df, third_df], ["k"]), expected_df
    )


def test_empty_salt_bucket_does_not_add_unmatched_rows(strained):
    duplicates_df = create_small_df(
        strained, [("x", "same")] * 200, "k string, b string"
    ).coalesce(1)
    joined_df = join_snapshots(table(strained, "a", {"x": 1}), [duplicates_df], ["k"])
    assert [row.b for row in joined_df.collect()] == ["same"] * 200


def test_snapshot_join_reports_conflicting_column(spark):
    with pytest.raises(ValueError, match="'note'"):
        join_snapshots(
            table(spark, "note", {"x": 1}), [table(spark, "NOTE", {"x": 1})], ["k"]
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_joins_match_standard_join(either, how):
    df = table(either, "a", {"hot": 90, "missing": 50, "calm": 2, None: 60})
    lookup_df = table(either, "b", {"hot": 1, "calm": 1, "unused": 1, None: 1})
    assert_tables_equal(
        join_entity(df, lookup_df, "k", how), df.join(lookup_df, "k", how)
    )
    assert_tables_equal(
        LookupTable(lookup_df, ["k"]).join(df, how), df.join(lookup_df, "k", how)
    )


def test_lookup_is_broadcast_only_within_threshold(spark, strained):
    assert LookupTable(table(spark, "b", {"x": 1}), ["k"]).is_small
    large_lookup = LookupTable(table(strained, "b", {"x": 1}), ["k"])
    assert "BroadcastHashJoin" not in physical_plan(
        large_lookup.join(table(strained, "a", {"x": 1}))
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_snapshot_join_balances_skewed_spine(shuffling, hot_key):
    key = when(col("id") % 3 > 0, col("id").cast("string")).otherwise(hot_key)
    spine = shuffling.range(30_000).select(key.alias("k"), col("id").alias("a"))
    right_df = table(shuffling, "b", {"hot": 1})
    assert get_max_partition_share(spine.join(right_df, "k", "left")) > 0.33
    assert get_max_partition_share(join_snapshots(spine, [right_df], ["k"])) < 0.15


def test_snapshot_join_balances_skewed_right_side(shuffling):
    key = when(col("id") % 3 > 0, col("id").cast("string")).otherwise("0")
    right_df = shuffling.range(30_000).select(key.alias("k"), col("id").alias("b"))
    spine = right_df.select("k").distinct()
    assert get_max_partition_share(spine.join(right_df, "k", "left")) > 0.33
    assert get_max_partition_share(join_snapshots(spine, [right_df], ["k"])) < 0.15


def test_hot_key_rows_are_deduplicated_before_salting(strained):
    duplicates_df = create_small_df(
        strained, [("copied", "same")] * 300, "k string, b string"
    )
    distinct_df = table(strained, "b", {"varied": 50})
    sides = [table(strained, "a", {"copied": 1}), duplicates_df.union(distinct_df)]
    deduplicated_sides, remaining_hot_keys = HotKeys.find(sides, ["k"]).thin_out(sides)
    assert_tables_equal(deduplicated_sides[1], sides[1].distinct())
    assert remaining_hot_keys.split_sides == [1]
    assert [row[0] for row in remaining_hot_keys.table.collect()] == ["varied"]


@pytest.mark.parametrize("crowd", ["copies", "versions", "unkeyed"])
def test_silver_partitions_are_balanced_with_skewed_spine(shuffling, sample_dir, crowd):
    bronze = Bronze.read(shuffling, sample_dir)
    num_rows = bronze.attributes.count() // 2
    skewed_df = shuffling.range(num_rows, numPartitions=1).select(
        lit(None if crowd == "unkeyed" else "FLEET")
        .cast("string")
        .alias("customer_id"),
        lit("2024-01-01").alias("snapshot_date"),
        (lit(30) if crowd == "copies" else col("id")).cast("string").alias("age"),
        lit("Cook").alias("occupation"),
    )
    silver = build_silver(
        bronze._replace(attributes=bronze.attributes.union(skewed_df))
    )
    assert silver.count() == build_silver(bronze).count() + (
        1 if crowd == "copies" else num_rows
    )
    assert get_max_partition_share(silver) < 0.25


def test_salt_is_stable_under_floating_point_rounding(shuffling):
    df = shuffling.range(5_000).withColumns(
        {"k": lit("hot"), "tags": create_map("id", "id")}
    )
    hot_keys = HotKeys.find([df], ["k"])
    first_df, second_df = (
        hot_keys.spread(df.withColumn("total", lit(total)), 0).select(
            "id", *hot_keys.part_columns
        )
        for total in [0.1 + 0.2 + 0.3, 0.3 + 0.2 + 0.1]
    )
    assert first_df.select(*hot_keys.part_columns).distinct().count() > 1
    assert_tables_equal(first_df, second_df)


def test_uniform_distribution_has_no_hot_keys(shuffling):
    assert not HotKeys.find(
        [shuffling.range(30_000).select((col("id") % 500).alias("k"))], ["k"]
    )


def test_as_of_join_matches_brute_force_search(either):
    rng = random.Random(1)
    keys = ["hot"] * 8 + ["calm", "stateless", None]
    events = [(n, rng.choice(keys), rng.choice([None, *range(30)])) for n in range(200)]
    states = [
        (key, day, f"{key}{day}")
        for key in ["hot", "calm", None]
        for day in (5, 12, 29)
    ]

    def get_state_as_of(key, day):
        candidates = [
            s[1:]
            for s in states
            if key and day is not None and s[0] == key and s[1] <= day
        ]
        return max(candidates, default=(None, None))

    joined_df = join_as_of(
        create_small_df(either, events, "n int, k string, day int"),
        create_small_df(either, states, "k string, since int, state string"),
        "k",
        "day",
        "since",
    )
    assert sorted(map(tuple, joined_df.collect())) == [
        (*e, *get_state_as_of(*e[1:])) for e in events
    ]
