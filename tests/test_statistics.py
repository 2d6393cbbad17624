"""Test quantiles, ranks, vocabularies and moments against brute-force and Spark ML results."""

from __future__ import annotations

import math
import random
import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql.functions import col, desc, exp, lit, randn, spark_partition_id

from lendloom.features.jobs import expanding_quantiles
from lendloom.operators.aggregates import coalesce_for_sketching
from lendloom.operators.categories import (
    encode_categories,
    fit_categories,
    find_new_categories,
)
from lendloom.operators.clipping import sigma_clip
from lendloom.operators.effects import TargetEncoder
from lendloom.operators.expanding import quantiles_to_date
from lendloom.operators.moments import PairwiseMoments
from lendloom.operators.narrowing import find_exact_quantiles
from lendloom.operators.ordering import running_total
from lendloom.operators.quantiles import (
    fit_quantiles,
    impute_median,
    quantile_by_group,
    quantiles,
)
from lendloom.operators.regression import fit_logistic
from lendloom.plans.jobs import fitted_quantiles
from lendloom.reports.jobs import approx_active_borrowers
from lendloom.sources.scratch import create_small_df
from tests.support import assert_tables_equal


def make_numeric_df(spark, values, data_type="double"):
    return create_small_df(spark, [[value] for value in values], f"x {data_type}")


def exact_quantile(sorted_values, percent):
    return sorted_values[-(-len(sorted_values) * percent // 100) - 1]


def assert_near_rank(actual, count, values, percent):
    sorted_values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    assert count == len(sorted_values)
    if not sorted_values:
        assert actual is None
        return
    min_rank = bisect_left(sorted_values, actual) + 1
    max_rank = bisect_right(sorted_values, actual)
    assert min_rank <= max_rank
    assert max_rank >= math.floor((percent / 100 - 0.001) * count)
    assert min_rank <= math.ceil((percent / 100 + 0.001) * count)


@pytest.mark.parametrize("exact", [True, False])
def test_quantiles_return_input_values_and_ignore_null_and_nan(either, exact):
    df = make_numeric_df(either, [*range(1, 11), None, math.nan])
    assert quantiles(df, "x", [25, 50, 75, 90], exact) == [3, 5, 8, 9]
    assert quantiles(make_numeric_df(either, [None, math.nan]), "x", [50], exact) == [
        None
    ]


def test_quantiles_reject_out_of_range_percent(spark):
    with pytest.raises(ValueError, match="percent"):
        quantiles(make_numeric_df(spark, [1.0]), "x", [0])


def test_exact_quantiles_handle_clustered_and_extreme_values(either):
    rng = random.Random(4)
    max_float = sys.float_info.max
    columns = {
        "spread": [
            rng.gauss(0, 1) * 10 ** rng.randrange(-300, 300) for _ in range(2_000)
        ],
        "neighbours": [1 + n * sys.float_info.epsilon for n in range(3_000)] + [1.0002],
        "largest": [
            sign * max_float * (1 - n * 1e-6) for n in range(50) for sign in (1, -1)
        ],
        "smallest": [n * 5e-324 for n in range(-3_000, 3_000)],
        "lumpy": [0.0] * 40
        + [-0.0] * 40
        + [-math.inf] * 10
        + [math.inf] * 20
        + [math.nan] * 9,
        "single": [4.0],
    }
    rows = [
        (name, x, n % 3 + 1)
        for name, xs in columns.items()
        for n, x in enumerate([*xs, None])
    ]
    df = create_small_df(either, rows, "column_name string, value double, copies int")
    percents = [1, 10, 50, 75, 90, 100]
    actual = find_exact_quantiles(
        df, dict.fromkeys([*columns, "absent"], percents), col("copies")
    )
    assert len(actual) == len(columns) * len(percents)
    for (name, percent), (value, count) in actual.items():
        sorted_values = np.sort(
            [x for n, x in enumerate(columns[name]) for _ in range(n % 3 + 1)]
        )
        assert count == len(sorted_values)
        np.testing.assert_equal(
            value + 0.0, exact_quantile(sorted_values, percent) + 0.0
        )


@pytest.mark.parametrize("percent", [1, 10, 50, 100])
def test_exact_quantiles_per_group(either, percent):
    rng = random.Random(2)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(300)],
        "lumpy": [0.0] * 100 + [-0.0] * 50 + [math.inf, -math.inf, 1e-300],
        None: [4.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    result_df = quantile_by_group(
        create_small_df(either, rows, "g string, x double"), ["g"], "x", percent
    )
    assert {
        row.g: (row.quantile_value, row.value_count) for row in result_df.collect()
    } == {
        name: (exact_quantile(sorted(values), percent), len(values))
        for name, values in groups.items()
    }


def test_approximate_quantiles_stay_within_rank_error(spark):
    df = spark.range(0, 200_000, numPartitions=13).select(
        (exp(randn(1) * 3)).alias("x")
    )
    fitted = fit_quantiles(df, {"x": [25, 50, 75, 90]}).fitted
    values = df.toArrow()["x"].to_pylist()
    for (_, percent), (actual, count) in fitted.items():
        assert_near_rank(actual, count, values, percent)


def test_coalesce_for_sketching_limits_partition_count(spark):
    partition_ids_df = coalesce_for_sketching(
        spark.range(5_000, numPartitions=500)
    ).select(spark_partition_id())
    assert (
        1
        < partition_ids_df.distinct().count()
        <= max(8, spark.sparkContext.defaultParallelism)
    )


def test_quantiles_to_date_stay_within_rank_error(spark):
    rng = random.Random(3)
    period_sizes = {1: 0, 2: 3, 3: 30_000, 5: 0, 6: 700, 9: 20_000}
    rows = [
        (period, value)
        for period, size in period_sizes.items()
        for value in [None, math.nan, *(rng.gauss(period, 1) for _ in range(size))]
    ]
    df = create_small_df(spark, rows, "p int, x double")
    actual = quantiles_to_date(df, "p", {"x": [25, 90]}).collect()
    assert sorted((row.p, row.pct) for row in actual) == list(
        product(period_sizes, [25, 90])
    )
    for row in actual:
        values_to_date = [value for period, value in rows if period <= row.p]
        assert_near_rank(row.quantile_value, row.value_count, values_to_date, row.pct)


def test_missing_values_lower_imputed_median_unless_known_only(spark):
    ages_df = make_numeric_df(spark, [30, -1, -500, 50, 60], "int")
    for known_only, median in [(False, 30.0), (True, 50.0)]:
        imputed_df = impute_median(ages_df, "x", "y", known_only=known_only)
        assert dict(imputed_df.collect()) == {
            30: 30,
            -1: median,
            -500: median,
            50: 50,
            60: 60,
        }


def test_running_totals(either):
    group_sizes = {"a": 150, "b": 1, None: 30}
    rows = [
        (group, n, n % 7) for group, size in group_sizes.items() for n in range(size)
    ]
    df = create_small_df(either, rows, "g string, n int, w int")
    totals, expected = defaultdict(int), set()
    for group, n, weight in sorted(rows, key=lambda row: -row[1]):
        group_total = sum(w for g, _, w in rows if g == group)
        expected.add(
            (group, n, weight, totals[group], totals[group] + weight, group_total)
        )
        totals[group] += weight
    result_df = running_total(df, ["g"], [desc("n")], col("w"))
    columns = ["g", "n", "w", "total_before", "total_through", "group_total"]
    assert set(map(tuple, result_df.select(columns).collect())) == expected


@pytest.mark.parametrize(
    "values, kind",
    [([*"bbaaZZc", "", None, None, None], "string"), ([2, 10, 3, 3, None], "int")],
)
def test_category_codes_match_string_indexer(either, values, kind):
    df = make_numeric_df(either, values, kind)
    indexer = StringIndexer(inputCol="x", outputCol="x_idx", handleInvalid="keep").fit(
        df
    )
    encoded_df = encode_categories(df, fit_categories(df, ["x"]), ["x"])
    assert_tables_equal(encoded_df, indexer.transform(df))


def test_category_metadata_matches_string_indexer(spark):
    df = make_numeric_df(spark, [*"bbac", None], "string")
    indexer = StringIndexer(inputCol="x", outputCol="x_idx", handleInvalid="keep").fit(
        df
    )
    encoded_df = encode_categories(df, fit_categories(df, ["x"]), ["x"])
    assert (
        encoded_df.schema["x_idx"].metadata
        == indexer.transform(df).schema["x_idx"].metadata
    )


def test_encodes_high_cardinality_and_long_categories_without_truncation(spark, either):
    many_labels = [f"c{n:03}" for n in range(300)]
    long_labels = ["x" * 5_000 + suffix for suffix in "ab"]
    for *others, most_frequent in [
        many_labels,
        long_labels,
        ['"', "\\", "\n", "\U0001f600", "{"],
    ]:
        df = make_numeric_df(
            either, [*others, most_frequent, most_frequent, None], "string"
        )
        encoded_df = encode_categories(df, fit_categories(df, ["x"]), ["x"])
        expected_labels = [most_frequent, *sorted(others), None]
        assert dict(encoded_df.collect()) == {
            value: code for code, value in enumerate(expected_labels)
        }
        ml_attr = encoded_df.schema["x_idx"].metadata["ml_attr"]
        if either is spark:
            assert ml_attr["vals"] == [*expected_labels[:-1], "__unknown"]
        else:
            assert ml_attr["num_vals"] == len(expected_labels)


def test_extending_vocabulary_preserves_existing_codes(either):
    fitted_df = fit_categories(make_numeric_df(either, "aab", "string"), ["x"])
    vocabulary_df = fitted_df.withColumn("is_new", lit(False))
    for batch in ["addcd", "eeeec", "ea"]:
        new_categories_df = find_new_categories(
            vocabulary_df, make_numeric_df(either, batch, "string"), ["x"]
        )
        vocabulary_df = vocabulary_df.unionByName(new_categories_df)
    encoded_df = encode_categories(
        make_numeric_df(either, [*"abcde?", None], "string"), vocabulary_df, ["x"]
    )
    assert dict(encoded_df.collect()) == {
        "a": 0,
        "b": 1,
        None: 2,
        "?": 2,
        "d": 3,
        "c": 4,
        "e": 5,
    }


@pytest.mark.parametrize("size", [60, 600])
def test_sigma_clip_iterates_until_convergence(either, size):
    inliers = [10.0 + n % 3 for n in range(size)]
    groups = {
        "tiered": [*inliers, 1e3, 1e6, 1e9],
        "equal": [0.1] * size,
        "single": [5.0],
    }
    rows = [(group, x) for group, xs in groups.items() for x in xs]
    stats_df = sigma_clip(create_small_df(either, rows, "g string, x double"), "g", "x")
    actual = {row.g: tuple(row)[1:] for row in stats_df.collect()}
    assert actual["tiered"] == pytest.approx(
        (3, size, 3, 10, 12, 11, np.std(inliers, ddof=1))
    )
    assert actual["equal"] == pytest.approx((0, size, 0, 0.1, 0.1, 0.1, 0))
    assert actual["single"] == (0, 1, 0, 5, 5, 5, None)


def test_logistic_weights_match_spark_ml(spark):
    rng = np.random.default_rng(5)
    features = rng.normal(size=(2_000, 3)) * [1, 30, 0] + [0, 100, 7]
    labels = rng.random(2_000) < 1 / (1 + np.exp(4 - features @ [1, 0.03, 0]))
    rows = np.column_stack([labels, features]).tolist()
    train_df = create_small_df(
        spark, rows, "label double, a double, b double, constant double"
    )
    assembler = VectorAssembler(inputCols=train_df.columns[1:], outputCol="features")
    estimator = LogisticRegression(regParam=0.02, standardization=False, tol=1e-12)
    reference_model = estimator.fit(assembler.transform(train_df))

    model = fit_logistic(train_df, ridge=0.01)
    assert (model.rows, model.positives) == (2_000, labels.sum())
    assert model.means == pytest.approx(features.mean(axis=0))
    assert [model.intercept, *model.weights] == pytest.approx(
        [reference_model.intercept, *reference_model.coefficients], abs=1e-5
    )


def test_target_encoder_covers_all_categories_and_encodes_out_of_fold(either):
    rows = [(f"u{n}", "common", 0.0) for n in range(60)]
    rows += [("u60", "rare", 1.0), ("u61", None, 1.0)]
    train_df = create_small_df(either, rows, "unit string, c string, y double")
    encoder = TargetEncoder.fit(train_df, ["c"], [col("y")], "unit")
    mean = 2 / 62
    test_df = make_numeric_df(
        either, ["common", "rare", None, "unseen", ""], "string"
    ).toDF("c")
    actual = {c: effect for c, (effect,) in encoder.add_to(test_df).collect()}
    rare_effect = (1 - mean) / 21
    expected = {
        "common": -60 * mean / 80,
        "rare": rare_effect,
        None: rare_effect,
        "unseen": 0,
        "": 0,
    }
    assert actual == pytest.approx(expected)
    out_of_fold = {
        row.unit: row.c_effect for row in encoder.add_to(train_df, "unit").collect()
    }
    assert out_of_fold["u60"] == out_of_fold["u61"] == [0] and out_of_fold["u0"][0] < 0


def test_moments_stay_exact_at_int32_limit(spark):
    max_int = 2**31 - 1
    rows = [
        (max_int - n % 2, -max_int + n % 2, max_int, None if n else 1)
        for n in range(5_000)
    ]
    moments = PairwiseMoments.of(
        create_small_df(spark, rows, "a int, b int, c int, d int"), list("abcd")
    )
    assert [moments.correlation(0, col_index) for col_index in (1, 2, 3)] == [
        -1,
        None,
        None,
    ]
    assert moments.covariance()[0, 0] == pytest.approx(0.25 * 5_000 / 4_999, rel=1e-15)
