"""Test edge cases of the column functions with ANSI mode on and off. All data is synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform, when

from lendloom.functions import cleaning, csv_text, dates, features, parsing
from lendloom.plans.cleaning import OCCUPATION_PLACEHOLDER, loan_type_category
from tests.support import evaluate_expression


def assert_maps(spark, expression, cases, dtype="string"):
    assert evaluate_expression(spark, expression, list(cases), dtype) == list(
        cases.values()
    )


def test_parse_date_requires_valid_date_in_exact_format(either):
    invalid = [
        "2023-02-30",
        "2023-1-5",
        "1/5/23",
        "2023-01-05 10:00:00",
        " 2023-01-05",
        "2023-01-05\n",
        "2023-01-1T",
        "0000-01-01",
        "２０２３-01-05",
        "",
        None,
    ]
    valid = {"2024-02-29": date(2024, 2, 29), "1500-01-01": date(1500, 1, 1)}
    assert_maps(either, parsing.parse_date("x"), valid | dict.fromkeys(invalid))


def test_parse_date_with_custom_format_or_non_string_input(either):
    day = date(2023, 1, 5)
    assert_maps(
        either,
        parsing.parse_date("x", "d/M/yyyy"),
        {"5/1/2023": day, "30/2/2023": None},
    )
    assert_maps(either, parsing.parse_date("x", "d/M/yyyy"), {day: day}, "date")
    assert_maps(either, parsing.parse_date("x"), {20230105: None}, "int")


def test_cast_int_from_string(either):
    valid = {
        "23": 23,
        " 7\t": 7,
        "11.77": 11,
        "-2.9": -2,
        ".5": 0,
        "-.5": 0,
        "+4": 4,
        "7.": 7,
        "2.99999999999999999999": 2,
        "-2147483648.9": -(2**31),
        "007": 7,
    }
    invalid = [
        "23_",
        "_",
        "",
        ".",
        "-",
        "1e3",
        "1_000",
        "1.2.3",
        "2147483648",
        "NaN",
        " 7",
    ]
    assert_maps(either, parsing.cast_int("x"), valid | dict.fromkeys(invalid))


def test_cast_int_from_double(either):
    cases = {
        2.9: 2,
        -2.9: -2,
        1e8: 10**8,
        5e9: None,
        math.nan: None,
        math.inf: None,
        None: None,
    }
    assert_maps(either, parsing.cast_int("x"), cases, "double")


def test_cast_double_from_string(either):
    valid = {
        "1e3": 1000.0,
        " -.5 ": -0.5,
        "5.": 5.0,
        "iNf": math.inf,
        "-Infinity": -math.inf,
    }
    invalid = [
        "23_",
        "1_000",
        "__10000__",
        "",
        "1d",
        "1f",
        "0x10",
        "1,200",
        "e3",
        "1e",
        None,
    ]
    assert_maps(either, parsing.cast_double("x"), valid | dict.fromkeys(invalid))
    nan_results = evaluate_expression(
        either, parsing.cast_double("x"), ["NaN", "nan"], "string"
    )
    assert all(map(math.isnan, nan_results))


def test_non_finite_values_become_null(either):
    doubles = [1.5, math.inf, -math.inf, math.nan, None]
    assert evaluate_expression(either, parsing.finite("x"), doubles, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(either, parsing.finite("x"), [-(2**31)], "int") == [
        -(2**31)
    ]


def test_duration_requires_years_and_months(either):
    valid = {
        "2 Years and 6 Months": 2.5,
        "6Months 2Years": 2.5,
        "1 Years 9 Years 3 Months": 1.25,
    }
    invalid = ["7 Years", "1 Year and 2 Months", "2 years and 6 months", "", None]
    assert_maps(either, parsing.duration_years("x"), valid | dict.fromkeys(invalid))


def test_placeholders_become_null(either):
    occupations = {
        "_": None,
        "____": None,
        "a_b": "a_b",
        "": "",
        "__\n": "__\n",
        None: None,
    }
    assert_maps(
        either, cleaning.null_if_matches("x", OCCUPATION_PLACEHOLDER), occupations
    )
    assert_maps(
        either, cleaning.null_if_in("x", ["_", ""]), {"_": None, "": None, "__": "__"}
    )


def test_loan_type_categories(either):
    cases = {
        None: "Unknown",
        "Not Specified": "Unknown",
        "not specified": "Not Specified",
        "Not Specified, and Auto Loan": "Multiple",
        "A and B": "Multiple",
        "A AND B": "A And B",
        "Credit-Builder  LOAN": "Credit-builder  Loan",
        "": "",
    }
    assert_maps(either, loan_type_category("x"), cases)


def test_clip_lower_preserves_null(either):
    assert_maps(either, cleaning.clip_lower("x", 0), {-1: 0, 3: 3, None: None}, "int")


def test_flags_are_never_null(either):
    assert_maps(either, features.missing_flag("x"), {-1: 1, 0: 0, None: 0}, "int")
    assert_maps(either, features.positive_flag("x"), {1: 1, 0: 0, None: 0}, "int")
    assert_maps(either, features.above_flag("x", 2), {3: 1, 2: 0, None: 0}, "int")
    assert_maps(either, features.above_flag("x", None), {3: 0}, "int")
    assert_maps(
        either, features.all_zero_flag(["x", -col("x")]), {0: 1, 5: 0, None: 0}, "int"
    )


def test_sums_do_not_overflow(either):
    assert_maps(either, features.row_sum(["x", "x"]), {2**31 - 1: 2**32 - 2}, "int")


def test_smoothed_ratio_handles_zero_denominator(either):
    assert evaluate_expression(
        either, features.smoothed_ratio(lit(2), "x"), [0.0], "double"
    ) == [2 / 1e-9]
    assert_maps(
        either, features.smoothed_ratio(lit(2), "x", 0), {0.0: None, 4.0: 0.5}, "double"
    )


def test_buckets_are_closed_on_the_right(either):
    cases = {1.0: 0, 1.5: 2, 2.0: 2, 2.5: 3, None: 3}
    assert_maps(either, features.bucket_by_edges("x", [1.0, 1.0, 2.0]), cases, "double")
    assert_maps(either, features.bucket_by_edges("x", [None] * 3), {1.0: 3}, "double")


def test_iso_week_and_utc_date(either):
    assert_maps(
        either,
        dates.iso_week("x"),
        {date(2023, 1, 1): 52, date(2024, 12, 30): 1},
        "date",
    )
    cases = {
        datetime(2024, 3, 1, 23, 59, 59, tzinfo=timezone.utc): date(2024, 3, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=timezone.utc): date(
            1969, 12, 31
        ),
    }
    assert_maps(either, dates.utc_date("x"), cases, "timestamp")


@pytest.mark.parametrize(
    "line", ['a,b"c', '"a"b,c', 'a,"b', 'a,"b\\"', '"a""b"', ' "a",b']
)
def test_detects_invalid_quoting(spark, line):
    assert evaluate_expression(
        spark, csv_text.has_valid_quoting("x"), [line], "string"
    ) == [False]


def test_long_quoted_field_is_not_truncated(spark):
    value = 'ab,"\\' * 40_000
    line = 'k,"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
    values = transform(csv_text.split_raw_fields("x"), csv_text.unquote)
    fields = when(csv_text.has_valid_quoting("x"), values)
    assert evaluate_expression(spark, fields, [line], "string") == [["k", value]]


@settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    database=None,
)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=5), min_size=1, max_size=4), min_size=30
    )
)
def test_csv_fields_round_trip(spark, records):
    def serialize_field(value: str) -> str:
        escaped = value.replace("\\", "\\\\").replace('"', '\\"')
        return f'"{escaped}"' if "," in value or '"' in value else value

    lines = [",".join(map(serialize_field, record)) for record in records]
    fields = transform(csv_text.split_raw_fields("x"), csv_text.unquote)
    expected = [[value or None for value in record] for record in records]
    assert evaluate_expression(spark, fields, lines, "string") == expected
