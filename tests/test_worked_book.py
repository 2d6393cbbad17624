"""Test quality checks, features and reports against hand-calculated results on synthetic data."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import pytest

from lendloom.catalog import get_all_jobs
from lendloom.layouts import ATTRIBUTES_SCHEMA, KEY_COLS, LOANS_SCHEMA
from lendloom.session import map_in_parallel
from tests.support import write_tables

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))


def posted(month: int, day: int) -> datetime:
    return datetime(2024, month, day, tzinfo=timezone.utc)


def table(columns, *rows):
    return [
        dict(zip(columns, (customer_id, str(day), *values)))
        for customer_id, day, *values in rows
    ]


SAMPLE_TABLES = {
    "customer_attributes": table(
        ATTRIBUTES_SCHEMA,
        ("A", JAN, "30", "Cook"),
        ("A", JAN, "30", "Cook"),
        ("A", FEB, "31_", "____"),
        ("A", APR, "31", "Chef"),
        ("B", JAN, "50", "Cook"),
        ("B", JAN, "51", "Cook"),
        (None, FEB, "-5", None),
    ),
    "customer_financials": table(
        [
            *KEY_COLS,
            "annual_income",
            "outstanding_debt",
            "credit_utilization_ratio",
            "credit_mix",
        ]
        + ["type_of_loan", "credit_history_age"],
        (
            "A",
            JAN,
            "1000",
            "100",
            20.0,
            "Good",
            "Auto Loan, and home loan",
            "2 Years and 0 Months",
        ),
        ("A", APR, "2000_", "400", 50.0, "Bad", "auto loan", "4 Years and 0 Months"),
        (
            "B",
            JAN,
            "4000",
            "1000",
            30.0,
            "Good",
            "Not Specified",
            "6 Years and 0 Months",
        ),
        ("a ", JAN, "500"),
    ),
    "clickstream": table(
        [*KEY_COLS, "fe_1"], ("A", JAN, 4), ("A", FEB, 0), ("A", APR, 10)
    ),
    "loan_daily": table(
        LOANS_SCHEMA,
        ("A", JAN, 1, 100.0, 0.0, 100.0, posted(1, 1)),
        ("A", JAN, 1, 100.0, 0.0, 100.0, posted(1, 5)),
        ("A", FEB, 1, 100.0, 10.0, 90.0, posted(2, 1)),
        ("A", MAR, 1, 100.0, 20.0, 80.0, posted(4, 2)),
        ("A", APR, 1, 100.0, 0.0, 50.0, None),
        ("B", FEB, 2, 200.0, 0.0, 200.0, posted(1, 31)),
        (None, APR, 2, 250.0, 30.0, -1.0, None),
        (None, APR, 3, 10.0, 0.0, 10.0, None),
    ),
    "default_labels": [
        {"customer_id": "A", "snapshot_date": day, "defaulted": int(day == APR)}
        for day in (JAN, FEB, APR)
    ],
}

EXPECTED_INFORMATION_VALUE = 2 * (1 / 5 - 3 / 7) * math.log(7 / 15) + (
    3 / 5 - 1 / 7
) * math.log(21 / 5)

EXPECTED_ROWS = {
    "customer_id_variants": [("customer_financials", "a ", "A", 1)],
    "loan_history_faults": [(2, 2, False, True, 1, 1, 1)],
    "loan_outcomes": [
        (1, "A", JAN, MAR, FEB, 1),
        (2, "B", FEB, APR, APR, 1),
        (3, None, APR, date(2024, 6, 1), None, None),
    ],
    "repaired_financials": [
        ("A", JAN, 1000),
        ("A", APR, 2000),
        ("B", JAN, 4000),
        ("a ", JAN, 500),
    ],
    "unseen_category_rates": [
        ("credit_mix", FEB, 2, 2, 0, 0, 0),
        ("credit_mix", APR, 1, 0, 1, 1, 1),
    ],
    "feature_information_value": [("session_sum", 3, 0, 1, EXPECTED_INFORMATION_VALUE)],
    "default_rate_by_decile": [
        ("session_sum", 1, 0, 0, 1, 0, 0),
        ("session_sum", 4, 4, 4, 1, 0, 0),
        ("session_sum", 7, 10, 10, 1, 1, 1),
    ],
    "cast_loss_report": [
        ("customer_attributes", "age", 7, 0, 1, 1, "31_"),
        ("customer_financials", "annual_income", 4, 0, 1, 1, "2000_"),
    ],
    "silver_column_profile": [
        ("annual_income", 4, 2, 1, 0, 3, 0, 4000, 2250, 4_250_000**0.5)
    ],
    "snapshot_key_conflicts": [("B", JAN, 2, 1, 0, 2)],
    "orphan_snapshots": [
        ("customer_financials", "a ", JAN, 1, False),
        ("loan_daily", "A", MAR, 1, True),
        ("loan_daily", "B", FEB, 1, True),
    ],
    "join_coverage_by_date": [
        (JAN, 2, 2, 1, 1, 1, 0),
        (FEB, 1, 0, 1, 1, 0, 0),
        (APR, 1, 1, 1, 1, 1, 0),
    ],
    "layer_reconciliation": [
        ("clickstream", 3, 0, 0, 0, 3, 3),
        ("customer_attributes", 7, 1, 1, 0, 5, 6),
        ("customer_financials", 4, 0, 0, 1, 3, 4),
        ("loan_daily", 8, 0, 2, 2, 4, 3),
    ],
    "repeated_loan_rows_impact": [("A", JAN, 2, 1, 100, 0)],
    "late_loan_rows": [
        (JAN, 2, 0, 0, 1, 0, 4, 4),
        (FEB, 2, 0, 1, 0, -1, 0, 0),
        (MAR, 1, 0, 0, 1, 32, 32, 32),
        (APR, 3, 3, 0, 0, None, None, None),
    ],
    "heavy_customers": [("A", 5, 6), ("B", 1, 6)],
    "calendar_features": [
        ("A", JAN, 1, 1, 0),
        ("A", FEB, 2, 5, 31),
        ("A", APR, 4, 14, 91),
        ("B", JAN, 1, 1, -31),
    ],
    "loan_burden": [
        (None, FEB, None, None, 0, 0, None),
        ("A", JAN, 0.1, 0.2, 1, 0, 0),
        ("A", FEB, None, None, 1, 1, 31),
        ("A", APR, None, None, 1, 0, 91),
        *[("B", JAN, 0.25, None, 0, 0, -31)] * 2,
    ],
    "credit_history_buckets": [
        (None, FEB, None, 3),
        ("A", JAN, 2, 0),
        ("A", FEB, None, 3),
        ("A", APR, 4, 1),
        *[("B", JAN, 6, 2)] * 2,
    ],
    "age_imputation_known_only": [(None, FEB, -5, 1, 31), ("A", FEB, None, 1, 31)],
    "income_imputation_by_occupation": [
        (None, FEB, "unknown", 1, 4000, None),
        ("A", JAN, "Cook", 0, 1000, 0.1),
        ("A", FEB, "unknown", 1, 4000, None),
        ("A", APR, "Chef", 1, 4000, 0.1),
        *[("B", JAN, "Cook", 0, 4000, 0.25)] * 2,
    ],
    "occupation_history": [
        ("A", JAN, APR, "Cook", 1),
        ("A", APR, None, "Chef", 1),
        ("B", JAN, None, "Cook", 1),
    ],
    "financial_changes": [("A", JAN, *[None] * 5), ("A", APR, JAN, 91, None, 300, 30)],
    "monthly_financials_fill": [
        ("A", JAN, True, 1000, 100, 20),
        ("A", FEB, False, 1000, 100, 20),
        ("A", MAR, False, 1000, 100, 20),
        ("A", APR, True, 1000, 400, 50),
    ],
    "financials_as_of_loan_start": [
        (1, "A", JAN, 100, JAN, 1000, 100, 0.1),
        (2, "B", FEB, 200, JAN, 4000, 1000, 0.05),
    ],
    "trailing_loan_features": [
        ("A", JAN, 1, 1, 0, 0, 0),
        ("A", FEB, 3, 1, 1, 10, 31),
        ("A", APR, 2, 1, 1, 10, 91),
        ("B", JAN, 0, 0, 0, None, None),
    ],
    "trailing_click_features": [
        ("A", JAN, 1, 0, 4, 4, 0),
        ("A", FEB, 2, 1, 2, 4, 31),
        ("A", APR, 2, 1, 5, 10, 0),
    ],
    "portfolio_by_month": [
        (JAN, 1, 1, 1, 100, 0, 0, 0),
        (FEB, 2, 2, 1, 290, 10, 1, 1 / 2),
        (MAR, 1, 1, 0, 80, 20, 1, 1),
        (APR, 3, 1, 1, 59, 30, 1, 1 / 3),
    ],
    "top_exposures": [
        (JAN, 1, "A", 100, 1, 1),
        (FEB, 1, "B", 200, 1, 20 / 29),
        (FEB, 2, "A", 90, 1, 9 / 29),
        (MAR, 1, "A", 80, 1, 1),
        (APR, 1, "A", 50, 1, 1),
    ],
    "vintage_curves": [
        *((JAN, age, 1, bad, bad) for age, bad in enumerate([0, 1, 1, 1])),
        *((FEB, age, 1, bad, bad) for age, bad in enumerate([0, 0, 1])),
        (APR, 0, 1, 0, 0),
    ],
    "overdue_roll_rates": [
        ("current", "gone", 1, 0.5),
        ("current", "late_1", 1, 0.5),
        ("late_1", "late_2", 1, 1),
        ("late_2", "current", 1, 1),
    ],
    "overdue_forecast": [(1, "gone", 1), (1, "late_1", 1), (1, "late_2", 1)],
    "overdue_streaks": [("A", FEB, MAR, 2, 20, False)],
    "overdue_by_segment": [
        ("both", "unknown", "unknown", 1, 1, 1, 1),
        ("credit_mix", "(all)", "unknown", 1, 1, 1, 1),
        ("occupation", "unknown", "(all)", 1, 1, 1, 1),
        ("total", "(all)", "(all)", 3, 1, 1, 1 / 3),
    ],
    "loan_type_breakdown": [
        ("Auto Loan", 2, 2, 1),
        ("Home Loan", 1, 1, 1),
        ("Unknown", 1, 1, 1),
    ],
}

JOB_OPTIONS = {"loan_outcomes": {"months": 2}, "unseen_category_rates": {"cutoff": FEB}}

# For jobs with large outputs, the expected results cover only rows that match these filters.
ROW_FILTERS = {
    "unseen_category_rates": "column_name = 'credit_mix'",
    "feature_information_value": "feature_name = 'session_sum'",
    "default_rate_by_decile": "feature_name = 'session_sum'",
    "cast_loss_report": "unreadable_count > 0",
    "silver_column_profile": "column_name = 'annual_income'",
    "age_imputation_known_only": "age_missing = 1",
    "financial_changes": "customer_id = 'A'",
    "monthly_financials_fill": "customer_id = 'A'",
    "overdue_forecast": "months_ahead = 1 AND expected_loans > 0",
    "overdue_by_segment": "overdue_rows > 0",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), SAMPLE_TABLES)

    def run_job(job_name: str) -> list[tuple]:
        result_df = get_all_jobs()[job_name](
            spark, data_dir, **JOB_OPTIONS.get(job_name, {})
        )
        rows = result_df.filter(ROW_FILTERS.get(job_name, "true")).collect()
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return dict(zip(EXPECTED_ROWS, map_in_parallel(spark, run_job, EXPECTED_ROWS)))


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_returns_expected_rows(results, name):
    assert len(results[name]) == len(EXPECTED_ROWS[name])
    for row, expected in zip(results[name], EXPECTED_ROWS[name]):
        assert row[: len(expected)] == pytest.approx(expected)
