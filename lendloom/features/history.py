"""Historical features that track changes in customer attributes and financials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from lendloom.functions.dates import days_since, month_index, month_start
from lendloom.functions.parsing import finite
from lendloom.layouts import CUSTOMER_COL, DATE_COL, KEY_COLS, MONTH_COL
from lendloom.operators.joins import join_as_of
from lendloom.operators.rows import with_all
from lendloom.operators.skew import HotKeys
from lendloom.plans.cleaning import (
    drop_null_keys,
    read_attributes,
    read_financials,
    read_loans,
)

# Maps each tracked financial column to the name of its delta column.
CHANGE_COLUMNS = {
    "annual_income": "income_change",
    "outstanding_debt": "debt_change",
    "credit_utilization_ratio": "utilization_change",
}


def aggregate_financial_snapshots(raw_financials: DataFrame) -> DataFrame:
    """Return the maximum finite value of each tracked column per key, without filling nulls."""
    financials = drop_null_keys(read_financials(raw_financials))
    return financials.groupBy(*KEY_COLS).agg(
        *(F.max(finite(name)).alias(name) for name in CHANGE_COLUMNS)
    )


def build_occupation_history(raw_attributes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's occupation; ``valid_to`` is exclusive.

    Snapshots with no occupation are ignored, so they neither open nor close a validity period.
    """
    with_occupation = drop_null_keys(read_attributes(raw_attributes)).filter(
        col("occupation") != ""
    )
    customer_window = Window.partitionBy(CUSTOMER_COL).orderBy(DATE_COL)
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = (
        with_occupation.groupBy(*KEY_COLS)
        .agg(F.min("occupation").alias("occupation"))
        .withColumns(
            {
                "place": row_number().over(customer_window),
                "end": count("*").over(unbounded_window) + 1,
                "previous": lag("occupation").over(customer_window),
            }
        )
        .filter(~col("occupation").eqNullSafe(col("previous")))
    )
    return period_starts.select(
        CUSTOMER_COL,
        col(DATE_COL).alias("valid_from"),
        lead(DATE_COL).over(customer_window).alias("valid_to"),
        "occupation",
        (coalesce(lead("place").over(customer_window), "end") - col("place")).alias(
            "snapshots"
        ),
    )


def compute_snapshot_changes(raw_financials: DataFrame) -> DataFrame:
    """Compute changes in income, debt and utilization since each customer's previous snapshot."""

    def lag_by_customer(name: str) -> Column:
        return lag(name).over(Window.partitionBy(CUSTOMER_COL).orderBy(DATE_COL))

    return aggregate_financial_snapshots(raw_financials).select(
        *KEY_COLS,
        lag_by_customer(DATE_COL).alias("previous_date"),
        days_since(DATE_COL, lag_by_customer(DATE_COL)).alias("days_since_previous"),
        *(
            (col(name) - lag_by_customer(name)).alias(change_col)
            for name, change_col in CHANGE_COLUMNS.items()
        ),
    )


def forward_fill_monthly_financials(raw_financials: DataFrame) -> DataFrame:
    """Resample each customer's financials to one row per month, forward-filling missing values."""

    def get_latest_finite(name: str) -> Column:
        dated_value = when(finite(name).isNotNull(), struct(DATE_COL, name))
        return F.max(dated_value)[name].alias(name)

    monthly = (
        drop_null_keys(read_financials(raw_financials))
        .groupBy(CUSTOMER_COL, month_start(DATE_COL).alias(MONTH_COL))
        .agg(*map(get_latest_finite, CHANGE_COLUMNS))
    )
    customer_window = Window.partitionBy(CUSTOMER_COL).orderBy(MONTH_COL)
    expanding_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    months_to_next = month_index(lead(MONTH_COL).over(customer_window)) - month_index(
        MONTH_COL
    )
    filled = monthly.withColumns(
        {
            **{
                name: last(name, ignorenulls=True).over(expanding_window)
                for name in CHANGE_COLUMNS
            },
            "gap": coalesce(months_to_next - 1, lit(0)),
        }
    )
    return filled.withColumn("step", explode(sequence(lit(0), "gap"))).select(
        CUSTOMER_COL,
        add_months(MONTH_COL, col("step")).alias(MONTH_COL),
        (col("step") == 0).alias("observed"),
        *CHANGE_COLUMNS,
    )


def get_financials_at_loan_start(
    raw_loans: DataFrame, raw_financials: DataFrame
) -> DataFrame:
    """As-of join each loan to the customer's latest financials on or before its start date."""
    loan_records = with_all(read_loans(raw_loans), [*KEY_COLS, "loan_id"])
    loans = loan_records.groupBy("loan_id").agg(
        F.min(struct(DATE_COL, CUSTOMER_COL))[CUSTOMER_COL].alias(CUSTOMER_COL),
        F.min(DATE_COL).alias("start_date"),
        F.max(struct(-unix_date(DATE_COL), "loan_amt"))["loan_amt"].alias("loan_amt"),
    )
    financials = aggregate_financial_snapshots(raw_financials).select(
        CUSTOMER_COL,
        col(DATE_COL).alias("financials_date"),
        "annual_income",
        "outstanding_debt",
    )
    hot_keys = HotKeys.find([loan_records], [CUSTOMER_COL])
    joined = join_as_of(
        loans, financials, CUSTOMER_COL, "start_date", "financials_date", hot_keys
    )
    income = col("annual_income")
    return joined.withColumn(
        "loan_to_income", when(income > 0, try_divide("loan_amt", income))
    )
