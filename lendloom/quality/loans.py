"""Loan data quality checks: duplicates, posting delays, inconsistencies and heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from lendloom.functions.dates import days_since, month_index, month_start, utc_date
from lendloom.layouts import (
    CUSTOMER_COL,
    DATE_COL,
    KEY_COLS,
    LOAN_FEED_SCHEMA,
    MONTH_COL,
)
from lendloom.operators.rows import with_all
from lendloom.plans.cleaning import drop_null_keys, read_loans

# A row posted more than two days after its date is late. A customer with at least 1 in 10,000 of
# all rows is a heavy hitter.
LATE_AFTER_DAYS = 2
HEAVY_HITTER_DIVISOR = 10_000


def posting_lag() -> Column:
    """Return the number of days from a loan row's date to its UTC posting date."""
    return days_since(utc_date("posted_at"), DATE_COL)


def measure_duplicate_impact(raw_loans: DataFrame) -> DataFrame:
    """Measure how much duplicate rows (ignoring posting time) inflate each key's totals."""
    row_counts = (
        drop_null_keys(read_loans(raw_loans)).groupBy(*LOAN_FEED_SCHEMA).count()
    )
    duplicate_count = col("count") - 1

    def sum_excess(amount_col: str) -> Column:
        return coalesce(
            F.sum(when(duplicate_count > 0, col(amount_col) * duplicate_count)),
            lit(0.0),
        )

    impact = row_counts.groupBy(*KEY_COLS).agg(
        F.sum("count").alias("row_count"),
        F.sum(duplicate_count).alias("surplus_rows"),
        sum_excess("loan_amt").alias("excess_loan_amount"),
        sum_excess("overdue_amt").alias("excess_overdue_amt"),
    )
    return impact.filter(col("surplus_rows") > 0)


def summarise_posting_delays(raw_loans: DataFrame) -> DataFrame:
    """Count early, late and unposted rows per month, and compute exact lag quantiles.

    Lags are whole days, so the windows run over a small monthly histogram instead of the raw rows.
    """
    lag, row_count = col("lag"), col("count")
    histogram = (
        with_all(read_loans(raw_loans), [DATE_COL])
        .groupBy(month_start(DATE_COL).alias(MONTH_COL), posting_lag().alias("lag"))
        .count()
    )
    posted_count = F.sum(when(lag.isNotNull(), row_count))
    month_window = Window.partitionBy(MONTH_COL)
    cumulative_counts = histogram.withColumns(
        {
            "through": posted_count.over(month_window.orderBy(lag)),
            "posted": posted_count.over(month_window),
        }
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    def lag_percentile(percent: int) -> Column:
        return F.min(when(col("through") * 100 >= col("posted") * percent, lag))

    return cumulative_counts.groupBy(MONTH_COL).agg(
        F.sum(row_count).alias("row_count"),
        count_rows_where(lag.isNull()).alias("unposted_rows"),
        count_rows_where(lag < 0).alias("early_rows"),
        count_rows_where(lag > LATE_AFTER_DAYS).alias("late_rows"),
        lag_percentile(50).alias("median_lag"),
        lag_percentile(99).alias("p99_lag"),
        F.max(lag).alias("max_lag"),
    )


def find_heavy_hitters(
    raw_loans: DataFrame, divisor: int = HEAVY_HITTER_DIVISOR
) -> DataFrame:
    """Return customers with at least ``1 / divisor`` of the loan rows, with exact counts.

    A frequent-items sketch at this precision would be as large as each task's partial counts, and
    all the sketches would have to be merged on a single node.
    """
    customer_ids = with_all(raw_loans.select(CUSTOMER_COL), [CUSTOMER_COL])
    counts = customer_ids.groupBy(CUSTOMER_COL).agg(count("*").alias("estimated_rows"))
    total_rows = customer_ids.agg(count("*")).scalar()
    return counts.withColumn("total_rows", total_rows).filter(
        col("estimated_rows") * divisor >= col("total_rows")
    )


def find_inconsistent_loans(raw_loans: DataFrame) -> DataFrame:
    """Return loans with inconsistent rows or missing months, with a column per violation type.

    Silver aggregates by customer and day without tracking individual loans, so it misses these.
    """
    overdue = col("overdue_amt")
    balance = col("balance")
    violation_conditions = {
        "negative_balance_rows": balance < 0,
        "overdue_above_balance_rows": (overdue > 0) & (overdue > balance),
    }
    month = month_index(DATE_COL)
    loan_stats = (
        with_all(read_loans(raw_loans), ["loan_id", DATE_COL])
        .groupBy("loan_id")
        .agg(
            count("*").alias("row_count"),
            (F.min(CUSTOMER_COL) != F.max(CUSTOMER_COL))
            .eqNullSafe(True)
            .alias("customer_varies"),
            (F.min("loan_amt") != F.max("loan_amt"))
            .eqNullSafe(True)
            .alias("principal_varies"),
            (F.max(month) - F.min(month) + 1 - count_distinct(month)).alias(
                "missing_months"
            ),
            *(
                count_if(condition).alias(name)
                for name, condition in violation_conditions.items()
            ),
        )
    )
    has_violations = greatest("missing_months", *violation_conditions) > 0
    return loan_stats.filter(
        col("customer_varies") | col("principal_varies") | has_violations
    )
