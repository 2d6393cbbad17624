"""Running loan aggregates. They are order-independent, so late rows simply update them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_date, window

from lendloom.functions.features import positive_flag
from lendloom.layouts import CUSTOMER_COL, DATE_COL, KEY_COLS
from lendloom.operators.aggregates import aggregate_snapshots
from lendloom.operators.rows import with_all
from lendloom.plans.cleaning import drop_null_keys, read_loans
from lendloom.plans.silver import loan_measures
from lendloom.quality.loans import LATE_AFTER_DAYS, posting_lag


def running_totals(raw_loans: DataFrame) -> DataFrame:
    """Aggregate the silver loan measures and the latest posting time per customer and day."""
    measures = loan_measures()
    totals = aggregate_snapshots(
        drop_null_keys(read_loans(raw_loans)),
        KEY_COLS,
        {**measures, "last_posted_at": F.max("posted_at")},
    )
    has_overdue = positive_flag("total_overdue_amt").alias("has_overdue")
    return totals.select(*KEY_COLS, *measures, has_overdue, "last_posted_at")


def overdue_alerts(raw_loans: DataFrame) -> DataFrame:
    """Return one alert per loan ever overdue, with its overdue date range and first and peak amounts."""
    overdue = with_all(read_loans(raw_loans), ["loan_id", DATE_COL]).filter(
        col("overdue_amt") > 0
    )
    first_customer = F.min(struct(DATE_COL, col(CUSTOMER_COL).isNull(), CUSTOMER_COL))
    first_amount = F.max(struct(-unix_date(DATE_COL), "overdue_amt"))
    return overdue.groupBy("loan_id").agg(
        first_customer[CUSTOMER_COL].alias(CUSTOMER_COL),
        F.min(DATE_COL).alias("first_overdue_date"),
        first_amount["overdue_amt"].alias("first_overdue_amt"),
        F.max(DATE_COL).alias("last_overdue_date"),
        F.max("overdue_amt").alias("peak_overdue_amt"),
    )


def posting_windows(
    raw_loans: DataFrame, length: str = "24 hours", slide: str = "6 hours"
) -> DataFrame:
    """Compute posting volume and quality metrics per sliding window, aligned to midnight UTC."""
    counts = {
        "row_count": count("*"),
        "unkeyed_rows": count_if(col(CUSTOMER_COL).isNull() | col(DATE_COL).isNull()),
        "late_rows": count_if(posting_lag() > LATE_AFTER_DAYS),
        "overdue_rows": count_if(col("overdue_amt") > 0),
    }
    windows = read_loans(raw_loans).groupBy(window("posted_at", length, slide))
    bounds = [
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return windows.agg(*(expr.alias(name) for name, expr in counts.items())).select(
        *bounds, *counts
    )
