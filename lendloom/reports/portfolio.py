"""Reports on portfolio size, customer exposures and active borrowers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    try_divide,
    xxhash64,
)

from lendloom.functions.dates import month_index, month_start
from lendloom.functions.parsing import finite
from lendloom.layouts import CUSTOMER_COL, DATE_COL, MONTH_COL
from lendloom.operators.aggregates import coalesce_for_sketching
from lendloom.operators.rows import with_all
from lendloom.plans.cleaning import read_loans

TOP_CUSTOMERS = 100

# A sketch of 2**14 registers takes 16 KB and has a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def get_monthly_loan_rows(raw_loans: DataFrame, *required_cols: str) -> DataFrame:
    """Keep loan rows whose date and ``required_cols`` are non-null, and add a month column."""
    return with_all(read_loans(raw_loans), [DATE_COL, *required_cols]).withColumn(
        MONTH_COL, month_start(DATE_COL)
    )


def summarise_portfolio_by_month(raw_loans: DataFrame) -> DataFrame:
    """Summarise loans, borrowers, balances and arrears by month, using each loan's monthly peak."""
    loans_df = get_monthly_loan_rows(raw_loans, "loan_id")
    is_new = col(MONTH_COL) == F.min(MONTH_COL).over(Window.partitionBy("loan_id"))
    monthly_totals = (
        loans_df.groupBy("loan_id", MONTH_COL)
        .agg(F.max("balance").alias("balance"), F.max("overdue_amt").alias("overdue"))
        .withColumn("is_new", is_new)
        .groupBy(MONTH_COL)
        .agg(
            count("*").alias("loans"),
            count_if("is_new").alias("new_loans"),
            coalesce(F.sum("balance"), lit(0.0)).alias("total_balance"),
            coalesce(F.sum("overdue"), lit(0.0)).alias("total_overdue"),
            count_if(col("overdue") > 0).alias("overdue_loans"),
        )
    )
    borrower_counts = loans_df.groupBy(MONTH_COL).agg(
        count_distinct(CUSTOMER_COL).alias("borrowers")
    )
    return monthly_totals.join(borrower_counts, MONTH_COL).select(
        MONTH_COL,
        "loans",
        "borrowers",
        "new_loans",
        "total_balance",
        "total_overdue",
        "overdue_loans",
        (col("overdue_loans") / col("loans")).alias("overdue_rate"),
    )


def largest_exposures(raw_loans: DataFrame, top_n: int = TOP_CUSTOMERS) -> DataFrame:
    """Return each month's ``top_n`` customers by exposure, with their share of the portfolio.

    The rank filter lets each task shuffle only its local top rows, avoiding a full sort per month.
    """
    exposures = (
        get_monthly_loan_rows(raw_loans, CUSTOMER_COL, "loan_id")
        .filter(finite("balance").isNotNull())
        .groupBy(MONTH_COL, CUSTOMER_COL, "loan_id")
        .agg(F.max("balance").alias("balance"))
        .groupBy(MONTH_COL, CUSTOMER_COL)
        .agg(F.round(F.sum("balance"), 2).alias("exposure"), count("*").alias("loans"))
    )
    rank_window = Window.partitionBy(MONTH_COL).orderBy(desc("exposure"), CUSTOMER_COL)
    top_customers = exposures.withColumn(
        "exposure_rank", row_number().over(rank_window)
    ).filter(col("exposure_rank") <= top_n)
    monthly_totals = exposures.groupBy(MONTH_COL).agg(
        F.round(F.sum("exposure"), 2).alias("book")
    )
    share = try_divide("exposure", "book").alias("book_share")
    return top_customers.join(monthly_totals, MONTH_COL).select(
        MONTH_COL, "exposure_rank", CUSTOMER_COL, "exposure", "loans", share
    )


def borrower_sketches(raw_loans: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of each month's distinct borrowers."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(CUSTOMER_COL), _HLL_LG_CONFIG_K)
    by_month = coalesce_for_sketching(
        get_monthly_loan_rows(raw_loans, CUSTOMER_COL)
    ).groupBy(MONTH_COL)
    return by_month.agg(count("*").alias("row_count"), sketch.alias("sketch"))


def estimate_active_borrowers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, rolling 12-month and cumulative distinct borrowers from the sketches."""

    def estimate_over_window(start_offset: int) -> Column:
        window = Window.orderBy(month_index(MONTH_COL)).rangeBetween(
            start_offset, Window.currentRow
        )
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return sketches.select(
        MONTH_COL,
        "row_count",
        hll_sketch_estimate("sketch").alias("borrowers"),
        estimate_over_window(-11).alias("borrowers_12m"),
        estimate_over_window(Window.unboundedPreceding).alias("borrowers_to_date"),
    )
