"""Arrears reports: vintage curves, roll rates, forecasts and arrears spells."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from lendloom.functions.dates import month_index
from lendloom.layouts import CUSTOMER_COL, MONTH_COL
from lendloom.reports.portfolio import get_monthly_loan_rows
from lendloom.sources.scratch import create_small_df

# Monthly loan states. The late states count consecutive overdue months, capped at three.
STATES = ["current", "late_1", "late_2", "late_3", "gone"]
FORECAST_MONTHS = 12


def vintages(raw_loans: DataFrame) -> DataFrame:
    """Compute the share of loans ever overdue, by monthly cohort and months on book."""
    first_overdue_month = F.min(when(_is_overdue(), col(MONTH_COL)))
    cohort_counts = (
        get_monthly_loan_rows(raw_loans, "loan_id")
        .groupBy("loan_id")
        .agg(
            F.min(MONTH_COL).alias("cohort_month"),
            (month_index(first_overdue_month) - month_index(F.min(MONTH_COL))).alias(
                "overdue_at"
            ),
            F.max(MONTH_COL).alias("last_month"),
        )
        .groupBy("cohort_month", "overdue_at")
        .agg(count("*").alias("loans"), F.max("last_month").alias("last_month"))
    )
    max_months_on_book = month_index(_latest_month("last_month")) - month_index(
        "cohort_month"
    )
    has_been_overdue = col("overdue_at") <= col("months_on_book")
    return (
        cohort_counts.withColumn("oldest_age", max_months_on_book)
        .withColumn("months_on_book", explode(sequence(lit(0), "oldest_age")))
        .groupBy("cohort_month", "months_on_book")
        .agg(
            F.sum("loans").alias("cohort_loans"),
            F.sum(when(has_been_overdue, col("loans")).otherwise(0)).alias(
                "ever_overdue_loans"
            ),
        )
        .withColumn(
            "ever_overdue_rate", col("ever_overdue_loans") / col("cohort_loans")
        )
    )


def count_state_transitions(raw_loans: DataFrame) -> DataFrame:
    """Count month-to-month loan transitions for each pair of states.

    Loans in the portfolio's latest month have no next state yet, so their ``to_state`` is null.
    """
    loan_window = Window.partitionBy("loan_id").orderBy(MONTH_COL)

    def value_at_month_offset(offset: int, column: str) -> Column:
        is_target_month = lead(MONTH_COL, offset).over(loan_window) == add_months(
            MONTH_COL, offset
        )
        return when(is_target_month, lead(column, offset).over(loan_window))

    current, late_1, late_2, late_3, gone = STATES
    late_state = (
        when(
            value_at_month_offset(-2, "overdue") & value_at_month_offset(-1, "overdue"),
            late_3,
        )
        .when(value_at_month_offset(-1, "overdue"), late_2)
        .otherwise(late_1)
    )
    monthly_counts = (
        get_monthly_loan_rows(raw_loans, "loan_id")
        .groupBy("loan_id", MONTH_COL)
        .agg(bool_or(_is_overdue()).alias("overdue"))
        .withColumn("from_state", when(col("overdue"), late_state).otherwise(current))
        .withColumn(
            "to_state", coalesce(value_at_month_offset(1, "from_state"), lit(gone))
        )
        .groupBy(MONTH_COL, "from_state", "to_state")
        .count()
    )
    return (
        monthly_counts.withColumn(
            "to_state", when(col(MONTH_COL) < _latest_month(MONTH_COL), col("to_state"))
        )
        .groupBy("from_state", "to_state")
        .agg(F.sum("count").alias("transitions"))
    )


def roll_rates(raw_loans: DataFrame) -> DataFrame:
    """Return each observed transition with its share of all transitions from the same state."""
    transitions = count_state_transitions(raw_loans).filter(col("to_state").isNotNull())
    from_state_total = F.sum("transitions").over(Window.partitionBy("from_state"))
    return transitions.withColumn("share", col("transitions") / from_state_total)


def forecast_portfolio(
    raw_loans: DataFrame, months: int = FORECAST_MONTHS
) -> DataFrame:
    """Forecast monthly loan counts per state, assuming constant roll rates and no new loans.

    Spark aggregates the portfolio to one count per state pair, so only that small transition matrix
    is raised to powers on the driver. States with no observed outgoing transitions are absorbing.
    """
    initial_counts = np.zeros(len(STATES))
    transition_counts = np.zeros((len(STATES), len(STATES)))
    for from_state, to_state, loan_count in count_state_transitions(
        raw_loans
    ).collect():
        if to_state is None:
            initial_counts[STATES.index(from_state)] = loan_count
        else:
            transition_counts[STATES.index(from_state), STATES.index(to_state)] = (
                loan_count
            )
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = [
        (months_ahead, state, float(loan_count))
        for months_ahead in range(months + 1)
        for state, loan_count in zip(
            STATES,
            initial_counts @ np.linalg.matrix_power(transition_matrix, months_ahead),
        )
    ]
    schema = "months_ahead int, loan_state string, expected_loans double"
    return create_small_df(raw_loans.sparkSession, rows, schema)


def find_arrears_spells(raw_loans: DataFrame) -> DataFrame:
    """Return one row per customer and run of consecutive overdue months."""
    loans_df = get_monthly_loan_rows(raw_loans, CUSTOMER_COL)
    # Gaps and islands: month index minus row number is constant across consecutive months.
    spell_id = month_index(MONTH_COL) - row_number().over(
        Window.partitionBy(CUSTOMER_COL).orderBy(MONTH_COL)
    )
    return (
        loans_df.filter(_is_overdue())
        .groupBy(CUSTOMER_COL, MONTH_COL)
        .agg(F.max("overdue_amt").alias("peak"))
        .withColumn("spell", spell_id)
        .groupBy(CUSTOMER_COL, "spell")
        .agg(
            F.min(MONTH_COL).alias("start_month"),
            F.max(MONTH_COL).alias("end_month"),
            count("*").cast("int").alias("month_count"),
            F.max("peak").alias("peak_overdue_amt"),
        )
        .withColumn(
            "ongoing", col("end_month") == loans_df.agg(F.max(MONTH_COL)).scalar()
        )
        .drop("spell")
    )


def _is_overdue() -> Column:
    return coalesce(col("overdue_amt") > 0, lit(False))


def _latest_month(month_col: str) -> Column:
    """Return the latest month. Unpartitioned, so use only on summaries with few rows per month."""
    return F.max(month_col).over(Window.partitionBy())
