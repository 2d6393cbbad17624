"""Outcome labels derived from internal loan records, for customers without credit bureau data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, struct, when

from lendloom.functions.features import flag
from lendloom.layouts import CUSTOMER_COL, DATE_COL
from lendloom.operators.rows import with_all
from lendloom.plans.cleaning import read_loans

# Length of the observation window that must elapse before a loan is labeled.
OBSERVATION_MONTHS = 6


def compute_early_outcomes(
    raw_loans: DataFrame, months: int = OBSERVATION_MONTHS
) -> DataFrame:
    """Label each loan by whether it became overdue within its first ``months`` months.

    Loans with an incomplete observation window get a null label, even if already overdue, because
    labeling only the overdue ones would inflate the delinquency rate. Rows with a null customer ID
    are included, and each loan is assigned its earliest non-null customer ID.
    """
    loan_records = with_all(read_loans(raw_loans), ["loan_id", DATE_COL])
    dated_customer = when(col(CUSTOMER_COL).isNotNull(), struct(DATE_COL, CUSTOMER_COL))
    loans = loan_records.groupBy("loan_id").agg(
        F.min(dated_customer)[CUSTOMER_COL].alias(CUSTOMER_COL),
        F.min(DATE_COL).alias("start_date"),
        add_months(F.min(DATE_COL), months).alias("judged_on"),
        F.min(when(col("overdue_amt") > 0, col(DATE_COL))).alias("first_overdue_date"),
    )
    is_fully_observed = col("judged_on") <= loan_records.agg(F.max(DATE_COL)).scalar()
    overdue_flag = flag(col("first_overdue_date") <= col("judged_on"))
    return loans.withColumn("fell_overdue", when(is_fully_observed, overdue_flag))
