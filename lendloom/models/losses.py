"""Portfolio balance at risk: loan balances weighted by each customer's probability of default."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lendloom.functions.parsing import finite
from lendloom.layouts import DATE_COL, KEY_COLS
from lendloom.models.evaluation import PROBABILITY_COL
from lendloom.operators.rows import with_all
from lendloom.plans.cleaning import read_loans


def balance_at_risk(scores_df: DataFrame, raw_loans_df: DataFrame) -> DataFrame:
    """Compute scored borrowers' total balance and the amount expected to default, by snapshot date.

    Loans are deduplicated to their maximum balance per day, and only positive balances count.
    Recoveries are not deducted, so the result overstates the expected loss.
    """
    balances_df = (
        with_all(read_loans(raw_loans_df), [*KEY_COLS, "loan_id"])
        .filter(finite("balance") > 0)
        .groupBy(*KEY_COLS, "loan_id")
        .agg(F.max("balance").alias("balance"))
        .groupBy(*KEY_COLS)
        .agg(F.sum("balance").alias("balance"))
    )
    return (
        scores_df.join(balances_df, KEY_COLS)
        .groupBy(DATE_COL)
        .agg(
            count("*").alias("borrowers"),
            F.sum("balance").alias("total_balance"),
            F.sum(col("balance") * col(PROBABILITY_COL)).alias("balance_at_risk"),
        )
        .withColumn("share_at_risk", col("balance_at_risk") / col("total_balance"))
    )
