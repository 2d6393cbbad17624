"""Portfolio breakdowns by customer segment and loan type, and default rates by feature band."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    grouping_id,
    lit,
    log,
    lower,
    split,
    trim,
)

from lendloom.functions.cleaning import title_case
from lendloom.layouts import CUSTOMER_COL, DATE_COL, KEY_COLS, MEASURE_COLS
from lendloom.operators.quantiles import with_decile_band
from lendloom.operators.rows import melt, with_all
from lendloom.plans import cleaning
from lendloom.plans.labels import LABEL, has_label
from lendloom.sources.scratch import stage

BANDED_FEATURES = [
    "debt_to_income",
    "session_sum",
    "days_since_first_loan",
    *MEASURE_COLS,
]

# Cube aggregation levels, indexed by grouping ID.
_GROUPING_LEVELS = ["both", "occupation", "credit_mix", "total"]


def overdue_rates_by_segment(silver: DataFrame) -> DataFrame:
    """Compute overdue rates of snapshots with loans by occupation and rating, with all subtotals."""
    segment_cols = ["occupation", "credit_mix"]
    per_customer = (
        with_all(silver, ["num_installments"])
        .fillna({"credit_mix": cleaning.FINANCIAL_DEFAULTS["credit_mix"]})
        .groupBy(*segment_cols, CUSTOMER_COL)
        .agg(
            F.count("*").alias("rows"),
            count_if(col("total_overdue_amt") > 0).alias("late"),
        )
    )
    cube = per_customer.cube(*segment_cols).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("rows").alias("row_count"),
        count_distinct(CUSTOMER_COL).alias("customers"),
        F.sum("late").alias("overdue_rows"),
    )
    return cube.select(
        get(lit(_GROUPING_LEVELS), col("level")).alias("segment_level"),
        *(coalesce(name, lit("(all)")).alias(name) for name in segment_cols),
        "row_count",
        "customers",
        "overdue_rows",
        (col("overdue_rows") / col("row_count")).alias("overdue_rate"),
    )


def count_loan_types(raw_financials: DataFrame) -> DataFrame:
    """Count mentions, snapshots and customers for each loan type listed in ``type_of_loan``."""
    financials_df = with_all(
        cleaning.read_financials(raw_financials), [*KEY_COLS, "type_of_loan"]
    )
    separator_pattern = "|".join(map(re.escape, cleaning.LOAN_TYPE_SEPARATORS))
    loan_type = title_case(trim("piece"))
    return (
        financials_df.select(*KEY_COLS, "type_of_loan")
        .distinct()
        .select(
            *KEY_COLS,
            explode(split(lower("type_of_loan"), separator_pattern)).alias("piece"),
        )
        .filter(trim("piece") != "")
        .select(*KEY_COLS, loan_type.alias("loan_type"))
        .replace(cleaning.UNSPECIFIED_LOAN_TYPE, "Unknown", "loan_type")
        .groupBy("loan_type", CUSTOMER_COL)
        .agg(
            F.count("*").alias("mentions"), count_distinct(DATE_COL).alias("snapshots")
        )
        .groupBy("loan_type")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.sum("snapshots").alias("snapshots"),
            F.count("*").alias("customers"),
        )
    )


def default_rates_by_band(
    labelled_df: DataFrame, features: Sequence[str] = BANDED_FEATURES
) -> DataFrame:
    """Compute the default rate per exact decile band of each feature. Nulls go in band 0."""
    counts = stage(
        melt(labelled_df.filter(has_label()), [LABEL], features)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"), F.sum(LABEL).alias("defaults"))
    )
    band = coalesce("band", lit(0)).alias("band")
    return (
        with_decile_band(counts, counts, features)
        .groupBy(col("column_name").alias("feature_name"), band)
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("rows").alias("row_count"),
            F.sum("defaults").alias("defaults"),
        )
        .withColumn("default_rate", col("defaults") / col("row_count"))
    )


def information_values(bands: DataFrame) -> DataFrame:
    """Compute each feature's information value (IV) from the ``default_rates_by_band`` output.

    As a rule of thumb, an IV below 0.02 is not predictive and one above 0.3 is strong. An IV far
    above 0.5 suggests target leakage.
    """

    def smoothed_share(count: Column) -> Column:
        # Add 0.5 per band so the IV stays finite when a band has no defaults or no non-defaults.
        return (count + 0.5) / F.sum(count + 0.5).over(
            Window.partitionBy("feature_name")
        )

    shares = bands.withColumns(
        {
            "bad": smoothed_share(col("defaults")),
            "good": smoothed_share(col("row_count") - col("defaults")),
        }
    )
    bad_share = col("bad")
    good_share = col("good")
    return shares.groupBy("feature_name").agg(
        F.count("*").alias("bands"),
        F.min("default_rate").alias("lowest_default_rate"),
        F.max("default_rate").alias("highest_default_rate"),
        F.sum((bad_share - good_share) * log(bad_share / good_share)).alias(
            "information_value"
        ),
    )
