"""Imputation of missing or malformed values, improving on the silver layer's fixed defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, coalesce, col, lit, try_divide, when

from lendloom.functions.features import flag
from lendloom.functions.parsing import finite
from lendloom.layouts import KEY_COLS
from lendloom.operators.clipping import sigma_clip
from lendloom.operators.joins import LookupTable
from lendloom.operators.quantiles import compute_quantile, quantile_by_group
from lendloom.plans.cleaning import FINANCIAL_PARSERS, read_attributes
from lendloom.session import run_in_parallel
from lendloom.sources.scratch import stage

# Minimum number of valid incomes required to impute from an occupation's own median.
MIN_KNOWN_INCOMES = 30


def known_income() -> Column:
    """Return the annual income if it is finite and positive, otherwise null."""
    return when(col("annual_income") > 0, finite("annual_income"))


def strip_underscores(raw_financials: DataFrame) -> DataFrame:
    """Trim underscores from numeric strings such as ``52000_`` or ``__100__`` so they parse."""
    string_cols = [name for name, dtype in raw_financials.dtypes if dtype == "string"]
    numeric_cols = [name for name in string_cols if name.lower() in FINANCIAL_PARSERS]
    return raw_financials.withColumns(
        {name: btrim(name, lit("_")) for name in numeric_cols}
    )


def impute_ages(raw_attributes: DataFrame) -> DataFrame:
    """Impute unparseable and negative ages with the exact median of the valid ages."""
    ages = stage(read_attributes(raw_attributes).select(*KEY_COLS, "age").distinct())
    valid_age = when(col("age") >= 0, col("age").cast("double"))
    median = compute_quantile(
        ages.select(valid_age.alias("age")), "age", 50, exact=True
    )
    return ages.withColumns(
        {
            "age_missing": flag(valid_age.isNull()),
            "age_imputed": coalesce(valid_age, lit(median)),
        }
    )


def impute_incomes(
    silver: DataFrame, min_sample_size: int = MIN_KNOWN_INCOMES
) -> DataFrame:
    """Impute missing incomes with the occupation median, or the global median for small groups."""
    income = known_income().alias("income")
    incomes = stage(silver.select(*KEY_COLS, "occupation", income, "outstanding_debt"))

    def build_median_lookup() -> LookupTable:
        medians = quantile_by_group(incomes, ["occupation"], "income", 50)
        return LookupTable(
            medians.filter(col("value_count") >= min_sample_size), ["occupation"]
        )

    median_lookup, global_median = run_in_parallel(
        incomes.sparkSession,
        build_median_lookup,
        lambda: compute_quantile(incomes, "income", 50, exact=True),
    )
    imputed = coalesce("income", "quantile_value", lit(global_median))
    return median_lookup.join(incomes).select(
        *KEY_COLS,
        "occupation",
        flag(col("income").isNull()).alias("income_missing"),
        imputed.alias("income_imputed"),
        try_divide("outstanding_debt", imputed).alias("debt_to_income"),
    )


def compute_clipped_income_ranges(silver: DataFrame) -> DataFrame:
    """Compute each occupation's income range after removing outliers by sigma clipping."""
    incomes = silver.select("occupation", known_income().alias("income")).dropna()
    ranges = sigma_clip(incomes, "occupation", "income")
    return ranges.toDF(*(name.replace("_value", "_income") for name in ranges.columns))
