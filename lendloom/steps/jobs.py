"""One job per refresh step. Each takes a Spark session and a data directory.

Use these to debug a silver or gold value: they show a step's input alongside its output.
Quantiles are computed exactly so that runs are comparable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lendloom.functions import cleaning as rules
from lendloom.functions import dates, features
from lendloom.functions.parsing import cast_double, cast_int, duration_years, parse_date
from lendloom.layouts import (
    BRONZE_TABLES,
    CUSTOMER_COL,
    DATE_COL,
    KEY_COLS,
    MEASURE_COLS,
)
from lendloom.operators import quantiles
from lendloom.operators.categories import encode_categories, fit_categories
from lendloom.operators.joins import join_entity, join_snapshots
from lendloom.operators.quantiles import QUARTILES
from lendloom.operators.rows import union_by_name, zero_fill
from lendloom.plans import cleaning, gold, silver
from lendloom.sources.feeds import LINE_END, export_feed
from lendloom.sources.files import read_csv, write_parquet, write_partitioned
from lendloom.sources.scratch import resolve_output_dir, stage
from lendloom.sources.tables import Bronze, read_table

_CREDIT_HISTORY_COL = "credit_history_age"
_CREDIT_UTILIZATION_COL = "credit_utilization_ratio"


def inferred_loan_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the loan feed to CSV and read it back with schema inference."""
    export_dir = f"{resolve_output_dir(spark, output_dir)}/csv/loan_daily"
    csv_path = export_feed(
        read_table(spark, data_dir, "feed_lines"), "loan_daily", export_dir
    )
    return read_csv(spark, csv_path, line_end=LINE_END)


def stored_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bronze financials."""
    return read_table(spark, data_dir, "customer_financials")


def stored_clean_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned attributes as an unpartitioned table."""
    path = f"{resolve_output_dir(spark, output_dir)}/clean_attributes"
    return write_parquet(_load_cleaned_attributes(spark, data_dir), path)


def clean_attributes_by_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned attributes partitioned by date, including rows with a null date."""
    path = f"{resolve_output_dir(spark, output_dir)}/clean_attributes_by_date"
    return write_partitioned(_load_cleaned_attributes(spark, data_dir), path, DATE_COL)


def date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw date string in each bronze table and show the parsed date."""
    raw_dates = union_by_name(
        table.select(
            lit(BRONZE_TABLES[feed]).alias("table_name"), col(DATE_COL).alias("written")
        )
        for feed, table in Bronze.read(spark, data_dir)._asdict().items()
    )
    counts = raw_dates.groupBy("table_name", "written").agg(
        count("*").alias("row_count")
    )
    return counts.withColumn(DATE_COL, parse_date("written"))


def whole_number_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast financial counts to integers, truncating decimals. Invalid values become null."""
    return _parse_numeric_financials(spark, data_dir, cast_int)


def fractional_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast financial amounts and rates to doubles. Invalid values become null."""
    return _parse_numeric_financials(spark, data_dir, cast_double)


def stated_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which occupation values are underscore placeholders."""
    cleaned = cleaning.stated_occupation("occupation")
    raw_df = read_table(spark, data_dir, "customer_attributes")
    return raw_df.select(*KEY_COLS, "occupation", cleaned.alias("stated_occupation"))


def stated_credit_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which credit mix values are placeholders."""
    cleaned = cleaning.stated_credit_mix("credit_mix")
    return _select_raw_and_derived(
        spark, data_dir, "credit_mix", cleaned.alias("stated_credit_mix")
    )


def credit_history_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the credit history length into years."""
    return _select_raw_and_derived(
        spark,
        data_dir,
        _CREDIT_HISTORY_COL,
        duration_years(_CREDIT_HISTORY_COL).alias("years"),
    )


def collapsed_loan_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each list of loan types to Unknown, Multiple or its single value."""
    collapsed = rules.collapse_category(
        "type_of_loan", [cleaning.UNSPECIFIED_LOAN_TYPE], cleaning.LOAN_TYPE_SEPARATORS
    )
    return _select_raw_and_derived(
        spark, data_dir, "type_of_loan", collapsed.alias("collapsed")
    )


def title_cased_loan_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize loan type lists to title case so that case variants match."""
    title_cased = rules.title_case("type_of_loan").alias("titled")
    return _select_raw_and_derived(spark, data_dir, "type_of_loan", title_cased)


def floored_bank_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip negative bank account counts to zero."""
    clipped = rules.clip_lower("num_bank_accounts", 0).alias("floored")
    return _select_raw_and_derived(spark, data_dir, "num_bank_accounts", clipped)


def distinct_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clickstream rows on all columns."""
    return cleaning.clean_clickstream(read_table(spark, data_dir, "clickstream"))


def filled_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing ages and occupations with default values."""
    raw_df = read_table(spark, data_dir, "customer_attributes")
    return cleaning.fill_attributes(cleaning.read_attributes(raw_df))


def zero_filled_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null clickstream measures with zero."""
    raw_df = read_table(spark, data_dir, "clickstream")
    return zero_fill(cleaning.read_clickstream(raw_df), MEASURE_COLS)


def daily_loan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the loan rows per customer and day."""
    return silver.aggregate_loans(read_table(spark, data_dir, "loan_daily"))


def first_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's earliest loan date."""
    return silver.first_loan_dates(read_table(spark, data_dir, "loan_daily"))


def joined_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join attributes to financials and clickstream before deduplicating or filling defaults."""
    bronze = Bronze.read(spark, data_dir)
    right_dfs = [
        cleaning.read_financials(bronze.financials),
        cleaning.read_clickstream(bronze.clickstream),
    ]
    return join_snapshots(
        cleaning.read_attributes(bronze.attributes), right_dfs, KEY_COLS
    )


def attributes_with_first_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer's first loan date to all their attribute rows."""
    attributes = cleaning.read_attributes(
        read_table(spark, data_dir, "customer_attributes")
    )
    return join_entity(attributes, first_loans(spark, data_dir), CUSTOMER_COL)


def median_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median age in the cleaned attributes, with missing ages counted as -1."""
    ages = stage(_load_cleaned_attributes(spark, data_dir).select("age"))
    return quantiles.fit_quantiles(ages, {"age": [50]}, exact=True).to_table(spark)


def credit_history_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles of credit history length in the cleaned financials."""
    history = stage(
        _load_cleaned_financials(spark, data_dir).select(_CREDIT_HISTORY_COL)
    )
    quartiles = quantiles.fit_quantiles(
        history, {_CREDIT_HISTORY_COL: QUARTILES}, exact=True
    )
    return quartiles.to_table(spark)


def missing_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing or negative ages."""
    flag = features.missing_flag("age").alias("age_missing")
    return _load_cleaned_attributes(spark, data_dir).select(*KEY_COLS, "age", flag)


def imputed_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or negative ages with the median age."""
    ages = stage(_load_cleaned_attributes(spark, data_dir).select(*KEY_COLS, "age"))
    return quantiles.impute_median(ages, "age", "age_imputed", exact=True)


def silent_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the clickstream rows whose measures are all zero or null."""
    flag = features.all_zero_flag(MEASURE_COLS).alias("no_clicks")
    return zero_filled_clicks(spark, data_dir).select(*KEY_COLS, flag)


def session_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the twenty measures in each clickstream row."""
    total = features.row_sum(MEASURE_COLS).alias("session_sum")
    return zero_filled_clicks(spark, data_dir).select(*KEY_COLS, total)


def debt_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed debt-to-income ratio. A missing income yields a very large ratio."""
    input_cols = ["outstanding_debt", "annual_income"]
    ratio = features.smoothed_ratio(*input_cols).alias("debt_to_income")
    return _load_cleaned_financials(spark, data_dir).select(
        *KEY_COLS, *input_cols, ratio
    )


def loan_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per customer and day, whether there are loans and whether any amount is overdue."""
    return daily_loan_totals(spark, data_dir).select(
        *KEY_COLS,
        features.positive_flag("total_loan_amount").alias("has_loans"),
        features.positive_flag("total_overdue_amt").alias("has_overdue"),
    )


def high_credit_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the cleaned financials with credit utilization above the 90th percentile."""
    utilization = stage(
        _load_cleaned_financials(spark, data_dir).select(
            *KEY_COLS, _CREDIT_UTILIZATION_COL
        )
    )
    return quantiles.above_quantile_flag(
        utilization, _CREDIT_UTILIZATION_COL, 90, "high_utilization", exact=True
    )


def snapshot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar month for each row of the cleaned attributes."""
    return _load_cleaned_attributes(spark, data_dir).select(
        *KEY_COLS, dates.month_of(DATE_COL).alias("month")
    )


def loan_day_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ISO week for each row of the daily loan totals."""
    week = dates.iso_week(DATE_COL).alias("week_of_year")
    return daily_loan_totals(spark, data_dir).select(*KEY_COLS, week)


def days_as_borrower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since the customer's first loan for each attribute row."""
    days = dates.days_since(DATE_COL, silver.FIRST_LOAN_DATE).alias(
        "days_since_first_loan"
    )
    return attributes_with_first_loan(spark, data_dir).select(
        *KEY_COLS, silver.FIRST_LOAN_DATE, days
    )


def financial_history_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the cleaned financials by credit history quartile."""
    history = stage(
        _load_cleaned_financials(spark, data_dir).select(*KEY_COLS, _CREDIT_HISTORY_COL)
    )
    return quantiles.quantile_bucket(
        history, _CREDIT_HISTORY_COL, QUARTILES, "hist_bucket", exact=True
    )


def financial_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories of the cleaned financials by frequency."""
    return fit_categories(
        _load_cleaned_financials(spark, data_dir), gold.TEXT_CATEGORIES
    )


def financial_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the categories of the cleaned financials by their frequency rank."""
    columns = gold.TEXT_CATEGORIES
    categories = stage(
        _load_cleaned_financials(spark, data_dir).select(*KEY_COLS, *columns)
    )
    path = f"{resolve_output_dir(spark, output_dir)}/financial_vocabulary"
    vocabulary = write_parquet(fit_categories(categories, columns), path)
    return encode_categories(categories, vocabulary, columns, path)


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 37 gold columns without overwriting any existing table."""
    staged_df = gold.stage_inputs(silver.load_silver(spark, data_dir))
    return (
        gold.GoldFit.fit(staged_df, exact=True)
        .save(resolve_output_dir(spark))
        .transform(staged_df)
    )


def _load_cleaned_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_attributes(read_table(spark, data_dir, "customer_attributes"))


def _load_cleaned_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaned_financials(stored_financials(spark, data_dir))


def _select_raw_and_derived(
    spark: SparkSession, data_dir: str, raw_col: str, derived_col: Column
) -> DataFrame:
    return stored_financials(spark, data_dir).select(*KEY_COLS, raw_col, derived_col)


def _parse_numeric_financials(
    spark: SparkSession, data_dir: str, cast_fn: Callable
) -> DataFrame:
    columns = [
        name for name, parser in cleaning.FINANCIAL_PARSERS.items() if parser is cast_fn
    ]
    return cleaning.read_financials(stored_financials(spark, data_dir)).select(
        *KEY_COLS, *columns
    )
