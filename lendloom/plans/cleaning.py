"""Parsing and cleaning rules for each bronze table.

Order matters: parse values, then deduplicate, then fill defaults. Rows that differ only in the
formatting of a value are duplicates, while a row with a null and a row with the default value
remain distinct.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from lendloom import layouts
from lendloom.functions import ColumnOrName, built_once
from lendloom.functions.cleaning import (
    collapse_category,
    clip_lower,
    null_if_in,
    null_if_matches,
    title_case,
)
from lendloom.functions.parsing import cast_double, cast_int, duration_years, parse_date
from lendloom.layouts import DATE_COL, KEY_COLS, MEASURE_COLS
from lendloom.operators.rows import (
    ColumnParser,
    dedupe_rows,
    fill_defaults,
    parse_columns,
    with_all,
)

# Missing-value placeholders and list separators used by the source systems.
OCCUPATION_PLACEHOLDER = r"^_+\z"
CREDIT_MIX_PLACEHOLDERS = ["_", ""]
UNSPECIFIED_LOAN_TYPE = "Not Specified"
LOAN_TYPE_SEPARATORS = [",", " and "]

# Defaults for missing values. Columns without a default keep their nulls.
ATTRIBUTE_DEFAULTS = {"age": -1, "occupation": "unknown"}
FINANCIAL_DEFAULTS = {
    "annual_income": 0.0,
    "monthly_inhand_salary": 0.0,
    "num_of_loan": 0,
    "delay_from_due_date": 0,
    "num_credit_inquiries": 0,
    "credit_mix": "unknown",
    "outstanding_debt": 0.0,
    "credit_utilization_ratio": 0.0,
}

FINANCIAL_PARSERS = {
    "annual_income": cast_double,
    "monthly_inhand_salary": cast_double,
    "num_bank_accounts": cast_int,
    "num_credit_card": cast_int,
    "interest_rate": cast_double,
    "num_of_loan": cast_int,
    "delay_from_due_date": cast_int,
    "num_of_delayed_payment": cast_int,
    "changed_credit_limit": cast_int,
    "num_credit_inquiries": cast_int,
    "outstanding_debt": cast_double,
    "credit_utilization_ratio": cast_double,
    "credit_history_age": duration_years,
    "total_emi_per_month": cast_double,
    "amount_invested_monthly": cast_double,
    "monthly_balance": cast_double,
}
LOAN_AMOUNT_PARSERS = dict.fromkeys(["loan_amt", "overdue_amt", "balance"], cast_double)

_RESULT_TYPES = {parse_date: "date", cast_int: "int", cast_double: "double"}


def stated_occupation(occupation: ColumnOrName) -> Column:
    """Replace occupation placeholders with null."""
    return null_if_matches(occupation, OCCUPATION_PLACEHOLDER)


def stated_credit_mix(credit_mix: ColumnOrName) -> Column:
    """Replace credit mix placeholders with null."""
    return null_if_in(credit_mix, CREDIT_MIX_PLACEHOLDERS)


def loan_type_category(type_of_loan: ColumnOrName) -> Column:
    """Return ``Unknown``, ``Multiple`` or the single loan type listed, in title case."""
    return title_case(
        collapse_category(type_of_loan, [UNSPECIFIED_LOAN_TYPE], LOAN_TYPE_SEPARATORS)
    )


def read_attributes(raw: DataFrame) -> DataFrame:
    """Parse raw attributes and replace placeholders with null."""
    return _read(
        raw,
        layouts.ATTRIBUTES_SCHEMA,
        {"age": cast_int, "occupation": stated_occupation},
    )


def read_financials(raw: DataFrame) -> DataFrame:
    """Parse raw financials and replace placeholders with null."""
    return _read(
        raw,
        layouts.FINANCIALS_SCHEMA,
        {**FINANCIAL_PARSERS, "credit_mix": stated_credit_mix},
    )


def read_clickstream(raw: DataFrame) -> DataFrame:
    """Parse the clickstream date and any measures typed as strings because of malformed values."""
    string_cols = {name.lower() for name, dtype in raw.dtypes if dtype == "string"}
    return _read(
        raw,
        layouts.CLICKSTREAM_SCHEMA,
        {name: cast_int for name in MEASURE_COLS if name in string_cols},
    )


def read_loans(raw: DataFrame) -> DataFrame:
    """Parse the date and amount columns of raw loans."""
    return _read(raw, layouts.LOANS_SCHEMA, LOAN_AMOUNT_PARSERS)


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop parsed rows with a null customer or date."""
    return with_all(df, KEY_COLS)


def filter_to_matching_dates(raw: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter raw rows to the dates present in ``reference_df``, which must already be parsed.

    Distinct dates have low cardinality, so they are broadcast. A valid date has only one string
    representation, so string dates are compared without parsing.
    """
    dates_df = (
        reference_df.select(DATE_COL)
        .distinct()
        .select(col(DATE_COL).cast("string").alias("_day"))
    )
    ((_, date_dtype),) = raw.select(DATE_COL).dtypes
    date_str = (
        col(DATE_COL) if date_dtype == "string" else parse_date(DATE_COL).cast("string")
    )
    return raw.join(broadcast(dates_df), date_str == col("_day"), "left_semi")


def fill_attributes(attributes_df: DataFrame) -> DataFrame:
    """Fill defaults in attributes that are already parsed and deduplicated."""
    return fill_defaults(attributes_df, ATTRIBUTE_DEFAULTS)


def fill_financials(financials_df: DataFrame) -> DataFrame:
    """Fill defaults and derive columns in financials that are already parsed and deduplicated."""
    return fill_defaults(financials_df, FINANCIAL_DEFAULTS).withColumns(
        _derived_financials()
    )


def clean_attributes(raw: DataFrame) -> DataFrame:
    """Parse and deduplicate attributes, then fill defaults."""
    return fill_attributes(dedupe_rows(read_attributes(raw)))


def cleaned_financials(raw: DataFrame) -> DataFrame:
    """Parse and deduplicate financials, then fill defaults and derive columns."""
    return fill_financials(dedupe_rows(read_financials(raw)))


def clean_clickstream(raw: DataFrame) -> DataFrame:
    """Parse and deduplicate clickstream. Nulls are not filled until the gold layer."""
    return dedupe_rows(read_clickstream(raw))


@built_once
def _derived_financials() -> dict[str, Column]:
    return {
        "num_bank_accounts": clip_lower("num_bank_accounts", 0),
        "type_of_loan_clean": loan_type_category("type_of_loan"),
    }


def _read(
    raw: DataFrame, schema: Mapping[str, str], parsers: Mapping[str, ColumnParser]
) -> DataFrame:
    # Header casing varies. Lowercase the known columns and leave other names unchanged.
    names = [name.lower() if name.lower() in schema else name for name in raw.columns]
    df = raw if names == raw.columns else raw.toDF(*names)
    dtypes = dict(zip(names, (dtype for _, dtype in raw.dtypes)))
    missing = [name for name in [*KEY_COLS, *parsers] if name not in dtypes]
    if missing:
        raise ValueError(f"The table lacks the columns {missing}.")
    all_parsers = {DATE_COL: parse_date, **parsers}
    needed_parsers = {
        name: parser
        for name, parser in all_parsers.items()
        if dtypes[name] != _RESULT_TYPES.get(parser)
    }
    return parse_columns(df, needed_parsers)
