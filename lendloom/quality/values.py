"""Value-level data quality checks: cast failures, numeric profiles and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    btrim,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    min_by,
    stddev_samp,
    struct,
    when,
)

from lendloom.functions.parsing import cast_int, finite, parse_date
from lendloom.layouts import BRONZE_TABLES, DATE_COL, FEED_SCHEMAS, KEY_COLS
from lendloom.operators.quantiles import fit_quantiles
from lendloom.operators.rows import melt, parse_columns, union_by_name
from lendloom.plans.cleaning import FINANCIAL_PARSERS, read_financials
from lendloom.sources.scratch import create_small_df, stage
from lendloom.sources.tables import Bronze

# Tukey's outer fences lie three interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3
FENCE_TOLERANCE = 1e-9

# Floating-point sums depend on addition order, so these are rounded to cents for distinct counts.
SUMMED_COLUMNS = ["total_loan_amount", "total_overdue_amt"]

_COLUMN_PARSERS = {DATE_COL: parse_date, "age": cast_int, **FINANCIAL_PARSERS}
_NUMERIC_TYPES = {"int", "bigint", "double"}


def count_cast_failures(bronze: Bronze) -> DataFrame:
    """Count the values that become null in each string column parsed as a date or number.

    A failed value is recoverable if it parses after trimming leading and trailing underscores.
    """
    parsed_cols_by_feed = {
        feed: [
            name
            for name, dtype in schema.items()
            if dtype == "string" and name in _COLUMN_PARSERS
        ]
        for feed, schema in FEED_SCHEMAS.items()
    }
    group_cols = ["table_name", "column_name"]

    def get_cast_results(feed: str) -> DataFrame:
        result_structs = [
            struct(
                lit(BRONZE_TABLES[feed]).alias("table_name"),
                lit(name).alias("column_name"),
                col(name).isNull().alias("is_null"),
                when(
                    _COLUMN_PARSERS[name](name).isNull(), col(name).cast("string")
                ).alias("lost"),
            )
            for name in parsed_cols_by_feed[feed]
        ]
        return getattr(bronze, feed).select(inline(array(*result_structs)))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    stripped = btrim("lost", lit("_"))
    is_recoverable = coalesce(
        *(
            when(
                col("column_name") == name, _COLUMN_PARSERS[name](stripped).isNotNull()
            )
            for name in dict.fromkeys(sum(parsed_cols_by_feed.values(), []))
        )
    )
    is_cast_failure = col("lost").isNotNull()
    frequency_order = when(is_cast_failure, struct(-col("count"), "lost"))
    failure_counts = (
        union_by_name(map(get_cast_results, FEED_SCHEMAS))
        .groupBy(*group_cols, "is_null", "lost")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(col("is_null")).alias("null_count"),
            count_rows_where(is_cast_failure).alias("unreadable_count"),
            count_rows_where(is_recoverable).alias("recoverable_count"),
            min_by("lost", frequency_order).alias("top_unreadable"),
        )
    )
    table_columns = [
        (BRONZE_TABLES[f], name)
        for f, names in parsed_cols_by_feed.items()
        for name in names
    ]
    columns_df = create_small_df(
        failure_counts.sparkSession,
        table_columns,
        "table_name string, column_name string",
    )
    return columns_df.join(failure_counts, group_cols, "left").fillna(0)


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Profile numeric columns in one pass: missing and exact distinct counts, range, mean, stddev."""
    columns = [name for name, dtype in df.dtypes if dtype in _NUMERIC_TYPES]
    value = col("value")
    distinct_key = when(
        col("column_name").isin(SUMMED_COLUMNS), F.round(value, 2)
    ).otherwise(value)
    counts = {
        "value_count": F.count(value),
        "missing_count": count_if(value.isNull()),
        "zero_count": count_if(value == 0),
        "negative_count": count_if(value < 0),
        "distinct_count": count_distinct(distinct_key),
    }
    profile = (
        melt(df, [], columns)
        .withColumn("value", finite(value))
        .groupBy("column_name")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
        )
    )
    columns_df = create_small_df(
        df.sparkSession, [[n] for n in columns], "column_name string"
    )
    return columns_df.join(profile, "column_name", "left").fillna(0, list(counts))


def find_outliers(raw_financials: DataFrame) -> DataFrame:
    """Return one row per financial value outside its column's Tukey fences, using exact quartiles."""
    columns = list(FINANCIAL_PARSERS)
    parsed_df = parse_columns(
        read_financials(raw_financials), dict.fromkeys(columns, finite)
    )
    staged_df = stage(parsed_df.select(*KEY_COLS, *columns))
    quartiles = fit_quantiles(staged_df, dict.fromkeys(columns, (25, 75)), exact=True)
    quartiles_df = create_small_df(
        staged_df.sparkSession,
        [(name, *quartiles.values(name, (25, 75))) for name in columns],
        "column_name string, first double, third double",
    )
    fence_offset = IQR_MULTIPLIER * (col("third") - col("first"))
    fences = quartiles_df.withColumns(
        {
            "low_fence": col("first") - fence_offset,
            "high_fence": col("third") + fence_offset,
        }
    )
    value = col("value")
    excess = greatest(col("low_fence") - value, value - col("high_fence"))
    return (
        melt(staged_df, KEY_COLS, columns)
        .join(broadcast(fences), "column_name")
        .filter(excess > FENCE_TOLERANCE)
        .select(
            *KEY_COLS,
            "column_name",
            value.alias("outlier_value"),
            "low_fence",
            "high_fence",
        )
    )
