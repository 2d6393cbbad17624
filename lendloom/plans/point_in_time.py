"""Point-in-time gold, built as of each month end to prevent leakage of future data.

Silver is scanned a few times in total, not once per month. Quantiles are computed for all months
together, and vocabularies come from cumulative monthly counts. The number of months is inherently
small, so tables with one row per month are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    get,
    greatest,
    isnan,
    lit,
    sort_array,
    struct,
    when,
)

from lendloom.functions.dates import month_index, month_start, utc_date
from lendloom.functions.features import bucket_by_edges
from lendloom.functions.parsing import parse_date
from lendloom.layouts import CUSTOMER_COL, DATE_COL, MONTH_COL
from lendloom.operators.categories import with_categorical_metadata
from lendloom.operators.joins import LookupTable
from lendloom.operators.narrowing import find_exact_expanding_quantiles
from lendloom.operators.ordering import rank_within
from lendloom.operators.rows import melt, select_features, with_all
from lendloom.plans import cleaning, gold
from lendloom.plans.silver import FIRST_LOAN_DATE, build_silver
from lendloom.sources.files import collect_distinct_dates, write_parquet
from lendloom.sources.paths import qualify_path
from lendloom.sources.scratch import create_small_df
from lendloom.sources.tables import Bronze

_HISTORY_COLUMN = "credit_history_age"
_QUANTILE_COLUMNS = {
    name: [f"{name}_p{percentile}" for percentile in percentiles]
    for name, percentiles in gold.FITTED_PERCENTILES.items()
}


def monthly_gold(bronze: Bronze, fit_path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Build a gold row for each dated silver row, using parameters fitted as of its month end.

    Each month's fit is saved to the ``quantiles`` and ``vocabulary`` tables under ``fit_path``.
    ``keep`` lists additional columns to return, such as the unencoded categories.
    """
    silver = gold.stage_inputs(build_month_end_silver(bronze)).withColumn(
        MONTH_COL, month_start(DATE_COL)
    )
    numeric_counts = melt(silver, [MONTH_COL], list(_QUANTILE_COLUMNS)).withColumn(
        "count", lit(1)
    )
    text_counts = monthly_counts(silver, gold.TEXT_CATEGORIES, "string")
    return build_monthly_gold(
        silver,
        collect_distinct_dates(silver, MONTH_COL),
        numeric_counts,
        text_counts,
        fit_path,
        keep,
    )


def monthly_counts(
    silver: DataFrame, columns: Sequence[str], value_type: str
) -> DataFrame:
    """Return the ``count`` of each ``value``, including null, per month and ``column_name``."""
    return (
        melt(silver, [MONTH_COL], columns, value_type)
        .groupBy(MONTH_COL, "column_name", "value")
        .count()
    )


def build_monthly_gold(
    silver: DataFrame,
    months: Sequence[date],
    numeric_counts: DataFrame,
    text_counts: DataFrame,
    fit_path: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build gold for the silver rows in ``months``, using counts from those and earlier months."""
    quantiles = write_parquet(
        monthly_quantiles(numeric_counts, months), f"{fit_path}/quantiles"
    )
    vocabulary = monthly_vocabulary(numeric_counts, text_counts, quantiles, months)
    vocabulary = write_parquet(vocabulary, f"{fit_path}/vocabulary")

    vocabulary_sizes = vocabulary.groupBy(MONTH_COL).agg(
        *(
            count_if(col("column_name") == name).alias(f"_size_{name}")
            for name in gold.CATEGORIES
        )
    )
    thresholds = [list(map(col, names)) for names in _QUANTILE_COLUMNS.values()]
    df = gold.with_row_features(silver).join(
        broadcast(quantiles.join(vocabulary_sizes, MONTH_COL)), MONTH_COL
    )
    df = df.withColumns(gold.fitted_features(*thresholds))
    code_lookup = LookupTable(
        vocabulary.drop("row_count"), [MONTH_COL, "column_name", "category"]
    )
    vocabulary_path = qualify_path(silver.sparkSession, f"{fit_path}/vocabulary")
    for name in gold.CATEGORIES:
        column_codes = code_lookup.table.filter(col("column_name") == name).select(
            MONTH_COL, "category", "code"
        )
        keyed_df = df.withColumn("category", col(name).cast("string"))
        code = with_categorical_metadata(
            coalesce("code", f"_size_{name}"), name, vocabulary_path
        )
        df = (
            code_lookup.part(column_codes, [MONTH_COL, "category"])
            .join(keyed_df)
            .select("*", code)
        )
        df = df.drop("category", "code")
    return select_features(df, [*gold.GOLD_COLUMN_TYPES, *keep])


def available_month() -> Column:
    """Return the month a raw loan row becomes available: the later of its date and posting date."""
    return month_start(greatest(parse_date(DATE_COL), utc_date("posted_at")))


def first_loan_timelines(raw_loans: DataFrame) -> DataFrame:
    """Collect each customer's candidate first loan dates (``day``) by available month (``known``).

    Each array has at most one entry per month, and is empty if the customer has no dated rows.
    """
    loans = with_all(
        cleaning.read_loans(raw_loans.withColumn("known", available_month())),
        [CUSTOMER_COL],
    )
    earliest_dates = loans.groupBy(CUSTOMER_COL, "known").agg(
        F.min(DATE_COL).alias("day")
    )
    dated_entry = when(col("day").isNotNull(), struct("known", "day"))
    timelines = earliest_dates.groupBy(CUSTOMER_COL).agg(
        sort_array(collect_list(dated_entry)).alias("months")
    )
    # A date later than the first available one can never be the minimum.
    candidates = F.filter(
        "months", lambda entry: entry["day"] <= get("months", 0)["day"]
    )
    return timelines.select(CUSTOMER_COL, candidates.alias(FIRST_LOAN_DATE))


def build_month_end_silver(
    bronze: Bronze, timelines: DataFrame | None = None
) -> DataFrame:
    """Build the dated silver rows, each using only loan rows dated and posted by its month end.

    When ``bronze`` holds only some months, pass the ``first_loan_timelines`` of the full history.
    """
    timelines = (
        first_loan_timelines(bronze.loan_daily) if timelines is None else timelines
    )
    on_time_loans = bronze.loan_daily.filter(
        available_month() == month_start(parse_date(DATE_COL))
    )
    silver = with_all(
        build_silver(bronze._replace(loan_daily=on_time_loans), timelines), [DATE_COL]
    )
    available_entries = F.filter(
        FIRST_LOAN_DATE, lambda entry: entry["known"] <= col(DATE_COL)
    )
    return silver.withColumn(FIRST_LOAN_DATE, array_min(available_entries["day"]))


def monthly_quantiles(numeric_counts: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return one row per month with gold's exact quantiles over that and all earlier months."""
    periods = {12 * month.year + month.month: month for month in months}
    percentiles_by_column = gold.FITTED_PERCENTILES
    values = numeric_counts.withColumn("period", month_index(MONTH_COL)).filter(
        ~isnan("value")
    )
    quantiles = find_exact_expanding_quantiles(
        values, percentiles_by_column, col("count"), list(periods)
    )
    keys = [
        (name, percentile)
        for name, percentiles in percentiles_by_column.items()
        for percentile in percentiles
    ]
    rows = [
        (month, *(quantiles.get((*key, period), [None])[0] for key in keys))
        for period, month in periods.items()
    ]
    columns = [
        f"{column} double" for names in _QUANTILE_COLUMNS.values() for column in names
    ]
    return create_small_df(
        numeric_counts.sparkSession, rows, ", ".join([f"{MONTH_COL} date", *columns])
    )


def monthly_vocabulary(
    numeric_counts: DataFrame,
    text_counts: DataFrame,
    quantiles: DataFrame,
    months: Sequence[date],
) -> DataFrame:
    """Return the categories seen up to and including each month, ranked by frequency."""
    months_array = lit(list(months)).cast("array<date>")
    as_of_month = explode(F.filter(months_array, lambda month: month >= col(MONTH_COL)))
    text_counts = with_all(text_counts, ["value"]).withColumn(MONTH_COL, as_of_month)
    history_counts = numeric_counts.filter(
        col("column_name") == _HISTORY_COLUMN
    ).groupBy(MONTH_COL, "value")
    history_counts = history_counts.agg(F.sum("count").alias("count")).withColumn(
        MONTH_COL, as_of_month
    )
    bucket = bucket_by_edges(
        "value", list(map(col, _QUANTILE_COLUMNS[_HISTORY_COLUMN]))
    ).cast("string")
    bucket_counts = history_counts.join(broadcast(quantiles), MONTH_COL).select(
        MONTH_COL,
        lit("hist_bucket").alias("column_name"),
        bucket.alias("value"),
        "count",
    )
    counts = (
        text_counts.unionByName(bucket_counts)
        .groupBy(MONTH_COL, "column_name", col("value").alias("category"))
        .agg(F.sum("count").alias("row_count"))
    )
    ranked = rank_within(
        counts, [MONTH_COL, "column_name"], [desc("row_count"), "category"], "code"
    )
    return ranked.withColumn("code", col("code").cast("int"))
