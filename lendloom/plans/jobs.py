"""Jobs that build and maintain the bronze, silver and gold layers.

Each job takes a Spark session and a data directory. Jobs that write tables use ``output_dir``
(default: a new directory under ``spark.checkpoint.dir``) and return the written data. Jobs that
read silver build it from the data directory, unless ``silver_path`` points to an existing table.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendloom.functions.dates import month_start
from lendloom.functions.parsing import parse_date
from lendloom.layouts import (
    BRONZE_TABLES,
    CUSTOMER_COL,
    DATE_COL,
    FEED_SCHEMAS,
    KEY_COLS,
    MONTH_COL,
    to_ddl,
)
from lendloom.operators.categories import fit_categories, find_new_categories
from lendloom.operators.quantiles import QUARTILES, Quantiles, fit_quantiles
from lendloom.operators.rows import with_all
from lendloom.plans import corrections, gold, incremental, point_in_time, publishing
from lendloom.plans.bronze import ingest_csv
from lendloom.plans.bucketed_silver import BucketedSilver
from lendloom.plans.cleaning import cleaned_financials
from lendloom.plans.deliveries import IncrementalLake, get_file_arrivals
from lendloom.plans.gold import FREEZE_DATE, GoldFit
from lendloom.plans.monthly_store import MonthlyStore
from lendloom.plans.refresh import Lake, refresh
from lendloom.plans.silver import (
    build_silver,
    aggregate_loans_with_first_date,
    load_silver,
    store_silver,
)
from lendloom.session import map_in_parallel, run_in_parallel
from lendloom.sources.bloom_index import BloomIndex
from lendloom.sources.feeds import LINE_END, export_feed
from lendloom.sources.files import (
    collect_distinct_dates,
    read_parquet,
    write_parquet,
    write_partitioned,
)
from lendloom.sources.merge_table import MergeTable
from lendloom.sources.paths import is_complete
from lendloom.sources.scratch import resolve_output_dir, stage
from lendloom.sources.tables import Bronze, bronze_paths, read_table, table_path
from lendloom.sources.versions import get_next_version_path

# Default start timestamp for an incremental refresh.
INCREMENT_START = datetime(2024, 12, 15, tzinfo=timezone.utc)

# Files that arrive before this timestamp form the initial load of an incremental lake.
FIRST_BUILD_END = datetime(2024, 7, 1, tzinfo=timezone.utc)


def bronze_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the customer attribute CSV files into a typed, uncleaned table."""
    return _land(spark, data_dir, "attributes", output_dir)


def bronze_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the customer financials CSV files into a typed, uncleaned table."""
    return _land(spark, data_dir, "financials", output_dir)


def bronze_clickstream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the clickstream CSV files into a typed, uncleaned table."""
    return _land(spark, data_dir, "clickstream", output_dir)


def bronze_loan_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the daily loan CSV files into a typed, uncleaned table."""
    return _land(spark, data_dir, "loan_daily", output_dir)


def silver_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and join the four bronze tables, and write the silver table of customer snapshots."""
    lake = Lake.under(resolve_output_dir(spark, output_dir))
    return store_silver(spark, bronze_paths(data_dir), lake.silver)


def silver_bucketed_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four cleaned tables bucketed by join key, and join them without a shuffle."""
    silver = BucketedSilver(spark, f"{resolve_output_dir(spark, output_dir)}/bucketed")
    silver.store(Bronze.read(spark, data_dir))
    return silver.read()


def silver_bucketed_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct the financials of bucketed silver, without rewriting its other three tables.

    The first run starts by writing the uncorrected tables.
    """
    bronze = Bronze.read(spark, data_dir)
    silver = BucketedSilver(spark, f"{resolve_output_dir(spark, output_dir)}/bucketed")
    if not silver.exists():
        silver.store(bronze)
    restatements = read_table(spark, data_dir, "financial_corrections")
    silver.store(
        incremental.with_corrections(bronze, restatements), changed=["financials"]
    )
    return silver.read()


def gold_feature_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Write silver, then build and write the gold feature table, partitioned by date."""
    lake = Lake.under(resolve_output_dir(spark, output_dir))
    store_silver(spark, bronze_paths(data_dir), lake.silver)
    return gold.store_gold(spark, lake.silver, lake.gold, lake.fit, exact)


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild bronze, silver and the gold feature table from the four CSV feeds."""
    root = resolve_output_dir(spark, output_dir)
    lines = read_table(spark, data_dir, "feed_lines")
    csv_dirs = map_in_parallel(
        spark, lambda feed: export_feed(lines, feed, f"{root}/csv/{feed}"), FEED_SCHEMAS
    )
    return refresh(
        spark, dict(zip(FEED_SCHEMAS, csv_dirs)), Lake.under(root), line_end=LINE_END
    )


def feed_delivery_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_build_end: datetime = FIRST_BUILD_END,
) -> DataFrame:
    """Incrementally load new CSV files through bronze, silver and gold, without refitting.

    The first run starts with an initial load of the files that arrived before ``first_build_end``.
    """
    lake = IncrementalLake(spark, resolve_output_dir(spark, output_dir))
    lines = read_table(spark, data_dir, "feed_lines")
    arrivals = get_file_arrivals(lines)
    if not lake.deliveries():
        # Materialize the file list, which the initial load and the next delivery both use.
        arrivals = stage(arrivals)
        lake.take(lines, first_build_end, arrivals)
    lake.take(lines, arrivals=arrivals)
    return lake.gold()


def delivery_bloom_skipping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up loan rows for customers with removed financials, using Bloom filters to skip files.

    Each run first indexes the loan files delivered since the previous run.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/loan_filters"
    index = BloomIndex(spark, table_path(data_dir, "loan_daily"), CUSTOMER_COL, path)
    index.update()
    return index.lookup(
        read_table(spark, data_dir, "financial_corrections").filter("is_removal")
    )


def clean_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned financials as a standalone table, including rows that silver excludes."""
    cleaned_df = cleaned_financials(read_table(spark, data_dir, "customer_financials"))
    return write_parquet(
        cleaned_df, f"{resolve_output_dir(spark, output_dir)}/clean_financials"
    )


def loan_snapshot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan rows by customer and date, including dates without a snapshot."""
    return aggregate_loans_with_first_date(read_table(spark, data_dir, "loan_daily"))


def fitted_quantiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    silver_path: str | None = None,
) -> DataFrame:
    """Fit and save the five quantiles used by gold, within a rank error of 0.001."""
    quantiles = fit_quantiles(
        load_silver(spark, data_dir, silver_path), gold.FITTED_PERCENTILES
    )
    return _store_quantiles(spark, quantiles, output_dir)


def fitted_quantiles_exact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    silver_path: str | None = None,
) -> DataFrame:
    """Fit and save the five exact quantiles, so features are reproducible on any cluster."""
    numeric_df = stage(
        load_silver(spark, data_dir, silver_path).select(*gold.FITTED_PERCENTILES)
    )
    quantiles = fit_quantiles(numeric_df, gold.FITTED_PERCENTILES, exact=True)
    return _store_quantiles(spark, quantiles, output_dir)


def category_vocabularies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    silver_path: str | None = None,
) -> DataFrame:
    """Fit and save the frequency-ranked vocabularies that encode the five categorical columns."""
    silver = load_silver(spark, data_dir, silver_path)
    input_df = stage(silver.select("credit_history_age", *gold.TEXT_CATEGORIES))
    quartiles = fit_quantiles(input_df, {"credit_history_age": QUARTILES}, exact=True)
    lake = Lake.under(resolve_output_dir(spark, output_dir))
    return write_parquet(
        gold.fit_vocabulary(input_df, quartiles), f"{lake.fit}/vocabulary"
    )


def vocabulary_extension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FREEZE_DATE,
    silver_path: str | None = None,
) -> DataFrame:
    """Append new categories to the saved vocabularies, and compare their codes with a full refit.

    The first run starts by saving vocabularies fitted on the snapshots before ``cutoff``.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/stable_vocabulary"
    columns = gold.TEXT_CATEGORIES
    silver = load_silver(spark, data_dir, silver_path)
    input_df = stage(with_all(silver, [DATE_COL]).select(DATE_COL, *columns))
    if not is_complete(spark, path):
        initial_vocabulary = fit_categories(
            input_df.filter(col(DATE_COL) < cutoff), columns
        )
        write_parquet(initial_vocabulary.withColumn("is_new", lit(False)), path)
    saved_vocabulary = read_parquet(spark, path)
    new_categories, refit_vocabulary = run_in_parallel(
        spark,
        lambda: find_new_categories(
            saved_vocabulary, input_df.filter(col(DATE_COL) >= cutoff), columns
        ),
        lambda: fit_categories(input_df, columns),
    )
    new_categories.write.parquet(path, mode="append")
    join_keys = ["column_name", "category"]
    return (
        read_parquet(spark, path, saved_vocabulary.schema)
        .select(*join_keys, "is_new", col("code").alias("stable_code"))
        .join(
            refit_vocabulary.select(*join_keys, col("code").alias("refit_code")),
            join_keys,
        )
    )


def gold_date_range_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = date(2024, 4, 1),
    last: date = date(2024, 6, 30),
) -> DataFrame:
    """Read a date range from the gold table, scanning only the matching partitions.

    The first run starts by writing gold with exact quantiles.
    """
    lake = Lake.under(resolve_output_dir(spark, output_dir))
    if not is_complete(spark, lake.gold):
        silver = _load_gold_inputs(spark, data_dir)
        fit = GoldFit.fit(silver, exact=True).save(lake.fit)
        write_partitioned(fit.transform(silver), lake.gold, DATE_COL)
    return gold.read_gold(spark, lake.gold, first, last)


def gold_frozen_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FREEZE_DATE,
    silver_path: str | None = None,
) -> DataFrame:
    """Fit on snapshots before ``cutoff``, save the fit, and transform the rest without refitting."""
    lake = Lake.under(resolve_output_dir(spark, output_dir))
    silver = _load_gold_inputs(spark, data_dir, silver_path)
    GoldFit.fit_before(silver, cutoff).save(lake.fit)
    gold_df = GoldFit.load(spark, lake.fit).transform(
        silver.filter(col(DATE_COL) >= cutoff)
    )
    return write_partitioned(gold_df, lake.gold, DATE_COL)


def gold_point_in_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write point-in-time gold rows for each month, using only data available at month end."""
    root = resolve_output_dir(spark, output_dir)
    gold_df = point_in_time.monthly_gold(
        Bronze.read(spark, data_dir), f"{root}/monthly_fit"
    )
    return write_partitioned(gold_df, f"{root}/monthly_gold", DATE_COL)


def gold_point_in_time_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_appended: date = date(2024, 10, 1),
) -> DataFrame:
    """Append each new month to point-in-time gold, reusing the saved counts of earlier months.

    The first run starts by loading all months before that of ``first_appended`` in one batch.
    """
    bronze = Bronze.read(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    store = MonthlyStore(spark, root)
    months = collect_distinct_dates(
        bronze.attributes.select(month_start(parse_date(DATE_COL)).alias(MONTH_COL)),
        MONTH_COL,
    )
    store.append(bronze, first_appended.replace(day=1) - timedelta(days=1))
    store.append_each(bronze, months)
    return store.read()


def gold_partition_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = date(2024, 9, 1),
    last: date = date(2024, 9, 30),
) -> DataFrame:
    """Backfill a date range of the gold table from corrected financials, using its saved fit.

    The first run starts by writing gold from the uncorrected tables, using a frozen fit.
    """
    root = resolve_output_dir(spark, output_dir)
    lake = Lake.under(root)
    if not is_complete(spark, lake.gold):
        gold_frozen_statistics(spark, data_dir, root)
    corrected_bronze = incremental.with_corrections(
        Bronze.read(spark, data_dir),
        read_table(spark, data_dir, "financial_corrections"),
    )
    fit = GoldFit.load(spark, lake.fit)
    return incremental.backfill_gold(corrected_bronze, fit, lake.gold, first, last)


def gold_change_report(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FREEZE_DATE,
    silver_path: str | None = None,
) -> DataFrame:
    """Report the features that corrections would change in snapshots on or after ``cutoff``."""
    silver = _load_gold_inputs(spark, data_dir, silver_path)
    fit = GoldFit.fit_before(silver, cutoff)
    restatements = read_table(spark, data_dir, "financial_corrections")
    return incremental.find_feature_changes(
        silver.filter(col(DATE_COL) >= cutoff), restatements, fit
    )


def gold_publish_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    silver_path: str | None = None,
) -> DataFrame:
    """Validate each date of a new gold table; publish those that pass and quarantine the rest."""
    root = resolve_output_dir(spark, output_dir)
    silver = _load_gold_inputs(spark, data_dir, silver_path)
    fit = GoldFit.fit(silver).save(
        get_next_version_path(spark, f"{root}/published_fit")
    )
    candidate_df = fit.transform(silver)
    return publishing.validate_and_publish(
        candidate_df, f"{root}/published", f"{root}/quarantine"
    )


def latest_customer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    silver_path: str | None = None,
) -> DataFrame:
    """Overwrite the serving table with the latest feature row for each customer."""
    root = resolve_output_dir(spark, output_dir)
    silver = _load_gold_inputs(spark, data_dir, silver_path)
    fit = GoldFit.fit(silver, exact=True).save(
        get_next_version_path(spark, f"{root}/serving_fit")
    )
    return publishing.write_serving_table(fit.transform(silver), f"{root}/serving")


def financials_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrections into the financials table, which the first run loads from bronze."""
    root = resolve_output_dir(spark, output_dir)
    table = MergeTable(spark, f"{root}/financials", KEY_COLS)
    quarantine = MergeTable(spark, f"{root}/unkeyed_corrections", ["correction_id"])
    if table.version() < 0:
        corrections.store_financials(
            table, read_table(spark, data_dir, "customer_financials")
        )
    restatements = read_table(spark, data_dir, "financial_corrections")
    corrections.merge_corrections(table, quarantine, restatements)
    return corrections.read_current_financials(table)


def silver_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = INCREMENT_START,
) -> DataFrame:
    """Incrementally refresh the silver table with data that arrived at or after ``since``.

    The first run starts by writing silver as of just before that timestamp.
    """
    bronze = Bronze.read(spark, data_dir)
    restatements = read_table(spark, data_dir, "financial_corrections")
    table = MergeTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/current_silver", [CUSTOMER_COL]
    )
    if table.version() < 0:
        table.replace(
            build_silver(incremental.bronze_before(bronze, restatements, since))
        )
    incremental.refresh_silver_since(table, bronze, restatements, since)
    return table.read()


def _load_gold_inputs(
    spark: SparkSession, data_dir: str, silver_path: str | None = None
) -> DataFrame:
    silver = load_silver(spark, data_dir, silver_path)
    return silver if silver_path else gold.stage_inputs(silver)


def _store_quantiles(
    spark: SparkSession, fitted: Quantiles, output_dir: str | None
) -> DataFrame:
    lake = Lake.under(resolve_output_dir(spark, output_dir))
    return write_parquet(fitted.to_table(spark), f"{lake.fit}/quantiles")


def _land(
    spark: SparkSession, data_dir: str, feed: str, output_dir: str | None
) -> DataFrame:
    root = resolve_output_dir(spark, output_dir)
    csv_dir = export_feed(
        read_table(spark, data_dir, "feed_lines"), feed, f"{root}/csv/{feed}"
    )
    target_path = table_path(Lake.under(root).bronze, BRONZE_TABLES[feed])
    return ingest_csv(
        spark, csv_dir, target_path, to_ddl(FEED_SCHEMAS[feed]), line_end=LINE_END
    )
