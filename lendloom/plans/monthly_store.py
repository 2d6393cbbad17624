"""Point-in-time gold, built incrementally by completed month without reading earlier silver or gold.

The only historical state a month needs is the value counts and each customer's first known loan
date. Both are persisted with every run, and are far smaller than their source rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer

from lendloom.functions.dates import month_start
from lendloom.functions.parsing import parse_date
from lendloom.layouts import CUSTOMER_COL, DATE_COL, MONTH_COL
from lendloom.operators.rows import union_by_name
from lendloom.plans import gold, point_in_time
from lendloom.plans.silver import FIRST_LOAN_DATE, first_loan_dates
from lendloom.session import map_in_parallel, run_in_parallel
from lendloom.sources.files import (
    collect_distinct_dates,
    read_parquet,
    overwrite_partitions,
    write_parquet,
)
from lendloom.sources.paths import list_paths
from lendloom.sources.scratch import stage, stage_partitioned
from lendloom.sources.tables import Bronze

_EFFECTIVE_MONTH_COLUMN = "_month_used"


class MonthlyStore:
    """A date-partitioned gold table, with run state under ``runs`` keyed by each run's last month.

    A run writes its months' value counts, ``quantiles``, ``vocabulary`` and gold partitions, and
    finally the first loan dates, which commit the run. Only committed runs count, and retrying an
    interrupted run overwrites the same paths. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.gold_path = f"{root}/monthly_gold"

    def runs(self) -> list[date]:
        """Return the last month of each committed run, oldest first."""
        success_markers = list_paths(
            self.spark, self._path("*", "first_loans/_SUCCESS")
        )
        return [date.fromisoformat(marker.split("/")[-3]) for marker in success_markers]

    def append(self, bronze: Bronze, through: date) -> None:
        """Append any months after the last run, up to and including the month of ``through``.

        Uses only the snapshots dated in those months and the loan rows that became available then.
        """
        spark, previous_runs, through = self.spark, self.runs(), through.replace(day=1)
        if previous_runs and through <= previous_runs[-1]:
            return
        last_run = max(previous_runs, default=None)

        def filter_new_rows(feed: str) -> DataFrame:
            return getattr(bronze, feed).filter(
                _in_month_range(_month_used(feed), last_run, through)
            )

        new_bronze = Bronze(*map(filter_new_rows, Bronze._fields))
        loans = new_bronze.loan_daily
        if last_run:
            # Treat each stored first loan date as a loan row on that date.
            first_loans = read_parquet(spark, self._path(last_run, "first_loans"))
            loans = union_by_name([loans, _to_raw_loan_rows(first_loans, loans)])
        timelines = stage(point_in_time.first_loan_timelines(loans))
        silver = point_in_time.build_month_end_silver(new_bronze, timelines)
        silver = gold.stage_inputs(silver).withColumn(MONTH_COL, month_start(DATE_COL))

        def update_count_history(
            table: str, columns: list[str], value_type: str
        ) -> DataFrame:
            new_counts = point_in_time.monthly_counts(silver, columns, value_type)
            write_parquet(new_counts, self._path(through, table))
            paths = [self._path(run, table) for run in [*previous_runs, through]]
            return spark.read.schema(new_counts.schema).parquet(*paths)

        numeric_counts, text_counts = run_in_parallel(
            spark,
            lambda: update_count_history(
                "number_counts", list(gold.FITTED_PERCENTILES), "double"
            ),
            lambda: update_count_history("text_counts", gold.TEXT_CATEGORIES, "string"),
        )
        months = collect_distinct_dates(
            text_counts.filter(_in_month_range(col(MONTH_COL), last_run, through)),
            MONTH_COL,
        )
        fit_path = self._path(through, "fit")
        gold_df = point_in_time.build_monthly_gold(
            silver, months, numeric_counts, text_counts, fit_path
        )
        overwrite_partitions(gold_df, self.gold_path, DATE_COL)
        candidate_dates = timelines.withColumn(
            FIRST_LOAN_DATE, explode_outer(f"{FIRST_LOAN_DATE}.day")
        )
        write_parquet(
            first_loan_dates(_to_raw_loan_rows(candidate_dates, loans)),
            self._path(through, "first_loans"),
        )

    def append_each(self, bronze: Bronze, months: Iterable[date]) -> None:
        """Append each of ``months`` not yet stored as a separate run, scanning bronze only once.

        The input rows are staged in monthly partitions, and each run reads only its own.
        """
        last_run = max(self.runs(), default=None)
        month_starts = {month.replace(day=1) for month in months}
        pending_months = sorted(
            month for month in month_starts if last_run is None or month > last_run
        )
        if not pending_months:
            return

        def stage_feed(feed: str) -> DataFrame:
            df = getattr(bronze, feed).withColumn(
                _EFFECTIVE_MONTH_COLUMN, _month_used(feed)
            )
            return stage_partitioned(
                df.filter(
                    _in_month_range(
                        col(_EFFECTIVE_MONTH_COLUMN), last_run, pending_months[-1]
                    )
                ),
                _EFFECTIVE_MONTH_COLUMN,
            )

        staged_feeds = map_in_parallel(self.spark, stage_feed, Bronze._fields)
        for after, through in zip([last_run, *pending_months], pending_months):
            partition_filter = _in_month_range(
                col(_EFFECTIVE_MONTH_COLUMN), after, through
            )
            self.append(
                Bronze(
                    *(
                        df.filter(partition_filter).drop(_EFFECTIVE_MONTH_COLUMN)
                        for df in staged_feeds
                    )
                ),
                through,
            )

    def read(self) -> DataFrame:
        """Read the stored gold table."""
        return gold.read_gold(self.spark, self.gold_path)

    def _path(self, run: date | str, table: str) -> str:
        return f"{self.root}/runs/{run}/{table}"


def _month_used(feed: str) -> Column:
    """Return a raw row's effective month: by availability for loans, otherwise by snapshot date."""
    return (
        point_in_time.available_month()
        if feed == "loan_daily"
        else month_start(parse_date(DATE_COL))
    )


def _in_month_range(month: Column, after: date | None, through: date) -> Column:
    return (month <= through) & (month > after if after else True)


def _to_raw_loan_rows(first_loans: DataFrame, template_df: DataFrame) -> DataFrame:
    """Convert first loan dates to raw loan rows on those dates, in the schema of ``template_df``."""
    ((_, stored_type),) = template_df.select(DATE_COL).dtypes
    loan_date = col(FIRST_LOAN_DATE).cast(stored_type).alias(DATE_COL)
    return union_by_name(
        [template_df.limit(0), first_loans.select(CUSTOMER_COL, loan_date)]
    )
