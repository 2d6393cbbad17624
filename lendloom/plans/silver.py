"""Silver: one table of customer snapshots, cleaned and joined.

The attributes table is the spine and determines which snapshots exist. Each of its rows yields one
row per combination of matching financials and clickstream rows, enriched with that day's loan
totals and the customer's first loan date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lendloom.layouts import CUSTOMER_COL, DATE_COL, KEY_COLS
from lendloom.operators.aggregates import aggregate_snapshots, first_seen
from lendloom.operators.joins import (
    join_entity,
    join_salted,
    validate_no_shared_columns,
)
from lendloom.operators.rows import (
    dedupe_rows,
    select_features,
    union_by_name,
    with_all,
)
from lendloom.operators.skew import HotKeys
from lendloom.plans import cleaning
from lendloom.sources.files import read_parquet, write_parquet
from lendloom.sources.tables import Bronze

FIRST_LOAN_DATE = "first_loan_date"


class SilverInputs(NamedTuple):
    """The cleaned join inputs, spine first, with their hot keys salted.

    ``nameless`` holds the spine rows with a null customer ID when there are too many to join.
    """

    sides: Sequence[DataFrame]
    nameless: Sequence[DataFrame]
    hot: HotKeys

    def join(self) -> DataFrame:
        """Join the inputs to produce the silver rows."""
        silver = union_by_name(
            [join_salted(self.sides, KEY_COLS, self.hot), *self.nameless]
        )
        other_columns = [name for name in silver.columns if name != FIRST_LOAN_DATE]
        return select_features(silver, [*other_columns, FIRST_LOAN_DATE])


def loan_measures() -> dict[str, Column]:
    """Return silver's per-key loan aggregate expressions. Duplicate rows are included."""
    return {
        "total_loan_amount": F.sum("loan_amt"),
        "total_overdue_amt": F.sum("overdue_amt"),
        "max_balance": F.max("balance"),
        "num_installments": count("*"),
    }


def aggregate_loans(raw_loans: DataFrame) -> DataFrame:
    """Aggregate the loan measures per customer and date."""
    return aggregate_snapshots(
        cleaning.drop_null_keys(cleaning.read_loans(raw_loans)),
        KEY_COLS,
        loan_measures(),
    )


def first_loan_dates(raw_loans: DataFrame) -> DataFrame:
    """Return each customer's earliest date across all their loan rows."""
    loans = with_all(cleaning.read_loans(raw_loans), [CUSTOMER_COL])
    return first_seen(loans, CUSTOMER_COL, DATE_COL, FIRST_LOAN_DATE)


def aggregate_loans_with_first_date(raw_loans: DataFrame) -> DataFrame:
    """Add the first loan date to the loan totals, windowing over one row per customer and date."""
    first_date = F.min(DATE_COL).over(Window.partitionBy(CUSTOMER_COL))
    return aggregate_loans(raw_loans).withColumn(FIRST_LOAN_DATE, first_date)


def build_silver(
    bronze: Bronze,
    first_loans: DataFrame | None = None,
    extras: Sequence[DataFrame] = (),
) -> DataFrame:
    """Build the silver rows. Extra columns in the three snapshot tables are passed through.

    When ``bronze`` holds only some dates, pass ``first_loans`` computed from the full history.
    ``extras`` are additional tables with one row per key, joined without reshuffling silver.
    """
    return prepare_silver_inputs(bronze, first_loans, extras).join()


def prepare_silver_inputs(
    bronze: Bronze,
    first_loans: DataFrame | None = None,
    extras: Sequence[DataFrame] = (),
    partitions: int | None = None,
) -> SilverInputs:
    """Prepare the join inputs for ``build_silver``. ``partitions`` overrides the partition count.

    Each wide table is shuffled once, by join key, and that partitioning is reused for deduplication
    and all joins. A key too large for one task is deduplicated beforehand, and salted if it is
    still too large.
    """
    attributes = cleaning.read_attributes(bronze.attributes)
    financials = cleaning.read_financials(bronze.financials)
    clicks = cleaning.read_clickstream(bronze.clickstream)
    # Loans cover many more dates than snapshots do, and only snapshot dates can match in the join.
    per_key_tables = [
        aggregate_loans(
            cleaning.filter_to_matching_dates(bronze.loan_daily, attributes)
        ),
        *extras,
    ]
    first_loans = (
        first_loan_dates(bronze.loan_daily) if first_loans is None else first_loans
    )
    validate_no_shared_columns(
        [attributes, financials, clicks, *per_key_tables, first_loans], KEY_COLS
    )

    # A key can be hot only if its customer is, so checking that one column for skew usually suffices.
    hot_customers = HotKeys.find([attributes, financials, clicks], [CUSTOMER_COL])
    null_customer_dfs = []
    if hot_customers:
        # The most frequent ID is usually null. Those rows never match, so they bypass the joins.
        deduplicated_df = dedupe_rows(attributes.filter(col(CUSTOMER_COL).isNull()))
        null_customer_dfs = [cleaning.fill_attributes(deduplicated_df)]
        attributes = with_all(attributes, [CUSTOMER_COL])
        hot_customers = hot_customers.without_nulls()
    sides = [
        attributes,
        cleaning.drop_null_keys(financials),
        cleaning.drop_null_keys(clicks),
    ]
    hot_keys = HotKeys.find(sides, KEY_COLS) if hot_customers else HotKeys()
    (attributes, financials, clicks), hot_keys = hot_keys.thin_out(sides)

    def repartition_and_dedupe(df: DataFrame, side: int) -> DataFrame:
        partition_args = [partitions] if partitions else []
        shuffled = hot_keys.spread(df, side, side == 0).repartition(
            *partition_args, *KEY_COLS, *hot_keys.part_columns
        )
        return dedupe_rows(shuffled, derived=[FIRST_LOAN_DATE])

    # Run the only customer-level join first, while the rows are still narrow.
    spine = join_entity(
        attributes, first_loans, CUSTOMER_COL, hot=hot_customers.of_side(0)
    )
    # Fill defaults before the join, so that a snapshot without financials keeps its nulls.
    cleaned = [
        cleaning.fill_attributes(repartition_and_dedupe(spine, 0)),
        cleaning.fill_financials(repartition_and_dedupe(financials, 1)),
        repartition_and_dedupe(clicks, 2),
        *(
            hot_keys.spread(df, side)
            for side, df in enumerate(per_key_tables, start=len(sides))
        ),
    ]
    return SilverInputs(cleaned, null_customer_dfs, hot_keys)


def store_silver(
    spark: SparkSession, bronze_paths: Mapping[str, str], silver_path: str
) -> DataFrame:
    """Rebuild and overwrite the silver table from ``bronze_paths``, keyed by feed name."""
    return write_parquet(
        build_silver(Bronze.from_paths(spark, bronze_paths)), silver_path
    )


def load_silver(
    spark: SparkSession, data_dir: str, silver_path: str | None = None
) -> DataFrame:
    """Read silver from ``silver_path`` if given, otherwise build it from the bronze tables."""
    if silver_path:
        return read_parquet(spark, silver_path)
    return build_silver(Bronze.read(spark, data_dir))
