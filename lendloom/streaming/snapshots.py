"""Streaming snapshot joins and gold feature generation."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lendloom.functions.features import smoothed_ratio
from lendloom.layouts import CUSTOMER_COL, DATE_COL, KEY_COLS
from lendloom.operators.joins import LookupTable, join_entity, join_snapshots
from lendloom.operators.rows import union_by_name
from lendloom.operators.skew import HotKeys
from lendloom.plans import cleaning
from lendloom.plans.gold import GOLD_INPUTS, GoldFit
from lendloom.plans.silver import first_loan_dates, aggregate_loans
from lendloom.session import map_in_parallel, run_in_parallel
from lendloom.sources.merge_table import MergeTable
from lendloom.sources.paths import is_complete
from lendloom.sources.scratch import checkpoint, stage
from lendloom.sources.sorted_table import SortedTable, Wanted
from lendloom.sources.tables import Bronze
from lendloom.streaming.delivery import (
    append_batch_by_date,
    deduplicate_stream,
    start_foreach_batch,
)

_ATTRIBUTE_COLUMNS = ["age", "occupation"]
_FINANCIAL_COLUMNS = ["annual_income", "outstanding_debt", "credit_mix"]


class Standing(NamedTuple):
    """Gold inputs other than attributes: cleaned, aggregated, and sorted by date and customer."""

    financials: SortedTable
    clicks: SortedTable
    totals: SortedTable
    first_loans: SortedTable

    @classmethod
    def stored(cls, bronze: Bronze, start_date: date, path: str) -> Standing:
        """Load the tables under ``path``, building any missing ones from bronze."""
        spark = bronze.attributes.sparkSession
        snapshot_dfs = [
            cleaning.cleaned_financials(bronze.financials),
            cleaning.clean_clickstream(bronze.clickstream),
            aggregate_loans(bronze.loan_daily),
        ]
        snapshot_dfs = [
            cleaning.drop_null_keys(df).filter(col(DATE_COL) >= start_date)
            for df in snapshot_dfs
        ]
        tables = dict(
            zip(cls._fields, [*snapshot_dfs, first_loan_dates(bronze.loan_daily)])
        )

        def get_or_create_table(name: str) -> SortedTable:
            df = tables[name].select(
                [c for c in tables[name].columns if c in GOLD_INPUTS]
            )
            date_cols = [DATE_COL] if DATE_COL in df.columns else []
            table = SortedTable(
                spark, f"{path}/{name}", CUSTOMER_COL, df.schema, date_cols
            )
            return table if is_complete(spark, table.path) else table.write(stage(df))

        return cls(*map_in_parallel(spark, get_or_create_table, tables))

    def join_to(self, attributes: DataFrame) -> DataFrame:
        """Build silver rows for cleaned attributes, reading only files that may contain their keys."""
        spark = attributes.sparkSession
        snapshot_keys, customer_keys, customers = run_in_parallel(
            spark,
            lambda: Wanted(attributes, CUSTOMER_COL, [DATE_COL]),
            lambda: Wanted(attributes, CUSTOMER_COL),
            lambda: LookupTable(
                attributes.select(CUSTOMER_COL).distinct(), [CUSTOMER_COL]
            ),
        )

        def read_pruned(table: SortedTable) -> DataFrame:
            df = table.read(snapshot_keys if table.by else customer_keys)
            return customers.restrict(df) if customers.is_small else df

        *snapshot_dfs, first_loans = map_in_parallel(spark, read_pruned, self)
        return join_snapshots(
            join_entity(attributes, first_loans, CUSTOMER_COL), snapshot_dfs, KEY_COLS
        )


def append_gold(
    raw_attributes: DataFrame,
    static_tables: Standing,
    fit: GoldFit,
    gold_path: str,
    checkpoint_path: str,
) -> StreamingQuery:
    """Append gold rows for each new attributes row, using the static tables and a saved fit."""

    def append_batch(attributes: DataFrame, batch_id: int) -> None:
        if not attributes.isEmpty():
            cleaned = cleaning.fill_attributes(attributes)
            append_batch_by_date(
                fit.transform(static_tables.join_to(cleaned)),
                gold_path,
                DATE_COL,
                batch_id,
            )

    valid_df = cleaning.read_attributes(raw_attributes).filter(
        col(DATE_COL).isNotNull()
    )
    return start_foreach_batch(
        deduplicate_stream(valid_df), append_batch, checkpoint_path
    )


def union_deduplicated_sides(
    raw_attributes: DataFrame, raw_financials: DataFrame
) -> DataFrame:
    """Union both streams, flagged by ``has_financials``, then drop null keys, deduplicate and clean."""
    sides = union_by_name(
        [
            cleaning.read_attributes(raw_attributes).withColumn(
                "has_financials", lit(False)
            ),
            cleaning.read_financials(raw_financials).withColumn(
                "has_financials", lit(True)
            ),
        ]
    )
    filled = cleaning.fill_attributes(
        cleaning.fill_financials(deduplicate_stream(cleaning.drop_null_keys(sides)))
    )
    return filled.select(
        *KEY_COLS, *_ATTRIBUTE_COLUMNS, "has_financials", *_FINANCIAL_COLUMNS
    )


def left_join_sides(sides: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Left join the attributes rows to the financials rows on the snapshot key."""
    attributes = sides.filter(~col("has_financials")).select(
        *KEY_COLS, *_ATTRIBUTE_COLUMNS
    )
    financials = sides.filter("has_financials").select(
        *KEY_COLS, "has_financials", *_FINANCIAL_COLUMNS
    )
    return join_snapshots(attributes, [financials], KEY_COLS, hot_keys).withColumns(
        {
            "has_financials": col("has_financials").isNotNull(),
            "debt_to_income": smoothed_ratio("outstanding_debt", "annual_income"),
        }
    )


def upsert_left_join(
    sides: DataFrame, table: MergeTable, sides_path: str, checkpoint_path: str
) -> StreamingQuery:
    """Upsert the left join of two streams into a table keyed by snapshot, in any arrival order.

    Spark's stream-stream outer join stops waiting for a match at the watermark and cannot retract
    an unmatched row. Both sides are therefore stored by date and customer, and each batch
    recomputes the join for its keys, reading only the relevant files.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = batch_df
        spark = batch_df.sparkSession
        sides_table = MergeTable(
            spark,
            sides_path,
            KEY_COLS,
            sides.schema,
            by=[DATE_COL],
            sorted_by=CUSTOMER_COL,
        )
        if batch_id > 0:
            batch_keys = LookupTable(batch_df.select(*KEY_COLS).distinct(), KEY_COLS)
            existing_df = batch_keys.restrict(
                sides_table.read(wanted=Wanted(batch_df, CUSTOMER_COL, [DATE_COL]))
            )
            combined_df = checkpoint(batch_df.unionByName(existing_df))
        # Merge the sides table last: once it contains a batch, replaying that batch must be a no-op.
        table.merge(left_join_sides(combined_df), batch_id)
        sides_table.merge(combined_df, batch_id)

    return start_foreach_batch(sides, upsert_batch, checkpoint_path)
