"""Join key checks for silver: fan-out, dropped keys and match coverage.

Most checks use the row counts per key for each table. These are computed with a union and an
aggregation instead of the join itself, so a hot key costs no more than any other.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    lower,
    struct,
    trim,
    when,
)

from lendloom.layouts import BRONZE_TABLES, CUSTOMER_COL, DATE_COL, KEY_COLS
from lendloom.operators.fuzzy import edit_distance_join
from lendloom.operators.rows import quoted, union_by_name, with_all
from lendloom.plans import cleaning
from lendloom.sources.tables import Bronze

_READERS = {
    "attributes": cleaning.read_attributes,
    "financials": cleaning.read_financials,
    "clickstream": cleaning.read_clickstream,
    "loan_daily": cleaning.read_loans,
}
_DEDUPLICATED_FEEDS = ["attributes", "financials", "clickstream"]
_JOINED_FEEDS = ["financials", "clickstream", "loan_daily"]


def count_rows_per_key(
    tables: dict[str, DataFrame], count_versions: bool = False
) -> DataFrame:
    """Count each table's rows (``<feed>_rows``) per parsed customer and date, including null keys.

    ``<feed>_versions`` is the count after silver's deduplication. Computing it shuffles entire
    rows, so it just equals the row count unless ``count_versions`` is set.
    """

    def count_feed_rows(feed: str) -> DataFrame:
        df = _READERS[feed](tables[feed])
        if count_versions and feed in _DEDUPLICATED_FEEDS:
            df = df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("_copies"))
        else:
            df = df.withColumn("_copies", lit(1))
        return df.select(*KEY_COLS, lit(feed).alias("feed"), "_copies")

    counts = []
    for feed in tables:
        is_feed = col("feed") == feed
        counts.append(
            F.sum(when(is_feed, col("_copies")).otherwise(0)).alias(f"{feed}_rows")
        )
        counts.append(count_if(is_feed).alias(f"{feed}_versions"))
    return union_by_name(map(count_feed_rows, tables)).groupBy(*KEY_COLS).agg(*counts)


def find_conflicting_keys(bronze: Bronze) -> DataFrame:
    """Find the snapshots that fan out to multiple silver rows because source rows conflict."""
    key_counts = count_rows_per_key(
        {feed: getattr(bronze, feed) for feed in _DEDUPLICATED_FEEDS}, True
    )
    conflicts = cleaning.drop_null_keys(key_counts).select(
        *KEY_COLS,
        col("attributes_versions").alias("attribute_versions"),
        col("financials_versions").alias("financial_versions"),
        col("clickstream_versions").alias("click_versions"),
        _expected_silver_rows().alias("silver_rows"),
    )
    return conflicts.filter(col("silver_rows") > 1)


def find_orphan_keys(bronze: Bronze) -> DataFrame:
    """Find the keys in the joined tables that silver drops because they have no attributes row."""
    key_counts = count_rows_per_key(bronze._asdict()).filter(
        col(CUSTOMER_COL).isNotNull()
    )
    is_known = bool_or(_has_feed_rows("attributes")).over(
        Window.partitionBy(CUSTOMER_COL)
    )
    orphans = key_counts.withColumn("customer_known", is_known).filter(
        col(DATE_COL).isNotNull() & ~_has_feed_rows("attributes")
    )
    counts = [col(f"{feed}_rows").alias(BRONZE_TABLES[feed]) for feed in _JOINED_FEEDS]
    return (
        orphans.unpivot(
            [*KEY_COLS, "customer_known"], counts, "table_name", "row_count"
        )
        .filter(col("row_count") > 0)
        .select("table_name", *KEY_COLS, "row_count", "customer_known")
    )


def find_id_variants(bronze: Bronze) -> DataFrame:
    """Find the IDs in each table that differ from a known ID only in case or surrounding spaces.

    Silver compares IDs exactly, so these rows fail to match their customer. The most frequent
    variant in the attributes table is treated as canonical, with ties broken lexicographically.
    """

    def count_id_variants(feed: str) -> DataFrame:
        ids = with_all(_READERS[feed](getattr(bronze, feed)), [CUSTOMER_COL])
        counts = ids.groupBy(CUSTOMER_COL).agg(count("*").alias("row_count"))
        extra_columns = {
            "table_name": lit(BRONZE_TABLES[feed]),
            "plain": lower(trim(CUSTOMER_COL)),
        }
        return counts.withColumns(extra_columns)

    most_frequent_id = F.min(struct(-col("row_count"), CUSTOMER_COL))[
        CUSTOMER_COL
    ].alias("likely_id")
    canonical_ids = (
        count_id_variants("attributes").groupBy("plain").agg(most_frequent_id)
    )
    variants = union_by_name(map(count_id_variants, _READERS)).join(
        canonical_ids, "plain"
    )
    return variants.filter(col(CUSTOMER_COL) != col("likely_id")).select(
        "table_name", CUSTOMER_COL, "likely_id", "row_count"
    )


def find_fuzzy_matches(bronze: Bronze, max_edits: int = 1) -> DataFrame:
    """Match IDs missing from attributes to all known IDs within ``max_edits``, with row counts.

    Edit distance ignores case and surrounding spaces. Matches are suggestions for manual review.
    """
    known_ids = (
        with_all(bronze.attributes, [CUSTOMER_COL]).select(CUSTOMER_COL).distinct()
    )
    ids = union_by_name(
        with_all(getattr(bronze, feed), [CUSTOMER_COL]).select(CUSTOMER_COL)
        for feed in _JOINED_FEEDS
    )
    unmatched_ids = ids.groupBy(CUSTOMER_COL).agg(count("*").alias("row_count"))
    normalised_id = lower(trim(CUSTOMER_COL))
    unmatched_ids = unmatched_ids.join(known_ids, CUSTOMER_COL, "left_anti").withColumn(
        "stray", normalised_id
    )
    known_ids = known_ids.select(
        col(CUSTOMER_COL).alias("likely_id"), normalised_id.alias("known")
    )
    similar_pairs = edit_distance_join(
        unmatched_ids.select("stray"), known_ids.select("known"), max_edits
    )
    matches = similar_pairs.join(unmatched_ids, "stray").join(known_ids, "known")
    return matches.select(CUSTOMER_COL, "likely_id", "edits", "row_count")


def coverage_by_date(bronze: Bronze) -> DataFrame:
    """Count the customers with matching financials, clicks and loans for each snapshot date."""
    has_financials, has_clicks, has_loans = map(_has_feed_rows, _JOINED_FEEDS)
    snapshots = cleaning.drop_null_keys(count_rows_per_key(bronze._asdict())).filter(
        _has_feed_rows("attributes")
    )
    return snapshots.groupBy(DATE_COL).agg(
        count("*").alias("customers"),
        count_if(has_financials).alias("with_financials"),
        count_if(has_clicks).alias("with_clicks"),
        count_if(has_loans).alias("with_loans"),
        count_if(has_financials & has_clicks & has_loans).alias("with_all"),
        count_if(~(has_financials | has_clicks | has_loans)).alias("with_none"),
    )


def reconcile(bronze: Bronze) -> DataFrame:
    """Break down each bronze table's row count into duplicate, null-key, unmatched and matched."""
    has_key = col(CUSTOMER_COL).isNotNull() & col(DATE_COL).isNotNull()
    silver_rows = when(has_key, _expected_silver_rows()).otherwise(
        col("attributes_versions")
    )

    def summarise_feed(feed: str) -> Column:
        row_count = col(f"{feed}_rows")
        retained_count = col(f"{feed}_versions")
        reaches_silver = (
            lit(True) if feed == "attributes" else has_key & _has_feed_rows(feed)
        )
        metrics = {
            "bronze_rows": row_count,
            "repeated_rows": row_count - retained_count,
            "unkeyed_rows": when(~has_key, retained_count),
            "unmatched_rows": when(
                has_key & ~_has_feed_rows("attributes"), retained_count
            ),
            "matched_rows": when(
                has_key & _has_feed_rows("attributes"), retained_count
            ),
            "silver_rows": when(reaches_silver, silver_rows),
        }
        totals = (
            coalesce(F.sum(metric), lit(0)).alias(name)
            for name, metric in metrics.items()
        )
        return struct(lit(BRONZE_TABLES[feed]).alias("table_name"), *totals)

    summaries = count_rows_per_key(bronze._asdict(), True).agg(
        array(*map(summarise_feed, _READERS)).alias("all")
    )
    return summaries.select(inline("all"))


def _has_feed_rows(feed: str) -> Column:
    return col(f"{feed}_rows") > 0


def _expected_silver_rows() -> Column:
    fanout_factors = (
        greatest(f"{feed}_versions", lit(1)) for feed in ["financials", "clickstream"]
    )
    return reduce(mul, fanout_factors, col("attributes_versions"))
