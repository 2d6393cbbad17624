"""Incrementally load new CSV files through bronze, silver and gold without a rebuild or refit."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    pmod,
    substr,
    when,
    xxhash64,
)

from lendloom.layouts import CUSTOMER_COL, DATE_COL, FEED_SCHEMAS, to_ddl
from lendloom.operators.joins import LookupTable
from lendloom.operators.rows import select_features, union_by_name
from lendloom.plans.gold import GOLD_COLUMN_TYPES, GOLD_INPUTS, GoldFit, read_gold
from lendloom.plans.refresh import Lake
from lendloom.plans.silver import build_silver
from lendloom.session import (
    ROWS_PER_FILE,
    map_in_parallel,
    get_setting,
    run_in_parallel,
)
from lendloom.sources.feeds import LINE_END, export_feed
from lendloom.sources.files import (
    read_csv,
    read_parquet,
    overwrite_partitions,
    write_parquet,
    write_partitioned,
)
from lendloom.sources.merge_table import MergeTable
from lendloom.sources.paths import is_complete, list_paths
from lendloom.sources.scratch import create_small_df, stage
from lendloom.sources.sorted_table import Wanted
from lendloom.sources.tables import Bronze

_OWNER_COLUMN = "_owner"
_BUCKET_COLUMN = "customer_bucket"
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_file_arrivals(lines: DataFrame) -> DataFrame:
    """Return one row per archived file, with its latest ``received_at`` as ``arrived_at``."""
    return lines.groupBy("file_id").agg(F.max("received_at").alias("arrived_at"))


class IncrementalLake:
    """A data lake loaded in numbered deliveries. The first delivery also computes the gold fit.

    A delivery starts by writing a file manifest and commits by writing a receipt. Every step in
    between is idempotent, so an interrupted delivery can simply be rerun. Concurrent writers
    are not supported.

    The cost of a delivery scales with the affected customers, not the size of the lake. Bronze and
    silver files are sorted by customer. Gold is a plain table partitioned by date and customer
    bucket. The initial build chooses the bucket count so that each partition has about one file.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.lake = Lake.under(root)
        self.silver = MergeTable(
            spark, self.lake.silver, [_OWNER_COLUMN], sorted_by=CUSTOMER_COL
        )
        self.bronze = {
            feed: MergeTable(
                spark, f"{self.lake.bronze}/{feed}", [], sorted_by=CUSTOMER_COL
            )
            for feed in FEED_SCHEMAS
        }

    def deliveries(self) -> int:
        """Return the number of deliveries started."""
        return len(list_paths(self.spark, f"{self.root}/deliveries/*/files/_SUCCESS"))

    def take(
        self,
        lines: DataFrame,
        arrived_before: datetime | None = None,
        arrivals: DataFrame | None = None,
    ) -> None:
        """Finish any interrupted delivery, then ingest unprocessed archive files as a new one.

        Listing the files scans the whole archive, unless ``arrivals`` provides the materialized
        result of ``get_file_arrivals``.
        """
        delivery_id = self.deliveries()
        if delivery_id and not is_complete(
            self.spark, self._path(delivery_id - 1, "receipt")
        ):
            self._deliver(lines, delivery_id - 1)
        files = get_file_arrivals(lines) if arrivals is None else arrivals
        if arrived_before:
            files = files.filter(col("arrived_at") < arrived_before)
        if delivery_id:
            manifest_paths = [
                self._path(previous_id, "files") for previous_id in range(delivery_id)
            ]
            files = stage(
                files.join(
                    self.spark.read.parquet(*manifest_paths), "file_id", "left_anti"
                )
            )
            if files.isEmpty():
                return
        write_parquet(files, self._path(delivery_id, "files"))
        self._deliver(lines, delivery_id)

    def gold(self) -> DataFrame:
        """Read the gold table."""
        return read_gold(self.spark, self.lake.gold)

    def _deliver(self, lines: DataFrame, delivery_id: int) -> None:
        spark = self.spark
        files = read_parquet(spark, self._path(delivery_id, "files"))
        file_id_range = files.agg(F.min("file_id"), F.max("file_id")).first()
        # The archive grows in arrival order, so the range filter lets the scan skip most of it.
        recent_lines = lines.filter(col("file_id").between(*file_id_range))
        delivery_lines = LookupTable(files.select("file_id"), ["file_id"]).restrict(
            recent_lines
        )

        def ingest_feed(feed: str) -> DataFrame:
            csv_dir = export_feed(
                delivery_lines, feed, self._path(delivery_id, f"csv/{feed}")
            )
            df = stage(
                read_csv(spark, csv_dir, to_ddl(FEED_SCHEMAS[feed]), line_end=LINE_END)
            )
            self.bronze[feed].merge(df, delivery_id)
            return df

        batch = Bronze(*map_in_parallel(spark, ingest_feed, Bronze._fields))
        if delivery_id == 0:
            self._build(batch)
        else:
            self._update(batch, delivery_id)
        receipt = create_small_df(spark, [(delivery_id,)], "delivery int")
        write_parquet(receipt, self._path(delivery_id, "receipt"))

    def _build(self, bronze: Bronze) -> None:
        spark = self.spark
        silver = stage(build_silver(bronze).withColumn(_OWNER_COLUMN, _owner()))
        _, fit, (max_rows_per_date,) = run_in_parallel(
            spark,
            lambda: self.silver.merge(silver, 0),
            lambda: GoldFit.fit(silver, exact=True).save(self.lake.fit),
            lambda: silver.groupBy(DATE_COL).count().agg(F.max("count")).first(),
        )
        num_buckets = math.ceil(
            (max_rows_per_date or 1) / get_setting(spark, ROWS_PER_FILE)
        )
        write_parquet(
            create_small_df(spark, [(num_buckets,)], "buckets int"),
            self._path(0, "buckets"),
        )
        gold = fit.transform(silver).withColumn(
            _BUCKET_COLUMN, _customer_bucket(num_buckets)
        )
        write_partitioned(gold, self.lake.gold, DATE_COL, _BUCKET_COLUMN)

    def _update(self, batch: Bronze, delivery_id: int) -> None:
        """Rebuild silver for the batch's customers and overwrite the gold partitions that change.

        Rows with a null customer ID are treated as one customer, rebuilt only on new attributes.
        """
        spark = self.spark
        keyed_dfs = [df.filter(col(CUSTOMER_COL).isNotNull()) for df in batch[1:]]
        customer_keys = union_by_name(
            df.select(_owner().alias(_OWNER_COLUMN))
            for df in [batch.attributes, *keyed_dfs]
        )
        affected_customers = LookupTable(customer_keys.distinct(), [_OWNER_COLUMN])
        customer_id = when(
            col(_OWNER_COLUMN) != "", substr(_OWNER_COLUMN, lit(2))
        ).alias(CUSTOMER_COL)
        lookup_keys = Wanted(affected_customers.table.select(customer_id), CUSTOMER_COL)

        def read_affected_rows(table: MergeTable) -> DataFrame:
            df = table.read(wanted=lookup_keys).withColumn(_OWNER_COLUMN, _owner())
            return affected_customers.restrict(df).drop(_OWNER_COLUMN)

        history = map_in_parallel(
            spark,
            lambda feed: stage(read_affected_rows(self.bronze[feed])),
            Bronze._fields,
        )
        new_silver = stage(
            build_silver(Bronze(*history)).withColumn(_OWNER_COLUMN, _owner())
        )
        # Stage the complete replacement partitions first. Otherwise an interrupted overwrite could
        # lose the rows of unaffected customers, which exist only in the old partitions.
        staging_path = self._path(delivery_id, "gold")
        if not is_complete(spark, staging_path):
            write_parquet(
                self._changed_folders(
                    read_affected_rows(self.silver), new_silver, affected_customers
                ),
                staging_path,
            )
        run_in_parallel(
            spark,
            lambda: self.silver.merge(new_silver, delivery_id),
            lambda: overwrite_partitions(
                read_parquet(spark, staging_path),
                self.lake.gold,
                DATE_COL,
                _BUCKET_COLUMN,
            ),
        )

    def _changed_folders(
        self,
        old_silver: DataFrame,
        new_silver: DataFrame,
        affected_customers: LookupTable,
    ) -> DataFrame:
        """Return all gold rows for the partitions with a new or changed silver row."""
        spark = self.spark
        bucket = _customer_bucket(
            read_parquet(spark, self._path(0, "buckets")).first()[0]
        )
        partition_date = coalesce(
            col(DATE_COL).cast("string"), lit(_NULL_DATE_PARTITION)
        )
        partition_dir = format_string(
            f"{DATE_COL}=%s/{_BUCKET_COLUMN}=%d", partition_date, bucket
        ).alias("_folder")
        changed_df = new_silver.select(GOLD_INPUTS).exceptAll(
            old_silver.select(GOLD_INPUTS)
        )
        changed_partitions = LookupTable(
            changed_df.select(partition_dir).distinct(), ["_folder"]
        )
        fit = GoldFit.load(spark, self.lake.fit)
        gold_df = fit.transform(
            changed_partitions.restrict(new_silver.select("*", partition_dir))
        )
        paths = [
            f"{self.lake.gold}/{name}" for (name,) in changed_partitions.table.collect()
        ]
        if paths := [path for path in paths if list_paths(spark, path)]:
            reader = spark.read.schema(
                to_ddl(GOLD_COLUMN_TYPES | {_BUCKET_COLUMN: "int"})
            )
            existing_df = reader.option("basePath", self.lake.gold).parquet(*paths)
            unaffected_df = affected_customers.join(
                existing_df.withColumn(_OWNER_COLUMN, _owner()), "left_anti"
            )
            gold_df = gold_df.union(
                select_features(unaffected_df, list(GOLD_COLUMN_TYPES))
            )
        return gold_df.withColumn(_BUCKET_COLUMN, bucket)

    def _path(self, delivery_id: int, subdir: str) -> str:
        return f"{self.root}/deliveries/{delivery_id:08d}/{subdir}"


def _customer_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64(CUSTOMER_COL), lit(num_buckets)).cast("int")


def _owner() -> Column:
    """Encode the customer ID as a non-null join key."""
    return coalesce(concat(lit("="), CUSTOMER_COL), lit(""))
