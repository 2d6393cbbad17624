"""Per-file Bloom filters for point lookups on a table stored in ingestion order.

Each file spans nearly the whole key range, so min/max pruning skips nothing. These are blocked
Bloom filters (Putze et al., 2007): a key sets a few bits within one 64-bit word. The words are
stored as a table that lookups join their probes against, so no filter is collected to the driver.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log2,
    pmod,
    regexp_replace,
    xxhash64,
)

from lendloom.operators.joins import LookupTable
from lendloom.operators.rows import with_all
from lendloom.sources.files import read_parquet, write_parquet
from lendloom.sources.paths import list_paths, literal_path
from lendloom.sources.scratch import create_small_df, stage

# Two to four keys per word give a false positive rate between about 1 in 2,000 and 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
_FILES_SCHEMA = "file string, words bigint"
_FILTERS_SCHEMA = "words bigint, word bigint, bits bigint, file string"


class BloomIndex:
    """A Bloom filter index on one key column of an append-only Parquet table.

    Each update writes the filters for new files, then a manifest of those files. Files not in any
    manifest are always scanned, so an interrupted or skipped update never causes missed rows.
    """

    def __init__(self, spark: SparkSession, table_path: str, key: str, path: str):
        self.spark = spark
        self.table_path = table_path
        self.key = key
        self.path = path

    def update(self) -> int:
        """Index the key column of all unindexed files, and return the number of files added."""
        table = read_parquet(self.spark, self.table_path)
        if not (new_files := self._unindexed(table)):
            return 0
        update_path = f"{self.path}/{len(self._updates()):08d}"
        file_col = _normalise_uri(col("_metadata.file_path"))
        key_hashes = self._rows(table, new_files).select(
            file_col, xxhash64(self.key).alias("hash")
        )
        key_hashes = stage(key_hashes.distinct())
        log2_words = greatest(ceil(log2(count("*") / _KEYS_PER_WORD)), lit(0))
        filter_sizes = LookupTable(
            key_hashes.groupBy("file").agg((2**log2_words).cast("long").alias("words")),
            ["file"],
        )
        filters = _with_bit_positions(filter_sizes.join(key_hashes)).groupBy(
            "words", "word", "file"
        )
        write_parquet(
            filters.agg(bit_or("mask").alias("bits")), f"{update_path}/filters"
        )
        write_parquet(
            filter_sizes.join(self._listed(new_files).select("file")),
            f"{update_path}/files",
        )
        return len(new_files)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, scanning only files that may match."""
        table = read_parquet(self.spark, self.table_path)
        key_col = col(self.key).cast(table.schema[self.key].dataType)
        lookup_keys = LookupTable(
            with_all(keys_df, [self.key]).select(key_col).distinct(), [self.key]
        )
        # Filter sizes are powers of two, so there are fewer than 64 sizes to probe.
        filter_sizes = (
            self._stored("files", _FILES_SCHEMA)
            .select("words")
            .dropna()
            .distinct()
            .collect()
        )
        num_words = explode(
            lit([size for (size,) in filter_sizes]).cast("array<long>")
        ).alias("words")
        probes = _with_bit_positions(
            lookup_keys.table.select(xxhash64(self.key).alias("hash"), num_words)
        )
        hits = self._stored("filters", _FILTERS_SCHEMA).join(
            stage(probes), ["words", "word"]
        )
        hits = hits.filter("bits & mask = mask").select("file").distinct()
        candidate_files = (
            self._listed(table.inputFiles()).join(hits, "file").select("uri").collect()
        )
        return lookup_keys.restrict(
            self._rows(
                table, [uri for (uri,) in candidate_files] + self._unindexed(table)
            )
        )

    def _unindexed(self, table: DataFrame) -> list[str]:
        all_files = self._listed(table.inputFiles())
        indexed_files = self._stored("files", _FILES_SCHEMA)
        return [
            row.uri
            for row in all_files.join(indexed_files, "file", "left_anti").collect()
        ]

    def _listed(self, uris: list[str]) -> DataFrame:
        files = create_small_df(self.spark, [(uri,) for uri in uris], "uri string")
        return files.select("uri", _normalise_uri(col("uri")))

    def _rows(self, table: DataFrame, uris: list[str]) -> DataFrame:
        reader = self.spark.read.schema(table.schema)
        if list_paths(self.spark, f"{self.table_path}/*=*"):
            reader = reader.option("basePath", self.table_path)
        paths = [literal_path(unquote(uri)) for uri in uris]
        return reader.parquet(*paths) if paths else table.limit(0)

    def _updates(self) -> list[str]:
        success_markers = list_paths(self.spark, f"{self.path}/*/files/_SUCCESS")
        return [marker.removesuffix("/files/_SUCCESS") for marker in success_markers]

    def _stored(self, name: str, schema: str) -> DataFrame:
        if paths := [f"{update_path}/{name}" for update_path in self._updates()]:
            return self.spark.read.schema(schema).parquet(*paths)
        return create_small_df(self.spark, [], schema)


def _with_bit_positions(hashes: DataFrame) -> DataFrame:
    """Add the ``word`` index and bit ``mask`` of each ``hash`` for a filter of size ``words``."""
    bits = (expr(f"1L << int(xxhash64(hash, {n}) & 63)") for n in range(_BITS_PER_KEY))
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return hashes.withColumns({"word": pmod("hash", "words"), "mask": mask})


def _normalise_uri(uri: Column) -> Column:
    """Strip an empty URI authority so that paths from Spark's file listing and scans match."""
    return regexp_replace(uri, "^([^:/]+):///", "$1:/").alias("file")
