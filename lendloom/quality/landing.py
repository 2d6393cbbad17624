"""Validate raw CSV lines before a permissive reader can silently pad, truncate or coerce them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    btrim,
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    posexplode,
    size,
    when,
)

from lendloom.functions.csv_text import has_valid_quoting, unquote, split_raw_fields
from lendloom.functions.parsing import DECIMAL_PATTERN, parse_date
from lendloom.layouts import FEED_SCHEMAS
from lendloom.session import map_in_parallel
from lendloom.sources.feeds import parse_feed, filter_record_lines
from lendloom.sources.files import write_parquet
from lendloom.sources.scratch import stage
from lendloom.sources.tables import bronze_paths

# One bit flag per candidate type, narrowest first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, and count nulls, per feed and header column."""
    field = posexplode(split_raw_fields("line_text")).alias("position", "field")
    header = (
        lines.filter(col("line_no") == 1)
        .groupBy("feed")
        .agg(min_by("line_text", "file_id").alias("line_text"))
        .select("feed", field)
    )
    profile = (
        filter_record_lines(lines)
        .filter(has_valid_quoting("line_text"))
        .select("feed", field)
        .select("feed", "position", unquote("field").alias("value"))
        .groupBy("feed", "position")
        .agg(
            count("*").alias("fields"),
            count("value").alias("values"),
            bit_and(_compatible_types_mask(col("value"))).alias("fits"),
        )
    )
    compatible_types = [
        when(col("fits").bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    ]
    # Every record has a first field, so the highest per-column count is the feed's record count.
    record_count = coalesce(F.max("fields").over(Window.partitionBy("feed")), lit(0))
    return header.join(profile, ["feed", "position"], "left").select(
        "feed",
        (col("position") + 1).alias("column_no"),
        unquote("field").alias("column_name"),
        coalesce(*compatible_types, lit("string")).alias("inferred_type"),
        (record_count - coalesce("values", lit(0))).alias("null_count"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return the record lines of known feeds, each with its first rejection ``reason``, if any."""
    records = filter_record_lines(lines).filter(col("feed").isin(*FEED_SCHEMAS))
    expected_field_count = coalesce(
        *(when(col("feed") == feed, len(cols)) for feed, cols in FEED_SCHEMAS.items())
    )
    fields = col("_fields")
    reason = (
        when(fields.isNull(), "broken_quoting")
        .when(size(fields) < expected_field_count, "too_few_fields")
        .when(size(fields) > expected_field_count, "too_many_fields")
        .when(unquote(get(fields, 0)).isNull(), "no_customer")
        .when(parse_date(btrim(get(fields, 1), lit('"'))).isNull(), "bad_date")
    )
    raw_fields = when(has_valid_quoting("line_text"), split_raw_fields("line_text"))
    return records.withColumn("_fields", raw_fields).select(
        "file_id", "line_no", "feed", reason.alias("reason"), "line_text"
    )


def ingest_with_quarantine(lines: DataFrame, root: str) -> DataFrame:
    """Ingest valid lines into ``root/bronze`` and return those rejected to ``root/quarantine``.

    Each line is validated once and staged with its result, so it is routed to exactly one output.
    All tables are fully overwritten, so reruns are idempotent.
    """
    validated_df = stage(validate_lines(lines))
    accepted_df = validated_df.filter(col("reason").isNull())
    tables = {f"{root}/quarantine": validated_df.filter(col("reason").isNotNull())}
    for feed, path in bronze_paths(f"{root}/bronze").items():
        tables[path] = parse_feed(accepted_df, feed).drop("file_id", "line_no")
    written_tables = map_in_parallel(
        lines.sparkSession, lambda path: write_parquet(tables[path], path), tables
    )
    return written_tables[0]


def _compatible_types_mask(value: Column) -> Column:
    int_bit, bigint_bit, double_bit, date_bit = _TYPE_BITS.values()
    integer_value = value.try_cast("bigint")
    integer_mask = (
        when(
            integer_value.between(-(2**31), 2**31 - 1),
            int_bit | bigint_bit | double_bit,
        )
        .when(integer_value.isNotNull(), bigint_bit | double_bit)
        .otherwise(double_bit)
    )
    return (
        when(value.rlike(r"\A[+-]?\d++\z"), integer_mask)
        .when(value.rlike(rf"\A(?:{DECIMAL_PATTERN}|NaN)\z"), double_bit)
        .when(parse_date(value).isNotNull(), date_bit)
        .when(value.isNotNull(), 0)
    )
