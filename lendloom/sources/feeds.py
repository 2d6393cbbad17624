"""Helpers for the line archive, a table that stores received CSV files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from lendloom.functions.csv_text import is_blank, has_valid_quoting
from lendloom.layouts import FEED_SCHEMAS, to_ddl

# Line separator for exported files. A carriage return within a line is treated as data.
LINE_END = "\n"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Filter out header and blank lines."""
    return lines.filter((col("line_no") > 1) & ~is_blank("line_text"))


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Parse a feed's records into its bronze schema, keeping the source file ID and line number.

    Missing fields are padded with nulls, extra fields are dropped, and unparseable fields become
    null. A line with malformed quoting cannot be split reliably, so all its fields are null.
    """
    records = filter_record_lines(lines).filter(col("feed") == feed)
    valid_line = when(has_valid_quoting("line_text"), col("line_text"))
    parsed = from_csv(valid_line, to_ddl(FEED_SCHEMAS[feed])).alias("record")
    return records.select(parsed, "file_id", "line_no").select(
        "record.*", "file_id", "line_no"
    )


def export_feed(lines: DataFrame, feed: str, output_dir: str) -> str:
    """Export a feed's records as CSV files with headers and return the output directory.

    Each task writes its input partition to one file, which avoids a shuffle. Read the files with
    ``LINE_END`` as the line separator.
    """
    # Quote lines of only whitespace or control characters, which the CSV reader would otherwise skip.
    escaped_line = regexp_replace("line_text", r"\A([\x00-\x20]++)\z", '"$1"').alias(
        "line_text"
    )
    records = (
        filter_record_lines(lines).filter(col("feed") == feed).select(escaped_line)
    )
    # Append a blank line so that an empty feed still produces a file with a header.
    blank_df = lines.sparkSession.range(1, numPartitions=1).select(
        lit("").alias("line_text")
    )
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    header = when(is_first_row, ",".join(FEED_SCHEMAS[feed]))
    output_df = records.unionByName(blank_df).select(
        concat_ws(LINE_END, header, "line_text")
    )
    output_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        output_dir, lineSep=LINE_END
    )
    return output_dir
