"""Line-level deduplication across documents, using only built-in Spark functions.

Lines are shuffled as digests rather than text. The digests are range-partitioned and sorted by
document and position, so a single pass over a partition sees the first occurrence of each line
before its duplicates. The result is a compressed bitmap per document marking the lines to keep.

To handle skew, a line frequent enough to overload a partition is salted (the ``lane`` column) so
that it can span partitions. Each salt bucket forwards only its first few documents, and a second
pass ranks those globally.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    array_sort,
    asc,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    desc,
    expr,
    flatten,
    get,
    getbit,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

from lendloom.llm.tables import (
    join_narrow_table,
    documents,
    hash_bucket,
    get_num_buckets,
    settle,
    text_key,
)
from lendloom.session import get_shuffle_partitions

_TEXT_KEY_COLS = ["doc_id", "text_key"]
_DIGEST_BYTES = 16
_WORD_BITS = 64
_SALTS_PER_RANGE = 4
# Expected sample count for a line that exactly fills one salt bucket.
_HOT_LINE_SAMPLE_HITS = 25


def normalize_line(line: Column) -> Column:
    """Normalise a line for comparison by trimming ASCII whitespace and lowercasing A-Z."""
    trimmed = btrim(line, lit(string.whitespace))
    ascii_lowered = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(trimmed) == octet_length(trimmed), lower(trimmed)).otherwise(
        ascii_lowered
    )


def build_keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    keep_largest: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    range_lines: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and a ``keep`` bitmap for each text with lines to drop.

    Texts are split on line feeds. A line that has at least ``min_chars`` code points after
    ``normalize_line`` and appears under at least ``min_docs`` ids is kept only under the smallest
    id (the largest with ``keep_largest``), including any repeats within that document. Normalised
    lines are compared by the first 128 bits of their SHA-256.

    Bitmaps are run-length encoded. Each run holds a count of ``full`` 64-bit words, whose lines are
    all kept, followed by one literal word of ``bits``, least significant bit first. Lines after the
    last run are kept. ``range_lines`` controls partition size and does not affect the result.
    """
    lines = settle(_hash_lines(documents(docs, id_col, text_col), min_chars))
    total = lines.count()
    num_partitions = max(
        get_num_buckets(total, range_lines), get_shuffle_partitions(docs.sparkSession)
    )
    order = desc("doc_id") if keep_largest else asc("doc_id")
    is_duplicate = (col("turn") > 1) & (col("holders") >= min_docs)
    needs_second_pass = col("lane").isNotNull() & (col("turn") <= min_docs)

    first_pass = _rank_line_occurrences(
        _salt_hot_lines(lines, total, num_partitions), order, num_partitions
    )
    candidates = settle(first_pass.filter(is_duplicate | needs_second_pass))
    second_pass = _rank_line_occurrences(
        candidates.filter(needs_second_pass).withColumn("lane", lit(0)),
        order,
        num_partitions,
    )
    return _encode_bitmaps(
        candidates.filter(~needs_second_pass).unionByName(
            second_pass.filter(is_duplicate)
        )
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Filter each row's lines by its bitmap, and add ``n_lines`` and ``n_dropped``.

    A null or empty text counts as one empty line, and null stays null. Rows with a null id are
    unchanged and do not contribute to duplicate counts. Rows that share an id count as one
    document, but each is filtered by the bitmap for its own text. Texts are never truncated. Other
    columns pass through, except that existing ``n_lines`` and ``n_dropped`` columns are
    overwritten. Empty input gives an empty result.
    """
    keyed_docs = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        text_key(docs[text_col].cast("string")),
        struct(docs["*"]).alias("row"),
    )
    text = col("row")[text_col].cast("string")
    keep = col("keep")
    kept_lines = zip_with(
        _split_lines(text),
        _decode_bitmap(keep),
        lambda line, is_kept: when(~is_kept.eqNullSafe(False), line),
    )
    deduped_text = when(keep.isNull() | text.isNull(), text).otherwise(
        array_join(kept_lines, "\n")
    )
    zero = lit(0).cast("long")
    num_dropped = aggregate(
        keep, zero, lambda acc, run: acc + bit_count(bitwise_not(run["bits"]))
    )
    updated_row = (
        col("row")
        .withField(text_col, deduped_text)
        .withField("n_lines", size(_split_lines(text)).cast("long"))
        .withField("n_dropped", coalesce(num_dropped, zero))
    )
    return (
        join_narrow_table(keyed_docs, bitmaps, _TEXT_KEY_COLS)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return the digest, text key and position of each line with at least ``min_chars``."""
    lines = texts.select("doc_id", text_key(), "text").select(
        *_TEXT_KEY_COLS, posexplode(_split_lines(col("text"))).alias("position", "line")
    )
    meets_min_length = length(btrim("line", lit(string.whitespace))) >= min_chars
    digest = unhex(
        substring(sha2(normalize_line(col("line")), 256), 1, 2 * _DIGEST_BYTES)
    )
    return lines.filter(meets_min_length).select(
        digest.alias("digest"), *_TEXT_KEY_COLS, "position"
    )


def _salt_hot_lines(lines: DataFrame, total: int, num_partitions: int) -> DataFrame:
    """Add a ``lane`` salt column for very frequent lines; it is null for all other lines.

    Hot lines are detected from a small sample, which affects only partitioning and not the result.
    They are capped at a few per partition to bound the size of the broadcast.
    """
    num_salts = _SALTS_PER_RANGE * num_partitions
    sample = lines.sample(
        min(1.0, _HOT_LINE_SAMPLE_HITS * num_salts / max(total, 1)), seed=0
    )
    salt_counts = sample.groupBy("digest").agg(
        ceil(count("*") / _HOT_LINE_SAMPLE_HITS).alias("lanes")
    )
    hot_lines = settle(
        salt_counts.filter("lanes > 1").orderBy(desc("lanes")).limit(num_salts)
    )
    salt = hash_bucket(col("lanes"), *_TEXT_KEY_COLS, "position").alias("lane")
    return lines.join(broadcast(hot_lines), "digest", "left").select(
        *lines.columns, salt
    )


def _rank_line_occurrences(
    lines: DataFrame, order: Column, num_partitions: int
) -> DataFrame:
    """Add each document's rank (``turn``) and the document count (``holders``) per line and salt."""
    window = Window.partitionBy("digest", "lane")
    partitioned = lines.repartitionByRange(num_partitions, "digest", "lane")
    sorted_lines = partitioned.sortWithinPartitions("digest", "lane", order, "position")
    ranked = sorted_lines.withColumn("turn", dense_rank().over(window.orderBy(order)))
    return ranked.withColumn("holders", F.max("turn").over(window))


def _encode_bitmaps(duplicates: DataFrame) -> DataFrame:
    """Encode each text's duplicate line positions as a run-length encoded ``keep`` bitmap."""
    bit = expr(f"shiftleft(1L, position % {_WORD_BITS})")
    words = duplicates.groupBy(
        *_TEXT_KEY_COLS, expr(f"int(position div {_WORD_BITS})").alias("word")
    )
    words = words.agg(bitwise_not(bit_or(bit)).alias("bits"))
    sorted_words = array_sort(collect_list(struct("word", "bits"))).alias("words")

    def encode_run(word: Column, index: Column) -> Column:
        prev_word_idx = coalesce(get("words", index - 1)["word"], lit(-1))
        return struct(
            (word["word"] - prev_word_idx - 1).alias("full"), word["bits"].alias("bits")
        )

    return (
        words.groupBy(*_TEXT_KEY_COLS)
        .agg(sorted_words)
        .select(*_TEXT_KEY_COLS, transform("words", encode_run).alias("keep"))
    )


def _decode_bitmap(keep: Column) -> Column:
    """Decode a bitmap into one boolean per line, up to the end of its last run."""
    bit_positions = sequence(lit(0), lit(_WORD_BITS - 1))

    def decode_run(run: Column) -> Column:
        last_word = transform(bit_positions, lambda pos: getbit(run["bits"], pos) == 1)
        return concat(array_repeat(lit(True), run["full"] * _WORD_BITS), last_word)

    return flatten(transform(keep, decode_run))
