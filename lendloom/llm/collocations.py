"""Collocation extraction using multikey quicksort of suffixes.

Each word starts a suffix, which is truncated to the maximum phrase length and assigned to a route
(a shuffle bucket) by hashing its prefix, so all occurrences of a phrase land in the same route.
Within a route, suffix pointers are partitioned three ways around a pivot word (Bentley and
Sedgewick, 1997). The equal partition advances to the next word, and its size is a phrase count.
Partitions too small to contain a frequent phrase are pruned without being sorted.

Prefixes frequent enough to skew a route are *hot*. Their suffixes are routed by one additional
word, and each task computes a partial count of the hot prefix itself, which is summed at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    octet_length,
    row_number,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    substr,
    unhex,
)

from lendloom.llm.tables import hash_bucket, get_num_buckets, settle
from lendloom.llm.text import (
    LOWER_CASE_TABLE,
    mix64,
    offsets,
    get_segment_ids,
    pack_arrays,
    concat_ranges,
    mark_segment_starts,
    sum_segments,
    unpack_arrays,
    iter_word_chunks,
    hash_words,
)
from lendloom.session import ROWS_PER_TASK, get_setting, get_shuffle_partitions

UNDETERMINED_LANG = "und"

# Phrases never span punctuation or line breaks.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_LINE_FEED = 10
_NORMALIZATION_TABLE = np.where(
    np.isin(np.arange(256), list(_PHRASE_DELIMITERS)),
    np.uint8(_LINE_FEED),
    LOWER_CASE_TABLE,
)

_CHUNK_BYTES = 1 << 20
_MAX_BLOCK_SUFFIXES = 1 << 15
_BYTES_PER_WORD = 6
_SAMPLE_WORDS_PER_ROUTE = 5_000
_ROUTES_PER_TASK = 4
_MAX_HOT_PREFIXES = 250_000
_BLOCK_SCHEMA = (
    "route long, words binary, suffixes binary, leads binary, weights binary"
)
_SCORE_SCALE = 2_000_000


def count_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    text_col: str = "text",
    lang_col: str | None = "lang",
    route_words: int = 750_000,
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase``, ``n_words`` and ``count``. ASCII letters are lowercased, texts are
    split into segments on ``.,;:!?`` and line breaks, and segments into words on spaces and tabs.
    A phrase is up to ``max_words`` consecutive words within one segment, and overlapping
    occurrences are all counted. The empty phrase holds the total word count of its language. Words
    are compared by value; hashes only assign routes, each of about ``route_words`` words.

    A null text has no words, and a null language becomes ``und``. Every row is counted, including
    duplicates and rows without an id. Texts are never truncated, other columns are ignored, and
    empty input gives an empty result.
    """
    spark = docs.sparkSession
    lang = coalesce(
        *([docs[lang_col].cast("string")] if lang_col else []), lit(UNDETERMINED_LANG)
    )
    # The language is prepended to each suffix as an extra word, hex-encoded so it has no spaces.
    texts = docs.select(
        concat(lit("."), F.hex(lang)).alias("lang"),
        docs[text_col].cast("string").alias("text"),
    )
    estimated_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    ) / _BYTES_PER_WORD
    num_routes = max(
        get_num_buckets(estimated_words, route_words), get_shuffle_partitions(spark)
    )
    hot_prefixes_bc = spark.sparkContext.broadcast(
        _find_hot_prefixes(texts, estimated_words, num_routes, max_words)
    )

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_prefixes = pd.Index(hot_prefixes_bc.value)
        for batch in batches:
            for vocabulary, suffixes in _iter_suffixes(batch, max_words):
                routed = _route_suffixes(
                    vocabulary,
                    suffixes,
                    hot_prefixes,
                    num_routes,
                    batch["home"][0].as_py(),
                )
                for start in range(0, len(routed[0]), _MAX_BLOCK_SUFFIXES):
                    yield _encode_blocks(
                        vocabulary,
                        *(x[start : start + _MAX_BLOCK_SUFFIXES] for x in routed),
                    )

    with_home_route = texts.withColumn(
        "home", hash_bucket(num_routes, spark_partition_id())
    )
    num_tasks = max(
        get_num_buckets(num_routes, _ROUTES_PER_TASK), get_shuffle_partitions(spark)
    )
    route_counts = (
        with_home_route.mapInArrow(route_batches, _BLOCK_SCHEMA)
        .repartition(num_tasks, "route")
        .groupBy("route")
    )
    route_counts = route_counts.applyInArrow(
        lambda blocks: _count_route(blocks, min_count),
        "words array<binary>, count long",
    )
    tokens = col("words").cast("array<string>")
    totals = route_counts.groupBy(
        unhex(substr(tokens[0], lit(2))).cast("string").alias("lang"),
        array_join(F.slice(tokens, 2, max_words), " ").alias("phrase"),
        (size("words") - 1).alias("n_words"),
    ).agg(F.sum("count").alias("count"))
    return settle(totals.where(col("count") >= min_count))


def rank_collocations(
    counts: DataFrame, top: int = 2_000, nested_percent: int = 80
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language from the output of ``count_phrases``.

    A phrase that occurs ``a`` times is split into two parts that occur ``l`` and ``r`` times. Its
    ``score`` is the minimum Dice coefficient over all splits, in integer millionths; ties go to the
    first split. A phrase is excluded if a longer phrase containing it accounts for at least
    ``nested_percent`` percent of its occurrences. ``rank`` orders by score descending, then count
    descending, then the phrase's bytes, and ``n`` is the language's total word count. The
    arithmetic is exact for any 64-bit counts.
    """
    key_cols = ["lang", "phrase"]
    phrases = counts.where("n_words > 1").select(
        *key_cols, "n_words", col("count").alias("a")
    )
    splits = phrases.withColumn("k", explode(sequence(lit(1), col("n_words") - 1)))
    for side, start, length_col in [("l", lit(1), "k"), ("r", col("k") + 1, "n_words")]:
        part_counts = counts.select(
            "lang", col("phrase").alias("part"), col("count").alias(side)
        )
        splits = splits.withColumn("part", _slice_phrase(start, col(length_col))).join(
            part_counts, ["lang", "part"]
        )
    score = call_function(
        "div", _to_decimal("a") * _SCORE_SCALE, _to_decimal("l") + _to_decimal("r")
    )
    splits = splits.select(
        *key_cols, struct(score.alias("score"), "k", "a", "l", "r").alias("cut")
    )

    subphrases = phrases.where("n_words > 2")
    subphrases = subphrases.withColumn(
        "length", explode(sequence(lit(2), col("n_words") - 1))
    )
    starts = sequence(lit(1), col("n_words") - col("length") + 1)
    subphrases = subphrases.withColumn("start", explode(starts)).select(
        "lang",
        _slice_phrase(col("start"), col("length")).alias("phrase"),
        col("a").alias("longer"),
    )
    candidates = splits.unionByName(subphrases, allowMissingColumns=True).groupBy(
        *key_cols
    )
    candidates = candidates.agg(
        F.min("cut").alias("cut"), F.max("longer").alias("longer")
    )
    is_standalone = col("longer").isNull() | (
        _to_decimal("longer") * 100 < _to_decimal("cut.a") * nested_percent
    )
    ranked = _rank_top_phrases(
        candidates.where(is_standalone).select(*key_cols, "cut.*"), phrases.count(), top
    )
    totals = counts.where("n_words = 0").select("lang", col("count").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def count_prefixes(
    suffixes: np.ndarray, weights: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the frequent prefixes of weighted symbol rows using a pruned multikey quicksort.

    Symbol 0 terminates a row early. For each frequent prefix, returns a pointer to its last symbol
    in the flattened rows, and its count. All partitions at one recursion level are split together.
    """
    width = suffixes.shape[1]
    symbols = suffixes.ravel()
    rng = np.random.default_rng(0)
    pointers = np.arange(len(suffixes)) * width
    empty = np.zeros(0, np.int64)
    sizes = np.array([len(pointers)])
    results = [(empty, empty)]
    while len(pointers):
        bounds = offsets(sizes)
        pivots = pointers[bounds[:-1] + rng.integers(sizes)]
        keys = symbols.take(pointers)
        pivot_keys = np.repeat(symbols[pivots], sizes)
        partitions = []
        for compare in (np.less, np.equal, np.greater):
            members = np.flatnonzero(compare(keys, pivot_keys))
            member_bounds = np.searchsorted(members, bounds)
            counts = sum_segments(weights.take(members), member_bounds)
            is_active = counts >= min_count
            step = int(compare is np.equal)
            if step:
                is_active &= symbols[pivots] != 0
                results.append((pivots[is_active], counts[is_active]))
                is_active &= (pivots + 1) % width > 0
            members = members[np.repeat(is_active, np.diff(member_bounds))]
            next_pointers = pointers.take(members) + step
            partitions.append(
                (
                    next_pointers,
                    weights.take(members),
                    np.diff(member_bounds)[is_active],
                )
            )
        pointers, weights, sizes = map(np.concatenate, zip(*partitions))
    return tuple(map(np.concatenate, zip(*results)))


def _iter_suffixes(
    batch: pa.RecordBatch, max_words: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield each chunk's vocabulary and dictionary-encoded suffixes (language, then words)."""
    for chunk in iter_word_chunks(
        batch["text"], max_words - 1, _NORMALIZATION_TABLE, _CHUNK_BYTES
    ):
        words, langs = chunk.words, batch["lang"][chunk.rows].cast(pa.large_binary())
        num_suffixes = np.searchsorted(words.starts, chunk.own_bytes)
        if not num_suffixes:
            continue
        vocabulary, codes = _encoded(langs, words.strings())
        text_ids = get_segment_ids(words.first)
        breaks = np.searchsorted(
            words.starts, np.flatnonzero(words.symbols == _LINE_FEED)
        )
        segment_ids = (
            text_ids + np.cumsum(np.bincount(breaks, minlength=len(text_ids) + 1))[:-1]
        )
        segment_ids, word_codes = (
            np.pad(x, (0, max_words)) for x in (segment_ids, codes[len(langs) :])
        )
        columns = [
            word_codes[depth : depth + num_suffixes]
            * (segment_ids[depth : depth + num_suffixes] == segment_ids[:num_suffixes])
            for depth in range(max_words)
        ]
        yield vocabulary, np.column_stack([codes[text_ids[:num_suffixes]], *columns])


def _encoded(*words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode words, returning the vocabulary and codes. Code 0 is the empty word."""
    encoded = pa.concat_arrays(
        [pa.array([b""], pa.large_binary()), *words]
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[1:]


def _find_hot_prefixes(
    texts: DataFrame, words: float, num_routes: int, max_words: int
) -> np.ndarray:
    """Return the hashes of prefixes that would fill a quarter of a route, estimated from a sample.

    They only affect where a suffix is counted. There are at most ``_MAX_HOT_PREFIXES`` per length.
    """
    sample_words = min(words, _SAMPLE_WORDS_PER_ROUTE * num_routes)
    min_fraction = 1 / min(4 * num_routes, _MAX_HOT_PREFIXES)

    def count_prefix_hashes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for vocabulary, suffixes in (
            x for batch in batches for x in _iter_suffixes(batch, max_words)
        ):
            hashes = hash_words(vocabulary)
            prefix_hashes = mix64(hashes[suffixes[:, 0]])
            for column in suffixes.T[1:]:
                prefix_hashes = mix64(prefix_hashes + hashes[column])
                unique_hashes, counts = np.unique(
                    prefix_hashes[column > 0].view(np.int64), return_counts=True
                )
                is_frequent = counts >= min_fraction / 2 * len(suffixes)
                yield pa.record_batch(
                    {"lead": unique_hashes[is_frequent], "count": counts[is_frequent]}
                )

    counts = texts.sample(sample_words / words, seed=0).mapInArrow(
        count_prefix_hashes, "lead long, count long"
    )
    totals = counts.groupBy("lead").agg(F.sum("count").alias("count"))
    hot_prefixes = totals.where(col("count") > min_fraction * sample_words).orderBy(
        desc("count")
    )
    return (
        hot_prefixes.limit(int(max_words / min_fraction))
        .toArrow()["lead"]
        .to_numpy()
        .view(np.uint64)
    )


def _route_suffixes(
    vocabulary: pa.Array,
    suffixes: np.ndarray,
    hot_prefixes: pd.Index,
    num_routes: int,
    home_route: int,
) -> tuple[np.ndarray, ...]:
    """Return the route, symbols, prefix length and weight of distinct suffixes, sorted by route.

    The prefix length (``leads`` in the block schema) is the number of symbols that determined the
    route. It is negative for a hot prefix, which is sent to the task's ``home_route`` without its
    remaining words. The language on its own is always a hot prefix.
    """
    hashes = hash_words(vocabulary)
    prefix_hashes = np.uint64(0)
    outputs = []
    for depth in range(suffixes.shape[1]):
        prefix_hashes = mix64(prefix_hashes + hashes[suffixes[:, depth]])
        is_hot = (
            hot_prefixes.get_indexer(prefix_hashes) >= 0
            if depth
            else np.ones(len(prefix_hashes), bool)
        )
        truncated = suffixes.copy()
        truncated[is_hot, depth + 1 :] = 0
        route = np.where(is_hot, np.uint64(home_route), prefix_hashes % num_routes)
        route, truncated, unique_rows, weights = _combined(route, truncated)
        outputs.append(
            (
                route,
                truncated,
                np.where(is_hot[unique_rows], -1, 1) * (depth + 1),
                weights,
            )
        )
        remaining = np.flatnonzero(
            is_hot & suffixes[:, depth + 1 : depth + 2].any(axis=1)
        )
        suffixes = suffixes.take(remaining, axis=0)
        prefix_hashes = prefix_hashes[remaining]
    columns = list(map(np.concatenate, zip(*outputs)))
    order = np.argsort(columns[0], kind="stable")
    return tuple(column.take(order, axis=0) for column in columns)


def _combined(route: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pre-aggregate duplicate suffixes, returning each one's route, symbols, row index and count."""
    digest = suffixes.astype(np.uint64) @ mix64(
        np.arange(1, suffixes.shape[1] + 1, dtype=np.uint64)
    )
    order = np.argsort(route << 32 | digest >> 32)
    group_starts = np.flatnonzero(mark_segment_starts(*suffixes.take(order, axis=0).T))
    unique_rows = order[group_starts]
    return (
        route[unique_rows],
        suffixes.take(unique_rows, axis=0),
        unique_rows,
        np.diff(group_starts, append=len(order)),
    )


def _encode_blocks(
    vocabulary: pa.Array, route: np.ndarray, suffixes: np.ndarray, *metadata: np.ndarray
) -> pa.RecordBatch:
    """Pack each route's suffixes into blocks with local vocabularies, so codes fit in 16 bits."""
    prefix_lengths, weights = metadata
    is_block_start = mark_segment_starts(
        route, np.arange(len(route)) // (0xFFFF // suffixes.shape[1])
    )
    bounds = np.append(np.flatnonzero(is_block_start), len(route))
    block_ids = np.cumsum(is_block_start) - 1
    codes, uniques = pd.factorize((block_ids[:, None] << 32 | suffixes).ravel())
    vocab_offsets = np.searchsorted(uniques >> 32, np.arange(len(bounds)))
    codes = codes.reshape(suffixes.shape) - vocab_offsets[block_ids, None]
    block_words = vocabulary.take(uniques & 0xFFFFFFFF).cast(pa.binary())
    return pa.record_batch(
        {
            "route": route[is_block_start].view(np.int64),
            "words": pc.binary_join(
                pa.ListArray.from_arrays(vocab_offsets, block_words), b" "
            ),
            "suffixes": pack_arrays(codes.astype(np.uint16), bounds),
            "leads": pack_arrays(prefix_lengths.astype(np.int16), bounds),
            "weights": pack_arrays(weights.astype(np.uint32), bounds),
        }
    )


def _decode_blocks(blocks: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Unpack blocks into a shared vocabulary and the suffixes encoded against it."""
    block_words = pc.split_pattern(blocks["words"].cast(pa.large_binary()), " ")
    vocabulary, codes = _encoded(block_words.flatten())
    sizes = pc.binary_length(blocks["leads"]).to_numpy() // np.int16().itemsize
    vocab_offsets = np.repeat(block_words.offsets.to_numpy()[:-1], sizes)[:, None]
    local_codes = unpack_arrays(blocks["suffixes"], np.uint16).reshape(
        len(vocab_offsets), -1
    )
    return vocabulary, codes[vocab_offsets + local_codes]


def _count_route(blocks: pa.Table, min_count: int) -> pa.Table:
    """Return full counts for a route's frequent phrases and partial counts for hot prefixes."""
    vocabularies, suffixes = zip(
        *map(_decode_blocks, blocks.to_batches(len(blocks) // 8 + 1))
    )
    vocabulary, codes = _encoded(*vocabularies)
    vocab_offsets = offsets([len(words) for words in vocabularies])
    suffixes = np.concatenate(
        [codes[offset:][part] for offset, part in zip(vocab_offsets, suffixes)]
    )
    prefix_lengths = unpack_arrays(blocks["leads"].combine_chunks(), np.int16)
    weights = unpack_arrays(blocks["weights"].combine_chunks(), np.uint32)
    suffixes, tables = np.column_stack([np.abs(prefix_lengths), suffixes]), []
    for mask, threshold in [(prefix_lengths > 0, min_count), (prefix_lengths < 0, 1)]:
        rows = suffixes[mask]
        pointers, counts = count_prefixes(
            rows, weights[mask].astype(np.int64), max(threshold, 1)
        )
        row, length = np.divmod(pointers, rows.shape[1])
        covers_prefix = length >= rows[row, 0]
        symbols = rows.ravel()[
            concat_ranges((pointers - length + 1)[covers_prefix], length[covers_prefix])
        ]
        words = vocabulary.take(symbols).cast(pa.binary())
        words = pa.ListArray.from_arrays(offsets(length[covers_prefix]), words)
        tables.append(pa.table({"words": words, "count": counts[covers_prefix]}))
    return pa.concat_tables(tables)


def _rank_top_phrases(scored: DataFrame, rows: int, top: int) -> DataFrame:
    """Rank the top phrases per language, pruning within hash buckets until they fit in one task."""
    rows_per_bucket = max(get_setting(scored.sparkSession, ROWS_PER_TASK), 4 * top)
    while True:
        num_buckets = get_num_buckets(rows, rows_per_bucket)
        window = Window.partitionBy("lang", hash_bucket(num_buckets, "phrase"))
        rank = row_number().over(window.orderBy(desc("score"), desc("a"), "phrase"))
        scored = scored.withColumn("rank", rank.cast("long")).where(col("rank") <= top)
        if num_buckets == 1:
            return scored
        rows = num_buckets * top


def _slice_phrase(start: Column, length: Column) -> Column:
    return array_join(F.slice(split("phrase", " "), start, length), " ")


def _to_decimal(count: str) -> Column:
    return col(count).cast("decimal(20, 0)")
