"""Substring deduplication by relative Lempel-Ziv factorization against earlier documents.

The corpus is split into blocks and used as its own reference. Factorizing every document against
every block would be quadratic, so an index first selects the blocks each document can match:

1. A window's *seed* is the minimum hash of its short word n-grams, so equal windows have equal
   seeds. A window whose seed occurs in no other document is a literal. The remaining windows form
   *candidate spans* (identified by the ``stretch`` column). Any match of at least one window lies
   within a single candidate span in each of the two documents.
2. Each window hash in a span is mapped to the earliest span that contains it, and the span then
   probes that source's block. A hot block is replicated once per group of probe spans.
3. The probe spans (``is_visitor``) are greedily factorized against the block, word by word. Each
   factor is extended to its full length, and windows crossing its end are checked for the next one.

Hashes are only used to select blocks. Every duplicate span is an exact match found by the parser.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from lendloom.llm.tables import (
    join_narrow_table,
    documents,
    hash_bucket,
    get_num_buckets,
    settle,
    text_key,
)
from lendloom.llm.text import (
    WordChunk,
    Words,
    encode_ngrams,
    hash_ngrams,
    offsets,
    get_segment_ids,
    concat_ranges,
    mark_segment_starts,
    split_batches,
    strings,
    iter_word_chunks,
)
from lendloom.operators.skew import MAX_HOT_KEYS
from lendloom.session import ROWS_PER_TASK, get_setting

_SEED_CACHE_SIZE = 1 << 20
# A probe span is sent in full unless it is more than this many times as long as its matching range.
_FULL_PROBE_FACTOR = 4
# Number of sampled seed hits that represent one task's worth of windows, and one salt bucket's.
_HITS_PER_TASK = 1_000
_HITS_PER_SALT = 20
_FACTOR_SCHEMA = "doc_id long, text_key long, start long, length long, source_id long"
_BLOCK_ROW_SCHEMA = "block long, copy long, doc_id long, text_key long, start long, text binary, is_visitor boolean"


def find_duplicate_spans(
    docs: DataFrame,
    window: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_words: int = 500_000,
) -> DataFrame:
    """Find passages of at least ``window`` words that also occur in a document with a smaller id.

    Each row is one factor: the ``doc_id`` and ``text_key`` of its text, its ``start`` and
    ``length`` in words, and the ``source_id`` of an earlier document that contains it. No factor
    is contained in another, but adjacent factors may overlap; together they cover exactly the
    words of all duplicate windows. Words are split on ASCII whitespace and compared without
    normalization. Factors in a long text are split at its 1 MB chunk boundaries. ``block_words``
    does not affect which words are covered.
    """
    texts = documents(docs, id_col, text_col)
    spans = _deduplicate_spans(
        settle(
            _extract_candidate_spans(texts, _find_shared_seeds(texts, window), window)
        )
    )
    block_rows = _assign_spans_to_blocks(
        spans, _find_source_spans(spans, window), block_words
    )
    factors = block_rows.groupBy("block", "copy").applyInArrow(
        lambda block: factorize_block(block, window), _FACTOR_SCHEMA
    )
    end = col("start") + col("length")
    text_window = Window.partitionBy("doc_id", "text_key").orderBy(
        "start", end.desc(), "source_id"
    )
    max_prev_end = F.max(end).over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = factors.withColumn("advances", end > coalesce(max_prev_end, lit(0)))
    return flagged.where("advances").drop("advances")


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    single_spaces: bool = False,
    block_words: int = 500_000,
) -> DataFrame:
    """Remove duplicate spans from each row's text and add ``n_words`` and ``n_removed`` columns.

    Each word is removed along with its trailing whitespace; with ``single_spaces`` the remaining
    words are joined by a single space instead. Duplicates are detected on the original input, so
    the document with the smallest id retains each passage. Repetition within a single document is
    not removed.

    A null text has no words and stays null. Rows with a null id are excluded from matching. Rows
    that share an id are processed independently and are not deduplicated against each other. Long
    texts are processed in 1 MB chunks without truncation. Other columns pass through, except that
    the two counts overwrite existing columns of the same name. Empty input gives an empty result.
    """
    spans = find_duplicate_spans(docs, window, id_col, text_col, block_words)
    spans_by_text = spans.groupBy("doc_id", "text_key").agg(
        collect_set(struct("start", "length")).alias("spans")
    )
    text = docs[text_col].cast("string")
    keyed_docs = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        text_key(text),
        text.alias("text"),
        struct(docs["*"]).withField(text_col, lit("")).alias("row"),
    )
    docs_with_spans = join_narrow_table(
        keyed_docs, spans_by_text, ["doc_id", "text_key"]
    )

    def remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n_removed = [], 0
        for batch, chunk in _iter_batch_chunks(batches, 1):
            words = chunk.words
            keep_mask = ~_mark_covered_words(words, batch["spans"], chunk.first_word)
            parts.append(
                (
                    _join_kept_words
                    if single_spaces
                    else _filter_words_preserving_whitespace
                )(words, keep_mask)
            )
            n_removed += np.diff(offsets(~keep_mask)[words.first])
            if chunk.goes_on:
                continue
            cleaned_text = pc.binary_join_element_wise(*parts, "")
            cleaned_text = (
                pc.ascii_rtrim(cleaned_text, " ") if single_spaces else cleaned_text
            )
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "text": pc.if_else(batch["text"].is_valid(), cleaned_text, None),
                    "n_words": chunk.first_word + words.counts,
                    "n_removed": n_removed,
                }
            )
            parts, n_removed = [], 0

    schema = (
        keyed_docs.select("row", "text")
        .schema.add("n_words", "long")
        .add("n_removed", "long")
    )
    deduplicated = docs_with_spans.select("row", "text", "spans").mapInArrow(
        remove_spans, schema
    )
    row = col("row").withField(text_col, col("text"))
    row = row.withField("n_words", col("n_words")).withField(
        "n_removed", col("n_removed")
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def factorize_block(block: pa.Table, window: int) -> pa.Table:
    """Greedily factorize a block's probe spans against its reference spans with smaller ids.

    Each window is indexed by its first occurrence among the references, which are sorted by id.
    The parser advances to the next window found in the index and extends the match word by word in
    both directions. It resumes at the first window that crosses the end of the factor.
    """
    sort_keys = [
        (name, "ascending") for name in ("is_visitor", "doc_id", "text_key", "start")
    ]
    block = block.sort_by(sort_keys).combine_chunks().to_batches()[0]
    words = Words.of(block["text"])
    sentinels = np.arange(len(block) + 1)
    # Separate the spans with unique sentinels so that no match can cross a span boundary.
    codes = words.strings().dictionary_encode().indices.to_numpy() + len(sentinels)
    codes = np.insert(codes, words.first, sentinels)
    span_offsets = words.first + sentinels
    window_ids = pd.factorize(encode_ngrams(codes, window))[0]
    first_pos = np.flatnonzero(mark_segment_starts(np.maximum.accumulate(window_ids)))[
        window_ids
    ]
    row_idx = get_segment_ids(span_offsets)[: len(window_ids)]
    doc_ids = block["doc_id"].to_numpy()[row_idx]
    is_probe = np.array(block["is_visitor"])[row_idx]
    matches = np.flatnonzero(
        is_probe & ~is_probe[first_pos] & (doc_ids[first_pos] < doc_ids)
    )

    factors, cursor = [], 0
    while cursor < len(matches):
        pos = matches[cursor]
        source_pos = first_pos[matches[cursor]]
        forward_len = _common_prefix_length(codes[pos:], codes[source_pos:])
        backward_len = _common_prefix_length(
            codes[pos - 1 :: -1], codes[source_pos - 1 :: -1]
        )
        factors.append(
            (pos - backward_len, backward_len + forward_len, doc_ids[source_pos])
        )
        cursor = matches.searchsorted(pos + forward_len - window + 1)
    pos, length, source_id = np.array(factors, np.int64).reshape(-1, 3).T
    probes = block.select(["doc_id", "text_key", "start"]).take(row_idx[pos])
    start = probes["start"].to_numpy() + pos - span_offsets[row_idx[pos]] - 1
    key_columns = {name: probes[name] for name in ("doc_id", "text_key")}
    return pa.table(
        {**key_columns, "start": start, "length": length, "source_id": source_id}
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length. The arrays must differ before either one ends."""
    size = 32
    while True:
        size = min(4 * size, len(left), len(right))
        mismatches = left[:size] != right[:size]
        if mismatches[length := mismatches.argmax()]:
            return length


def _iter_batch_chunks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[tuple[pa.RecordBatch, WordChunk]]:
    """Yield ``(rows, word chunk)`` pairs. Every window of a text falls in exactly one chunk."""
    for batch in batches:
        yield from (
            (batch[chunk.rows], chunk)
            for chunk in iter_word_chunks(batch["text"], window - 1)
        )


def _compute_window_seeds(
    words: Words, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, first word index and seed of every window."""
    covered = seed_words = min(window, 6 + window // 16)
    seeds = hash_ngrams(hashes, seed_words)
    while covered < window:
        step = min(covered - seed_words + 1, window - covered)
        seeds = np.minimum(seeds[:-step], seeds[step:])
        covered = covered + step
    counts = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.first[:-1], counts)
    return get_segment_ids(offsets(counts)), starts, seeds[starts].view(np.int64)


class _SeedCache:
    """A fixed-size, direct-mapped cache of seeds. A new seed may evict an older one."""

    def __init__(self):
        # Initialize each slot with a value that cannot map to it, to avoid false hits.
        self.slots = ~np.arange(_SEED_CACHE_SIZE, dtype=np.int64)

    def add(self, seeds: np.ndarray) -> None:
        self.slots[seeds & (_SEED_CACHE_SIZE - 1)] = seeds

    def holds(self, seeds: np.ndarray) -> np.ndarray:
        return self.slots[seeds & (_SEED_CACHE_SIZE - 1)] == seeds


def emit_seed_postings(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's seed postings, flagged ``settled`` if the task saw the seed in another row.

    One proxy posting with a null id represents all settled postings of a seed, so even a passage
    that occurs everywhere sends only about two postings per task to its seed's partition. A seed
    evicted from the cache is simply emitted again.
    """
    seen_seeds = _SeedCache()
    proxied_seeds = _SeedCache()
    for batch, chunk in _iter_batch_chunks(batches, window):
        text_idx, _, seeds = _compute_window_seeds(
            chunk.words, chunk.words.strong_hashes(), window
        )
        is_run_start = mark_segment_starts(seeds, text_idx)
        text_idx = text_idx[is_run_start]
        seeds = seeds[is_run_start]
        order = np.argsort(seeds, kind="stable")
        order = order[mark_segment_starts(seeds[order], text_idx[order])]
        seeds = seeds[order]
        doc_ids = batch["doc_id"].to_numpy()[text_idx[order]]
        is_first = mark_segment_starts(seeds)
        has_proxy = proxied_seeds.holds(seeds)
        is_shared = (
            ~(is_first & np.append(is_first[1:], True))
            | has_proxy
            | seen_seeds.holds(seeds)
        )
        yield pa.record_batch({"seed": seeds, "doc_id": doc_ids, "settled": is_shared})
        proxies = seeds[is_first & is_shared & ~has_proxy]
        null_ids = pa.nulls(len(proxies), pa.int64())
        all_false = np.zeros(len(proxies), bool)
        yield pa.record_batch(
            {"seed": proxies, "doc_id": null_ids, "settled": all_false}
        )
        seen_seeds.add(seeds)
        proxied_seeds.add(proxies)


def _find_shared_seeds(texts: DataFrame, window: int) -> DataFrame:
    """Return, for each document id, the window ``seeds`` that also occur in another row."""
    postings = texts.mapInArrow(
        lambda batches: emit_seed_postings(batches, window),
        "seed long, doc_id long, settled boolean",
    )
    seed_window = Window.partitionBy("seed", when(col("settled"), col("doc_id")))
    is_shared = col("settled") | (count("*").over(seed_window) > 1)
    shared = postings.withColumn("is_shared", is_shared).where(
        "is_shared AND doc_id IS NOT NULL"
    )
    return settle(shared.groupBy("doc_id").agg(collect_set("seed").alias("seeds")))


def _extract_candidate_spans(
    texts: DataFrame, shared_seeds: DataFrame, window: int
) -> DataFrame:
    """Extract runs of windows with shared seeds, with ``start`` and ``length`` in words and text."""

    def extract_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in _iter_batch_chunks(batches, window):
            words = chunk.words
            text_idx, starts, seeds = _compute_window_seeds(
                words, words.strong_hashes(), window
            )
            is_shared = (
                pd.Series(seeds).isin(batch["seeds"].flatten().to_numpy()).to_numpy()
            )
            text_idx, starts = text_idx[is_shared], starts[is_shared]
            run_starts = np.flatnonzero(
                mark_segment_starts(starts - np.arange(len(starts)), text_idx)
            )
            lengths = np.diff(run_starts, append=len(starts)) + window - 1
            text_idx, starts = text_idx[run_starts], starts[run_starts]
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(text_idx)
                        for name in ("doc_id", "text_key")
                    },
                    "start": chunk.first_word + starts - words.first[text_idx],
                    "length": lengths,
                    "text": _slice_passages(words, starts, starts + lengths),
                }
            )

    candidate_docs = texts.join(shared_seeds.hint("shuffle_hash"), "doc_id").withColumn(
        "text_key", text_key()
    )
    schema = "doc_id long, text_key long, start long, length long, text binary"
    span_id = xxhash64("doc_id", "text_key", "start")
    return candidate_docs.mapInArrow(extract_spans, schema).withColumn(
        "stretch", span_id
    )


def _deduplicate_spans(spans: DataFrame) -> DataFrame:
    """Deduplicate staged spans. Only duplicate input rows cause repeats, so check the ids first."""
    duplicate_ids = spans.groupBy("stretch").count().where("count > 1")
    return spans if duplicate_ids.isEmpty() else settle(spans.distinct())


def _slice_passages(words: Words, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    byte_ranges = zip(words.starts[starts].tolist(), words.ends[stops - 1].tolist())
    return pa.array(
        [words.symbols[start:stop].tobytes() for start, stop in byte_ranges],
        pa.binary(),
    )


def _build_postings(
    spans: DataFrame,
    window: int,
    hot_seeds: Mapping[int, int],
    only_crowded: bool = False,
) -> DataFrame:
    """Return each window's ``seed``, ``hash``, position (``place``) and salt (``lane``)."""

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_salts_by_seed = pd.Series(hot_seeds, dtype=np.int64)
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            hashes = words.strong_hashes()
            text_idx, starts, seeds = _compute_window_seeds(words, hashes, window)
            num_salts = num_salts_by_seed.reindex(seeds, fill_value=1).to_numpy()
            postings = pa.record_batch(
                {
                    **{
                        name: batch[name].take(text_idx)
                        for name in ("doc_id", "stretch")
                    },
                    "seed": seeds,
                    "lane": batch["stretch"].to_numpy()[text_idx] % num_salts,
                    "hash": hash_ngrams(hashes, window)[starts].view(np.int64),
                    "place": starts - words.first[text_idx],
                }
            )
            yield postings.filter(num_salts > 1) if only_crowded else postings

    schema = "doc_id long, stretch long, seed long, lane long, hash long, place long"
    return spans.select("doc_id", "stretch", "text").mapInArrow(emit_postings, schema)


def _find_hot_seeds(spans: DataFrame, window: int) -> dict[int, int]:
    """Estimate each hot seed's salt count. The mapping is capped and only affects performance."""
    fraction = min(1.0, _HITS_PER_TASK / get_setting(spans.sparkSession, ROWS_PER_TASK))
    seed_counts = (
        _build_postings(spans, window, {})
        .sample(fraction, seed=0)
        .groupBy("seed")
        .count()
    )
    hot_seeds = seed_counts.where(col("count") > _HITS_PER_SALT).orderBy(desc("count"))
    return {
        seed: get_num_buckets(n, _HITS_PER_SALT)
        for seed, n in hot_seeds.limit(MAX_HOT_KEYS).collect()
    }


def _find_source_spans(spans: DataFrame, window: int) -> DataFrame:
    """Pair each span with every earlier ``source`` span where one of its window hashes first occurs.

    The matching windows lie between the span's word offsets ``low`` and ``high``. Windows are
    shuffled once, by seed, which keeps adjacent windows together so that they compress well. Hot
    seeds are salted, and each salt bucket gets a copy of the first posting of every window in it.
    """
    first_id = F.min("doc_id")
    source = min_by("stretch", "doc_id")
    hot_seeds = _find_hot_seeds(spans, window)
    postings = _build_postings(spans, window, hot_seeds)
    if hot_seeds:
        hot_postings = _build_postings(spans, window, hot_seeds, only_crowded=True)
        salted_keys = ["hash", "seed", "lane"]
        unsalted_window = Window.partitionBy("hash", "seed")
        first_per_salt = hot_postings.groupBy(*salted_keys).agg(
            first_id.alias("doc_id"), source.alias("stretch")
        )
        first_postings = first_per_salt.select(
            *salted_keys,
            first_id.over(unsalted_window).alias("doc_id"),
            source.over(unsalted_window).alias("stretch"),
        )
        postings = postings.unionByName(first_postings, allowMissingColumns=True)
    partition_key = xxhash64("seed", "lane").alias("route")
    partitioned = postings.select(
        "doc_id", "stretch", partition_key, "hash", "place"
    ).repartition("route")
    hash_window = Window.partitionBy("hash", "route")
    with_source = partitioned.withColumns(
        {"first_id": first_id.over(hash_window), "source": source.over(hash_window)}
    )
    match_range = F.min("place").alias("low"), (F.max("place") + window).alias("high")
    return settle(
        with_source.where("first_id < doc_id")
        .groupBy("stretch", "source")
        .agg(*match_range)
    )


def _assign_spans_to_blocks(
    spans: DataFrame, sources: DataFrame, block_words: int
) -> DataFrame:
    """Assign reference and probe spans to (``block``, ``copy``) groups of about ``block_words``."""
    estimated_words = 2 * F.sum(col("high") - col("low"))
    num_blocks = get_num_buckets(spans.agg(F.sum("length")).first()[0], block_words)
    probes = sources.withColumn("block", hash_bucket(num_blocks, "source"))
    replica_counts = probes.groupBy("block").agg(
        ceil(estimated_words / block_words).alias("copies")
    )
    probes = probes.join(settle(replica_counts, num_blocks), "block")
    probes = probes.withColumn("copy", hash_bucket(col("copies"), "stretch"))

    def emit_block_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            assignments = batch["seats"]
            text_idx = get_segment_ids(offsets(assignments.value_lengths().to_numpy()))
            block, replica, low, high, is_probe = map(
                np.array, assignments.flatten().flatten()
            )
            length = words.counts[text_idx]
            use_full_span = (
                ~is_probe
                | (length <= _FULL_PROBE_FACTOR * (high - low))
                | (length < high)
            )
            low = np.where(use_full_span, 0, low)
            high = np.where(use_full_span, length, high)
            yield pa.record_batch(
                {
                    "block": block,
                    "copy": replica,
                    **{
                        name: batch[name].take(text_idx)
                        for name in ("doc_id", "text_key")
                    },
                    "start": batch["start"].to_numpy()[text_idx] + low,
                    "text": _slice_passages(
                        words, words.first[text_idx] + low, words.first[text_idx] + high
                    ),
                    "is_visitor": is_probe,
                }
            )

    def build_assignment(low: Column, high: Column, is_probe: bool) -> Column:
        role = lit(is_probe).alias("is_visitor")
        return struct(
            "block", "copy", low.alias("low"), high.alias("high"), role
        ).alias("seat")

    source_blocks = probes.select(
        col("source").alias("stretch"), "block", "copy"
    ).distinct()
    references = source_blocks.select(
        "stretch", array(build_assignment(lit(0), lit(0), False)).alias("seats")
    )
    probes = probes.groupBy("stretch", "block", "copy").agg(
        build_assignment(F.min("low"), F.max("high"), True)
    )
    probes_by_span = probes.groupBy("stretch").agg(collect_list("seat").alias("seats"))
    # Union probe and reference assignments before the join so that it shuffles the text only once.
    return spans.join(probes_by_span.union(references), "stretch").mapInArrow(
        emit_block_rows, _BLOCK_ROW_SCHEMA
    )


def _mark_covered_words(words: Words, spans: pa.Array, first_word: int) -> np.ndarray:
    """Return a mask of the words in a chunk that are covered by one of their text's spans."""
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    text_idx = get_segment_ids(offsets(spans.value_lengths().fill_null(0).to_numpy()))
    start_counts, end_counts = (
        np.bincount(
            words.first[text_idx]
            + (boundary - first_word).clip(0, words.counts[text_idx]),
            minlength=len(words.starts) + 1,
        )
        for boundary in (starts, starts + lengths)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _join_kept_words(words: Words, kept: np.ndarray) -> pa.Array:
    data, bounds = words.spaced(kept)
    return strings(data, bounds[offsets(kept)[words.first]])


def _filter_words_preserving_whitespace(words: Words, kept: np.ndarray) -> pa.Array:
    next_starts = np.append(words.starts[1:], len(words.symbols))
    ends = np.minimum(next_starts, words.bounds[get_segment_ids(words.first) + 1])
    byte_mask = np.ones(len(words.symbols), bool)
    byte_mask[concat_ranges(words.starts[~kept], (ends - words.starts)[~kept])] = False
    return strings(words.symbols[byte_mask], offsets(byte_mask)[words.bounds])
