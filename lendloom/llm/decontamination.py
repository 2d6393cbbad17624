"""Benchmark contamination detection that tolerates a small number of word edits.

Benchmark items and item-sized document windows are embedded with the random walk of Chakraborty,
Goldenberg and Koucký, which maps a small edit distance to a small Hamming distance. Each hash table
samples two steps of one walk, and the number of tables is chosen to reach the target recall under
the worst-case edit pattern. Windows are joined to items on their hash keys, and every candidate
pair is verified with the exact word-level edit distance.

The corpus is scanned once, regardless of benchmark size. Two bounded-size filters keep the join
small without introducing false negatives. A window is embedded only if it shares enough word
trigrams with the benchmark, since one edit changes at most three trigrams; and a key is shuffled
only if it may belong to some item.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    shiftright,
    xxhash64,
)

from lendloom.llm.tables import documents, settle, text_key
from lendloom.llm.text import (
    SPACE,
    Words,
    iter_character_chunks,
    distinct,
    hash_ngrams,
    mix64,
    get_segment_ids,
    concat_ranges,
    mark_segment_starts,
)

# Code point ranges of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and the
# CJK ideograph blocks. Each character in these ranges is treated as a word.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x323B0),
]

_MAX_WINDOW_SIZE = 64
_MAX_EXACT_WINDOW_SIZE = 8
_WINDOW_SIZE_RATIO = 1.25
_TABLES_PER_WALK = 16
_WALK_BATCH_SIZE = 4
_MAX_WALKS = 256
_NUM_TRIALS = 400
# Insertion, substitution and deletion, as (words removed, words added).
_EDIT_OPERATIONS = [(0, 1), (1, 1), (1, 0)]
_WINDOW_BATCH_SIZE = 256
_LARGEST_FILTER_BITS = 25


class WindowConfig(NamedTuple):
    """Settings for items indexed by windows of ``size`` words that allow up to ``edits`` edits.

    A match lies within ``reach`` words of the start of its window.
    """

    size: int
    edits: int
    reach: int = 0
    walks: int = 1
    bit: int = 0

    @property
    def gram(self) -> int:
        """The n-gram length of a symbol: the largest, up to three, where one survives the edits."""
        if not self.edits:
            return self.size
        return next((n for n in (3, 2) if self.size - n + 1 > n * self.edits), 1)

    def keys(
        self, words: np.ndarray, starts: np.ndarray, walks: range | None = None
    ) -> np.ndarray:
        """Embed the window at each start with each walk and return its key for every hash table.

        At each step a walk emits its current symbol, then advances or stays based on a random bit
        that depends only on the step and the word. This lets two walks realign after an edit. A
        window that allows no edits is hashed as a single symbol, which serves as its key.
        """
        windows = words[starts[:, None] + np.arange(self.size)].ravel()
        symbols = hash_ngrams(windows, self.gram)
        first = np.arange(len(starts)) * self.size
        if not self.edits:
            return mix64(symbols[first, None] + self.size)
        walks = walks or range(self.walks)
        num_steps = 2 * (self.size - self.gram + 1)
        seeds = mix64(np.array(walks, np.uint64)[:, None] + (self.size << 32))
        random_values = mix64(
            seeds + np.arange(num_steps + 2 * _TABLES_PER_WALK, dtype=np.uint64)
        )
        multipliers = random_values[:, :num_steps, None] | 1
        last = first + self.size - self.gram
        positions = np.empty((num_steps, len(walks), len(starts)), np.int64)
        positions[0] = first
        for step in range(num_steps - 1):
            moves = (windows.take(positions[step]) * multipliers[:, step]) >> 63
            np.minimum(
                positions[step] + moves.view(np.int64), last, out=positions[step + 1]
            )
        keys, gaps = np.split(random_values[:, num_steps:], 2, axis=1)
        first_sample = (keys >> 32) % num_steps
        # Nearby steps usually emit the same symbol, so keep the two sampled steps apart.
        second_sample = (
            first_sample + num_steps // 8 + 1 + (gaps >> 32) % (3 * num_steps // 4)
        ) % num_steps
        keys = keys[:, :, None]
        for step in (first_sample, second_sample):
            keys = mix64(
                keys + symbols.take(positions[step, np.arange(len(walks))[:, None]])
            )
        return keys.reshape(-1, len(starts)).T


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.15,
    recall: float = 0.99,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the minimum ``edits`` for each item found in a document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of letters and digits, or
    single characters in scripts without spaces, and are compared case-insensitively. An item
    matches when a span of the document differs from it in at most ``edit_share`` of its words,
    rounded down, so short items must match exactly. Exact matches are always found. Matches with
    the maximum number of edits, scattered or contiguous, are found with approximately the given
    ``recall``. There are no false positives.

    A single-word item flags every document containing that word. Rows in either table with a null
    id or no words never match. Duplicate rows and ids are reported once, and other columns are
    ignored. Texts are searched in full, a megabyte at a time, and empty input gives no rows.
    """
    spark = docs.sparkSession
    items = settle(
        _prepare_benchmark_items(documents(benchmark, "item_id").distinct(), edit_share)
    )
    size_stats = items.groupBy("size").agg(
        F.max("edits"), F.max(F.size("words") + col("allowed")), F.sum("pieces")
    )
    configs, num_ngrams, num_keys = {}, 0, 0
    for i, (size, edits, reach, num_pieces) in enumerate(sorted(size_stats.collect())):
        configs[size] = WindowConfig(
            size, edits, reach, walks_for(size, edits, recall), i % 8
        )
        num_ngrams += num_pieces * size
        num_keys += num_pieces * configs[size].walks * _TABLES_PER_WALK
    index = settle(_build_window_index(items, configs))
    filters = _build_hash_filter(index, "grams", num_ngrams), _build_hash_filter(
        index, "keys", num_keys
    )
    filters_bc = spark.sparkContext.broadcast(filters)

    def find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if configs else []:
            for hits in filter(
                None,
                _iter_candidate_excerpts(
                    batch["text"], configs.values(), *filters_bc.value
                ),
            ):
                rows, excerpts, keys = zip(*hits)
                ids = batch["doc_id"].take(list(rows))
                yield pa.record_batch(
                    {"doc_id": ids, "excerpt": excerpts, "keys": keys}
                )

    texts = documents(docs, id_col, text_col)
    candidates = texts.mapInArrow(
        find_candidates, "doc_id long, excerpt string, keys array<long>"
    )
    candidates = settle(candidates.withColumn("excerpt_key", xxhash64("excerpt")))
    excerpt_cols = ["doc_id", "excerpt_key"]
    item_cols = ["item_id", "text_key"]
    join_key = explode("keys")
    collisions = candidates.select(*excerpt_cols, join_key.alias("key")).join(
        index.select(*item_cols, join_key.alias("key")), "key"
    )
    pairs = (
        collisions.select(*excerpt_cols, *item_cols)
        .distinct()
        .join(candidates.select(*excerpt_cols, "excerpt").distinct(), excerpt_cols)
        .join(items.select(*item_cols, "words", "allowed"), item_cols)
    )
    leaks = pairs.mapInArrow(
        _verify_candidates, "doc_id long, item_id long, edits long"
    )
    return leaks.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def flag_contaminated(
    docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the ``contaminated`` flag, matched ``item_ids`` and minimum ``edits`` for each id."""
    ids = docs.select(docs[id_col].cast("long").alias("doc_id")).dropna().distinct()
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        array_sort(collect_list("item_id")).alias("item_ids"),
        F.min("edits").alias("edits"),
    )
    return ids.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        col("edits").isNotNull().alias("contaminated"),
        coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        "edits",
    )


def substring_edit_distance(item: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """Return the minimum edit distance between an item and any span of a text (Myers, 1999)."""
    match_masks = defaultdict(int)
    for position, word in enumerate(item):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = 1 << (len(item) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    min_distance = len(item)
    for word in text:
        matches = match_masks.get(word, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = vert_neg | (~(diag_zero | vert_pos) & full_mask)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        min_distance = min(min_distance, distance)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
    return min_distance


@cache
def walks_for(size: int, edits: int, recall: float) -> int:
    """Estimate by simulation how many walks reach the target recall under every edit pattern.

    Only the windows aligned with the start and end of each edited copy are simulated, whereas the
    actual search checks all windows.
    """
    config = WindowConfig(size, edits)
    rng = np.random.default_rng(size)
    originals = rng.integers(1, 2**63, (_NUM_TRIALS, size), np.uint64)
    edited = (
        list(_simulate_edited_windows(row.tolist(), edits, rng)) for row in originals
    )
    copies = np.array([np.array(windows, np.uint64) for windows in edited])
    is_detected = np.zeros(copies.shape[:2], bool)
    for first_walk in range(0, _MAX_WALKS, _WALK_BATCH_SIZE):
        walks = range(first_walk, first_walk + _WALK_BATCH_SIZE)
        missed = np.argwhere(~is_detected)
        for start in range(0, len(missed), _WINDOW_BATCH_SIZE):
            trial, pattern = missed[start : start + _WINDOW_BATCH_SIZE].T
            windows = np.concatenate(
                [originals[trial, None], copies[trial, pattern]], axis=1
            )
            keys = config.keys(windows.ravel(), np.arange(0, windows.size, size), walks)
            keys = keys.reshape(*windows.shape[:2], -1)
            is_detected[trial, pattern] = (keys[:, :1] == keys[:, 1:]).any(axis=(1, 2))
        if is_detected.mean(axis=0).min() >= recall:
            return walks.stop
    raise ValueError(
        f"A recall of {recall} is out of reach at {edits} edits in {size} words."
    )


def _simulate_edited_windows(
    words: list[int], edits: int, rng: np.random.Generator
) -> Iterator[list]:
    """Yield the first and last window of copies with contiguous, evenly spaced and random edits."""
    size = len(words)
    spacing = len(words) // max(edits, 1)
    contiguous = (rng.integers(size - edits + 1) + np.arange(edits)).tolist()
    evenly_spaced = (rng.integers(spacing) + spacing * np.arange(edits)).tolist()
    scattered = sorted(rng.permutation(size)[:edits].tolist())
    patterns = [
        (positions, [op] * edits)
        for positions in (contiguous, evenly_spaced)
        for op in _EDIT_OPERATIONS
    ]
    patterns.append(
        (
            scattered,
            [_EDIT_OPERATIONS[op_idx] for op_idx in rng.integers(3, size=edits)],
        )
    )
    for positions, ops in patterns:
        edited = list(words)
        for position, (num_removed, num_added) in zip(reversed(positions), ops):
            edited[position : position + num_removed] = [
                words[position] // 3
            ] * num_added
        yield [(edited + [0] * edits)[:size], ([0] * edits + edited)[-size:]]


def _is_word_char(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def _iter_overlapping_chunks(
    texts: pa.Array, overlap: int
) -> Iterator[tuple[int, Words]]:
    """Yield each chunk's first row index and words. Chunks of one text share ``overlap`` words."""
    carryover = np.zeros(0, np.uint32)
    script_bounds = np.ravel(_UNSPACED_SCRIPT_RANGES)
    for rows, code_points, bounds, has_more in iter_character_chunks(
        texts, _is_word_char
    ):
        if code_points.max() >= script_bounds[0]:
            unspaced_positions = np.flatnonzero(
                np.searchsorted(script_bounds, code_points, "right") % 2
            )
            space_positions = np.column_stack(
                [unspaced_positions, unspaced_positions + 1]
            ).ravel()
            code_points = np.insert(code_points, space_positions, SPACE)
            bounds = bounds + 2 * np.searchsorted(unspaced_positions, bounds)
        if len(carryover):
            code_points = np.append(carryover, code_points)
            bounds = bounds + [0, len(carryover)]
        words = Words(code_points, bounds)
        carryover = carryover[:0]
        if has_more and len(words.starts):
            # The last word may be truncated, so defer it to the next chunk.
            carryover = code_points[words.starts[-overlap - 1 :][0] :]
            carryover = carryover[(carryover != SPACE) | mark_segment_starts(carryover)]
            words = Words(
                code_points[: words.starts[-1]], np.array([0, words.starts[-1]])
            )
        yield rows.start, words


def _decode_words(words: Words, first: int, stop: int) -> list[str]:
    if first >= stop:
        return []
    code_points = words.symbols[words.starts[first] : words.ends[stop - 1]]
    return code_points.tobytes().decode("utf-32-le").split()


def _prepare_benchmark_items(rows: DataFrame, edit_share: float) -> DataFrame:
    """Compute each item's ``words``, ``allowed`` edits, and per-window ``size`` and ``edits``.

    Window sizes grow in steps of 25%, and a window covers the leading words. Long items are indexed
    as equal ``pieces``; by the pigeonhole principle, at least one piece has no more than its share
    of the edits.
    """

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [[] for _ in range(len(batch))]
            for first_row, words in _iter_overlapping_chunks(batch["text"], 0):
                for row, (first, stop) in enumerate(
                    zip(words.first, words.first[1:]), first_row
                ):
                    tokens[row] += _decode_words(words, first, stop)
            token_array = pa.array(tokens, pa.list_(pa.string()))
            yield batch.drop_columns("text").append_column("words", token_array)

    item_texts = rows.select(col("doc_id").alias("item_id"), text_key(), "text")
    items = item_texts.mapInArrow(
        tokenize, "item_id long, text_key long, words array<string>"
    )
    length = F.size("words")
    max_edits = floor(length * edit_share + 1e-9)
    num_pieces = ceil(length / _MAX_WINDOW_SIZE)
    return items.filter(length > 0).withColumns(
        {
            "allowed": max_edits,
            "pieces": num_pieces,
            "size": _window_size(floor(length / num_pieces)),
            "edits": floor(max_edits / num_pieces),
        }
    )


def _window_size(length: Column) -> Column:
    quantized_size = F.round(
        F.pow(_WINDOW_SIZE_RATIO, floor(log(_WINDOW_SIZE_RATIO, length)))
    ).cast("long")
    return least(length, greatest(quantized_size, lit(_MAX_EXACT_WINDOW_SIZE)))


def _build_window_index(
    items: DataFrame, configs: dict[int, WindowConfig]
) -> DataFrame:
    """Return one row per item window, with its ``grams``, ``keys`` and its config's ``bit``."""

    def embed_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item in (item for batch in batches for item in batch.to_pylist()):
            config, num_pieces = configs[item["size"]], item["pieces"]
            code_points = np.frombuffer(
                " ".join(item["words"]).encode("utf-32-le"), np.uint32
            )
            hashes = Words(code_points, np.array([0, len(code_points)])).hashes()
            starts = np.arange(num_pieces) * (len(hashes) // num_pieces)
            positions = starts[:, None] + np.arange(config.size - config.gram + 1)
            yield pa.record_batch(
                {
                    **{
                        name: [item[name]] * num_pieces
                        for name in ("item_id", "text_key")
                    },
                    "bit": [config.bit] * num_pieces,
                    "grams": list(
                        hash_ngrams(hashes, config.gram)[positions].view(np.int64)
                    ),
                    "keys": list(
                        np.ascontiguousarray(config.keys(hashes, starts)).view(np.int64)
                    ),
                }
            )

    schema = (
        "item_id long, text_key long, bit long, grams array<long>, keys array<long>"
    )
    return items.mapInArrow(embed_items, schema)


def _build_hash_filter(index: DataFrame, column: str, num_entries: int) -> np.ndarray:
    """Build a Bloom-style byte table where each hash in ``column`` sets its window config's bit.

    The table is capped at 32 MB. Saturating it only lets more false positives through to the join.
    """
    address_bits = min(max((32 * num_entries).bit_length(), 16), _LARGEST_FILTER_BITS)
    bit_positions = index.select("bit", explode(column).alias("hash")).selectExpr(
        f"shiftrightunsigned(hash, {64 - address_bits}) * 8 + bit AS place"
    )
    bitmasks = bit_positions.groupBy(shiftright("place", 6)).agg(
        expr("bit_or(1L << int(place % 64))")
    )
    slots, values = (array.to_numpy() for array in bitmasks.toArrow().columns)
    table = np.zeros(1 << (address_bits - 3), "<i8")
    table[slots] = values
    return table.view(np.uint8)


def _probe_hash_filter(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return table.take((hashes >> (65 - len(table).bit_length())).view(np.int64))


def _iter_candidate_excerpts(
    texts: pa.Array,
    configs: Iterable[WindowConfig],
    ngram_filter: np.ndarray,
    key_filter: np.ndarray,
) -> Iterator[list[tuple[int, str, np.ndarray]]]:
    """Yield lists of (row index, surrounding text, keys), one per group of candidate windows."""
    for first_row, words in _iter_overlapping_chunks(
        texts, max(config.reach for config in configs)
    ):
        # Zero-pad between texts so a window can extend past its own text without reaching another.
        text_starts = words.first[:-1] + _MAX_WINDOW_SIZE * np.arange(
            1, len(words.first)
        )
        hashes = np.zeros(
            text_starts[-1] + words.counts[-1] + _MAX_WINDOW_SIZE, np.uint64
        )
        pad_offsets = text_starts - words.first[:-1]
        hashes[
            np.arange(len(words.starts)) + pad_offsets[get_segment_ids(words.first)]
        ] = words.hashes()
        ngram_lengths = {config.gram for config in configs}
        ngram_hits = {
            n: _probe_hash_filter(ngram_filter, hash_ngrams(hashes, n))
            for n in ngram_lengths
        }
        for config in configs:
            starts = _find_candidate_windows(ngram_hits[config.gram], hashes, config)
            for batch_starts in np.split(
                starts, range(_WINDOW_BATCH_SIZE, len(starts), _WINDOW_BATCH_SIZE)
            ):
                if not len(batch_starts):
                    continue
                keys = config.keys(hashes, batch_starts)
                passes_filter = (
                    _probe_hash_filter(key_filter, keys) >> config.bit & 1 > 0
                )
                text_ids = np.searchsorted(
                    text_starts + words.counts, batch_starts, "right"
                )
                candidates = []
                is_group_start = mark_segment_starts(text_ids) | (
                    np.diff(batch_starts, prepend=0) > config.reach
                )
                for group in np.split(
                    np.arange(len(batch_starts)), np.flatnonzero(is_group_start)[1:]
                ):
                    text_id = text_ids[group[0]]
                    matched_keys = distinct(keys[group][passes_filter[group]])
                    span = (
                        batch_starts[group[[0, -1]]]
                        - pad_offsets[text_id]
                        + [-config.reach, 2 * config.reach]
                    )
                    if len(matched_keys):
                        excerpt = _decode_words(
                            words, *span.clip(*words.first[text_id : text_id + 2])
                        )
                        candidates.append(
                            (
                                first_row + text_id,
                                " ".join(excerpt),
                                matched_keys.view(np.int64),
                            )
                        )
                yield candidates


def _find_candidate_windows(
    ngram_hits: np.ndarray, hashes: np.ndarray, config: WindowConfig
) -> np.ndarray:
    """Return the starts of windows with enough benchmark n-grams to be within the allowed edits."""
    span = config.size - config.gram
    min_hits = max(span + 1 - config.gram * config.edits, 1)
    hit_positions = np.flatnonzero(ngram_hits >> config.bit & 1)
    hit_positions = hit_positions[hashes[hit_positions] > 0]
    max_starts = hit_positions[: max(len(hit_positions) - min_hits + 1, 0)]
    min_starts = hit_positions[min_hits - 1 :] - span
    min_starts = np.maximum(
        min_starts, np.append(0, max_starts[:-1] + 1)[: len(max_starts)]
    )
    return concat_ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0))


def _verify_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["words"], batch["excerpt"])
        edits = [
            substring_edit_distance(item.as_py(), excerpt.as_py().split())
            for item, excerpt in pairs
        ]
        edits = np.array(edits, np.int64)
        with_edits = batch.select(["doc_id", "item_id"]).append_column(
            "edits", pa.array(edits)
        )
        yield with_edits.filter(edits <= batch["allowed"].to_numpy())
