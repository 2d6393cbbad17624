"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed greedily into the longest phrases that occur in a language's reference text, using
the suffix automaton of that reference. The phrases are converted to a code length in bits, and the
language with the shortest code length is predicted.

A phrase is encoded as an offset into the reference and a length, so a small reference has a lower
cost per phrase to compensate for its shorter matches. A single-letter phrase does not count as a
match and costs the same in every language, plus a penalty if the letter is missing from the
reference. A reference too small to contain any words therefore gives the longest code length
rather than the shortest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    count,
    greatest,
    least,
    left,
    lit,
    posexplode,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lendloom.functions import as_column
from lendloom.llm.tables import join_narrow_table, settle
from lendloom.llm.text import SPACE, iter_character_chunks, mix64, offsets, sum_segments
from lendloom.sources.files import read_parquet, write_parquet

UNDETERMINED_LANG = "und"

_PASSAGE_CHARS = 256
_LENGTH_BITS = 4
# Phrases are far from independent, so code lengths are scaled down before comparing likelihoods.
_EVIDENCE_WEIGHT = 1 / 4
_LANE, _RUN_UP = 384, 64
_PACKING_LOOKBACK = 512


class SuffixAutomaton(NamedTuple):
    """Suffix automaton of one reference text, compressed by row displacement.

    Symbol ``n`` is the ``n``-th code point of ``alphabet`` (1-based), and 0 is out of vocabulary. A
    state is identified by its row offset (Tarjan and Yao, 1979). It has a transition on a symbol if
    ``labels[state + symbol] == symbol``, and ``targets`` holds the next state at the same index.
    The initial state is 0. Its transitions are unlabelled because they start a new phrase rather
    than extend one.
    """

    alphabet: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, code_points: np.ndarray) -> SuffixAutomaton:
        """Build the automaton that accepts exactly the substrings of ``code_points``."""
        alphabet, symbols = np.unique(code_points, return_inverse=True)
        transitions = _build_suffix_transitions((symbols + 1).tolist())
        row_offsets = np.array(_assign_row_offsets(transitions))
        state, symbol, target = np.array(
            [
                (state, *edge)
                for state, outgoing in enumerate(transitions)
                for edge in outgoing.items()
            ]
        ).T
        labels, targets = np.full(
            (2, row_offsets.max() + len(alphabet) + 1), [[-1], [0]], np.int32
        )
        labels[row_offsets[state] + symbol], targets[row_offsets[state] + symbol] = (
            symbol,
            row_offsets[target],
        )
        labels[: len(alphabet) + 1] = -1
        return cls(alphabet.astype(np.int32), labels, targets)

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        """Map code points to this automaton's symbols."""
        lookup = np.zeros(self.alphabet[-1] + 2, np.int32)
        lookup[self.alphabet] = np.arange(1, len(self.alphabet) + 1)
        return lookup.take(code_points, mode="clip")

    def parse(self, symbols: np.ndarray, state: int = 0) -> tuple[np.ndarray, int]:
        """Return a mask of the symbols that extend the current phrase, and the final state.

        The input is split into lanes that are parsed in lockstep. Each lane starts with a warm-up
        overlap, which nearly always synchronises its state with the previous lane. Otherwise the
        lane is reparsed from the correct state, so the result equals a sequential greedy parse.
        """
        num_lanes = len(symbols) // _LANE
        padded = np.pad(symbols, (_RUN_UP, _LANE))
        steps = np.lib.stride_tricks.sliding_window_view(padded, _RUN_UP + _LANE)[
            ::_LANE
        ][:num_lanes]
        steps = np.ascontiguousarray(steps.T)
        states = np.zeros(num_lanes, np.int32)
        lane_masks = np.empty(steps.shape, bool)
        for step, symbol in enumerate(steps):
            if step == _RUN_UP:
                start_states = states
            np.equal(self.labels.take(states + symbol), symbol, out=lane_masks[step])
            states = self.targets.take(states * lane_masks[step] + symbol)
        extends_phrase = np.empty(len(symbols), bool)
        extends_phrase[: num_lanes * _LANE] = lane_masks[_RUN_UP:].T.ravel()
        for lane, (start_state, end_state) in enumerate(
            [*zip(start_states.tolist(), states.tolist()), (None, 0)]
        ):
            if start_state != state:
                lane_slice = slice(lane * _LANE, (lane + 1) * _LANE)
                extends_phrase[lane_slice], end_state = self._walk(
                    symbols[lane_slice].tolist(), state
                )
            state = end_state
        return extends_phrase, state

    def _walk(self, symbols: list[int], state: int) -> tuple[list[bool], int]:
        labels = self.labels.data
        targets = self.targets.data
        extends_phrase = []
        for symbol in symbols:
            extends_phrase.append(labels[state + symbol] == symbol)
            state = targets[state * extends_phrase[-1] + symbol]
        return extends_phrase, state


class LanguageModel:
    """Language classifier backed by a table of ``lang``, reference ``size`` and automaton arrays."""

    def __init__(self, table: DataFrame):
        arrow_table = table.toArrow().sort_by("lang")
        arrays = zip(*(arrow_table[name] for name in SuffixAutomaton._fields))
        # Broadcast plain arrays, because broadcast variables pickle classes by reference.
        automata = [[field.values.to_numpy() for field in fields] for fields in arrays]
        self.table = table
        self.languages = arrow_table["lang"].to_pylist()
        sc = table.sparkSession.sparkContext
        self.automata = sc.broadcast((automata, arrow_table["size"].to_numpy()))

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_rows: int = 200,
        reference_chars: int = 32_000,
        total_chars: int = 4_000_000,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> LanguageModel:
        """Fit a model on the sample drawn by ``build_reference_texts``.

        Every language with at least one row containing a letter is included. The automata are built
        on the executors. ``total_chars`` bounds the size of the broadcast model, at about 20 bytes
        per character, regardless of the number of languages or the alphabet size.
        """

        def build_automata(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                code_points = np.frombuffer(
                    row["reference"].encode("utf-32-le"), np.uint32
                )
                arrays = {
                    name: [array]
                    for name, array in SuffixAutomaton.of(code_points)._asdict().items()
                }
                yield pa.record_batch(
                    {"lang": [row["lang"]], "size": [len(code_points)], **arrays}
                )

        references = build_reference_texts(
            docs, max_rows, reference_chars, total_chars, text_col, lang_col
        )
        array_schema = ", ".join(
            f"{name} array<int>" for name in SuffixAutomaton._fields
        )
        repartitioned = references.repartition(
            docs.sparkSession.sparkContext.defaultParallelism
        )
        return cls(
            settle(
                repartitioned.mapInArrow(
                    build_automata, f"lang string, size long, {array_schema}"
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``."""
        return cls(read_parquet(spark, path))

    def save(self, path: str) -> None:
        """Save the model as a Parquet table."""
        write_parquet(self.table, path)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang``, a 0-1 ``score`` and ``bits`` per character.

        Only letters are used, case-insensitively. Texts are never truncated and are parsed in 1 MB
        chunks. The score is the normalised likelihood of the predicted language, and ties are
        broken alphabetically. Null texts and texts without letters get ``und`` with score 0, as do
        all texts if the model is empty. No other column is read, so duplicate rows get the same
        prediction.
        """
        lang_codes = np.array([*self.languages, UNDETERMINED_LANG], object)
        broadcast_automata = self.automata

        @arrow_udf("lang string, score double, bits double")
        def detect_language(texts: pa.Array) -> pa.Array:
            arrays, reference_sizes = broadcast_automata.value
            bits, lengths = compute_code_lengths(
                texts, [SuffixAutomaton(*fields) for fields in arrays], reference_sizes
            )
            is_determined = lengths > 0
            min_bits = bits.min(axis=1)
            scores = 1 / np.exp2((min_bits[:, None] - bits) * _EVIDENCE_WEIGHT).sum(
                axis=1
            )
            result_arrays = [
                pa.array(
                    lang_codes[np.where(is_determined, bits.argmin(axis=1), -1)],
                    pa.string(),
                ),
                pa.array(scores * is_determined),
                pa.array(min_bits / np.maximum(lengths, 1), mask=~is_determined),
            ]
            return pa.StructArray.from_arrays(result_arrays, ["lang", "score", "bits"])

        # Mark the UDF nondeterministic so Spark does not evaluate it once per selected field.
        return detect_language.asNondeterministic()(as_column(text).cast("string"))


def build_reference_texts(
    docs: DataFrame,
    max_rows: int = 200,
    reference_chars: int = 32_000,
    total_chars: int = 4_000_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Build a ``reference`` text for each ``lang``: a bounded sample of space-separated words.

    Up to ``max_rows`` distinct texts per language are sampled by hash and stripped of non-letters.
    Random passages are taken from them round-robin until they are exhausted or the reference
    reaches ``reference_chars`` or its equal share of ``total_chars``. Sampling is a filter on the
    scan, so only the sampled rows are shuffled, regardless of how many rows a language has.

    Rows with a null language or no letters are skipped, duplicate texts count once, and other
    columns are ignored. Empty input gives an empty result.
    """
    texts = docs.select(
        docs[lang_col].cast("string").alias("lang"),
        docs[text_col].cast("string").alias("text"),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    texts = texts.withColumn("draw", shiftrightunsigned(xxhash64("text"), 2))
    sample_fraction = least(lit(1.0), 2 * max_rows / count("*"))
    hash_threshold = greatest(
        F.min("draw"), (sample_fraction * 2.0**62).cast("long")
    ).alias("bar")
    thresholds = settle(texts.groupBy("lang").agg(hash_threshold))
    max_chars = max(1, min(reference_chars, total_chars // max(thresholds.count(), 1)))

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for i, key in enumerate(
                zip(batch["lang"].to_pylist(), batch["draw"].to_pylist())
            ):
                if key not in seen:
                    seen.add(key)
                    passages = pa.array(
                        [_sample_passages(batch["text"][i : i + 1], key[1], max_chars)]
                    )
                    columns = [[key[0]], [key[1]], passages.cast(pa.list_(pa.string()))]
                    yield pa.record_batch(columns, ["lang", "draw", "passages"])

    sampled = join_narrow_table(texts, thresholds, ["lang"]).filter("draw <= bar")
    sampled = sampled.mapInArrow(
        extract_passages, "lang string, draw long, passages array<string>"
    ).distinct()
    lang_window = Window.partitionBy("lang")
    ranked = sampled.withColumn("rank", row_number().over(lang_window.orderBy("draw")))
    exploded = ranked.filter(col("rank") <= max_rows).select(
        "lang", "rank", posexplode("passages").alias("turn", "passage")
    )
    length = F.length("passage")
    start_offset = F.sum(length).over(lang_window.orderBy("turn", "rank")) - length
    selected = exploded.withColumn("before", start_offset).filter(
        col("before") < max_chars
    )
    ordered_passages = array_sort(collect_list(struct("before", "passage")))["passage"]
    reference = left(array_join(ordered_passages, ""), lit(max_chars))
    return selected.groupBy("lang").agg(reference.alias("reference"))


def compute_code_lengths(
    texts: pa.Array, automata: Sequence[SuffixAutomaton], reference_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (text, language) matrix of code lengths in bits, and each text's character count."""
    if not automata:
        return np.zeros((len(texts), 1)), np.zeros(len(texts))
    match_counts, literal_counts, oov_counts = np.zeros(
        (3, len(texts), len(automata)), np.int64
    )
    lengths = np.zeros(len(texts), np.int64)
    parser_states = [(0, False)] * len(automata)
    for rows, code_points, bounds in _iter_letter_chunks(texts):
        lengths[rows] += np.diff(bounds)
        for lang_idx, automaton in enumerate(automata):
            symbols, (state, prev_extends) = (
                automaton.symbols(code_points),
                parser_states[lang_idx],
            )
            extends_phrase, state = automaton.parse(symbols, state)
            extends_with_prev = np.append(prev_extends, extends_phrase)
            chunk_matches = _count_per_segment(
                extends_phrase & ~extends_with_prev[:-1], bounds
            )
            match_counts[rows, lang_idx] += chunk_matches
            literal_counts[rows, lang_idx] += (
                _count_per_segment(~extends_phrase, bounds) - chunk_matches
            )
            oov_counts[rows, lang_idx] += _count_per_segment(symbols == 0, bounds)
            parser_states[lang_idx] = state, extends_with_prev[-1]
    phrase_bits = np.log2(reference_sizes + 1.0) + _LENGTH_BITS
    oov_bits = np.log2(
        len(np.unique(np.concatenate([a.alphabet for a in automata]))) + 1
    )
    # Each text starts with an out-of-vocabulary sentinel, which is excluded from the totals.
    return (
        match_counts * phrase_bits
        + (literal_counts - 1) * phrase_bits.max()
        + (oov_counts - 1) * oov_bits,
        lengths - 1,
    )


def _count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return sum_segments(mask.astype(np.int32), bounds)


def _iter_letter_chunks(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield code point chunks, with each text as a zero sentinel then space-terminated words."""
    prev_is_letter, is_continuation = False, False
    for rows, code_points, bounds, has_more in iter_character_chunks(
        texts, str.isalpha
    ):
        is_letter = code_points != SPACE
        keep_mask = is_letter | np.append(prev_is_letter, is_letter[:-1])
        if not is_continuation:
            code_points[bounds[:-1]], keep_mask[bounds[:-1]] = 0, True
        yield rows, code_points[keep_mask], offsets(
            _count_per_segment(keep_mask, bounds)
        )
        prev_is_letter = is_letter[-1]
        is_continuation = has_more


def _sample_passages(text: pa.Array, seed: int, max_chars: int) -> list[str]:
    """Sample passages of one text's letters in random order, up to enough to fill a reference."""
    sampled = []
    for chunk_idx, (_, code_points, _) in enumerate(_iter_letter_chunks(text)):
        letters = code_points[code_points > 0].tobytes().decode("utf-32-le")
        starts = np.arange(0, len(letters), _PASSAGE_CHARS, dtype=np.uint64)
        passages = (
            letters[start : start + _PASSAGE_CHARS] for start in starts.tolist()
        )
        sampled += zip(mix64(starts + (seed + (chunk_idx << 32))).tolist(), passages)
        sampled = sorted(sampled)[: max_chars // _PASSAGE_CHARS + 2]
    return [passage for _, passage in sampled]


def _build_suffix_transitions(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Build the suffix automaton's transition table incrementally (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol], state = last, suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if depths[target] == depths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        depths.append(depths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol], state = clone, suffix_links[state]
    return transitions


def _assign_row_offsets(transitions: Sequence[dict[int, int]]) -> list[int]:
    """Assign each state the first unused offset at which all its symbols map to free slots.

    Bitmasks track the used slots and offsets. Gaps before the lookback window are left unfilled.
    """
    row_offsets = []
    base = 0
    used_slots = 0
    used_offsets = 0
    for symbols in transitions:
        blocked = used_offsets
        for symbol in symbols:
            blocked |= used_slots >> symbol
        offset = (blocked + 1 & ~blocked).bit_length() - 1
        row_offsets.append(base + offset)
        used_slots |= sum(1 << symbol for symbol in symbols) << offset
        used_offsets |= 1 << offset
        shift = max(offset - _PACKING_LOOKBACK, 0) * (len(symbols) == 1)
        base = base + shift
        used_slots = used_slots >> shift
        used_offsets = used_offsets >> shift
    return row_offsets
