"""Vectorized text utilities for small batches inside Spark tasks. Nulls are treated as empty."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32
# Byte translation table that lowercases ASCII A-Z.
LOWER_CASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 1_024
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


class WordChunk(NamedTuple):
    """The words of one or more complete texts, or of one chunk of a long text.

    A chunk starts at word offset ``first_word`` and byte offset ``first_byte`` in its text. Bytes
    beyond ``own_bytes`` are lookahead and are repeated in the next chunk.
    """

    rows: slice
    words: Words
    own_bytes: int
    first_word: int = 0
    first_byte: int = 0
    goes_on: bool = False


class CharacterChunk(NamedTuple):
    """The code points and offsets of one or more complete texts, or of one chunk of a long text."""

    rows: slice
    points: np.ndarray
    bounds: np.ndarray
    goes_on: bool = False


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most ``chunk_bytes`` bytes. A longer text gets its own slice."""
    byte_offsets = offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = (
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + chunk_bytes, "right"
                )
            )
            - 1
        )
        stop = max(min(stop, start + chunk_bytes // _BYTES_PER_ROW), start + 1)
        yield slice(start, stop)
        start = stop


def iter_word_chunks(
    texts: pa.Array,
    ahead: int = 0,
    fold: np.ndarray | None = None,
    chunk_bytes: int = _SLICE_BYTES,
) -> Iterator[WordChunk]:
    """Tokenize texts in chunks of about ``chunk_bytes`` bytes to bound a task's memory usage.

    Long texts are split at the start of a word, and each chunk includes ``ahead`` words of
    lookahead. ``fold`` is an optional byte translation table applied before tokenization.
    """
    word_tail_re = re.compile(rb"\S*\s*")
    lookahead_re = re.compile(rb"(?:\S+\s*){0,%d}" % ahead)
    for rows in iter_text_slices(texts, chunk_bytes):
        data, bounds = to_utf8_bytes(texts[rows])
        if len(data) <= chunk_bytes:
            yield WordChunk(
                rows, Words(_translate_bytes(data, fold), bounds), len(data)
            )
            continue
        start = word_offset = 0
        while start < len(data):
            stop = word_tail_re.match(data.data, start + chunk_bytes).end()
            lookahead_end = lookahead_re.match(data.data, stop).end()
            words = Words(
                _translate_bytes(data[start:lookahead_end], fold),
                np.array([0, lookahead_end - start]),
            )
            yield WordChunk(
                rows, words, stop - start, word_offset, start, stop < len(data)
            )
            start, word_offset = stop, word_offset + int(
                np.searchsorted(words.starts, stop - start)
            )


def iter_character_chunks(
    texts: pa.Array, keep_char: Callable[[str], bool], chunk_bytes: int = _SLICE_BYTES
) -> Iterator[CharacterChunk]:
    """Apply ``to_casefolded_code_points`` in chunks of about ``chunk_bytes`` bytes.

    Long texts may be split at any character boundary.
    """
    continuation_bytes_re = re.compile(rb"[\x80-\xbf]{0,3}")
    for rows in iter_text_slices(texts, chunk_bytes):
        data, _ = to_utf8_bytes(texts[rows])
        if len(data) <= chunk_bytes:
            yield CharacterChunk(
                rows, *to_casefolded_code_points(texts[rows], keep_char)
            )
            continue
        start = 0
        while start < len(data):
            stop = continuation_bytes_re.match(data.data, start + chunk_bytes).end()
            code_points, _ = to_casefolded_code_points(
                pa.array([data[start:stop].tobytes()]), keep_char
            )
            code_points = code_points[
                int(start > 0) : len(code_points) - (stop < len(data))
            ]
            yield CharacterChunk(
                rows, code_points, np.array([0, len(code_points)]), stop < len(data)
            )
            start = stop


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about 1 MB in the ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    )


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(bounds))
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return sums


def mark_segment_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. For hashes, sorting is faster than ``np.unique``."""
    values = np.sort(values)
    return values[mark_segment_starts(values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_ranges(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a position-independent 64-bit polynomial hash of each range of symbols."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64), out=prefix_sums[1:])
    prefix_sums[1:] *= symbols
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_powers = np.cumprod(
        np.full(len(symbols) + 1, _INVERSE_HASH_BASE, np.uint64)
    )
    sums = (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    return mix64(sums + (ends - starts).astype(np.uint64))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return each word's 64-bit SipHash, which avoids a polynomial hash's systematic collisions."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every sequence of ``n`` consecutive hashes. The result is indexed by start position."""
    covered = 1
    while covered < n:
        step = min(covered, n - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered = covered + step
    return hashes


def encode_ngrams(codes: np.ndarray, n: int, room: int = 1) -> np.ndarray:
    """Assign a collision-free integer id to every n-gram of codes, without hashing.

    The ids are small enough to be multiplied by ``room`` without overflowing 63 bits.
    """

    def compact_ids(ids: np.ndarray, limit: int) -> np.ndarray:
        return pd.factorize(ids)[0] if ids.max(initial=0) >= limit else ids

    codes, covered = codes.astype(np.int64), 1
    while covered < n:
        step = min(covered, n - covered)
        codes = compact_ids(codes, 1 << 31)
        combined = codes[:-step] * (codes.max(initial=0) + 1)
        combined += codes[step:]
        codes, covered = combined, covered + step
    return compact_ids(codes, ((1 << 63) - 1) // room)


def pack_arrays(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment of rows into one binary value, which Spark transfers as opaque bytes."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    return strings(values.ravel().view(np.uint8), bounds * row_bytes).view(pa.binary())


def unpack_arrays(column: pa.Array, dtype: type) -> np.ndarray:
    """Decode a column produced by ``pack_arrays`` into one flat array."""
    return to_utf8_bytes(column)[0].view(dtype)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. The inverse of ``to_utf8_bytes``."""
    buffers = pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(
        np.ascontiguousarray(data)
    )
    return pa.StringArray.from_buffers(len(bounds) - 1, *buffers)


def to_casefolded_code_points(
    texts: pa.Array, keep_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, case-folded code points of all texts and the offsets of each text.

    Characters rejected by ``keep_char`` become spaces, and each text is padded with a space on
    both sides.
    """
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace')} " for text in raw]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint32)
    lookup[code_points] = SPACE
    for code_point in np.flatnonzero(lookup).tolist():
        if keep_char(chr(code_point)):
            lookup[code_point] = ord(chr(code_point).casefold()[0])
    return lookup[code_points], offsets(
        np.array([len(text) for text in padded], np.int64)
    )


class Words:
    """A batch of tokenized texts, with words stored as ranges into one array of symbols.

    Word ``i`` is ``symbols[starts[i]:ends[i]]``. Text ``t`` contains the words from ``first[t]``
    up to ``first[t + 1]``, and its symbols are ``symbols[bounds[t]:bounds[t + 1]]``.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        in_word = np.zeros(len(symbols) + 2, bool)
        in_word[1:-1] = (symbols != SPACE) & ((symbols < 9) | (symbols > 13))
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        self.symbols, self.bounds = symbols, bounds
        self.starts = boundaries[in_word[boundaries + 1]]
        self.ends = boundaries[in_word[boundaries]]
        self.first = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.first)

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize complete texts on ASCII whitespace."""
        return cls(*to_utf8_bytes(texts))

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array. The symbols must be bytes."""
        boundaries = np.append(0, np.column_stack([self.starts, self.ends]))
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.symbols)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return gaps_and_words.take(np.arange(1, len(boundaries), 2))

    def strong_hashes(self) -> np.ndarray:
        """Hash each word with ``hash_words``. The symbols must be bytes."""
        encoded = self.strings().dictionary_encode()
        return hash_words(encoded.dictionary)[encoded.indices.to_numpy()]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word."""
        return hash_ranges(self.symbols, self.starts, self.ends)

    def spaced(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words, each with a trailing space, and their offsets in the result."""
        sizes = self.ends[selection] - self.starts[selection] + 1
        data = np.append(self.symbols, np.uint8(0))[
            concat_ranges(self.starts[selection], sizes)
        ]
        bounds = offsets(sizes)
        data[bounds[1:] - 1] = SPACE
        return data, bounds


def _translate_bytes(data: np.ndarray, fold: np.ndarray | None) -> np.ndarray:
    return (
        data
        if fold is None
        else np.frombuffer(data.tobytes().translate(fold), np.uint8)
    )
