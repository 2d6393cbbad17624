"""Fuzzy joins on short strings, such as IDs, by edit distance."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, levenshtein


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_edits: int = 1, intact_segments: int = 3
) -> DataFrame:
    """Return the distinct string pairs at most ``max_edits`` apart, with the distance in ``edits``.

    Each input must have a single string column, and the two names must differ. Nulls never match.
    Each right string is split into ``max_edits + intact_segments`` segments, so any match leaves at
    least ``intact_segments`` of them unchanged (Li et al., 2011). It is indexed by every combination
    of that many segments. Each left string probes the same combinations at every length and shift
    the edits allow, so candidates come from an equi-join with no false negatives. Raising
    ``intact_segments`` produces more join keys per string, but fewer strings per key.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    num_segments = max_edits + intact_segments
    offsets = range(-max_edits, max_edits + 1)

    def build_key_expr(
        column: str,
        length_diff: int,
        segments: tuple[int, ...],
        shifts: tuple[int, ...],
    ) -> str:
        length = f"(length({column}) - {length_diff})"
        bounds = [
            f"int({length} * {i} div {num_segments})" for i in range(num_segments + 1)
        ]
        parts = [
            f"substr({column}, {bounds[i]} + {shift + 1}, {bounds[i + 1]} - {bounds[i]}), {i}"
            for i, shift in zip(segments, shifts)
        ]
        return f"xxhash64({length}, {', '.join(parts)})"

    segment_combos = list(combinations(range(num_segments), intact_segments))
    index_keys = [
        build_key_expr(right_col, 0, segments, (0,) * intact_segments)
        for segments in segment_combos
    ]
    probe_keys = [
        build_key_expr(left_col, length_diff, segments, shifts)
        for length_diff, segments, shifts in product(
            offsets, segment_combos, product(offsets, repeat=intact_segments)
        )
        if _min_edits_for_shifts(
            (-1, *segments, num_segments), (0, *shifts, length_diff)
        )
        <= max_edits
    ]
    probes = left.dropna().distinct().select(left_col, _explode_join_keys(probe_keys))
    candidates = probes.join(
        right.dropna().distinct().select(right_col, _explode_join_keys(index_keys)),
        "_key",
    )
    edits = levenshtein(left_col, right_col, max_edits).alias("edits")
    return candidates.select(left_col, right_col, edits).filter("edits >= 0").distinct()


def _min_edits_for_shifts(segments: tuple[int, ...], shifts: tuple[int, ...]) -> float:
    """Return the minimum edits needed for ``shifts``, or infinity if adjacent segments shift unequally."""
    steps = zip(segments, segments[1:], shifts, shifts[1:])
    return sum(
        abs(b - a) if n > m + 1 or a == b else float("inf") for m, n, a, b in steps
    )


def _explode_join_keys(key_exprs: list[str]) -> Column:
    return expr(f"explode(array_distinct(array({', '.join(key_exprs)})))").alias("_key")
