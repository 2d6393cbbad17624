"""Near-duplicate clustering using an inverted index over MinHash signature coordinates.

1. Exact duplicates are collapsed, and each distinct text is indexed under every (coordinate, value)
   pair of its signature.
2. Two signatures match if they collide in enough coordinates. Matching signatures must share one of
   their rarest postings (prefix filtering), so only those posting lists are merged. A document's
   longest lists are skipped, and their collisions are counted from the signatures instead.
3. Matches are grouped into candidate clusters, along with posting lists too long to merge at once.
   Clusters are partitioned into tiles of bounded size. Within each tile, collisions are counted and
   every match is verified against the full shingle sets.
4. A document still outside its cluster's largest component is also compared against other tiles in
   which a document shares one of its rarest shingles, early enough in frequency order to reach the
   similarity threshold. Pages that share only boilerplate have no such shingle and are skipped.

No step materialises all pairs in a group: each task emits at most one edge per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from lendloom.llm.components import (
    LINK_SCHEMA,
    connected_components,
    link_within_groups,
)
from lendloom.llm.tables import (
    join_narrow_table,
    documents,
    hash_bucket,
    settle,
    text_key,
)
from lendloom.llm.text import (
    LOWER_CASE_TABLE,
    distinct,
    encode_ngrams,
    hash_ngrams,
    mix64,
    offsets,
    get_segment_ids,
    pack_arrays,
    concat_ranges,
    split_batches,
    unpack_arrays,
    iter_word_chunks,
    hash_words,
)

_SHINGLES_PER_MEMBER = 1_000
_NUM_PIVOTS = 8
_HASH_BATCH_SIZE = 1 << 20


class MinHash:
    """MinHash configuration and methods for shingling texts and building and comparing signatures.

    ``miss_chance`` bounds the false negative probability for a pair exactly at the ``similarity``
    threshold; more similar pairs are missed far less often. Unrelated texts share many one- and
    two-word shingles, so at those sizes each coordinate combines two min-hashes instead of one to
    keep posting lists short.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        similarity: float = 0.8,
        coordinates: int = 48,
        miss_chance: float = 1e-7,
    ):
        self.shingle_words = shingle_words
        self.coordinates = coordinates
        self.similarity = (
            Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
        )
        self.minima = 2 if shingle_words < 3 else 1
        collision_prob = similarity**self.minima
        binomial_cdf = accumulate(
            math.comb(coordinates, n)
            * collision_prob**n
            * (1 - collision_prob) ** (coordinates - n)
            for n in range(coordinates)
        )
        self.min_collisions = sum(prob <= miss_chance for prob in binomial_cdf)
        if not self.min_collisions:
            raise ValueError(f"A similarity of {similarity} needs more coordinates.")

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a code and a hash for every shingle, and the offsets delimiting each text.

        Codes are collision-free but only comparable within one call. Hashes are stable across calls.
        """
        counts = np.zeros(len(texts), np.int64)
        tokens = [pa.array([b""], pa.large_binary())]
        for chunk in iter_word_chunks(texts, fold=LOWER_CASE_TABLE):
            counts[chunk.rows] += chunk.words.counts
            tokens.append(chunk.words.strings())
        tokens = pa.chunked_array(tokens).dictionary_encode().combine_chunks()
        # Pad short texts with empty words to the length of one shingle.
        padding = np.maximum(self.shingle_words - counts, 0) * (counts > 0)
        word_ids = np.insert(
            tokens.indices.to_numpy()[1:], np.repeat(np.cumsum(counts), padding), 0
        )
        word_hashes = hash_words(tokens.dictionary)
        window_size = _HASH_BATCH_SIZE + self.shingle_words - 1
        hashes = np.concatenate(
            [
                hash_ngrams(
                    word_hashes[word_ids[start : start + window_size]],
                    self.shingle_words,
                )
                for start in range(0, len(word_ids) + 1, _HASH_BATCH_SIZE)
            ]
        )
        is_within_text = np.ones(len(word_ids), bool)
        counts = counts + padding
        is_within_text[
            np.cumsum(counts)[counts > 0, None] - np.arange(1, self.shingle_words)
        ] = False
        is_within_text = is_within_text[: len(hashes)]
        codes = encode_ngrams(word_ids, self.shingle_words, room=len(texts))[
            is_within_text
        ]
        return (
            codes,
            hashes[is_within_text],
            offsets((counts - self.shingle_words + 1).clip(0)),
        )

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute one signature row per shingle set.

        Each value also encodes its coordinate, so it serves as a posting list key.
        """
        non_empty = np.flatnonzero(np.diff(bounds))
        seeds = np.arange(1, self.coordinates * self.minima + 1, dtype=np.uint64)
        values = np.zeros((self.coordinates, len(bounds) - 1), np.uint64)
        for hash_idx, multiplier in enumerate(mix64(seeds) | 1):
            min_hashes = np.minimum.reduceat(shingles * multiplier, bounds[non_empty])
            row = values[hash_idx // self.minima]
            row[non_empty] = mix64(row[non_empty] + min_hashes + multiplier)
        return np.ascontiguousarray(values.T)

    def sketches(self, column: pa.Array) -> np.ndarray:
        """Unpack sketches, which are signatures truncated to 16 bits per coordinate.

        Truncation can add false collisions but never removes a true one.
        """
        return unpack_arrays(column, np.uint16).reshape(-1, self.coordinates)

    def collide(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of sketches has at least ``min_collisions`` equal coordinates."""
        return np.count_nonzero(left == right, axis=1) >= self.min_collisions


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    list_rows: int = 256,
    tile_rows: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, with one row per id.

    Texts are tokenised on ASCII whitespace with A-Z lowercased; a text shorter than a shingle forms
    a single shingle. Documents are linked if the Jaccard similarity of their full shingle sets is
    at least the threshold. ``component_id`` is the smallest id in the connected component, and only
    that document is ``kept``. ``list_rows`` and ``tile_rows`` control task size and do not affect
    the result.

    Null or blank texts have no shingles and no links. Rows with a null id are dropped. Rows that
    share an id are treated as one document, using the text with the most shingles. Texts are never
    truncated and need about 55 bytes of memory per word. Other columns are ignored, and empty input
    gives an empty result.
    """
    minhash = minhash or MinHash()
    texts = documents(docs, id_col, text_col).withColumn("text_key", text_key())
    signatures = _compute_signatures(texts, minhash)
    first_doc = F.min(struct(*signatures.drop("digest").columns)).alias("first")
    unique_docs = signatures.where("n_shingles > 0").groupBy("digest").agg(first_doc)
    unique_docs = settle(unique_docs.select("digest", "first.*"))
    clusters = connected_components(
        _link_matching_signatures(unique_docs, minhash, list_rows)
    )
    members = _assign_members_to_tiles(texts, unique_docs, clusters, tile_rows)
    components = _find_verified_components(members, minhash)
    digest_components = unique_docs.join(
        components, unique_docs.doc_id == components.node, "left"
    ).select("digest", coalesce("parent", "doc_id").alias("component_id"))
    component_id = coalesce("component_id", "doc_id")
    return signatures.join(digest_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _deduplicate_codes(
    codes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct codes of each text, and the updated text offsets."""
    stride = codes.max(initial=0) + 1
    base_keys = np.arange(len(bounds)) * stride
    keys = np.repeat(base_keys[:-1], np.diff(bounds))
    keys += codes
    keys = distinct(keys)
    return keys % stride, np.searchsorted(keys, base_keys)


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per id with its distinct shingle count, signature and text SHA-256."""

    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            codes, hashes, bounds = minhash.shingles(batch["text"])
            values = minhash.signatures(hashes, bounds)
            row_offsets = np.arange(len(batch) + 1)
            offsets_and_values = (
                row_offsets * minhash.coordinates,
                values.view(np.int64).ravel(),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(_deduplicate_codes(codes, bounds)[1]),
                    "digest": batch["digest"],
                    "text_key": batch["text_key"],
                    "sketch": pack_arrays(values.astype(np.uint16), row_offsets),
                    "signature": pa.ListArray.from_arrays(*offsets_and_values),
                }
            )

    signatures = texts.withColumn("digest", unhex(sha2("text", 256))).mapInArrow(
        compute_batch_signatures,
        "doc_id long, n_shingles long, digest binary, text_key long, sketch binary, "
        "signature array<long>",
    )
    largest_per_id = signatures.groupBy("doc_id").agg(
        F.max(struct(*signatures.columns[1:])).alias("fullest")
    )
    return settle(largest_per_id.select("doc_id", "fullest.*"))


def _link_matching_signatures(
    unique_docs: DataFrame, minhash: MinHash, list_rows: int
) -> DataFrame:
    """Return edges that transitively connect every pair of documents with matching signatures."""
    postings = unique_docs.select("doc_id", explode("signature").alias("list"))
    list_stats = postings.groupBy("list").agg(
        count("*").alias("size"), F.min("doc_id").alias("head")
    )
    shared_postings = postings.join(
        settle(list_stats.where("size > 1")).hint("shuffle_hash"), "list"
    )
    rarest_first = array_sort(collect_list(struct("size", "list", "head")))
    # Values unique to one document would sort first, so they count toward the prefix length.
    prefix_size = size("lists") - minhash.min_collisions + 1
    prefixes = settle(
        shared_postings.groupBy("doc_id")
        .agg(rarest_first.alias("lists"))
        .where(prefix_size > 0)
        .join(unique_docs.select("doc_id", "sketch"), "doc_id")
        .select("doc_id", "sketch", inline(F.slice("lists", 1, prefix_size)))
    )

    def merge_posting_lists(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sketches = batch["members"].flatten().flatten()
            sketches = minhash.sketches(sketches)
            yield from link_within_groups(
                ids.to_numpy(),
                offsets(batch["members"].value_lengths().to_numpy()),
                np.arange(len(ids)),
                lambda left, right: minhash.collide(sketches[left], sketches[right]),
            ).to_batches()

    is_short = col("size") <= list_rows
    members = collect_list(struct("doc_id", "sketch")).alias("members")
    short_lists = (
        prefixes.where(is_short).groupBy("list").agg(members).where(size("members") > 1)
    )
    # Keep each long list in one cluster; its collisions are counted after it is split into tiles.
    return short_lists.mapInArrow(merge_posting_lists, LINK_SCHEMA).union(
        prefixes.where(~is_short).select("doc_id", "head")
    )


def _assign_members_to_tiles(
    texts: DataFrame, unique_docs: DataFrame, clusters: DataFrame, tile_rows: int
) -> DataFrame:
    """Return clustered documents with their text, ``tile`` and ``load`` (share of tile capacity)."""
    roots = clusters.select("parent", "parent").distinct()
    load = greatest(lit(1), col("n_shingles") / _SHINGLES_PER_MEMBER) / tile_rows
    clustered = unique_docs.join(
        clusters.union(roots).toDF("doc_id", "cluster"), "doc_id"
    ).select(
        "doc_id", "text_key", "cluster", "n_shingles", "sketch", load.alias("load")
    )
    cluster_sizes = clustered.groupBy("cluster").agg(
        count("*").alias("size"), ceil(F.sum(least("load", lit(0.5)))).alias("tiles")
    )
    assignments = clustered.join(settle(cluster_sizes, clusters.count()), "cluster")
    assignments = assignments.withColumn(
        "tile", _tile_key(hash_bucket(col("tiles"), "doc_id"))
    )
    members = join_narrow_table(texts, assignments, ["doc_id", "text_key"], "inner")
    return settle(members.dropDuplicates(["doc_id", "text_key"]))


def _tile_key(number: Column) -> Column:
    return xxhash64("cluster", number)


def _index_range(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _find_verified_components(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the connected components of the edges verified against the full shingle sets.

    Documents are compared within their tile and against a few pivots replicated to every tile of
    the cluster, which connects nearly all of a duplicate group. Only documents left outside the
    largest component are then compared against other tiles.
    """
    num_pivots = least(lit(_NUM_PIVOTS), 1 / col("load"))
    is_pivot = hash_bucket(col("size"), "doc_id", "cluster") < num_pivots
    tiles = when(is_pivot, transform(_index_range("tiles"), _tile_key)).otherwise(
        array("tile")
    )
    tiled_docs = members.withColumn("tile", explode(tiles)).withColumn(
        "label", col("doc_id")
    )
    components = connected_components(_link_within_tiles(tiled_docs, minhash))

    multi_tile_docs = members.where("tiles > 1")
    multi_tile_count = multi_tile_docs.count()
    if not multi_tile_count:
        return components
    multi_tile_docs = multi_tile_docs.join(
        components, multi_tile_docs.doc_id == components.node, "left"
    )
    multi_tile_docs = multi_tile_docs.withColumn("label", coalesce("parent", "doc_id"))
    largest_components = (
        multi_tile_docs.groupBy("cluster", "label")
        .count()
        .groupBy("cluster")
        .agg(max_by("label", "count").alias("main"), count("*").alias("labels"))
    )
    largest_components = settle(
        largest_components.where("labels > 1"), multi_tile_count
    )
    if largest_components.isEmpty():
        return components
    unresolved_docs = multi_tile_docs.join(largest_components, "cluster")
    candidate_tiles = settle(
        _find_candidate_tiles(unresolved_docs, minhash), multi_tile_count
    )
    if candidate_tiles.isEmpty():
        return components

    probe_docs = unresolved_docs.drop("tile").join(candidate_tiles, "doc_id")
    salt_counts = probe_docs.groupBy("tile").agg(ceil(F.sum("load")).alias("sittings"))
    salt_counts = settle(salt_counts, multi_tile_count)
    probe_docs = probe_docs.join(salt_counts, "tile")
    probe_docs = probe_docs.withColumn(
        "sitting", hash_bucket(col("sittings"), "doc_id")
    )
    replicated_docs = unresolved_docs.join(salt_counts, "tile").withColumn(
        "sitting", explode(_index_range("sittings"))
    )
    tiled_docs = probe_docs.unionByName(replicated_docs).withColumn(
        "tile", xxhash64("tile", "sitting")
    )
    return connected_components(
        components.union(_link_within_tiles(tiled_docs, minhash))
    )


def _link_within_tiles(tiled_docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Within each tile, link documents that match on signature and meet the Jaccard threshold."""
    numerator, denominator = minhash.similarity

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        sketches = minhash.sketches(tile["sketch"].combine_chunks())
        codes, _, bounds = minhash.shingles(tile["text"].combine_chunks())
        shingles, bounds = _deduplicate_codes(pd.factorize(codes)[0], bounds)
        sizes = np.diff(bounds)
        doc_freqs = np.bincount(shingles)
        max_overlap = np.diff(offsets(doc_freqs[shingles] > 1)[bounds])

        def meets_threshold(
            probe: int, candidates: np.ndarray, overlap: np.ndarray
        ) -> np.ndarray:
            return denominator * overlap >= numerator * (
                sizes[probe] + sizes[candidates] - overlap
            )

        def is_linked(probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
            probe = probes[0]
            linked = minhash.collide(sketches[probe], sketches[candidates])
            linked &= meets_threshold(
                probe,
                candidates,
                np.minimum(max_overlap[probe], max_overlap[candidates]),
            )
            if len(candidates := candidates[linked]):
                in_probe = np.zeros(len(doc_freqs), bool)
                in_probe[shingles[bounds[probe] : bounds[probe + 1]]] = True
                cumulative_hits = offsets(
                    in_probe[
                        shingles[concat_ranges(bounds[candidates], sizes[candidates])]
                    ]
                )
                linked[linked] = meets_threshold(
                    probe,
                    candidates,
                    np.diff(cumulative_hits[offsets(sizes[candidates])]),
                )
            return linked

        labels = pd.factorize(tile["label"].to_numpy())[0]
        return link_within_groups(
            tile["doc_id"].to_numpy(), np.array([0, len(tile)]), labels, is_linked
        )

    projected = tiled_docs.select("tile", "doc_id", "label", "sketch", "text")
    return projected.groupBy("tile").applyInArrow(verify_tile, LINK_SCHEMA)


def _find_candidate_tiles(unresolved_docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return candidate (``doc_id``, ``tile``) pairs for documents outside the largest component.

    Uses positional filtering (Xiao et al., 2008) to find other tiles that may contain a match. With
    shingles sorted by ascending frequency in the cluster, the overlap of two sets cannot exceed the
    number of shingles either has from their first common shingle onward. Each shingle of a document
    therefore gives an upper bound, ``room``, on the size of a set it could still match.
    """
    numerator, denominator = minhash.similarity

    def build_inverted_index(tile: pa.Table) -> pa.Table:
        codes, hashes, bounds = minhash.shingles(
            tile.sort_by("doc_id")["text"].combine_chunks()
        )
        codes, vocabulary = pd.factorize(codes)
        shingle_keys = np.zeros(len(vocabulary), np.int64)
        shingle_keys[codes] = hashes.view(np.int64) ^ tile["cluster"][0].as_py()
        shingles, bounds = _deduplicate_codes(codes, bounds)
        doc_indices = get_segment_ids(bounds)[np.argsort(shingles)]
        doc_freqs = np.bincount(shingles)
        return pa.table(
            {
                "tile": np.full(len(shingle_keys), tile["tile"][0].as_py()),
                "shingle": shingle_keys,
                "holders": pa.ListArray.from_arrays(
                    offsets(doc_freqs), doc_indices.astype(np.int32)
                ),
            }
        )

    def build_prefix_postings(
        docs: pd.DataFrame, posting_lists: pd.DataFrame
    ) -> pd.DataFrame:
        posting_lists = posting_lists.sort_values(["total", "shingle"], ascending=False)
        doc_indices = np.concatenate([np.zeros(0, np.int32), *posting_lists["holders"]])
        postings = docs.sort_values("doc_id").iloc[doc_indices].reset_index(drop=True)
        postings["shingle"] = np.repeat(
            posting_lists["shingle"].to_numpy(), [*map(len, posting_lists["holders"])]
        )
        remaining = postings.groupby("doc_id").cumcount() + 1
        postings["room"] = (
            remaining * (numerator + denominator) // numerator - postings["n_shingles"]
        )
        postings = postings[
            denominator * postings["room"] >= numerator * postings["n_shingles"]
        ]
        # Emit one summary row per shingle, with the loosest bounds of any document in the tile.
        min_aggs = dict.fromkeys(["tile", "doc_id", "n_shingles", "label"], "min")
        aggs = min_aggs | {"room": "max", "last_label": "max"}
        summaries = postings.groupby("shingle", as_index=False).agg(aggs)
        return pd.concat([postings[postings["asks"]], summaries.assign(asks=False)])

    tiles = unresolved_docs.select("cluster", "tile", "doc_id", "text").groupBy("tile")
    posting_lists = settle(
        tiles.applyInArrow(
            build_inverted_index, "tile long, shingle long, holders array<int>"
        )
    )
    shingle_counts = posting_lists.groupBy("shingle").agg(
        F.sum(size("holders")).alias("total")
    )
    shared_lists = posting_lists.join(
        settle(shingle_counts.where("total > 1")), "shingle"
    )
    docs = unresolved_docs.selectExpr(
        "tile",
        "doc_id",
        "n_shingles",
        "label",
        "label AS last_label",
        "label != main AS asks",
    )
    schema = docs.withColumns({"shingle": col("tile"), "room": col("tile")}).schema
    by_tile = docs.groupBy("tile").cogroup(shared_lists.groupBy("tile"))
    postings = settle(by_tile.applyInPandas(build_prefix_postings, schema))
    join_condition = expr(
        "ask.shingle = offer.shingle AND ask.tile != offer.tile"
        " AND ask.n_shingles <= offer.room AND offer.n_shingles <= ask.room"
        " AND (ask.label != offer.label OR ask.label != offer.last_label)"
    )
    probes = postings.where("asks").alias("ask")
    summaries = postings.where("NOT asks").alias("offer")
    return (
        probes.join(summaries, join_condition)
        .select("ask.doc_id", "offer.tile")
        .distinct()
    )
