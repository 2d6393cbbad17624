from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from lendloom.llm.packing import pack_best_fit, pack_documents, with_piece_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_words,
    collect_sorted_rows,
    text_of,
    split_words,
)

BITS = st.sampled_from([0, 1, 2, 4])


def naive_pack(items):
    bins, placements = [], []
    for size, source_mask, cluster_mask in items:
        candidate_bins = [
            (-sum(item[0] for item in bin_items), bin_index)
            for bin_index, bin_items in enumerate(bins)
            if sum(item[0] for item in bin_items) + size <= 10
            and not any(
                source_mask & item[1] or cluster_mask & item[2] for item in bin_items
            )
        ]
        neg_offset, best_bin = min(candidate_bins, default=(0, len(bins)))
        bins += [[]] * (best_bin == len(bins))
        bins[best_bin].append((size, source_mask, cluster_mask))
        placements.append((best_bin, -neg_offset))
    return placements


@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS), min_size=1, max_size=60))
def test_best_fit_selects_fullest_compatible_bin(items):
    assert pack_best_fit(*zip(*items), 10) == naive_pack(items)


def test_each_shard_matches_naive_packing(spark):
    rows = [
        (n, text_of(generate_words(n % 90, 1 + n % 90 % 23)), f"s{n % 7}")
        for n in range(300)
    ]
    packed_rows = pack_documents(
        make_docs_df(spark, rows, "source string"), 10, shard_pieces=100
    ).collect()
    placements = {
        (row.doc_id, row.piece): (*divmod(row.bin_id, 2**32), row.offset)
        for row in packed_rows
    }
    pieces = sorted(
        (-len(split_words(text)[start : start + 10]), n, start // 10)
        for n, text, _ in rows
        for start in range(0, len(split_words(text)), 10)
    )
    shards = {shard for shard, *_ in placements.values()}
    assert len(packed_rows) == len(pieces) and len(shards) > 3
    for shard in shards:
        shard_pieces = [piece for piece in pieces if placements[piece[1:]][0] == shard]
        expected = naive_pack(
            [(-neg_size, 1 << n % 7, 1 << n % 90) for neg_size, n, _ in shard_pieces]
        )
        assert [placements[piece[1:]][1:] for piece in shard_pieces] == expected


def test_best_fit_skips_bins_with_conflicts(spark):
    rows = [
        (1, "a b c d e f g h", "web"),
        (2, "a b c d e f", "news"),
        (3, "x y", "web"),
    ]
    rows += [(4, "X  Y", None), (5, "p q", None), (5, "p q", None), (None, "z", "web")]
    packed_df = pack_documents(make_docs_df(spark, rows, "source string"), 10)
    assert collect_sorted_rows(packed_df, "doc_id", "bin_id", "offset") == [
        (1, 0, 0),
        (2, 1, 0),
        (3, 1, 6),
        (4, 0, 8),
        (5, 1, 8),
    ]
    same_cluster_df = pack_documents(
        make_docs_df(spark, rows, "source string"), 10, cluster_col="cluster"
    )
    assert same_cluster_df.select("bin_id").distinct().count() == 5


def test_only_duplicates_conflict_without_source_column(spark):
    docs_df = make_docs_df(spark, [(1, "a b"), (2, "c d"), (3, "A B"), (4, "e f")])
    packed_df = pack_documents(docs_df, 10, source_col=None)
    assert collect_sorted_rows(packed_df, "doc_id", "bin_id") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 0),
    ]


def test_pieces_reconstruct_documents_and_never_overlap(either):
    texts = [
        *EDGE_CASE_TEXTS,
        text_of(generate_words("long", 200_000)),
        *["the same words"] * 40,
    ]
    texts += ["\n".join(generate_words(n, n)) for n in range(200)]
    rows = [(n, text, f"source{max(n % 9, 3)}") for n, text in enumerate(texts)]
    docs_df = make_docs_df(either, rows, "source string")
    pieces_pdf = with_piece_texts(
        pack_documents(docs_df, 128, shard_pieces=400), docs_df
    ).toPandas()
    for doc_id, doc_pieces in pieces_pdf.sort_values("piece").groupby("doc_id"):
        words = [split_words(text) for text in doc_pieces.text]
        assert [word for piece in words for word in piece] == split_words(texts[doc_id])
        assert list(map(len, words)) == list(doc_pieces.n_tokens) and set(
            doc_pieces.n_tokens[:-1]
        ) <= {128}
    assert pieces_pdf.doc_id.nunique() == len(texts)
    assert (pieces_pdf.bin_id.isna() == (pieces_pdf.n_tokens == 0)).all()
    for _, bin_pieces in pieces_pdf.sort_values("offset").groupby("bin_id"):
        assert list(bin_pieces.offset) == list(
            bin_pieces.n_tokens.cumsum() - bin_pieces.n_tokens
        )
        assert (
            bin_pieces.n_tokens.sum() <= 128
            and bin_pieces.source.is_unique
            and bin_pieces.cluster.is_unique
        )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_docs_df(spark, [], "source string")).collect() == []
