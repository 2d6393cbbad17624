"""Tests for the toxicity and quality classifiers, using synthetic toxic and low-quality text."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lendloom.llm import toxicity
from lendloom.llm.learning import sample_labelled_docs, sigmoid
from lendloom.llm.quality import QualityModel, compute_context_vectors, fit_temperature
from lendloom.llm.text import Words, mix64
from lendloom.llm.toxicity import ToxicityModel, compute_log_count_ratios
from lendloom.sources.scratch import create_small_df
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_words,
    collect_sorted_rows,
    text_of,
    split_words,
)


def make_labels_df(spark, rows):
    return create_small_df(
        spark, rows, "doc_id long, toxic int, quality int, text string"
    )


def score_texts(spark, model, texts):
    docs = make_docs_df(spark, list(enumerate(texts)))
    return [
        score
        for _, score in collect_sorted_rows(docs.select("doc_id", model.score("text")))
    ]


def rude(seed, length):
    words = generate_words(seed, length)
    words[::25] = [TOXIC_WORDS[n % len(TOXIC_WORDS)] for n in range(len(words[::25]))]
    return text_of(words)


def junk(seed, length):
    return text_of(f"{word.upper()}!!" for word in generate_words(seed, length))


def make_training_data(spark, make_bad_text):
    """Return documents and labels, generating every fifth text with ``make_bad_text``.

    The labels include duplicates, nulls, out-of-range values and IDs with no matching document.
    """
    texts = [
        text_of(generate_words(n, 20 + n)) if n % 5 else make_bad_text(n, 20 + n)
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0), int(n % 5 > 0)) for n in range(300)]
    labels += [
        labels[0],
        (None, 1, 0),
        (1, None, None),
        (2, 7, 7),
        (999, 1, 0),
        (400, 0, 1),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "x"),
        *enumerate(EDGE_CASE_TEXTS, 400),
    ]
    return make_docs_df(spark, rows), make_labels_df(spark, labels)


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs, labels = make_training_data(spark, rude)
    assert sample_labelled_docs(docs, labels, "toxic", 50).count() == 50
    all_rows = collect_sorted_rows(
        sample_labelled_docs(docs, labels, "toxic", 999), "doc_id", "label"
    )
    assert all_rows == [(n, int(n % 5 == 0)) for n in range(300)] + [(400, 0)]


def test_toxicity_uses_ngram_frequency_over_full_text(either):
    model = ToxicityModel.fit(*make_training_data(either, rude))
    toxic_with_clean_prefix = (
        text_of(generate_words("start", 20_000)) + " " + rude("end", 180_000)
    )
    clean_texts = [
        text_of(generate_words("new", length)) for length in (5, 200, 200_000)
    ]
    toxic_texts = [rude("new", 60), rude("new", 60).upper(), toxic_with_clean_prefix]
    scores = score_texts(either, model, [*toxic_texts, *clean_texts, *EDGE_CASE_TEXTS])
    assert (
        scores[0] == pytest.approx(scores[1])
        and min(scores[:3]) > 0.5
        and max(scores[3:]) < 0.3
    )


def test_quality_model_separates_high_and_low_quality_text(either):
    model = QualityModel.fit(*make_training_data(either, junk))
    good_texts = [text_of(generate_words("new", length)) for length in (40, 300)]
    mostly_junk = good_texts[1] + " " + junk("long", 200_000)
    scores = score_texts(
        either, model, [*good_texts, junk("new", 50), mostly_junk, *EDGE_CASE_TEXTS * 2]
    )
    assert min(scores[:2]) > 0.9 and max(scores[2:4]) < 0.5
    assert all(0 <= score <= 1 for score in scores)
    assert scores[4 : 4 + len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[4 + len(EDGE_CASE_TEXTS) :]
    )


def test_words_with_same_context_get_same_vector(spark):
    vectors = compute_context_vectors(
        make_docs_df(spark, [(1, "the cat"), (2, "the dog"), (3, "alone")])
    )
    nonzero_vectors = vectors[vectors.any(axis=1)]
    assert len(nonzero_vectors) == 3 and len(np.unique(nonzero_vectors, axis=0)) == 2


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_models_handle_empty_and_single_class_training_data(spark):
    docs = make_docs_df(spark, [(1, "a b")])
    empty_labels = make_labels_df(spark, [])
    assert score_texts(
        spark, ToxicityModel.fit(docs, empty_labels), ["a", None]
    ) == pytest.approx([0.1] * 2)
    assert (
        score_texts(spark, QualityModel.fit(docs.limit(0), empty_labels), ["a", None])
        == [0.5] * 2
    )
    single_class_labels = make_labels_df(spark, [(1, 1, 1)])
    for model_cls in [ToxicityModel, QualityModel]:
        model = model_cls.fit(docs, single_class_labels)
        assert (
            score_texts(spark, model, ["a b"])[0] > 0.5
            and score_texts(spark, model, []) == []
        )


def test_models_handle_blank_training_texts(spark):
    docs = make_docs_df(spark, [(n, None if n % 2 else " ") for n in range(10)])
    labels = make_labels_df(spark, [(n, int(n < 5), int(n < 5)) for n in range(10)])
    for model_cls in [ToxicityModel, QualityModel]:
        assert all(
            0.2 < score < 0.8
            for score in score_texts(spark, model_cls.fit(docs, labels), [None, ""])
        )


def compute_ngram_frequencies(text):
    padded = [c.casefold()[0] if c.isalpha() else " " for c in f" {text or ''} "]
    ngram_counts = Counter(
        ngram
        for n in toxicity.NGRAM_ORDERS
        for ngram in zip(*(padded[offset:] for offset in range(n)))
    )
    frequencies = Counter()
    for ngram, count in ngram_counts.items():
        ngram_hash = 0
        for character in ngram:
            ngram_hash = (ngram_hash + ord(character)) * 0x9E3779B1 % 2**32
        frequencies[max(ngram_hash >> 32 - toxicity.SLOT_BITS, 1)] += (
            count * 500 / max(len(text or ""), 500)
        )
    return frequencies


def test_toxicity_matches_reference_implementation(spark):
    docs, labels = make_training_data(spark, rude)
    sample = sample_labelled_docs(docs, labels, "toxic", 999)
    rows = [
        (row.label, compute_ngram_frequencies(row.text)) for row in sample.collect()
    ]
    sums_by_label, (n_clean, n_toxic) = [Counter(), Counter()], np.bincount(
        [label for label, _ in rows]
    )
    for label, frequencies in rows:
        sums_by_label[label].update(frequencies)
    ratios = np.zeros(1 << toxicity.SLOT_BITS)
    for slot in sums_by_label[0] | sums_by_label[1]:
        clean_sum = sums_by_label[0][slot]
        toxic_sum = sums_by_label[1][slot]
        chi2 = (toxic_sum * n_clean - clean_sum * n_toxic) ** 2 / (
            n_clean * n_toxic * (clean_sum + toxic_sum + 1)
        )
        ratio = math.log(
            (toxic_sum / n_toxic + 1 / len(rows))
            / (clean_sum / n_clean + 1 / len(rows))
        )
        ratios[slot] = ratio * chi2 / (chi2 + toxicity.SHRINKAGE_STRENGTH)
    np.testing.assert_allclose(
        compute_log_count_ratios(sample, n_clean, n_toxic), ratios, atol=1e-5
    )

    model = ToxicityModel.fit(docs, labels)
    weights = model.weights.value.astype(float)
    assert np.count_nonzero(weights) > 50_000

    def reference_score(text):
        return sigmoid(
            sum(
                weights[n] * freq for n, freq in compute_ngram_frequencies(text).items()
            )
            + model.bias
        )

    multi_chunk_text = (
        text_of(generate_words("long", 900, "aeéinß")) + " " + TOXIC_WORDS[0]
    ) * 500
    texts = [
        rude("new", 90),
        text_of(generate_words("new", 90)),
        multi_chunk_text,
        *EDGE_CASE_TEXTS,
    ]
    assert score_texts(spark, model, texts) == pytest.approx(
        list(map(reference_score, texts)), rel=1e-3
    )


def test_toxicity_model_trains_on_multiple_shards(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_SHARD_CHARS", 25_000)
    model = ToxicityModel.fit(*make_training_data(spark, rude))
    toxic_score, clean_score = score_texts(
        spark, model, [rude("new", 200), text_of(generate_words("new", 200))]
    )
    assert toxic_score > 0.5 and clean_score < 0.3


def make_index_vector(hash_value):
    vector = np.zeros(32)
    for bits in (int(hash_value) & 0xFFFF, int(hash_value) >> 16 & 0xFFFF):
        vector[bits // 2 % 32] += 1 if bits % 2 else -1
    return vector


def test_quality_matches_reference_implementation(spark):
    docs, labels = make_training_data(spark, junk)
    multi_chunk_text = text_of([word * 40 for word in generate_words("long", 50)] * 250)
    docs = docs.union(make_docs_df(spark, [(500, multi_chunk_text)]))
    corpus = [split_words(text) for (text,) in docs.select("text").collect()]
    vocabulary = sorted({word for words in corpus for word in words})
    hashes = dict(zip(vocabulary, Words.of(pa.array(vocabulary)).hashes().tolist()))
    contexts = defaultdict(lambda: np.zeros(32))
    for words in corpus:
        for word, neighbour in [*zip(words, words[1:]), *zip(words[1:], words)]:
            contexts[hashes[word] >> 49] += make_index_vector(hashes[neighbour])
    model = QualityModel.fit(docs, labels)
    hidden_weights, hidden_bias, output_weights, output_bias = model.layers

    def reference_score(text):
        words, pooled = split_words(text), np.zeros(64)
        for word in words:
            context = contexts[hashes[word] >> 49]
            shape = 2 * word.encode()[-1] + 1
            pooled[:32] += context / max(np.linalg.norm(context), 1)
            pooled[32:] += make_index_vector(
                mix64(np.uint64([shape + ("A" <= word[0] <= "Z")]))[0]
            )
        n_words = max(len(words), 1)
        n_bytes = len((text or "").encode())
        features = [
            *(pooled / n_words),
            math.log(n_words),
            len(set(words)) / n_words,
            math.log1p(n_bytes / n_words),
        ]
        logit = (
            np.maximum(features @ hidden_weights + hidden_bias, 0) @ output_weights
            + output_bias[0]
        )
        return sigmoid(logit / model.temperature)

    texts = [
        text_of(generate_words(7, 20)),
        junk(10, 25),
        multi_chunk_text,
        *EDGE_CASE_TEXTS,
    ]
    assert score_texts(spark, model, texts) == pytest.approx(
        list(map(reference_score, texts)), abs=1e-3
    )


@pytest.mark.parametrize("kind, bad", [(ToxicityModel, rude), (QualityModel, junk)])
def test_save_and_load_preserves_scores(spark, tmp_path, kind, bad):
    model = kind.fit(*make_training_data(spark, bad))
    texts = [bad("new", 40), *EDGE_CASE_TEXTS]
    model.save(str(tmp_path))
    assert score_texts(spark, kind.load(spark, str(tmp_path)), texts) == score_texts(
        spark, model, texts
    )
