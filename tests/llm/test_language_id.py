"""Tests for language identification, using synthetic languages."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendloom.llm.language_id import (
    SuffixAutomaton,
    LanguageModel,
    build_reference_texts,
)
from lendloom.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_words,
    collect_sorted_rows,
    text_of,
)

ALPHABETS = {"aa": "aeinorst", "bb": "aeinoruk", "cc": "абвгдежз"}
ROWS = [
    (n, text_of(generate_words(n, 80, ALPHABETS[lang])), lang)
    for lang in ALPHABETS
    for n in range(30)
]


def letters_of(text):
    words = "".join(c.casefold()[0] if c.isalpha() else " " for c in text or "").split(
        " "
    )
    return "".join(f"{word} " for word in words if word)


def parse_greedy_phrases(text, reference):
    start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        yield text[start:end]
        start = end


def predict_languages(spark, model, texts):
    docs = make_docs_df(spark, list(enumerate(texts)))
    return [
        pred
        for _, pred in collect_sorted_rows(docs.select("doc_id", model.predict("text")))
    ]


@settings(deadline=None)
@given(st.text("abc", min_size=1), st.text("abcd", min_size=1), st.integers(1, 300))
def test_automaton_matches_greedy_parse_across_lanes(reference, pattern, repeats):
    reference, text = reference * (1 + repeats % 3 * 99), pattern * repeats
    automaton = SuffixAutomaton.of(np.array(list(map(ord, reference))))
    symbols = automaton.symbols(np.array(list(map(ord, text))))
    head_flags, state = automaton.parse(symbols[: len(text) // 3])
    tail_flags, _ = automaton.parse(symbols[len(text) // 3 :], state)
    expected = [
        n > 0
        for phrase in parse_greedy_phrases(text, reference)
        for n in range(len(phrase))
    ]
    assert [*head_flags, *tail_flags] == expected


def test_predictions_match_naive_cross_parse(spark):
    docs = make_docs_df(spark, [*ROWS, (1, "ok", "it")], "lang string")
    references = dict(
        collect_sorted_rows(build_reference_texts(docs, reference_chars=900))
    )
    phrase_bits = {
        lang: math.log2(len(reference) + 1) + 4
        for lang, reference in references.items()
    }
    literal_bits = max(phrase_bits.values())
    unseen_char_bits = math.log2(len(set("".join(references.values()))) + 1)

    def compute_code_length(text, lang):
        return sum(
            (
                phrase_bits[lang]
                if len(phrase) > 1
                else literal_bits + unseen_char_bits * (phrase not in references[lang])
            )
            for phrase in parse_greedy_phrases(text, references[lang])
        )

    texts = [
        text_of(generate_words(n, 3**n, alphabet))
        for alphabet in ALPHABETS.values()
        for n in range(7)
    ]
    multi_chunk_text = (
        ", ".join(generate_words("long", 9, "абвaek")) + " 0" * 999
    ) * 1_100
    texts += [multi_chunk_text, "a" * 3_000, references["bb"] * 3, "Ok, OK!"]
    model = LanguageModel.fit(docs, reference_chars=900)
    for text, pred in zip(
        map(letters_of, texts), predict_languages(spark, model, texts)
    ):
        min_bits, lang = min(
            (round(compute_code_length(text, lang), 6), lang) for lang in references
        )
        assert (pred.lang, pred.bits) == (lang, pytest.approx(min_bits / len(text)))


def test_identifies_language_from_full_text(either):
    rows = [
        (n, text_of(generate_words(n, 80, ALPHABETS[lang])), lang)
        for lang in ALPHABETS
        for n in range(30)
    ]
    rows += [rows[0], (None, None, "dd"), (1, "123", "dd"), (2, "words", None)]
    model = LanguageModel.fit(make_docs_df(either, rows, "lang string"))
    mixed_language_text = text_of(
        generate_words(0, 5_000, ALPHABETS["aa"]),
        generate_words(0, 200_000, ALPHABETS["bb"]),
    )
    texts = [
        text_of(generate_words("new", 12, alphabet)).upper()
        for alphabet in ALPHABETS.values()
    ]
    texts += [mixed_language_text, None, "", "12 -- \U0001f600", "語"]
    docs = make_docs_df(either, list(enumerate(texts)))
    predictions = [
        pred
        for _, pred in collect_sorted_rows(docs.select("doc_id", model.predict("text")))
    ]
    assert [pred.lang for pred in predictions[:7]] == [
        "aa",
        "bb",
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert (
        min(pred.score for pred in predictions[:4]) > 0.9 and predictions[4].score == 0
    )
    assert predictions[7].lang in ALPHABETS and predictions[7].score < 0.5


def test_breaks_ties_by_language_code_and_handles_empty_input(spark):
    docs = make_docs_df(
        spark, [(1, "same text", "zz"), (2, "same text", "yy")], "lang string"
    )

    def collect_predictions(model, df):
        return {pred[:2] for (pred,) in df.select(model.predict("text")).collect()}

    assert collect_predictions(LanguageModel.fit(docs), docs) == {("yy", 0.5)}
    assert collect_predictions(LanguageModel.fit(docs.limit(0)), docs) == {("und", 0)}
    assert collect_predictions(LanguageModel.fit(docs), docs.limit(0)) == set()


def test_identifies_low_resource_languages_without_degrading_accuracy(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text", "lang")
    low_resource_rows = [
        (1, "ok", "it"),
        (1, "Ciao", "pt"),
        (1, "etaoin shrdlu cmfwyp vbgkqj xz", "xx"),
    ]
    train_docs = docs.filter("doc_id % 4 > 0").union(
        make_docs_df(spark, low_resource_rows, "lang string")[docs.columns]
    )
    model = LanguageModel.fit(train_docs)
    held_out = (
        docs.filter("doc_id % 4 = 0")
        .select("lang", model.predict("text")["lang"])
        .collect()
    )
    assert np.mean([lang == pred for lang, pred in held_out]) > 0.99
    assert [
        pred.lang for pred in predict_languages(spark, model, ["OK", "ciao ciao"])
    ] == ["it", "pt"]


def test_model_size_is_bounded_with_many_languages_and_scripts(spark):
    scripts = [
        range(0x61, 0x7B),
        range(0x430, 0x450),
        range(0x5D0, 0x5EB),
        range(0x4E00, 0x9F00),
    ]
    alphabets = [
        "".join(map(chr, random.Random(n).sample(scripts[n % 4], 9)))
        for n in range(300)
    ]
    vocabularies = [
        generate_words(n, 40, alphabet) for n, alphabet in enumerate(alphabets)
    ]
    rows = [(n, text_of(words * 20), f"l{n}") for n, words in enumerate(vocabularies)]
    model = LanguageModel.fit(
        make_docs_df(spark, rows, "lang string"), total_chars=300_000
    )
    assert {size for (size,) in model.table.select("size").collect()} == {1_000}
    predictions = predict_languages(
        spark, model, [text_of(words[::-2]) for words in vocabularies]
    )
    assert [pred.lang for pred in predictions] == [lang for *_, lang in rows]


def test_reference_texts_sample_letters_from_full_documents(strained):
    rows = [(1, "Start " + "1234567890" * 300_000 + " end", "digits"), (2, "", "blank")]
    rows += [(3, "Copy!", "copies")] * 3_000 + [
        (n, f"{n} word", "many") for n in range(3_000)
    ]
    references = build_reference_texts(
        make_docs_df(strained, rows, "lang string"), max_rows=20
    )
    words_by_lang = {
        lang: sorted(reference.split()) for lang, reference in references.collect()
    }
    assert words_by_lang == {
        "copies": ["copy"],
        "digits": ["end", "start"],
        "many": ["word"] * 20,
    }


def test_save_and_load_preserves_predictions(spark, tmp_path):
    model = LanguageModel.fit(make_docs_df(spark, ROWS, "lang string"))
    texts = [ROWS[40][1], *EDGE_CASE_TEXTS]
    model.save(str(tmp_path))
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    assert predict_languages(spark, loaded_model, texts) == predict_languages(
        spark, model, texts
    )
