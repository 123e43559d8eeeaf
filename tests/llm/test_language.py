"""Test language identification against a reference TF-IDF implementation and check held-out accuracy."""

import re
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmerge.llm import jobs, language
from reelmerge.llm.corpus import read_corpus_table
from reelmerge.llm.language import (
    NgramCounter,
    fit_and_identify,
    fit_language_identifier,
)
from tests.llm.support import make_df, random_text, with_clashing_columns
from tests.support import assert_same_rows, collect_rows, get_sample_data_dir

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages as (language, alphabet) pairs. The first language uses two scripts.
SCRIPTS = [
    ("two", "abcdefgh"),
    ("two", "абвгдежз"),
    ("near", "abcdefgi"),
    ("far", "stuvwxyz"),
]
TRAINING_DOCS = [
    (random_text(seed, 40 + seed % 10, alphabet), lang)
    for lang, alphabet in SCRIPTS
    for seed in range(60)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, "far"), ("123", "digits"), ("abc", None), TRAINING_DOCS[0]]
    return fit_language_identifier(
        with_clashing_columns(
            make_df(spark, TRAINING_DOCS + edge_cases, LABELLED_SCHEMA)
        ),
        sample_size=50,
    )


def identify_languages(spark, model, texts: list) -> list[tuple]:
    docs_df = with_clashing_columns(
        make_df(spark, enumerate(texts)), "cosine", "language"
    )
    return collect_rows(
        model.identify(docs_df)
        .orderBy("doc_id")
        .select("nearest_lang", "language", "cosine")
    )


def test_each_script_of_a_language_has_its_own_centroid(spark, model):
    predictions = identify_languages(
        spark,
        model,
        [random_text(999, 45, alphabet).upper() for _, alphabet in SCRIPTS],
    )
    assert model.languages == ["far", "near", "two"]
    assert [row[0] for row in predictions] == [lang for lang, _ in SCRIPTS]
    single_centroid_model = fit_language_identifier(
        make_df(spark, TRAINING_DOCS, LABELLED_SCHEMA), centroids=1
    )
    assert (
        identify_languages(
            spark, single_centroid_model, [random_text(999, 45, SCRIPTS[0][1])]
        )[0][2]
        < predictions[0][2] - 0.1
    )


def test_rejects_unknown_language_with_few_false_rejections(spark, model):
    texts = [
        random_text(seed, 45, alphabet)
        for alphabet in ("stuvαβγδ", "stuvwxyz")
        for seed in range(100, 130)
    ]
    predictions = identify_languages(spark, model, texts)
    assert {row[:2] for row in predictions[:30]} == {("far", "und")}
    assert sum(row[1] == "far" for row in predictions[30:]) >= 24


def test_foreign_quotation_does_not_change_predicted_language(spark):
    def make_text_with_quote(seed: int, main_alphabet: str, quote_alphabet: str) -> str:
        return f"{random_text(seed, 400, main_alphabet)} {random_text(seed, 60, quote_alphabet)}"

    # Texts in the second language often quote the first, so one of its centroids lies between the two.
    train_docs = [(random_text(seed, 400, "abcdefgh"), "first") for seed in range(20)]
    train_docs += [(random_text(seed, 400, "stuvwxyz"), "second") for seed in range(20)]
    train_docs += [
        (make_text_with_quote(seed, "stuvwxyz", "abcdefgh"), "second")
        for seed in range(20)
    ]
    predictions = identify_languages(
        spark,
        fit_language_identifier(make_df(spark, train_docs, LABELLED_SCHEMA)),
        [make_text_with_quote(99, "abcdefgh", "stuvwxyz")],
    )
    assert predictions[0][0] == "first"


def test_identification_edge_cases(spark, model):
    long_text = (
        random_text(1, 100, "abcdefgh") + " " + random_text(2, 100_000, "stuvwxyz")
    )
    predictions = identify_languages(
        spark, model, [None, "", " 12 !? \N{GRINNING FACE}", "z", long_text]
    )
    assert predictions[:3] == [("und", "und", 0.0)] * 3
    assert [row[0] for row in predictions[3:]] == ["far", "far"] and all(
        0 < row[2] <= 1 for row in predictions[3:]
    )
    assert identify_languages(spark, model, []) == []
    assert identify_languages(
        spark, fit_language_identifier(make_df(spark, [], LABELLED_SCHEMA)), ["abc"]
    ) == [("und", "und", 0.0)]


def test_cosine_similarities_match_reference_tf_idf(spark):
    def count_ngrams(text: str) -> Counter:
        padded = re.sub("[^a-z]+", " ", f" {text.lower()} ")
        return Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )

    train_docs = [
        (random_text(seed, 30, alphabet), alphabet)
        for alphabet in ("abc", "bcd")
        for seed in range(9)
    ]
    texts = ["Abba, cab 12 bad!", random_text(50, 40, "abc"), random_text(51, 5, "cd")]
    doc_freqs = Counter(ngram for text, _ in train_docs for ngram in count_ngrams(text))
    vocabulary = sorted(
        {*doc_freqs, *(ngram for text in texts for ngram in count_ngrams(text))}
    )
    idf = np.array(
        [
            1 + np.log((1 + len(train_docs)) / (1 + doc_freqs[ngram]))
            for ngram in vocabulary
        ]
    )

    def l2_normalize(vector: np.ndarray) -> np.ndarray:
        return vector / np.linalg.norm(vector)

    def vectorize(text: str) -> np.ndarray:
        counts = count_ngrams(text)
        return l2_normalize(
            np.array([counts[ngram] for ngram in vocabulary]) ** language.COUNT_EXPONENT
            * idf
        )

    centroids = {
        label: l2_normalize(
            sum(vectorize(text) for text, lang in train_docs if lang == label)
        )
        for label in ("abc", "bcd")
    }
    expected = [
        max((centroid @ vectorize(text), lang) for lang, centroid in centroids.items())
        for text in texts
    ]
    predictions = identify_languages(
        spark,
        fit_language_identifier(
            make_df(spark, train_docs, LABELLED_SCHEMA), centroids=1
        ),
        texts,
    )
    assert [
        (pytest.approx(cosine, abs=1e-5), lang) for lang, _, cosine in predictions
    ] == expected


def test_cosine_ties_resolve_to_first_language(spark, model):
    tied_model = replace(
        model, centroids=np.repeat(model.centroids[:, -1:], len(model.owners), axis=1)
    )
    assert [row[0] for row in identify_languages(spark, tied_model, ["a", "б"])] == [
        "far",
        "far",
    ]


def test_training_sample_excludes_texts_without_letters(spark):
    train_docs = [(str(number), "rare") for number in range(4_000)] + [
        (random_text(n, 30, "αβγδ"), "rare") for n in range(4)
    ]
    model = fit_language_identifier(
        make_df(spark, train_docs + TRAINING_DOCS[:9], LABELLED_SCHEMA), sample_size=10
    )
    assert (
        identify_languages(spark, model, [random_text(9, 30, "αβγδ")])[0][0] == "rare"
    )


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    counter = NgramCounter()
    text = random_text(3, 500)
    unchunked = counter.count(text)
    monkeypatch.setattr(language, "POINTS_PER_STEP", 7)
    assert all(np.array_equal(a, b) for a, b in zip(unchunked, counter.count(text)))
    assert unchunked[1].sum() == 3 * (len(text) + 2) - 3


@pytest.mark.parametrize(
    "text", ["", " 12 !", "a", "İΣ  Straße,\0\U00020000\U0010ffff", "ab " * 40]
)
def test_ngram_counts_match_brute_force_on_edge_cases(text):
    def hash_ngram(ngram: str) -> int:
        state = 0
        for char in ngram:
            state = (state ^ state >> 15 ^ ord(char) + 1) * 0x9E3779B1 % 2**32
        return state >> 32 - language.FEATURE_BITS

    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    delimited = "\0".join(["", *words, ""]) if words else ""
    expected = Counter(
        hash_ngram(delimited[start : start + n])
        for n in (1, 2, 3)
        for start in range(len(delimited) - n + 1)
    )
    features, counts, n_letters = NgramCounter().count(text)
    assert (list(zip(features, counts)), n_letters) == (
        sorted(expected.items()),
        sum(map(len, words)),
    )


def test_short_text_does_not_allocate_dense_feature_array():
    counter, text = NgramCounter(), random_text(3, 50)
    tracemalloc.start()
    try:
        counter.count(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2**language.FEATURE_BITS


def test_model_is_independent_of_row_order(spark):
    docs_df = make_df(spark, enumerate(text for text, _ in TRAINING_DOCS[::9]))
    train_dfs = make_df(spark, TRAINING_DOCS, LABELLED_SCHEMA, 1), make_df(
        spark, TRAINING_DOCS[::-1], LABELLED_SCHEMA, 5
    )
    assert_same_rows(
        *[
            fit_language_identifier(train_df, sample_size=50).identify(docs_df)
            for train_df in train_dfs
        ]
    )


@pytest.mark.parametrize("training", ["doc_id % 7 != 6", "false"])
def test_fit_and_identify_matches_separate_calls_on_edge_cases(spark, training):
    edge_cases = [
        (None, "far"),
        ("", "far"),
        ("123", "digits"),
        ("abc", None),
        (None, None),
        (random_text(1, 45, "mnop"), "und"),
    ]
    unknown_lang_docs = [(random_text(seed, 45, "stuvαβγδ"), None) for seed in range(3)]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(edge_cases + unknown_lang_docs + TRAINING_DOCS)
    ]
    rows += [*rows[:12], (0, *TRAINING_DOCS[1]), (None, *TRAINING_DOCS[2])]
    docs_df = with_clashing_columns(
        make_df(spark, rows, f"doc_id bigint, {LABELLED_SCHEMA}"),
        "cosine",
        "floor",
        "kept",
    )
    passthrough_columns = ["doc_id", "lang", "cosine", "band", "floor", "kept"]
    fit_params = {"sample_size": 50, "rejected_share": 0.2}
    result_df = fit_and_identify(
        docs_df, F.expr(training), passthrough_columns, **fit_params
    )
    assert sorted(result_df.columns) == sorted(
        [*passthrough_columns, "nearest_lang", "rejected", "language"]
    )
    assert_same_rows(
        result_df,
        fit_language_identifier(docs_df.where(training), **fit_params)
        .identify(docs_df)
        .select(*result_df.columns),
    )
    assert result_df.where("rejected AND cosine > 0").isEmpty() == (training == "false")


def test_job_classifies_each_document_once(spark, monkeypatch):
    classified_count = spark.sparkContext.accumulator(0)
    original_classify = language._classify

    def classify_and_count(texts, grams, **model_kwargs):
        classified_count.add(len(texts))
        return original_classify(texts, grams, **model_kwargs)

    monkeypatch.setattr(language, "_classify", classify_and_count)
    predictions = jobs.identify_languages(
        spark, get_sample_data_dir("sf0.001")
    ).collect()
    assert classified_count.value == len(predictions) > 0


def test_held_out_accuracy_on_sample_corpus(spark):
    data_dir = get_sample_data_dir("sf0.01")
    predictions_df = jobs.identify_languages(spark, data_dir).where("held_out")
    held_out = predictions_df.join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    ).toPandas()
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.98 and held_out.rejected.mean() < 0.1
