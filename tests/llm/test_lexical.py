"""Test BM25 ranking against brute-force scoring of all item-document pairs."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelmerge.llm import jobs, lexical
from reelmerge.llm.lexical import BM25Params, rank_documents
from reelmerge.specs import sql_spec
from tests.llm.support import (
    make_df,
    random_text,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_sample_data_dir

ITEM_SCHEMA = "item_id bigint, text string"


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25_top_k(
    items: list[tuple], docs: list[tuple], k: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if doc_id is not None and extract_terms(text)
    ]
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    total_length = sum(tf.total() for _, tf in doc_term_freqs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_term_freqs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    query_terms, result = defaultdict(set), []
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))

    def score(terms: set, tf: Counter) -> int:
        length_norm_pct = 100 - b + b * tf.total() * len(doc_term_freqs) // total_length
        return sum(
            idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm_pct))
            for t in terms & tf.keys()
        )

    for item_id, terms in query_terms.items():
        top_k = sorted((-score(terms, tf), doc_id) for doc_id, tf in doc_term_freqs)[:k]
        result += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return result


@pytest.mark.parametrize(
    ("k", "batch_bytes", "k1", "b"), [(5, 1 << 20, 20, 50), (60, 4_000, 12, 100)]
)
def test_ranking_is_exact_across_tiles_batches_and_ties(
    spark, monkeypatch, k, batch_bytes, k1, b
):
    for name, size in {
        "ITEMS_PER_TILE": 7,
        "DOCUMENTS_PER_TILE": 16,
        "TERMS_PER_TILE": 9,
    }.items():
        monkeypatch.setattr(lexical, name, size)
    docs = [
        (900 - i, random_text(i % 200 * (i % 3 > 0), 3 + i % 3 * 9, "abc"))
        for i in range(400)
    ]
    items = [(i, random_text(i, 12, "abcd")) for i in range(30)]
    ranked_df = rank_documents(
        make_df(spark, items, ITEM_SCHEMA),
        make_df(spark, docs),
        k,
        BM25Params(k1, b),
        batch_bytes,
    )
    assert_same_rows(ranked_df, brute_force_bm25_top_k(items, docs, k, k1, b))


def test_score_is_exact_beyond_float64_integer_precision():
    terms = np.arange(2_000)
    weights = 9_000_001 + 2 * np.arange(2_000)
    counts = (terms % 900 + 50).tolist()
    docs = pa.record_batch(
        {"doc_id": [1], "length": [7], "terms": [terms], "counts": [counts]}
    )
    tile = lexical._ItemTile(np.zeros(2_000, int), terms, weights.astype(float), k=1)
    expected = sum(
        int(weight) * (10**9 * n // (1000 * n + 2000))
        for weight, n in zip(weights, counts)
    )
    assert (
        expected > 2**53
        and tile.width * int(weights.max()) * lexical.IMPACT_SCALE < 2**53
    )
    assert tile.scores(lexical._DocumentTile(docs, BM25Params(), 1, 7)).tolist() == [
        [expected]
    ]


def test_length_normalization_does_not_overflow_on_large_corpus():
    assert BM25Params().length_percents(
        np.array([10**8]), 10**11, 10**14
    ).tolist() == [50 + 5 * 10**6]


def test_ranking_edge_cases(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "red"),
        (4, "RED-fox_1"),
        *[(5, "Été red")] * 2,
        (6, "été\xa0x red"),
    ]
    docs += [(7, random_text(1, 300_000) + " needle"), (2**63 - 1, "fox fox fox")]
    items = [
        (1, None),
        (2, "..."),
        (3, "unheard"),
        (None, "Red red"),
        (4, "Été"),
        (4, "1"),
        (5, "needle, fox"),
    ]
    items += [(6, random_text(1, 20_000))]
    input_dfs = [
        with_clashing_columns(df, "term")
        for df in (make_df(spark, items, ITEM_SCHEMA), make_df(spark, docs))
    ]
    assert_same_rows(
        rank_documents(*input_dfs, k=3), brute_force_bm25_top_k(items, docs, 3)
    )
    assert rank_documents(input_dfs[0], make_df(spark, []), 3).isEmpty()
    assert rank_documents(make_df(spark, [], ITEM_SCHEMA), input_dfs[1], 3).isEmpty()


def test_ranking_matches_sql_spec_on_sample_corpus(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = run_corpus_sql(sql_spec("ranked_documents"), data_dir)
    assert_same_rows(jobs.search_benchmark_items(spark, data_dir), expected)
