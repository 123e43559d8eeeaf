"""Test top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from reelmerge.llm import jobs, search
from reelmerge.llm.search import quantize, top_inner_products
from reelmerge.specs import sql_spec
from tests.llm.support import make_df, run_corpus_sql, with_clashing_columns
from tests.support import assert_same_rows, collect_rows, get_sample_data_dir

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    result = []
    for query_id, query in queries:
        other_candidates = [
            candidate for candidate in candidates if candidate[0] != query_id
        ]
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in other_candidates
        ]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return result


@pytest.mark.parametrize(("k", "band_size"), [(5, 16), (40, 16), (7, 5_000)])
def test_top_k_is_exact_with_ties_and_varied_norms(spark, k, band_size):
    rng = np.random.default_rng(k)
    matrix = (
        rng.normal(size=(1_200, 6))
        * [9, 5, 2, 1, 1, 1]
        * rng.lognormal(size=(1_200, 1))
    ).astype(int)
    matrix[:400] = matrix[0]
    matrix[400:420] = 0
    vectors = list(zip(rng.permutation(1_200).tolist(), matrix.tolist()))
    queries_df = make_df(spark, vectors[::13], VECTOR_SCHEMA)
    result_df = top_inner_products(
        queries_df,
        make_df(spark, vectors, VECTOR_SCHEMA),
        k,
        band_size,
        queries_per_task=40,
    )
    assert_same_rows(result_df, brute_force_top_k(vectors[::13], vectors, k))


@pytest.mark.parametrize("copies", [0, 2_700])
def test_most_pairs_are_pruned_before_scoring(spark, monkeypatch, copies):
    rng, scored_counts = np.random.default_rng(1), []
    matrix = (rng.normal(size=(8_000, 16)) * 50 / np.arange(1, 17)).astype(int)
    matrix[:copies] = 3 * matrix[0]
    exact_scores = search._exact_scores
    monkeypatch.setattr(
        search,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[2])) or exact_scores(*args),
    )
    band_df = search._filter_valid_vectors(
        make_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA), "band"
    )
    null_threshold_exprs = "NULL::bigint AS floor", "NULL::bigint AS floor_id"
    queries_df = band_df.filter("vec_id < 50").selectExpr(
        "vec_id AS query_id", "vector", "length", *null_threshold_exprs
    )
    search._search_tile(
        queries_df.toArrow(),
        band_df.toArrow(),
        10,
        *search._fit_svd_rotation(band_df, 16),
    )
    assert sum(scored_counts) < 0.1 * 50 * 8_000


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [-1, -1, 7]),
        (5, [2**30, 1]),
        (6, [2**30, 2]),
    ]
    valid_rows += [(7, [0, 1]), (7, [1, 0])]
    vectors_df = make_df(
        spark, [*valid_rows, (None, [1, 1]), (8, None), (9, [1, None])], VECTOR_SCHEMA
    )
    vectors_df = with_clashing_columns(vectors_df, "query_id", "floor")
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 20),
        brute_force_top_k([*valid_rows[:6], valid_rows[7]], valid_rows, 20),
    )
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert (
        top_inner_products(vectors_df, empty_df, 3).isEmpty()
        and top_inner_products(empty_df, vectors_df, 3).isEmpty()
    )


def test_scores_include_unrotated_components(spark, monkeypatch):
    monkeypatch.setattr(search, "ROTATED_COMPONENTS", 4)
    vectors = list(
        enumerate(np.random.default_rng(2).integers(-9, 9, (200, 11)).tolist())
    )
    result_df = top_inner_products(
        make_df(spark, vectors[:9], VECTOR_SCHEMA),
        make_df(spark, vectors, VECTOR_SCHEMA),
        5,
    )
    assert_same_rows(result_df, brute_force_top_k(vectors[:9], vectors, 5))


@pytest.mark.parametrize(("kind", "huge"), [("bigint", 2**62 + 1), ("double", 2**130)])
def test_supports_large_norms_and_raises_if_returned_score_overflows(spark, kind, huge):
    def run_search(queries: list[tuple], k: int):
        cast = {"bigint": int, "double": float}[kind]
        inputs = [
            [(vec_id, list(map(cast, vector))) for vec_id, vector in rows]
            for rows in (queries, candidates)
        ]
        return top_inner_products(
            *[
                make_df(spark, rows, f"vec_id bigint, vector array<{kind}>")
                for rows in inputs
            ],
            k,
        )

    candidates = [
        (1, [huge, huge, 7]),
        (2, [0, 0, 2_560_000_000]),
        (3, [1, 1, 1]),
        (4, [0, 0, -1]),
    ]
    queries = [(10, [0, 0, 2_560_000_001]), (11, [huge, -huge, 3]), (12, [-huge, 0, 1])]
    assert_same_rows(run_search(queries, 2), brute_force_top_k(queries, candidates, 2))
    for query, k in (([-9, 0, 0], 4), ([9, 0, 0], 1)):
        with pytest.raises(OverflowError, match="20 and 1"):
            run_search([(20, query)], k)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors_df = make_df(
        spark,
        [([0.5, -0.001, None, math.nan, -math.inf, 2.0**127],)],
        "embedding array<float>",
    )
    assert collect_rows(vectors_df.select(quantize("embedding", 64))) == [
        ([32, -1, None, None, None, 2**133],)
    ]


def test_sample_embeddings_match_sql_spec(spark):
    data_dir = get_sample_data_dir("sf0.1")
    assert_same_rows(
        jobs.search_embeddings(spark, data_dir),
        run_corpus_sql(sql_spec("top_inner_products"), data_dir),
    )
