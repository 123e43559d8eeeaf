"""Test the quality classifier's accuracy on held-out labels."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmerge.llm.corpus import read_corpus_table
from reelmerge.llm.quality import SCORE_COLUMNS, co_train, fit_logistic
from reelmerge.llm.views import extract_view_features
from tests.llm.support import make_df, random_text, with_clashing_columns
from tests.support import assert_same_rows, collect_rows, get_sample_data_dir

PAGES = "doc_id bigint, text string, source string, lang string"
LABELS = "doc_id bigint, quality int"


def page(doc_id: int, is_good: bool, source: str) -> tuple:
    """Build a synthetic document row. Low-quality text has the same layout but uses digits instead of letters."""
    return (
        doc_id,
        random_text(doc_id, 60 + doc_id % 30, "abcdefgh" if is_good else "01234567"),
        source,
        "en",
    )


def test_co_training_generalizes_to_unlabeled_sources(spark):
    sources = ["library", "spam", "archive", "farm"]
    docs_df = make_df(
        spark,
        [page(n, n % 2 == 0, sources[n % 2 + 2 * (n >= 200)]) for n in range(800)],
        PAGES,
    )
    labels_df = make_df(spark, [(n, 1 - n % 2) for n in range(200)], LABELS)

    def compute_page_score_mae(model) -> float:
        unlabeled_df = model.score(docs_df).filter("doc_id >= 200")
        return unlabeled_df.agg(
            F.avg(F.abs(F.col("page_score") - 1 + F.col("doc_id") % 2))
        ).first()[0]

    co_trained = co_train(docs_df, labels_df, labels_per_round=100)
    assert co_trained.pseudo_labels["page"] == 300
    assert (
        compute_page_score_mae(co_trained) < 0.15
        and compute_page_score_mae(co_train(docs_df, labels_df, rounds=0)) > 0.35
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    docs_df, labels_df = (
        read_corpus_table(spark, get_sample_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = co_train(docs_df, labels_df.filter("doc_id % 3 <> 0"), max_labels=2_000)
    holdout_df = model.score(docs_df).join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    y_true, y_pred, y_score = np.array(
        collect_rows(holdout_df.select("quality", "keep", "score")), float
    ).T
    assert y_pred[y_true == 1].mean() > 0.99 and y_pred[y_true == 0].mean() < 0.03
    assert (
        abs(y_score.mean() - y_true.mean()) < 0.01
        and ((y_score - y_true) ** 2).mean() < 0.01
    )


def test_scores_match_row_by_row_blend_of_both_views(spark):
    rows = [page(n, n % 3 > 0, "ab"[n % 2]) for n in range(60)] + [
        (60, "One, two!\n3 é one two", "a", None)
    ]
    docs_df = make_df(spark, rows, PAGES)
    model = co_train(
        docs_df,
        make_df(spark, [(n, int(n % 3 > 0)) for n in range(40)], LABELS),
        rounds=1,
    )
    metadata_hashes = [F.xxhash64(F.lit(name), name) for name in model.metadata]
    for text, source, lang, *scores in collect_rows(
        model.score(docs_df).select("text", *metadata_hashes, *SCORE_COLUMNS)
    ):
        views = extract_view_features(
            pa.array([text]), [pa.array([source]), pa.array([lang])]
        )
        terms = [
            zip([*view[0].tolist(), 1], weights)
            for view, weights in zip(views, model.weights.values())
        ]
        logits = [sum(value * weight for value, weight in pairs) for pairs in terms]
        logits.append(
            logits[0] * model.blend[0] + logits[1] * model.blend[1] + model.blend[2]
        )
        assert scores == pytest.approx(
            [1 / (1 + math.exp(-value)) for value in logits], abs=1e-6
        )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [page(n, n % 3 > 0, "web") for n in range(90)]
    edge_cases = [
        (100, None, None, None),
        (101, "", "web", "en"),
        (102, " \n", None, "en"),
        (None, random_text(1, 70), None, None),
    ]
    edge_cases += [
        (103, random_text(2, 200_000, "abcdefgh"), "web", "en"),
        rows[1],
        (2, rows[4][1], "web", "en"),
    ]
    valid_labels = [(n, int(n % 3 > 0)) for n in range(60)]
    docs_df = with_clashing_columns(
        make_df(spark, rows + edge_cases, PAGES), "keep", "content"
    )
    scored_df = (
        co_train(docs_df, make_df(spark, valid_labels, LABELS))
        .score(docs_df)
        .select("doc_id", "score", "keep")
    )
    scored_rows = collect_rows(scored_df)
    assert len(scored_rows) == len(rows + edge_cases) and all(
        0 <= score <= 1 for _, score, _ in scored_rows
    )
    assert {doc_id for doc_id, _, keep in scored_rows if not keep} == {
        *range(0, 90, 3),
        100,
        101,
        102,
    }

    ignored_labels = [
        (None, 1),
        (70, None),
        (71, 0),
        (71, 1),
        (100, 1),
        (999, 0),
        (72, 7),
        *valid_labels[:9],
    ]
    reordered_df = make_df(spark, (rows + edge_cases)[::-1], PAGES, 5)
    rescored_df = co_train(
        reordered_df, make_df(spark, ignored_labels + valid_labels, LABELS)
    ).score(reordered_df)
    assert_same_rows(rescored_df.select("doc_id", "score", "keep"), scored_rows)


@pytest.mark.parametrize(
    ("labels", "keep"), [([], True), ([1] * 8, True), ([0] * 8, False)]
)
def test_prediction_is_constant_without_both_classes(spark, labels, keep):
    docs_df = make_df(spark, [page(n, True, "web") for n in range(12)], PAGES)
    model = co_train(docs_df, make_df(spark, enumerate(labels), LABELS))
    assert collect_rows(model.score(docs_df).select("keep").distinct()) == [(keep,)]


def test_empty_input_returns_no_scores(spark):
    docs_df = make_df(spark, [], PAGES)
    assert (
        co_train(docs_df, make_df(spark, [(1, 1)], LABELS), metadata=())
        .score(docs_df)
        .isEmpty()
    )


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(6)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(features @ [2, -1] + 0.5)))
    assert fit_logistic(features, labels.astype(float)) == pytest.approx(
        [2, -1, 0.5], abs=0.08
    )
