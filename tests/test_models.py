"""Tests for the models, using holdout data, NumPy reference results and injected errors."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.models import anomalies, explain, forecasts, jobs, likeness
from reelmerge.operators.frames import create_local_df
from reelmerge.plans.jobs import one_row_per_film
from reelmerge.schemas import FILMS_SCHEMA, FILM_KEY, MONEY_MEASURES
from reelmerge.workspace import checkpoint
from tests.support import assert_same_rows, collect_rows, get_sample_data_dir


@pytest.fixture(scope="module")
def films(spark) -> DataFrame:
    return checkpoint(one_row_per_film(spark, get_sample_data_dir("sf0.01")))


@pytest.fixture(scope="module")
def points(films) -> pd.DataFrame:
    """Return the films eligible for clustering and nearest-neighbor search, with their four features."""
    films_pdf = films.toPandas().set_index(list(FILM_KEY))
    worldwide = films_pdf.domestic_gross.fillna(
        0
    ) + films_pdf.international_gross.fillna(0)
    has_valid_scores = films_pdf.critic_score_pct.between(
        0, 100
    ) & films_pdf.audience_avg_score.between(0, 10)
    films_pdf = films_pdf.assign(worldwide=worldwide)[
        (films_pdf.production_budget > 0) & (worldwide > 0) & has_valid_scores
    ]
    return films_pdf.assign(
        budget=np.log(films_pdf.production_budget), takings=np.log(films_pdf.worldwide)
    )


def standardize(points: pd.DataFrame) -> pd.DataFrame:
    features = points[["budget", "takings", "critic_score_pct", "audience_avg_score"]]
    return (features - features.mean()) / features.std(ddof=0)


@pytest.mark.parametrize(
    ("model", "truth", "estimate", "bound"),
    [
        (forecasts.predict_takings, "worldwide", "predicted_gross", 0.75),
        (forecasts.impute_budgets, "production_budget", "estimated_budget", 0.7),
    ],
)
def test_predictions_beat_median_baseline_on_holdout_years(
    films, model, truth, estimate, bound
):
    result = model(films).toPandas()
    train, test = (result[result.split == split] for split in ("train", "test"))
    log_actual = np.log(test[truth].astype(float))
    log_mae = np.abs(np.log(test[estimate]) - log_actual).mean()
    assert len(test) > 200 and (test.year % 5 == 0).all()
    assert (
        log_mae
        <= bound
        * np.abs(math.log(train[truth].astype(float).median()) - log_actual).mean()
    )
    assert np.isfinite(result[estimate]).all() and (result[estimate] > 0).all()


def test_break_even_classifier_auc_on_holdout(films):
    test = (
        forecasts.break_even_chances(films).where(F.col("split") == "test").toPandas()
    )
    positives, negatives = (
        test.probability[test.broke_even == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert (positives[:, None] > negatives).mean() >= 0.62


@pytest.mark.parametrize(
    ("model", "label", "estimate"),
    [
        (forecasts.predict_takings, "domestic_gross", "predicted_gross"),
        (forecasts.impute_budgets, "production_budget", "estimated_budget"),
        (forecasts.break_even_chances, "international_gross", "probability"),
    ],
)
def test_predictions_are_independent_of_holdout_labels_and_row_order(
    films, model, label, estimate
):
    perturbed_df = films.withColumn(
        label, F.col(label) * F.when(F.col("year") % 5 == 0, 9).otherwise(1)
    ).repartition(3)
    assert_same_rows(
        model(perturbed_df).select(*FILM_KEY, estimate),
        model(films).select(*FILM_KEY, estimate),
    )


def test_only_missing_budgets_are_imputed(spark):
    rows = [
        (title, 2001, *[None] * 7, budget)
        for title, budget in (("a", 1000), ("b", 0), ("c", None))
    ]
    imputed_df = forecasts.impute_budgets(
        create_local_df(spark, rows, FILMS_SCHEMA)
    ).select("split", "production_budget", "filled_budget")
    assert_same_rows(
        imputed_df,
        [("train", 1000, 1000.0), ("missing", 0, 1000.0), ("missing", None, 1000.0)],
    )
    untrained_df = forecasts.impute_budgets(
        create_local_df(spark, rows[1:], FILMS_SCHEMA)
    )
    assert collect_rows(untrained_df.select("estimated_budget").distinct()) == [(None,)]


def test_regression_matches_numpy(films, points):
    train = points[points.marketing_spend > 0]
    design_matrix = np.column_stack(
        [
            np.ones(len(train)),
            train.budget,
            np.log(train.marketing_spend),
            train.critic_score_pct,
            train.audience_avg_score,
        ]
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, train.takings)
    r_squared = float(1 - rss / len(train) / train.takings.var(ddof=0))
    expected = [
        (term, value, len(train), r_squared)
        for term, value in zip(
            ["intercept", *explain.PREDICTOR_COLUMNS], coefficients.tolist()
        )
    ]
    assert_same_rows(explain.fit_box_office_regression(films), expected)


@pytest.mark.parametrize(
    "change",
    [
        {"marketing_spend": "production_budget * 3"},
        {"critic_score_pct": "50"},
        {"domestic_gross": "7", "international_gross": "0"},
    ],
    ids=["collinear", "constant_term", "constant_takings"],
)
def test_degenerate_regression_returns_nulls(films, change):
    result = explain.fit_box_office_regression(
        films.withColumns({name: F.expr(value) for name, value in change.items()})
    )
    assert collect_rows(result.select("coefficient", "r_squared")) == [(None, None)] * 5


def test_clusters_are_compact_and_deterministic(films, points):
    result = likeness.cluster_films(films)
    features = standardize(points)
    assignments = result.toPandas().set_index(list(FILM_KEY)).loc[features.index]
    centroids = features.groupby(assignments.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.segment],
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.95 and (
        assignments.distance**2
    ).mean() <= 1.8
    assert_same_rows(likeness.cluster_films(films.repartition(3)), result)


def test_comparable_films_are_nearest_neighbors(films, points):
    features = standardize(points)
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - features.to_numpy(), axis=2
    )
    index = {key: i for i, key in enumerate(features.index)}
    neighbors = [
        (index[row[:2]], index[row[3:5]], row[5])
        for row in collect_rows(likeness.find_nearest_films(films))
    ]
    film_idx, neighbor_idx, distance = map(np.array, zip(*neighbors))
    assert len(set(neighbors)) == 5 * len(index) and np.allclose(
        distance, distances[film_idx, neighbor_idx]
    )
    assert (distance <= np.sort(distances)[film_idx, 5] + 1e-9).mean() >= 0.95


def test_injected_errors_are_detected(spark, films):
    # One baseline film, plus synthetic copies that each have one corrupted value.
    baseline = dict(
        zip(
            FILMS_SCHEMA.names[1:],
            (2010, 60, 6.5, 40, 6.5, 3_000, 8_000_000, 9_000_000, 6_000_000, 3_000_000),
        )
    )
    corrupted_values = {
        "production_budget": 6_000,
        "international_gross": 9_000_000_000,
        "marketing_spend": -1,
        "audience_avg_score": 65.0,
    }
    injected_rows = [("*ordinary", *baseline.values()), ("*nothing known", 2010)]
    injected_rows += [
        (f"*{name}", *(baseline | {name: value}).values())
        for name, value in corrupted_values.items()
    ]
    result = anomalies.score_film_anomalies(
        films.union(create_local_df(spark, injected_rows, FILMS_SCHEMA))
    ).toPandas()
    scores = result.set_index("unified_title")
    assert (
        len(result) == films.count() + len(injected_rows)
        and result.is_implausible.mean() < 0.1
    )
    assert (
        not scores.is_implausible["*ordinary"]
        and scores.surprise["*nothing known"] == 0
    )
    for name in corrupted_values:
        assert (
            scores.is_implausible[f"*{name}"]
            and scores.suspect_measure[f"*{name}"] == name
        )
    assert 2_000_000 < scores.expected_value["*production_budget"] < 18_000_000
    flagged = result[result.is_implausible]
    assert (
        flagged["rank"] == flagged.surprise.rank(method="min", ascending=False)
    ).all()


@pytest.mark.parametrize(
    "job",
    [
        jobs.predict_worldwide_gross,
        jobs.impute_missing_budgets,
        jobs.classify_break_even,
        jobs.fit_gross_drivers,
        jobs.segment_films,
        jobs.comparable_films,
        jobs.detect_implausible_films,
    ],
)
def test_jobs_handle_empty_and_edge_case_tables(spark, empty_dir, awkward_dir, job):
    assert len(collect_rows(job(spark, empty_dir))) == (
        5 if job is jobs.fit_gross_drivers else 0
    )
    doubles = [
        value
        for row in collect_rows(job(spark, awkward_dir))
        for value in row
        if isinstance(value, float)
    ]
    assert all(map(math.isfinite, doubles))


def test_identical_films_share_a_cluster(spark):
    copies_df = create_local_df(
        spark,
        [(f"copy {n}", 2001, 50, None, None, 5.0, None, 10, 10, 10) for n in range(7)],
        FILMS_SCHEMA,
    )
    assert (
        collect_rows(likeness.cluster_films(copies_df).select("segment", "distance"))
        == [(0, 0.0)] * 7
    )
    assert (
        collect_rows(likeness.find_nearest_films(copies_df).select("distance"))
        == [(0.0,)] * 35
    )


def test_anomaly_precision_and_recall_on_injected_unit_errors(spark):
    films = one_row_per_film(spark, get_sample_data_dir("sf0.1"))
    clean_keys_df = (
        anomalies.score_film_anomalies(films)
        .where(~F.col("is_implausible"))
        .select(*FILM_KEY)
    )
    # Inject unit errors: one in twenty unflagged films gets an amount that is off by a factor of 1,000.
    bucket = F.pmod(F.xxhash64(*FILM_KEY), F.lit(80))
    should_corrupt = {
        name: (bucket == i) & (F.col(name) >= 1_000)
        for i, name in enumerate(MONEY_MEASURES)
    }
    factor = F.when(F.xxhash64("unified_title") > 0, 1_000).otherwise(0.001)
    amounts = {
        name: (F.when(should_corrupt[name], factor).otherwise(1) * F.col(name)).cast(
            "bigint"
        )
        for name in should_corrupt
    }
    labeled_df = (
        films.join(clean_keys_df, list(FILM_KEY))
        .withColumn("is_spoilt", F.greatest(*should_corrupt.values()))
        .withColumns(amounts)
    )
    scores = (
        anomalies.score_film_anomalies(labeled_df.drop("is_spoilt"))
        .join(labeled_df, list(FILM_KEY))
        .toPandas()
    )
    true_positives = (scores.is_implausible & scores.is_spoilt).sum()
    assert (
        true_positives / scores.is_implausible.sum() >= 0.95
        and true_positives / scores.is_spoilt.sum() >= 0.95
    )
