"""Modelling jobs that run on the tables in a data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmerge.models import anomalies, explain, forecasts, likeness, outlook
from reelmerge.plans.jobs import one_row_per_film
from reelmerge.sources.tables import read_table


def predict_worldwide_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each film's worldwide gross from the features available at release."""
    return forecasts.predict_takings(one_row_per_film(spark, data_dir))


def impute_missing_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and flag the production budgets that no provider reports."""
    return forecasts.impute_budgets(one_row_per_film(spark, data_dir))


def classify_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each film's gross covers its production and marketing costs."""
    return forecasts.break_even_chances(one_row_per_film(spark, data_dir))


def fit_gross_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log worldwide gross on budget, marketing and scores, and return the coefficients."""
    return explain.fit_box_office_regression(one_row_per_film(spark, data_dir))


def segment_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster films into six segments by budget, gross and review scores."""
    return likeness.cluster_films(one_row_per_film(spark, data_dir))


def comparable_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each film's five nearest neighbours by budget, gross and review scores."""
    return likeness.find_nearest_films(one_row_per_film(spark, data_dir))


def detect_implausible_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each film's most anomalous value, and rank the outliers that suggest a false match or provider error."""
    return anomalies.score_film_anomalies(one_row_per_film(spark, data_dir))


def forecast_box_office(
    spark: SparkSession, data_dir: str, at: datetime.datetime | None = None
) -> DataFrame:
    """Return forecast and actual cumulative gross per film and market, 7 and 14 days after ``at`` (default: now)."""
    cutoff = at or datetime.datetime.now(datetime.timezone.utc)
    return outlook.forecast_totals(read_table(spark, data_dir, "box_updates"), cutoff)
