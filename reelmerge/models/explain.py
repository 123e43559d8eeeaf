"""Explain worldwide gross with interpretable regression coefficients."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelmerge.models.features import build_film_profiles
from reelmerge.operators.frames import create_local_df
from reelmerge.schemas import DOUBLE, LONG, STRING, schema_of

PREDICTOR_COLUMNS = (
    "log_budget",
    "log_marketing",
    "critic_score_pct",
    "audience_avg_score",
)
COEFFICIENT_SCHEMA = schema_of(
    term=STRING, coefficient=DOUBLE, films=LONG, r_squared=DOUBLE
)
# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-11


def fit_box_office_regression(films: DataFrame) -> DataFrame:
    """Fit an OLS regression of log worldwide gross on costs and scores; coefficients are null if not unique.

    Spark aggregates the means and covariances in one pass, leaving four normal equations to solve on the driver.
    """
    variables = [*PREDICTOR_COLUMNS, "log_worldwide"]
    moments = (
        build_film_profiles(films)
        .filter(F.col("log_marketing").isNotNull())
        .agg(
            F.count("*").alias("films"),
            F.array(*[F.min(name) < F.max(name) for name in variables]).alias("varies"),
            F.array(*[F.avg(name) for name in variables]).alias("means"),
            F.array(
                *[
                    F.covar_pop(*pair)
                    for pair in combinations_with_replacement(variables, 2)
                ]
            ).alias("covariances"),
        )
        .first()
    )
    terms = ["intercept", *PREDICTOR_COLUMNS]
    coefficients, r_squared = _solve_ols(moments) or ([None] * len(terms), None)
    rows = [
        (term, coefficient, moments.films, r_squared)
        for term, coefficient in zip(terms, coefficients)
    ]
    return create_local_df(films.sparkSession, rows, COEFFICIENT_SCHEMA)


def _solve_ols(moments: Row) -> tuple[list[float], float] | None:
    if moments.films <= len(PREDICTOR_COLUMNS) or not all(moments.varies):
        return None
    covariance = np.zeros((len(moments.means),) * 2)
    upper_indices = np.triu_indices_from(covariance)
    covariance[upper_indices] = covariance.T[upper_indices] = moments.covariances
    stddevs = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddevs, stddevs)
    predictor_corr = correlation[:-1, :-1]
    target_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(predictor_corr)[0] < COLLINEARITY_TOLERANCE:
        return None
    standardized_slopes = np.linalg.solve(predictor_corr, target_corr)
    slopes = standardized_slopes * stddevs[-1] / stddevs[:-1]
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    return [float(intercept), *slopes.tolist()], float(
        standardized_slopes @ target_corr
    )
