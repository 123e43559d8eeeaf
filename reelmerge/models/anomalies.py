"""Detect films with inconsistent measures, such as those caused by a false match or a unit error.

The scaled measures are modelled as a multivariate normal distribution. Each observed value is compared
with its conditional mean given the film's other values, so films with missing values can still be scored.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.models.features import era, scaled_measures, unscale_measure
from reelmerge.operators.ranking import with_descending_rank
from reelmerge.schemas import FILM_KEY, MEASURES
from reelmerge.workspace import checkpoint

# The anomaly score (``surprise``) is an absolute z-score. Invalid values, such as a negative
# gross, get a fixed score of EXTREME_ANOMALY_THRESHOLD.
ANOMALY_THRESHOLD = 4.0
EXTREME_ANOMALY_THRESHOLD = 10.0
# Pairwise covariances come from different subsets of films, so the matrix may not be positive
# definite. A lower bound on its eigenvalues makes it invertible.
MIN_VARIANCE = 0.01
DIMENSIONS = len(MEASURES) + 1


@dataclass(frozen=True)
class NormalModel:
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, films: DataFrame) -> "NormalModel":
        """Estimate the means and pairwise covariances of the ``point`` column in one pass, ignoring nulls."""
        components = [F.col("point")[index] for index in range(DIMENSIONS)]
        covariances = [
            F.covar_pop(*pair) for pair in combinations_with_replacement(components, 2)
        ]
        moments = films.agg(
            F.array(*map(F.avg, components)), F.array(*covariances)
        ).first()
        means, upper_triangle = (
            np.nan_to_num(np.array(values, dtype=float)).round(9) for values in moments
        )
        covariance = np.zeros((DIMENSIONS, DIMENSIONS))
        upper_indices = np.triu_indices(DIMENSIONS)
        covariance[upper_indices] = covariance.T[upper_indices] = upper_triangle
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        return cls(
            means, eigenvectors * np.maximum(eigenvalues, MIN_VARIANCE) @ eigenvectors.T
        )

    def most_surprising(self) -> Column:
        """Return the ``index``, z-score (``surprise``) and ``expected`` value of each point's most anomalous measure."""
        means = self.means
        covariance = self.covariance
        num_measures = len(MEASURES)

        @F.arrow_udf("struct<index: int, surprise: double, expected: double>")
        def score_points(points: pa.Array) -> pa.Array:
            values = (
                points.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(points), len(means))
            )
            is_observed = ~np.isnan(values)
            z_scores = np.zeros_like(values)
            expected = np.zeros_like(values)
            observed_bitmasks = is_observed @ (1 << np.arange(len(means)))
            for bitmask in np.unique(observed_bitmasks):
                rows = np.flatnonzero(observed_bitmasks == bitmask)
                columns = np.flatnonzero(is_observed[rows[0]])
                cells = np.ix_(rows, columns)
                precision = np.linalg.inv(covariance[np.ix_(columns, columns)])
                residuals = (
                    (values[cells] - means[columns]) @ precision / np.diag(precision)
                )
                z_scores[cells] = np.abs(residuals) * np.sqrt(np.diag(precision))
                expected[cells] = values[cells] - residuals
            max_indices = np.arange(len(values)), z_scores[:, :num_measures].argmax(
                axis=1
            )
            fields = [
                max_indices[1].astype(np.int32),
                z_scores[max_indices].round(6),
                expected[max_indices].round(6),
            ]
            return pa.StructArray.from_arrays(
                list(map(pa.array, fields)), ["index", "surprise", "expected"]
            )

        return score_points("point")


def score_film_anomalies(films: DataFrame) -> DataFrame:
    """Return each film's anomaly score (``surprise``) and suspect measure, ranking outliers by descending score."""
    scaled = scaled_measures()
    films = checkpoint(
        films.withColumn("point", F.array(*[scaled[name] for name in MEASURES], era()))
    )
    # Outliers inflate the variance of the initial fit, so refit without them.
    initial_model = NormalModel.fit(films)
    model = NormalModel.fit(
        films.filter(initial_model.most_surprising().surprise < ANOMALY_THRESHOLD)
    )

    def build_anomaly_struct(score: Column, name: str, expected: Column) -> Column:
        fields = {
            "surprise": score,
            "suspect_measure": F.lit(name),
            "reported_value": F.col(name).cast("double"),
            "expected_value": expected.cast("double"),
        }
        return F.struct(*[value.alias(field) for field, value in fields.items()])

    worst = F.col("worst")
    model_anomalies = [
        F.when(
            worst["index"] == index,
            build_anomaly_struct(
                worst.surprise, name, unscale_measure(name, worst.expected)
            ),
        )
        for index, name in enumerate(MEASURES)
    ]
    range_violations = [
        F.when(
            (F.col(name) != 0) & scaled[name].isNull(),
            build_anomaly_struct(F.lit(EXTREME_ANOMALY_THRESHOLD), name, F.lit(None)),
        )
        for name in MEASURES
    ]
    scored = checkpoint(
        films.withColumn("worst", model.most_surprising())
        .select(
            *FILM_KEY,
            F.greatest(
                F.when(worst.surprise > 0, F.coalesce(*model_anomalies)),
                *range_violations
            ).alias("finding")
        )
        .select(*FILM_KEY, "finding.*")
        .fillna(0.0, ["surprise"])
        .withColumn("is_implausible", F.col("surprise") >= ANOMALY_THRESHOLD)
    )
    ranked = with_descending_rank(
        scored.filter("is_implausible"), ["is_implausible"], "surprise", "rank"
    )
    return ranked.unionByName(
        scored.filter(~F.col("is_implausible")), allowMissingColumns=True
    )
