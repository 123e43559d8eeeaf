"""Linear and logistic models, fitted by Spark ML and applied as plain column expressions."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmerge.operators.frames import create_local_df
from reelmerge.schemas import DOUBLE, STRING, schema_of
from reelmerge.sources import folders

# Maps feature names to non-null numeric columns.
Features = Mapping[str, Column]

INTERCEPT, LABEL = "intercept", "label"
WEIGHT_SCHEMA = schema_of(term=STRING, weight=DOUBLE)
# Floating-point sums depend on task completion order. Rounding the weights makes a fit reproducible.
WEIGHT_DECIMALS = 8


@dataclass(frozen=True)
class LinearModel:
    """A linear model with its weights keyed by feature name, plus an intercept."""

    weights: Mapping[str, float]

    def score(self, features: Features) -> Column:
        terms = [
            features[name] * weight
            for name, weight in self.weights.items()
            if name != INTERCEPT
        ]
        return sum(terms, F.lit(self.weights[INTERCEPT]))

    def probability(self, features: Features) -> Column:
        return 1 / (1 + F.exp(-self.score(features)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a plain Parquet table so they are easy to inspect."""
        folders.overwrite_writer(
            create_local_df(spark, self.weights.items(), WEIGHT_SCHEMA).coalesce(1)
        ).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(dict(spark.read.schema(WEIGHT_SCHEMA).parquet(path).collect()))


def fit_regression(
    train: DataFrame, features: Features, label: Column
) -> LinearModel | None:
    """Fit a linear regression with a small ridge penalty. Return None if the training set is empty."""
    examples = _select_training_data(train, features, label)
    num_rows, mean_label, nonconstant_columns = _summarize_training_data(examples)
    if LABEL not in nonconstant_columns or len(nonconstant_columns) == 1:
        return LinearModel({INTERCEPT: mean_label}) if num_rows else None
    return _fit(examples, nonconstant_columns, "gaussian", penalty=1 / num_rows)


def fit_classifier(train: DataFrame, features: Features, label: Column) -> LinearModel:
    """Fit a logistic regression, falling back to the smoothed base rate if the label or all features are constant."""
    examples = _select_training_data(train, features, label).persist()
    try:
        num_rows, positive_rate, nonconstant_columns = _summarize_training_data(
            examples
        )
        if LABEL not in nonconstant_columns or len(nonconstant_columns) == 1:
            num_positives = num_rows * (positive_rate or 0)
            return LinearModel(
                {
                    INTERCEPT: math.log(
                        (num_positives + 1) / (num_rows - num_positives + 1)
                    )
                }
            )
        return _fit(examples, nonconstant_columns, "binomial", penalty=0.1 / num_rows)
    finally:
        examples.unpersist()


def _select_training_data(
    train: DataFrame, features: Features, label: Column
) -> DataFrame:
    return train.select(
        *[
            value.cast("double").alias(name)
            for name, value in {**features, LABEL: label}.items()
        ]
    )


def _summarize_training_data(
    examples: DataFrame,
) -> tuple[int, float | None, list[str]]:
    """Return the row count, the mean label and the names of the non-constant columns."""
    has_variance = F.array(*[F.min(name) < F.max(name) for name in examples.columns])
    num_rows, mean_label, flags = examples.agg(
        F.count("*"), F.avg(LABEL), has_variance
    ).first()
    return (
        num_rows,
        mean_label,
        [name for name, flag in zip(examples.columns, flags) if flag],
    )


def _fit(
    examples: DataFrame, nonconstant_columns: list[str], family: str, penalty: float
) -> LinearModel:
    # A constant feature would make Spark fall back from the exact solver to one that depends on row order.
    feature_names = [name for name in nonconstant_columns if name != LABEL]
    vectors = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        examples
    )
    model = GeneralizedLinearRegression(
        family=family, labelCol=LABEL, regParam=penalty, tol=1e-4
    ).fit(vectors)
    weights = {
        INTERCEPT: model.intercept,
        **dict(zip(feature_names, model.coefficients)),
    }
    return LinearModel(
        {
            name: round(float(weight), WEIGHT_DECIMALS)
            for name, weight in weights.items()
        }
    )
