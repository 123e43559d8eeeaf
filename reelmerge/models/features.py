"""Scale film measures into features for linear models. Invalid values are treated as missing."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.functions.measures import critic_pct_in_range, score_in_range, worldwide
from reelmerge.models.linear import Features
from reelmerge.schemas import FIRST_FILM_YEAR, FILM_KEY, MONEY_MEASURES

# Feature columns for clustering and nearest-neighbour search.
PROFILE_COLUMNS = (
    "log_budget",
    "log_worldwide",
    "critic_score_pct",
    "audience_avg_score",
)


def log_of_positive(amount: Column) -> Column:
    return F.when(amount > 0, F.log(amount.cast("double")))


def scaled_measures() -> dict[str, Column]:
    """Return the nine measures, with amounts and counts log-transformed and all scores on a ten-point scale."""
    return {
        "critic_score_pct": F.when(
            critic_pct_in_range(), F.col("critic_score_pct") / 10
        ),
        "top_critic_score": F.when(
            score_in_range("top_critic_score"), F.col("top_critic_score")
        ),
        "total_critic_reviews": log_of_positive(F.col("total_critic_reviews")),
        "audience_avg_score": F.when(
            score_in_range("audience_avg_score"), F.col("audience_avg_score")
        ),
        "total_audience_ratings": log_of_positive(F.col("total_audience_ratings")),
        **{name: log_of_positive(F.col(name)) for name in MONEY_MEASURES},
    }


def unscale_measure(measure: str, value: Column) -> Column:
    """Invert ``scaled_measures``, converting a value back to the measure's original unit."""
    if measure == "critic_score_pct":
        return value * 10
    return (
        value if measure in ("top_critic_score", "audience_avg_score") else F.exp(value)
    )


def era() -> Column:
    """Return the centuries since ``FIRST_FILM_YEAR``, capped at two to handle placeholder years such as 9999."""
    return F.least(F.col("year") - FIRST_FILM_YEAR, F.lit(200)) / 100


def with_missing_indicators(features: Mapping[str, Column]) -> dict[str, Column]:
    """Fill nulls with zero and add ``no_<name>`` indicators, so a model can learn a weight for missing values."""
    filled = {name: F.coalesce(value, F.lit(0.0)) for name, value in features.items()}
    return filled | {
        f"no_{name}": value.isNull().cast("double") for name, value in features.items()
    }


def film_features(measures: Iterable[str], leading: Iterable[str] = ()) -> Features:
    """Build features from the film's era and the given measures.

    Each ``leading`` measure adds interaction terms between its missing indicator and the other
    features, so their weights can compensate when that measure is missing.
    """
    scaled = scaled_measures()
    base_features = {
        "era": era(),
        **with_missing_indicators({name: scaled[name] for name in measures}),
    }
    return base_features | {
        f"{name}_without_{leading_measure}": value
        * base_features[f"no_{leading_measure}"]
        for leading_measure in leading
        for name, value in base_features.items()
        if name not in (leading_measure, f"no_{leading_measure}")
    }


def build_film_profiles(films: DataFrame) -> DataFrame:
    """Return ``PROFILE_COLUMNS`` and ``log_marketing`` for films with a valid budget, gross and both scores."""
    has_financials = (F.col("production_budget") > 0) & (worldwide() > 0)
    has_scores = critic_pct_in_range() & score_in_range("audience_avg_score")
    return films.filter(has_financials & has_scores).select(
        *FILM_KEY,
        F.log("production_budget").alias("log_budget"),
        F.log(worldwide().cast("double")).alias("log_worldwide"),
        F.col("critic_score_pct").cast("double").alias("critic_score_pct"),
        "audience_avg_score",
        log_of_positive(F.col("marketing_spend")).alias("log_marketing"),
    )


def standardize_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Standardize the columns to mean 0 and population standard deviation 1. Constant columns become 0."""
    moments = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name)).alias(name)
        for name in columns
    ]

    def standardize(
        name: str, mean: float, stddev: float, has_variance: bool
    ) -> Column:
        # Round to 12 significant digits for reproducibility, since floating-point sums depend on task order.
        return (
            (F.col(name) - float(f"{mean:.12g}")) / float(f"{stddev:.12g}")
            if has_variance
            else F.lit(0.0)
        )

    column_stats = df.agg(*moments).first().asDict()
    return df.withColumns(
        {name: standardize(name, *stats) for name, stats in column_stats.items()}
    )
