"""Predict a film's gross, budget and break-even probability from its other measures.

Films from every fifth year are held out as the ``test`` split, so accuracy can be evaluated from each output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.functions.measures import total_cost, worldwide
from reelmerge.models.features import film_features
from reelmerge.models.linear import Features, fit_classifier, fit_regression
from reelmerge.schemas import CRITICS, FILM_KEY, MEASURES
from reelmerge.workspace import checkpoint

RELEASE_TIME_MEASURES = ("production_budget", "marketing_spend", *CRITICS.measures)
# Log predictions are clipped so that estimates are at least one dollar and fit in a bigint.
MAX_LOG_AMOUNT = 43.0


def _train_test_split(is_labelled: Column, unlabelled_split: str) -> Column:
    is_holdout = F.col("year") % 5 == 0
    return (
        F.when(is_labelled & is_holdout, "test")
        .when(is_labelled, "train")
        .otherwise(unlabelled_split)
    )


def _training_films(films: DataFrame) -> DataFrame:
    return films.filter(F.col("split") == "train")


def _estimate_amount(films: DataFrame, features: Features, label_column: str) -> Column:
    """Predict an amount with a log-linear regression fitted on the train split; null if that split is empty."""
    model = fit_regression(
        _training_films(films), features, F.log(F.col(label_column).cast("double"))
    )
    if model is None:
        return F.lit(None).cast("double")
    return F.exp(
        F.greatest(F.least(model.score(features), F.lit(MAX_LOG_AMOUNT)), F.lit(0.0))
    )


def predict_takings(films: DataFrame) -> DataFrame:
    """Predict the worldwide gross of each film with a budget from its year, costs and critic measures."""
    films = films.filter(F.col("production_budget") > 0)
    split = _train_test_split(worldwide() > 0, "unlabelled")
    films = checkpoint(
        films.select(
            *FILM_KEY,
            *RELEASE_TIME_MEASURES,
            worldwide().alias("worldwide"),
            split.alias("split")
        )
    )
    features = film_features(RELEASE_TIME_MEASURES, leading=["marketing_spend"])
    prediction = _estimate_amount(films, features, "worldwide")
    return films.select(
        *FILM_KEY, "split", "worldwide", prediction.alias("predicted_gross")
    )


def impute_budgets(films: DataFrame) -> DataFrame:
    """Estimate every film's budget from its other measures, and impute budgets that are null or non-positive."""
    budget = F.col("production_budget")
    films = checkpoint(
        films.withColumn("split", _train_test_split(budget > 0, "missing"))
    )
    predictors = [name for name in MEASURES if name != "production_budget"]
    features = film_features(predictors, leading=["marketing_spend", "domestic_gross"])
    estimate = _estimate_amount(films, features, "production_budget")
    imputed = F.when(F.col("split") == "missing", F.col("estimated_budget")).otherwise(
        budget.cast("double")
    )
    return films.select(
        *FILM_KEY, "split", budget, estimate.alias("estimated_budget")
    ).withColumn("filled_budget", imputed)


def break_even_chances(films: DataFrame) -> DataFrame:
    """Predict the break-even probability of each film with a budget from its costs, year and scores."""
    measures = (*RELEASE_TIME_MEASURES, "audience_avg_score")
    broke_even = worldwide() >= total_cost()
    films = checkpoint(
        films.filter(F.col("production_budget") > 0).select(
            *FILM_KEY,
            *measures,
            broke_even.alias("broke_even"),
            _train_test_split(broke_even.isNotNull(), "unlabelled").alias("split")
        )
    )
    features = film_features(measures, leading=["marketing_spend"])
    model = fit_classifier(_training_films(films), features, F.col("broke_even"))
    return films.select(
        *FILM_KEY,
        "split",
        "broke_even",
        model.probability(features).alias("probability")
    )
