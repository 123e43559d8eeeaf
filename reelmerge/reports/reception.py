"""Critic and audience score reports. All functions expect one row per film, as returned by ``film_rows``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.functions.measures import (
    critic_pct_in_range,
    decade,
    exact,
    safe_divide,
    score_in_range,
    worldwide,
)
from reelmerge.operators.lookup import salted_lookup_join
from reelmerge.operators.ranking import (
    with_cumulative_sums,
    count_by,
    cumulative_value_counts,
)
from reelmerge.schemas import FILM_KEY, MONEY_MEASURES
from reelmerge.workspace import checkpoint

GROSS_FACTORS = (
    "critic_score_pct",
    "top_critic_score",
    "audience_avg_score",
    "production_budget",
    "marketing_spend",
)


def audience_gap(films: DataFrame) -> DataFrame:
    """Compute audience minus critic score per film, with the yearly mean gap and yearly rank by absolute gap."""
    gaps = (
        films.filter(critic_pct_in_range() & score_in_range("audience_avg_score"))
        .select(
            *FILM_KEY,
            "critic_score_pct",
            F.round(F.col("audience_avg_score") * 10).cast("int").alias("audience_pct"),
        )
        .withColumn("gap", F.col("audience_pct") - F.col("critic_score_pct"))
    )
    # Gaps range from -100 to 100, so each window partition has at most 201 rows.
    by_year = Window.partitionBy("year")
    larger_gap_window = by_year.orderBy(F.abs("gap")).rangeBetween(
        1, Window.unboundedFollowing
    )
    gap_stats = count_by(gaps, ["year", "gap"]).select(
        "year",
        "gap",
        safe_divide(
            F.sum(F.col("gap") * F.col("rows")).over(by_year),
            F.sum("rows").over(by_year),
        ).alias("year_mean_gap"),
        (F.coalesce(F.sum("rows").over(larger_gap_window), F.lit(0)) + 1).alias(
            "divisive_rank"
        ),
    )
    return gaps.join(gap_stats, ["year", "gap"]).select(
        *gaps.columns, "year_mean_gap", "divisive_rank"
    )


def weighted_ranking(
    films: DataFrame, top_n: int = 250, prior_ratings: int = 1000
) -> DataFrame:
    """Rank the top films by Bayesian average audience score, weighting the global mean by ``prior_ratings``."""
    score = F.col("audience_avg_score")
    rating_count = F.col("total_audience_ratings").cast("double")
    is_rated = score_in_range("audience_avg_score") & (rating_count > 0)
    rated_df = films.filter(is_rated).select(*FILM_KEY, score, "total_audience_ratings")
    global_mean = rated_df.agg(F.avg(score)).scalar()
    bayesian_avg = (rating_count * score + global_mean * prior_ratings) / (
        rating_count + prior_ratings
    )
    top_df = (
        rated_df.withColumn("weighted_score", bayesian_avg)
        .orderBy(F.desc("weighted_score"), *FILM_KEY)
        .limit(top_n)
    )
    sorted_films = F.sort_array(
        F.collect_list(F.struct(-F.col("weighted_score"), *top_df.columns))
    )
    return (
        top_df.agg(sorted_films.alias("films"))
        .select(F.posexplode("films").alias("index", "film"))
        .select(
            (F.col("index") + 1).alias("position"),
            *[f"film.{name}" for name in top_df.columns],
        )
    )


def gross_correlation(films: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of each score and cost with worldwide gross, per decade.

    Ranks are integers and their sums are exact, so the result is deterministic across clusters.
    """

    def centred_rank(count_col: str) -> Column:
        """Return twice the difference between a value's average rank and its group's mean rank."""
        return (
            F.col(f"{count_col}_below") * 2
            + F.col(count_col)
            - F.col(f"{count_col}_total")
        )

    def to_factor_struct(name: str) -> Column:
        value = F.col(name).cast("double")
        tiebreak = F.lit(0).cast("bigint")
        if name in MONEY_MEASURES:
            # Very large amounts lose precision as doubles, so break ties on the original amount.
            tiebreak = F.when(F.abs(value) >= 2**53, F.col(name)).otherwise(tiebreak)
        y = exact(f"{name}_y").alias("y")
        return F.struct(
            F.lit(name).alias("driver"),
            value.alias("value"),
            tiebreak.alias("tiebreak"),
            y,
        )

    gross_df = films.select(
        decade().alias("decade"), worldwide().alias("worldwide"), *GROSS_FACTORS
    )
    gross_df = checkpoint(
        gross_df.filter(
            F.col("worldwide").isNotNull() & F.coalesce(*GROSS_FACTORS).isNotNull()
        )
    )

    # Rank gross among films where the factor is non-null. A count column per factor keeps one row per film.
    gross_keys = ["decade", "worldwide"]
    gross_counts = checkpoint(
        gross_df.groupBy(*gross_keys).agg(
            *[F.count(name).alias(name) for name in GROSS_FACTORS]
        )
    )
    gross_ranks = with_cumulative_sums(
        gross_counts, ["decade"], ["worldwide"], GROSS_FACTORS
    ).select(
        *gross_keys, *[centred_rank(name).alias(f"{name}_y") for name in GROSS_FACTORS]
    )
    key_counts = gross_counts.select(
        *gross_keys, F.greatest(*GROSS_FACTORS).alias("rows")
    )
    x, y = exact(centred_rank("rows")), F.col("y")
    pairs = (
        salted_lookup_join(gross_df, gross_ranks, gross_keys, key_counts)
        .select("decade", F.inline(F.array(*map(to_factor_struct, GROSS_FACTORS))))
        .filter(F.col("value").isNotNull())
        .withColumn("yy", y * y)
    )

    # Films with the same factor value share a rank, so pre-aggregate their gross ranks before the shuffle.
    group_cols = ["decade", "driver"]
    denominator = F.sqrt(
        F.sum(x * x * F.col("rows")).cast("double") * F.sum("yy").cast("double")
    )
    correlation = F.when(
        F.sum("rows") >= 3, F.round(safe_divide(F.sum(x * y), denominator), 9)
    )
    return (
        cumulative_value_counts(
            pairs, group_cols, ["value", "tiebreak"], sums=["y", "yy"], store=True
        )
        .groupBy(*group_cols)
        .agg(F.sum("rows").alias("films"), correlation.alias("rank_correlation"))
    )
