"""Box-office gross and cost reports. All functions expect one row per film, as returned by ``film_rows``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.functions.measures import (
    critic_pct_in_range,
    decade,
    exact,
    safe_divide,
    score_in_range,
    total_cost,
    worldwide,
)
from reelmerge.operators.ranking import (
    with_cumulative_sums,
    count_by,
    top_per_group,
    with_descending_rank,
)
from reelmerge.schemas import FILM_KEY

# Exclusive upper bound of each budget band; all remaining budgets are labelled "top".
BUDGET_BANDS = {"low": 1_000_000, "mid": 20_000_000, "high": 100_000_000}


def _with_worldwide_gross(films: DataFrame) -> DataFrame:
    return films.withColumn("worldwide", worldwide()).filter(F.col("worldwide") > 0)


def yearly_summary(films: DataFrame) -> DataFrame:
    """Aggregate film counts, financial totals and mean scores per release year, with year-over-year domestic growth."""
    is_rated = score_in_range("audience_avg_score") & (
        F.col("total_audience_ratings") > 0
    )
    weight = F.when(is_rated, F.col("total_audience_ratings"))
    yearly_df = films.groupBy("year").agg(
        F.count("*").alias("films"),
        F.sum(exact("domestic_gross")).alias("domestic_total"),
        F.sum(exact("international_gross")).alias("international_total"),
        F.sum(exact("production_budget")).alias("budget_total"),
        F.avg(F.when(critic_pct_in_range(), F.col("critic_score_pct"))).alias(
            "mean_critic_pct"
        ),
        safe_divide(
            F.sum(weight * F.col("audience_avg_score")), F.sum(exact(weight))
        ).alias("mean_audience_score"),
    )
    # Replicate each row into the next year's partition to avoid a second scan of the films or a global window.
    exploded_df = yearly_df.withColumn(
        "host", F.explode(F.array("year", F.col("year").cast("bigint") + 1))
    )
    previous_total = F.lag("domestic_total").over(
        Window.partitionBy("host").orderBy("year")
    )
    growth = F.when(
        previous_total > 0,
        safe_divide(F.col("domestic_total") - previous_total, previous_total),
    )
    return (
        exploded_df.withColumn("domestic_growth", growth)
        .filter(F.col("host") == F.col("year"))
        .drop("host")
    )


def profitability(films: DataFrame) -> DataFrame:
    """Compute gross, cost, profit, ROI and yearly profit rank for films with a positive budget and a known gross."""
    profits = (
        films.select(
            *FILM_KEY,
            worldwide().alias("worldwide"),
            total_cost().alias("cost"),
            "production_budget",
        )
        .filter((F.col("production_budget") > 0) & F.col("worldwide").isNotNull())
        .drop("production_budget")
        .withColumn("profit", F.col("worldwide") - F.col("cost"))
        .withColumn(
            "roi",
            F.when(F.col("cost") > 0, safe_divide(F.col("profit"), F.col("cost"))),
        )
    )
    return with_descending_rank(profits, ["year"], "profit", "year_rank")


def top_grossing(films: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-grossing films per year, with their share of the year's total gross."""
    gross_df = _with_worldwide_gross(films)
    yearly_totals = gross_df.groupBy("year").agg(F.sum("worldwide").alias("year_total"))
    return (
        top_per_group(gross_df, ["year"], [F.desc("worldwide"), "unified_title"], top_n)
        .join(yearly_totals, "year")
        .select(
            "year",
            "position",
            "unified_title",
            "domestic_gross",
            "international_gross",
            "worldwide",
            safe_divide(F.col("worldwide"), F.col("year_total")).alias("year_share"),
        )
    )


def budget_rollup(films: DataFrame) -> DataFrame:
    """Aggregate gross and budget by decade and budget band, with subtotals and a grand total labelled ``all``."""
    budget = F.col("production_budget")
    band = F.when(budget.isNull() | (budget == 0), "unknown")
    for name, upper_bound in BUDGET_BANDS.items():
        band = band.when(budget < upper_bound, name)
    totals = films.groupBy(
        decade().cast("string").alias("decade"),
        band.otherwise("top").alias("budget_band"),
    ).agg(
        F.count("*").alias("films"),
        F.sum(worldwide()).alias("worldwide_total"),
        F.sum(exact(budget)).alias("budget_total"),
        F.count_if((budget > 0) & (worldwide() >= budget)).alias("recouped_films"),
    )
    # The cube expands each input row into four, so run it on the pre-aggregated totals rather than the films.
    dimensions = totals.columns[:2]
    measures = totals.columns[2:]
    return (
        totals.cube(*dimensions)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .fillna("all", dimensions)
    )


def gross_concentration(films: DataFrame) -> DataFrame:
    """Compute each year's Gini coefficient, top-decile share and minimum number of films covering half its gross."""
    gross, tie_count, rows_below, rows_total = (
        F.col(name) for name in ("worldwide", "rows", "rows_below", "rows_total")
    )
    gross_counts = count_by(
        _with_worldwide_gross(films), ["year", "worldwide"]
    ).withColumn("takings", gross * tie_count)
    rows_above = rows_total - rows_below - tie_count
    gross_above = F.col("takings_total") - F.col("takings_below") - F.col("takings")

    def clamp_to_tie_count(count: Column) -> Column:
        return F.least(F.greatest(count, F.lit(0)), tie_count)

    def ceil_div(dividend: Column, divisor: Column) -> Column:
        return F.call_function("div", dividend + divisor - 1, divisor)

    # Across all pairs, a film's gross is added once per lower-grossing film and subtracted once per higher one.
    pairwise_diff_sum = F.sum(F.col("takings") * (rows_below - rows_above))
    top_decile_gross = F.sum(
        gross * clamp_to_tie_count(ceil_div(rows_total, F.lit(10)) - rows_above)
    )
    doubled_shortfall = F.least(
        F.col("takings_total") - gross_above * 2, F.col("takings") * 2
    )
    films_for_half = F.sum(
        F.when(doubled_shortfall > 0, ceil_div(doubled_shortfall, gross * 2))
    )
    total_gross = F.sum("takings")
    return (
        with_cumulative_sums(gross_counts, ["year"], ["worldwide"], ["rows", "takings"])
        .groupBy("year")
        .agg(
            F.sum(tie_count).alias("films"),
            total_gross.alias("worldwide_total"),
            F.round(
                safe_divide(pairwise_diff_sum, total_gross * F.sum(tie_count)), 9
            ).alias("gini"),
            safe_divide(top_decile_gross, total_gross).alias("top_tenth_share"),
            films_for_half.alias("films_for_half"),
        )
    )


def find_remakes(films: DataFrame) -> DataFrame:
    """Match each film to the latest film with the same title released at least two years earlier."""
    # A title has at most one row per year, so the match is at a lag of one or two rows.
    by_title = Window.partitionBy("unified_title").orderBy("year")
    film = F.struct("year", "worldwide", "critic_score_pct")
    lag_1, lag_2 = (F.lag(film, offset).over(by_title) for offset in (1, 2))
    return (
        films.filter(F.col("unified_title") != "")
        .withColumn("worldwide", worldwide())
        .withColumn(
            "previous",
            F.when(lag_1["year"] < F.col("year") - 1, lag_1).otherwise(lag_2),
        )
        .filter(F.col("previous").isNotNull())
        .select(
            *FILM_KEY,
            F.col("previous.year").alias("previous_year"),
            "worldwide",
            F.col("previous.worldwide").alias("previous_worldwide"),
            (
                F.col("critic_score_pct").cast("bigint")
                - F.col("previous.critic_score_pct")
            ).alias("critic_change"),
        )
    )
