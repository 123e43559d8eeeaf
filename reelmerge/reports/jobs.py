"""Reporting jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmerge.plans.jobs import one_row_per_film
from reelmerge.reports import reception, takings, timelines
from reelmerge.sources.tables import read_table, read_updates


def yearly_box_office_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film counts, financial totals and scores per release year, with year-over-year growth."""
    return takings.yearly_summary(one_row_per_film(spark, data_dir))


def film_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's worldwide gross, cost, profit, ROI and profit rank within its year."""
    return takings.profitability(one_row_per_film(spark, data_dir))


def top_grossing_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-grossing films per release year, with their share of the year's gross."""
    return takings.top_grossing(one_row_per_film(spark, data_dir))


def decade_budget_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross and budget by decade and budget band, with subtotals and a grand total."""
    return takings.budget_rollup(one_row_per_film(spark, data_dir))


def gross_concentration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each year's gross is among its top films."""
    return takings.gross_concentration(one_row_per_film(spark, data_dir))


def remade_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each remake with the previous film of the same title."""
    return takings.find_remakes(one_row_per_film(spark, data_dir))


def critic_audience_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each film's gap between audience and critic scores with the mean gap for its year."""
    return reception.audience_gap(one_row_per_film(spark, data_dir))


def weighted_audience_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top 250 films by audience score, weighted so films with few ratings cannot dominate."""
    return reception.weighted_ranking(one_row_per_film(spark, data_dir))


def score_gross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of scores and spending with worldwide gross per decade."""
    return reception.gross_correlation(one_row_per_film(spark, data_dir))


def gross_as_of_audience_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each audience gross to the box-office gross to apply point-in-time source priority."""
    return timelines.grosses_as_of(**read_updates(spark, data_dir))


def daily_gross_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled time series of cumulative and daily gross per film and market."""
    return timelines.daily_series(read_table(spark, data_dir, "box_updates"))


def weekly_box_office_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-grossing films per week and market."""
    return timelines.weekly_chart(read_table(spark, data_dir, "box_updates"))


def provider_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival latency and duplicate updates per provider and day."""
    return timelines.delay_report(read_updates(spark, data_dir))
