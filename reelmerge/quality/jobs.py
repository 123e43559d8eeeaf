"""Data quality jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmerge.plans.jobs import build_unified, one_row_per_film
from reelmerge.quality import drift, files, keys, sketches, values
from reelmerge.schemas import FEEDS
from reelmerge.sources.deliveries import Deliveries
from reelmerge.sources.tables import read_feeds, read_table, read_updates
from reelmerge.workspace import new_folder


def normalize_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup from each raw title in the feeds to its normalised join key."""
    return keys.build_title_lookup(read_feeds(spark, data_dir))


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each provider's raw years are parsed and how many rows fail year validation."""
    return keys.profile_year_formats(read_feeds(spark, data_dir))


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the critics feed's string metrics to numbers and report failed casts."""
    return values.audit_critic_casts(read_table(spark, data_dir, "critics"))


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine raw CSV lines with a wrong field count or an invalid number, to send back to the provider."""
    path = f"{folder or new_folder(spark, 'quarantine')}/malformed_lines"
    return files.quarantine_lines(read_table(spark, data_dir, "csv_lines"), path)


def audit_audience_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag audience files that silently lose records because they are empty, truncated or in the wrong layout."""
    return files.audit_audience_files(read_table(spark, data_dir, "audience_files"))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag CSV headers that changed since the previous delivery or do not match the schema."""
    return files.header_drift(read_table(spark, data_dir, "csv_lines"))


def delivery_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per feed and delivery, flagging missing feeds and sudden volume changes."""
    return files.delivery_volumes(Deliveries.read(spark, data_dir))


def delivery_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift since the feed's previous delivery."""
    return drift.value_drift(Deliveries.read(spark, data_dir))


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality, skew and maximum length of each raw feed column."""
    return values.profile_columns(read_feeds(spark, data_dir))


def value_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values per year that pass the quality rules and reach the published table."""
    return values.count_range_violations(build_unified(spark, data_dir))


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row and film counts between the five input feeds and the published table."""
    return keys.reconcile_counts(read_feeds(spark, data_dir))


def duplicate_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate film keys within each feed: exact duplicates, title collisions or conflicting values."""
    return keys.find_duplicate_keys(read_feeds(spark, data_dir))


def merge_fanout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which film keys will fan out in the merge and how many rows each will produce."""
    return keys.forecast_fanout(read_feeds(spark, data_dir))


def provider_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the film overlap between the five feeds per release year."""
    return keys.feed_coverage(read_feeds(spark, data_dir))


def unmatched_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List films that appear in only one feed, for review as likely match failures."""
    return keys.find_unmatched_keys(read_feeds(spark, data_dir))


def domestic_gross_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films whose domestic gross differs by more than 1% between the box-office and audience providers."""
    return values.find_gross_conflicts(
        read_feeds(spark, data_dir, ["audience", "box_domestic"])
    )


def unit_error_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts far from their year's median, such as when a provider reports in thousands."""
    return values.find_unit_errors(one_row_per_film(spark, data_dir))


def approx_distinct_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct film count per year, for each feed and across all feeds."""
    return sketches.estimate_distinct_films(read_feeds(spark, data_dir))


def approx_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many films each pair of feeds shares, to check match rates before a merge."""
    return sketches.estimate_feed_overlap(read_feeds(spark, data_dir))


def approx_money_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of grosses, budgets and marketing spend per decade."""
    return sketches.estimate_money_quantiles(one_row_per_film(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys, such as placeholder titles, in each feed and update stream."""
    feeds = {
        name: df.withColumnsRenamed(
            {FEEDS[name].title_column: "title", FEEDS[name].year_column: "year"}
        )
        for name, df in read_feeds(spark, data_dir).items()
    }
    return sketches.estimate_hot_keys(feeds | read_updates(spark, data_dir))
