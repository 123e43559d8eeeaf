"""Streaming jobs over the tables in a data directory.

Each job processes all available files and returns its output table. Reuse the same ``folder``
to process new files incrementally; omit it to start from scratch.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmerge.schemas import UPDATE_TABLES
from reelmerge.sources.tables import read_table, stream_table
from reelmerge.streaming import alerts, grosses, health, ingest
from reelmerge.streaming.store import run_available_now
from reelmerge.workspace import new_folder


def _update_streams(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: stream_table(spark, data_dir, name) for name in UPDATE_TABLES}


def stream_ingest_audience_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest each audience provider file exactly once and return the records with a valid year."""
    folder = folder or new_folder(spark, "audience-records")
    run_available_now(
        ingest.ingest_audience_files(
            stream_table(spark, data_dir, "audience_files"), folder
        )
    )
    return ingest.read_records(spark, folder)


def stream_conform_updates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the audience provider's valid updates, conformed to the film key and deduplicated."""
    folder = folder or new_folder(spark, "audience-updates")
    run_available_now(
        ingest.conform_updates(
            stream_table(spark, data_dir, "audience_updates"), folder
        )
    )
    return ingest.update_log(spark, folder).read()


def stream_latest_box_office(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each film's current domestic and international gross."""
    folder = folder or new_folder(spark, "box-office")
    run_available_now(
        grosses.track_box_office(stream_table(spark, data_dir, "box_updates"), folder)
    )
    return grosses.box_office_table(spark, folder).read()


def stream_resolved_domestic_gross(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each film's current domestic gross, resolved by source priority across both providers."""
    folder = folder or new_folder(spark, "domestic-gross")
    run_available_now(
        grosses.track_domestic_gross(**_update_streams(spark, data_dir), folder=folder)
    )
    return grosses.resolved_table(spark, folder).read()


def stream_hourly_feed_health(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return hourly volume, invalid key and late update metrics for both update streams."""
    folder = folder or new_folder(spark, "feed-health")
    run_available_now(
        health.track_hourly_health(_update_streams(spark, data_dir), folder)
    )
    return health.health_table(spark, folder).read()


def stream_gross_drop_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return alerts for running totals that drop by more than 10%, suggesting a correction or provider error."""
    folder = folder or new_folder(spark, "gross-drops")
    run_available_now(
        alerts.alert_on_gross_drops(
            stream_table(spark, data_dir, "box_updates"), folder
        )
    )
    return alerts.gross_drop_table(spark, folder).read()


def stream_break_even_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the first update at which each film's worldwide gross covers its costs."""
    folder = folder or new_folder(spark, "break-evens")
    box_updates = stream_table(spark, data_dir, "box_updates")
    financials = read_table(spark, data_dir, "financials")
    run_available_now(alerts.alert_on_break_even(box_updates, financials, folder))
    return alerts.break_even_table(spark, folder).read()


def stream_unconfirmed_grosses(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return audience provider grosses with no domestic box-office gross sent within 24 hours."""
    folder = folder or new_folder(spark, "unconfirmed-grosses")
    run_available_now(
        alerts.alert_on_unconfirmed_grosses(
            **_update_streams(spark, data_dir), folder=folder
        )
    )
    return alerts.unconfirmed_table(spark, folder).read()
