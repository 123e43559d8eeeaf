"""Jobs that build, publish and maintain the film table from the source tables in a data folder.

Jobs that persist output write it under ``folder``, then read it back and return it. Pass the same
folder on every run to maintain one table; if omitted, the job uses a new path in the shared folder.
"""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmerge import schemas
from reelmerge.operators import contract
from reelmerge.operators.frames import create_local_df
from reelmerge.plans import guarded, history, publish, registry, unify, upserts
from reelmerge.plans.films import film_rows
from reelmerge.sources import folders, published
from reelmerge.sources.deliveries import (
    Deliveries,
    parse_audience_files,
    parse_csv_feed,
)
from reelmerge.sources.tables import read_feeds, read_table
from reelmerge.workspace import new_folder


def _conform(spark: SparkSession, data_dir: str, feed: schemas.Feed) -> DataFrame:
    return unify.conform(read_table(spark, data_dir, feed.name), feed)


def conform_critics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the critics feed with match keys and its string metrics cast to numeric types."""
    return _conform(spark, data_dir, schemas.CRITICS)


def conform_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audience feed with match keys and conformed column names."""
    return _conform(spark, data_dir, schemas.AUDIENCE)


def conform_domestic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domestic box-office feed with match keys."""
    return _conform(spark, data_dir, schemas.BOX_DOMESTIC)


def conform_international(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the international box-office feed with match keys."""
    return _conform(spark, data_dir, schemas.BOX_INTERNATIONAL)


def conform_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budgets and marketing spend with match keys."""
    return _conform(spark, data_dir, schemas.FINANCIALS)


def merge_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the box-office provider's three feeds on the film key."""
    return unify.merge_feeds(read_feeds(spark, data_dir, schemas.BOX_OFFICE_FEEDS))


def merge_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all provider feeds on the film key into an unfiltered staging table for audits."""
    return unify.merge_feeds(read_feeds(spark, data_dir))


def resolve_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merged row's domestic gross, preferring the box-office provider over the audience provider."""
    return unify.resolve_domestic_gross(merge_providers(spark, data_dir))


def filter_valid_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged rows whose year is non-null and not before ``FIRST_FILM_YEAR``."""
    return unify.merge_valid_years(
        unify.conform_feeds(read_feeds(spark, data_dir)).values()
    )


def filter_valid_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged rows whose budget is null or non-negative."""
    return merge_providers(spark, data_dir).filter(unify.has_valid_budget())


def enforce_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the resolved rows against the published schema and return them in its column order."""
    return contract.enforce_contract(
        resolve_by_priority(spark, data_dir), schemas.FILMS_SCHEMA
    )


def build_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unified film table: derive match keys, merge, and apply source priority and quality rules."""
    return unify.unify(read_feeds(spark, data_dir))


def stamp_ingestion(
    spark: SparkSession, data_dir: str, at: datetime.datetime | None = None
) -> DataFrame:
    """Return the unified film table with ``ingestion_timestamp`` set to ``at`` (default: the current time)."""
    return unify.stamp_ingestion(build_unified(spark, data_dir), at)


def unified_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unified film table with each row's source feeds and the source of its domestic gross."""
    return unify.unify_with_lineage(read_feeds(spark, data_dir))


def one_row_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one record per film, so duplicate feed rows do not inflate reports."""
    return film_rows(read_feeds(spark, data_dir))


def cluster_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unified film table, repartitioned for writing."""
    return published.cluster_by_year(build_unified(spark, data_dir))


def _film_table_path(spark: SparkSession, folder: str | None) -> str:
    return f"{folder or new_folder(spark, 'published')}/films"


def _ensure_film_table(
    spark: SparkSession, folder: str | None, first_films: Callable[[], DataFrame]
) -> str:
    """Return the film table path, initializing the table from ``first_films`` if none is committed."""
    path = _film_table_path(spark, folder)
    if not folders.is_committed(spark, path):
        published.write_table(first_films(), path)
    return path


def write_partitioned(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the unified film table, partitioned by year."""
    path = _film_table_path(spark, folder)
    published.write_table(build_unified(spark, data_dir), path)
    return published.read_table(spark, path, check=False)


def read_published_years(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first: int = 2015,
    last: int = 2024,
) -> DataFrame:
    """Read only the year partitions ``first`` through ``last``, publishing the film table if it is missing."""
    path = _ensure_film_table(spark, folder, lambda: build_unified(spark, data_dir))
    return published.read_table(spark, path, range(first, last + 1))


def quarantine_rejected_films(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the film table and quarantine rows that fail the quality rules, each with a rejection reason."""
    folder = folder or new_folder(spark, "published")
    feeds = read_feeds(spark, data_dir)
    return publish.publish_with_quarantine(
        feeds, _film_table_path(spark, folder), f"{folder}/rejected_films"
    )


def load_critics_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and conform the critics provider's raw CSV lines from all deliveries."""
    raw_df = parse_csv_feed(read_table(spark, data_dir, "csv_lines"), schemas.CRITICS)
    return unify.conform(raw_df, schemas.CRITICS, ["delivery_date"])


def load_audience_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and conform the audience provider's raw JSON files from all deliveries."""
    raw_df = parse_audience_files(read_table(spark, data_dir, "audience_files"))
    return unify.conform(raw_df, schemas.AUDIENCE, ["file_id", "delivery_date"])


def load_box_office_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the box-office provider's three raw CSV feeds and merge them on delivery date and film key."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    feeds = {
        name: parse_csv_feed(lines_df, schemas.FEEDS[name])
        for name in schemas.BOX_OFFICE_FEEDS
    }
    return unify.merge_feeds(feeds, by=["delivery_date"])


def daily_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the scheduled refresh: a complete delivery overwrites the film table, an incomplete one is skipped."""
    path = _film_table_path(spark, folder)
    published_dates = publish.run_deliveries(Deliveries.read(spark, data_dir), path)
    if not folders.exists(spark, path):
        return create_local_df(spark, [], schemas.FILMS_SCHEMA)
    return published.read_table(spark, path, check=not published_dates)


def guarded_publish(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate the deliveries, log the failures, and publish the latest valid one."""
    path = f"{folder or new_folder(spark, 'published')}/guarded"
    guarded.publish_guarded(Deliveries.read(spark, data_dir), path)
    return guarded.read_current(spark, path)


def refresh_changed_years(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Refresh the film table from the latest complete delivery, rewriting only the changed year partitions.

    If the table does not exist, it is first initialized from the previous complete delivery.
    """
    deliveries = Deliveries.read(spark, data_dir)
    previous_date, latest_date = [None, None, *deliveries.complete_dates()][-2:]
    if latest_date is None:
        return create_local_df(spark, [], publish.YEAR_CHANGES_SCHEMA)
    path = _ensure_film_table(
        spark,
        folder,
        lambda: (
            publish.unify_delivery(deliveries, previous_date)
            if previous_date
            else create_local_df(spark, [], schemas.FILMS_SCHEMA)
        ),
    )
    return publish.refresh_changed_years(
        publish.unify_delivery(deliveries, latest_date), path
    )


def _ensure_deduplicated_film_table(
    spark: SparkSession, data_dir: str, folder: str | None
) -> str:
    folder = f"{folder or new_folder(spark, 'published')}/updated"
    return _ensure_film_table(spark, folder, lambda: one_row_per_film(spark, data_dir))


def upsert_box_updates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert box-office corrections and withdrawals into the deduplicated film table, creating it if needed."""
    path = _ensure_deduplicated_film_table(spark, data_dir, folder)
    upserts.upsert_box_updates(read_table(spark, data_dir, "box_updates"), path)
    return published.read_table(spark, path)


def upsert_audience_updates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert partial audience updates into the deduplicated film table, creating it if needed."""
    path = _ensure_deduplicated_film_table(spark, data_dir, folder)
    updates_df, box_domestic_df = (
        read_table(spark, data_dir, name)
        for name in ("audience_updates", "box_domestic")
    )
    upserts.upsert_audience_updates(updates_df, box_domestic_df, path)
    return published.read_table(spark, path)


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films added, removed or changed between consecutive daily snapshots."""
    return history.diff_deliveries(Deliveries.read(spark, data_dir))


def film_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update and return the SCD Type 2 history: every version of each film with its validity interval."""
    path = f"{folder or new_folder(spark, 'published')}/history"
    history.load_history(Deliveries.read(spark, data_dir), path)
    return history.read_history(spark, path)


def assign_film_ids(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assign a stable integer surrogate key to every film ever delivered, for other tables to reference."""
    path = f"{folder or new_folder(spark, 'published')}/registry"
    registry.register_films(Deliveries.read(spark, data_dir), path)
    return registry.read_registry(spark, path)
