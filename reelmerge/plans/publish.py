"""Jobs that overwrite the published film table from provider files or landed deliveries."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmerge.operators.frames import create_local_df
from reelmerge.plans.unify import (
    merge_feeds,
    rejection_reason,
    resolve_domestic_gross,
    unify,
)
from reelmerge.schemas import FEEDS, FILMS_SCHEMA, INT, LONG, STRING, schema_of
from reelmerge.sources import folders, published
from reelmerge.sources.deliveries import Deliveries
from reelmerge.sources.files import MissingFeedError, read_provider_files
from reelmerge.sources.tables import Feeds
from reelmerge.workspace import checkpoint

log = logging.getLogger(__name__)

YEAR_CHANGES_SCHEMA = schema_of(year=INT, action=STRING, old_rows=LONG, new_rows=LONG)


def refresh_from_files(
    spark: SparkSession, input_dir: str, output_dir: str, **reader_options: str
) -> None:
    """Read the five provider files under ``input_dir``, unify them and overwrite the table at ``output_dir``.

    Raises:
        MissingFeedError: if a feed is missing. The output is left unchanged.
        ValueError: if overwriting the output would delete an input file.
    """
    for feed in FEEDS.values():
        if folders.contains(spark, output_dir, f"{input_dir}/{feed.path}"):
            raise ValueError(
                f"{input_dir}/{feed.path} lies inside the output {output_dir} and would be replaced"
            )
    published.write_table(
        unify(read_provider_files(spark, input_dir, **reader_options)), output_dir
    )
    log.info("published the films of %s at %s", input_dir, output_dir)


def unify_delivery(deliveries: Deliveries, date: datetime.date) -> DataFrame:
    return unify(deliveries.on(date).feeds())


def run_delivery(deliveries: Deliveries, date: datetime.date, output_dir: str) -> None:
    """Run one daily refresh, overwriting the table with the delivery for ``date``.

    Raises:
        MissingFeedError: if the delivery is incomplete. The output is left unchanged.
    """
    _publish_if_complete(
        deliveries,
        date,
        deliveries.on(date).missing_feeds().get(date, ["every feed"]),
        output_dir,
    )


def _publish_if_complete(
    deliveries: Deliveries,
    date: datetime.date,
    missing_feeds: list[str],
    output_dir: str,
) -> None:
    if missing_feeds:
        raise MissingFeedError(f"the delivery of {date}", missing_feeds)
    published.write_table(unify_delivery(deliveries, date), output_dir)
    log.info("published the delivery of %s at %s", date, output_dir)


def run_deliveries(
    deliveries: Deliveries, output_dir: str, catch_up: bool = False
) -> list[datetime.date]:
    """Publish deliveries in date order and return the published dates; incomplete ones are logged and skipped.

    Each run overwrites the whole table, so dates before the latest complete delivery are skipped
    unless ``catch_up`` is set.
    """
    missing_feeds_by_date = deliveries.missing_feeds()
    latest_complete_date = max(
        (date for date, missing in missing_feeds_by_date.items() if not missing),
        default=datetime.date.min,
    )
    published_dates = []
    for date, missing in missing_feeds_by_date.items():
        if catch_up or date >= latest_complete_date:
            try:
                _publish_if_complete(deliveries, date, missing, output_dir)
                published_dates.append(date)
            except MissingFeedError as error:
                log.warning("%s; the table stays as it was", error)
    return published_dates


def publish_with_quarantine(
    feeds: Feeds, output_dir: str, quarantine_dir: str
) -> DataFrame:
    """Publish the unified rows, then quarantine and return the merged rows that fail the quality rules.

    Both outputs come from a single merge, and both are overwritten.
    """
    resolved_df = resolve_domestic_gross(merge_feeds(feeds))
    flagged_df = checkpoint(
        resolved_df.select(*FILMS_SCHEMA.names, rejection_reason().alias("reason"))
    )
    published.write_table(flagged_df.filter(F.col("reason").isNull()), output_dir)
    folders.overwrite_writer(flagged_df.filter(F.col("reason").isNotNull())).parquet(
        quarantine_dir
    )
    return flagged_df.sparkSession.read.schema(flagged_df.schema).parquet(
        quarantine_dir
    )


def compare_years(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Classify each year as added, removed, rewritten or kept between ``old_df`` and ``new_df``.

    Rows are compared by exact value, including duplicate counts, rather than by checksum.
    """
    combined_df = old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    old_count = F.col("old_rows")
    new_count = F.col("new_rows")
    action = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .when(F.col("same"), "kept")
        .otherwise("rewritten")
    )
    return (
        combined_df.groupBy(*FILMS_SCHEMA.names)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_rows"),
            F.count_if("is_new").alias("new_rows"),
        )
        .groupBy("year")
        .agg(
            F.sum(old_count).alias("old_rows"),
            F.sum(new_count).alias("new_rows"),
            F.bool_and(old_count == new_count).alias("same"),
        )
        .select("year", action.alias("action"), "old_rows", "new_rows")
    )


def refresh_changed_years(films_df: DataFrame, output_dir: str) -> DataFrame:
    """Sync the table to ``films_df``, writing only the changed year partitions, and return a per-year summary.

    The diff is against the stored table, so rerunning after an interruption completes the remaining work.
    """
    spark = films_df.sparkSession
    films_df = checkpoint(films_df)
    stored_df = (
        published.read_table(spark, output_dir)
        if folders.exists(spark, output_dir)
        else films_df.limit(0)
    )
    changes = compare_years(stored_df, films_df).collect()
    years_to_write = [
        change.year for change in changes if change.action in ("added", "rewritten")
    ]
    published.replace_years(
        films_df.filter(F.col("year").isin(years_to_write)), output_dir
    )
    published.clear_years(
        spark,
        output_dir,
        [change.year for change in changes if change.action == "removed"],
    )
    return create_local_df(spark, changes, YEAR_CHANGES_SCHEMA)
