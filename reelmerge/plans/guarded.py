"""Validate deliveries before publishing, so an invalid delivery never replaces a valid table.

Layout under the output folder::

    films/delivery_date=<date>/year=<year>/   one snapshot per published delivery
    held/delivery_date=<date>/                why a delivery was held (failed validation)

The current table is the latest committed snapshot. Each snapshot is written to its own partition,
so readers see the previous one until the write is committed.
"""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmerge.functions.keys import has_valid_year
from reelmerge.operators.frames import create_local_df
from reelmerge.plans.publish import unify_delivery
from reelmerge.plans.unify import conform, has_valid_budget
from reelmerge.quality.files import audit_audience_files
from reelmerge.schemas import DATE, FILMS_SCHEMA, FINANCIALS, STRING, schema_of
from reelmerge.sources import folders, published
from reelmerge.sources.deliveries import Deliveries, parse_csv_feed

log = logging.getLogger(__name__)

HELD_SCHEMA = schema_of(reason=STRING, delivery_date=DATE)


def validate_deliveries(deliveries: Deliveries) -> dict[datetime.date, str | None]:
    """Map each delivery date, in order, to its validation failure reason, or None if the delivery is valid."""
    missing_feeds_by_date = deliveries.missing_feeds()
    complete_deliveries = deliveries.on(
        *[date for date, missing in missing_feeds_by_date.items() if not missing]
    )
    invalid_files_df = audit_audience_files(complete_deliveries.audience_files).filter(
        F.col("status") != "ok"
    )
    invalid_file_counts = dict(
        invalid_files_df.groupBy("delivery_date").count().collect()
    )

    def get_failure_reason(date: datetime.date) -> str | None:
        if missing_feeds_by_date[date]:
            return f"missing feeds: {', '.join(missing_feeds_by_date[date])}"
        if date in invalid_file_counts:
            return f"faulty audience files: {invalid_file_counts[date]}"
        return (
            None
            if _has_publishable_film(deliveries, date)
            else "no film passes the quality rules"
        )

    return {date: get_failure_reason(date) for date in missing_feeds_by_date}


def _has_publishable_film(deliveries: Deliveries, date: datetime.date) -> bool:
    """Check whether any film in the delivery passes the quality rules.

    A financials row with a valid year and budget is always published, so the merge runs only if there is none.
    """
    financials_df = conform(
        parse_csv_feed(deliveries.on(date).csv_lines, FINANCIALS), FINANCIALS
    )
    valid_df = financials_df.filter(has_valid_year() & has_valid_budget())
    return not (valid_df.isEmpty() and unify_delivery(deliveries, date).isEmpty())


def publish_guarded(deliveries: Deliveries, output_dir: str) -> None:
    """Validate deliveries newer than the current table, log the failures, and publish the latest valid one."""
    spark = deliveries.spark
    published_date = get_published_date(spark, output_dir)
    validation_results = validate_deliveries(
        deliveries if published_date is None else deliveries.after(published_date)
    )
    failures = [(reason, date) for date, reason in validation_results.items() if reason]
    for reason, date in failures:
        log.warning("holding the delivery of %s: %s", date, reason)
    writer = (
        create_local_df(spark, failures, HELD_SCHEMA)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy("delivery_date").parquet(f"{output_dir}/held")

    valid_dates = [date for date, reason in validation_results.items() if not reason]
    if valid_dates:
        published.write_table(
            unify_delivery(deliveries, valid_dates[-1]),
            f"{output_dir}/films/delivery_date={valid_dates[-1]}",
        )


def get_published_date(spark: SparkSession, output_dir: str) -> datetime.date | None:
    """Return the delivery date of the latest committed snapshot, or None if there is none."""
    dates = folders.list_committed_partitions(
        spark, f"{output_dir}/films", "delivery_date"
    )
    return max(map(datetime.date.fromisoformat, dates), default=None)


def read_current(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest committed snapshot, with its ``delivery_date``."""
    published_date = get_published_date(spark, output_dir)
    if published_date is None:
        films_df = create_local_df(spark, [], FILMS_SCHEMA)
    else:
        films_df = published.read_table(
            spark, f"{output_dir}/films/delivery_date={published_date}"
        )
    return films_df.select(F.lit(published_date).cast(DATE).alias("delivery_date"), "*")


def read_held(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the log of deliveries that failed validation."""
    return (
        spark.read.schema(HELD_SCHEMA)
        .parquet(f"{output_dir}/held")
        .select("delivery_date", "reason")
    )
