"""Ingest and conform the audience provider's files and updates, quarantining invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from reelmerge.functions.keys import has_valid_year
from reelmerge.plans.unify import conform, year_rejection_reason
from reelmerge.plans.updates import conform_audience_updates
from reelmerge.schemas import (
    AUDIENCE,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    schema_of,
)
from reelmerge.sources.deliveries import parse_audience_files
from reelmerge.streaming.store import BatchLog, for_each_batch

_CONFORMED_FIELDS = {
    "unified_title": STRING,
    "year": INT,
    "audience_avg_score": DOUBLE,
    "total_audience_ratings": LONG,
    "domestic_gross_p2": LONG,
}
RECORDS_SCHEMA = schema_of(file_id=LONG, delivery_date=DATE, **_CONFORMED_FIELDS)
UPDATES_SCHEMA = schema_of(
    update_id=LONG, sent_at=TIMESTAMP, received_at=TIMESTAMP, **_CONFORMED_FIELDS
)


def ingest_audience_files(audience_files: DataFrame, folder: str) -> DataStreamWriter:
    """Append each file's records to ``records/outcome=<accepted|quarantine>/delivery_date=<date>``.

    One sink takes both outcomes, so a file is parsed once and its records are committed together.
    """
    records = conform(
        parse_audience_files(audience_files), AUDIENCE, ["file_id", "delivery_date"]
    )
    return (
        records.withColumn(
            "outcome", F.when(has_valid_year(), "accepted").otherwise("quarantine")
        )
        .writeStream.format("parquet")
        .partitionBy("outcome", "delivery_date")
        .options(path=f"{folder}/records", checkpointLocation=f"{folder}/checkpoint")
    )


def read_records(
    spark: SparkSession, folder: str, outcome: str = "accepted"
) -> DataFrame:
    """Read the ingested records with the given outcome: ``accepted`` or ``quarantine``."""
    records = spark.read.schema(
        StructType([*RECORDS_SCHEMA, StructField("outcome", STRING)])
    ).parquet(f"{folder}/records")
    return records.filter(F.col("outcome") == outcome).select(*RECORDS_SCHEMA.names)


def update_log(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(spark, f"{folder}/updates", UPDATES_SCHEMA, "update_id")


def update_quarantine(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(
        spark,
        f"{folder}/quarantine",
        StructType([*UPDATES_SCHEMA, StructField("reason", STRING)]),
        "update_id",
    )


def conform_updates(audience_updates: DataFrame, folder: str) -> DataStreamWriter:
    """Deduplicate updates, append valid ones to the log and quarantine the rest with a rejection reason.

    Replays are dropped by an anti join against the stored IDs, so no streaming state accumulates.
    """
    spark = audience_updates.sparkSession
    valid_log = update_log(spark, folder)
    quarantine_log = update_quarantine(spark, folder)
    rejection_reason = F.coalesce(
        F.when(F.col("unified_title").isNull(), "title_missing"),
        year_rejection_reason(),
        F.when(F.col("sent_at").isNull(), "sent_at_missing"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = (
            batch_df.dropDuplicates(["update_id"])
            .withColumn("reason", rejection_reason)
            .persist()
        )
        try:
            for log, condition in (
                (valid_log, F.col("reason").isNull()),
                (quarantine_log, F.col("reason").isNotNull()),
            ):
                existing_updates = log.read_span(updates, before=batch_id)
                log.append(
                    updates.filter(condition).join(
                        existing_updates, "update_id", "anti"
                    ),
                    batch_id,
                )
        finally:
            updates.unpersist()

    return for_each_batch(
        conform_audience_updates(audience_updates), folder, process_batch
    )
