"""Hourly volume and data quality metrics for the update streams."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmerge.functions.keys import film_key, has_valid_key
from reelmerge.functions.times import MICROS_PER_HOUR, delay_micros, periods_since_epoch
from reelmerge.operators.frames import union_tagged
from reelmerge.operators.lookup import lookup_join
from reelmerge.schemas import FILM_KEY, LONG, STRING, TIMESTAMP, schema_of
from reelmerge.streaming.store import BatchLog, LiveTable, for_each_batch

HEALTH_SCHEMA = schema_of(
    source=STRING,
    hour_start=TIMESTAMP,
    updates=LONG,
    bad_keys=LONG,
    films=LONG,
    late=LONG,
)


def health_table(spark: SparkSession, folder: str) -> LiveTable:
    return LiveTable(
        spark, f"{folder}/hourly_health", HEALTH_SCHEMA, ["source", "hour_start"]
    )


def track_hourly_health(
    sources: Mapping[str, DataFrame], folder: str
) -> DataStreamWriter:
    """Maintain counts of updates, invalid keys, distinct films and late updates per source and arrival hour.

    Exact distinct counts are not additive across batches, so the hours affected by each batch are
    recomputed from a log.
    """
    columns = [
        "update_id",
        periods_since_epoch("received_at", MICROS_PER_HOUR).alias("hour"),
        *film_key(),
        (delay_micros() > MICROS_PER_HOUR).alias("is_late"),
    ]
    events = union_tagged(
        {name: updates.select(*columns) for name, updates in sources.items()}, "source"
    )
    log = BatchLog(events.sparkSession, f"{folder}/log", events.schema, "hour")
    table = health_table(events.sparkSession, folder)
    group_keys = ["source", "hour"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_hours = log.append(batch_df, batch_id).select(*group_keys).distinct()
        metrics = (
            lookup_join(
                log.read_span(affected_hours, batch_id + 1),
                affected_hours,
                group_keys,
                "semi",
            )
            .distinct()
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("updates"),
                F.count_if(~has_valid_key()).alias("bad_keys"),
                F.count_distinct(F.when(has_valid_key(), F.struct(*FILM_KEY))).alias(
                    "films"
                ),
                F.count_if("is_late").alias("late"),
            )
        )
        table.upsert(
            metrics.withColumn(
                "hour_start", F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR)
            ),
            batch_id,
        )

    return for_each_batch(events, folder, process_batch)
