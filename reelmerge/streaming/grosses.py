"""Live tables of each film's current grosses.

Both tables are streaming aggregations. State holds only the latest update per film and source, which is
enough to handle late-arriving updates. Partial aggregation reduces hot keys before the shuffle.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmerge.operators.frames import union_tagged
from reelmerge.plans.updates import (
    audience_grosses,
    get_latest_grosses,
    latest_update,
    valid_box_updates,
)
from reelmerge.schemas import INT, FILM_KEY, LONG, MARKETS, STRING, TIMESTAMP, schema_of
from reelmerge.streaming.store import LiveTable, for_each_batch

BOX_OFFICE_SCHEMA = schema_of(
    unified_title=STRING,
    year=INT,
    domestic_gross=LONG,
    international_gross=LONG,
    last_sent_at=TIMESTAMP,
)
RESOLVED_SCHEMA = schema_of(
    unified_title=STRING,
    year=INT,
    domestic_gross=LONG,
    gross_source=STRING,
    update_id=LONG,
    sent_at=TIMESTAMP,
)


def _upsert_changed_films(
    films: DataFrame, table: LiveTable, folder: str, remove: Column
) -> DataStreamWriter:
    return for_each_batch(
        films, folder, partial(table.upsert, remove=remove)
    ).outputMode("update")


def box_office_table(spark: SparkSession, folder: str) -> LiveTable:
    return LiveTable(spark, f"{folder}/box_office", BOX_OFFICE_SCHEMA, FILM_KEY)


def track_box_office(box_updates: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert each film's current grosses, deleting the film when all of them are withdrawn."""
    films = get_latest_grosses(valid_box_updates(box_updates)).select(
        *FILM_KEY,
        *[F.col(market)["value"].alias(f"{market}_gross") for market in MARKETS],
        F.greatest(*[F.col(market).sent_at for market in MARKETS]).alias(
            "last_sent_at"
        ),
    )
    all_withdrawn = F.coalesce("domestic_gross", "international_gross").isNull()
    return _upsert_changed_films(
        films, box_office_table(box_updates.sparkSession, folder), folder, all_withdrawn
    )


def resolved_table(spark: SparkSession, folder: str) -> LiveTable:
    return LiveTable(spark, f"{folder}/domestic_gross", RESOLVED_SCHEMA, FILM_KEY)


def track_domestic_gross(
    audience_updates: DataFrame, box_updates: DataFrame, folder: str
) -> DataStreamWriter:
    """Upsert each film's domestic gross from the box-office provider, falling back to the audience provider."""
    sources_by_priority = {
        "box_updates": valid_box_updates(box_updates)
        .filter(F.col("market") == "domestic")
        .drop("market"),
        "audience_updates": audience_grosses(audience_updates).withColumnRenamed(
            "audience_gross", "gross"
        ),
    }
    candidates = [
        F.when(
            F.col(source)["value"].isNotNull(),
            F.col(source).withField("source", F.lit(source)),
        )
        for source in sources_by_priority
    ]
    selected_update = F.coalesce(*candidates)
    films = (
        union_tagged(sources_by_priority, "source")
        .groupBy(*FILM_KEY)
        .agg(
            *[
                latest_update("gross", F.col("source") == source).alias(source)
                for source in sources_by_priority
            ]
        )
        .select(
            *FILM_KEY,
            selected_update["value"].alias("domestic_gross"),
            selected_update.source.alias("gross_source"),
            selected_update.update_id.alias("update_id"),
            selected_update.sent_at.alias("sent_at"),
        )
    )
    has_no_gross = F.col("domestic_gross").isNull()
    return _upsert_changed_films(
        films, resolved_table(box_updates.sparkSession, folder), folder, has_no_gross
    )
