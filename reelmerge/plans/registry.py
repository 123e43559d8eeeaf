"""Stable surrogate keys for films. Each load appends new films and never modifies existing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmerge.operators.frames import create_local_df
from reelmerge.operators.ranking import with_row_number
from reelmerge.plans.history import build_snapshots
from reelmerge.schemas import DATE, INT, FILM_KEY, LONG, STRING, schema_of
from reelmerge.sources import folders
from reelmerge.sources.deliveries import Deliveries
from reelmerge.sources.loads import Loads, commit_load, read_committed_loads
from reelmerge.workspace import materialize

REGISTRY_SCHEMA = schema_of(
    film_id=LONG, unified_title=STRING, year=INT, first_seen=DATE
)


def register_films(deliveries: Deliveries, path: str) -> None:
    """Assign sequential ids to the unregistered films in all complete deliveries not yet loaded.

    Ids start at 1 with no gaps, ordered by first delivery date, year and title. A late-arriving
    delivery never changes existing ids: its new films get the next available ones.
    """
    spark = deliveries.spark
    loads = read_committed_loads(spark, path)
    new_dates = sorted(set(deliveries.complete_dates()).difference(*loads.values()))
    if not new_dates:
        return
    registry_df = _read(spark, path, loads)
    delivered_df = (
        build_snapshots(deliveries, new_dates)
        .groupBy(*FILM_KEY)
        .agg(F.min("delivery_date").alias("first_seen"))
    )
    # Row numbering samples its input first, so materialize it to avoid parsing the deliveries twice.
    unregistered_df = materialize(
        delivered_df.join(registry_df, list(FILM_KEY), "anti"), "unknown-films"
    )
    numbered_df = with_row_number(
        unregistered_df, ["first_seen", "year", "unified_title"], "film_id"
    )
    load_id = max(loads, default=0) + 1
    new_films_df = numbered_df.withColumn(
        "film_id", F.col("film_id") + registry_df.count()
    ).select(*REGISTRY_SCHEMA.names)
    folders.overwrite_writer(new_films_df).parquet(f"{path}/load={load_id}/films")
    commit_load(spark, path, load_id, new_dates)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, read_committed_loads(spark, path))


def _read(spark: SparkSession, path: str, loads: Loads) -> DataFrame:
    paths = [f"{path}/load={load_id}/films" for load_id in loads]
    return (
        spark.read.schema(REGISTRY_SCHEMA).parquet(*paths)
        if paths
        else create_local_df(spark, [], REGISTRY_SCHEMA)
    )
