"""Tables that ingest deliveries incrementally, as immutable ``load=<number>`` partitions.

A load writes its rows first, then commits by writing the dates it covers. Uncommitted loads are
ignored, so an interrupted run can safely be retried.
"""

import datetime
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import SparkSession

from reelmerge.operators.frames import create_local_df
from reelmerge.schemas import DATE, INT, schema_of
from reelmerge.sources import folders

# Delivery dates ingested by each load, keyed by load ID.
Loads = dict[int, list[datetime.date]]

_LOAD_DATES_SCHEMA = schema_of(load=INT, delivery_date=DATE)


def read_committed_loads(spark: SparkSession, path: str) -> Loads:
    paths = [
        f"{path}/load={load_id}/dates"
        for load_id in folders.partition_values(spark, path, "load")
    ]
    paths = [
        dates_path for dates_path in paths if folders.is_committed(spark, dates_path)
    ]
    loads = defaultdict(list)
    for load_id, date in (
        sorted(spark.read.schema(_LOAD_DATES_SCHEMA).parquet(*paths).collect())
        if paths
        else []
    ):
        loads[load_id].append(date)
    return dict(loads)


def commit_load(
    spark: SparkSession, path: str, load_id: int, dates: Iterable[datetime.date]
) -> None:
    load_dates = create_local_df(
        spark, [(load_id, date) for date in dates], _LOAD_DATES_SCHEMA
    )
    folders.overwrite_writer(load_dates.coalesce(1)).parquet(
        f"{path}/load={load_id}/dates"
    )
