"""Diffs between consecutive deliveries, and the SCD Type 2 history of each film.

The history is append-only, with one folder per load. Each load writes the versions it closed and
all open versions, then commits the dates it ingested. It recomputes the history from the earliest
of those dates, so late-arriving deliveries are applied in date order. Versions that earlier loads
closed on or after that date are superseded.
"""

import datetime
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelmerge.operators.frames import create_local_df, union_all
from reelmerge.plans.films import film_rows
from reelmerge.schemas import DATE, FILMS_SCHEMA, FILM_KEY, MEASURES, schema_of
from reelmerge.sources import folders
from reelmerge.sources.deliveries import Deliveries
from reelmerge.sources.loads import Loads, commit_load, read_committed_loads

HISTORY_SCHEMA = StructType(
    [
        *FILMS_SCHEMA[: len(FILM_KEY)],
        StructField("valid_from", DATE),
        StructField("valid_to", DATE),
        *FILMS_SCHEMA[len(FILM_KEY) :],
    ]
)
_CALENDAR_SCHEMA = schema_of(delivery_date=DATE, previous_date=DATE, next_date=DATE)


def build_snapshots(
    deliveries: Deliveries, dates: Sequence[datetime.date]
) -> DataFrame:
    """Return one row per film for each of the given delivery dates."""
    return film_rows(deliveries.on(*dates).feeds(), by=["delivery_date"])


def _with_adjacent_measures(
    snapshots_df: DataFrame, dates: Sequence[datetime.date]
) -> DataFrame:
    """Add each film's measures from the previous (``before``) and next (``after``) delivery; null if absent."""
    film_window = Window.partitionBy(*FILM_KEY).orderBy("delivery_date")
    # The calendar has one row per delivery, so it is small enough to broadcast.
    calendar_df = create_local_df(
        snapshots_df.sparkSession,
        zip(dates, [None, *dates], [*dates[1:], None]),
        _CALENDAR_SCHEMA,
    )
    joined_df = snapshots_df.join(F.broadcast(calendar_df), "delivery_date").withColumn(
        "measures", F.struct(*MEASURES)
    )
    in_previous_delivery = F.lag("delivery_date").over(film_window) == F.col(
        "previous_date"
    )
    in_next_delivery = F.lead("delivery_date").over(film_window) == F.col("next_date")
    return joined_df.withColumns(
        {
            "before": F.when(in_previous_delivery, F.lag("measures").over(film_window)),
            "after": F.when(in_next_delivery, F.lead("measures").over(film_window)),
        }
    )


def diff_deliveries(deliveries: Deliveries) -> DataFrame:
    """Return the films added, removed or changed between consecutive complete deliveries."""
    dates = deliveries.complete_dates()
    snapshots_df = _with_adjacent_measures(build_snapshots(deliveries, dates), dates)
    changed_columns = F.concat_ws(
        ",",
        *[
            F.when(~F.col(name).eqNullSafe(F.col("before")[name]), name)
            for name in MEASURES
        ],
    )

    def build_change(
        condition: Column,
        date_col: str,
        previous_date_col: str,
        change_type: str,
        columns: Column,
    ) -> Column:
        fields = {
            "delivery_date": F.col(date_col),
            "previous_date": F.col(previous_date_col),
            "change_type": F.lit(change_type),
            "changed_columns": columns,
        }
        return F.when(
            condition, F.struct(*[expr.alias(name) for name, expr in fields.items()])
        )

    null_string = F.lit(None).cast("string")
    changes = F.array(
        build_change(
            F.col("before").isNull(),
            "delivery_date",
            "previous_date",
            "added",
            null_string,
        ),
        build_change(
            F.col("before") != F.col("measures"),
            "delivery_date",
            "previous_date",
            "changed",
            changed_columns,
        ),
        build_change(
            F.col("after").isNull(),
            "next_date",
            "delivery_date",
            "removed",
            null_string,
        ),
    )
    return (
        snapshots_df.select(*FILM_KEY, F.inline(changes))
        .filter(F.col("delivery_date").isNotNull() & F.col("previous_date").isNotNull())
        .select(
            "delivery_date",
            "previous_date",
            *FILM_KEY,
            "change_type",
            "changed_columns",
        )
    )


def _build_versions(
    snapshots_df: DataFrame, dates: Sequence[datetime.date]
) -> DataFrame:
    """Collapse consecutive unchanged snapshot rows into versions, each with its first row's ``valid_from``."""
    running_window = (
        Window.partitionBy(*FILM_KEY)
        .orderBy("delivery_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_version_start = ~F.col("before").eqNullSafe(F.col("measures"))
    is_version_end = ~F.col("after").eqNullSafe(F.col("measures"))
    return (
        _with_adjacent_measures(snapshots_df, dates)
        .withColumn(
            "valid_from",
            F.max(F.when(is_version_start, F.col("valid_from"))).over(running_window),
        )
        .filter(is_version_end)
        .withColumn("valid_to", F.col("next_date"))
        .select(*HISTORY_SCHEMA.names)
    )


def _read_load(
    spark: SparkSession, path: str, load_ids: Iterable[int], is_open: bool
) -> DataFrame:
    paths = [
        f"{path}/load={load_id}/versions/is_open={str(is_open).lower()}"
        for load_id in load_ids
    ]
    paths = [folder for folder in paths if folders.exists(spark, folder)]
    return (
        spark.read.schema(HISTORY_SCHEMA).parquet(*paths)
        if paths
        else create_local_df(spark, [], HISTORY_SCHEMA)
    )


def _read_versions(
    spark: SparkSession, path: str, loads: Loads
) -> tuple[DataFrame, DataFrame]:
    """Return the closed and open versions, excluding those superseded by a later load."""
    high_water_marks = dict(
        zip(
            sorted(loads),
            accumulate((max(loads[load_id]) for load_id in sorted(loads)), max),
        )
    )
    loads_by_cutoff, cutoff = defaultdict(list), datetime.date.max
    for load_id in sorted(loads, reverse=True):
        # Only a later backfill can supersede the versions that this load closed.
        loads_by_cutoff[
            cutoff if cutoff < high_water_marks[load_id] else datetime.date.max
        ].append(load_id)
        cutoff = min(cutoff, *loads[load_id])
    closed_dfs = [
        _read_load(spark, path, load_ids, False).filter(F.col("valid_to") < cutoff)
        for cutoff, load_ids in loads_by_cutoff.items()
    ]
    return union_all(
        [create_local_df(spark, [], HISTORY_SCHEMA), *closed_dfs]
    ), _read_load(spark, path, sorted(loads)[-1:], True)


def load_history(deliveries: Deliveries, path: str) -> None:
    """Load all complete deliveries not yet in the history at ``path``, including late arrivals."""
    spark = deliveries.spark
    loads = read_committed_loads(spark, path)
    loaded_dates = sorted(date for dates in loads.values() for date in dates)
    new_dates = sorted(set(deliveries.complete_dates()) - set(loaded_dates))
    if not new_dates:
        return
    # Rebuild already loaded snapshots from the stored versions, starting with the last one before the first new date.
    replay_dates = loaded_dates[max(0, bisect_left(loaded_dates, new_dates[0]) - 1) :]
    snapshots_df = build_snapshots(deliveries, new_dates).withColumn(
        "valid_from", F.col("delivery_date")
    )
    if replay_dates:
        closed_df, open_df = _read_versions(spark, path, loads)
        stored_df = (
            open_df.union(closed_df.filter(F.col("valid_to") > replay_dates[0]))
            if replay_dates[1:]
            else open_df
        )
        snapshots_df = snapshots_df.unionByName(
            _snapshots_as_of(stored_df, replay_dates)
        )
    versions_df = _build_versions(
        snapshots_df, sorted(replay_dates + new_dates)
    ).withColumn("is_open", F.col("valid_to").isNull())
    load_id = max(loads, default=0) + 1
    folders.overwrite_writer(versions_df).partitionBy("is_open").parquet(
        f"{path}/load={load_id}/versions"
    )
    commit_load(spark, path, load_id, new_dates)


def _snapshots_as_of(
    versions_df: DataFrame, dates: Sequence[datetime.date]
) -> DataFrame:
    """Return the film rows valid on each date. Rows for the first date keep their original ``valid_from``."""
    delivery_date = F.col("delivery_date")
    return (
        versions_df.withColumn("delivery_date", F.explode(F.lit(list(dates))))
        .filter(
            (F.col("valid_from") <= delivery_date)
            & (F.col("valid_to").isNull() | (delivery_date < F.col("valid_to")))
        )
        .withColumn(
            "valid_from",
            F.when(delivery_date == dates[0], F.col("valid_from")).otherwise(
                delivery_date
            ),
        )
        .drop("valid_to")
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all film versions, each valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
    return union_all(_read_versions(spark, path, read_committed_loads(spark, path)))
