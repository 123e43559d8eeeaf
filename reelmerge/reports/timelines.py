"""Time-series reports on provider updates. Days and weeks are in UTC."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.functions.measures import exact
from reelmerge.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    delay_micros,
    utc_date,
    utc_week_start,
)
from reelmerge.operators.frames import union_all, union_tagged
from reelmerge.operators.ranking import exact_percentiles, top_per_group
from reelmerge.operators.sequences import with_last_before
from reelmerge.plans.updates import audience_grosses, latest_update, valid_box_updates
from reelmerge.schemas import FILM_KEY
from reelmerge.workspace import checkpoint


def grosses_as_of(audience_updates: DataFrame, box_updates: DataFrame) -> DataFrame:
    """As-of join each gross from the audience provider to the box-office figure in effect when it was sent.

    Both update types are unioned and sorted into one timeline per film, so each audience update
    matches at most one preceding box-office update.
    """
    domestic_updates = (
        valid_box_updates(box_updates)
        .filter(F.col("market") == "domestic")
        .select(
            *FILM_KEY,
            "sent_at",
            "update_id",
            F.struct("update_id", "gross").alias("figure"),
        )
    )
    # On a sent_at tie, the box-office figure sorts before the audience report, so the match is inclusive.
    audience_reports = audience_grosses(audience_updates).withColumn(
        "is_report", F.lit(True)
    )
    timeline = union_all(
        [domestic_updates.withColumn("is_report", F.lit(False)), audience_reports]
    ).distinct()
    return (
        with_last_before(
            timeline,
            FILM_KEY,
            ["sent_at", "is_report", "update_id"],
            {"in_force": "figure"},
        )
        .filter("is_report")
        .select(
            "update_id",
            *FILM_KEY,
            "sent_at",
            "audience_gross",
            F.col("in_force.update_id").alias("box_update_id"),
            F.col("in_force.gross").alias("box_gross"),
            F.coalesce("in_force.gross", "audience_gross").alias("resolved_gross"),
        )
    )


def daily_series(box_updates: DataFrame) -> DataFrame:
    """Return the running total and takings per film and market for every day from its first update to its last."""
    daily_totals = (
        valid_box_updates(box_updates)
        .distinct()
        .groupBy(*FILM_KEY, "market", utc_date("sent_at").alias("day"))
        .agg(
            latest_update("gross")["value"].alias("total_gross"),
            F.count("*").alias("updates"),
        )
    )
    # Aggregating first limits each window partition to one row per day, regardless of update volume.
    window = Window.partitionBy(*FILM_KEY, "market").orderBy("day")
    fill_end_date = F.coalesce(F.date_sub(F.lead("day").over(window), 1), "day")
    total = exact("total_gross")
    is_update_day = F.col("report_date") == F.col("day")
    return (
        daily_totals.withColumns(
            {
                "until": fill_end_date,
                "previous_total": F.lag("total_gross").over(window),
            }
        )
        .withColumn("report_date", F.explode(F.sequence("day", "until")))
        .select(
            *FILM_KEY,
            "market",
            "report_date",
            "total_gross",
            (
                total - F.when(is_update_day, exact("previous_total")).otherwise(total)
            ).alias("takings"),
            F.when(is_update_day, F.col("updates")).otherwise(0).alias("update_count"),
        )
    )


def weekly_chart(box_updates: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top films per market and week, ranked by the week-over-week increase in their running total."""
    weekly_totals = (
        valid_box_updates(box_updates)
        .filter(F.col("gross").isNotNull())
        .groupBy(*FILM_KEY, "market", utc_week_start("sent_at").alias("week_start"))
        .agg(latest_update("gross")["value"].alias("closing_gross"))
    )
    window = Window.partitionBy(*FILM_KEY, "market").orderBy("week_start")
    is_consecutive_week = F.lag("week_start").over(window) == F.date_sub(
        "week_start", 7
    )
    takings = F.when(
        is_consecutive_week,
        exact("closing_gross") - exact(F.lag("closing_gross").over(window)),
    )
    weekly_takings = weekly_totals.withColumn("takings", takings).filter(
        F.col("takings").isNotNull()
    )
    return top_per_group(
        weekly_takings, ["market", "week_start"], [F.desc("takings"), *FILM_KEY], top_n
    ).select("market", "week_start", "position", *FILM_KEY, "closing_gross", "takings")


def delay_report(
    sources: Mapping[str, DataFrame], late_threshold_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Return update counts, replay counts and exact delay percentiles in seconds, per source and received date."""
    group_keys = ["source", "received_date"]
    columns = [
        "update_id",
        utc_date("received_at").alias("received_date"),
        delay_micros().alias("delay"),
    ]
    arrivals = union_tagged(
        {name: updates.select(*columns) for name, updates in sources.items()}, "source"
    )
    updates = checkpoint(arrivals.groupBy(*arrivals.columns).count().drop("update_id"))
    counts = updates.groupBy(*group_keys).agg(
        F.count("*").alias("updates"),
        F.sum(F.col("count") - 1).alias("replays"),
        F.count_if(F.col("delay").isNull()).alias("undated"),
        F.count_if(F.col("delay") > late_threshold_micros).alias("late"),
    )
    percentiles = {"median_delay": 50, "p95_delay": 95, "max_delay": 100}
    return counts.join(
        exact_percentiles(updates, group_keys, "delay", percentiles), group_keys, "left"
    ).withColumns({name: F.col(name) / MICROS_PER_SECOND for name in percentiles})
