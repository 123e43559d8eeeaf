"""Streaming alerts that late-arriving updates can create, revise or retract.

These alerts depend on a film's full update history, which for a hot key is too large to hold in
streaming state. Each micro-batch is therefore appended to a log, and the affected alerts are recomputed
from the log with batch operations. The box-office logs are bucketed by film, and ``buckets`` must
not change for a given folder. Use more buckets for a larger catalogue.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType

from reelmerge.functions.measures import exact, decimal_or_zero
from reelmerge.functions.times import MICROS_PER_DAY, periods_since_epoch
from reelmerge.operators.frames import union_all
from reelmerge.operators.lookup import lookup_join
from reelmerge.operators.sequences import with_last_before
from reelmerge.plans.unify import conform
from reelmerge.plans.updates import (
    UPDATE_ORDER,
    audience_grosses,
    latest_update,
    update_struct,
    valid_box_updates,
)
from reelmerge.schemas import (
    FINANCIALS,
    INT,
    FILM_KEY,
    LONG,
    MARKETS,
    STRING,
    TIMESTAMP,
    schema_of,
)
from reelmerge.streaming.store import (
    DEFAULT_NUM_BUCKETS,
    BatchLog,
    BucketSpec,
    LiveTable,
    SequenceLog,
    for_each_batch,
)
from reelmerge.workspace import new_folder

GROSS_DROPS_SCHEMA = schema_of(
    update_id=LONG,
    unified_title=STRING,
    year=INT,
    market=STRING,
    sent_at=TIMESTAMP,
    gross=LONG,
    previous_update_id=LONG,
    previous_gross=LONG,
)
BREAK_EVENS_SCHEMA = schema_of(
    unified_title=STRING,
    year=INT,
    cost=DecimalType(38),
    update_id=LONG,
    sent_at=TIMESTAMP,
    worldwide=DecimalType(38),
)
UNCONFIRMED_SCHEMA = schema_of(
    update_id=LONG,
    unified_title=STRING,
    year=INT,
    sent_at=TIMESTAMP,
    audience_gross=LONG,
)


def _box_office_log(
    updates: DataFrame, folder: str, bucket_spec: BucketSpec
) -> SequenceLog:
    return SequenceLog(
        updates.sparkSession,
        f"{folder}/log",
        updates.schema,
        [*FILM_KEY, "market"],
        UPDATE_ORDER,
        bucket_spec,
    )


def _get_earliest_changes(new_updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest ``sent_at`` for each key in the batch as ``changed_from``."""
    return new_updates.groupBy(*keys).agg(F.min("sent_at").alias("changed_from"))


def _get_affected_updates(
    logged_updates: DataFrame, earliest_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return deduplicated updates since ``changed_from``, flagged ``affected``, plus each market's preceding update."""
    is_affected = F.col("sent_at") >= F.col("changed_from")
    return (
        lookup_join(logged_updates, earliest_changes, keys)
        .groupBy(
            *FILM_KEY,
            "market",
            F.when(is_affected, F.col("update_id")).alias("affected_id"),
        )
        .agg(latest_update("gross").alias("update"))
        .select(
            *FILM_KEY,
            "market",
            *[f"update.{name}" for name in UPDATE_ORDER],
            F.col("update.value").alias("gross"),
            F.col("affected_id").isNotNull().alias("affected"),
        )
    )


def gross_drop_table(spark: SparkSession, folder: str) -> LiveTable:
    return LiveTable(spark, f"{folder}/alerts", GROSS_DROPS_SCHEMA, ["update_id"])


def alert_on_gross_drops(
    box_updates: DataFrame,
    folder: str,
    threshold_percent: int = 90,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataStreamWriter:
    """Maintain an alert for each running total below ``threshold_percent`` of a positive previous total."""
    gross_updates = valid_box_updates(box_updates).filter(F.col("gross").isNotNull())
    log = _box_office_log(gross_updates, folder, BucketSpec(FILM_KEY, num_buckets))
    alerts = gross_drop_table(box_updates.sparkSession, folder)
    keys = [*FILM_KEY, "market"]
    is_drop = (F.col("previous_gross") > 0) & (
        exact("gross") * 100 < exact("previous_gross") * threshold_percent
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_updates = log.append(batch_df, batch_id)
        updates = _get_affected_updates(
            log.read_around(new_updates, batch_id),
            _get_earliest_changes(new_updates, keys),
            keys,
        )
        updates = updates.withColumn("figure", F.struct("update_id", "gross"))
        candidates = (
            with_last_before(updates, keys, UPDATE_ORDER, {"previous": "figure"})
            .filter("affected")
            .withColumns(
                {
                    "previous_update_id": F.col("previous.update_id"),
                    "previous_gross": F.col("previous.gross"),
                }
            )
        )
        alerts.upsert(candidates, batch_id, remove=~is_drop.eqNullSafe(True))

    return for_each_batch(gross_updates, folder, process_batch)


def film_costs(financials: DataFrame) -> DataFrame:
    """Return each film's maximum cost: positive budget plus marketing, with null or negative marketing as zero."""
    cost = exact("production_budget") + exact(F.greatest("marketing_spend", F.lit(0)))
    valid_financials = conform(financials, FINANCIALS).filter(
        F.col("production_budget") > 0
    )
    return valid_financials.groupBy(*FILM_KEY).agg(F.max(cost).alias("cost"))


def break_even_table(
    spark: SparkSession, folder: str, num_buckets: int = DEFAULT_NUM_BUCKETS
) -> LiveTable:
    return LiveTable(
        spark,
        f"{folder}/alerts",
        BREAK_EVENS_SCHEMA,
        FILM_KEY,
        buckets=BucketSpec(FILM_KEY, num_buckets),
    )


def alert_on_break_even(
    box_updates: DataFrame,
    financials: DataFrame,
    folder: str,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataStreamWriter:
    """Track the first update at which each film's worldwide gross covers its costs."""
    spark = box_updates.sparkSession
    valid_updates = valid_box_updates(box_updates)
    bucket_spec = BucketSpec(FILM_KEY, num_buckets)
    log = _box_office_log(valid_updates, folder, bucket_spec)
    alerts = break_even_table(spark, folder, num_buckets)
    all_costs = film_costs(financials)
    costs_path = new_folder(spark, "costs")
    bucket_spec.write(all_costs, costs_path)
    market_columns = {
        market: F.when(F.col("market") == market, F.struct("gross"))
        for market in MARKETS
    }
    worldwide_gross = sum(
        decimal_or_zero(F.coalesce(market, f"earlier_{market}").gross)
        for market in MARKETS
    )
    covers_cost = F.col("affected") & (F.col("worldwide") >= F.col("cost"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_updates = log.append(batch_df, batch_id)
        affected_buckets = bucket_spec.of(new_updates)
        # An alert that predates the film's earliest update in this batch is still valid, so skip that film.
        existing_alerts = alerts.read_buckets(affected_buckets, batch_id).select(
            *FILM_KEY, F.col("sent_at").alias("alerted_at")
        )
        changes = (
            _get_earliest_changes(new_updates, FILM_KEY)
            .join(existing_alerts, list(FILM_KEY), "left")
            .filter(
                F.col("alerted_at").isNull()
                | (F.col("alerted_at") >= F.col("changed_from"))
            )
        )
        updates = _get_affected_updates(
            log.read_around(new_updates, batch_id), changes, FILM_KEY
        ).withColumns(market_columns)
        forward_filled = with_last_before(
            updates,
            FILM_KEY,
            UPDATE_ORDER,
            {f"earlier_{market}": market for market in MARKETS},
        )
        costs = bucket_spec.read(
            spark, [costs_path], all_costs.schema, affected_buckets
        )
        break_evens = (
            lookup_join(
                forward_filled.withColumn("worldwide", worldwide_gross), costs, FILM_KEY
            )
            .groupBy(*FILM_KEY, "cost")
            .agg(F.min(F.when(covers_cost, update_struct("worldwide"))).alias("update"))
            .select(
                *FILM_KEY,
                "cost",
                "update.update_id",
                "update.sent_at",
                F.col("update.value").alias("worldwide"),
            )
        )
        alerts.upsert(break_evens, batch_id, remove=F.col("update_id").isNull())

    return for_each_batch(valid_updates, folder, process_batch)


def _with_confirmation(reports: DataFrame, box_grosses: DataFrame) -> DataFrame:
    """Add ``confirmed``: whether the film has a box-office gross within 24 hours before or after the report.

    A gross confirms reports on the same day, on the next day up to its time of day, and on the previous
    day from that time on. Two bounds per film and day are therefore enough, which avoids a range join.
    """
    sent_micros = F.unix_micros("sent_at")
    day = periods_since_epoch("sent_at", MICROS_PER_DAY)
    bounds = (
        box_grosses.withColumn("days_ahead", F.explode(F.lit([-1, 0, 1])))
        .groupBy(*FILM_KEY, (day + F.col("days_ahead")).alias("day"))
        .agg(
            F.max(F.when(F.col("days_ahead") >= 0, sent_micros + MICROS_PER_DAY)).alias(
                "confirmed_until"
            ),
            F.min(F.when(F.col("days_ahead") < 0, sent_micros - MICROS_PER_DAY)).alias(
                "confirmed_from"
            ),
        )
    )
    is_confirmed = (sent_micros <= F.col("confirmed_until")) | (
        sent_micros >= F.col("confirmed_from")
    )
    reports_with_bounds = lookup_join(
        reports.withColumn("day", day), bounds, [*FILM_KEY, "day"], "left"
    )
    return reports_with_bounds.select(
        *UNCONFIRMED_SCHEMA.names, is_confirmed.eqNullSafe(True).alias("confirmed")
    )


def unconfirmed_table(spark: SparkSession, folder: str) -> LiveTable:
    return LiveTable(
        spark,
        f"{folder}/alerts",
        UNCONFIRMED_SCHEMA,
        ["update_id"],
        sorted_by="sent_at",
    )


def alert_on_unconfirmed_grosses(
    audience_updates: DataFrame, box_updates: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain an alert for each audience provider gross with no domestic box-office gross sent within 24 hours."""
    box_grosses = valid_box_updates(box_updates).filter(
        (F.col("market") == "domestic") & F.col("gross").isNotNull()
    )
    updates = union_all(
        [audience_grosses(audience_updates), box_grosses.select(*FILM_KEY, "sent_at")]
    ).withColumn("day", periods_since_epoch("sent_at", MICROS_PER_DAY))
    spark = box_updates.sparkSession
    log = BatchLog(spark, f"{folder}/log", updates.schema, "day")
    alerts = unconfirmed_table(spark, folder)
    is_report = F.col("audience_gross").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_updates = log.append(batch_df, batch_id)
        reports = new_updates.filter(is_report)
        new_box_grosses = new_updates.filter(~is_report)
        checked_reports = _with_confirmation(
            reports, log.read_span(reports, batch_id + 1, margin=1).filter(~is_report)
        )
        alerts_in_range = alerts.read_span(
            new_box_grosses, batch_id, margin=MICROS_PER_DAY
        )
        resolved_alerts = _with_confirmation(alerts_in_range, new_box_grosses).filter(
            "confirmed"
        )
        alerts.upsert(
            checked_reports.union(resolved_alerts).distinct(),
            batch_id,
            remove=F.col("confirmed"),
        )

    return for_each_batch(updates, folder, process_batch)
