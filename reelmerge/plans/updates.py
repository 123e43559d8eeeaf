"""Validate provider update messages and select the latest ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.functions.keys import film_key, has_valid_key
from reelmerge.plans.unify import conform
from reelmerge.schemas import AUDIENCE, FILM_KEY, MARKETS

# Updates are applied in this order, regardless of arrival order.
UPDATE_ORDER = ("sent_at", "update_id")


def conform_audience_updates(updates_df: DataFrame) -> DataFrame:
    """Return all audience updates with their match key and conformed measures."""
    return conform(updates_df, AUDIENCE, ["update_id", "sent_at", "received_at"])


def is_valid_update() -> Column:
    """Check that an update has a valid key and a non-null ``sent_at``, which is needed for ordering."""
    return has_valid_key() & F.col("sent_at").isNotNull()


def valid_audience_updates(updates_df: DataFrame) -> DataFrame:
    """Return the valid conformed audience updates. Replayed messages are not deduplicated."""
    return conform_audience_updates(updates_df).filter(is_valid_update())


def audience_grosses(updates_df: DataFrame) -> DataFrame:
    """Return the valid audience updates that report a domestic gross, aliased as ``audience_gross``."""
    return (
        valid_audience_updates(updates_df)
        .filter(F.col("domestic_gross_p2").isNotNull())
        .select(
            "update_id",
            *FILM_KEY,
            "sent_at",
            F.col("domestic_gross_p2").alias("audience_gross")
        )
    )


def valid_box_updates(updates_df: DataFrame) -> DataFrame:
    """Return the valid box-office updates; ``gross`` is null for withdrawals. Replayed messages are not deduplicated."""
    sets_gross = (F.col("change_kind") == "set") & F.col(
        "box_office_gross_usd"
    ).isNotNull()
    return (
        updates_df.filter(
            F.col("market").isin(*MARKETS)
            & (sets_gross | (F.col("change_kind") == "withdraw"))
        )
        .select(
            *UPDATE_ORDER,
            *film_key(),
            "market",
            F.when(sets_gross, F.col("box_office_gross_usd")).alias("gross")
        )
        .filter(is_valid_update())
    )


def update_struct(value: Column | str) -> Column:
    """Build a struct of ``sent_at``, ``update_id`` and ``value`` that sorts in update order."""
    return F.struct(
        *UPDATE_ORDER,
        (F.col(value) if isinstance(value, str) else value).alias("value")
    )


def latest_update(value: Column | str, condition: Column | None = None) -> Column:
    """Aggregate to the ``update_struct`` of the latest update. Replays and arrival order do not affect the result."""
    return F.max(
        update_struct(value)
        if condition is None
        else F.when(condition, update_struct(value))
    )


def get_latest_grosses(valid_df: DataFrame) -> DataFrame:
    """Return each film's latest box-office ``update_struct``, one column per market; null if there is no update."""
    return valid_df.groupBy(*FILM_KEY).agg(
        *[
            latest_update("gross", F.col("market") == market).alias(market)
            for market in MARKETS
        ]
    )
