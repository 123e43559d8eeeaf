"""Forecast cumulative box-office gross one or two weeks ahead from the updates sent so far.

A *series* is a film's cumulative gross in one market. Its growth rate (``pace``) is its daily gross as a
fraction of its latest total. The series' recent rate is shrunk towards the median of its peers, the series
that last reported in the same week and market, so a single update is enough for a forecast. The rate is
extrapolated from the latest report to the expected time of the last report within the horizon. A backtest
at an earlier cut-off then calibrates the projected growth, which accounts for the decay in daily gross.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.functions.times import MICROS_PER_DAY
from reelmerge.operators.lookup import lookup_join
from reelmerge.operators.ranking import exact_percentiles
from reelmerge.plans.updates import latest_update, update_struct, valid_box_updates
from reelmerge.schemas import FILM_KEY
from reelmerge.workspace import materialize

# The lookback window for a series' own growth rate, and the span at which it has the same weight as the peer rate.
LOOKBACK_DAYS, TRUSTED_DAYS = 42, 3
# Cap a series' rate at this multiple of the peer rate, since a larger jump is more likely to be a data correction.
MAX_LEAD = 4


def forecast_totals(
    box_updates: DataFrame, cutoff: datetime.datetime, horizons: Sequence[int] = (7, 14)
) -> DataFrame:
    """Return a ``forecast_gross`` per horizon for each series whose ``last_gross`` before ``cutoff`` is positive.

    The forecast uses only updates sent before the cut-off. It is finite and never below the latest
    total, which it equals if no series has grown yet. ``actual_gross`` is the total at the horizon, or
    null if that was retracted or nothing was sent since the cut-off. Duplicates and input order do not
    affect the result, and partial aggregation before the shuffle limits skew from popular films.
    """
    if cutoff.tzinfo is None:
        raise ValueError("the cut-off needs a time zone")
    series = materialize(
        _build_series_snapshots(
            valid_box_updates(box_updates).distinct(), cutoff, horizons
        ),
        "series",
    )
    projected = materialize(_with_growth(_with_growth_rate(series)), "projections")

    growth = F.col("growth")
    realized_ratio = (F.col("actual_gross") / F.col("last_gross") - 1) / F.col("growth")
    backtest = projected.filter(
        (F.col("days_back") > 0) & (growth > 0) & (F.col("actual_gross") > 0)
    )
    calibration = exact_percentiles(
        backtest.withColumn("share", realized_ratio),
        ["horizon_days"],
        "share",
        {"share": 50},
    )
    forecast = F.col("last_gross") * (
        1 + growth * F.greatest(F.coalesce("share", F.lit(1.0)), F.lit(0.0))
    )
    return lookup_join(
        projected.filter("days_back = 0"), calibration, ["horizon_days"], "left"
    ).select(
        *FILM_KEY,
        "market",
        "horizon_days",
        "last_gross",
        "actual_gross",
        forecast.alias("forecast_gross")
    )


def _build_series_snapshots(
    updates: DataFrame, cutoff: datetime.datetime, horizons: Sequence[int]
) -> DataFrame:
    """Snapshot each series at the cut-off and, for the backtest, ``days_back`` earlier, with actuals per horizon."""

    def to_day_offset(sent_at: Column) -> Column:
        return (
            F.unix_micros(sent_at)
            - F.unix_micros(F.lit(cutoff))
            + F.col("days_back") * MICROS_PER_DAY
        ) / MICROS_PER_DAY

    sent_offset = to_day_offset(F.col("sent_at"))
    first = F.col("first")
    last = F.col("last")
    is_recent = (sent_offset >= -LOOKBACK_DAYS) & (sent_offset < 0)
    actuals = [
        F.struct(
            F.lit(days).alias("horizon_days"),
            latest_update("gross", (sent_offset >= 0) & (sent_offset < days))["value"],
        )
        for days in horizons
    ]
    span_days = to_day_offset(last.sent_at) - to_day_offset(first.sent_at)
    return (
        updates.withColumn("days_back", F.explode(F.lit([0, max(horizons)])))
        .groupBy(*FILM_KEY, "market", "days_back")
        .agg(
            latest_update("gross", sent_offset < 0).alias("last"),
            F.min(
                F.when(is_recent & (F.col("gross") > 0), update_struct("gross"))
            ).alias("first"),
            F.count_if(is_recent).alias("reports"),
            F.array(*actuals).alias("outcomes"),
        )
        .filter(last["value"] > 0)
        .withColumns(
            {
                "last_gross": last["value"],
                "silent_days": -to_day_offset(last.sent_at),
                "silent_weeks": F.floor(-to_day_offset(last.sent_at) / 7),
                "span_days": span_days,
                "own_pace": F.try_divide(1 - first["value"] / last["value"], span_days),
            }
        )
        .drop("first", "last")
    )


def _with_growth_rate(series: DataFrame) -> DataFrame:
    enriched = series
    for name, group_keys in {
        "of_peers": ["days_back", "market", "silent_weeks"],
        "of_all": ["days_back"],
    }.items():
        enriched = lookup_join(
            enriched,
            exact_percentiles(series, group_keys, "own_pace", {name: 50}),
            group_keys,
            "left",
        )
    peer_rate = F.greatest(F.coalesce("of_peers", "of_all"), F.lit(0.0))
    own_rate = F.when(F.col("own_pace") >= 0, F.least("own_pace", MAX_LEAD * peer_rate))
    weight = F.col("span_days") / (F.col("span_days") + TRUSTED_DAYS)
    return enriched.withColumn(
        "pace", F.coalesce(peer_rate + weight * (own_rate - peer_rate), peer_rate)
    )


def _with_growth(series: DataFrame) -> DataFrame:
    """Project growth up to the expected time of the last report within each horizon, assuming Poisson arrivals."""
    observed_days = (
        F.greatest("span_days", F.lit(0)) + F.col("silent_days") + TRUSTED_DAYS
    )
    horizon = F.col("horizon_days")
    reports_per_day = F.greatest("reports", F.lit(1)) / observed_days
    unreported_days = 1 / reports_per_day - horizon / F.expm1(reports_per_day * horizon)
    growth = F.col("pace") * (F.col("silent_days") + horizon - unreported_days)
    exploded = series.select(
        "*", F.inline("outcomes").alias("horizon_days", "actual_gross")
    )
    return exploded.select(
        *FILM_KEY,
        "market",
        "days_back",
        horizon,
        "last_gross",
        "actual_gross",
        growth.alias("growth")
    )
