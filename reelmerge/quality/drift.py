"""Detect distribution drift between deliveries, such as from swapped columns or changed units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.functions.measures import finite
from reelmerge.operators.frames import create_local_df, union_all
from reelmerge.operators.ranking import with_cumulative_sums
from reelmerge.plans.unify import measure_columns
from reelmerge.schemas import DATE, DOUBLE, FEEDS, STRING, schema_of
from reelmerge.sources.deliveries import Deliveries
from reelmerge.workspace import materialize

_COMPARISON_KEYS = ["delivery_date", "previous_date", "measure"]


def value_drift(deliveries: Deliveries) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between a feed's consecutive deliveries, per measure.

    The distance is the maximum difference between the two empirical CDFs: 0 for identical
    distributions, 1 if they do not overlap, and null if either delivery has no finite values.
    """
    # The broadcast tables are small: one row per delivery and measure.
    comparisons = _build_comparisons(deliveries)
    comparison_dates = comparisons.withColumn(
        "date", F.explode(F.array("delivery_date", "previous_date"))
    )
    is_current = F.col("date") == F.col("delivery_date")
    counts = (
        _extract_finite_values(deliveries)
        .join(F.broadcast(comparison_dates), ["date", "measure"])
        .groupBy(*_COMPARISON_KEYS, "value", "whole")
        .agg(
            F.count_if(is_current).alias("current"),
            F.count_if(~is_current).alias("previous"),
        )
    )

    def empirical_cdf(count_col: str) -> Column:
        return F.try_divide(
            F.col(f"{count_col}_below") + F.col(count_col), f"{count_col}_total"
        )

    distances = (
        with_cumulative_sums(
            materialize(counts, "value-counts"),
            _COMPARISON_KEYS,
            ["value", "whole"],
            ["current", "previous"],
        )
        .groupBy(*_COMPARISON_KEYS)
        .agg(
            F.sum("current").alias("value_count"),
            F.sum("previous").alias("previous_count"),
            F.max(F.abs(empirical_cdf("current") - empirical_cdf("previous"))).alias(
                "distance"
            ),
        )
    )
    return comparisons.join(F.broadcast(distances), _COMPARISON_KEYS, "left").fillna(
        0, ["value_count", "previous_count"]
    )


def _build_comparisons(deliveries: Deliveries) -> DataFrame:
    missing_by_date = deliveries.missing_feeds()
    rows = []
    for name, feed in FEEDS.items():
        dates = [
            date for date, missing in missing_by_date.items() if name not in missing
        ]
        rows += [
            (date, previous, measure)
            for previous, date in zip(dates, dates[1:])
            for measure in feed.measures
        ]
    return create_local_df(
        deliveries.spark,
        rows,
        schema_of(delivery_date=DATE, previous_date=DATE, measure=STRING),
    )


def _extract_finite_values(deliveries: Deliveries) -> DataFrame:
    """Return all finite measure values. ``whole`` distinguishes amounts that lose precision as doubles."""

    def unpivot_feed(name: str, raw_df: DataFrame) -> DataFrame:
        records = raw_df.select(
            F.col("delivery_date").alias("date"), *measure_columns(FEEDS[name])
        )
        measure_structs = [
            F.struct(
                F.lit(field.name).alias("measure"),
                finite(F.col(field.name).cast("double")).alias("value"),
                (F.lit(0) if field.dataType == DOUBLE else F.col(field.name))
                .cast("bigint")
                .alias("whole"),
            )
            for field in records.schema[1:]
        ]
        return records.select("date", F.inline(F.array(*measure_structs)))

    return union_all(
        unpivot_feed(name, df) for name, df in deliveries.feeds().items()
    ).filter(F.col("value").isNotNull())
