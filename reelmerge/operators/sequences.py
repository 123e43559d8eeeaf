"""Previous-value lookups over each key's ordered events, for keys with too many events for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.workspace import checkpoint


def with_last_before(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """For each ``{name: column}``, add the column's last non-null value among the key's preceding events.

    This covers lag, forward fill and as-of lookups. Keys must not be null, and ``order`` must be unique
    within a key. The events are range-partitioned into slices of equal size, so a long sequence
    spans several tasks, each of which receives the carry-in values from the preceding slices.
    """
    # Range bounds come from a sample; the checkpoint makes both readers see the same slices.
    sliced_df = checkpoint(
        events.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_rows = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Safe to broadcast: there are only a few rows per shuffle partition, regardless of data size.
    carry_in_df = F.broadcast(_get_carry_in_values(sliced_df, keys, order, columns))
    return sliced_df.join(carry_in_df, ["_slice", *keys], "left").select(
        *events.columns,
        *[
            F.coalesce(
                F.last(column, ignorenulls=True).over(preceding_rows), name
            ).alias(name)
            for name, column in columns.items()
        ],
    )


def _get_carry_in_values(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Return the last non-null values from preceding slices for the boundary keys of each slice."""
    key = F.struct(*keys).alias("key")
    last_values = [
        F.max(
            F.when(
                F.col(column).isNotNull(),
                F.struct(key, *order, F.col(column).alias("value")),
            )
        ).alias(name)
        for name, column in columns.items()
    ]
    boundary_keys = F.array_distinct(
        F.array("_first_key", *[f"{name}.key" for name in columns])
    )
    preceding_slices = (
        Window.partitionBy("_key")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_values = [
        F.last(
            F.when(F.col(f"{name}.key") == F.col("_key"), F.col(name)["value"]),
            ignorenulls=True,
        )
        .over(preceding_slices)
        .alias(name)
        for name in columns
    ]
    return (
        sliced_df.groupBy("_slice")
        .agg(F.min(key).alias("_first_key"), *last_values)
        .withColumn("_key", F.explode(boundary_keys))
        .select("_slice", "_key.*", *carry_in_values)
    )
