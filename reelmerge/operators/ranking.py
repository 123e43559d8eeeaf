"""Exact ranks, running totals and quantiles within groups that are too large for one task.

A window over a whole group runs in a single task. To avoid that, rows are pre-aggregated by value
before the shuffle, and the distinct values are bucketed into narrow slices by magnitude. One
window runs within each slice, and another over the slice totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.operators.lookup import lookup_join
from reelmerge.workspace import checkpoint, materialize

# A slice spans 0.4% of its values' magnitude, so 64-bit numbers fall into fewer than 23,000 slices.
SLICES_PER_LOG_UNIT = 256


def _magnitude_slice(value_col: str) -> Column:
    """Return a log-scale slice ID that is monotonically non-decreasing in the value."""
    value = F.col(value_col).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * SLICES_PER_LOG_UNIT)


def _running_sum(
    measure: str, partition_cols: Sequence[str], order: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(measure).over(window)


def _slice_totals(
    sliced_df: DataFrame, groups: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """For each group and slice, sum each measure over the slice, all lower slices, and the whole group."""
    sums_df = sliced_df.groupBy(*groups, "_slice").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return sums_df.select(
        "*",
        *[
            (_running_sum(name, groups, ["_slice"]) - F.col(name)).alias(
                f"{name}_below"
            )
            for name in measures
        ],
        *[
            F.sum(name).over(Window.partitionBy(*groups)).alias(f"{name}_total")
            for name in measures
        ],
    )


def count_by(
    df: DataFrame, columns: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Group by ``columns`` and return the row count as ``rows``, plus the sum of each column in ``sums``."""
    return df.groupBy(*columns).agg(
        F.count("*").alias("rows"), *[F.sum(name).alias(name) for name in sums]
    )


def with_cumulative_sums(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_below`` and ``<measure>_total``, the sums over the group's preceding rows and all its rows.

    ``df`` must be unique on ``groups`` and ``order``, like the output of ``count_by``, with no nulls
    in those columns. The first ``order`` column must be numeric.
    """
    sliced_df = df.withColumn("_slice", _magnitude_slice(order[0]))
    slice_keys = [*groups, "_slice"]
    preceding_sums = {
        f"{name}_below": F.col(f"{name}_below")
        + _running_sum(name, slice_keys, order)
        - F.col(name)
        for name in measures
    }
    totals_df = _slice_totals(sliced_df, groups, measures).drop(*measures)
    return (
        sliced_df.join(totals_df, slice_keys).withColumns(preceding_sums).drop("_slice")
    )


def cumulative_value_counts(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    store: bool = False,
) -> DataFrame:
    """Return ``rows``, ``sums``, ``rows_below`` and the group's ``rows_total`` for each group and distinct value.

    The counts are read twice. With ``store`` they are computed once, eagerly, and checkpointed to shared
    storage. That is not worthwhile if the same plan reads ``df`` again and could have reused its shuffles.
    """
    counts_df = count_by(df, [*groups, *order], sums)
    return with_cumulative_sums(
        checkpoint(counts_df) if store else counts_df, groups, order, ["rows"]
    )


def with_descending_rank(
    df: DataFrame, groups: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's descending rank within its group, as in SQL ``RANK``. ``value_col`` must not contain nulls."""
    rank = F.col("rows_total") - F.col("rows_below") - F.col("rows") + 1
    ranks_df = cumulative_value_counts(df, groups, [value_col]).select(
        *groups, value_col, rank.alias(output_col)
    )
    return lookup_join(df, ranks_df, [*groups, value_col]).select(
        *df.columns, output_col
    )


def exact_percentiles(
    df: DataFrame, groups: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per group, with one column for each entry in ``percents``.

    Percentile p of n non-null values is the value at position ceil(n * p / 100). Slice counts identify
    the slice containing each requested position, so only that slice's values are sorted.
    """
    slice_keys = [*groups, "_slice"]
    sliced_df = df.filter(F.col(value_col).isNotNull()).select(
        *groups,
        value_col,
        _magnitude_slice(value_col).alias("_slice"),
        F.lit(1).alias("rows"),
    )

    def reaches_pct(position: Column, percent: int) -> Column:
        return position * 100 >= F.col("rows_total") * percent

    rows_below = F.col("rows_below")
    contains_pct = [
        ~reaches_pct(rows_below, p) & reaches_pct(rows_below + F.col("rows"), p)
        for p in percents.values()
    ]
    target_slices = (
        _slice_totals(sliced_df, groups, ["rows"])
        .filter(F.array_contains(F.array(*contains_pct), True))
        .drop("rows")
    )
    aggs = [
        F.min(F.when(reaches_pct(F.col("_position"), p), F.col(value_col))).alias(name)
        for name, p in percents.items()
    ]
    return (
        count_by(
            lookup_join(sliced_df, target_slices, slice_keys),
            [*target_slices.columns, value_col],
        )
        .withColumn(
            "_position", rows_below + _running_sum("rows", slice_keys, [value_col])
        )
        .groupBy(*groups)
        .agg(*aggs)
    )


def top_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], size: int
) -> DataFrame:
    """Return the first ``size`` rows of each group, with the row number in ``position``.

    Spark limits each input partition to ``size`` rows per group before the shuffle, for sizes
    up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    position = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= size)


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based global row number by ``order``. Ties are broken arbitrarily.

    Rows are range-partitioned, sorted and materialized with their index in the partition, then offset by the size
    of the preceding partitions. Only the partition sizes, one row per shuffle partition, go through a single task.
    """
    local_index = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), output_col: local_index}
        ),
        "numbered",
    )
    offset = _running_sum("rows", [], ["_range"]) - F.col("rows")
    offsets_df = count_by(sorted_df, ["_range"]).select(
        "_range", offset.alias("_start")
    )
    row_number = F.col("_start") + F.col(output_col) + 1
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, row_number.alias(output_col)
    )


def with_group_row_index(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 0-based row index within each group by ``order``, without forcing a group into a single task.

    Group keys must not be null. Ties are broken arbitrarily. The input partition ID is added to the sort
    key to spread large runs of ties across several range partitions.
    """
    numbered_df = with_row_number(
        df.withColumn("_origin", F.spark_partition_id()),
        [*groups, *order, "_origin"],
        output_col,
    )
    offsets_df = numbered_df.groupBy(*groups).agg(F.min(output_col).alias("_first"))
    return lookup_join(numbered_df, offsets_df, groups).select(
        *df.columns, (F.col(output_col) - F.col("_first")).alias(output_col)
    )
