"""Fixed-size stratified sampling that scales to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.operators.ranking import top_per_group
from reelmerge.workspace import materialize

_SIGN_BIT = -(1 << 63)


def bottom_k_per_group(
    rows: DataFrame, groups: Sequence[str], size: int, max_groups: int
) -> DataFrame:
    """Return the ``size`` rows per group with the lowest ``draw`` (a 64-bit hash), ranked from 1 in ``position``.

    To avoid sorting a whole group in one task, hashes are first counted in histogram bands that double
    in width from the lowest hash up. Only the bands needed to fill the sample are ranked, which is at
    most about twice ``size`` rows. Rows with a null in ``groups`` are dropped. One cutoff band per
    group is broadcast, so more than ``max_groups`` groups raises ``ValueError``.
    """
    rows = materialize(rows.dropna(subset=list(groups)), "draws")
    band = F.floor(
        F.log2(F.shiftrightunsigned(F.col("draw").bitwiseXOR(_SIGN_BIT), 2) + 1)
    )
    counts = rows.groupBy(*groups, band.alias("_band")).agg(F.count("*").alias("_rows"))
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*groups).orderBy("_band")
    ) - F.col("_rows")
    needed_bands = counts.withColumn("_before", preceding_count).filter(
        F.col("_before") < size
    )
    cutoffs = (
        needed_bands.groupBy(*groups)
        .agg(F.max("_band").alias("_band"))
        .limit(max_groups + 1)
        .toArrow()
    )
    if len(cutoffs) > max_groups:
        raise ValueError(
            f"there are more than {max_groups} values of {', '.join(groups)}"
        )
    candidates = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(cutoffs)), list(groups)
    )
    return top_per_group(
        candidates.filter(band <= F.col("_band")).drop("_band"), groups, ["draw"], size
    )
