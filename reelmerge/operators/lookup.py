"""Many-to-one joins structured so that adaptive query execution (AQE) can split skewed partitions.

Spark splits a skewed join only if both sides come straight from a shuffle, and no later operator
relies on the join's partitioning. Joining rows to their own aggregate meets neither condition: the
aggregate is already partitioned by the join keys, and the next step often groups by them again.
Adding a hash of the keys as an extra join column forces a separate shuffle for the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.operators.frames import create_local_df

ROWS_PER_PART = 10_000
# Limits the size of the hot-key broadcast. Less frequent keys stay unsalted, which does not affect the result.
MAX_SPLIT_KEYS = 10_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key. Join key types must match on both sides.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Null keys never match.
    """
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    mistyped_keys = [key for key in join_keys if row_types[key] != lookup_types[key]]
    if mistyped_keys:
        raise TypeError(
            f"the two sides differ in the type of {', '.join(mistyped_keys)}"
        )
    key_hash = F.xxhash64(*join_keys).alias("_key_hash")
    return (
        rows.select(key_hash, "*")
        .join(lookup.select(key_hash, "*"), ["_key_hash", *join_keys], how)
        .drop("_key_hash")
    )


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], counts: DataFrame
) -> DataFrame:
    """Inner join ``rows`` to a ``lookup`` table with one row per key, salting the hot keys.

    Salting spreads hot keys over several tasks well below the AQE skew threshold. ``counts`` holds each
    key's row count in its ``rows`` column; approximate counts are fine, as they do not affect the result.
    The ``rows`` DataFrame must be materialized so that a retried task assigns the same salts.
    """
    hot_keys = (
        counts.filter(F.col("rows") > ROWS_PER_PART)
        .orderBy(F.desc("rows"))
        .limit(MAX_SPLIT_KEYS)
    )
    hot_keys = hot_keys.select(
        *join_keys, F.ceil(F.col("rows") / ROWS_PER_PART).alias("_parts")
    )
    hot_key_rows = hot_keys.collect()
    if not hot_key_rows:
        return rows.join(lookup, list(join_keys))
    salt_counts = F.broadcast(
        create_local_df(rows.sparkSession, hot_key_rows, hot_keys.schema)
    )
    num_salts = F.coalesce("_parts", F.lit(1))
    row_salt = F.monotonically_increasing_id() % num_salts
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_rows = rows.join(salt_counts, list(join_keys), "left").select(
        row_salt.alias("_part"), *rows.columns
    )
    replicated_lookup = lookup.join(salt_counts, list(join_keys), "left").select(
        all_salts.alias("_part"), *lookup.columns
    )
    return salted_rows.join(replicated_lookup, ["_part", *join_keys]).drop("_part")
