"""Helpers for building row keys and attaching result columns, regardless of input ids or extra columns."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"


def row_key(*extra_cols: str) -> Column:
    """Build a non-null key from ``doc_id`` and a hash of ``text`` and ``extra_cols``. Only duplicates share a key."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text", *extra_cols).alias("content"),
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any column with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def left_join_columns(
    df: DataFrame, key: Column, lookup: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join ``columns`` from ``lookup``, which must be unique on ``key``. Unmatched rows get nulls.

    Both sides of the join read directly from a shuffle, so adaptive query execution can split a skewed key.
    """
    join_key = temp_column_name()
    match_col = temp_column_name()
    lookup = lookup.select(
        F.struct("key").alias(join_key), F.struct(*columns).alias(match_col)
    )
    joined = df.withColumn(join_key, F.struct(key.alias("key"))).join(
        lookup, join_key, "left"
    )
    return with_struct_fields(joined, F.col(match_col)).drop(join_key, match_col)
