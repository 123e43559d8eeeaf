"""Readers for the Parquet tables in a data directory, each a file or directory named ``<name>.parquet``."""

import glob
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelmerge.schemas import FEEDS, TABLE_SCHEMAS, UPDATE_TABLES
from reelmerge.sources import folders

# Raw feeds keyed by name, each with its declared schema.
Feeds = dict[str, DataFrame]

# By default, Spark's file source skips files more than a week older than the newest one.
UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema and column order. Any column may be a partition column."""
    table = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return (
        table
        if table.columns == TABLE_SCHEMAS[name].names
        else table.select(*TABLE_SCHEMAS[name].names)
    )


def read_feeds(
    spark: SparkSession, data_dir: str, names: Iterable[str] = FEEDS
) -> Feeds:
    return {name: read_table(spark, data_dir, name) for name in names}


def read_updates(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both providers' update tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in UPDATE_TABLES}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each file once, regardless of its age on arrival."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if folders.is_file(spark, path):
        # The streaming file source requires a directory or glob, so use a glob for a single-file table.
        path = f"{glob.escape(data_dir)}/{{{name}.parquet}}"
    return reader.parquet(path)
