"""Land a day's provider files as a raw delivery, so that it can be audited, compared and replayed.

The text is stored unmodified in the ``csv_lines`` and ``audience_files`` tables of a data directory,
partitioned by delivery date and, for CSV, by feed. This enables partition pruning in downstream jobs.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmerge.operators.frames import union_tagged
from reelmerge.operators.lookup import lookup_join
from reelmerge.schemas import AUDIENCE, CSV_FEEDS
from reelmerge.sources import folders
from reelmerge.sources.tables import table_path
from reelmerge.workspace import materialize


def land_delivery(
    spark: SparkSession, input_dir: str, date: datetime.date, data_dir: str
) -> None:
    """Store the provider files under ``input_dir`` as the delivery for ``date``, overwriting any earlier attempt.

    A missing feed produces no rows, which makes the delivery incomplete. A stream that has already
    read the earlier attempt treats the rewritten files as additional input.

    Raises:
        FileNotFoundError: if ``input_dir`` does not exist. Nothing is written.
    """
    if not folders.exists(spark, input_dir):
        raise FileNotFoundError(f"there is no input folder {input_dir}")
    file_id = F.xxhash64(F.lit(date), "path").alias("file_id")
    lines = _read_csv_lines(spark, input_dir).select(
        file_id, "line_no", "feed", "line_text"
    )
    bodies = _read_file_bodies(spark, input_dir).select(file_id, "body")
    partition = f"delivery_date={date}"
    folders.overwrite_writer(lines).partitionBy("feed").parquet(
        f"{table_path(data_dir, 'csv_lines')}/{partition}"
    )
    folders.overwrite_writer(bodies).parquet(
        f"{table_path(data_dir, 'audience_files')}/{partition}"
    )


def _read_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read a file or directory and add each row's source file as ``path``. A missing path yields no rows."""
    paths = [path] if folders.exists(spark, path) else []
    return (
        spark.read.format(file_format)
        .load(paths)
        .withColumn("path", F.input_file_name())
    )


def _read_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the CSV feeds as text with per-file line numbers, even if a file spans multiple input splits.

    Lines get consecutive IDs within a split, which are then offset by the line count of earlier splits.
    """
    id_cols = {
        "split": F.input_file_block_start(),
        "id": F.monotonically_increasing_id(),
    }
    feeds = {
        name: _read_files(spark, f"{input_dir}/{feed.path}", "text")
        for name, feed in CSV_FEEDS.items()
    }
    # Materialize because splits depend on cluster size, so re-reading the files could produce different IDs.
    lines = materialize(
        union_tagged(
            {name: df.withColumns(id_cols) for name, df in feeds.items()}, "feed"
        ),
        "lines",
    )
    split_key = ["path", "split"]
    splits = lines.groupBy(*split_key).agg(
        F.count("*").alias("lines"), F.max("id").alias("last_id")
    )
    running_count = F.sum("lines").over(Window.partitionBy("path").orderBy("split"))
    # Materializing provides size statistics, so Spark can broadcast the offsets if they fit and not shuffle the text.
    offsets = materialize(
        splits.select(*split_key, (running_count - F.col("last_id")).alias("shift")),
        "line-numbers",
    )
    return lookup_join(lines, offsets, split_key).select(
        "path",
        "feed",
        (F.col("id") + F.col("shift")).cast("int").alias("line_no"),
        F.col("value").alias("line_text"),
    )


def _read_file_bodies(spark: SparkSession, input_dir: str) -> DataFrame:
    files = _read_files(spark, f"{input_dir}/{AUDIENCE.path}", "binaryFile")
    # Spark returns no row for a zero-byte file. Add those files back, since audits need to see them.
    empty = (
        folders.list_input_files(files)
        .join(files.select("path"), "path", "anti")
        .withColumn("body", F.lit(""))
    )
    return files.select("path", F.col("content").cast("string").alias("body")).union(
        empty
    )
