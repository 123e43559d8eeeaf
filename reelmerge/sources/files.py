"""Readers for provider CSV and JSON files in an input directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmerge.schemas import FEEDS
from reelmerge.sources import folders
from reelmerge.sources.tables import Feeds


class MissingFeedError(FileNotFoundError):
    """Raised when a feed is missing from an input directory or a delivery."""

    def __init__(self, where: object, feeds: Iterable[str]):
        super().__init__(f"{where} lacks {', '.join(feeds)}")


def scan_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a CSV file or directory, matching columns by position and skipping the header.

    Short lines are padded with nulls, extra fields are dropped, and values that fail type conversion
    are null. ``options`` are passed to Spark's reader; use ``mode="FAILFAST"`` for strict parsing. The
    reader fails on lines with more than ``maxColumns`` fields (20,480 by default). Landed deliveries
    have no such limit.
    """
    return spark.read.schema(schema).options(**{"header": True, **options}).csv(path)


def scan_json(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a JSON file or directory, matching fields by name. Each file holds one array of objects.

    The files are not splittable, so a large feed should be delivered as a directory of many files.
    """
    return (
        spark.read.schema(schema).options(**{"multiLine": True, **options}).json(path)
    )


def read_provider_files(
    spark: SparkSession, input_dir: str, names: Iterable[str] = FEEDS, **options: str
) -> Feeds:
    """Read the named feeds from their fixed paths under ``input_dir``.

    Raises:
        MissingFeedError: if any requested feed is missing.
    """
    paths = {name: f"{input_dir}/{FEEDS[name].path}" for name in names}
    missing = [name for name, path in paths.items() if not folders.exists(spark, path)]
    if missing:
        raise MissingFeedError(input_dir, missing)
    readers = {"csv": scan_csv, "json": scan_json}
    return {
        name: readers[FEEDS[name].format](spark, path, FEEDS[name].schema, **options)
        for name, path in paths.items()
    }
