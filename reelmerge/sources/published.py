"""Read and write the published film table, stored as Parquet partitioned by release year."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmerge.operators.contract import enforce_contract
from reelmerge.operators.frames import create_local_df
from reelmerge.schemas import FILMS_SCHEMA, STRING, schema_of
from reelmerge.sources import folders
from reelmerge.sources.layouts import validate_file_schemas
from reelmerge.workspace import new_folder

# Records the staging path of an in-progress rewrite. Table readers ignore this directory.
_PENDING_PATH = "_pending/rewrite"
_PENDING = schema_of(staged_at=STRING)


def cluster_by_year(films: DataFrame) -> DataFrame:
    """Rebalance rows by year so that each year partition is written as one file.

    Unlike ``repartition("year")``, rebalancing lets adaptive query execution split an oversized
    partition across several tasks, each of which writes its own file.
    """
    return films.hint("rebalance", "year")


def write_table(films: DataFrame, path: str) -> None:
    """Overwrite the entire table, dropping year partitions that are not in ``films``."""
    folders.overwrite_writer(
        cluster_by_year(enforce_contract(films, FILMS_SCHEMA))
    ).partitionBy("year").parquet(path)


def replace_years(films: DataFrame, path: str) -> None:
    """Overwrite the year partitions present in ``films``, leaving all other partitions untouched."""
    writer = cluster_by_year(enforce_contract(films, FILMS_SCHEMA)).write.mode(
        "overwrite"
    )
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)


def rewrite_years(films: DataFrame, path: str) -> None:
    """Safely overwrite year partitions with rows derived from those same partitions.

    Spark deletes the old partition directory before moving the new one in, so a failure between the
    two steps would lose the source data. The rows are therefore staged in the shared directory first,
    so that ``resume_rewrite`` can retry the overwrite.
    """
    staging_path = new_folder(films.sparkSession, "rewritten-years")
    enforce_contract(films, FILMS_SCHEMA).write.parquet(staging_path)
    _set_pending(films.sparkSession, path, [(staging_path,)])
    resume_rewrite(films.sparkSession, path)


def resume_rewrite(spark: SparkSession, path: str) -> None:
    """Complete an interrupted ``rewrite_years``, if there is one."""
    pending = f"{path}/{_PENDING_PATH}"
    rewrite = (
        spark.read.schema(_PENDING).parquet(pending).first()
        if folders.is_committed(spark, pending)
        else None
    )
    if rewrite:
        replace_years(spark.read.schema(FILMS_SCHEMA).parquet(rewrite.staged_at), path)
        _set_pending(spark, path, [])


def _set_pending(spark: SparkSession, path: str, rows: list[tuple[str]]) -> None:
    folders.overwrite_writer(
        create_local_df(spark, rows, _PENDING).coalesce(1)
    ).parquet(f"{path}/{_PENDING_PATH}")


def clear_years(spark: SparkSession, path: str, years: Iterable[int]) -> None:
    """Drop the given year partitions by overwriting them with no rows, which removes their directories."""
    view = f"published_{uuid.uuid4().hex}"
    empty_df = create_local_df(spark, [], FILMS_SCHEMA).drop("year")
    for year in years:
        table = (
            spark.read.schema(FILMS_SCHEMA)
            .option("partitionOverwriteMode", "static")
            .parquet(path)
        )
        table.createTempView(view)
        try:
            spark.sql(
                f"INSERT OVERWRITE {view} PARTITION (year = {int(year)}) SELECT * FROM {{rows}}",
                rows=empty_df,
            )
        finally:
            spark.catalog.dropTempView(view)


def list_stored_years(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(year) for year in folders.partition_values(spark, path, "year"))


def read_table(
    spark: SparkSession,
    path: str,
    years: Iterable[int] | None = None,
    check: bool = True,
) -> DataFrame:
    """Read the published films in declared column order. With ``years``, only those partitions' files are listed.

    With ``check``, executors validate every file's schema first. Callers that just wrote or read the files can skip it.

    Raises:
        FileNotFoundError: if no table has been published at ``path``. An empty table is not an error.
        ContractError: if any file in the selected partitions does not match the declared schema.
    """
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"no table is published at {path}")
    stored_years = list_stored_years(spark, path)
    if years is not None:
        requested_years = years if isinstance(years, range) else set(years)
        stored_years = [year for year in stored_years if year in requested_years]
    if not stored_years:
        return create_local_df(spark, [], FILMS_SCHEMA)
    paths = [f"{path}/year={year}" for year in stored_years]
    if check:
        validate_file_schemas(
            spark,
            paths,
            StructType([field for field in FILMS_SCHEMA if field.name != "year"]),
        )
    return (
        spark.read.schema(FILMS_SCHEMA)
        .option("basePath", path)
        .parquet(*paths)
        .select(*FILMS_SCHEMA.names)
    )
