"""Validate the schema of every Parquet file in a table. Runs on executors, on any Hadoop-compatible file system."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelmerge.operators.contract import ContractError, enforce_contract
from reelmerge.operators.frames import union_all
from reelmerge.schemas import DOUBLE, INT, LONG, STRING

# One SQL literal per type, extreme enough to fall outside the Parquet min/max statistics of typical data.
SENTINEL_VALUES = {
    STRING: "'\U0010fffd'",
    INT: "-2147483641",
    LONG: "-9223372036854775801L",
    DOUBLE: "-1.7E308D",
}


def validate_file_schemas(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> None:
    """Validate that all files under ``paths`` have the columns in ``schema``, without opening any on the driver.

    Schema merging detects type mismatches, but neither merging nor reading reveals a column that is
    missing from only some files. To detect that, each column gets a sentinel default, which Spark
    fills in for files that lack the column, and the data is filtered for sentinels. Valid files are
    skipped based on their footer statistics. A file with no rows has no data to lose, so it may omit
    a column that other files have.

    Raises:
        ContractError: if columns are missing or have the wrong type. The message lists them.
    """
    try:
        merged = spark.read.parquet(*paths, mergeSchema=True)
    except (AnalysisException, Py4JJavaError) as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        schemas = dict.fromkeys(
            line.strip(' ".')
            for line in str(error).splitlines()
            if line.startswith('"STRUCT<')
        )
        raise ContractError(
            f"the files differ in the type of a column: {' against '.join(schemas)}"
        ) from error
    enforce_contract(merged, schema)

    fields = [
        StructField(
            f.name, f.dataType, metadata={"EXISTS_DEFAULT": SENTINEL_VALUES[f.dataType]}
        )
        for f in schema
    ]
    sentinel_counts = _count_sentinels(
        spark.read.schema(StructType(fields)).parquet(*paths)
    )
    # Real data can equal a sentinel, so subtract the matches that also occur without the defaults.
    if sentinel_counts and (
        missing_counts := sentinel_counts
        - _count_sentinels(merged.select(*schema.names))
    ):
        raise ContractError(
            "; ".join(
                f"{name} is missing in files with {n} rows"
                for name, n in missing_counts.items()
            )
        )


def _count_sentinels(df: DataFrame) -> Counter:
    def find_sentinels(fields: list[StructField]) -> DataFrame:
        predicates = {
            field.name: F.col(field.name) == F.expr(SENTINEL_VALUES[field.dataType])
            for field in fields
        }
        names = F.array_compact(
            F.array(
                *[F.when(is_sentinel, name) for name, is_sentinel in predicates.items()]
            )
        )
        return df.filter(reduce(or_, predicates.values())).select(
            F.explode(names).alias("name")
        )

    # A column containing NaN has no statistics. Scan doubles separately to preserve data skipping for the rest.
    groups = [
        [field for field in df.schema if (field.dataType == DOUBLE) == is_double]
        for is_double in (True, False)
    ]
    return Counter(
        dict(
            union_all(find_sentinels(fields) for fields in groups if fields)
            .groupBy("name")
            .count()
            .collect()
        )
    )
