"""Directory listing helpers for any Hadoop-compatible file system. None of them modifies files."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def contains(spark: SparkSession, parent: str, child: str) -> bool:
    """Return whether the path ``child`` equals ``parent`` or is nested under it."""

    def qualify_path(path: str) -> str:
        file_system, hadoop_path = _resolve_path(spark, path)
        return file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify_path(child).startswith(qualify_path(parent))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partitions directly under ``path``; empty if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]
    return [
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    ]


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, including empty files, without collecting to Python."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("path")


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker that ``overwrite_writer`` writes on completion."""
    return exists(spark, f"{path}/_SUCCESS")


def list_committed_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the committed ``column=value`` partitions."""
    return [
        value
        for value in partition_values(spark, path, column)
        if is_committed(spark, f"{path}/{column}={value}")
    ]


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites its entire target and writes ``_SUCCESS``, regardless of session settings."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
