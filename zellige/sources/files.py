"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat `path` literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def is_partially_written(spark: SparkSession, directory: str) -> bool:
    """Return whether a Spark write to `directory` has started but none has completed."""
    return exists(spark, f"{directory}/_temporary") and not is_write_complete(
        spark, directory
    )


def list_numeric_suffixes(
    spark: SparkSession, directory: str, prefix: str
) -> list[int]:
    """Return the sorted suffixes of `<prefix><n>` entries directly under `directory`, or [] if it does not exist."""
    file_system, pattern = resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{prefix}[0-9]*"
    )
    names = (
        status.getPath().getName() for status in file_system.globStatus(pattern) or ()
    )
    return sorted(int(name.removeprefix(prefix)) for name in names)


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within its file system, failing if `new_path` already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not file_system.rename(
        hadoop_path, resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def has_all_columns(df: DataFrame) -> bool:
    """Return whether a Parquet scan's first file, if any, has all its columns. Reads one footer without a Spark job."""
    spark = df.sparkSession
    uris = df._jdf.inputFiles()
    if not len(uris):
        return True
    jvm = spark._jvm
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uris[0]))
    hadoop_conf = spark._jsc.hadoopConfiguration()
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, hadoop_conf)
    options = jvm.org.apache.parquet.HadoopReadOptions.builder(hadoop_conf).build()
    with closing(parquet.ParquetFileReader(input_file, options)) as reader:
        return all(map(reader.getFileMetaData().getSchema().containsField, df.columns))
