"""File listing and marker file utilities for any Hadoop-compatible file system (HDFS, S3, local, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern, relative to ``folder``."""
    fs, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in fs.globStatus(path) or ())
    return sorted("/".join(location.split("/")[-depth:]) for location in matches)


def list_data_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Recursively list the ``path``, ``length`` and ``modificationTime`` of data files without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(folders))
        .drop("content")
    )


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of a file or directory, or 0 if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(path) or ()
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def parquet_columns(spark: SparkSession, location: str) -> list[str]:
    """Read the column names from a Parquet footer. Unlike schema inference, this does not trigger a Spark job."""
    fs, path = _resolve_hadoop_path(spark, location)
    footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        fs.getConf(), path
    )
    schema = footer.getFileMetaData().getSchema()
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def put_marker(spark: SparkSession, location: str) -> None:
    """Create a marker file. It is empty, so it can never be partially written."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.createNewFile(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> str:
    """Write a small new file and return its fully qualified path."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    return fs.makeQualified(path).toString()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
