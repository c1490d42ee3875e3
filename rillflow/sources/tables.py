"""Stored Parquet tables, one folder or file per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All columns of all current rows of table ``name`` below ``data_dir``.

    Parquet keeps the scan lazy: later filters and projections reach the reader as
    pushed filters and a pruned read schema.
    """
    return spark.read.parquet(table_path(data_dir, name))


def table_scan(spark: SparkSession, data_dir: str, name: str, view: str | None = None) -> DataFrame:
    """Read a table and expose it to ``spark.sql`` as a temporary view."""
    df = read_table(spark, data_dir, name)
    df.createOrReplaceTempView(view or name)
    return df


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Where a file stream over ``path`` must look: a folder of part files is read as it
    is, while a single Parquet file becomes its folder plus a file-name filter."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target) and fs.getFileStatus(target).isDirectory():
        return path.rstrip("/"), None
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder, name


def table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` read as a stream with a declared schema: Parquet files added to it
    later are picked up by the running query."""
    folder, file_name = stream_location(spark, table_path(data_dir, name))
    reader = spark.readStream.schema(schema)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
