"""Topic records: ``topic, partition, offset, key, value, ts``.

A live job subscribes to a broker through Spark's Kafka source; offline and in tests
the same columns come from a folder of Parquet files, read as a batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.sources.tables import stream_location

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

RECORD_ID = ("topic", "partition", "offset")


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str, options: dict | None = None) -> DataFrame:
    """Subscribe to ``topic`` on a broker; key and value arrive as strings.

    Needs the Kafka connector on the class path.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def topic_file_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Topic records from Parquet files under ``path`` as a stream with a declared schema."""
    folder, name = stream_location(spark, path)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def topic_batch(spark: SparkSession, path: str) -> DataFrame:
    """Topic records from Parquet as a bounded DataFrame with the declared schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)
