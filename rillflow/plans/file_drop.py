"""Load of dropped files: multi-line JSON user files and tab-separated key/value files.

Files lie in folders named ``file_number=N`` below one folder per format. Later files
replace the records of earlier ones, whatever order they are read in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.parsing import empty_as_null
from rillflow.operators.tables import KeyedTable, split_null_keys
from rillflow.sources.json_docs import parse_documents, user_rows
from rillflow.sources.key_value import split_key_value

FILE_SCHEMA = "value string, file_number bigint"
USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("file_number", T.LongType()),
    ]
)
KEY_VALUE_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType()), T.StructField("file_number", T.LongType())]
)


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per JSON file: its whole text as ``value``, and ``file_number``."""
    return spark.read.schema(FILE_SCHEMA).text(path, wholetext=True)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``value``, ``file_number`` and ``position`` of each line. Large files are read in
    splits: a line's position is where its split begins, then its place in the split."""
    lines = spark.read.schema(FILE_SCHEMA).option("lineSep", "\n").text(path)
    place = F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("line"))
    return lines.select("value", "file_number", place.alias("position"))


def load_records(records: DataFrame, table: KeyedTable, rejects_path: str) -> DataFrame:
    """Write records without a key to ``rejects_path`` and the last record of each other key,
    by ``file_number`` and ``position``, to ``table``. Returns ``file_number``, ``records``,
    ``rejected`` and ``stored`` of each file with records."""
    keyed, rejects = split_null_keys(records, table.keys)
    rejects.drop("position").write.parquet(rejects_path)
    stored = table.create().upsert(keyed.withColumn("_seq", F.struct("file_number", "position")), "_seq")
    counts = records.groupBy("file_number").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col(table.keys[0]).isNull()).alias("rejected")
    )
    kept = stored.groupBy("file_number").agg(F.count(F.lit(1)).alias("stored"))
    return counts.join(kept, "file_number", "left")


def load_file_drop(spark: SparkSession, json_path: str, tsv_path: str, output: str, rejects: str) -> DataFrame:
    """Load both folders into the keyed tables ``users`` and ``key_values`` below ``output``
    and report on each file: ``format``, ``file_number``, ``readable``, ``records``,
    ``rejected`` and ``stored`` (keys whose record in the table is from this file).

    A JSON file that is not one valid document with a ``users`` array is unreadable and has
    no records. Records without a key, and unreadable files, are set aside below
    ``rejects``, a new folder for each run. Loading the same files again leaves both tables
    as they are.
    """
    files = parse_documents(read_json_files(spark, json_path), "value")
    files.where("_status <> 'ok'").select("file_number", F.col("_status").alias("reason"), "value").write.parquet(f"{rejects}/files")
    users = user_rows(read_json_files(spark, json_path), "value", keep=("file_number",)).withColumnRenamed("pos", "position")
    lines = split_key_value(read_numbered_lines(spark, tsv_path), "value", keep=("file_number", "position"))
    lines = lines.withColumn("key", empty_as_null(F.col("key")))

    user_counts = load_records(users, KeyedTable(spark, f"{output}/users", USER_SCHEMA, ["id"]), f"{rejects}/users")
    line_counts = load_records(lines, KeyedTable(spark, f"{output}/key_values", KEY_VALUE_SCHEMA, ["key"]), f"{rejects}/key_values")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "rejected", "stored")]
    readable = files.select("file_number", (F.col("_status") == "ok").alias("readable"))
    json_report = readable.join(user_counts, "file_number", "left").select(F.lit("json").alias("format"), "file_number", "readable", *numbers)
    tsv_report = line_counts.select(F.lit("tsv").alias("format"), "file_number", F.lit(True).alias("readable"), *numbers)
    return json_report.unionByName(tsv_report)
