"""Delimited text read by position into typed columns.

Lines are split without quoting; a field that does not read as its declared type
becomes null rather than failing the load, and empty fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.parsing import empty_as_null, strict_date, strict_integer, strict_timestamp_ntz

# Column order of a web-usage CSV line, which is the column order of the table.
WEB_STAT_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("core", T.LongType()),
        T.StructField("db", T.LongType()),
        T.StructField("active_visitor", T.IntegerType()),
    ]
)
WEB_STAT_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Bulk-load lines: five tab-separated fields a to e.
BULK_SCHEMA = T.StructType(
    [
        T.StructField("a", T.StringType()),
        T.StructField("b", T.StringType()),
        T.StructField("c", T.IntegerType()),
        T.StructField("d", T.StringType()),
        T.StructField("e", T.TimestampNTZType()),
    ]
)
DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Daily price bars as delivered in headerless CSV files.
QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DecimalType(12, 2)),
        T.StructField("high", T.DecimalType(12, 2)),
        T.StructField("low", T.DecimalType(12, 2)),
        T.StructField("close", T.DecimalType(12, 2)),
        T.StructField("volume", T.LongType()),
        T.StructField("adj_close", T.DecimalType(12, 2)),
    ]
)


LINE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("file_name", T.StringType()), T.StructField("line", T.StringType())]
)


#: Where a line of a file stands: files by time and name, then parts of a file, then lines.
FILE_ORDER = "struct<time:bigint,file_name:string,part:bigint,line:bigint>"


def csv_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files arriving under ``path`` as a stream of ``seq, file_name, line``.

    A large file is read by several tasks, each from its own place. ``seq`` holds the file's
    modification time, its name and the place; a stream can't number the lines, so each of
    its batches goes through :func:`in_file_order`."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    place = F.struct(
        F.unix_micros(F.col("_metadata.file_modification_time")).alias("time"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part"),
        F.lit(0).cast("long").alias("line"),
    )
    line = F.regexp_replace("value", "\r$", "").alias("line")
    return reader.load(path).select(place.alias("seq"), F.col("_metadata.file_name").alias("file_name"), line)


def in_file_order(lines: DataFrame) -> DataFrame:
    """A batch of :func:`csv_file_stream` with the lines of each part numbered, straight after
    reading, while they are in order. Lines with a ``seq`` of another kind stay as they are."""
    if not isinstance(lines.schema["seq"].dataType, T.StructType):
        return lines
    return lines.withColumn("seq", F.col("seq").withField("line", F.monotonically_increasing_id()))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``file_name, line`` rows."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def _field(fields: Column, i: int) -> Column:
    return empty_as_null(F.get(fields, i))


def web_stat_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_fields`` (the comma-separated fields), ``_blank`` and the typed columns of
    ``web_stat``: text kept exactly, empty fields null, ``date`` a real zone-free
    ``yyyy-MM-dd HH:mm:ss`` time, integers only as an optional minus and ASCII digits."""
    fields = F.split(F.col(line_col), ",", -1)
    return lines.withColumn("_fields", fields).withColumn("_blank", F.col(line_col) == "").select(
        "*",
        _field(F.col("_fields"), 0).alias("host"),
        _field(F.col("_fields"), 1).alias("domain"),
        _field(F.col("_fields"), 2).alias("feature"),
        strict_timestamp_ntz(F.get(F.col("_fields"), 3), WEB_STAT_DATE_FORMAT).alias("date"),
        strict_integer(F.get(F.col("_fields"), 4), "bigint").alias("core"),
        strict_integer(F.get(F.col("_fields"), 5), "bigint").alias("db"),
        strict_integer(F.get(F.col("_fields"), 6), "int").alias("active_visitor"),
    )


def web_stat_reject_reason(max_host_chars: int = 2) -> Column:
    """First broken rule of a non-blank line: seven fields, non-null key parts, and a
    host of at most ``max_host_chars`` characters. Integer fields never reject."""
    return (
        F.when(F.size("_fields") != 7, F.lit("field_count"))
        .when(F.col("host").isNull(), F.lit("null_host"))
        .when(F.col("domain").isNull(), F.lit("null_domain"))
        .when(F.col("feature").isNull(), F.lit("null_feature"))
        .when(F.col("date").isNull(), F.lit("null_date"))
        .when(F.length("host") > max_host_chars, F.lit("host_too_long"))
    )


def load_web_stat_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq", "file_name")) -> DataFrame:
    """Typed web-usage rows by position, one per non-blank line with exactly seven fields."""
    typed = web_stat_fields(lines, line_col)
    return typed.where(~F.col("_blank") & (F.size("_fields") == 7)).select(*keep, *WEB_STAT_SCHEMA.fieldNames())


def typed_bulk_fields(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Tab-separated lines by position into ``a, b, c, d, e``: every tab splits, empty
    fields and missing fields are null, extra fields are ignored; ``b`` stays text;
    ``c`` a 32-bit integer; ``e`` a real date (midnight) or ``yyyy-MM-ddTHH:mm:ss``."""
    f = F.split(F.col(line_col), "\t", -1)
    e = F.get(f, 4)
    e_time = F.when(
        e.rlike(DATE_ONLY), strict_date(e).cast("timestamp_ntz")
    ).otherwise(strict_timestamp_ntz(e, "yyyy-MM-dd'T'HH:mm:ss"))
    return lines.select(
        *keep,
        _field(f, 0).alias("a"),
        _field(f, 1).alias("b"),
        strict_integer(F.get(f, 2), "int").alias("c"),
        _field(f, 3).alias("d"),
        e_time.alias("e"),
    )


def read_quotes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless quote CSV files with the declared schema (no inference); empty fields are null."""
    return spark.read.schema(QUOTES_SCHEMA).option("header", "false").option("mode", "PERMISSIVE").csv(path)


def read_quotes_csv_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same files picked up as they arrive."""
    reader = spark.readStream.schema(QUOTES_SCHEMA).option("header", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path)
