"""Streaming jobs run to completion over an input table: each reads the table as a file
stream with a declared schema, runs with ``availableNow`` and returns its output table.
A deployment passes a live source and a processing-time trigger instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.logs import is_incident
from rillflow.operators.tables import latest_per_key
from rillflow.plans import ingest
from rillflow.plans import logs as log_plans
from rillflow.plans import words as word_plans
from rillflow.plans.reports import WEB_STAT_KEYS
from rillflow.session import run_dir
from rillflow.sources import delimited
from rillflow.sources.delimited import LINE_SCHEMA
from rillflow.sources.tables import read_table, table_path, table_stream
from rillflow.sources.topic import TOPIC_SCHEMA, topic_file_stream
from rillflow.streaming import jobs
from rillflow.streaming.sinks import BatchTable


def _run(spark: SparkSession, name: str) -> jobs.StreamRun:
    root = run_dir(spark, name)
    return jobs.StreamRun(checkpoint=f"{root}/_checkpoint", output=f"{root}/table")


def land_log_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log topic landed as raw Parquet records, exactly as delivered (copies
    included): a stream with a declared schema into a file sink whose log commits each
    micro-batch once, so a restart neither loses nor repeats a batch."""
    run = _run(spark, "log_topic")
    records = topic_file_stream(spark, table_path(data_dir, "log_records"))
    query = (
        records.writeStream.format("parquet")
        .option("path", run.output)
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
        .queryName("land_log_topic")
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(TOPIC_SCHEMA).parquet(run.output)


def load_web_stat_stream(lines: DataFrame, table: BatchTable, run: jobs.StreamRun) -> BatchTable:
    """Load a stream of CSV lines (``seq``, ``file_name``, ``line``) into the web-usage
    ``table``; returns the table of rejects.

    A batch adds only its own rows: the stored table is never rewritten for it, and the
    latest line per key is found when the table is read. A restart resumes from the
    checkpoint, so files already loaded are not read again."""
    rejects = BatchTable(f"{run.output}/rejects", ingest.WEB_STAT_REJECT_SCHEMA)

    def add(batch: DataFrame, batch_id: int) -> None:
        valid, rejected = ingest.checked_web_stat(delimited.in_file_order(batch))
        rejects.add(rejected, batch_id)
        table.add(latest_per_key(valid, list(WEB_STAT_KEYS), "seq"), batch_id)

    run.start(lines, add, "web_stat_load")
    return rejects


def web_stat_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming CSV lines, read as a stream, validated and upserted into the stored
    web-usage table; returns the table."""
    run = _run(spark, "web_stat_load")
    table = ingest.web_stat_table(f"{run.output}/web_stat", read_table(spark, data_dir, "web_stat"))
    load_web_stat_stream(table_stream(spark, data_dir, "web_stat_csv", LINE_SCHEMA), table, run)
    return table.current(spark).drop("seq")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence topic as a stream, split into words, running count per word."""
    records = topic_file_stream(spark, table_path(data_dir, "sentence_records"))
    return jobs.word_count_stream(records, _run(spark, "word_count_job")).current(spark)


def stream_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming counter emitting the word's updated count on every occurrence."""
    records = topic_file_stream(spark, table_path(data_dir, "sentence_records"))
    return jobs.running_count_stream(records, _run(spark, "stream_running_counts")).current(spark)


def windowed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming word counts per ten-minute window of arrival time."""
    records = topic_file_stream(spark, table_path(data_dir, "sentence_records"))
    return jobs.windowed_word_count_stream(records, _run(spark, "windowed_word_counts")).current(spark)


def log_incident_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log topic as a stream into the incident table, the outgoing feed and a folder of
    rejects; returns the table."""
    records = topic_file_stream(spark, table_path(data_dir, "log_records"))
    tables = jobs.log_incident_stream(records, _run(spark, "log_incidents"))
    return tables.incidents.current(spark).drop("latest")


def archive_account(archive: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per ``day``: ``records``, of these ``parsed`` and ``rejected``, and the ``incidents`` among the parsed."""
    parsed = archive.select("day", F.lit(1).alias("parsed"), is_incident(F.col("message_type")).cast("int").alias("incident"))
    rejected = quarantine.select("day", F.lit(0).alias("parsed"), F.lit(0).alias("incident"))
    return parsed.unionByName(rejected).groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("parsed").alias("parsed"),
        F.sum(1 - F.col("parsed")).alias("rejected"),
        F.sum("incident").alias("incidents"),
    )


def log_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log topic as a stream into an archive of parsed records and a quarantine, both
    divided by day; returns the daily account of all records from the two tables."""
    records = topic_file_stream(spark, table_path(data_dir, "log_records"))
    return archive_account(*(table.current(spark) for table in jobs.log_archive_stream(records, _run(spark, "log_archive"))))


def hourly_incident_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming incidents per level in one-hour event-time windows."""
    records = topic_file_stream(spark, table_path(data_dir, "log_records"))
    return jobs.hourly_incident_stream(records, _run(spark, "hourly_incident_windows")).current(spark)


# Expected-result SQL (DuckDB dialect) stating the final result of each streaming job over the
# whole topic table: a stream that has consumed every record equals this batch result.

LAND_LOG_TOPIC_SQL = """
SELECT topic, partition, "offset", key, value, ts FROM log_records
"""

LOG_INCIDENT_JOB_SQL = log_plans.INCIDENT_SUMMARY_SQL

LOG_ARCHIVE_JOB_SQL = """
WITH r AS (
  SELECT DISTINCT topic, partition, "offset", ts, list_filter(string_split(value, chr(9)), lambda x: x <> '') AS pieces FROM log_records
)
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS records,
       count(*) FILTER (len(pieces) >= 5)::BIGINT AS parsed,
       count(*) FILTER (coalesce(len(pieces), 0) < 5)::BIGINT AS rejected,
       count(*) FILTER (len(pieces) >= 5 AND pieces[4] IN ('WARN', 'ERROR'))::BIGINT AS incidents
FROM r GROUP BY ALL
"""

HOURLY_INCIDENT_WINDOWS_SQL = log_plans._LOG_PIECES_SQL + """
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       message_type AS type, count(*)::BIGINT AS incidents
FROM parsed WHERE is_incident AND event_time IS NOT NULL GROUP BY ALL
"""

WORD_COUNT_JOB_SQL = word_plans.WORD_COUNTS_SQL

STREAM_RUNNING_COUNTS_SQL = word_plans._SENTENCE_WORDS_SQL + """,
wc AS (SELECT word, count(*) AS n FROM occ GROUP BY word)
SELECT word, unnest(range(1, n + 1))::BIGINT AS count FROM wc
"""

WINDOWED_WORD_COUNTS_SQL = word_plans._SENTENCE_WORDS_SQL + """
SELECT time_bucket(INTERVAL 10 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 10 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 10 MINUTE AS window_end,
       word, count(*)::BIGINT AS count
FROM occ GROUP BY ALL
"""

WEB_STAT_LOAD_JOB_SQL = ingest._WEB_STAT_LINES_SQL + """,
latest AS (
  SELECT host, domain, feature, date, core, db, active_visitor FROM c WHERE NOT blank AND reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY host, domain, feature, date ORDER BY seq DESC) = 1
),
stored AS (SELECT DISTINCT host, domain, feature, date, core, db, active_visitor FROM web_stat)
SELECT * FROM latest
UNION ALL
SELECT s.* FROM stored s ANTI JOIN latest l USING (host, domain, feature, date)
"""
