"""Streaming jobs over topic records.

Each job takes a streaming DataFrame of topic records and the folders of a run. One query
reads the topic once: it drops what earlier batches have seen, and each batch adds its share
to the job's tables (see :mod:`rillflow.streaming.sinks`). Totals are combined from these
shares when read, so a stream holds no state per word, address or record, and every record
counts however late it comes. Runs are bounded with ``trigger(availableNow=True)`` here; a
live deployment passes a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions.text import words
from rillflow.functions.time import utc_date
from rillflow.operators import logs
from rillflow.streaming.running_counts import count_ranges, numbered
from rillflow.streaming.sinks import BatchTable, SeenRecords

WORD_COUNT_SCHEMA = "word string, count bigint"
INCIDENT_SCHEMA = "ip_address string, type string, details string, total bigint, latest struct<ts:timestamp,partition:int,offset:bigint>"
FEED_SCHEMA = "partition int, offset bigint, topic string, key string, value string"
REJECT_SCHEMA = "partition int, offset bigint, reason string, raw string"
HOURLY_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, type string, incidents bigint"
WINDOWED_WORDS_SCHEMA = "window_start timestamp, window_end timestamp, word string, count bigint"
ARCHIVE_SCHEMA = (
    "topic string, partition int, offset bigint, ts timestamp, log_date_text string, log_time_text string, "
    "ip_address string, message_type string, message_details string, day date"
)
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, ts timestamp, reason string, raw string, day date"
RECORD_ID = ("topic", "partition", "offset")


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and output."""

    checkpoint: str
    output: str
    available_now: bool = True

    def trigger(self, writer):
        return writer.trigger(availableNow=True) if self.available_now else writer.trigger(processingTime="10 seconds")

    def start(self, rows: DataFrame, apply: Callable[[DataFrame, int], None], name: str) -> None:
        """Run ``apply(batch, batch_id)`` for each micro-batch; a batch may come again after a failure."""
        writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", self.checkpoint)
        query = self.trigger(writer).queryName(name).start()
        if self.available_now:
            query.awaitTermination()


def each_new_record(records: DataFrame, run: StreamRun, apply: Callable[[DataFrame, int], None], name: str) -> None:
    """Run ``apply(new, batch_id)`` with the records of each micro-batch that no earlier one held.

    They are read once and cached while ``apply`` writes its tables. What was seen is noted
    last, so a batch that comes again after a failure finds the same new records."""
    seen = SeenRecords(f"{run.output}/seen")

    def one(batch: DataFrame, batch_id: int) -> None:
        new = seen.new(batch, batch_id).persist()
        try:
            apply(new, batch_id)
            seen.add(new, batch_id)
        finally:
            new.unpersist()

    run.start(records, one, name)


def summed(*keys: str, total: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(*keys).agg(F.sum(total).alias(total))


def word_count_stream(records: DataFrame, run: StreamRun) -> BatchTable:
    """Running total per word over the sentence topic, as the returned table."""
    counts = BatchTable(f"{run.output}/counts", WORD_COUNT_SCHEMA, summed("word", total="count"))

    def add(new: DataFrame, batch_id: int) -> None:
        counts.add(new.select(F.explode(words(F.col("value"))).alias("word")).groupBy("word").count(), batch_id)

    each_new_record(records.select(*RECORD_ID, "value"), run, add, "word_counts")
    return counts


def windowed_word_count_stream(records: DataFrame, run: StreamRun, width: str = "10 minutes") -> BatchTable:
    """Word counts per ``width`` window of arrival time (UTC, aligned to the epoch)."""
    merge = summed("window_start", "window_end", "word", total="count")
    counts = BatchTable(f"{run.output}/counts", WINDOWED_WORDS_SCHEMA, merge)

    def add(new: DataFrame, batch_id: int) -> None:
        found = new.select("ts", F.explode(words(F.col("value"))).alias("word")).groupBy(F.window("ts", width).alias("w"), "word").count()
        counts.add(found.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"), batch_id)

    each_new_record(records.select(*RECORD_ID, "ts", "value"), run, add, "windowed_word_counts")
    return counts


def running_count_stream(records: DataFrame, run: StreamRun) -> BatchTable:
    """One ``word, count`` row per occurrence, its count being that word's uses so far.

    A batch's uses are counted per word, each word gets the range of numbers that follows
    its total before the batch, and the ranges are dealt out in parts of bounded length."""
    totals = BatchTable(f"{run.output}/totals", WORD_COUNT_SCHEMA, summed("word", total="count"))
    uses = BatchTable(f"{run.output}/uses", WORD_COUNT_SCHEMA)

    def add(new: DataFrame, batch_id: int) -> None:
        counted = new.select(F.explode(words(F.col("value"))).alias("word")).groupBy("word").count()
        added = totals.add(counted, batch_id)
        uses.add(numbered(count_ranges(added, totals.current(new.sparkSession, batch_id))), batch_id)

    each_new_record(records.select(*RECORD_ID, "value"), run, add, "running_word_counts")
    return uses


def latest_incidents(rows: DataFrame) -> DataFrame:
    """Per address the incident that arrived last, and the total."""
    last = F.max_by(F.struct("type", "details", "latest"), "latest").alias("last")
    rows = rows.groupBy("ip_address").agg(last, F.sum("total").alias("total"))
    return rows.select("ip_address", "last.type", "last.details", "total", "last.latest")


@dataclass
class IncidentTables:
    """What the log job writes: the incident table, the outgoing feed and the rejects."""

    incidents: BatchTable
    feed: BatchTable
    rejects: BatchTable


def log_incident_stream(records: DataFrame, run: StreamRun) -> IncidentTables:
    """The whole log job: parse, set rejects aside, keep WARN and ERROR, keep the incident
    table per address and publish every incident to the outgoing feed."""
    tables = IncidentTables(
        BatchTable(f"{run.output}/incidents", INCIDENT_SCHEMA, latest_incidents),
        BatchTable(f"{run.output}/feed", FEED_SCHEMA),
        BatchTable(f"{run.output}/rejects", REJECT_SCHEMA),
    )

    def add(new: DataFrame, batch_id: int) -> None:
        tables.rejects.add(logs.log_rejects(new), batch_id)
        incidents = logs.filter_incidents(logs.parse_logs(new), keep=("ts", "partition", "offset"))
        tables.feed.add(logs.format_incidents(incidents, keep=("partition", "offset")), batch_id)
        partial = latest_incidents(incidents.withColumn("latest", F.struct("ts", "partition", "offset")))
        tables.incidents.add(partial, batch_id)

    each_new_record(records.select(*RECORD_ID, "ts", "value"), run, add, "log_incidents")
    return tables


def log_archive_stream(records: DataFrame, run: StreamRun) -> tuple[BatchTable, BatchTable]:
    """Every log record once, either parsed in the archive or with a reason in the
    quarantine; both are stored by ``day``, the UTC date of arrival.

    Before writing, rows are brought together by day, so that a batch adds few files to a
    day; a day with very many rows is still written by several tasks."""
    archive = BatchTable(f"{run.output}/archive", ARCHIVE_SCHEMA, partition_by="day")
    quarantine = BatchTable(f"{run.output}/quarantine", QUARANTINE_SCHEMA, partition_by="day")

    def add(new: DataFrame, batch_id: int) -> None:
        for table, rows in ((archive, logs.parse_logs(new)), (quarantine, logs.log_rejects(new, keep=(*RECORD_ID, "ts")))):
            table.add(rows.withColumn("day", utc_date(F.col("ts"))).hint("rebalance", "day"), batch_id)

    each_new_record(records.select(*RECORD_ID, "ts", "value"), run, add, "log_archive")
    return archive, quarantine


def hourly_incident_stream(records: DataFrame, run: StreamRun, width: str = "1 hour") -> BatchTable:
    """Incidents per level in ``width`` event-time windows (zone-free, end exclusive);
    late records are counted into their own window."""
    merge = summed("window_start", "window_end", "type", total="incidents")
    table = BatchTable(f"{run.output}/incidents", HOURLY_SCHEMA, merge)

    def add(new: DataFrame, batch_id: int) -> None:
        parsed = logs.parse_logs(new)
        rows = parsed.select(logs.event_time(parsed).alias("event_time"), F.col("message_type").alias("type"))
        rows = rows.where(logs.is_incident(F.col("type")) & F.col("event_time").isNotNull())
        rows = rows.groupBy(F.window("event_time", width).alias("w"), "type").agg(F.count(F.lit(1)).alias("incidents"))
        table.add(rows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "type", "incidents"), batch_id)

    each_new_record(records.select(*RECORD_ID, "ts", "value"), run, add, "hourly_incidents")
    return table


def publish_stream(feed: DataFrame, servers: str, checkpoint: str, topic: str = logs.FEED_TOPIC):
    """Publish a streaming feed (``key``, ``value``) to a broker with ``acks=1``."""
    return (
        feed.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "1")
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
