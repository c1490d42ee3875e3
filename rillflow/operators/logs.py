"""Log lines: parse, set rejects aside, select incidents, keep the incident table, format the feed.

A log line is ``date TAB time TAB address TAB level TAB details``. Empty pieces are
dropped before positions are taken, so a doubled tab does not shift fields, and a
sixth piece is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions.parsing import strict_date, strict_timestamp_ntz, strict_timestamp_utc
from rillflow.operators.records import distinct_records

# Levels that make a parsed record an incident; compared exactly (case-sensitive, untrimmed).
INCIDENT_LEVELS = ("WARN", "ERROR")
# A line must keep at least this many non-empty pieces to parse.
MIN_PIECES = 5
LOG_DATE_FORMAT = "yyyy-MM-dd"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SS"
# Topic the incident feed is published to.
FEED_TOPIC = "bolt"


def log_pieces(value: Column) -> Column:
    """Tab-separated pieces of a line, empty pieces removed."""
    return F.array_remove(F.split(value, "\t"), "")


def parse_logs(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Parsed records: the input columns except ``value``, plus ``log_date_text``,
    ``log_time_text``, ``ip_address``, ``message_type`` and ``message_details``.

    Records with fewer than five pieces (null and empty values included) give no row;
    :func:`log_rejects` returns them.
    """
    pieces = F.col("_pieces")
    keep = [c for c in records.columns if c != value_col]
    return (
        records.withColumn("_pieces", log_pieces(F.col(value_col)))
        .where(F.size(pieces) >= MIN_PIECES)
        .select(
            *keep,
            F.get(pieces, 0).alias("log_date_text"),
            F.get(pieces, 1).alias("log_time_text"),
            F.get(pieces, 2).alias("ip_address"),
            F.get(pieces, 3).alias("message_type"),
            F.get(pieces, 4).alias("message_details"),
        )
    )


def log_rejects(records: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Records that do not parse, with ``reason`` and the value as given in ``raw``.

    ``missing``: null value or no non-empty piece; ``too_few_fields``: one to four pieces.
    """
    n = F.coalesce(F.array_size(log_pieces(F.col(value_col))), F.lit(0))
    reason = F.when(n == 0, F.lit("missing")).when(n < MIN_PIECES, F.lit("too_few_fields"))
    return records.select(*keep, reason.alias("reason"), F.col(value_col).alias("raw")).where(
        F.col("reason").isNotNull()
    )


def event_time(parsed: DataFrame) -> Column:
    """Zone-free event time written in the line; null when it does not read."""
    return strict_timestamp_ntz(
        F.concat_ws(" ", F.col("log_date_text"), F.col("log_time_text")), LOG_TIME_FORMAT
    )


def event_time_utc(parsed: DataFrame) -> Column:
    """Event time written in the line, read as UTC wall-clock time (an instant)."""
    return strict_timestamp_utc(
        F.concat_ws(" ", F.col("log_date_text"), F.col("log_time_text")), LOG_TIME_FORMAT
    )


def log_date(parsed: DataFrame) -> Column:
    """Date written in the line; null when it is not a real ``yyyy-MM-dd`` date."""
    return strict_date(F.col("log_date_text"), LOG_DATE_FORMAT)


def is_incident(level: Column) -> Column:
    return level.isin(*INCIDENT_LEVELS)


def filter_incidents(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Incidents: parsed records at level exactly WARN or ERROR, each counting one.

    Output: ``keep`` columns, ``ip_address``, ``type``, ``details`` and ``total`` (1).
    """
    return parsed.where(is_incident(F.col("message_type"))).select(
        *keep,
        "ip_address",
        F.col("message_type").alias("type"),
        F.col("message_details").alias("details"),
        F.lit(1).cast("long").alias("total"),
    )


def incident_table(incidents: DataFrame, order_cols: tuple[str, ...] = ("ts", "partition", "offset")) -> DataFrame:
    """The incident table: per address the latest incident's type and details, and the
    number of incidents of both levels.

    "Latest" is the greatest ``order_cols`` tuple (arrival order). Both aggregates are
    partial, so a hot address is combined map-side before the one shuffle on address.
    Works in streaming update mode too.
    """
    return (
        incidents.groupBy("ip_address")
        .agg(
            F.max_by(F.struct("type", "details"), F.struct(*order_cols)).alias("_latest"),
            F.sum("total").cast("long").alias("total"),
        )
        .select("ip_address", "_latest.type", "_latest.details", "total")
    )


def summarize_incidents(
    parsed: DataFrame,
    order_cols: tuple[str, ...] = ("ts", "partition", "offset"),
    record_id: tuple[str, ...] | None = ("partition", "offset"),
) -> DataFrame:
    """Parsed records to the incident table: select incidents, drop redelivered copies
    (when ``record_id`` is given) and keep the latest incident and total per address."""
    incidents = filter_incidents(parsed, keep=tuple(dict.fromkeys(order_cols + (record_id or ()))))
    if record_id:
        incidents = distinct_records(incidents, record_id)
    return incident_table(incidents, order_cols)


def format_incidents(incidents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The outgoing feed: ``topic``, ``key`` (the address) and ``value``, the address,
    level and details joined by single tabs, unescaped. A null part is written as the
    text ``null`` so that fields never shift. No shuffle.
    """
    def part(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("null"))

    return incidents.select(
        *keep,
        F.lit(FEED_TOPIC).alias("topic"),
        F.col("ip_address").alias("key"),
        F.concat_ws("\t", part("ip_address"), part("type"), part("details")).alias("value"),
    )
