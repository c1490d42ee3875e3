"""Jobs over the log topic (``log_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.time import ntz_floor, sliding_window_starts
from rillflow.operators import logs
from rillflow.operators.records import distinct_records, redelivered
from rillflow.session import run_dir
from rillflow.sources.tables import read_table

LOG_TABLE = "log_records"
SESSION_GAP = "30 minutes"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_TABLE)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_logs(_records(spark, data_dir))


def _incidents(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Distinct incident records. Filtering before the de-duplication keeps the shuffle
    to incidents only; copies are exact, so the order does not change the result."""
    return distinct_records(logs.filter_incidents(_parsed(spark, data_dir), keep=keep))


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log records as a table of address, level and details, one row per record."""
    parsed = _parsed(spark, data_dir).select(
        "partition", "offset", "ip_address", "message_type", "message_details"
    )
    return distinct_records(parsed)


def log_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be parsed, with a reason, written as a side table."""
    rejects = distinct_records(logs.log_rejects(_records(spark, data_dir)))
    path = run_dir(spark, "log_parse_rejects")
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def filter_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records at level WARN or ERROR, each counting one."""
    return _incidents(spark, data_dir)


def incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident table in batch: latest type and details per address, and its total."""
    incidents = _incidents(spark, data_dir, keep=("ts", "partition", "offset"))
    return logs.incident_table(incidents, order_cols=("ts", "partition", "offset"))


def incident_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outgoing feed, one keyed tab-joined record per incident, written to a folder
    with the columns a topic record carries (see :func:`publish_feed` for a broker)."""
    feed = logs.format_incidents(_incidents(spark, data_dir), keep=("partition", "offset"))
    path = run_dir(spark, "incident_feed")
    feed.write.parquet(path)
    return spark.read.parquet(path)


def publish_feed(feed: DataFrame, servers: str, topic: str = logs.FEED_TOPIC) -> None:
    """Publish feed rows (``key``, ``value``) to a broker, each write acknowledged once by the leader."""
    (
        feed.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "1")
        .option("topic", topic)
        .save()
    )


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records per level text, malformed levels included."""
    parsed = distinct_records(_parsed(spark, data_dir).select("partition", "offset", "message_type"))
    return parsed.groupBy("message_type").agg(F.count(F.lit(1)).alias("records"))


def incidents_by_day_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily incident counts per level, by the date written in the line."""
    incidents = distinct_records(
        logs.filter_incidents(_parsed(spark, data_dir), keep=("partition", "offset", "log_date_text")).select(
            "partition", "offset", "log_date_text", "type"
        )
    )
    return (
        incidents.withColumn("log_date", logs.log_date(incidents))
        .groupBy("log_date", "type")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def _incident_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address of each distinct incident; the shuffle carries no message text."""
    found = logs.filter_incidents(_parsed(spark, data_dir), keep=("partition", "offset"))
    return distinct_records(found.select("partition", "offset", "ip_address"))


def top_incident_addresses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the most incidents, ties by address."""
    counts = _incident_addresses(spark, data_dir).groupBy("ip_address").agg(F.count(F.lit(1)).alias("incidents"))
    # orderBy + limit plans as a per-partition top-k merged once, never a global sort.
    top = counts.orderBy(F.col("incidents").desc(), F.col("ip_address").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("incidents").desc(), F.col("ip_address").asc()))
    return top.select(rank.alias("rank"), "ip_address", "incidents")


def _timed(spark: SparkSession, data_dir: str, incidents_only: bool = False) -> DataFrame:
    """Distinct parsed records with zone-free event time and an incident flag; with
    ``incidents_only`` the other records are dropped before the de-duplication shuffle."""
    parsed = _parsed(spark, data_dir)
    if incidents_only:
        parsed = parsed.where(logs.is_incident(F.col("message_type")))
    return distinct_records(
        parsed.select(
            "partition",
            "offset",
            "ip_address",
            logs.event_time(parsed).alias("event_time"),
            logs.is_incident(F.col("message_type")).cast("long").alias("incident"),
        )
    )


def address_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: first and last event time, records and incidents."""
    return (
        _timed(spark, data_dir)
        .groupBy("ip_address")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("incident").cast("long").alias("incidents"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def address_prefix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents rolled up by the first and the first two dotted parts of the address."""
    ip = F.col("ip_address")
    incidents = _incident_addresses(spark, data_dir).select(
        F.substring_index(ip, ".", 1).alias("p1"),
        F.when(F.size(F.split(ip, r"\.")) >= 3, F.substring_index(ip, ".", 2)).alias("p2"),
    )
    rolled = incidents.rollup("p1", "p2").agg(
        F.count(F.lit(1)).alias("incidents"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.where((F.col("_gid") != 0) | F.col("p2").isNotNull()).select(
        level.cast("int").alias("level"), "p1", "p2", "incidents"
    )


def address_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per address: runs of records with gaps of at most 30 minutes.

    Any two records inside one 30-minute bucket are less than 30 minutes apart, so a
    bucket never splits a session. Records are first combined per (address, bucket) with
    partial aggregation; only those bucket summaries, at most one per 30 minutes of an
    address's span, are ordered per address. A hot address therefore never lands whole
    in one task.
    """
    timed = _timed(spark, data_dir).where(F.col("event_time").isNotNull())
    buckets = (
        timed.withColumn("_bucket", ntz_floor(F.col("event_time"), SESSION_GAP))
        .groupBy("ip_address", "_bucket")
        .agg(
            F.min("event_time").alias("_first"),
            F.max("event_time").alias("_last"),
            F.count(F.lit(1)).alias("_records"),
            F.sum("incident").alias("_incidents"),
        )
    )
    w = Window.partitionBy("ip_address").orderBy("_bucket")
    gap = F.col("_first") - F.lag("_last").over(w)
    starts = buckets.withColumn(
        "_new", F.when(gap <= F.expr(f"INTERVAL {SESSION_GAP}"), 0).otherwise(1)
    ).withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("ip_address", "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_records").cast("long").alias("records"),
        F.sum("_incidents").cast("long").alias("incidents"),
    ).drop("_session")


def incident_bursts(
    spark: SparkSession, data_dir: str, window_minutes: int = 5, slide_minutes: int = 1, threshold: int = 5
) -> DataFrame:
    """Addresses with at least ``threshold`` incidents in a sliding event-time window.

    Incidents are first counted per (address, minute); each minute count then goes to
    the overlapping windows and is summed, both with partial aggregation, so a hot
    address is reduced to one row per minute before any window is formed.
    """
    timed = _timed(spark, data_dir, incidents_only=True).where(F.col("event_time").isNotNull())
    minutes = timed.groupBy("ip_address", ntz_floor(F.col("event_time"), f"{slide_minutes} minutes").alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    starts = F.explode(sliding_window_starts(F.col("_bucket"), window_minutes, slide_minutes)).alias("window_start")
    windows = minutes.select("ip_address", starts, "_n").groupBy("ip_address", "window_start").agg(
        F.sum("_n").cast("long").alias("incidents")
    )
    return windows.where(F.col("incidents") >= threshold).select(
        "ip_address",
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {window_minutes} MINUTES")).alias("window_end"),
        "incidents",
    )


def address_incident_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address, the longest run of consecutive log dates (as written in the lines)
    with at least one incident, with its first and last day; ties go to the earliest run.

    Incidents are reduced to distinct (address, date) pairs with a map-side pass, so the
    per-address window runs over at most one row per day however hot the address is.
    Consecutive days share ``date - row number``, which labels each run.
    """
    incidents = distinct_records(
        logs.filter_incidents(_parsed(spark, data_dir), keep=("partition", "offset", "log_date_text")).select(
            "partition", "offset", "ip_address", "log_date_text"
        )
    )
    days = (
        incidents.select("ip_address", logs.log_date(incidents).alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    run = F.date_sub(F.col("day"), F.row_number().over(Window.partitionBy("ip_address").orderBy("day")))
    runs = days.withColumn("_run", run).groupBy("ip_address", "_run").agg(
        F.count(F.lit(1)).alias("streak_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    best = runs.groupBy("ip_address").agg(
        F.max_by(
            F.struct("streak_days", "first_day", "last_day"),
            F.struct(F.col("streak_days"), -F.unix_date("first_day")),
        ).alias("_best")
    )
    return best.select("ip_address", "_best.streak_days", "_best.first_day", "_best.last_day")


def incident_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident details with every run of ASCII digits masked as ``#``, counted per level."""
    incidents = _incidents(spark, data_dir)
    return (
        incidents.select("type", F.regexp_replace("details", "[0-9]+", "#").alias("template"), "ip_address")
        .groupBy("type", "template")
        .agg(F.count(F.lit(1)).alias("incidents"), F.count_distinct("ip_address").alias("addresses"))
    )


def hourly_volume_anomalies(spark: SparkSession, data_dir: str, min_hours: int = 24, sigmas: float = 3.0) -> DataFrame:
    """Hours in which an address logged more than mean + 3 standard deviations of its hourly counts.

    Hourly counts are partially aggregated; the per-address statistics then run over
    at most one row per hour of the address's span.
    """
    timed = _timed(spark, data_dir).where(F.col("event_time").isNotNull())
    hourly = timed.groupBy("ip_address", ntz_floor(F.col("event_time"), "1 hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records")
    )
    w = Window.partitionBy("ip_address")
    stats = (
        hourly.withColumn("_hours", F.count(F.lit(1)).over(w))
        .withColumn("mean_records", F.avg("records").over(w))
        .withColumn("std_records", F.stddev_pop("records").over(w))
    )
    return stats.where(
        (F.col("_hours") >= min_hours)
        & (F.col("records") > F.col("mean_records") + F.lit(sigmas) * F.col("std_records"))
    ).select("ip_address", "hour_start", "records", "mean_records", "std_records")


def late_log_records(spark: SparkSession, data_dir: str, max_lag_seconds: float = 3600.0) -> DataFrame:
    """Records that arrived more than an hour after the UTC time their line states."""
    parsed = _parsed(spark, data_dir)
    timed = parsed.select(
        "partition", "offset", "ip_address", logs.event_time_utc(parsed).alias("event_time"), "ts"
    ).where(F.col("event_time").isNotNull())
    lag = (F.unix_micros("ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    late = timed.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > max_lag_seconds)
    return distinct_records(late)


def distinct_addresses_daily_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct addresses per written log date.

    Each task builds one mergeable HyperLogLog sketch per date (Apache DataSketches,
    ``2**lg_config_k`` slots, about 0.8% relative error at the default), and only the
    sketches cross the shuffle. Small sets are held as exact hash coupons, so a day
    with few addresses is counted without register collisions. Copies cannot change a
    distinct count, so no de-duplication shuffle is needed.
    """
    parsed = _parsed(spark, data_dir)
    return (
        parsed.select(logs.log_date(parsed).alias("log_date"), "ip_address")
        .groupBy("log_date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ip_address", lg_config_k)).cast("double").alias("addresses"))
    )


def dedup_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly-once copy of the log topic, written as a table."""
    dedup = distinct_records(_records(spark, data_dir), ("topic", "partition", "offset"))
    path = run_dir(spark, "dedup_log_records")
    dedup.write.parquet(path)
    return spark.read.parquet(path)


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the log and sentence topics delivered more than once."""
    ids = ("topic", "partition", "offset")
    both = _records(spark, data_dir).select(*ids).unionByName(
        read_table(spark, data_dir, "sentence_records").select(*ids)
    )
    return redelivered(both, ids)


# Expected-result SQL (DuckDB dialect) stating what each job above returns, over views named
# after the tables. Tests run it next to the job and compare the rows.

# Distinct records split into pieces, empty pieces removed (DuckDB lists are 1-based).
_LOG_PIECES_SQL = """
WITH rec AS (SELECT DISTINCT partition, "offset", value, ts FROM log_records),
pieces AS (
  SELECT partition, "offset", ts, value,
         list_filter(string_split(value, chr(9)), lambda x: x <> '') AS a
  FROM rec
),
parsed AS (
  SELECT partition, "offset", ts, a[1] AS log_date_text, a[2] AS log_time_text,
         a[3] AS ip_address, a[4] AS message_type, a[5] AS message_details,
         CASE WHEN regexp_full_match(a[1] || ' ' || a[2], '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d\\.\\d{1,2}')
              THEN try_strptime(a[1] || ' ' || a[2], '%Y-%m-%d %H:%M:%S.%f') END AS event_time,
         CASE WHEN regexp_full_match(a[1], '\\d{4}-\\d\\d-\\d\\d') THEN try_strptime(a[1], '%Y-%m-%d')::DATE END AS log_date,
         a[4] IN ('WARN', 'ERROR') AS is_incident
  FROM pieces WHERE len(a) >= 5
)
"""

PARSE_LOGS_SQL = _LOG_PIECES_SQL + """
SELECT partition, "offset", ip_address, message_type, message_details FROM parsed
"""

LOG_PARSE_REJECTS_SQL = _LOG_PIECES_SQL + """
SELECT partition, "offset",
       CASE WHEN coalesce(len(a), 0) = 0 THEN 'missing' ELSE 'too_few_fields' END AS reason,
       value AS raw
FROM pieces WHERE coalesce(len(a), 0) < 5
"""

FILTER_INCIDENTS_SQL = _LOG_PIECES_SQL + """
SELECT partition, "offset", ip_address, message_type AS type, message_details AS details, 1::BIGINT AS total
FROM parsed WHERE is_incident
"""

INCIDENT_SUMMARY_SQL = _LOG_PIECES_SQL + """
SELECT ip_address,
       arg_max_null(message_type, (ts, partition, "offset")) AS type,
       arg_max_null(message_details, (ts, partition, "offset")) AS details,
       count(*)::BIGINT AS total
FROM parsed WHERE is_incident GROUP BY ip_address
"""

INCIDENT_FEED_SQL = _LOG_PIECES_SQL + """
SELECT partition, "offset", 'bolt' AS topic, ip_address AS key,
       coalesce(ip_address, 'null') || chr(9) || coalesce(message_type, 'null') || chr(9) || coalesce(message_details, 'null') AS value
FROM parsed WHERE is_incident
"""

LEVEL_COUNTS_SQL = _LOG_PIECES_SQL + """
SELECT message_type, count(*)::BIGINT AS records FROM parsed GROUP BY message_type
"""

INCIDENTS_BY_DAY_LEVEL_SQL = _LOG_PIECES_SQL + """
SELECT log_date, message_type AS type, count(*)::BIGINT AS incidents
FROM parsed WHERE is_incident GROUP BY ALL
"""

TOP_INCIDENT_ADDRESSES_SQL = _LOG_PIECES_SQL + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, ip_address)::INT AS rank, ip_address, count(*)::BIGINT AS incidents
  FROM parsed WHERE is_incident GROUP BY ip_address
) WHERE rank <= 10
"""

ADDRESS_FIRST_LAST_SEEN_SQL = _LOG_PIECES_SQL + """
SELECT ip_address, count(*)::BIGINT AS records, count(*) FILTER (WHERE is_incident)::BIGINT AS incidents,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM parsed GROUP BY ip_address
"""

ADDRESS_PREFIX_ROLLUP_SQL = _LOG_PIECES_SQL + """,
inc AS (
  SELECT split_part(ip_address, '.', 1) AS p1,
         CASE WHEN len(string_split(ip_address, '.')) >= 3
              THEN split_part(ip_address, '.', 1) || '.' || split_part(ip_address, '.', 2) END AS p2
  FROM parsed WHERE is_incident
)
SELECT 0 AS level, NULL::VARCHAR AS p1, NULL::VARCHAR AS p2, count(*)::BIGINT AS incidents FROM inc
UNION ALL SELECT 1, p1, NULL, count(*) FROM inc GROUP BY p1
UNION ALL SELECT 2, p1, p2, count(*) FROM inc WHERE p2 IS NOT NULL GROUP BY p1, p2
"""

ADDRESS_SESSIONS_SQL = _LOG_PIECES_SQL + """,
t AS (SELECT ip_address, event_time, is_incident FROM parsed WHERE event_time IS NOT NULL),
g AS (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY ip_address ORDER BY event_time)
                      <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new_session
  FROM t
),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY ip_address ORDER BY event_time, new_session DESC
                                       ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT ip_address, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*)::BIGINT AS records, count(*) FILTER (WHERE is_incident)::BIGINT AS incidents
FROM s GROUP BY ip_address, session
"""

INCIDENT_BURSTS_SQL = _LOG_PIECES_SQL + """,
t AS (SELECT ip_address, event_time, date_trunc('minute', event_time) AS m FROM parsed
      WHERE is_incident AND event_time IS NOT NULL),
w AS (SELECT ip_address, m - INTERVAL (k) MINUTE AS window_start FROM t, range(0, 5) r(k))
SELECT ip_address, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*)::BIGINT AS incidents
FROM w GROUP BY ip_address, window_start HAVING count(*) >= 5
"""

INCIDENT_TEMPLATES_SQL = _LOG_PIECES_SQL + """
SELECT message_type AS type, regexp_replace(message_details, '[0-9]+', '#', 'g') AS template,
       count(*)::BIGINT AS incidents, count(DISTINCT ip_address)::BIGINT AS addresses
FROM parsed WHERE is_incident GROUP BY ALL
"""

HOURLY_VOLUME_ANOMALIES_SQL = _LOG_PIECES_SQL + """,
h AS (SELECT ip_address, date_trunc('hour', event_time) AS hour_start, count(*)::BIGINT AS records
      FROM parsed WHERE event_time IS NOT NULL GROUP BY ALL),
s AS (SELECT *, count(*) OVER a AS hours, avg(records) OVER a AS mean_records,
             stddev_pop(records) OVER a AS std_records
      FROM h WINDOW a AS (PARTITION BY ip_address))
SELECT ip_address, hour_start, records, mean_records, std_records FROM s
WHERE hours >= 24 AND records > mean_records + 3 * std_records
"""

LATE_LOG_RECORDS_SQL = _LOG_PIECES_SQL + """,
t AS (SELECT partition, "offset", ip_address, timezone('UTC', event_time) AS event_time, ts FROM parsed
      WHERE event_time IS NOT NULL)
SELECT partition, "offset", ip_address, event_time, ts,
       (epoch_us(ts) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM t WHERE (epoch_us(ts) - epoch_us(event_time)) / 1e6 > 3600
"""

DISTINCT_ADDRESSES_DAILY_EXACT_SQL = _LOG_PIECES_SQL + """
SELECT log_date, count(DISTINCT ip_address)::DOUBLE AS addresses FROM parsed GROUP BY log_date
"""

DEDUP_LOG_RECORDS_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, ts FROM log_records
"""

ADDRESS_INCIDENT_STREAKS_SQL = _LOG_PIECES_SQL + """,
d AS (SELECT DISTINCT ip_address, log_date AS day FROM parsed WHERE is_incident AND log_date IS NOT NULL),
r AS (SELECT ip_address, day, day - CAST(row_number() OVER (PARTITION BY ip_address ORDER BY day) AS INTEGER) AS run FROM d),
g AS (SELECT ip_address, count(*)::BIGINT AS streak_days, min(day) AS first_day, max(day) AS last_day
      FROM r GROUP BY ip_address, run)
SELECT ip_address, streak_days, first_day, last_day FROM g
QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY streak_days DESC, first_day) = 1
"""

REDELIVERED_RECORDS_SQL = """
SELECT topic, partition, "offset", count(*)::BIGINT AS copies FROM (
  SELECT topic, partition, "offset" FROM log_records
  UNION ALL SELECT topic, partition, "offset" FROM sentence_records
) GROUP BY ALL HAVING count(*) > 1
"""
