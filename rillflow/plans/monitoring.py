"""Daily monitoring reports: trouble against traffic, what the incident feed lost, early
warnings, trending words, and the market as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.text import word_total, words
from rillflow.functions.time import bucket_by_day, ntz_floor, utc_date
from rillflow.operators import logs
from rillflow.operators.quotes import distinct_bars, with_returns
from rillflow.operators.records import distinct_records
from rillflow.plans.logs import _LOG_PIECES_SQL
from rillflow.plans.quotes import _BARS_SQL
from rillflow.plans.words import _SENTENCE_WORDS_SQL
from rillflow.sources.tables import read_table

RECORD = ("topic", "partition", "offset")


def daily_operations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: log records, incidents and their addresses beside the web load."""
    pieces = logs.log_pieces(F.col("value"))
    incident = (F.array_size(pieces) >= logs.MIN_PIECES) & logs.is_incident(F.get(pieces, 3))
    records = read_table(spark, data_dir, "log_records")
    records = distinct_records(
        records.select(*RECORD, utc_date(F.col("ts")).alias("day"), F.when(incident, F.get(pieces, 2)).alias("address"))
    )
    # Addresses are counted over one row per day and address, not over all records.
    per_address = records.groupBy("day", "address").agg(F.count(F.lit(1)).alias("n"))
    trouble = per_address.groupBy("day").agg(
        F.sum("n").alias("log_records"),
        F.sum(F.when(F.col("address").isNotNull(), F.col("n"))).alias("incidents"),
        F.count("address").alias("addresses"),
    )
    usage = read_table(spark, data_dir, "web_stat")
    usage = usage.select("host", "domain", "feature", "date", "core", "db", "active_visitor").distinct()
    load = usage.groupBy(bucket_by_day(F.col("date")).alias("day")).agg(
        F.sum("core").alias("total_core"), F.sum("db").alias("total_db"), F.sum("active_visitor").alias("total_visitors")
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return trouble.join(load, "day", "full").select(
        "day", zero("log_records"), zero("incidents"), zero("addresses"), "total_core", "total_db", "total_visitors"
    )


def feed_round_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly batch: incidents due against messages published, with how many were lost
    and how many came on top. Messages match on exact key and text."""
    records = read_table(spark, data_dir, "log_records").select(*RECORD, "ts", "value")
    due = logs.filter_incidents(logs.parse_logs(records), keep=(*RECORD, "ts"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    text = F.concat_ws("\t", "ip_address", "type", "details")
    due = due.select(*RECORD, hour.alias("batch_start"), F.col("ip_address").alias("key"), text.alias("value"))
    sent = read_table(spark, data_dir, "feed_records").select(*RECORD, "batch_start", "key", "value")

    def counted(rows: DataFrame, is_due: int) -> DataFrame:
        return distinct_records(rows).select("batch_start", "key", "value", F.lit(is_due).alias("due"))

    messages = counted(due, 1).unionByName(counted(sent, 0)).groupBy("batch_start", "key", "value")
    messages = messages.agg(F.sum("due").alias("due"), F.sum(1 - F.col("due")).alias("sent"))
    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    return messages.groupBy("batch_start").agg(
        F.sum("due").alias("incidents"), F.sum("sent").alias("published"), more("due", "sent").alias("lost"), more("sent", "due").alias("surplus")
    )


def warnings_before_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which warning templates precede which error templates on the same address within half
    an hour, and for what share of these errors.

    Warnings are reduced to their first and last time per address, template and half-hour.
    An error then needs one look: a warning precedes it in time if the first of its own
    half-hour is earlier, or the last of the half-hour before is at most 30 minutes back.
    """
    parsed = logs.parse_logs(read_table(spark, data_dir, "log_records").select(*RECORD, "value"))
    template = F.regexp_replace("message_details", "[0-9]+", "#")
    rows = parsed.where(logs.is_incident(F.col("message_type"))).select(
        *RECORD, "ip_address", "message_type", template.alias("template"), logs.event_time(parsed).alias("at")
    )
    rows = distinct_records(rows).where(F.col("at").isNotNull()).withColumn("slot", ntz_floor(F.col("at"), "30 minutes"))
    half_hour = F.expr("INTERVAL 30 MINUTES")
    errors = rows.where("message_type = 'ERROR'").groupBy("ip_address", "slot", "at", F.col("template").alias("error_template"))
    errors = errors.agg(F.count(F.lit(1)).alias("n"))
    slots = rows.where("message_type = 'WARN'").groupBy("ip_address", "slot", F.col("template").alias("warning_template"))
    slots = slots.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    none = F.lit(None).cast("timestamp_ntz")
    here = slots.withColumn("last", none)
    later = slots.withColumns({"slot": F.col("slot") + half_hour, "first": none})
    warnings = here.unionByName(later).groupBy("ip_address", "slot", "warning_template")
    warnings = warnings.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    preceded = F.coalesce(F.col("first") < F.col("at"), F.lit(False)) | F.coalesce(F.col("last") >= F.col("at") - half_hour, F.lit(False))
    pairs = errors.join(warnings, ["ip_address", "slot"]).where(preceded)
    pairs = pairs.groupBy("warning_template", "error_template", "ip_address").agg(F.sum("n").alias("n"))
    pairs = pairs.groupBy("warning_template", "error_template").agg(F.sum("n").alias("errors"), F.count(F.lit(1)).alias("addresses"))
    every = errors.groupBy("error_template").agg(F.sum("n").alias("n_all"))
    return pairs.join(every, "error_template").select(
        "warning_template", "error_template", "errors", "addresses", (F.col("errors") / F.col("n_all")).alias("share")
    )


def trending_words_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day the ``k`` words whose use rose most above that of the week before."""
    records = read_table(spark, data_dir, "sentence_records")
    records = distinct_records(records.select(*RECORD, utc_date(F.col("ts")).alias("day"), "value"))
    counts = records.select("day", F.explode(words(F.col("value"))).alias("word")).groupBy("day", "word")
    counts = counts.agg(F.count(F.lit(1)).alias("count"))
    week = lambda key, value: F.coalesce(
        F.sum(value).over(Window.partitionBy(key).orderBy(F.unix_date("day")).rangeBetween(-7, -1)), F.lit(0)
    )
    # One row per day from here on for the totals.
    days = records.groupBy("day").agg(F.sum(word_total(F.col("value"))).alias("n_day")).withColumn("one", F.lit(1))
    days = days.withColumns({"n_week": week("one", "n_day"), "begin": F.min("day").over(Window.partitionBy("one"))})
    rows = counts.withColumn("before", week("word", "count")).join(days, "day").where(F.datediff("day", "begin") >= 7)
    expected = F.coalesce(F.try_divide(F.col("before") * F.col("n_day").cast("double"), F.col("n_week")), F.lit(0.0))
    rows = rows.withColumn("expected", expected)
    rows = rows.withColumn("score", (F.col("count") - F.col("expected")) / F.sqrt(F.col("expected") + 1))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("score"), "word"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("day", "rank", "word", "count", "expected", "score")


def quote_company_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars with the company name valid at the end of the trading day (UTC)."""
    bars = distinct_bars(read_table(spark, data_dir, "daily_quotes"), ("close", "volume"))
    stored, changes = (read_table(spark, data_dir, name) for name in ("stock_symbol", "symbol_changes"))
    # Names in the order in which they take over: the stored one, then changes by seq.
    first = F.struct(F.lit(0).alias("step"), F.lit(0).cast("long").alias("seq"), "company")
    change = F.struct(F.lit(1).alias("step"), "seq", "company")
    names = stored.select("symbol", F.lit("0001-01-01").cast("date").alias("trade_date"), first.alias("name"))
    names = names.unionByName(changes.select("symbol", utc_date(F.col("changed_at")).alias("trade_date"), change.alias("name")))
    rows = bars.withColumn("bar", F.lit(True)).unionByName(names, allowMissingColumns=True)
    valid = F.max("name").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return rows.withColumn("name", valid).where("bar").select("symbol", "trade_date", "close", "volume", F.col("name.company").alias("company"))


def quote_index_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight index of all quoted symbols: 100 on the first day, then chained by the
    mean daily return."""
    returns = with_returns(distinct_bars(read_table(spark, data_dir, "daily_quotes"), ("close",)))
    days = returns.groupBy("trade_date").agg(F.count("daily_return").alias("symbols"), F.avg("daily_return").alias("mean_return"))
    # One row per trading day is left, so the chain can run in one window.
    chain = F.product(1 + F.coalesce("mean_return", F.lit(0.0))).over(Window.partitionBy(F.lit(1)).orderBy("trade_date"))
    return days.withColumn("index_value", 100 * chain)


# Expected-result SQL (DuckDB dialect) stating what each job above returns.

DAILY_OPERATIONS_REPORT_SQL = _LOG_PIECES_SQL + """,
l AS (SELECT r.ts::DATE AS day, count(*)::BIGINT AS log_records, count(*) FILTER (p.is_incident)::BIGINT AS incidents,
             count(DISTINCT p.ip_address) FILTER (p.is_incident)::BIGINT AS addresses
      FROM rec r LEFT JOIN parsed p USING (partition, "offset") GROUP BY 1),
u AS (SELECT date::DATE AS day, sum(core)::BIGINT AS total_core, sum(db)::BIGINT AS total_db, sum(active_visitor)::BIGINT AS total_visitors
      FROM (SELECT DISTINCT * FROM web_stat) GROUP BY 1)
SELECT day, coalesce(log_records, 0) AS log_records, coalesce(incidents, 0) AS incidents, coalesce(addresses, 0) AS addresses,
       total_core, total_db, total_visitors
FROM l FULL JOIN u USING (day)
"""

FEED_ROUND_TRIP_AUDIT_SQL = _LOG_PIECES_SQL + """,
m AS (SELECT date_trunc('hour', ts) AS batch_start, ip_address AS key,
             ip_address || chr(9) || message_type || chr(9) || message_details AS value, 1 AS due, 0 AS sent FROM parsed WHERE is_incident
      UNION ALL SELECT batch_start, key, value, 0, 1
      FROM (SELECT DISTINCT topic, partition, "offset", batch_start, key, value FROM feed_records)),
g AS (SELECT batch_start, key, value, sum(due) AS due, sum(sent) AS sent FROM m GROUP BY ALL)
SELECT batch_start, sum(due)::BIGINT AS incidents, sum(sent)::BIGINT AS published,
       sum(greatest(due - sent, 0))::BIGINT AS lost, sum(greatest(sent - due, 0))::BIGINT AS surplus
FROM g GROUP BY batch_start
"""

WARNINGS_BEFORE_ERRORS_SQL = _LOG_PIECES_SQL + """,
t AS (SELECT *, regexp_replace(message_details, '[0-9]+', '#', 'g') AS template FROM parsed WHERE is_incident AND event_time IS NOT NULL),
e AS (SELECT * FROM t WHERE message_type = 'ERROR'),
p AS (SELECT DISTINCT w.template AS warning_template, e.template AS error_template, e.ip_address, e.partition, e."offset"
      FROM e JOIN t w ON w.message_type = 'WARN' AND w.ip_address = e.ip_address
       AND w.event_time < e.event_time AND w.event_time >= e.event_time - INTERVAL 30 MINUTE)
SELECT warning_template, error_template, count(*)::BIGINT AS errors, count(DISTINCT ip_address)::BIGINT AS addresses,
       count(*) / any_value(n) AS share
FROM p JOIN (SELECT template AS error_template, count(*) AS n FROM e GROUP BY 1) USING (error_template)
GROUP BY warning_template, error_template
"""

TRENDING_WORDS_DAILY_SQL = _SENTENCE_WORDS_SQL + """,
c AS (SELECT ts::DATE AS day, word, count(*) AS n FROM occ GROUP BY ALL),
d AS (SELECT day, sum(n) AS n FROM c GROUP BY day),
x AS (SELECT c.day, c.word, c.n::BIGINT AS count,
             coalesce((SELECT sum(b.n) FROM c b WHERE b.word = c.word AND b.day BETWEEN c.day - 7 AND c.day - 1)::DOUBLE * d.n
                      / (SELECT sum(b.n) FROM d b WHERE b.day BETWEEN c.day - 7 AND c.day - 1), 0) AS expected
      FROM c JOIN d USING (day) WHERE c.day >= (SELECT min(ts)::DATE + 7 FROM rec)),
s AS (SELECT *, (count - expected) / sqrt(expected + 1) AS score FROM x)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY score DESC, word)::INT AS rank, word, count, expected, score
FROM s QUALIFY rank <= 10
"""

QUOTE_COMPANY_AS_OF_SQL = _BARS_SQL + """
SELECT b.symbol, trade_date, close, volume,
       CASE WHEN EXISTS (FROM symbol_changes c WHERE c.symbol = b.symbol AND c.changed_at::DATE <= trade_date)
            THEN (SELECT company FROM symbol_changes c WHERE c.symbol = b.symbol AND c.changed_at::DATE <= trade_date ORDER BY seq DESC LIMIT 1)
            ELSE s.company END AS company
FROM bars b LEFT JOIN stock_symbol s ON s.symbol = b.symbol
"""

QUOTE_INDEX_DAILY_SQL = _BARS_SQL + """,
d AS (SELECT trade_date, count(daily_return)::BIGINT AS symbols, avg(daily_return) AS mean_return FROM ret GROUP BY 1)
SELECT *, 100 * product(1 + coalesce(mean_return, 0)) OVER (ORDER BY trade_date) AS index_value FROM d
"""
