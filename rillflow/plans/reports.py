"""Web-usage reports over the keyed ``web_stat`` table.

Rows with equal keys ``(host, domain, feature, date)`` are exact copies and count once;
each report projects the columns it needs before that de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.time import bucket_by_day
from rillflow.operators.usage import prefix_filter, ratio_filter, sort_descending
from rillflow.sources.tables import read_table

WEB_STAT_KEYS = ("host", "domain", "feature", "date")


def distinct_usage(web_stat: DataFrame, cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per key, projected to the key columns and ``cols``. Rows with equal keys
    are whole-row copies, so ``distinct`` (a hash aggregate with a map-side pass) gives
    the same rows and collapses a heavily repeated row per task before the shuffle."""
    return web_stat.select(*WEB_STAT_KEYS, *cols).distinct()


def _usage(spark: SparkSession, data_dir: str, cols: tuple[str, ...] = ()) -> DataFrame:
    return distinct_usage(read_table(spark, data_dir, "web_stat"), cols)


def usage_with_prefix(spark: SparkSession, data_dir: str, prefix: str = "brightcart") -> DataFrame:
    """Distinct usage rows whose domain starts with ``prefix`` (case-sensitive), with the
    calendar day of each row: the input of the daily CPU report."""
    rows = prefix_filter(read_table(spark, data_dir, "web_stat"), "domain", prefix)
    return distinct_usage(rows, ("core", "db", "active_visitor")).withColumn("day", bucket_by_day(F.col("date")))


def db_heavy_usage(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Distinct usage rows whose database usage exceeds ``factor`` times CPU usage."""
    return ratio_filter(_usage(spark, data_dir, ("core", "db", "active_visitor")), "db", "core", factor)


def domain_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains that differ only in letter case (``brightcart.example`` and
    ``Brightcart.example``): per lower-cased domain, each spelling with its distinct
    usage rows, for a decision on merging them. Only groups with two or more spellings."""
    per_spelling = _usage(spark, data_dir).groupBy(F.lower("domain").alias("domain_folded"), "domain").agg(
        F.count(F.lit(1)).alias("rows")
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("domain_folded"))
    return per_spelling.withColumn("spellings", spellings).where(F.col("spellings") > 1).select(
        "domain_folded", "domain", "rows", "spellings"
    )


def avg_usage_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CPU and database usage per domain, ordered by domain descending."""
    return (
        _usage(spark, data_dir, ("core", "db"))
        .groupBy("domain")
        .agg(F.avg("core").alias("average_cpu_usage"), F.avg("db").alias("average_db_usage"))
        .transform(lambda rows: sort_descending(rows, "domain"))
    )


def daily_cpu_usage(spark: SparkSession, data_dir: str, prefix: str = "brightcart") -> DataFrame:
    """Daily sum, minimum and maximum CPU usage for domains starting with ``prefix``
    (case-sensitive). The prefix test reaches the Parquet reader as a pushed filter."""
    rows = prefix_filter(read_table(spark, data_dir, "web_stat"), "domain", prefix)
    return (
        distinct_usage(rows, ("core",))
        .groupBy(bucket_by_day(F.col("date")).alias("day"))
        .agg(
            F.sum("core").cast("long").alias("total_cpu_usage"),
            F.min("core").alias("min_cpu_usage"),
            F.max("core").alias("max_cpu_usage"),
        )
    )


def visitors_by_host(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Active visitors per host over rows where database usage exceeds ``factor`` times
    CPU usage, strictly; null usage drops the row."""
    rows = ratio_filter(_usage(spark, data_dir, ("core", "db", "active_visitor")), "db", "core", factor)
    return (
        rows.groupBy("host")
        .agg(F.sum("active_visitor").cast("long").alias("total_active_visitors"))
    )


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every combination of host, domain and feature, subtotals and grand total
    included; a null grouping column means "all values"."""
    rows = _usage(spark, data_dir, ("core", "db", "active_visitor"))
    return rows.cube("host", "domain", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("core").cast("long").alias("total_core"),
        F.sum("db").cast("long").alias("total_db"),
        F.sum("active_visitor").cast("long").alias("total_visitors"),
    )


def domain_visitor_moving_avg(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Daily active visitors per domain and their trailing ``days``-day average, days
    without rows counting 0. The window runs over at most one row per domain and day."""
    daily = (
        _usage(spark, data_dir, ("active_visitor",))
        .groupBy("domain", bucket_by_day(F.col("date")).alias("day"))
        .agg(F.coalesce(F.sum("active_visitor"), F.lit(0)).cast("long").alias("daily_visitors"))
    )
    w = Window.partitionBy("domain").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("moving_avg_7d", F.sum("daily_visitors").over(w) / F.lit(float(days)))


def top_feature_per_domain_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain and day, the feature with the largest total CPU usage (null totals last,
    ties to the smallest feature). Filtering on rank 1 lets Spark keep only the best row
    per group before the shuffle."""
    totals = (
        _usage(spark, data_dir, ("core",))
        .groupBy("domain", bucket_by_day(F.col("date")).alias("day"), "feature")
        .agg(F.sum("core").cast("long").alias("total_core"))
    )
    w = Window.partitionBy("domain", "day").orderBy(F.col("total_core").desc_nulls_last(), F.col("feature").asc())
    return totals.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(
        "domain", "day", "feature", "total_core"
    )


def usage_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of CPU usage per domain (mergeable sketches)."""
    q = F.percentile_approx("core", [0.5, 0.95], accuracy)
    return (
        _usage(spark, data_dir, ("core",))
        .groupBy("domain")
        .agg(q.alias("_q"))
        .select("domain", F.col("_q")[0].alias("p50_core"), F.col("_q")[1].alias("p95_core"))
    )


def core_db_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of CPU and database usage per domain over rows with both; null
    where there are fewer than two such rows or one of the two never varies."""
    return usage_correlation(_usage(spark, data_dir, ("core", "db")))


def usage_correlation(usage: DataFrame) -> DataFrame:
    both = F.col("core").isNotNull() & F.col("db").isNotNull()
    core, db = (F.when(both, F.col(c).cast("double")) for c in ("core", "db"))
    r = F.try_divide(F.covar_pop(core, db), F.stddev_pop(core) * F.stddev_pop(db))
    return usage.groupBy("domain").agg(F.count_if(both).alias("pairs"), r.alias("correlation"))


def usage_outliers(spark: SparkSession, data_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Rows whose CPU usage exceeds the (domain, feature) mean by more than ``sigmas``
    population standard deviations.

    Group statistics are partial aggregates; joining them back is a shuffle join that
    adaptive execution turns into a broadcast when the statistics prove small, and
    splits when one group is hot.
    """
    rows = _usage(spark, data_dir, ("core",)).where(F.col("core").isNotNull())
    stats = rows.groupBy("domain", "feature").agg(
        F.avg("core").alias("group_mean"), F.stddev_pop("core").alias("group_std")
    )
    return rows.join(stats, ["domain", "feature"]).where(
        F.col("core") > F.col("group_mean") + F.lit(sigmas) * F.col("group_std")
    ).select("host", "domain", "feature", "date", "core", "group_mean", "group_std")


# Expected-result SQL (DuckDB dialect) stating what each report above returns, over views named
# after the tables. Tests run it next to the report and compare the rows.

_USAGE_SQL = """
WITH u AS (SELECT DISTINCT host, domain, feature, date, core, db, active_visitor FROM web_stat)
"""

AVG_USAGE_BY_DOMAIN_SQL = _USAGE_SQL + """
SELECT domain, avg(core) AS average_cpu_usage, avg(db) AS average_db_usage FROM u GROUP BY domain
ORDER BY domain DESC
"""

DAILY_CPU_USAGE_SQL = _USAGE_SQL + """
SELECT date::DATE AS day, sum(core)::BIGINT AS total_cpu_usage, min(core) AS min_cpu_usage, max(core) AS max_cpu_usage
FROM u WHERE starts_with(domain, 'brightcart') GROUP BY day
"""

VISITORS_BY_HOST_SQL = _USAGE_SQL + """
SELECT host, sum(active_visitor)::BIGINT AS total_active_visitors FROM u WHERE db > core * 10 GROUP BY host
"""

USAGE_CUBE_SQL = _USAGE_SQL + """
SELECT host, domain, feature, count(*)::BIGINT AS rows, sum(core)::BIGINT AS total_core, sum(db)::BIGINT AS total_db,
       sum(active_visitor)::BIGINT AS total_visitors
FROM u GROUP BY CUBE (host, domain, feature)
"""

DOMAIN_VISITOR_MOVING_AVG_SQL = _USAGE_SQL + """,
d AS (SELECT domain, date::DATE AS day, coalesce(sum(active_visitor), 0)::BIGINT AS daily_visitors FROM u GROUP BY ALL)
SELECT domain, day, daily_visitors,
       sum(daily_visitors) OVER (PARTITION BY domain ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0
         AS moving_avg_7d
FROM d
"""

TOP_FEATURE_PER_DOMAIN_DAY_SQL = _USAGE_SQL + """,
t AS (SELECT domain, date::DATE AS day, feature, sum(core)::BIGINT AS total_core FROM u GROUP BY ALL)
SELECT domain, day, feature, total_core FROM t
QUALIFY row_number() OVER (PARTITION BY domain, day ORDER BY total_core DESC NULLS LAST, feature) = 1
"""

CORE_DB_CORRELATION_SQL = _USAGE_SQL + """,
b AS (SELECT domain, CASE WHEN db IS NOT NULL THEN core END AS core, CASE WHEN core IS NOT NULL THEN db END AS db FROM u),
c AS (SELECT domain, count(core)::BIGINT AS pairs, corr(core, db) AS r, var_pop(core) AS vx, var_pop(db) AS vy
      FROM b GROUP BY domain)
SELECT domain, pairs, CASE WHEN pairs >= 2 AND vx > 0 AND vy > 0 THEN r END AS correlation FROM c
"""

USAGE_OUTLIERS_SQL = _USAGE_SQL + """,
s AS (SELECT domain, feature, avg(core) AS group_mean, stddev_pop(core) AS group_std FROM u GROUP BY ALL)
SELECT host, u.domain, u.feature, date, core, group_mean, group_std
FROM u JOIN s USING (domain, feature) WHERE core > group_mean + 3 * group_std
"""

USAGE_WITH_PREFIX_SQL = _USAGE_SQL + """
SELECT *, date::DATE AS day FROM u WHERE starts_with(domain, 'brightcart')
"""

DB_HEAVY_USAGE_SQL = _USAGE_SQL + """
SELECT * FROM u WHERE db > core * 10
"""

DOMAIN_CASE_VARIANTS_SQL = _USAGE_SQL + """,
p AS (SELECT lower(domain) AS domain_folded, domain, count(*)::BIGINT AS rows FROM u GROUP BY ALL)
SELECT domain_folded, domain, rows, count(*) OVER (PARTITION BY domain_folded)::BIGINT AS spellings FROM p
QUALIFY count(*) OVER (PARTITION BY domain_folded) > 1
"""

USAGE_PERCENTILES_EXACT_SQL = _USAGE_SQL + """
SELECT domain, quantile_disc(core, 0.5) AS p50_core, quantile_disc(core, 0.95) AS p95_core FROM u GROUP BY domain
"""
