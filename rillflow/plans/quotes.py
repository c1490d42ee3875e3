"""Jobs over daily price bars (``daily_quotes``) and the stored symbol table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.operators import quotes as ops
from rillflow.session import run_dir
from rillflow.sources.delimited import read_quotes_csv_stream
from rillflow.sources.tables import read_table

QUOTES = "daily_quotes"


def load_quote_files(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest headerless quote CSV files from ``source_dir`` with the declared schema.

    The folder is read as a file stream, so a job left running picks up new files as
    they land; here it runs until the files present are consumed. The Parquet file sink
    commits each micro-batch exactly once through its log and checkpoint, so a restart
    neither loses nor repeats a file. Returns the ingested table.
    """
    root = run_dir(spark, "quotes")
    query = (
        read_quotes_csv_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .queryName("quotes_load")
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/table")


def _bars(spark: SparkSession, data_dir: str, cols: tuple[str, ...]) -> DataFrame:
    return ops.distinct_bars(read_table(spark, data_dir, QUOTES), cols)


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_returns(_bars(spark, data_dir, ("close",)))


def quote_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close return per symbol and trading day."""
    return _returns(spark, data_dir).select("symbol", "trade_date", "close", "prev_close", "daily_return")


def quote_moving_averages(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """``rows``-bar moving average of close (full windows only) and rolling high and low."""
    w = ops.by_symbol().rowsBetween(-(rows - 1), 0)
    bars = _bars(spark, data_dir, ("high", "low", "close"))
    size = F.count(F.lit(1)).over(w)
    return bars.select(
        "symbol",
        "trade_date",
        size.cast("int").alias("rows_in_window"),
        F.when(size == rows, F.avg(F.col("close").cast("double")).over(w)).alias("sma_20"),
        F.max("high").over(w).alias("high_20"),
        F.min("low").over(w).alias("low_20"),
    )


def quote_ema(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Exponential moving average of close per symbol."""
    return ops.ema(_bars(spark, data_dir, ("close",)), n)


def quote_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly open, high, low, close, volume and trading days per symbol."""
    bars = _bars(spark, data_dir, ("open", "high", "low", "close", "volume"))
    return bars.groupBy("symbol", F.trunc("trade_date", "month").alias("month")).agg(
        F.min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        F.sum("volume").cast("long").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("trading_days"),
    )


# Quality rules checked on every bar, each independently, as SQL predicates.
VALIDATION_RULES = (
    ("high_below_low", "high < low"),
    ("open_out_of_range", "open < low OR open > high"),
    ("close_out_of_range", "close < low OR close > high"),
    ("null_volume", "volume IS NULL"),
    ("zero_volume", "volume = 0"),
    ("null_adj_close", "adj_close IS NULL"),
    ("duplicate_row", "copies > 1"),
)


def quote_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule a bar breaks, with the number of rows carrying the bar. The quarantine
    table that this is read from also holds the bar's prices and volume."""
    quotes = read_table(spark, data_dir, QUOTES)
    bars = quotes.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("open", "high", "low", "close", "volume", "adj_close")],
    )
    broken = F.array_compact(
        F.array(*[F.when(F.coalesce(F.expr(rule), F.lit(False)), F.lit(name)) for name, rule in VALIDATION_RULES])
    )
    failing = bars.withColumn("rule", F.explode(broken))
    path = run_dir(spark, "quote_quarantine")
    failing.write.parquet(path)
    return spark.read.schema(failing.schema).parquet(path).select("symbol", "trade_date", "rule", "copies")


def quote_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays strictly inside each symbol's history on which it has no bar."""
    bars = read_table(spark, data_dir, QUOTES).select("symbol", "trade_date")
    span = bars.groupBy("symbol").agg(F.min("trade_date").alias("_first"), F.max("trade_date").alias("_last"))
    inside = span.where(F.datediff("_last", "_first") >= 2).select(
        "symbol",
        F.explode(F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1))).alias("missing_date"),
    )
    weekdays = inside.where(F.dayofweek("missing_date").between(2, 6))
    have = bars.select("symbol", F.col("trade_date").alias("missing_date"))
    return weekdays.join(have, ["symbol", "missing_date"], "left_anti")


def quote_volume_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly volume and bars per symbol, with the stored company name."""
    yearly = _bars(spark, data_dir, ("volume",)).groupBy("symbol", F.year("trade_date").alias("year")).agg(
        F.sum("volume").cast("long").alias("total_volume"),
        F.count(F.lit(1)).cast("int").alias("trading_days"),
    )
    symbols = read_table(spark, data_dir, "stock_symbol").select("symbol", "company")
    return yearly.join(symbols, "symbol", "left").select(
        "symbol", F.col("year").cast("int"), "company", "total_volume", "trading_days"
    )


def quote_volatility(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``rows`` daily returns per symbol."""
    rets = _returns(spark, data_dir).where(F.col("daily_return").isNotNull())
    w = ops.by_symbol().rowsBetween(-(rows - 1), 0)
    return rets.select(
        "symbol",
        "trade_date",
        "daily_return",
        F.when(F.count(F.lit(1)).over(w) == rows, F.stddev_samp("daily_return").over(w)).alias("vol_20"),
    )


def quote_return_correlation(spark: SparkSession, data_dir: str, min_common: int = 60) -> DataFrame:
    """Correlation of daily returns for every symbol pair with enough common days."""
    rets = _returns(spark, data_dir).where(F.col("daily_return").isNotNull()).select(
        "symbol", "trade_date", F.col("daily_return").alias("r")
    )
    return ops.pairwise_correlation(rets, min_common)


def quote_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest peak-to-trough fall in close per symbol, with its dates."""
    return ops.max_drawdown(_bars(spark, data_dir, ("close",)))


def quote_top_movers_daily(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` symbols with the largest absolute return on each trading day.

    Filtering on the row number lets Spark keep only the top ``k`` per day in each task
    before the shuffle by day.
    """
    rets = _returns(spark, data_dir).where(F.col("daily_return").isNotNull())
    w = Window.partitionBy("trade_date").orderBy(F.abs("daily_return").desc(), F.col("symbol").asc())
    return rets.select("trade_date", F.row_number().over(w).alias("rank"), "symbol", "daily_return").where(
        F.col("rank") <= k
    )


def symbol_quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored symbol: first and last quote date, distinct bars, and the share of
    weekdays between those dates that have a bar (null without quotes), to find stale or
    patchy symbols. Symbols are compared exactly; weekdays are counted arithmetically,
    never generated one by one."""
    bars = read_table(spark, data_dir, QUOTES).groupBy("symbol").agg(
        F.count_distinct("trade_date").alias("bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    stored = read_table(spark, data_dir, "stock_symbol").select("symbol", "company")
    joined = stored.join(bars, "symbol", "left")
    return joined.select(
        "symbol",
        "company",
        "first_date",
        "last_date",
        F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
        (F.col("bars") / weekdays_between(F.col("first_date"), F.col("last_date"))).alias("weekday_coverage"),
    )


def weekdays_between(first: Column, last: Column) -> Column:
    """Monday-to-Friday days from ``first`` to ``last``, both included, by arithmetic:
    whole weeks give five each, then the days of the last partial week are counted."""
    days = F.datediff(last, first) + 1
    weeks = F.floor(days / 7)
    # Day of week of ``first`` as 0 (Monday) to 6 (Sunday).
    start = (F.dayofweek(first) + 5) % 7
    rest = days - weeks * 7
    partial = F.greatest(F.least(start + rest, F.lit(5)) - F.least(start, F.lit(5)), F.lit(0)) + F.greatest(
        F.least(start + rest - 7, F.lit(5)), F.lit(0)
    )
    return weeks * 5 + partial


def orphan_quote_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols with quotes but no stored symbol row."""
    bars = read_table(spark, data_dir, QUOTES).select("symbol", "trade_date")
    stored = read_table(spark, data_dir, "stock_symbol").select("symbol")
    return bars.join(stored, "symbol", "left_anti").groupBy("symbol").agg(
        F.count_distinct("trade_date").alias("bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def quote_return_forecast(spark: SparkSession, data_dir: str, min_days: int = 20) -> DataFrame:
    """Next-day return forecast of every quoted symbol from a least-squares AR(1) model
    ``r[t] = intercept + slope * r[t-1]`` fitted on all of the symbol's past returns.
    Symbols with fewer than ``min_days`` pairs of returns take the model fitted on all
    symbols together; one without any return yet counts as having a last return of 0.

    The fit needs only five sums per symbol, combined map-side, so training is one
    aggregation; the last known return comes from the same pass via ``max_by``.
    """
    rets = _returns(spark, data_dir).withColumn("_before", F.lag("daily_return").over(ops.by_symbol()))
    paired = F.col("_before").isNotNull() & F.col("daily_return").isNotNull()
    x, y = (F.when(paired, F.col(c)) for c in ("_before", "daily_return"))
    terms = {"training_days": F.count(x), "_sx": F.sum(x), "_sy": F.sum(y), "_sxx": F.sum(x * x), "_sxy": F.sum(x * y)}
    sums = rets.groupBy("symbol").agg(
        *(F.coalesce(term, F.lit(0)).alias(name) for name, term in terms.items()),
        F.max_by(F.struct("trade_date", F.coalesce("daily_return", F.lit(0.0)).alias("daily_return")), "trade_date").alias("_last"),
    )
    sums = sums.crossJoin(F.broadcast(sums.agg(*(F.sum(name).alias(f"_all{name}") for name in terms))))  # one row
    n, sx, sy, sxx, sxy = (
        F.when(F.col("training_days") >= min_days, F.col(name)).otherwise(F.col(f"_all{name}")).cast("double") for name in terms
    )
    denom = n * sxx - sx * sx
    slope = F.when(denom > 0, (n * sxy - sx * sy) / denom).otherwise(F.lit(0.0))
    fitted = sums.withColumn("slope", slope).withColumn(
        "intercept", F.coalesce(F.try_divide(sy - F.col("slope") * sx, n), F.lit(0.0))
    )
    last = F.col("_last.trade_date")
    next_day = F.when(F.dayofweek(last) == 6, F.date_add(last, 3)).when(
        F.dayofweek(last) == 7, F.date_add(last, 2)
    ).otherwise(F.date_add(last, 1))
    return fitted.select(
        "symbol",
        last.alias("last_trade_date"),
        next_day.alias("forecast_date"),
        (F.col("intercept") + F.col("slope") * F.col("_last.daily_return")).alias("predicted_return"),
        "intercept",
        "slope",
        "training_days",
    )


# Expected-result SQL (DuckDB dialect) stating what each job above returns, over views named
# after the tables. Tests run it next to the job and compare the rows.

_BARS_SQL = """
WITH bars AS (SELECT DISTINCT ON (symbol, trade_date) * FROM daily_quotes),
r AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM bars
),
ret AS (SELECT *, close::DOUBLE / prev_close::DOUBLE - 1 AS daily_return FROM r)
"""

QUOTE_DAILY_RETURNS_SQL = _BARS_SQL + """
SELECT symbol, trade_date, close, prev_close, daily_return FROM ret
"""

QUOTE_MOVING_AVERAGES_SQL = _BARS_SQL + """
SELECT symbol, trade_date, count(*) OVER w::INT AS rows_in_window,
       CASE WHEN count(*) OVER w = 20 THEN avg(close::DOUBLE) OVER w END AS sma_20,
       max(high) OVER w AS high_20, min(low) OVER w AS low_20
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

QUOTE_MONTHLY_BARS_SQL = _BARS_SQL + """
SELECT symbol, date_trunc('month', trade_date)::DATE AS month, arg_min(open, trade_date) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, trade_date) AS close, sum(volume)::BIGINT AS volume, count(*)::INT AS trading_days
FROM bars GROUP BY ALL
"""

QUOTE_VALIDATION_SQL = """
WITH b AS (
  SELECT symbol, trade_date, count(*)::BIGINT AS copies, any_value(open) AS open, any_value(high) AS high,
         any_value(low) AS low, any_value(close) AS close, any_value(volume) AS volume, any_value(adj_close) AS adj_close,
         count(adj_close) AS adj_n
  FROM daily_quotes GROUP BY symbol, trade_date
)
SELECT symbol, trade_date, 'high_below_low' AS rule, copies FROM b WHERE high < low
UNION ALL SELECT symbol, trade_date, 'open_out_of_range', copies FROM b WHERE open < low OR open > high
UNION ALL SELECT symbol, trade_date, 'close_out_of_range', copies FROM b WHERE close < low OR close > high
UNION ALL SELECT symbol, trade_date, 'null_volume', copies FROM b WHERE volume IS NULL
UNION ALL SELECT symbol, trade_date, 'zero_volume', copies FROM b WHERE volume = 0
UNION ALL SELECT symbol, trade_date, 'null_adj_close', copies FROM b WHERE adj_n = 0
UNION ALL SELECT symbol, trade_date, 'duplicate_row', copies FROM b WHERE copies > 1
"""

QUOTE_MISSING_DAYS_SQL = """
WITH s AS (SELECT symbol, min(trade_date) AS f, max(trade_date) AS l FROM daily_quotes GROUP BY symbol),
d AS (SELECT symbol, unnest(generate_series(f + 1, l - 1, INTERVAL 1 DAY))::DATE AS missing_date FROM s WHERE l - f >= 2)
SELECT symbol, missing_date FROM d
WHERE isodow(missing_date) <= 5
  AND NOT EXISTS (SELECT 1 FROM daily_quotes q WHERE q.symbol = d.symbol AND q.trade_date = d.missing_date)
"""

QUOTE_VOLUME_BY_COMPANY_SQL = _BARS_SQL + """
SELECT b.symbol, year(trade_date)::INT AS year, any_value(s.company) AS company, sum(volume)::BIGINT AS total_volume,
       count(*)::INT AS trading_days
FROM bars b LEFT JOIN stock_symbol s ON s.symbol = b.symbol GROUP BY b.symbol, year(trade_date)
"""

QUOTE_VOLATILITY_SQL = _BARS_SQL + """,
x AS (SELECT symbol, trade_date, daily_return FROM ret WHERE daily_return IS NOT NULL)
SELECT symbol, trade_date, daily_return,
       CASE WHEN count(*) OVER w = 20 THEN stddev_samp(daily_return) OVER w END AS vol_20
FROM x WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

QUOTE_RETURN_CORRELATION_SQL = _BARS_SQL + """,
x AS (SELECT symbol, trade_date, daily_return AS r FROM ret WHERE daily_return IS NOT NULL),
p AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*)::BIGINT AS common_days, corr(a.r, b.r) AS c,
         var_pop(a.r) AS va, var_pop(b.r) AS vb
  FROM x a JOIN x b ON a.trade_date = b.trade_date AND a.symbol < b.symbol GROUP BY ALL
)
SELECT symbol_a, symbol_b, common_days, CASE WHEN va > 0 AND vb > 0 THEN c END AS correlation FROM p
WHERE common_days >= 60
"""

QUOTE_MAX_DRAWDOWN_SQL = _BARS_SQL + """,
pk AS (SELECT symbol, trade_date, close, max(close) OVER (PARTITION BY symbol ORDER BY trade_date
                                                         ROWS UNBOUNDED PRECEDING) AS peak FROM bars),
dd AS (SELECT *, 1 - close::DOUBLE / peak::DOUBLE AS dd,
              min(trade_date) OVER (PARTITION BY symbol, peak) AS peak_since FROM pk),
m AS (SELECT symbol, max(dd) AS max_drawdown, arg_min(peak_since, (-dd, trade_date)) AS peak_date,
             arg_min(trade_date, (-dd, trade_date)) AS trough_date FROM dd GROUP BY symbol)
SELECT symbol, greatest(max_drawdown, 0.0) AS max_drawdown,
       CASE WHEN max_drawdown > 0 THEN peak_date END AS peak_date,
       CASE WHEN max_drawdown > 0 THEN trough_date END AS trough_date
FROM m
"""

QUOTE_TOP_MOVERS_DAILY_SQL = _BARS_SQL + """
SELECT trade_date, rank, symbol, daily_return FROM (
  SELECT trade_date, row_number() OVER (PARTITION BY trade_date ORDER BY abs(daily_return) DESC, symbol)::INT AS rank,
         symbol, daily_return
  FROM ret WHERE daily_return IS NOT NULL
) WHERE rank <= 5
"""

ORPHAN_QUOTE_SYMBOLS_SQL = """
SELECT symbol, count(DISTINCT trade_date)::BIGINT AS bars, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM daily_quotes q WHERE NOT EXISTS (SELECT 1 FROM stock_symbol s WHERE s.symbol = q.symbol) GROUP BY symbol
"""

SYMBOL_QUOTE_COVERAGE_SQL = """
WITH b AS (SELECT symbol, count(DISTINCT trade_date)::BIGINT AS bars, min(trade_date) AS f, max(trade_date) AS l
           FROM daily_quotes GROUP BY symbol),
w AS (SELECT symbol, count(*) AS weekdays FROM (
        SELECT symbol, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS d FROM b) WHERE isodow(d) <= 5
      GROUP BY symbol)
SELECT s.symbol, s.company, b.f AS first_date, b.l AS last_date, coalesce(b.bars, 0)::BIGINT AS bars,
       b.bars / w.weekdays AS weekday_coverage
FROM stock_symbol s LEFT JOIN b ON b.symbol = s.symbol LEFT JOIN w ON w.symbol = s.symbol
"""

QUOTES_LOAD_SQL = """
SELECT exchange, symbol, trade_date, open, high, low, close, volume, adj_close FROM daily_quotes
"""

QUOTE_EMA_SQL = """
WITH RECURSIVE b AS (
  SELECT symbol, trade_date, close::DOUBLE AS c, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn
  FROM (SELECT DISTINCT symbol, trade_date, close FROM daily_quotes)
),
e(symbol, rn, trade_date, ema) AS (
  SELECT symbol, rn, trade_date, c FROM b WHERE rn = 1
  UNION ALL
  SELECT b.symbol, b.rn, b.trade_date, (2.0 / 11) * b.c + (1 - 2.0 / 11) * e.ema
  FROM e JOIN b ON b.symbol = e.symbol AND b.rn = e.rn + 1
)
SELECT symbol, trade_date, ema FROM e
"""
