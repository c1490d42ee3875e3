"""Daily price bars: returns, rolling statistics, recurrences and pairwise correlation."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's Python code with the tasks that run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAR_KEY = ("symbol", "trade_date")


def distinct_bars(quotes: DataFrame, cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per (symbol, trade_date); repeated bars are whole-row copies and count once.

    ``distinct`` plans as a hash aggregate with a map-side pass, so even a bar delivered
    millions of times is collapsed per task before the shuffle; the per-symbol windows
    that follow then shuffle only distinct bars, at most one per symbol and trading day.
    """
    return quotes.select(*BAR_KEY, *cols).distinct()


def by_symbol() -> Window:
    """Rows of one symbol in date order. A symbol has at most one bar per day, so every
    window over it is bounded by its trading days, however large the table grows."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``prev_close`` (previous bar's close; missing days skipped) and ``daily_return``."""
    prev = F.lag("close").over(by_symbol())
    return bars.withColumn("prev_close", prev).withColumn(
        "daily_return", F.try_divide(F.col("close").cast("double"), F.col("prev_close").cast("double")) - F.lit(1.0)
    )


def ema_frame(pdf: pd.DataFrame, alpha: float) -> pd.DataFrame:
    """First bar's ema is its close; each later one is alpha * close + (1 - alpha) * previous ema."""
    pdf = pdf.sort_values("trade_date")
    ema = pdf["close"].astype("float64").ewm(alpha=alpha, adjust=False).mean()
    return pd.DataFrame({"symbol": pdf["symbol"], "trade_date": pdf["trade_date"], "ema": ema})


def ema(bars: DataFrame, n: int = 10) -> DataFrame:
    """Exponential moving average of close per symbol with ``alpha = 2 / (n + 1)``.

    A recurrence has no closed window form that stays numerically stable over long
    histories, so each symbol's bars (one per trading day) are folded in one pandas
    step; symbols spread over tasks by the group shuffle.
    """
    alpha = 2.0 / (n + 1)
    return bars.select("symbol", "trade_date", "close").groupBy("symbol").applyInPandas(
        lambda pdf: ema_frame(pdf, alpha), schema="symbol string, trade_date date, ema double"
    )


def _block_gram(pdf: pd.DataFrame, min_common: int) -> pd.DataFrame:
    """Correlations for all symbol pairs of one block pair from dense return matrices."""
    bi, bj = int(pdf["_bi"].iloc[0]), int(pdf["_bj"].iloc[0])
    wide = pdf.pivot_table(index="trade_date", columns="symbol", values="r", aggfunc="first")
    block_of = pdf.drop_duplicates("symbol").set_index("symbol")["_b"]
    left = [s for s in wide.columns if block_of[s] == bi]
    right = [s for s in wide.columns if block_of[s] == bj]
    empty = pd.DataFrame({"symbol_a": [], "symbol_b": [], "common_days": [], "correlation": []})
    if not left or not right:
        return empty
    xi, xj = wide[left].to_numpy(dtype="float64"), wide[right].to_numpy(dtype="float64")
    mi, mj = ~np.isnan(xi), ~np.isnan(xj)
    xi, xj = np.nan_to_num(xi), np.nan_to_num(xj)
    mi, mj = mi.astype("float64"), mj.astype("float64")
    n = mi.T @ mj
    sx, sy = xi.T @ mj, mi.T @ xj
    sxy = xi.T @ xj
    sxx, syy = (xi * xi).T @ mj, mi.T @ (xj * xj)
    var_x = n * sxx - sx * sx
    var_y = n * syy - sy * sy
    cov = n * sxy - sx * sy
    flat_x = var_x <= 1e-12 * np.maximum(n * sxx, 1e-300)
    flat_y = var_y <= 1e-12 * np.maximum(n * syy, 1e-300)
    with np.errstate(invalid="ignore", divide="ignore"):
        corr = cov / np.sqrt(var_x * var_y)
    corr = np.clip(corr, -1.0, 1.0)
    a_idx, b_idx = np.nonzero(n >= min_common)
    first, second = np.array(left, object)[a_idx], np.array(right, object)[b_idx]
    flat = flat_x[a_idx, b_idx] | flat_y[a_idx, b_idx]
    pairs = pd.DataFrame(
        {
            "symbol_a": np.minimum(first, second),
            "symbol_b": np.maximum(first, second),
            "common_days": n[a_idx, b_idx].astype("int64"),
            "correlation": np.where(flat, np.nan, corr[a_idx, b_idx]),
        }
    )
    # Within one block each pair comes up in both orders, and each symbol with itself.
    pairs = pairs[first < second] if bi == bj else pairs
    return pairs.astype({"correlation": object}).where(pairs.notna(), None)


def pairwise_correlation(returns: DataFrame, min_common: int = 60, block_size: int = 256) -> DataFrame:
    """Pearson correlation of daily returns for every symbol pair sharing at least
    ``min_common`` dates; ``returns`` holds ``symbol, trade_date, r`` with r non-null.

    The result is quadratic in symbols by nature, but no per-date pair rows are made:
    symbols are hashed into blocks of about ``block_size``, each row is sent to the
    block pairs that involve its block, and each block pair computes all its pair
    statistics as dense matrix products (a blocked Gram matrix). Work per task is
    bounded by the block size and the number of dates.
    """
    symbols = returns.select(F.approx_count_distinct("symbol").alias("n")).first()["n"] or 1
    blocks = max(1, math.ceil(symbols / block_size))
    tagged = returns.withColumn("_b", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    spread = tagged.withColumn("_o", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "symbol", "trade_date", "r", "_b",
        F.least("_b", "_o").alias("_bi"),
        F.greatest("_b", "_o").alias("_bj"),
    )
    return spread.groupBy("_bi", "_bj").applyInPandas(
        lambda pdf: _block_gram(pdf, min_common),
        schema="symbol_a string, symbol_b string, common_days bigint, correlation double",
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Largest fall from a running peak of close per symbol, with the earliest trough
    date and the date that peak was first reached (both null when nothing fell)."""
    upto = by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    with_peak = bars.withColumn("_peak", F.max("close").over(upto))
    with_dd = with_peak.withColumn(
        "_dd", F.coalesce(F.lit(1.0) - F.try_divide(F.col("close").cast("double"), F.col("_peak").cast("double")), F.lit(0.0))
    ).withColumn("_peak_since", F.min("trade_date").over(Window.partitionBy("symbol", "_peak")))
    worst = with_dd.groupBy("symbol").agg(
        F.max("_dd").alias("max_drawdown"),
        F.min_by(F.struct("trade_date", "_peak_since"), F.struct(-F.col("_dd"), F.col("trade_date"))).alias("_t"),
    )
    fell = F.col("max_drawdown") > 0
    return worst.select(
        "symbol",
        F.greatest(F.col("max_drawdown"), F.lit(0.0)).alias("max_drawdown"),
        F.when(fell, F.col("_t._peak_since")).alias("peak_date"),
        F.when(fell, F.col("_t.trade_date")).alias("trough_date"),
    )
