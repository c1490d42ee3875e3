"""Approximate jobs within their error bounds, and learned jobs on data whose answer is known."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow as pa

from rillflow.plans import logs, quotes, reports, words
from tests.duckdb_check import duckdb_over


def exact(con, sql):
    return {r[0]: r[1:] for r in con.sql(sql).fetchall()}


def test_distinct_addresses_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    want = exact(duckdb_over(data_dir), logs.DISTINCT_ADDRESSES_DAILY_EXACT_SQL)
    got = {r.log_date: r.addresses for r in logs.distinct_addresses_daily_approx(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k][0]) <= 0.05 * want[k][0] for k in want)


def test_distinct_words_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    want = exact(duckdb_over(data_dir), words.DISTINCT_WORDS_DAILY_EXACT_SQL)
    got = {r.day: r.words for r in words.distinct_words_daily_approx(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k][0]) <= 0.05 * want[k][0] for k in want)


def test_heavy_words_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    con = duckdb_over(data_dir)
    counts = exact(con, words.WORD_COUNTS_SQL)
    total = sum(c[0] for c in counts.values())
    got = {r.word: r.estimated_count for r in words.heavy_words_approx(spark, data_dir).collect()}
    must = {w for w, c in counts.items() if c[0] >= 0.001 * total}
    assert must <= got.keys()
    assert all(counts[w][0] >= 0.0005 * total for w in got)
    assert all(abs(got[w] - counts[w][0]) <= 0.05 * counts[w][0] for w in got)


def rank_ok(values, q, value):
    ordered = sorted(values)
    n = len(ordered)
    positions = [i for i, v in enumerate(ordered) if v == value]
    return any(abs(i - q * n) <= 0.01 * n + 1 for i in positions)


def test_word_length_quantiles_are_real_lengths_near_the_rank(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    con = duckdb_over(data_dir)
    lengths = [r[0] for r in con.sql(words._SENTENCE_WORDS_SQL + "SELECT coalesce(len(w), 0) FROM ws").fetchall()]
    row = words.words_per_record_quantiles_approx(spark, data_dir).first()
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert rank_ok(lengths, q, value)


def test_usage_percentiles_are_real_values_near_the_rank(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    con = duckdb_over(data_dir)
    per_domain = {}
    distinct_rows = "SELECT DISTINCT host, domain, feature, date, core FROM web_stat"
    for domain, core in con.sql(f"SELECT domain, core FROM ({distinct_rows}) WHERE core IS NOT NULL").fetchall():
        per_domain.setdefault(domain, []).append(core)
    for r in reports.usage_percentiles_approx(spark, data_dir).collect():
        values = per_domain.get(r.domain)
        if not values:
            assert r.p50_core is None and r.p95_core is None
            continue
        assert rank_ok(values, 0.5, r.p50_core) and rank_ok(values, 0.95, r.p95_core)


def log_record(offset, day, address, level, hour=12):
    value = "\t".join([day.isoformat(), f"{hour:02d}:00:00.00", address, level, "details 42"])
    ts = dt.datetime.combine(day, dt.time(hour), tzinfo=dt.timezone.utc)
    return dict(topic="logs", partition=0, offset=offset, key=None, value=value, ts=ts)


QUOTES_ARROW = pa.schema(
    [
        ("exchange", pa.string()),
        ("symbol", pa.string()),
        ("trade_date", pa.date32()),
        ("open", pa.decimal128(12, 2)),
        ("high", pa.decimal128(12, 2)),
        ("low", pa.decimal128(12, 2)),
        ("close", pa.decimal128(12, 2)),
        ("volume", pa.int64()),
        ("adj_close", pa.decimal128(12, 2)),
    ]
)


def test_return_forecast_recovers_autoregression(spark, table_dir):
    from decimal import Decimal

    rng = np.random.default_rng(5)
    rows, price, r = [], 10000.0, 0.0
    day = dt.date(2024, 1, 1)
    for _ in range(1500):
        r = 0.5 * r + rng.normal(0, 0.01)
        price *= 1 + r
        p = Decimal(f"{price:.2f}")
        rows.append(dict(exchange="X", symbol="ARX", trade_date=day, open=p, high=p, low=p, close=p, volume=1, adj_close=p))
        day += dt.timedelta(days=1)
    table_dir("daily_quotes", rows, QUOTES_ARROW)
    fit = quotes.quote_return_forecast(spark, table_dir.dir).first()
    assert abs(fit.slope - 0.5) < 0.08
