"""Rules that only show on rare input: constant columns, short histories, odd text."""

import datetime as dt
import itertools
import random

import pyarrow as pa
import pytest

from rillflow.functions.parsing import strict_integer
from rillflow.operators import quotes as quote_ops
from rillflow.plans import quotes
from rillflow.plans.reports import usage_correlation
from rillflow.sources.json_docs import parse_documents


def test_every_symbol_pair_over_several_blocks(spark):
    rng = random.Random(1)
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    names = [f"S{i:02}" for i in range(30)]
    returns = spark.createDataFrame([(s, d, rng.random()) for s in names for d in days], "symbol string, trade_date date, r double")
    found = quote_ops.pairwise_correlation(returns, min_common=3, block_size=7).collect()
    assert sorted((r.symbol_a, r.symbol_b) for r in found) == list(itertools.combinations(names, 2))


def test_usage_correlation_lists_every_domain(spark):
    rows = [("up", 1, 2), ("up", 2, 4), ("up", 3, 6), ("up", None, 9), ("flat", 5, 1), ("flat", 5, 2), ("none", None, 1), ("one", 1, 1)]
    found = usage_correlation(spark.createDataFrame(rows, "domain string, core long, db long")).collect()
    values = {r.domain: (r.pairs, r.correlation if r.correlation is None else round(r.correlation, 9)) for r in found}
    assert values == {"up": (3, 1.0), "flat": (2, None), "none": (0, None), "one": (1, None)}


def test_integer_text_ends_with_its_digits(spark):
    rows = spark.createDataFrame([("7",), ("-7",), ("7\r",), ("7\n",), ("",)], "t string")
    assert [r.n for r in rows.select(strict_integer(rows.t).alias("n")).collect()] == [7, -7, None, None, None]


@pytest.mark.parametrize(
    ("body", "status"),
    [
        ('{"users": []}', "ok"),
        (' {"users": [1]}\n', "ok"),
        ('{"users": []} junk', "unparsable"),
        ('{"users": []} {"users": []}', "unparsable"),
        ('{"users": []}, {"users": []}', "unparsable"),
        ('{"users": []}]', "unparsable"),
        ('{"users": []}}', "unparsable"),
        ("", "unparsable"),
        ("7", "no_users"),
    ],
)
def test_nothing_may_follow_a_document(spark, body, status):
    docs = spark.createDataFrame([(body,)], "body string")
    assert parse_documents(docs).first()["_status"] == status


def test_every_quoted_symbol_gets_a_forecast(spark, table_dir):
    kinds = {"exchange": pa.string(), "symbol": pa.string(), "trade_date": pa.date32(), "close": pa.float64()}
    days = [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(40)]
    bars = [("X", "LONG", d, 10.0 + i % 3) for i, d in enumerate(days)] + [("X", "NEW", days[0], 5.0), ("X", "ZERO", days[0], 0.0), ("X", "ZERO", days[1], 1.0)]
    table_dir("daily_quotes", [dict(zip(kinds, b)) for b in bars], pa.schema(list(kinds.items())))
    found = {r.symbol: r.predicted_return for r in quotes.quote_return_forecast(spark, table_dir.dir).collect()}
    assert set(found) == {"LONG", "NEW", "ZERO"} and None not in found.values()
