"""Properties checked on generated inputs against plain-Python versions of each rule."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillflow.functions.text import words
from rillflow.operators import logs
from rillflow.operators.ordering import exclusive_prefix_sum, id_buckets, running_count
from rillflow.operators.tables import upsert

# Java's Character.isWhitespace set: the characters that separate words.
JAVA_WHITESPACE = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f     　") | {
    chr(c) for c in itertools.chain(range(0x2000, 0x2007), range(0x2008, 0x200B))
}

TEXT_ALPHABET = st.sampled_from(list("ab,Éé.́中") + sorted(JAVA_WHITESPACE) + [" ", " ", " "])

FAST = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_words(text):
    out, current = [], []
    for ch in text:
        if ch in JAVA_WHITESPACE:
            if current:
                out.append("".join(current))
                current = []
        else:
            current.append(ch)
    if current:
        out.append("".join(current))
    return out


@FAST
@given(st.lists(st.text(TEXT_ALPHABET, max_size=12), min_size=1, max_size=8))
def test_words_match_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: list(r.w) for r in df.select("id", words(F.col("text")).alias("w")).collect()}
    assert got == {i: python_words(t) for i, t in enumerate(texts)}


LINE_PIECES = st.lists(st.sampled_from(["", "2026-03-01", "1.2.3.4", "WARN", "ERROR", "x y"]), max_size=7)


@FAST
@given(st.lists(st.one_of(st.none(), LINE_PIECES.map("\t".join)), min_size=1, max_size=10))
def test_parsed_and_rejected_split_every_record(spark, values):
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    parsed = {r.offset for r in logs.parse_logs(df).collect()}
    rejected = {r.offset for r in logs.log_rejects(df).collect()}
    assert parsed.isdisjoint(rejected)
    assert parsed | rejected == set(range(len(values)))
    expected = {i for i, v in enumerate(values) if v is not None and len([p for p in v.split("\t") if p]) >= 5}
    assert parsed == expected


KEYS = st.sampled_from(["a", "b", "c", "A", " a"])


@FAST
@given(
    st.dictionaries(KEYS, st.one_of(st.none(), st.text("xyz", max_size=3))),
    st.lists(st.tuples(KEYS, st.one_of(st.none(), st.text("xyz", max_size=3))), max_size=8),
)
def test_upsert_matches_a_dictionary_and_is_idempotent(spark, stored, changes):
    base = spark.createDataFrame(list(stored.items()), "symbol string, company string")
    ch = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(changes)], "seq long, symbol string, company string")
    expected = dict(stored)
    for key, value in changes:
        expected[key] = value
    once = upsert(base, ch, ["symbol"], "seq")
    assert dict(tuple(r) for r in once.collect()) == expected
    assert dict(tuple(r) for r in upsert(once, ch, ["symbol"], "seq").collect()) == expected


@FAST
@given(st.lists(st.tuples(st.sampled_from("pqr"), st.integers(0, 40)), min_size=1, max_size=40))
def test_running_count_equals_brute_force(spark, rows):
    # Unique order per key: (t, i); buckets of 16 and 4 make several coarse and fine ranges.
    data = [(k, t, i) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t int, i int")
    got = running_count(df, "k", ["t", "i"], [F.floor(F.col("t") / 16), F.floor(F.col("t") / 4)])
    result = {(r.k, r.t, r.i): r["count"] for r in got.collect()}
    expected = {}
    for k, t, i in data:
        expected[(k, t, i)] = sum(1 for k2, t2, i2 in data if k2 == k and (t2, i2) <= (t, i))
    assert result == expected


@FAST
@given(st.lists(st.tuples(st.sampled_from(["1.1.1.1", "2.2.2.2"]), st.sampled_from(["WARN", "ERROR", "INFO"]), st.integers(0, 5)), min_size=1, max_size=15))
def test_incident_table_equals_brute_force(spark, events):
    rows = [(0, i, f"2026-03-01\t00:00:00.00\t{a}\t{lv}\td{i}", i * 10 + s) for i, (a, lv, s) in enumerate(events)]
    df = spark.createDataFrame(rows, "partition int, offset long, value string, n long").withColumn(
        "ts", F.timestamp_seconds("n")
    )
    incidents = logs.filter_incidents(logs.parse_logs(df), keep=("ts", "partition", "offset"))
    got = {r.ip_address: (r.type, r.details, r.total) for r in logs.incident_table(incidents).collect()}
    expected = {}
    for i, (a, lv, s) in enumerate(events):
        if lv in ("WARN", "ERROR"):
            order = (i * 10 + s, 0, i)
            best = expected.get(a)
            total = (best[3] if best else 0) + 1
            if best is None or order > best[0]:
                expected[a] = (order, lv, f"d{i}", total)
            else:
                expected[a] = (*best[:3], total)
    assert got == {a: (v[1], v[2], v[3]) for a, v in expected.items()}


@FAST
@given(st.dictionaries(st.integers(-(2**62), 2**62), st.integers(0, 1000), min_size=1, max_size=30))
def test_prefix_sum_equals_brute_force(spark, values):
    df = spark.createDataFrame(list(values.items()), "id long, v long")
    expected = {}
    total = 0
    for key in sorted(values):
        expected[key] = total
        total += values[key]
    for buckets in (None, id_buckets(F.col("id"))):
        got = exclusive_prefix_sum(df, "id", "v", "before", buckets)
        assert {r.id: r.before for r in got.collect()} == expected
