"""Word jobs on invented sentence records: separators, exact words, running counts."""

from __future__ import annotations

import datetime as dt

from rillflow.functions.text import words_with_positions
from rillflow.operators.words import casefold_word
from rillflow.plans import words
from tests.conftest import TOPIC_ARROW

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def record(offset, value, ts=T0, partition=0):
    return {"topic": "sentences", "partition": partition, "offset": offset, "key": None, "value": value, "ts": ts}


def test_separators_and_exact_words(spark, table_dir):
    table_dir(
        "sentence_records",
        [
            record(0, "Ab ab ab,"),
            record(1, "x y\u001fz w"),
            record(2, None),
            record(3, ""),
            record(4, " \t\n　 "),
        ],
        TOPIC_ARROW,
    )
    got = sorted(tuple(r) for r in words.split_words(spark, table_dir.dir).collect())
    assert got == [
        (0, 0, 0, "Ab"),
        (0, 0, 1, "ab"),
        (0, 0, 2, "ab,"),
        (0, 1, 0, "x"),
        (0, 1, 1, "y"),
        (0, 1, 2, "z w"),
    ]
    counts = {r.word: r["count"] for r in words.word_counts(spark, table_dir.dir).collect()}
    assert counts == {"Ab": 1, "ab": 1, "ab,": 1, "x": 1, "y": 1, "z w": 1}


def test_running_counts_follow_arrival_order(spark, table_dir):
    later = T0 + dt.timedelta(seconds=5)
    table_dir(
        "sentence_records",
        [record(1, "a c", ts=later), record(0, "a b a", ts=T0), record(0, "a b a", ts=T0)],
        TOPIC_ARROW,
    )
    got = sorted((r.offset, r.pos, r.word, r["count"]) for r in words.running_word_counts(spark, table_dir.dir).collect())
    assert got == [(0, 0, "a", 1), (0, 1, "b", 1), (0, 2, "a", 2), (1, 0, "a", 3), (1, 1, "c", 1)]


def test_running_counts_span_many_time_buckets(spark, table_dir):
    # One hot word spread over several days and minutes; counts must run 1..n in order.
    rows = [record(i, "hot", ts=T0 + dt.timedelta(minutes=37 * i)) for i in range(200)]
    table_dir("sentence_records", rows, TOPIC_ARROW)
    got = sorted((r.offset, r["count"]) for r in words.running_word_counts(spark, table_dir.dir).collect())
    assert got == [(i, i + 1) for i in range(200)]


def test_running_counts_when_every_record_shares_one_broker_time(spark, table_dir):
    # A backfill delivered everything with one broker time: order falls to (partition, offset).
    rows = [record(i // 3, "hot cold hot", partition=i % 3) for i in range(300)]
    table_dir("sentence_records", rows, TOPIC_ARROW)
    got = {(r.partition, r.offset, r.pos): r["count"] for r in words.running_word_counts(spark, table_dir.dir).collect()}
    order = sorted((i % 3, i // 3) for i in range(300))
    expected = {}
    for n, (p, o) in enumerate(order):
        expected[(p, o, 0)] = 2 * n + 1
        expected[(p, o, 2)] = 2 * n + 2
        expected[(p, o, 1)] = n + 1
    assert got == expected


def test_bigrams_never_cross_records(spark, table_dir):
    table_dir("sentence_records", [record(0, "a b"), record(1, "c"), record(2, "a b a")], TOPIC_ARROW)
    got = sorted(tuple(r) for r in words.word_bigrams(spark, table_dir.dir).collect())
    assert got == [("a", "b", 2), ("b", "a", 1)]


def test_casefold_word():
    assert casefold_word("The,") == "the"
    assert casefold_word("«Café»") == "café"
    assert casefold_word("...") is None
    assert casefold_word("İ") == "i̇"


def test_top_words_tie_break_by_code_point(spark, table_dir):
    table_dir("sentence_records", [record(0, "b a B c c")], TOPIC_ARROW)
    got = [tuple(r) for r in words.top_words(spark, table_dir.dir, k=3).orderBy("rank").collect()]
    assert got == [(1, "c", 2), (2, "B", 1), (3, "a", 1)]


def test_positions_of_each_different_word(spark):
    texts = {1: "b a b  c\na", 2: "one", 3: "", 4: None, 5: " \t", 6: "A a A"}
    rows = words_with_positions(spark.createDataFrame(list(texts.items()), "id int, text string"), "text", keep=("id",))
    expected = {}
    for key, text in texts.items():
        for i, word in enumerate((text or "").split()):
            expected.setdefault((key, word), []).append(i)
    assert {(r.id, r.word): r.positions for r in rows.collect()} == expected
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
