"""Loads and keyed tables on invented lines: typing by position, rejects, upserts."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from rillflow.operators.tables import KeyedTable, committed_attempt, committed_writes, upsert, write_once
from rillflow.plans import ingest
from rillflow.plans.ingest import web_stat_table
from rillflow.plans.streams import load_web_stat_stream
from rillflow.session import run_dir
from rillflow.sources import json_docs
from rillflow.sources.delimited import FILE_ORDER, WEB_STAT_SCHEMA, csv_file_stream
from rillflow.streaming.jobs import StreamRun

LINES_ARROW = pa.schema([("seq", pa.int64()), ("file_name", pa.string()), ("line", pa.string())])
BULK_ARROW = pa.schema([("seq", pa.int64()), ("line", pa.string())])
DOCS_ARROW = pa.schema([("seq", pa.int64()), ("file_name", pa.string()), ("body", pa.string())])
SYMBOL_ARROW = pa.schema([("symbol", pa.string()), ("company", pa.string())])
CHANGES_ARROW = pa.schema(
    [("seq", pa.int64()), ("symbol", pa.string()), ("company", pa.string()), ("changed_at", pa.timestamp("us", tz="UTC"))]
)


def csv_lines(*lines):
    return [{"seq": i, "file_name": "f1.csv", "line": text} for i, text in enumerate(lines)]


def test_csv_lines_typed_by_position_and_rejected_with_first_reason(spark, table_dir):
    table_dir(
        "web_stat_csv",
        csv_lines(
            "NA,shop.example,Login,2026-03-01 10:00:00,12, 42,n/a",
            "EU,shop.example,Login,2026-02-30 10:00:00,1,2,3",
            "EUR,shop.example,Login,2026-03-01 10:00:00,1,2,3",
            ",,Login,2026-03-01 10:00:00,1,2,3",
            "NA,shop.example,Login,2026-03-01 10:00:00,1,2",
            "",
            "AP,shop.example,Search,2026-03-01 10:00:00,1e3,12.5,-7",
        ),
        LINES_ARROW,
    )
    loaded = {r.seq: r for r in ingest.csv_table_load(spark, table_dir.dir).collect()}
    assert sorted(loaded) == [0, 1, 2, 3, 6]
    assert (loaded[0].host, loaded[0].core, loaded[0].db, loaded[0].active_visitor) == ("NA", 12, None, None)
    assert loaded[1].date is None
    assert (loaded[6].core, loaded[6].db, loaded[6].active_visitor) == (None, None, -7)
    rejects = sorted((r.seq, r.reason) for r in ingest.check_constraints(spark, table_dir.dir).collect())
    assert rejects == [(1, "null_date"), (2, "host_too_long"), (3, "null_host"), (4, "field_count")]
    audit = [tuple(r) for r in ingest.csv_load_audit(spark, table_dir.dir).collect()]
    assert audit == [("f1.csv", 7, 1, 4, 2, 2)]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    base = spark.createDataFrame([("AAA", "Old"), ("BBB", "Keep ")], "symbol string, company string")
    changes = spark.createDataFrame(
        [(1, "AAA", "New"), (2, "AAA", None), (3, "ccc", "Fresh")], "seq long, symbol string, company string"
    )
    once = upsert(base, changes, ["symbol"], "seq")
    twice = upsert(once, changes, ["symbol"], "seq")
    expected = [("AAA", None), ("BBB", "Keep "), ("ccc", "Fresh")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_create_keeps_existing_rows_and_writes_new_versions(spark):
    root = run_dir(spark, "keyed-test")
    schema = WEB_STAT_SCHEMA
    keys = ["host", "domain", "feature", "date"]
    row = ("NA", "a.example", "f", dt.datetime(2026, 3, 1), 1, 2, 3)
    KeyedTable(spark, root, schema, keys).create(spark.createDataFrame([row], schema))
    # A second handle on the same folder (as after a restart) keeps the rows.
    again = KeyedTable(spark, root, schema, keys, name="keyed_test_table").create(spark.createDataFrame([], schema))
    assert [tuple(r) for r in again.current().collect()] == [row]
    changed = spark.createDataFrame([(9, *row[:4], 10, 20, 30)], "seq long, " + schema.simpleString()[7:-1])
    result = again.upsert(changed, "seq")
    assert [tuple(r) for r in result.collect()] == [(*row[:4], 10, 20, 30)]
    assert [tuple(r) for r in spark.table("keyed_test_table").collect()] == [(*row[:4], 10, 20, 30)]
    assert again.versions() == [0, 1]
    # Replaying the write that made version 1 changes nothing.
    other = spark.createDataFrame([(10, *row[:4], 0, 0, 0)], "seq long, " + schema.simpleString()[7:-1])
    assert [tuple(r) for r in again.upsert(other, "seq", version=1).collect()] == [(*row[:4], 10, 20, 30)]
    # The first version is untouched: a write never goes over its input.
    assert [tuple(r) for r in spark.read.parquet(committed_attempt(spark, f"{root}/v{0:012d}")).collect()] == [row]


def test_web_stat_load_picks_up_new_files_and_reruns_change_nothing(spark, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    stored_row = ("NA", "a.example", "Login", dt.datetime(2026, 3, 1, 10), 1, 1, 1)
    stored = spark.createDataFrame([stored_row], WEB_STAT_SCHEMA)
    root = str(tmp_path / "load")
    table = web_stat_table(f"{root}/table", stored, FILE_ORDER)
    rows = lambda: [tuple(r)[:7] for r in table.current(spark).collect()]
    run = StreamRun(checkpoint=f"{root}/checkpoint", output=f"{root}/table")
    # Made-up CSV deliveries: a revision of the stored key, a reject, then a later revision.
    (src / "a.csv").write_text("NA,a.example,Login,2026-03-01 10:00:00,5,6,7\nXYZ,a.example,Login,2026-03-01 10:00:00,1,1,1\n")
    load_web_stat_stream(csv_file_stream(spark, str(src)), table, run)
    assert [r[4:] for r in rows()] == [(5, 6, 7)]
    (src / "b.csv").write_text("NA,a.example,Login,2026-03-01 10:00:00,8,9,10\nEU,b.example,Search,2026-03-02 00:00:00,,2,\n")
    load_web_stat_stream(csv_file_stream(spark, str(src)), table, run)
    got = sorted(rows())
    assert got == [
        ("EU", "b.example", "Search", dt.datetime(2026, 3, 2), None, 2, None),
        ("NA", "a.example", "Login", dt.datetime(2026, 3, 1, 10), 8, 9, 10),
    ]
    written = committed_writes(spark, f"{table.path}/batches", "batch_id")
    rejects = load_web_stat_stream(csv_file_stream(spark, str(src)), table, run)
    assert committed_writes(spark, f"{table.path}/batches", "batch_id") == written
    assert [spark.read.parquet(written[k]).count() for k in sorted(written)] == [1, 1, 2]  # a batch writes its own rows only
    assert [(r.file_name, r.reason) for r in rejects.current(spark).collect()] == [("a.csv", "host_too_long")]


def test_file_that_is_read_in_parts_keeps_its_order(spark, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    # Made-up lines: one key revised over and over, so that only the order tells the last one.
    (src / "a.csv").write_bytes(b"".join(b"NA,a.example,Login,2026-03-01 10:00:00,%d,1,1\r\n" % i for i in range(3000)))
    table = web_stat_table(str(tmp_path / "table"), spark.createDataFrame([], WEB_STAT_SCHEMA), FILE_ORDER)
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        load_web_stat_stream(csv_file_stream(spark, str(src)), table, StreamRun(str(tmp_path / "checkpoint"), str(tmp_path / "out")))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", saved)
    (row,) = table.current(spark).collect()
    assert row.core == 2999 and row.seq.part > 0


def test_typed_bulk_load_and_store(spark, table_dir):
    table_dir(
        "bulk_lines",
        [
            {"seq": 0, "line": "acct1\t007\t12\tX\t2026-03-01"},
            {"seq": 1, "line": "acct1\t008\t99999999999\t\t2026-02-30"},
            {"seq": 2, "line": "acct2\t1\t-3\tY\t2026-03-01T10:11:12\textra"},
            {"seq": 3, "line": "\t1\t2"},
            {"seq": 4, "line": "acct3\t5"},
        ],
        BULK_ARROW,
    )
    typed = {r.seq: tuple(r)[1:] for r in ingest.typed_load(spark, table_dir.dir).collect()}
    assert typed == {
        0: ("acct1", "007", 12, "X", dt.datetime(2026, 3, 1)),
        1: ("acct1", "008", None, None, None),
        2: ("acct2", "1", -3, "Y", dt.datetime(2026, 3, 1, 10, 11, 12)),
        3: (None, "1", 2, None, None),
        4: ("acct3", "5", None, None, None),
    }
    stored = sorted(tuple(r) for r in ingest.bulk_store_job(spark, table_dir.dir).collect())
    assert stored == [typed[1], typed[2], typed[4]]


def test_json_documents(spark, table_dir):
    # Made-up user documents, including broken and oddly typed ones.
    bodies = [
        '{\n  "users": [\n    {"id": 1, "name": "Ann", "title": " Dev "},\n    {"id": "2", "name": null},\n    7\n  ]\n}',
        '{"users": []}',
        '{"people": [{"id": 3}]}',
        '[{"id": 4}]',
        '{"users": [{"id": 1, "name": "Ann B", "title": "dev", "team": "x"}',
        '{"users": [{"id": 1, "name": "Ann B", "title": "dev", "team": "x"}]}',
    ]
    table_dir("user_docs", [{"seq": i, "file_name": f"d{i}.json", "body": b} for i, b in enumerate(bodies)], DOCS_ARROW)
    users = sorted(tuple(r) for r in ingest.json_records_load(spark, table_dir.dir).collect())
    assert users == [
        (0, 0, 1, "Ann", " Dev "),
        (0, 1, None, None, None),
        (0, 2, None, None, None),
        (5, 0, 1, "Ann B", "dev"),
    ]
    rejects = sorted((r.seq, r.reason) for r in ingest.json_load_rejects(spark, table_dir.dir).collect())
    assert rejects == [(2, "no_users"), (3, "no_users"), (4, "unparsable")]
    assert [tuple(r) for r in ingest.user_directory(spark, table_dir.dir).collect()] == [(1, "Ann B", "dev", 2)]
    assert [tuple(r) for r in ingest.title_counts(spark, table_dir.dir).collect()] == [("dev", 1)]


def test_symbol_upsert_and_history(spark, table_dir):
    t1 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    table_dir("stock_symbol", [{"symbol": "QRTX", "company": "Quartex "}, {"symbol": "ZED", "company": None}], SYMBOL_ARROW)
    table_dir(
        "symbol_changes",
        [
            {"seq": 1, "symbol": "QRTX", "company": "Quartex Inc", "changed_at": t1},
            {"seq": 2, "symbol": "QRTX", "company": None, "changed_at": t2},
            {"seq": 3, "symbol": " qrtx", "company": "Other", "changed_at": t2},
        ],
        CHANGES_ARROW,
    )
    table = sorted(tuple(r) for r in ingest.symbol_upsert_job(spark, table_dir.dir).collect())
    assert table == [(" qrtx", "Other"), ("QRTX", None), ("ZED", None)]
    history = sorted(tuple(r) for r in ingest.symbol_change_history(spark, table_dir.dir).collect())
    naive = [t.replace(tzinfo=None) for t in (t1, t2)]
    assert history == [
        (" qrtx", 1, "Other", naive[1], None, True),
        ("QRTX", 0, "Quartex ", None, naive[0], False),
        ("QRTX", 1, "Quartex Inc", naive[0], naive[1], False),
        ("QRTX", 2, None, naive[1], None, True),
        ("ZED", 0, None, None, None, True),
    ]


def test_key_value_lines(spark, table_dir):
    lines = ["a\tone", "a\ttwo\twith tab", "no tab here", "\tempty key", "b\t"]
    table_dir("block_lines", [{"seq": i, "line": s} for i, s in enumerate(lines)], BULK_ARROW)
    kv = sorted(tuple(r) for r in ingest.key_value_load(spark, table_dir.dir).collect())
    assert kv == [(0, "a", "one"), (1, "a", "two\twith tab"), (2, "no tab here", None), (3, "", "empty key"), (4, "b", "")]
    latest = sorted(tuple(r) for r in ingest.block_latest_values(spark, table_dir.dir).collect())
    assert latest == [("", "empty key", 3), ("a", "two\twith tab", 1), ("b", "", 4)]
    stats = sorted(tuple(r) for r in ingest.block_key_stats(spark, table_dir.dir).collect())
    assert stats == [("", 1, 9, 9), ("a", 2, 15, 12), ("b", 1, 0, 0)]


def test_write_once_never_overwrites_and_ignores_uncommitted_attempts(spark, tmp_path):
    folder = str(tmp_path / "once")
    # An attempt left behind by a lost job: files but no commit marker.
    debris = tmp_path / "once" / ("attempt=" + "0" * 32)
    debris.mkdir(parents=True)
    (debris / "part-0.parquet").write_bytes(b"not parquet")
    first = write_once(spark.createDataFrame([(1,)], "x int"), folder)
    second = write_once(spark.createDataFrame([(2,)], "x int"), folder)
    assert first == second == committed_attempt(spark, folder)
    assert [r.x for r in spark.read.parquet(first).collect()] == [1]
    assert (debris / "part-0.parquet").exists()


def test_large_documents_are_read_like_small_ones(spark):
    # Made-up documents: members of several kinds, text after the end, broken and missing arrays.
    bodies = [
        '{"users":[{"id":1,"name":"a","title":"t"},{"id":"17"},"x",null,[]]}',
        '{"users":[]}',
        '{"users":[1]} x',
        '{"users":[1]}],[{"a":1}',
        '{"users":[{"id":2},{"id":',
        '{"users":{"id":3}}',
        '{"team":"z"}',
        "[1]",
    ]
    docs = spark.createDataFrame(list(enumerate(bodies)), "seq int, body string")
    view = lambda large: sorted((r.seq, r._status, str(r.e)) for r in json_docs.parse_documents(docs, large=large).selectExpr("seq", "_status", "to_json(_elements) e").collect())
    assert view(0) == view(json_docs.LARGE) and len(view(0)) == len(bodies)
