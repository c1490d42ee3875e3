"""Streaming jobs over several micro-batches, a restart from the checkpoint and a replayed
batch: the final tables must equal the batch results and count every record once."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from rillflow.operators.tables import committed_writes
from rillflow.plans.streams import archive_account
from rillflow.sources.topic import topic_file_stream
from rillflow.streaming import jobs
from rillflow.streaming.running_counts import count_ranges, numbered
from rillflow.streaming.sinks import BatchTable, SeenRecords
from tests.conftest import TOPIC_ARROW

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def write_file(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pandas(pd.DataFrame(records, columns=TOPIC_ARROW.names), schema=TOPIC_ARROW, preserve_index=False)
    pq.write_table(table, os.path.join(folder, name))


def sentence(offset, value, minutes=0):
    return dict(topic="sentences", partition=0, offset=offset, key=None, value=value, ts=T0 + dt.timedelta(minutes=minutes))


def log(offset, address, level, details, minutes=0, partition=0):
    value = "\t".join(["2026-03-01", f"12:{minutes:02d}:00.00", address, level, details])
    return dict(topic="logs", partition=partition, offset=offset, key=None, value=value, ts=T0 + dt.timedelta(minutes=minutes))


def run(tmp_path, name):
    return jobs.StreamRun(checkpoint=str(tmp_path / name / "checkpoint"), output=str(tmp_path / name / "out"))


def test_word_counts_survive_restart_and_replay(spark, tmp_path):
    src = str(tmp_path / "src")
    write_file(src, "1.parquet", [sentence(0, "a b a")])
    write_file(src, "2.parquet", [sentence(1, "a c")])
    r = run(tmp_path, "wc")
    sink = jobs.word_count_stream(topic_file_stream(spark, src, max_files_per_trigger=1), r)
    assert sorted(tuple(x) for x in sink.current(spark).collect()) == [("a", 3), ("b", 1), ("c", 1)]
    # After a stop: one redelivered record and one new record arrive.
    write_file(src, "3.parquet", [sentence(1, "a c"), sentence(2, "a")])
    sink = jobs.word_count_stream(topic_file_stream(spark, src, max_files_per_trigger=1), r)
    assert sorted(tuple(x) for x in sink.current(spark).collect()) == [("a", 4), ("b", 1), ("c", 1)]


def test_running_counts_emit_each_number_once(spark, tmp_path):
    src = str(tmp_path / "src")
    write_file(src, "1.parquet", [sentence(0, "a b a")])
    write_file(src, "2.parquet", [sentence(1, "a c")])
    r = run(tmp_path, "rc")
    out = jobs.running_count_stream(topic_file_stream(spark, src, max_files_per_trigger=1), r).current(spark)
    assert sorted(tuple(x) for x in out.collect()) == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 1)]
    write_file(src, "3.parquet", [sentence(1, "a c"), sentence(2, "a")])
    out = jobs.running_count_stream(topic_file_stream(spark, src, max_files_per_trigger=1), r).current(spark)
    assert sorted(tuple(x) for x in out.collect()) == [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 1), ("c", 1)]


def test_incident_job_table_and_feed(spark, tmp_path):
    src = str(tmp_path / "src")
    write_file(src, "1.parquet", [log(0, "1.1.1.1", "ERROR", "boom", 0), log(1, "2.2.2.2", "INFO", "fine", 1)])
    write_file(src, "2.parquet", [log(2, "1.1.1.1", "WARN", "slow", 2), log(3, "1.1.1.1", "INFO", "ok", 3)])
    broken = {**log(9, "", "", "", 3), "value": "no fields"}
    write_file(src, "2b.parquet", [broken, {**broken, "offset": 10, "value": None}, broken])
    r = run(tmp_path, "incidents")
    tables = jobs.log_incident_stream(topic_file_stream(spark, src, max_files_per_trigger=1), r)
    assert [tuple(x)[:4] for x in tables.incidents.current(spark).collect()] == [("1.1.1.1", "WARN", "slow", 2)]
    # Restart with a replayed incident and a new one.
    write_file(src, "3.parquet", [log(2, "1.1.1.1", "WARN", "slow", 2), log(4, "3.3.3.3", "ERROR", "down", 4)])
    tables = jobs.log_incident_stream(topic_file_stream(spark, src, max_files_per_trigger=1), r)
    assert sorted(tuple(x)[:4] for x in tables.incidents.current(spark).collect()) == [
        ("1.1.1.1", "WARN", "slow", 2),
        ("3.3.3.3", "ERROR", "down", 1),
    ]
    feed = sorted((x.offset, x.key, x.value) for x in tables.feed.current(spark).collect())
    assert feed == [
        (0, "1.1.1.1", "1.1.1.1\tERROR\tboom"),
        (2, "1.1.1.1", "1.1.1.1\tWARN\tslow"),
        (4, "3.3.3.3", "3.3.3.3\tERROR\tdown"),
    ]
    rejects = sorted((x.offset, x.reason) for x in tables.rejects.current(spark).collect())
    assert rejects == [(9, "too_few_fields"), (10, "missing")]


def test_hourly_windows_count_late_records(spark, tmp_path):
    src = str(tmp_path / "src")
    write_file(src, "1.parquet", [log(0, "1.1.1.1", "ERROR", "x", 5)])
    # A record arriving much later whose line states an earlier hour still counts.
    late = log(1, "1.1.1.1", "ERROR", "y", 6)
    late["ts"] = T0 + dt.timedelta(days=3)
    write_file(src, "2.parquet", [late, log(2, "1.1.1.1", "WARN", "z", 7)])
    sink = jobs.hourly_incident_stream(topic_file_stream(spark, src, max_files_per_trigger=1), run(tmp_path, "hourly"))
    got = sorted((x.window_start, x.type, x.incidents) for x in sink.current(spark).collect())
    assert got == [(dt.datetime(2026, 3, 1, 12), "ERROR", 2), (dt.datetime(2026, 3, 1, 12), "WARN", 1)]


def test_lagging_partition_and_late_copies(spark, tmp_path):
    src = str(tmp_path / "src")
    days = 24 * 60
    write_file(src, "1.parquet", [sentence(0, "a")])
    write_file(src, "2.parquet", [sentence(1, "b", minutes=9 * days)])
    # A new record that is days older than the newest one counts; copies never do.
    write_file(src, "3.parquet", [sentence(2, "c", minutes=days), sentence(0, "a")])
    write_file(src, "4.parquet", [sentence(3, "b", minutes=2), sentence(1, "b", minutes=9 * days)])
    sink = jobs.word_count_stream(topic_file_stream(spark, src, max_files_per_trigger=1), run(tmp_path, "late"))
    assert sorted(tuple(x) for x in sink.current(spark).collect()) == [("a", 1), ("b", 2), ("c", 1)]


def test_stored_totals_do_not_change_a_table(spark, tmp_path):
    table = BatchTable(str(tmp_path / "counts"), jobs.WORD_COUNT_SCHEMA, jobs.summed("word", total="count"), merge_every=2)
    for i, text in enumerate(["a b", "a", "c a", "b", "d"]):
        counted = spark.createDataFrame([(w, 1) for w in text.split()], jobs.WORD_COUNT_SCHEMA)
        table.add(counted, i)
        table.add(counted, i)  # as after a failure
    assert len(committed_writes(spark, table.path + "/merged", "batch_id")) == 2
    assert sorted(tuple(x) for x in table.current(spark).collect()) == [("a", 3), ("b", 2), ("c", 1), ("d", 1)]
    assert sorted(tuple(x) for x in table.current(spark, before=3).collect()) == [("a", 3), ("b", 1), ("c", 1)]


def test_batch_that_failed_half_way_gives_the_same_tables(spark, tmp_path, monkeypatch):
    src = str(tmp_path / "src")
    write_file(src, "1.parquet", [log(0, "1.1.1.1", "ERROR", "boom", 0), log(1, "2.2.2.2", "WARN", "full", 1)])
    write_file(src, "2.parquet", [log(0, "1.1.1.1", "ERROR", "boom", 0), log(2, "1.1.1.1", "WARN", "slow", 2), {**log(3, "", "", ""), "value": None}])
    add, writes = BatchTable.add, []

    def failing(self, rows, batch_id):
        writes.append(batch_id)
        if len(writes) in failures:
            raise OSError("made up for the test")
        return add(self, rows, batch_id)

    monkeypatch.setattr(BatchTable, "add", failing)
    found = []
    for name, failures in (("whole", ()), ("broken", (2, 7, 12))):
        writes.clear()
        while True:
            try:
                tables = jobs.log_incident_stream(topic_file_stream(spark, src, max_files_per_trigger=1), run(tmp_path, name))
                break
            except Exception as error:
                assert "made up for the test" in str(error)
        found.append([sorted(map(str, t.current(spark).collect())) for t in (tables.incidents, tables.feed, tables.rejects)])
    assert found[0] == found[1] and list(map(len, found[0])) == [2, 3, 1]


def test_seen_records_stay_small(spark, tmp_path):
    seen = SeenRecords(str(tmp_path / "seen"))
    ids = "'t' as topic", "cast(id % 3 as int) as partition", "id div 3 as offset"
    first, all_ids = (spark.range(n).selectExpr(*ids) for n in (900_000, 1_000_000))
    seen.add(first, 0)
    assert seen.new(all_ids.union(all_ids), 1).count() == 100_000
    assert seen.new(all_ids, 0).count() == 1_000_000
    seen.add(all_ids, 1)
    stored = [f for f in (tmp_path / "seen").rglob("*.parquet")]
    assert seen.new(all_ids, 2).count() == 0 and sum(f.stat().st_size for f in stored) < 1_000_000


def test_common_word_is_numbered_in_parts(spark):
    counts = spark.createDataFrame([("a", 10), ("b", 1)], jobs.WORD_COUNT_SCHEMA)
    ranges = count_ranges(counts, spark.createDataFrame([("a", 3)], jobs.WORD_COUNT_SCHEMA), max_range=4)
    assert sorted(tuple(r) for r in ranges.collect()) == [("a", 4, 7), ("a", 8, 11), ("a", 12, 13), ("b", 1, 1)]
    assert sorted(tuple(r) for r in numbered(ranges).collect()) == [("a", n) for n in range(4, 14)] + [("b", 1)]


def test_stream_reads_a_table_stored_as_a_folder_of_part_files(spark, tmp_path):
    # Made-up sentences written the way Spark writes tables: a folder named after the table.
    rows = [("sentences", 0, i, None, "a b", T0) for i in range(3)]
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, ts timestamp")
    table.repartition(3).write.parquet(str(tmp_path / "data" / "sentence_records.parquet"))
    stream = topic_file_stream(spark, str(tmp_path / "data" / "sentence_records.parquet"))
    sink = jobs.word_count_stream(stream, run(tmp_path, "folder"))
    assert sorted(tuple(x) for x in sink.current(spark).collect()) == [("a", 3), ("b", 3)]


def test_log_archive_accounts_for_every_record_after_a_restart(spark, tmp_path):
    src = str(tmp_path / "src")
    first = log(0, "10.0.0.1", "WARN", "disk")
    late = log(1, "10.0.0.2", "INFO", "up") | {"ts": T0 - dt.timedelta(days=3)}
    short = first | {"offset": 2, "value": "only\tthree\tpieces"}
    write_file(src, "1.parquet", [first, first | {"offset": 3, "value": None}])
    r = run(tmp_path, "archive")
    jobs.log_archive_stream(topic_file_stream(spark, src, max_files_per_trigger=1), r)
    # After a stop: a redelivered record, a record of an earlier day and one that does not parse.
    write_file(src, "2.parquet", [first, short])
    write_file(src, "3.parquet", [late])
    tables = jobs.log_archive_stream(topic_file_stream(spark, src, max_files_per_trigger=1), r)
    archive, quarantine = (table.current(spark) for table in tables)
    assert sorted((r.offset, r.reason) for r in quarantine.collect()) == [(2, "too_few_fields"), (3, "missing")]
    days = sorted(tuple(r) for r in archive_account(archive, quarantine).collect())
    assert days == [(dt.date(2026, 2, 26), 1, 1, 0, 0), (dt.date(2026, 3, 1), 3, 1, 2, 1)]
