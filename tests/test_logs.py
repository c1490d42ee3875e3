"""Log jobs on small invented topic tables with the awkward rows spelled out."""

from __future__ import annotations

import datetime as dt

from rillflow.plans import logs
from tests.conftest import TOPIC_ARROW

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def record(offset, value, partition=0, ts=T0, key=None):
    return {"topic": "logs", "partition": partition, "offset": offset, "key": key, "value": value, "ts": ts}


def line(address, level, details, date="2026-03-01", time="12:00:00.00"):
    return "\t".join([date, time, address, level, details])


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_parse_collapses_tabs_ignores_extra_fields_and_rejects_short_lines(spark, table_dir):
    # Made-up log lines: a clean one, a doubled tab, a sixth field, four fields, empty and null values.
    table_dir(
        "log_records",
        [
            record(0, line("1.2.3.4", "WARN", "disk full")),
            record(1, "2026-03-01\t\t12:00:00.00\t1.2.3.4\tWARN\tdisk full"),
            record(2, line("1.2.3.4", "WARN", "disk full") + "\textra"),
            record(3, "2026-03-01\t12:00:00.00\t1.2.3.4\tWARN"),
            record(4, ""),
            record(5, None),
            record(5, None),
        ],
        TOPIC_ARROW,
    )
    parsed = rows(logs.parse_logs(spark, table_dir.dir), "offset", "ip_address", "message_type", "message_details")
    assert parsed == [(o, "1.2.3.4", "WARN", "disk full") for o in (0, 1, 2)]
    rejects = rows(logs.log_parse_rejects(spark, table_dir.dir), "offset", "reason", "raw")
    assert rejects == [
        (3, "too_few_fields", "2026-03-01\t12:00:00.00\t1.2.3.4\tWARN"),
        (4, "missing", ""),
        (5, "missing", None),
    ]


def test_only_exact_warn_and_error_are_incidents(spark, table_dir):
    levels = ["WARN", "ERROR", "warn", "Warn", "FATAL", "ERROR ", "INFO"]
    table_dir("log_records", [record(i, line("9.9.9.9", lv, "x")) for i, lv in enumerate(levels)], TOPIC_ARROW)
    kept = rows(logs.filter_incidents(spark, table_dir.dir), "offset", "type", "total")
    assert kept == [(0, "WARN", 1), (1, "ERROR", 1)]
    counts = dict(rows(logs.level_counts(spark, table_dir.dir), "message_type", "records"))
    assert counts == {lv: 1 for lv in levels}


def test_incident_summary_keeps_latest_and_counts_both_levels_once(spark, table_dir):
    later = T0 + dt.timedelta(minutes=1)
    latest = T0 + dt.timedelta(minutes=2)
    table_dir(
        "log_records",
        [
            record(0, line("1.1.1.1", "ERROR", "first"), ts=T0),
            record(1, line("1.1.1.1", "WARN", "second"), ts=later),
            record(1, line("1.1.1.1", "WARN", "second"), ts=later),  # redelivered copy
            record(2, line("1.1.1.1", "INFO", "third"), ts=latest),
        ],
        TOPIC_ARROW,
    )
    assert rows(logs.incident_summary(spark, table_dir.dir), "ip_address", "type", "details", "total") == [
        ("1.1.1.1", "WARN", "second", 2)
    ]


def test_feed_value_splits_back_into_three_pieces(spark, table_dir):
    table_dir("log_records", [record(0, line("1.1.1.1", "ERROR", "café down now"))], TOPIC_ARROW)
    feed = logs.incident_feed(spark, table_dir.dir).collect()
    assert [(r.topic, r.key, r.value.split("\t")) for r in feed] == [
        ("bolt", "1.1.1.1", ["1.1.1.1", "ERROR", "café down now"])
    ]


def test_sessions_split_on_gaps_over_thirty_minutes(spark, table_dir):
    times = ["12:00:00.00", "12:30:00.00", "13:00:00.01", "13:00:00.01"]
    table_dir(
        "log_records",
        [record(i, line("5.5.5.5", "INFO", "x", time=t)) for i, t in enumerate(times)],
        TOPIC_ARROW,
    )
    got = rows(logs.address_sessions(spark, table_dir.dir), "session_start", "session_end", "records")
    assert got == [
        (dt.datetime(2026, 3, 1, 12, 0), dt.datetime(2026, 3, 1, 12, 30), 2),
        (dt.datetime(2026, 3, 1, 13, 0, 0, 10000), dt.datetime(2026, 3, 1, 13, 0, 0, 10000), 2),
    ]


def test_burst_shows_in_every_overlapping_window(spark, table_dir):
    times = [f"12:00:{s:02d}.00" for s in range(0, 50, 10)]
    table_dir(
        "log_records",
        [record(i, line("7.7.7.7", "ERROR", "x", time=t)) for i, t in enumerate(times)],
        TOPIC_ARROW,
    )
    starts = [r[0] for r in rows(logs.incident_bursts(spark, table_dir.dir), "window_start")]
    assert starts == [dt.datetime(2026, 3, 1, 11, m) for m in range(56, 60)] + [dt.datetime(2026, 3, 1, 12, 0)]


def test_prefix_rollup_levels(spark, table_dir):
    addresses = ["10.1.1.1", "10.1.2.2", "10.2.0.0", "nodots", "one.dot"]
    table_dir("log_records", [record(i, line(a, "WARN", "x")) for i, a in enumerate(addresses)], TOPIC_ARROW)
    got = rows(logs.address_prefix_rollup(spark, table_dir.dir), "level", "p1", "p2", "incidents")
    assert sorted(got, key=str) == sorted(
        [
            (0, None, None, 5),
            (1, "10", None, 3),
            (1, "nodots", None, 1),
            (1, "one", None, 1),
            (2, "10", "10.1", 2),
            (2, "10", "10.2", 1),
        ],
        key=str,
    )


def test_late_records_and_negative_lag(spark, table_dir):
    table_dir(
        "log_records",
        [
            record(0, line("1.1.1.1", "INFO", "x", time="10:00:00.00"), ts=T0),  # two hours late
            record(1, line("1.1.1.1", "INFO", "x", time="11:00:00.00"), ts=T0),  # exactly one hour
            record(2, line("1.1.1.1", "INFO", "x", time="13:00:00.00"), ts=T0),  # from the future
        ],
        TOPIC_ARROW,
    )
    assert rows(logs.late_log_records(spark, table_dir.dir), "offset", "lag_seconds") == [(0, 7200.0)]


def test_incident_streaks_pick_the_longest_run_and_the_earliest_on_ties(spark, table_dir):
    dates = ["2026-03-01", "2026-03-02", "2026-03-04", "2026-03-05", "2026-03-07"]
    rows = [record(i, line("8.8.8.8", "ERROR", "x", date=d)) for i, d in enumerate(dates)]
    rows.append(record(9, line("8.8.8.8", "INFO", "x", date="2026-03-03")))  # not an incident
    table_dir("log_records", rows, TOPIC_ARROW)
    got = [tuple(r) for r in logs.address_incident_streaks(spark, table_dir.dir).collect()]
    assert got == [("8.8.8.8", 2, dt.date(2026, 3, 1), dt.date(2026, 3, 2))]
