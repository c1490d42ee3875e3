"""Web-usage reports on an invented fact table: nulls, copies, ratio edges and day edges."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from rillflow.plans import reports

WEB_STAT_ARROW = pa.schema(
    [
        ("host", pa.string()),
        ("domain", pa.string()),
        ("feature", pa.string()),
        ("date", pa.timestamp("us")),
        ("core", pa.int64()),
        ("db", pa.int64()),
        ("active_visitor", pa.int32()),
    ]
)


def usage(host, domain, feature, date, core, db, visitors):
    return dict(host=host, domain=domain, feature=feature, date=date, core=core, db=db, active_visitor=visitors)


D1 = dt.datetime(2026, 3, 1, 23, 59, 59)
D2 = dt.datetime(2026, 3, 2, 0, 0, 0)

ROWS = [
    usage("NA", "brightcart.example", "Login", D1, 10, 200, 5),  # db > core * 10
    usage("NA", "brightcart.example", "Login", D1, 10, 200, 5),  # copy of the row above
    usage("EU", "brightcart.example", "Login", D2, 10, 100, 7),  # db == core * 10
    usage("EU", "Brightcart.example", "login", D2, None, 50, 3),  # null core
    usage("AP", "news.example", "Search", D2, None, None, None),  # all null
]


def test_average_keeps_case_distinct_domains_and_orders_descending(spark, table_dir):
    table_dir("web_stat", ROWS, WEB_STAT_ARROW)
    got = [tuple(r) for r in reports.avg_usage_by_domain(spark, table_dir.dir).collect()]
    assert got == [
        ("news.example", None, None),
        ("brightcart.example", 10.0, 150.0),
        ("Brightcart.example", None, 50.0),
    ]


def test_ratio_filter_is_strict_and_drops_nulls(spark, table_dir):
    table_dir("web_stat", ROWS, WEB_STAT_ARROW)
    assert [tuple(r) for r in reports.visitors_by_host(spark, table_dir.dir).collect()] == [("NA", 5)]


def test_day_boundary_and_case_sensitive_prefix(spark, table_dir):
    table_dir("web_stat", ROWS, WEB_STAT_ARROW)
    got = sorted(tuple(r) for r in reports.daily_cpu_usage(spark, table_dir.dir).collect())
    assert got == [(dt.date(2026, 3, 1), 10, 10, 10), (dt.date(2026, 3, 2), 10, 10, 10)]


def test_cube_has_grand_total(spark, table_dir):
    table_dir("web_stat", ROWS, WEB_STAT_ARROW)
    cube = reports.usage_cube(spark, table_dir.dir)
    total = cube.where("host IS NULL AND domain IS NULL AND feature IS NULL").collect()
    assert [tuple(r) for r in total] == [(None, None, None, 4, 20, 350, 15)]
    # 4 full keys, 4 host-domain, 4 host-feature, 3 domain-feature, 3 hosts, 3 domains, 3 features, 1 total.
    assert cube.count() == 25


def test_moving_average_counts_missing_days_as_zero(spark, table_dir):
    days = [dt.datetime(2026, 3, d, 8) for d in (1, 3, 9)]
    table_dir("web_stat", [usage("NA", "a.example", "f", d, 1, 1, 7) for d in days], WEB_STAT_ARROW)
    got = sorted((r.day.day, r.daily_visitors, r.moving_avg_7d) for r in reports.domain_visitor_moving_avg(spark, table_dir.dir).collect())
    # Day 9 still sees day 3 (six days before it); day 1 has dropped out.
    assert got == [(1, 7, 1.0), (3, 7, 2.0), (9, 7, 2.0)]
