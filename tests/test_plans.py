"""Plan shape: jobs built from built-in expressions stay in the JVM (no Python step), and
filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import os

import pytest

from rillflow.plans import ingest, logs, reports, streams, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JVM_ONLY = [
    logs.parse_logs,
    logs.incident_summary,
    logs.address_sessions,
    logs.incident_bursts,
    words.word_counts,
    words.running_word_counts,
    words.word_bigrams,
    reports.usage_cube,
    reports.top_feature_per_domain_day,
    streams.web_stat_load_job,
    ingest.json_records_load,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, data_root, job):
    plan = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_casefold_runs_python_on_distinct_words_only(spark, data_root):
    plan = plan_text(words.casefold_word_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "ArrowEvalPython" in plan
    # The Python step sits above the exact counts' aggregation, not on raw occurrences.
    assert plan.index("ArrowEvalPython") < plan.rindex("HashAggregate")


def test_prefix_reaches_the_scan_and_columns_are_pruned(spark, data_root):
    plan = plan_text(reports.daily_cpu_usage(spark, os.path.join(data_root, "sf0.001")))
    assert "StringStartsWith(domain,brightcart)" in plan
    assert "active_visitor" not in plan.split("ReadSchema:")[1].split("\n")[0]
