"""No result depends on how rows are partitioned: jobs give the same rows with one
shuffle partition and with seven."""

from __future__ import annotations

import os

import pytest

from rillflow.plans import ingest, logs, quotes, reports, words
from tests.duckdb_check import normalised_rows, spark_rows

JOBS = [
    logs.incident_summary,
    logs.address_sessions,
    words.running_word_counts,
    words.word_bigrams,
    reports.top_feature_per_domain_day,
    ingest.symbol_change_history,
    ingest.user_directory,
    quotes.quote_ema,
    quotes.quote_return_correlation,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_for_any_partition_count(spark, data_root, job):
    data_dir = os.path.join(data_root, "odd")
    results = []
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(normalised_rows(spark_rows(job(spark, data_dir))))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert results[0] == results[1]
