"""Every job with an exact definition gives the same rows as its expected-result SQL run in
DuckDB over the same tables: the smallest scale and a copy full of nulls, repeated rows
and repeated keys."""

from __future__ import annotations

import os

import pytest

from rillflow.plans import ingest, logs, monitoring, quotes, reports, streams, words
from tests.duckdb_check import differences, duckdb_over

CASES = {
    "parse_logs": (logs.parse_logs, logs.PARSE_LOGS_SQL),
    "log_parse_rejects": (logs.log_parse_rejects, logs.LOG_PARSE_REJECTS_SQL),
    "filter_incidents": (logs.filter_incidents, logs.FILTER_INCIDENTS_SQL),
    "incident_summary": (logs.incident_summary, logs.INCIDENT_SUMMARY_SQL),
    "incident_feed": (logs.incident_feed, logs.INCIDENT_FEED_SQL),
    "level_counts": (logs.level_counts, logs.LEVEL_COUNTS_SQL),
    "incidents_by_day_level": (logs.incidents_by_day_level, logs.INCIDENTS_BY_DAY_LEVEL_SQL),
    "top_incident_addresses": (logs.top_incident_addresses, logs.TOP_INCIDENT_ADDRESSES_SQL),
    "address_first_last_seen": (logs.address_first_last_seen, logs.ADDRESS_FIRST_LAST_SEEN_SQL),
    "address_prefix_rollup": (logs.address_prefix_rollup, logs.ADDRESS_PREFIX_ROLLUP_SQL),
    "address_sessions": (logs.address_sessions, logs.ADDRESS_SESSIONS_SQL),
    "incident_bursts": (logs.incident_bursts, logs.INCIDENT_BURSTS_SQL),
    "incident_templates": (logs.incident_templates, logs.INCIDENT_TEMPLATES_SQL),
    "hourly_volume_anomalies": (logs.hourly_volume_anomalies, logs.HOURLY_VOLUME_ANOMALIES_SQL),
    "late_log_records": (logs.late_log_records, logs.LATE_LOG_RECORDS_SQL),
    "dedup_log_records": (logs.dedup_log_records, logs.DEDUP_LOG_RECORDS_SQL),
    "redelivered_records": (logs.redelivered_records, logs.REDELIVERED_RECORDS_SQL),
    "split_words": (words.split_words, words.SPLIT_WORDS_SQL),
    "word_counts": (words.word_counts, words.WORD_COUNTS_SQL),
    "top_words": (words.top_words, words.TOP_WORDS_SQL),
    "running_word_counts": (words.running_word_counts, words.RUNNING_WORD_COUNTS_SQL),
    "word_bigrams": (words.word_bigrams, words.WORD_BIGRAMS_SQL),
    "casefold_word_counts": (words.casefold_word_counts, words.CASEFOLD_WORD_COUNTS_SQL),
    "sentence_stats_daily": (words.sentence_stats_daily, words.SENTENCE_STATS_DAILY_SQL),
    "document_word_counts": (words.document_word_counts, words.DOCUMENT_WORD_COUNTS_SQL),
    "document_running_word_counts": (words.document_running_word_counts, words.DOCUMENT_RUNNING_WORD_COUNTS_SQL),
    "avg_usage_by_domain": (reports.avg_usage_by_domain, reports.AVG_USAGE_BY_DOMAIN_SQL),
    "daily_cpu_usage": (reports.daily_cpu_usage, reports.DAILY_CPU_USAGE_SQL),
    "visitors_by_host": (reports.visitors_by_host, reports.VISITORS_BY_HOST_SQL),
    "usage_cube": (reports.usage_cube, reports.USAGE_CUBE_SQL),
    "domain_visitor_moving_avg": (reports.domain_visitor_moving_avg, reports.DOMAIN_VISITOR_MOVING_AVG_SQL),
    "top_feature_per_domain_day": (reports.top_feature_per_domain_day, reports.TOP_FEATURE_PER_DOMAIN_DAY_SQL),
    "core_db_correlation": (reports.core_db_correlation, reports.CORE_DB_CORRELATION_SQL),
    "usage_outliers": (reports.usage_outliers, reports.USAGE_OUTLIERS_SQL),
    "csv_table_load": (ingest.csv_table_load, ingest.CSV_TABLE_LOAD_SQL),
    "check_constraints": (ingest.check_constraints, ingest.CHECK_CONSTRAINTS_SQL),
    "csv_load_audit": (ingest.csv_load_audit, ingest.CSV_LOAD_AUDIT_SQL),
    "web_stat_load_job": (streams.web_stat_load_job, streams.WEB_STAT_LOAD_JOB_SQL),
    "typed_load": (ingest.typed_load, ingest.TYPED_LOAD_SQL),
    "bulk_store_job": (ingest.bulk_store_job, ingest.BULK_STORE_JOB_SQL),
    "bulk_key_conflicts": (ingest.bulk_key_conflicts, ingest.BULK_KEY_CONFLICTS_SQL),
    "json_records_load": (ingest.json_records_load, ingest.JSON_RECORDS_LOAD_SQL),
    "json_load_rejects": (ingest.json_load_rejects, ingest.JSON_LOAD_REJECTS_SQL),
    "user_directory": (ingest.user_directory, ingest.USER_DIRECTORY_SQL),
    "title_counts": (ingest.title_counts, ingest.TITLE_COUNTS_SQL),
    "key_value_load": (ingest.key_value_load, ingest.KEY_VALUE_LOAD_SQL),
    "block_latest_values": (ingest.block_latest_values, ingest.BLOCK_LATEST_VALUES_SQL),
    "block_key_stats": (ingest.block_key_stats, ingest.BLOCK_KEY_STATS_SQL),
    "symbol_upsert_job": (ingest.symbol_upsert_job, ingest.SYMBOL_UPSERT_JOB_SQL),
    "symbol_change_history": (ingest.symbol_change_history, ingest.SYMBOL_CHANGE_HISTORY_SQL),
    "quote_daily_returns": (quotes.quote_daily_returns, quotes.QUOTE_DAILY_RETURNS_SQL),
    "quote_moving_averages": (quotes.quote_moving_averages, quotes.QUOTE_MOVING_AVERAGES_SQL),
    "quote_ema": (quotes.quote_ema, quotes.QUOTE_EMA_SQL),
    "quote_monthly_bars": (quotes.quote_monthly_bars, quotes.QUOTE_MONTHLY_BARS_SQL),
    "quote_validation": (quotes.quote_validation, quotes.QUOTE_VALIDATION_SQL),
    "quote_missing_days": (quotes.quote_missing_days, quotes.QUOTE_MISSING_DAYS_SQL),
    "quote_volume_by_company": (quotes.quote_volume_by_company, quotes.QUOTE_VOLUME_BY_COMPANY_SQL),
    "quote_volatility": (quotes.quote_volatility, quotes.QUOTE_VOLATILITY_SQL),
    "quote_return_correlation": (quotes.quote_return_correlation, quotes.QUOTE_RETURN_CORRELATION_SQL),
    "quote_max_drawdown": (quotes.quote_max_drawdown, quotes.QUOTE_MAX_DRAWDOWN_SQL),
    "quote_top_movers_daily": (quotes.quote_top_movers_daily, quotes.QUOTE_TOP_MOVERS_DAILY_SQL),
    "orphan_quote_symbols": (quotes.orphan_quote_symbols, quotes.ORPHAN_QUOTE_SYMBOLS_SQL),
    "log_incident_job": (streams.log_incident_job, streams.LOG_INCIDENT_JOB_SQL),
    "hourly_incident_windows": (streams.hourly_incident_windows, streams.HOURLY_INCIDENT_WINDOWS_SQL),
    "log_archive_job": (streams.log_archive_job, streams.LOG_ARCHIVE_JOB_SQL),
    "word_count_job": (streams.word_count_job, streams.WORD_COUNT_JOB_SQL),
    "stream_running_counts": (streams.stream_running_counts, streams.STREAM_RUNNING_COUNTS_SQL),
    "windowed_word_counts": (streams.windowed_word_counts, streams.WINDOWED_WORD_COUNTS_SQL),
    "scan_symbol_table": (ingest.scan_symbol_table, ingest.SCAN_SYMBOL_TABLE_SQL),
    "usage_with_prefix": (reports.usage_with_prefix, reports.USAGE_WITH_PREFIX_SQL),
    "db_heavy_usage": (reports.db_heavy_usage, reports.DB_HEAVY_USAGE_SQL),
    "land_log_topic": (streams.land_log_topic, streams.LAND_LOG_TOPIC_SQL),
    "web_stat_revision_log": (ingest.web_stat_revision_log, ingest.WEB_STAT_REVISION_LOG_SQL),
    "address_incident_streaks": (logs.address_incident_streaks, logs.ADDRESS_INCIDENT_STREAKS_SQL),
    "domain_case_variants": (reports.domain_case_variants, reports.DOMAIN_CASE_VARIANTS_SQL),
    "symbol_quote_coverage": (quotes.symbol_quote_coverage, quotes.SYMBOL_QUOTE_COVERAGE_SQL),
    "daily_operations_report": (monitoring.daily_operations_report, monitoring.DAILY_OPERATIONS_REPORT_SQL),
    "feed_round_trip_audit": (monitoring.feed_round_trip_audit, monitoring.FEED_ROUND_TRIP_AUDIT_SQL),
    "warnings_before_errors": (monitoring.warnings_before_errors, monitoring.WARNINGS_BEFORE_ERRORS_SQL),
    "trending_words_daily": (monitoring.trending_words_daily, monitoring.TRENDING_WORDS_DAILY_SQL),
    "quote_company_as_of": (monitoring.quote_company_as_of, monitoring.QUOTE_COMPANY_AS_OF_SQL),
    "quote_index_daily": (monitoring.quote_index_daily, monitoring.QUOTE_INDEX_DAILY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    con = duckdb_over(data_dir)
    assert differences(job(spark, data_dir), con, sql) is None
