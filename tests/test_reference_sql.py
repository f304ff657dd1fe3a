"""Every batch query equals its DuckDB reference SQL, on the smallest tables
and on the odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from ledgerflow.plans import events as ev
from ledgerflow.plans import reference_sql as ref
from ledgerflow.plans import streams as st
from ledgerflow.plans import transactions as tx
from tests.conftest import assert_same_rows, duckdb_frame

CASES = [
    (ev.drop_blank_lines, ref.LINES_WITHOUT_BLANKS_SQL),
    (ev.json_decode_events, ref.DECODED_EVENTS_SQL),
    (ev.quarantined_lines, ref.QUARANTINED_LINES_SQL),
    (st.bad_line_quarantine, ref.QUARANTINED_LINES_SQL),
    (ev.line_quality_summary, ref.LINE_QUALITY_PER_RUN_SQL),
    (ev.quarantine_reason_summary, ref.QUARANTINE_REASONS_PER_RUN_SQL),
    (ev.event_latency, ref.EVENT_LATENCIES_SQL),
    (ev.filter_event_type, ref.PURCHASE_EVENTS_SQL),
    (ev.window_throughput, ref.WINDOW_THROUGHPUT_SQL),
    (ev.window_purchase_volume, ref.WINDOW_PURCHASE_VOLUME_SQL),
    (ev.window_latency_percentiles, ref.WINDOW_LATENCY_PERCENTILES_SQL),
    (ev.window_metrics, ref.WINDOW_METRICS_SQL),
    (ev.peak_window_per_run, ref.PEAK_WINDOW_PER_RUN_SQL),
    (ev.hourly_event_metrics, ref.HOURLY_EVENT_METRICS_SQL),
    (ev.per_second_throughput, ref.LINES_PER_SECOND_SQL),
    (ev.purchase_volume_by_run, ref.PURCHASE_VOLUME_PER_RUN_SQL),
    (ev.clock_skew_report, ref.CLOCK_SKEW_PER_RUN_SQL),
    (ev.late_event_report, ref.LATE_EVENTS_SQL),
    (ev.replayed_event_report, ref.REPLAYED_EVENTS_PER_RUN_SQL),
    (ev.dedup_window_metrics, ref.DEDUPLICATED_WINDOW_METRICS_SQL),
    (ev.latency_percentiles_by_type, ref.LATENCY_PERCENTILES_BY_TYPE_SQL),
    (ev.load_test_report, ref.LOAD_RUN_REPORT_SQL),
    (ev.load_level_report, ref.LOAD_LEVEL_REPORT_SQL),
    (tx.feature_job, ref.FEATURE_TABLE_SQL),
    (tx.deduplicated_feature_job, ref.DEDUPLICATED_FEATURE_TABLE_SQL),
    (tx.log_feature, ref.LOG_AMOUNT_SQL),
    (tx.running_avg, ref.RUNNING_AVERAGE_SQL),
    (tx.deviation_from_running_avg, ref.DEVIATION_FROM_RUNNING_AVERAGE_SQL),
    (tx.category_summary, ref.CATEGORY_SUMMARY_SQL),
    (tx.transaction_validation, ref.VALIDATION_REASONS_SQL),
    (tx.transaction_dedup, ref.DISTINCT_TRANSACTIONS_SQL),
    (tx.user_running_totals, ref.USER_TOTALS_SQL),
    (tx.chunked_transaction_export, ref.ALL_TRANSACTIONS_SQL),
    (tx.user_feature_as_of, ref.USER_FEATURES_AS_OF_SQL),
    (tx.user_category_mix, ref.USER_CATEGORY_MIX_SQL),
    (tx.user_summary, ref.USER_PROFILE_SQL),
    (tx.top_users_by_transactions, ref.TOP_USERS_BY_ROWS_SQL),
    (tx.category_daily_volume, ref.CATEGORY_DAILY_VOLUME_SQL),
    (tx.daily_user_activity, ref.DAILY_USER_ACTIVITY_SQL),
    (tx.amount_percentiles_by_category, ref.AMOUNT_PERCENTILES_BY_CATEGORY_SQL),
    (tx.timestamp_tie_report, ref.TIMESTAMP_TIES_SQL),
    (tx.late_transaction_rows, ref.LATE_ROWS_SQL),
    (tx.round_amounts, ref.ROUNDED_AMOUNTS_SQL),
    (tx.timestamp_to_micros, ref.NANOSECOND_ROUND_TRIP_SQL),
    (tx.transaction_file_stats, ref.LANDING_FILE_STATS_SQL),
    (st.stream_metrics_job, ref.WINDOW_METRICS_SQL),
    (st.stream_tumbling_window, ref.WINDOW_METRICS_SQL),
    (st.stream_lines_source, ref.ALL_EVENT_LINES_SQL),
    (tx.scan_parquet, ref.ALL_TRANSACTIONS_SQL),
    (tx.sink_parquet_overwrite, ref.ALL_TRANSACTIONS_SQL),
    (tx.sort_summary, ref.SORTED_CATEGORY_SUMMARY_SQL),
    (tx.sort_features, ref.FEATURE_TABLE_SQL),
    (st.dedup_window_metrics, ref.DEDUPLICATED_WINDOW_METRICS_SQL),
    (st.stream_category_summary, ref.CATEGORY_SUMMARY_SQL),
    (st.stream_user_running_totals, ref.USER_TOTALS_SQL),
    (st.transaction_event_time_windows, ref.HOURLY_TRANSACTION_WINDOWS_SQL),
]


@pytest.mark.parametrize("table_set", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, small_dir, odd_dir, table_set, query, sql):
    base = small_dir if table_set == "small" else odd_dir
    assert_same_rows(query(spark, base), duckdb_frame(sql, base))
