"""Every job that has a SQL statement of its result agrees with it on the sf0.01 tables."""

import os

import pytest

from barwright.plans import bars, evaluation, ingest, reports
from tests.helpers import assert_same_rows, duckdb_frame

CASES = [
    (bars.canonical_bar_table, bars.CANONICAL_BARS_SQL),
    (bars.next_day_feature_table, bars.NEXT_DAY_FEATURES_SQL),
    (bars.same_day_feature_table, bars.SAME_DAY_FEATURES_SQL),
    (bars.newest_first_feature_table, bars.NEXT_DAY_FEATURES_NEWEST_FIRST_SQL),
    (bars.bar_indicator_table, bars.BAR_INDICATORS_SQL),
    (bars.intraday_change_table, bars.INTRADAY_CHANGE_LABELS_SQL),
    (bars.latest_bars_per_ticker_table, bars.LATEST_BARS_PER_TICKER_SQL),
    (bars.latest_bars_global_table, bars.LATEST_BARS_GLOBAL_SQL),
    (bars.watchlist_bar_table, bars.WATCHLIST_BARS_SQL),
    (bars.sorted_bar_export, bars.EXPORT_SORTED_BARS_SQL),
    (ingest.ingest_vendor_bar_table, ingest.INGEST_VENDOR_BARS_SQL),
    (ingest.land_vendor_csv_files, ingest.LAND_VENDOR_CSV_SQL),
    (ingest.load_landing_file_table, ingest.LOAD_LANDING_FILES_SQL),
    (ingest.append_history_table, ingest.APPEND_HISTORY_CSV_SQL),
    (ingest.export_dated_bar_files, ingest.EXPORT_DATED_BARS_SQL),
    (ingest.ingest_trade_bar_table, ingest.INGEST_TRADE_BARS_SQL),
    (ingest.refreshed_bar_table, ingest.REFRESH_LATE_BARS_SQL),
    (ingest.rebuilt_bar_table, ingest.REBUILD_BAR_TABLE_SQL),
    (ingest.filled_gap_table, ingest.FILL_BAR_GAPS_SQL),
    (ingest.landing_file_report, ingest.LANDING_FILE_CHECK_SQL),
    (reports.ingest_plan_table, reports.INGEST_PLAN_SQL),
    (reports.existing_date_table, reports.EXISTING_DATES_SQL),
    (reports.missing_date_table, reports.MISSING_DATES_SQL),
    (reports.gap_summary_table, reports.GAP_SUMMARY_SQL),
    (reports.watchlist_check_table, reports.WATCHLIST_CHECK_SQL),
    (reports.bar_quality_table, reports.BAR_QUALITY_REPORT_SQL),
    (reports.trade_backlog_table, reports.TICKER_COVERAGE_VS_TRADES_SQL),
    (reports.trade_daily_bar_table, reports.TRADE_DAILY_BARS_SQL),
    (reports.deduplicated_trade_table, reports.DEDUPE_TRADES_SQL),
    (reports.late_trade_table, reports.LATE_TRADE_REPORT_SQL),
    (reports.vendor_response_table, reports.VENDOR_RESPONSE_CHECK_SQL),
    (reports.vendor_revision_table, reports.VENDOR_BAR_REVISIONS_SQL),
    (reports.vendor_latest_table, reports.VENDOR_LATEST_BARS_SQL),
    (reports.trade_vendor_reconciliation, reports.RECONCILE_TRADE_BARS_SQL),
    (reports.win_rate_table, reports.WIN_RATE_SQL),
    (reports.win_rate_by_ticker_table, reports.WIN_RATE_BY_TICKER_SQL),
    (reports.return_by_day_of_month_table, reports.RETURN_BY_DAY_OF_MONTH_SQL),
    (reports.daily_breadth_table, reports.DAILY_BREADTH_SQL),
    (reports.ticker_peer_table, reports.TICKER_PEERS_SQL),
    (reports.ticker_summary_table, reports.TICKER_SUMMARY_SQL),
    (reports.feature_drift_table, reports.FEATURE_DRIFT_BY_MONTH_SQL),
    (evaluation.class_weight_table, evaluation.CLASS_WEIGHTS_SQL),
    (evaluation.training_guard_table, evaluation.TRAINING_GUARD_BY_TICKER_SQL),
    (evaluation.persistence_confusion_table, evaluation.PERSISTENCE_CONFUSION_SQL),
    (evaluation.persistence_report_table, evaluation.PERSISTENCE_REPORT_SQL),
    (evaluation.persistence_summary_table, evaluation.PREDICTION_SUMMARY_SQL),
    (evaluation.return_auc_exact_table, evaluation.ROC_AUC_EXACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001).toPandas(), duckdb_frame(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    """The same on tables with NULLs, repeated rows and repeated keys, when that folder is present."""
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no folder of odd tables")
    assert_same_rows(job(spark, odd).toPandas(), duckdb_frame(odd, sql))
