"""Each job with a SQL statement of its result gives the same rows as DuckDB."""

import pytest

from lanewatch.plans import detect, load, preprocess, reports, result_sql as R
from tests.compare import assert_same

CASES = [
    ("drop_incomplete_lines", R.DROP_INCOMPLETE_LINES_SQL),
    ("impute_line_medians", R.FILL_MEDIANS_SQL),
    ("fill_unknown_labels", R.FILL_UNKNOWN_LABELS_SQL),
    ("parse_order_dates", R.PARSED_DATES_SQL),
    ("derive_delivery_delay", R.CLEAN_LINES_SQL),
    ("lane_scorecard", R.LANE_SCORECARD_SQL),
    ("first_line_per_order", R.FIRST_LINE_PER_ORDER_SQL),
    ("attach_lane_id", R.LINE_LANE_IDS_SQL),
    ("quarantine_rejected_lines", R.REJECTED_LINES_SQL),
    ("exact_copy_audit", R.EXACT_COPIES_SQL),
    ("preprocess_order_lines", R.CLEAN_ORDERS_SQL),
    ("preprocess_summary", R.PREPROCESS_SUMMARY_SQL),
    ("monthly_delay_trend", R.MONTHLY_DELAY_TREND_SQL),
    ("late_flag_agreement", R.LATE_FLAG_AGREEMENT_SQL),
    ("lane_late_rate_rollup", R.LANE_LATE_RATE_ROLLUP_SQL),
    ("lane_month_scorecard", R.LANE_MONTH_SCORECARD_SQL),
    ("ship_date_consistency", R.SHIP_DATE_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(preprocess, name)(spark, data_dir), data_dir, sql)




STORED_CASES = [
    (detect.anomaly_rate, R.ANOMALY_RATE_SQL),
    (detect.risk_tier_counts, R.RISK_TIER_COUNTS_SQL),
    (reports.report_risk_summary, R.RISK_SUMMARY_SQL),
    (reports.anomaly_feature_profile, R.FEATURE_PROFILE_SQL),
    (detect.normalize_anomaly_scores, R.NORMALIZED_SCORES_SQL),
    (load.order_delivery_history, R.DELIVERY_HISTORY_SQL),
    (load.store_row_counts, R.STORE_ROW_COUNTS_SQL),
    (load.check_store_constraints, R.STORE_VIOLATIONS_SQL),
    (detect.scan_order_features, R.ORDER_FEATURES_SQL),
    (detect.prepare_anomaly_features, R.FILLED_FEATURES_SQL),
    (reports.report_lane_late_rate, R.LANE_LATE_RATE_PANEL_SQL),
    (reports.report_anomaly_detail, R.ANOMALY_DETAIL_PANEL_SQL),
    (reports.report_lane_risk, R.LANE_RISK_PANEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", STORED_CASES, ids=[c[0].__name__ for c in STORED_CASES])
def test_stored_table_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)
