"""Check that every query expressible in SQL matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from regulars.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    retention,
    retention_sql,
    screening,
    screening_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_same_rows, run_duckdb
from tests.conftest import LARGE_DATA_SETTINGS

SQL_BY_QUERY = {
    features.filter_status: features_sql.FAILED_ORDERS,
    features.order_flags: features_sql.ORDER_FLAGS,
    features.order_gaps: features_sql.ORDER_GAPS,
    features.month_bounds: features_sql.MONTH_BOUNDS,
    features.month_calendar: features_sql.MONTH_CALENDAR,
    features.monthly_activity: features_sql.MONTHLY_ACTIVITY,
    features.monthly_series: features_sql.MONTHLY_SERIES,
    features.monthly_trends: features_sql.MONTHLY_TRENDS,
    features.zero_filled_trends: features_sql.ZERO_FILLED_TRENDS,
    features.favourite_values: features_sql.FAVOURITE_VALUES,
    features.profile_counts: features_sql.PROFILE_COUNTS,
    features.restaurant_profile: features_sql.RESTAURANT_PROFILE,
    features.success_profile: features_sql.SUCCESS_PROFILE,
    features.failed_profile: features_sql.FAILED_PROFILE,
    features.customer_features: features_sql.CUSTOMER_FEATURES,
    features.legacy_customer_features: features_sql.LEGACY_CUSTOMER_FEATURES,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.feature_snapshots: features_sql.FEATURE_SNAPSHOTS,
    ingest.load_order_files: ingest_sql.LOAD_ORDER_FILES,
    ingest.load_label_files: ingest_sql.LOAD_LABEL_FILES,
    ingest.order_file_report: ingest_sql.ORDER_FILE_REPORT,
    ingest.labelled_features_from_files: ingest_sql.LABELLED_FEATURES_FROM_FILES,
    ingest.order_log_audit: ingest_sql.ORDER_LOG_AUDIT,
    ingest.label_audit: ingest_sql.LABEL_AUDIT,
    ingest.repeated_orders: ingest_sql.REPEATED_ORDERS,
    ingest.merge_order_feed: ingest_sql.MERGED_ORDERS,
    ingest.refresh_customer_features: ingest_sql.REFRESHED_FEATURES,
    evaluation.binary_f1: evaluation_sql.BINARY_F1,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.f1_by_segment: evaluation_sql.F1_BY_SEGMENT,
    evaluation.select_best_model: evaluation_sql.MODEL_RANKING,
    evaluation.champion_challenge: evaluation_sql.CHAMPION_CHALLENGE,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.ranking_quality: evaluation_sql.RANKING_QUALITY,
    evaluation.calibration_and_lift: evaluation_sql.CALIBRATION_AND_LIFT,
    evaluation.winback_targets: evaluation_sql.WINBACK_TARGETS,
    retention.derive_return_labels: retention_sql.RETURN_LABELS,
    retention.cohort_retention: retention_sql.COHORT_RETENTION,
    retention.monthly_customer_flows: retention_sql.MONTHLY_CUSTOMER_FLOWS,
    retention.time_to_second_order: retention_sql.TIME_TO_SECOND_ORDER,
    retention.activity_forecast: retention_sql.ACTIVITY_FORECAST,
    retention.restaurant_repeat_ranking: retention_sql.RESTAURANT_REPEAT_RANKING,
    retention.failure_recovery: retention_sql.FAILURE_RECOVERY,
    retention.rfm_scores: retention_sql.RFM_SCORES,
    retention.return_rate_by_favourite: retention_sql.RETURN_RATE_BY_FAVOURITE,
    retention.return_rate_by_first_order: retention_sql.RETURN_RATE_BY_FIRST_ORDER,
    retention.recency_rule_search: retention_sql.RECENCY_RULE_SEARCH,
    screening.feature_summary: screening_sql.FEATURE_SUMMARY,
    screening.feature_correlations: screening_sql.FEATURE_CORRELATIONS,
    screening.approx_heavy_customers: screening_sql.HEAVY_CUSTOMERS,
    streams.stream_land_orders: streams_sql.LANDED_ORDERS,
    streams.stream_failure_rates: streams_sql.FAILURE_RATES,
    streams.stream_retry_sessions: streams_sql.RETRY_SESSIONS,
    streams.stream_customer_totals: streams_sql.CUSTOMER_TOTALS,
    streams.stream_monthly_activity: streams_sql.CURRENT_MONTHLY_ACTIVITY,
    streams.stream_returned_customers: streams_sql.RETURNED_CUSTOMERS,
    streams.stream_model_quality: streams_sql.MODEL_QUALITY,
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def runs(request, spark):
    """Yield a data directory and a future for each selected query run against it.

    The edge-case dataset (``awkward_dir``) exercises the large-data code paths. Queries run
    concurrently because a single query leaves cores idle.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "awkward_dir":
        for key, value in LARGE_DATA_SETTINGS.items():
            session.conf.set(key, value)

    def run_query(query):
        return query(session, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.parent is request.node
    }
    yield data_dir, {
        query: pool.submit(run_query, query)
        for query in SQL_BY_QUERY
        if query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(runs, query):
    data_dir, futures = runs
    assert_same_rows(futures[query].result(), run_duckdb(data_dir, SQL_BY_QUERY[query]))
