"""Check each job that has a SQL equivalent against DuckDB's result on the same tables."""

import pytest

from faresight.operators.canned import CANNED_QUERIES
from faresight.plans import (
    anomalies,
    anomalies_sql,
    bias,
    bias_sql,
    deliveries,
    deliveries_sql,
    drift,
    drift_sql,
    explanations,
    explanations_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    questions,
    questions_sql,
)
from tests.support import assert_matches_sql

JOBS = [
    (ingest.feed_ingest, ingest_sql.CLEAN_MESSAGES),
    (ingest.typed_feed, ingest_sql.TYPED_FEED),
    (ingest.dedupe_signature, ingest_sql.DEDUPE_SIGNATURE),
    (ingest.duplicate_counts, ingest_sql.DUPLICATE_COUNTS),
    (ingest.stream_quality_monitor, ingest_sql.HOURLY_QUALITY),
    (ingest.expect_between, ingest_sql.EXPECT_BETWEEN),
    (ingest.filter_in_range, ingest_sql.FILTER_IN_RANGE),
    (ingest.checked_messages, ingest_sql.CHECKED_MESSAGES),
    (ingest.quarantine, ingest_sql.QUARANTINE),
    (ingest.batch_outcome, ingest_sql.BATCH_OUTCOME),
    (ingest.passenger_summary, ingest_sql.PASSENGER_SUMMARY),
    (ingest.vendor_hour_baseline, ingest_sql.VENDOR_HOUR_BASELINE),
    (ingest.feed_source_reconciliation, ingest_sql.FEED_SOURCE_RECONCILIATION),
    (features.typed_source, features_sql.TYPED_SOURCE),
    (features.valid_trips, features_sql.VALID_TRIPS),
    (features.silver_features, features_sql.SILVER_FEATURES),
    (features.excluded_trips, features_sql.EXCLUDED_TRIPS),
    (features.reserved_zone_trips, features_sql.RESERVED_ZONE_TRIPS),
    (features.route_baseline, features_sql.ROUTE_BASELINE),
    (features.stream_route_baseline, features_sql.ROUTE_BASELINE),
    (features.mean_of_ratios_contrast, features_sql.MEAN_OF_RATIOS_CONTRAST),
    (features.train_only_deviation, features_sql.TRAIN_ONLY_DEVIATION),
    (features.row_accounting, features_sql.ROW_ACCOUNTING),
    (features.low_volume_share, features_sql.LOW_VOLUME_SHARE),
    (features.reason_counts, features_sql.REASON_COUNTS),
    (features.top_excluded, features_sql.TOP_EXCLUDED),
    (features.null_guard, features_sql.NULL_GUARD),
    (features.trimmed_histogram, features_sql.TRIMMED_HISTOGRAM),
    (anomalies.time_split, anomalies_sql.TIME_SPLIT),
    (anomalies.period_bounds, anomalies_sql.PERIOD_BOUNDS),
    (anomalies.feature_moments, anomalies_sql.FEATURE_MOMENTS),
    (anomalies.zscore_flags, anomalies_sql.ZSCORE_FLAGS),
    (anomalies.iforest_score, anomalies_sql.IFOREST_SCORE),
    (anomalies.iforest_flag, anomalies_sql.IFOREST_FLAG),
    (anomalies.flagged_trips, anomalies_sql.FLAGGED_TRIPS),
    (anomalies.method_agreement, anomalies_sql.METHOD_AGREEMENT),
    (anomalies.top_scored, anomalies_sql.TOP_SCORED),
    (anomalies.top_flagged, anomalies_sql.TOP_FLAGGED),
    (anomalies.score_histogram, anomalies_sql.SCORE_HISTOGRAM),
    (anomalies.overview_kpis, anomalies_sql.OVERVIEW_KPIS),
    (explanations.explain_rows, explanations_sql.EXPLAIN_ROWS),
    (explanations.contribution_rows, explanations_sql.CONTRIBUTION_ROWS),
    (explanations.feature_importance, explanations_sql.FEATURE_IMPORTANCE),
    (explanations.case_studies, explanations_sql.CASE_STUDIES),
    (explanations.explain_picklist, explanations_sql.EXPLAIN_PICKLIST),
    (bias.lift_unreliable_route, bias_sql.LIFT_UNRELIABLE_ROUTE),
    (bias.lift_reserved_zones, bias_sql.LIFT_RESERVED_ZONES),
    (bias.flagged_medians, bias_sql.FLAGGED_MEDIANS),
    (bias.over_representation, bias_sql.OVER_REPRESENTATION),
    (drift.drift_report, drift_sql.DRIFT_REPORT),
    (drift.psi_long, drift_sql.PSI_LONG),
    (drift.decile_edges, drift_sql.DECILE_EDGES),
    (drift.psi_bins, drift_sql.PSI_BINS),
    (drift.psi_scenarios, drift_sql.PSI_SCENARIOS),
    (drift.fare_rise_trips, drift_sql.FARE_RISE_TRIPS),
    (drift.psi_report, drift_sql.PSI_REPORT),
    (drift.calendar_psi, drift_sql.CALENDAR_PSI),
    (drift.weekday_shares, drift_sql.WEEKDAY_SHARES),
    (drift.missing_categories, drift_sql.MISSING_CATEGORIES),
    (deliveries.scan_union_by_name, deliveries_sql.SCAN_UNION_BY_NAME),
    (deliveries.schema_diff, deliveries_sql.SCHEMA_DIFF),
    (deliveries.new_trip_features, deliveries_sql.NEW_TRIP_FEATURES),
    (deliveries.silver_late_merge, deliveries_sql.SILVER_LATE_MERGE),
    (deliveries.stream_score_trips, deliveries_sql.STREAM_SCORE_TRIPS),
    (deliveries.stream_drift_monitor, deliveries_sql.STREAM_DRIFT_MONITOR),
    (questions.executive_summary, questions_sql.EXECUTIVE_SUMMARY),
    (questions.revenue_by_hour, questions_sql.REVENUE_BY_HOUR),
    (questions.top_fares, questions_sql.TOP_FARES),
    (questions.avg_tip_by_hour, questions_sql.AVG_TIP_BY_HOUR),
    (questions.popular_routes, questions_sql.POPULAR_ROUTES),
    (questions.expensive_routes, questions_sql.EXPENSIVE_ROUTES),
    (questions.pickup_hotspots, questions_sql.PICKUP_HOTSPOTS),
    (questions.busiest_hours, questions_sql.BUSIEST_HOURS),
    (questions.longest_trips, questions_sql.LONGEST_TRIPS),
    (questions.avg_speed_by_hour, questions_sql.AVG_SPEED_BY_HOUR),
    (questions.vendor_comparison, questions_sql.VENDOR_COMPARISON),
    (questions.top_anomalies, questions_sql.TOP_ANOMALIES),
    (questions.own_query, questions_sql.TRIPS_BY_WEEKDAY_AND_HOUR),
    (questions.list_intents, questions_sql.LIST_INTENTS),
    (questions.route_questions, questions_sql.ROUTE_QUESTIONS),
    (questions.ask_the_data, questions_sql.ASK_THE_DATA),
    (questions.answer_charts, questions_sql.ANSWER_CHARTS),
    (anomalies.injected_anomaly_check, explanations_sql.INJECTED_ANOMALY_CHECK),
]

# Jobs that guarantee output row order.
ORDERED_JOBS = {
    ingest.passenger_summary,
    *(getattr(questions, name) for name in CANNED_QUERIES),
}

# Together these jobs cover most operators, so their edge-case tests always run (not marked slow).
ALWAYS_TESTED_JOBS = {ingest.batch_outcome, anomalies.method_agreement, drift.psi_bins}


def make_job_param(job, statement):
    marks = () if job in ALWAYS_TESTED_JOBS else pytest.mark.slow
    return pytest.param(job, statement, id=job.__name__, marks=marks)


@pytest.mark.parametrize("job, statement", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql_on_sample_tables(spark, data_dir, job, statement):
    assert_matches_sql(
        job(spark, data_dir), statement, data_dir, ordered=job in ORDERED_JOBS
    )


@pytest.mark.parametrize("job, statement", [make_job_param(*entry) for entry in JOBS])
def test_job_matches_sql_on_edge_case_tables(spark, edge_case_dir, job, statement):
    assert_matches_sql(
        job(spark, edge_case_dir), statement, edge_case_dir, ordered=job in ORDERED_JOBS
    )
