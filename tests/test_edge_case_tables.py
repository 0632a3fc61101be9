"""Tests that randomized and approximate jobs preserve their invariants on edge-case tables."""

import pytest

from faresight.plans import (
    anomalies,
    anomalies_sql,
    bias,
    deliveries,
    deliveries_sql,
    drift,
    drift_sql,
    explanations,
    features,
    features_sql,
    ingest,
    ingest_sql,
    questions,
    stages,
)
from tests.support import collect_by_key, run_sql

pytestmark = pytest.mark.slow

_FITTED = f"(SELECT count(*) >= 2 FROM ({anomalies_sql.TIME_SPLIT}) WHERE is_train)"
_SCORED = f"FROM ({anomalies_sql.TIME_SPLIT}) WHERE NOT is_train AND {_FITTED}"
_DRIFT_MONITOR_DATES_SQL = (
    f"SELECT DISTINCT pickup_date FROM ({deliveries_sql.STREAM_DRIFT_MONITOR})"
)

# Maps each job to a SQL query that returns the expected number of rows.
ROW_COUNT_QUERIES = {
    anomalies.anomaly_scoring: _SCORED,
    anomalies.approx_time_split: "SELECT 1",
    anomalies.approx_zscore_flags: anomalies_sql.ZSCORE_FLAGS,
    explanations.anomaly_explanations: _SCORED,
    bias.reliability_flag_ablation: "FROM range(2)",
    drift.approx_psi_report: drift_sql.PSI_REPORT,
    deliveries.drift_triggered_retrain: deliveries_sql.NEW_TRIP_FEATURES,
    deliveries.retrain_schedule: _DRIFT_MONITOR_DATES_SQL,
    features.seeded_sample: features_sql.VALID_TRIPS,
    ingest.approx_dedupe: ingest_sql.DEDUPE_SIGNATURE,
    ingest.stream_dedupe_bounded: ingest_sql.DEDUPE_SIGNATURE,
    ingest.decode_messages: "SELECT DISTINCT message_no FROM trip_messages",
    questions.classify_questions: "SELECT DISTINCT question_id FROM question_log",
}


@pytest.mark.parametrize("job", ROW_COUNT_QUERIES)
def test_row_count_matches_sql(spark, edge_case_dir, job):
    assert len(job(spark, edge_case_dir).collect()) == len(
        run_sql(ROW_COUNT_QUERIES[job], edge_case_dir)
    )


def test_all_stages_complete_with_expected_row_counts(spark, edge_case_dir):
    table_summaries = collect_by_key(
        stages.run_all_stages(spark, edge_case_dir), "table_name"
    )
    queries = {
        "silver": features_sql.SILVER_FEATURES,
        "excluded": features_sql.EXCLUDED_TRIPS,
        "scored": _SCORED,
        "explained": _SCORED,
        "drift": drift_sql.DRIFT_REPORT,
    }
    for name, query in queries.items():
        assert table_summaries[name]["n_rows"] == len(
            run_sql(query, edge_case_dir)
        ), name


def test_ingests_only_decodable_messages(spark, edge_case_dir):
    ingested = collect_by_key(ingest.message_ingest(spark, edge_case_dir), "message_no")
    decoded_df = ingest.decode_messages(spark, edge_case_dir).filter("status = 'ok'")
    assert ingested.keys() <= collect_by_key(decoded_df, "message_no").keys()
