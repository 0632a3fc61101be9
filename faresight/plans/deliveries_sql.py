"""DuckDB SQL equivalents of the jobs that process the next data delivery."""

from faresight.plans.anomalies_sql import scored
from faresight.plans.drift_sql import unpivot_features, psi
from faresight.plans.explanations_sql import contribution_rows
from faresight.plans.features_sql import LABELLED_SILVER, SILVER_FEATURES, silver, valid
from faresight.plans.ingest_sql import parsed_time

SCAN_UNION_BY_NAME = """
SELECT 'trips' AS delivery, * FROM trips
UNION ALL BY NAME
SELECT 'trips_next' AS delivery, * FROM trips_next
"""


def _column_types(table: str) -> str:
    return f"""
    SELECT lower(column_name) AS column_name,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE {table})
    """


SCHEMA_DIFF = "UNION ALL".join(f"""
    SELECT '{table}' AS other_table, column_name, a.data_type AS source_type,
           b.data_type AS other_type,
           CASE WHEN other_type IS NULL THEN 'dropped' WHEN source_type IS NULL THEN 'added'
                WHEN source_type = other_type THEN 'same' ELSE 'retyped' END AS change_kind
    FROM ({_column_types("trips")}) a FULL JOIN ({_column_types(table)}) b USING (column_name)
    """ for table in ("trip_feed", "trips_next"))

NEW_TRIP_FEATURES = silver(valid("trips_next", "2024-02"), valid())

COMBINED_TRIPS = """(
    FROM trips_next UNION ALL BY NAME FROM trips ANTI JOIN trips_next USING (trip_id)
)"""

SILVER_LATE_MERGE = f"""
SELECT after.*, CASE WHEN before.trip_id IS NULL THEN 'inserted'
                     WHEN before IS NOT DISTINCT FROM after THEN 'unchanged'
                     ELSE 'updated' END AS change_kind
FROM ({silver(valid(COMBINED_TRIPS))}) after
LEFT JOIN ({SILVER_FEATURES}) before ON before.trip_id = after.trip_id
"""

_IS_FLAGGED = f"""
coalesce(iso_forest_score > (
    SELECT quantile_cont(iso_forest_score, 0.99) FROM ({scored(LABELLED_SILVER)}) WHERE is_train
), false)
"""

STREAM_SCORE_TRIPS = f"""
SELECT trip_id, pickup_time, pulocationid, dolocationid, has_reliable_route_baseline,
       iso_forest_score, {_IS_FLAGGED} AS iso_forest_flag
FROM ({scored(NEW_TRIP_FEATURES)})
"""

STREAM_DRIFT_MONITOR = f"""
SELECT part AS pickup_date, feature, n_rows, psi, verdict
FROM ({psi(unpivot_features(f"SELECT *, pickup_time::DATE AS part FROM ({NEW_TRIP_FEATURES})"))})
"""

# Requires an additional table, clean_messages, with the records accepted by message ingestion.
MESSAGE_ALERTS = f"""
WITH as_trips AS (
    SELECT * REPLACE ({parsed_time("tpep_pickup_datetime")} AS tpep_pickup_datetime,
                      {parsed_time("tpep_dropoff_datetime")} AS tpep_dropoff_datetime),
           message_no AS trip_id, 0 AS vendorid, 0 AS tolls_amount, 0 AS congestion_surcharge
    FROM clean_messages
), finite AS (
    FROM as_trips WHERE isfinite(trip_distance) AND isfinite(total_amount)
), judged AS MATERIALIZED (
    SELECT *, {_IS_FLAGGED} AS is_flagged FROM ({scored(silver(valid("finite", "%"), valid()))})
), reasons AS (
    FROM ({contribution_rows("FROM judged WHERE is_flagged")}) WHERE feature_rank = 1
)
SELECT message_no, tpep_pickup_datetime AS pickup_time, message.pulocationid, message.dolocationid,
       CASE WHEN message.pulocationid IS NULL OR message.dolocationid IS NULL THEN 'no_route'
            WHEN is_flagged IS NULL THEN 'unfit'
            WHEN is_flagged THEN 'flagged' ELSE 'normal' END AS outcome,
       iso_forest_score, feature AS top_feature, contribution AS top_contribution
FROM as_trips message LEFT JOIN judged USING (trip_id) LEFT JOIN reasons USING (trip_id)
"""
