"""DuckDB SQL equivalents of the canned queries and question routing jobs."""

from faresight.plans.anomalies_sql import ORDER_BY_SCORE, FLAGGED_TRIPS
from faresight.plans.features_sql import (
    ROUTE_BASELINE,
    VALID_TRIPS,
    exact_mean,
    exact_sum,
)

EXECUTIVE_SUMMARY = f"""
SELECT count(*) AS total_trips, round({exact_sum("total_amount")}) AS total_revenue,
       {exact_mean("fare_amount")} AS avg_fare, {exact_mean("trip_distance")} AS avg_distance_miles
FROM ({VALID_TRIPS})
"""

REVENUE_BY_HOUR = f"""
SELECT hour_of_day, round({exact_sum("total_amount")}) AS revenue
FROM ({VALID_TRIPS}) GROUP BY hour_of_day ORDER BY hour_of_day
"""

TOP_FARES = f"""
SELECT trip_id, pulocationid, dolocationid, trip_distance, fare_amount, total_amount
FROM ({VALID_TRIPS}) ORDER BY fare_amount DESC, trip_id LIMIT 20
"""

AVG_TIP_BY_HOUR = f"""
SELECT hour_of_day, {exact_mean("tip_amount")} AS avg_tip
FROM ({VALID_TRIPS}) GROUP BY hour_of_day ORDER BY hour_of_day
"""

POPULAR_ROUTES = f"""
SELECT pulocationid, dolocationid, count(*) AS trips, {exact_mean("fare_amount")} AS avg_fare
FROM ({VALID_TRIPS}) GROUP BY pulocationid, dolocationid
ORDER BY count(*) DESC, pulocationid, dolocationid LIMIT 20
"""

EXPENSIVE_ROUTES = f"""
SELECT pulocationid, dolocationid, route_trip_count, route_avg_fare_per_mile AS avg_fare_per_mile
FROM ({ROUTE_BASELINE}) WHERE has_reliable_route_baseline
ORDER BY avg_fare_per_mile DESC, pulocationid, dolocationid LIMIT 20
"""

PICKUP_HOTSPOTS = f"""
SELECT pulocationid, count(*) AS trips
FROM ({VALID_TRIPS}) GROUP BY pulocationid ORDER BY count(*) DESC, pulocationid LIMIT 15
"""

BUSIEST_HOURS = f"""
SELECT hour_of_day, count(*) AS trips FROM ({VALID_TRIPS}) GROUP BY hour_of_day ORDER BY hour_of_day
"""

LONGEST_TRIPS = f"""
SELECT trip_id, pulocationid, dolocationid, trip_distance, duration_minutes, fare_amount
FROM ({VALID_TRIPS}) ORDER BY trip_distance DESC, trip_id LIMIT 20
"""

AVG_SPEED_BY_HOUR = f"""
SELECT hour_of_day, {exact_mean("speed_mph", 10)} AS avg_speed
FROM ({VALID_TRIPS}) GROUP BY hour_of_day ORDER BY hour_of_day
"""

VENDOR_COMPARISON = f"""
SELECT vendor_id, count(*) AS trips,
       {exact_mean("fare_amount")} AS avg_fare, {exact_mean("tip_amount")} AS avg_tip
FROM ({VALID_TRIPS}) GROUP BY vendor_id ORDER BY count(*) DESC, vendor_id NULLS LAST
"""

TOP_ANOMALIES = f"""
SELECT trip_id, pulocationid, dolocationid, trip_distance, speed_mph, fare_per_mile,
       round(iso_forest_score, 4) AS unusualness_score
FROM ({FLAGGED_TRIPS}) {ORDER_BY_SCORE} LIMIT 20
"""

TRIPS_BY_WEEKDAY_AND_HOUR = f"""
SELECT day_of_week, hour_of_day, count(*) AS trips FROM ({VALID_TRIPS}) GROUP BY ALL
"""

LIST_INTENTS = """
SELECT category, list(intent_name ORDER BY menu_order, intent_name) AS intent_names,
       count(*)::INT AS n_intents
FROM intent_catalog GROUP BY category
"""

ROUTE_QUESTIONS = r"""
SELECT question_id, routed_intent, coalesce(routed_intent, menu_intent) AS final_intent
FROM (
    SELECT DISTINCT question_id, menu_intent, (
        SELECT intent_name FROM intent_catalog
        WHERE regexp_matches(question, '[^\t-\r\x{85}\p{Z}]') AND reply_status = 200
          AND coalesce(latency_ms, 0) <= 12000 AND contains(lower(model_reply), lower(intent_name))
        ORDER BY length(intent_name) DESC, menu_order, intent_name LIMIT 1
    ) AS routed_intent
    FROM question_log
)
"""

_ANSWERS = {
    "executive_summary": EXECUTIVE_SUMMARY,
    "revenue_by_hour": REVENUE_BY_HOUR,
    "top_fares": TOP_FARES,
    "avg_tip_by_hour": AVG_TIP_BY_HOUR,
    "popular_routes": POPULAR_ROUTES,
    "expensive_routes": EXPENSIVE_ROUTES,
    "pickup_hotspots": PICKUP_HOTSPOTS,
    "busiest_hours": BUSIEST_HOURS,
    "longest_trips": LONGEST_TRIPS,
    "avg_speed_by_hour": AVG_SPEED_BY_HOUR,
    "vendor_comparison": VENDOR_COMPARISON,
    "top_anomalies": TOP_ANOMALIES,
}

_ANSWER_ROWS = "UNION ALL".join(f"""
    SELECT '{intent_name}' AS intent_name, (row_number() OVER ())::INT AS row_no,
           list_value(UNPACK(alias(COLUMNS(*)))) AS column_names,
           list_value(UNPACK(COLUMNS(*)::DOUBLE)) AS cell_values
    FROM ({query})
    WHERE (SELECT source_stage FROM intent_catalog WHERE intent_name = '{intent_name}')
          IN ('silver', 'scored')
    """ for intent_name, query in _ANSWERS.items())

ASK_THE_DATA = f"""
WITH asked AS (
    SELECT final_intent AS intent_name, count(*) AS questions
    FROM ({ROUTE_QUESTIONS}) WHERE final_intent IS NOT NULL GROUP BY final_intent
), cells AS (
    SELECT intent_name, row_no, unnest(column_names) AS column_name,
           unnest(cell_values) AS cell_value
    FROM ({_ANSWER_ROWS})
)
SELECT intent_name, coalesce(cells.row_no, 0) AS row_no, coalesce(column_name, '') AS column_name,
       CASE WHEN source_stage IS NULL THEN 'unknown_intent'
            WHEN source_stage NOT IN ('silver', 'scored') THEN 'missing_source'
            WHEN cells.row_no IS NULL THEN 'no_rows' ELSE 'ok' END AS status,
       questions, cell_value
FROM asked LEFT JOIN intent_catalog USING (intent_name) LEFT JOIN cells USING (intent_name)
"""

ANSWER_CHARTS = f"""
WITH hints AS (
    SELECT *, if(chart IN ('bar', 'line'), x_column, NULL) AS x,
           if(chart IN ('bar', 'line'), y_column, NULL) AS y
    FROM intent_catalog
)
SELECT intent_name, coalesce(answers.row_no, 0) AS row_no,
       CASE WHEN source_stage NOT IN ('silver', 'scored') THEN 'missing_source'
            WHEN answers.row_no IS NULL THEN 'no_rows' ELSE 'ok' END AS status,
       description, chart, replace(x, '_', ' ') AS x_title, replace(y, '_', ' ') AS y_title,
       cell_values[list_position(column_names, x)] AS x_value,
       cell_values[list_position(column_names, y)] AS y_value,
       coalesce(column_names, []) AS column_names, coalesce(cell_values, []) AS cell_values
FROM hints LEFT JOIN ({_ANSWER_ROWS}) answers USING (intent_name)
"""
