"""DuckDB SQL equivalents of the feed jobs."""

from faresight.operators.feed import NUMBER_FIELDS
from faresight.plans.features_sql import exact_mean, exact_sum, rounded

_RECORD_COLUMNS = """
    vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
    passenger_count, trip_distance, fare_amount, total_amount
"""
_DEDUP_KEY = "tpep_pickup_datetime, total_amount"
_BAD_FARE = "fare_amount NOT BETWEEN 0 AND 1000"
_BAD_PASSENGERS = "passenger_count NOT BETWEEN 0 AND 10"

# Detect NaN as a string: Parquet statistics omit NaN, and DuckDB uses them to constant-fold isnan().
_NAN_TO_NULL_COLUMNS = ", ".join(
    f"if({column}::VARCHAR LIKE '%nan', NULL, {column}) AS {column}"
    for column in NUMBER_FIELDS
)
_MESSAGES = f"SELECT * REPLACE ({_NAN_TO_NULL_COLUMNS}) FROM trip_feed"

_ARRIVALS = f"""
SELECT *, count(*) OVER (PARTITION BY {_DEDUP_KEY}) AS copies,
       row_number() OVER (PARTITION BY {_DEDUP_KEY} ORDER BY message_no) = 1 AS passes
FROM ({_MESSAGES})
"""


def parsed_time(column: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"""
    if(regexp_full_match(trim({column}, ' '), '{pattern}') AND trim({column}, ' ') NOT LIKE '0000%',
       try_cast(trim({column}, ' ') AS TIMESTAMP), NULL)
    """


def _typed(messages_sql: str) -> str:
    return f"""
    SELECT message_no, vendor AS vendor_id, pickup_time, dropoff_time,
           passenger_count, trip_distance, fare_amount, total_amount,
           (vendor_id IS NOT NULL AND vendor IS NULL)::INT
           + (tpep_pickup_datetime IS NOT NULL AND pickup_time IS NULL)::INT
           + (tpep_dropoff_datetime IS NOT NULL AND dropoff_time IS NULL)::INT AS bad_fields
    FROM (
        SELECT *, try_cast(regexp_extract(vendor_id, '^ *([0-9]{{1,9}}) *$', 1) AS INT) AS vendor,
               {parsed_time("tpep_pickup_datetime")} AS pickup_time,
               {parsed_time("tpep_dropoff_datetime")} AS dropoff_time
        FROM ({messages_sql})
    )
    """


TYPED_FEED = _typed(f"SELECT DISTINCT * FROM ({_MESSAGES})")

DEDUPE_SIGNATURE = f"SELECT * EXCLUDE passes FROM ({_ARRIVALS}) WHERE passes"

DUPLICATE_COUNTS = f"""
WITH distinct_messages AS (
    SELECT row_number() OVER arrivals = 1 AS is_first,
           ({_RECORD_COLUMNS}) IS NOT DISTINCT FROM first(({_RECORD_COLUMNS})) OVER arrivals AS is_like_first
    FROM (SELECT DISTINCT * FROM ({_MESSAGES}))
    WINDOW arrivals AS (PARTITION BY {_DEDUP_KEY} ORDER BY message_no)
), counts AS (
    SELECT (SELECT count(*) FROM trip_feed) AS n_rows, count(*) AS messages,
           count(*) FILTER (is_first) AS signatures,
           count(*) FILTER (is_like_first AND NOT is_first) AS resent,
           count(*) FILTER (NOT is_like_first) AS differing
    FROM distinct_messages
)
SELECT n_rows, signatures, n_rows - signatures AS blocked, n_rows - messages AS redelivered,
       resent, differing
FROM counts
"""

EXPECT_BETWEEN = "UNION ALL".join(f"""
    SELECT '{column}' AS column_name, 0e0 AS min_allowed, {max_value}e0 AS max_allowed,
           count(*) AS n_rows, count(*) - count({column}) AS n_null,
           count(*) FILTER ({column} NOT BETWEEN 0 AND {max_value}) AS n_unexpected,
           min({column}) AS min_seen, max({column}) AS max_seen, n_unexpected = 0 AS success
    FROM ({_MESSAGES})
    """ for column, max_value in (("fare_amount", 1000), ("passenger_count", 10)))

FILTER_IN_RANGE = f"""
SELECT message_no, {_RECORD_COLUMNS} FROM ({DEDUPE_SIGNATURE}) WHERE NOT ({_BAD_FARE} OR {_BAD_PASSENGERS})
"""

CHECKED_MESSAGES = f"""
SELECT *, CASE
    WHEN {_BAD_FARE} THEN 'fare_out_of_range'
    WHEN {_BAD_PASSENGERS} THEN 'passengers_out_of_range'
    WHEN bool_or({_BAD_FARE} OR {_BAD_PASSENGERS}) OVER (PARTITION BY batch_no) IS NOT TRUE
        THEN NULL
    WHEN fare_amount IS NULL THEN 'fare_missing'
    WHEN passenger_count IS NULL THEN 'passengers_missing' END AS failed_rule
FROM (
    SELECT message_no, (row_number() OVER (ORDER BY message_no) - 1) // 100 AS batch_no, {_RECORD_COLUMNS}
    FROM ({DEDUPE_SIGNATURE})
)
"""

CLEAN_MESSAGES = (
    f"SELECT * EXCLUDE failed_rule FROM ({CHECKED_MESSAGES}) WHERE failed_rule IS NULL"
)

QUARANTINE = f"FROM ({CHECKED_MESSAGES}) WHERE failed_rule IS NOT NULL"

BATCH_OUTCOME = f"""
SELECT batch_no, min(message_no) AS first_message_no, max(message_no) AS last_message_no,
       count(*) AS rows_in, count(*) FILTER ({_BAD_FARE} OR {_BAD_PASSENGERS}) AS rows_out_of_range,
       count(*) FILTER (failed_rule IS NULL) AS rows_kept, rows_in - rows_kept AS rows_dropped,
       CASE WHEN rows_dropped = 0 THEN 'clean' WHEN rows_kept = 0 THEN 'dropped'
            ELSE 'filtered' END AS outcome
FROM ({CHECKED_MESSAGES}) GROUP BY batch_no
"""

PASSENGER_SUMMARY = f"""
SELECT passenger_count, count(*) AS total_trips,
       {exact_mean("fare_amount")} AS avg_fare, {exact_mean("trip_distance")} AS avg_distance
FROM ({CLEAN_MESSAGES}) GROUP BY passenger_count ORDER BY total_trips DESC, passenger_count
"""

HOURLY_QUALITY = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (NOT passes) AS blocked,
       count(*) FILTER (passes AND {_BAD_FARE}) AS bad_fares,
       count(*) FILTER (passes AND {_BAD_PASSENGERS}) AS bad_passenger_counts,
       count(*) FILTER (passes AND (fare_amount IS NULL OR passenger_count IS NULL))
           AS rows_with_nulls,
       bad_fares + bad_passenger_counts > 0 AS alert
FROM ({_ARRIVALS}) GROUP BY hour_start
"""

VENDOR_HOUR_BASELINE = f"""
WITH priced AS (
    SELECT *, hour(pickup_time) AS hour_of_day,
           {rounded("fare_amount / trip_distance")} AS fare_per_mile
    FROM ({_typed(CLEAN_MESSAGES)})
    WHERE trip_distance > 0.1 AND fare_amount > 0 AND total_amount > 0
      AND strftime(pickup_time, '%Y-%m') = '2024-01'
      AND date_diff('minute', pickup_time, dropoff_time) > 0
), per_group AS (
    SELECT vendor_id AS vendor, hour_of_day AS clock_hour, count(*) AS group_trip_count,
           {rounded(exact_sum("fare_amount") + " / " + exact_sum("trip_distance"))}
               AS group_avg_fare_per_mile
    FROM priced GROUP BY vendor_id, hour_of_day
)
SELECT message_no, vendor_id, hour_of_day, fare_per_mile, group_trip_count, group_avg_fare_per_mile,
       if(group_trip_count >= 5, {rounded("fare_per_mile - group_avg_fare_per_mile")}, NULL)
           AS fare_per_mile_deviation
FROM priced JOIN per_group ON vendor IS NOT DISTINCT FROM vendor_id AND clock_hour = hour_of_day
"""

FEED_SOURCE_RECONCILIATION = f"""
SELECT pickup_time::DATE AS pickup_date, count(*) FILTER (in_source AND in_feed) AS in_both,
       count(*) FILTER (in_feed IS NULL) AS source_only,
       count(*) FILTER (in_source IS NULL) AS feed_only,
       in_both / nullif(in_both + source_only, 0) AS feed_coverage
FROM (
    SELECT DISTINCT tpep_pickup_datetime AS pickup_time, total_amount, true AS in_source FROM trips
) FULL JOIN (
    SELECT DISTINCT pickup_time, total_amount, true AS in_feed FROM ({TYPED_FEED})
) USING (pickup_time, total_amount)
WHERE pickup_time IS NOT NULL AND NOT isnan(total_amount)
GROUP BY pickup_date
"""
