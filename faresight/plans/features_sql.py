"""DuckDB SQL equivalents of the feature jobs."""


def rounded(expr: str, scale: int = 100) -> str:
    return f"round(({expr}) * {scale}) / {scale}"


def exact_sum(column: str) -> str:
    return f"sum({column}::DECIMAL(18, 2))::DOUBLE"


def exact_mean(column: str, scale: int = 100) -> str:
    return rounded(f"{exact_sum(column)} / count({column})", scale)


def typed(raw_table: str) -> str:
    return f"""
    SELECT trip_id, vendorid AS vendor_id, tpep_pickup_datetime AS pickup_time,
           tpep_dropoff_datetime AS dropoff_time, trip_distance, fare_amount, total_amount,
           tip_amount, tolls_amount, congestion_surcharge, passenger_count,
           pulocationid, dolocationid
    FROM {raw_table}
    """


IN_RESERVED_ZONE = "(pulocationid IN (264, 265) OR dolocationid IN (264, 265))"


def valid(
    raw_table: str = "trips",
    month: str = "2024-01",
    zones: str = f"NOT {IN_RESERVED_ZONE}",
) -> str:
    return f"""
    SELECT *, date_diff('minute', pickup_time, dropoff_time) AS duration_minutes,
           hour(pickup_time) AS hour_of_day, isodow(pickup_time) AS day_of_week,
           {rounded("trip_distance / (duration_minutes / 60)")} AS speed_mph,
           {rounded("fare_amount / trip_distance")} AS fare_per_mile,
           {rounded("total_amount - fare_amount")} AS fare_total_gap
    FROM ({typed(raw_table)})
    WHERE trip_distance > 0.1 AND fare_amount > 0 AND total_amount > 0 AND duration_minutes > 0
      AND strftime(pickup_time, '%Y-%m') LIKE '{month}'
      AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND {zones}
    """


def baselines(source_sql: str) -> str:
    return f"""
    SELECT pulocationid, dolocationid, count(*) AS route_trip_count,
           {exact_sum("fare_amount")} AS fare_sum, {exact_sum("trip_distance")} AS distance_sum,
           {rounded("fare_sum / distance_sum")} AS route_avg_fare_per_mile,
           count(*) >= 5 AS has_reliable_route_baseline
    FROM ({source_sql}) GROUP BY pulocationid, dolocationid
    """


def silver(source_sql: str, baseline_source_sql: str | None = None) -> str:
    return f"""
    SELECT trip_id, vendor_id, pickup_time, duration_minutes, trip_distance, fare_amount,
           total_amount, tip_amount, tolls_amount, congestion_surcharge, passenger_count,
           hour_of_day, day_of_week, pulocationid, dolocationid, speed_mph, fare_total_gap,
           coalesce(route.route_trip_count, 0) AS route_trip_count,
           fare_per_mile, route_avg_fare_per_mile,
           CASE WHEN route.has_reliable_route_baseline
                THEN {rounded("fare_per_mile - route_avg_fare_per_mile")}
           END AS fare_per_mile_deviation,
           coalesce(route.has_reliable_route_baseline, false) AS has_reliable_route_baseline,
           coalesce(fare_per_mile_deviation, 0) AS fare_per_mile_deviation_imputed
    FROM ({source_sql}) trip
    LEFT JOIN ({baselines(baseline_source_sql or source_sql)}) route USING (pulocationid, dolocationid)
    """


def labelled(source_sql: str) -> str:
    return f"""
    WITH unsplit AS MATERIALIZED ({source_sql})
    SELECT *, pickup_time <= (SELECT quantile_cont(pickup_time, 0.83) FROM unsplit) AS is_train
    FROM unsplit
    """


TYPED_SOURCE = typed("trips")
RESERVED_ZONE_TRIPS = f"FROM ({TYPED_SOURCE}) WHERE {IN_RESERVED_ZONE}"
VALID_TRIPS = valid()
ROUTE_BASELINE = baselines(VALID_TRIPS)
SILVER_FEATURES = silver(VALID_TRIPS)
LABELLED_SILVER = labelled(SILVER_FEATURES)

EXCLUDED_TRIPS = f"""
SELECT trip_id, vendor_id, pickup_time, dropoff_time, trip_distance, fare_amount, total_amount,
       pulocationid, dolocationid,
       hour(pickup_time) AS hour_of_day, isodow(pickup_time) AS day_of_week,
       if(trip_distance <= 0.1, 'near_zero_distance', 'reserved_zone_code') AS reason_excluded
FROM ({TYPED_SOURCE})
WHERE fare_amount > 0 AND total_amount > 0 AND dropoff_time IS NOT NULL
  AND strftime(pickup_time, '%Y-%m') = '2024-01' AND (trip_distance <= 0.1 OR {IN_RESERVED_ZONE})
"""

MEAN_OF_RATIOS_CONTRAST = f"""
SELECT pulocationid, dolocationid, count(*) AS trips,
       avg(fare_amount / trip_distance) AS mean_of_ratios,
       median(fare_amount / trip_distance) AS median_ratio,
       sum(fare_amount) / sum(trip_distance) AS ratio_of_sums,
       mean_of_ratios / ratio_of_sums AS inflation
FROM ({VALID_TRIPS}) GROUP BY pulocationid, dolocationid
"""

TRAIN_ONLY_DEVIATION = f"""
WITH usual AS MATERIALIZED ({LABELLED_SILVER})
SELECT trip_id, usual.is_train, own.route_trip_count, own.route_avg_fare_per_mile,
       own.has_reliable_route_baseline, own.fare_per_mile_deviation_imputed,
       usual.fare_per_mile_deviation_imputed AS window_deviation_imputed
FROM usual JOIN ({silver(VALID_TRIPS, "FROM usual WHERE is_train")}) own USING (trip_id)
"""

ROW_ACCOUNTING = f"""
WITH classified AS (
    SELECT trip_id, CASE
        WHEN pickup_time IS NULL OR dropoff_time IS NULL THEN 'missing_time'
        WHEN strftime(pickup_time, '%Y-%m') <> '2024-01' THEN 'out_of_window'
        WHEN (fare_amount > 0 AND total_amount > 0) IS NOT TRUE THEN 'bad_amount'
        WHEN trip_distance <= 0.1 THEN 'near_zero_distance'
        WHEN {IN_RESERVED_ZONE} THEN 'reserved_zone_code'
        WHEN trip_distance IS NULL OR pulocationid IS NULL OR dolocationid IS NULL
            THEN 'missing_distance_or_zone'
        WHEN date_diff('minute', pickup_time, dropoff_time) <= 0 THEN 'no_duration'
        ELSE 'silver' END AS row_class
    FROM ({TYPED_SOURCE})
), classes (row_class, destination) AS (
    VALUES ('missing_time', 'lost'), ('out_of_window', 'lost'), ('bad_amount', 'lost'),
           ('near_zero_distance', 'excluded'), ('reserved_zone_code', 'excluded'),
           ('missing_distance_or_zone', 'lost'), ('no_duration', 'lost'), ('silver', 'silver')
)
SELECT row_class, destination, count(trip_id) AS n_rows,
       count(trip_id) / nullif((SELECT count(*) FROM trips), 0) AS row_share
FROM classes LEFT JOIN classified USING (row_class) GROUP BY row_class, destination
"""

LOW_VOLUME_SHARE = f"""
SELECT count(*) AS n_rows,
       count(DISTINCT (pulocationid, dolocationid)) FILTER (route_trip_count < 5)
           AS low_volume_routes,
       count(*) FILTER (route_trip_count < 5) AS low_volume_rows,
       100 * low_volume_rows / nullif(n_rows, 0) AS low_volume_pct,
       count(*) FILTER (fare_per_mile_deviation IS NULL) AS null_deviation_rows
FROM ({SILVER_FEATURES})
"""

REASON_COUNTS = f"""
SELECT reason_excluded, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share
FROM ({EXCLUDED_TRIPS}) GROUP BY reason_excluded
"""

TOP_EXCLUDED = f"""
SELECT trip_id, (row_number() OVER (ORDER BY fare_amount DESC, trip_id))::INT AS rank_no,
       fare_amount, trip_distance, pulocationid, dolocationid, reason_excluded
FROM ({EXCLUDED_TRIPS}) QUALIFY rank_no <= 15
"""

NULL_GUARD = f"""
WITH filled AS (
    SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE trip_id)) FROM ({SILVER_FEATURES})
)
SELECT column_name, n_rows, n_rows - n_filled AS n_missing,
       column_name IN ('hour_of_day', 'day_of_week', 'trip_distance', 'duration_minutes',
                       'speed_mph', 'fare_per_mile', 'fare_total_gap',
                       'fare_per_mile_deviation_imputed') AS is_model_feature,
       is_model_feature AND n_missing > 0 AS blocks_model
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_filled)
"""

TRIMMED_HISTOGRAM = f"""
WITH priced AS (SELECT round(fare_per_mile * 100)::BIGINT AS cents FROM ({VALID_TRIPS})),
kept AS (
    SELECT cents, min(cents) OVER () AS lo, max(cents) OVER () AS hi FROM priced
    WHERE cents < (SELECT round(quantile_cont(cents, 0.99), 4) FROM priced)
)
SELECT if(hi = lo, 0, least(39, 40 * (cents - lo) // (hi - lo)))::INT AS bin_no,
       (lo + bin_no * (hi - lo) / 40) / 100 AS bin_low,
       (lo + (bin_no + 1) * (hi - lo) / 40) / 100 AS bin_high, count(*) AS trips
FROM kept GROUP BY bin_no, lo, hi
"""
