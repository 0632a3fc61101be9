"""DuckDB reference queries for the scoring jobs that involve no random sampling."""

from faresight.plans.features_sql import (
    EXCLUDED_TRIPS,
    LABELLED_SILVER,
    SILVER_FEATURES,
)
from faresight.settings import MODEL_FEATURES


def expected_depth(n: str) -> str:
    return f"""
    CASE WHEN {n} <= 1 THEN 0 WHEN {n} = 2 THEN 1
         ELSE 2 * (ln({n} - 1) + 0.5772156649015329) - 2 * ({n} - 1) / {n} END
    """


def scored(source_sql: str) -> str:
    """Build SQL that scores rows by tree traversal. Decimal sums give equal rows equal scores."""
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in MODEL_FEATURES)
    return f"""
    WITH RECURSIVE unscored AS MATERIALIZED ({source_sql}),
    walk AS (
        SELECT trip_id, unnest((SELECT list(DISTINCT tree_no) FROM forest_nodes)) AS tree_no,
               0 AS node_no
        FROM unscored
        UNION ALL
        SELECT trip_id, tree_no, if(CASE feature {when_clauses} END <= threshold, left_no, right_no)
        FROM walk JOIN forest_nodes USING (tree_no, node_no) JOIN unscored USING (trip_id)
        WHERE left_no >= 0
    ), paths AS (
        SELECT trip_id,
               sum((node_depth + {expected_depth("n_rows")})::DECIMAL(18, 14))::DOUBLE / count(*)
                   AS mean_path_length
        FROM walk JOIN forest_nodes USING (tree_no, node_no) WHERE left_no < 0 GROUP BY trip_id
    )
    SELECT *, pow(2, -mean_path_length / (SELECT {expected_depth("max(n_rows)")} FROM forest_nodes))
                  AS iso_forest_score
    FROM unscored JOIN paths USING (trip_id)
    """


def forest_flags(labelled_sql: str) -> str:
    return f"""
    WITH all_scored AS MATERIALIZED ({scored(labelled_sql)})
    SELECT *, iso_forest_score > threshold AS iso_forest_flag FROM (
        SELECT *, (SELECT quantile_cont(iso_forest_score, 0.99) FROM all_scored WHERE is_train)
                      AS threshold
        FROM all_scored WHERE NOT is_train
    )
    """


def _spread(name: str) -> str:
    return f"if(min({name}) < max({name}), stddev_samp({name}), NULL)"


def _abs_zscore(name: str) -> str:
    return f"abs({name} - (SELECT avg({name}) FROM train)) / (SELECT {_spread(name)} FROM train)"


ZSCORE = f"greatest({', '.join(map(_abs_zscore, MODEL_FEATURES))})"
ORDER_BY_SCORE = "ORDER BY iso_forest_score DESC, trip_id"

TIME_SPLIT = f"SELECT trip_id, pickup_time, is_train FROM ({LABELLED_SILVER})"

PERIOD_BOUNDS = f"""
WITH spans AS (
    SELECT if(is_train, 'train', 'validation') AS period_name, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER () AS row_share,
           min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup
    FROM ({TIME_SPLIT}) GROUP BY is_train
)
SELECT *, coalesce((SELECT last_pickup FROM spans WHERE period_name = 'train')
                   < (SELECT first_pickup FROM spans WHERE period_name = 'validation'), true)
              AS no_overlap
FROM spans
"""

FEATURE_MOMENTS = f"WITH train AS (FROM ({LABELLED_SILVER}) WHERE is_train)" + "UNION ALL".join(
    f"""
    SELECT '{name}' AS feature, count(*) AS n_rows, avg({name}) AS train_mean,
           {_spread(name)} AS train_std
    FROM train
    """ for name in MODEL_FEATURES
)

ZSCORE_FLAGS = f"""
WITH periods AS MATERIALIZED ({LABELLED_SILVER}),
train AS (FROM periods WHERE is_train),
distances AS MATERIALIZED (
    SELECT trip_id, {ZSCORE} AS baseline_zscore
    FROM periods WHERE NOT is_train
)
SELECT *, coalesce(baseline_zscore >= threshold, false) AS baseline_flag FROM (
    SELECT *, (SELECT quantile_cont(baseline_zscore, 0.99) FROM distances) AS threshold
    FROM distances
)
"""

IFOREST_SCORE = f"""
SELECT trip_id, mean_path_length, iso_forest_score FROM ({scored(SILVER_FEATURES)})
"""

SCORED_VALIDATION = forest_flags(LABELLED_SILVER)

FLAGGED_TRIPS = f"""
SELECT * EXCLUDE (is_train, mean_path_length, threshold, iso_forest_flag)
FROM ({SCORED_VALIDATION}) WHERE iso_forest_flag
"""

SCORED_BY_BOTH = f"""
SELECT forest.*, baseline_zscore, baseline_flag
FROM ({SCORED_VALIDATION}) forest JOIN ({ZSCORE_FLAGS}) USING (trip_id)
"""

IFOREST_FLAG = f"""
SELECT trip_id, iso_forest_score, threshold, iso_forest_flag FROM ({SCORED_VALIDATION})
"""

METHOD_AGREEMENT = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (iso_forest_flag AND baseline_flag) AS both_flagged,
       count(*) FILTER (iso_forest_flag AND NOT baseline_flag) AS forest_only,
       count(*) FILTER (baseline_flag AND NOT iso_forest_flag) AS baseline_only,
       avg(iso_forest_flag::INT) AS forest_flag_rate, avg(baseline_flag::INT) AS baseline_flag_rate,
       both_flagged / greatest(both_flagged + forest_only, 1) AS agreement_rate
FROM ({SCORED_BY_BOTH})
"""

TOP_SCORED = f"""
SELECT trip_id, (row_number() OVER ({ORDER_BY_SCORE}))::INT AS rank_no, pulocationid, dolocationid,
       speed_mph, fare_per_mile, fare_per_mile_deviation_imputed, has_reliable_route_baseline,
       iso_forest_score, baseline_zscore
FROM ({SCORED_BY_BOTH}) QUALIFY rank_no <= 10
"""

TOP_FLAGGED = f"""
SELECT trip_id, (row_number() OVER ({ORDER_BY_SCORE}))::INT AS rank_no, pulocationid, dolocationid,
       trip_distance, duration_minutes, speed_mph, fare_per_mile, iso_forest_score,
       has_reliable_route_baseline
FROM ({FLAGGED_TRIPS}) QUALIFY rank_no <= 15
"""

SCORE_HISTOGRAM = f"""
WITH scores AS (
    SELECT iso_forest_score AS x, min(x) OVER () AS lo, max(x) OVER () AS hi FROM ({FLAGGED_TRIPS})
)
SELECT if(hi = lo, 0, least(29, floor(30 * (x - lo) / (hi - lo))))::INT AS bin_no,
       lo + bin_no * (hi - lo) / 30 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high,
       count(*) AS trips
FROM scores GROUP BY bin_no, lo, hi
"""

OVERVIEW_KPIS = f"""
SELECT count(*) AS trips_analyzed, (SELECT count(*) FROM ({EXCLUDED_TRIPS})) AS trips_set_aside,
       (SELECT count(*) FROM ({FLAGGED_TRIPS})) AS trips_flagged,
       count(DISTINCT (pulocationid, dolocationid)) AS distinct_routes
FROM ({SILVER_FEATURES})
"""
