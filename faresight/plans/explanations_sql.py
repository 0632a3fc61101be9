"""DuckDB SQL equivalents of the explanation jobs."""

from faresight.plans.anomalies_sql import (
    ORDER_BY_SCORE,
    FLAGGED_TRIPS,
    IFOREST_FLAG,
    ZSCORE,
    ZSCORE_FLAGS,
    expected_depth,
    scored,
)
from faresight.plans.features_sql import LABELLED_SILVER, rounded
from faresight.settings import MODEL_FEATURES

# Four-point Gauss-Legendre quadrature on [0, 1], as (point, weight) pairs; exact up to degree 7.
_QUADRATURE = (
    (0.06943184420297371, 0.17392742256872692),
    (0.33000947820757187, 0.32607257743127305),
    (0.66999052179242813, 0.32607257743127305),
    (0.93056815579702629, 0.17392742256872692),
)


def _format_per_feature(template: str, separator: str = ", ", without: str = "") -> str:
    return separator.join(
        template.format(f=name) for name in MODEL_FEATURES if name != without
    )


def _shapley(name: str) -> str:
    integral = " + ".join(
        f"{weight}e0 * "
        + _format_per_feature(
            f"(share_{{f}} + {point}e0 * gain_{{f}})", " * ", without=name
        )
        for point, weight in _QUADRATURE
    )
    return f"-sum(leaf_value * gain_{name} * ({integral})) AS shap_{name}"


_NARROWED_BOX = """
    if(parent.feature = '{f}' AND NOT is_left, greatest(low_{f}, parent.threshold), low_{f}),
    if(parent.feature = '{f}' AND is_left, least(high_{f}, parent.threshold), high_{f}),
    if(parent.feature = '{f}', share_{f} * child.n_rows / parent.n_rows, share_{f})
"""

LEAF_BOXES = f"""
WITH RECURSIVE branches AS (
    SELECT *, unnest([left_no, right_no]) AS child_no, unnest([true, false]) AS is_left
    FROM forest_nodes WHERE left_no >= 0
), boxes AS (
    SELECT tree_no, node_no,
           {_format_per_feature("'-inf'::DOUBLE AS low_{f}, 'inf'::DOUBLE AS high_{f}, 1e0 AS share_{f}")}
    FROM forest_nodes WHERE node_no = 0
    UNION ALL
    SELECT child.tree_no, child.node_no, {_format_per_feature(_NARROWED_BOX)}
    FROM boxes JOIN branches parent USING (tree_no, node_no)
    JOIN forest_nodes child ON child.tree_no = parent.tree_no AND child.node_no = parent.child_no
)
SELECT boxes.*, (node_depth + {expected_depth("n_rows")})
                / (SELECT count(DISTINCT tree_no) FROM forest_nodes) AS leaf_value
FROM boxes JOIN forest_nodes USING (tree_no, node_no) WHERE left_no < 0
"""


def explained(source_sql: str) -> str:
    return f"""
    WITH leaves AS MATERIALIZED ({LEAF_BOXES}),
    per_tree AS (
        SELECT *, unnest((SELECT list(DISTINCT tree_no) FROM forest_nodes)) AS tree_no FROM ({source_sql})
    ), per_leaf AS (
        SELECT trip_id, leaf_value, {_format_per_feature("share_{f}")},
               {_format_per_feature("({f} > low_{f} AND {f} <= high_{f})::DOUBLE - share_{f} AS gain_{f}")}
        FROM per_tree JOIN leaves USING (tree_no)
    )
    SELECT trip_id, sum(leaf_value * {_format_per_feature("share_{f}", " * ")}) AS base_path_length,
           sum(leaf_value * {_format_per_feature("(share_{f} + gain_{f})", " * ")}) AS mean_path_length,
           {", ".join(map(_shapley, MODEL_FEATURES))}
    FROM per_leaf GROUP BY trip_id
    """


_FEATURE_ORDER = f"list_position({list(MODEL_FEATURES)}, feature)"

EXPLAIN_ROWS = explained(f"FROM ({LABELLED_SILVER}) WHERE NOT is_train")


def contribution_rows(source_sql: str) -> str:
    return f"""
    WITH wide AS ({explained(source_sql)})
    SELECT trip_id, feature, replace(feature, '_', ' ') AS feature_label, contribution,
           row_number() OVER (
               PARTITION BY trip_id ORDER BY abs(contribution) DESC, {_FEATURE_ORDER}
           )::INT AS feature_rank,
           contribution > 0 AS pushes_unusual
    FROM (UNPIVOT wide ON {_format_per_feature("shap_{f} AS {f}")} INTO NAME feature VALUE contribution)
    """


CONTRIBUTION_ROWS = contribution_rows(FLAGGED_TRIPS)

FEATURE_IMPORTANCE = f"""
SELECT feature, count(*) AS flagged_rows, avg(abs(contribution)) AS mean_abs_contribution,
       (row_number() OVER (ORDER BY mean_abs_contribution DESC, {_FEATURE_ORDER}))::INT AS rank_no
FROM ({CONTRIBUTION_ROWS}) GROUP BY feature
"""

CASE_STUDIES = f"""
WITH cases AS (
    SELECT *, (row_number() OVER (PARTITION BY has_reliable_route_baseline {ORDER_BY_SCORE}))::INT
                  AS case_no
    FROM ({FLAGGED_TRIPS}) QUALIFY case_no <= if(has_reliable_route_baseline, 5, 1)
)
SELECT trip_id, feature, has_reliable_route_baseline, case_no, pulocationid, dolocationid,
       route_trip_count, iso_forest_score, trip_distance, duration_minutes, fare_amount, speed_mph,
       fare_per_mile, fare_total_gap, fare_per_mile_deviation_imputed, contribution, feature_rank
FROM cases JOIN ({CONTRIBUTION_ROWS}) USING (trip_id)
"""

EXPLAIN_PICKLIST = f"""
SELECT trip_id, (row_number() OVER ({ORDER_BY_SCORE}))::INT AS rank_no,
       printf('#%d  Route %d→%d  (score %.3f)', rank_no, pulocationid, dolocationid,
              iso_forest_score) AS pick_label,
       iso_forest_score, trip_distance, duration_minutes, speed_mph, fare_per_mile
FROM ({FLAGGED_TRIPS}) WHERE has_reliable_route_baseline QUALIFY rank_no <= 20
"""

INJECTED_ANOMALY_CHECK = f"""
WITH labelled AS MATERIALIZED ({LABELLED_SILVER}),
train AS (FROM labelled WHERE is_train),
planted AS (
    SELECT * REPLACE (
        trip_id || fault AS trip_id,
        fare_amount * if(fault = 'overcharge', 7, 1) AS fare_amount,
        duration_minutes * if(fault = 'stalled', 7, 1) AS duration_minutes,
        trip_distance * if(fault = 'odometer', 7, 1) AS trip_distance
    )
    FROM labelled, unnest(['none', 'overcharge', 'stalled', 'odometer']) AS faults(fault)
    WHERE NOT is_train
), measured AS (
    SELECT * REPLACE (
        {rounded("trip_distance / (duration_minutes / 60)")} AS speed_mph,
        {rounded("fare_amount / trip_distance")} AS fare_per_mile,
        if(has_reliable_route_baseline,
           {rounded(rounded("fare_amount / trip_distance") + " - route_avg_fare_per_mile")}, 0)
            AS fare_per_mile_deviation_imputed
    )
    FROM planted
), judged AS MATERIALIZED (
    SELECT *, iso_forest_score > (SELECT max(threshold) FROM ({IFOREST_FLAG})) AS by_forest,
           {ZSCORE} >= (SELECT max(threshold) FROM ({ZSCORE_FLAGS})) AS by_baseline
    FROM ({scored("FROM measured")})
), counts AS (
    SELECT fault, unnest({list(MODEL_FEATURES)}) AS feature, count(*) AS n_rows,
           count(*) FILTER (by_forest) AS forest_flagged,
           count(*) FILTER (by_baseline) AS baseline_flagged,
           count(*) FILTER (by_forest AND by_baseline) AS both_flagged
    FROM judged GROUP BY fault
)
FROM counts LEFT JOIN (
    SELECT fault, feature, avg(contribution) AS mean_contribution
    FROM ({contribution_rows("FROM judged WHERE by_forest")}) JOIN judged USING (trip_id)
    GROUP BY ALL
) USING (fault, feature)
"""
