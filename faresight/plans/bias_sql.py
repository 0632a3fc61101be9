"""DuckDB reference queries for the bias checks."""

from faresight.plans.anomalies_sql import (
    SCORED_BY_BOTH,
    SCORED_VALIDATION,
    forest_flags,
)
from faresight.plans.features_sql import IN_RESERVED_ZONE, labelled, silver, valid


def _lift(label: str, condition: str, flag_col: str = "iso_forest_flag") -> str:
    return f"""
    SELECT {label}, count(*) AS n_rows, count(*) FILTER ({flag_col}) AS flagged_rows,
           avg(({condition})::INT) AS base_rate,
           avg(({condition})::INT) FILTER ({flag_col}) AS flagged_rate,
           if(base_rate = 0, 0, flagged_rate / base_rate) AS lift
    FROM checked
    """


LIFT_UNRELIABLE_ROUTE = f"""
WITH checked AS MATERIALIZED ({SCORED_BY_BOTH})
{_lift("'forest' AS flag_method", "NOT has_reliable_route_baseline")}
UNION ALL
{_lift("'zscore'", "NOT has_reliable_route_baseline", "baseline_flag")}
"""

LIFT_RESERVED_ZONES = f"""
WITH checked AS MATERIALIZED ({forest_flags(labelled(silver(valid(zones="true"))))})
{_lift("'dropoff_265' AS zone_condition", "dolocationid = 265")}
UNION ALL
{_lift("'either_reserved'", IN_RESERVED_ZONE)}
"""

FLAGGED_MEDIANS = f"""
SELECT has_reliable_route_baseline, count(trip_id) AS flagged_rows,
       median(speed_mph) AS median_speed_mph, median(fare_per_mile) AS median_fare_per_mile,
       median(baseline_zscore) AS median_baseline_zscore
FROM (VALUES (true), (false)) kinds (has_reliable_route_baseline)
LEFT JOIN (FROM ({SCORED_BY_BOTH}) WHERE iso_forest_flag) USING (has_reliable_route_baseline)
GROUP BY has_reliable_route_baseline
"""

OVER_REPRESENTATION = f"""
WITH counts AS (
    SELECT column_name, segment_value, count(*) AS n_rows,
           count(*) FILTER (iso_forest_flag) AS flagged_rows
    FROM ({SCORED_VALIDATION}) UNPIVOT INCLUDE NULLS (
        segment_value FOR column_name IN (pulocationid, dolocationid, vendor_id, hour_of_day)
    )
    GROUP BY column_name, segment_value
)
SELECT *, n_rows / sum(n_rows) OVER per_column AS base_rate,
       flagged_rows / nullif(sum(flagged_rows) OVER per_column, 0) AS flagged_rate,
       flagged_rate / base_rate AS lift
FROM counts WINDOW per_column AS (PARTITION BY column_name)
"""
