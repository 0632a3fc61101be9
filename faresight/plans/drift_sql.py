"""DuckDB SQL equivalents of the drift jobs."""

from collections.abc import Sequence

from faresight.plans.features_sql import LABELLED_SILVER
from faresight.settings import CALENDAR_FEATURES, DRIFT_FEATURES, FARE_FEATURES

_LEVELS = [step / 10 for step in range(11)]
_TRAIN = f"FROM ({LABELLED_SILVER}) WHERE is_train"
_VALIDATION = f"SELECT *, 0 AS part FROM ({LABELLED_SILVER}) WHERE NOT is_train"


def unpivot_features(source_sql: str, features: Sequence[str] = DRIFT_FEATURES) -> str:
    return f"UNPIVOT ({source_sql}) ON {', '.join(features)} INTO NAME feature VALUE x"


def _edges(train_values_sql: str) -> str:
    return f"""
    SELECT feature, (row_number() OVER per_feature - 1)::INT AS edge_no, edge,
           edge_no = 0 OR lead(edge) OVER per_feature IS NULL AS is_outer
    FROM (
        SELECT DISTINCT feature, round(unnest(quantile_cont(x::DOUBLE, {_LEVELS})), 9) AS edge
        FROM ({train_values_sql}) GROUP BY feature
    )
    WINDOW per_feature AS (PARTITION BY feature ORDER BY edge)
    """


def bins(values_sql: str, features: Sequence[str] = DRIFT_FEATURES) -> str:
    """Build SQL comparing ``values_sql`` rows (part, feature, x) to the training bins, per part."""
    join_condition = """
        v.feature = bounds.feature AND v.x >= coalesce(lower_edge, '-inf'::DOUBLE)
        AND v.x < coalesce(upper_edge, 'inf'::DOUBLE)
    """
    return f"""
    WITH before AS MATERIALIZED ({unpivot_features(_TRAIN, features)}), after AS MATERIALIZED ({values_sql}),
    edges AS ({_edges("FROM before")}),
    bounds AS (
        SELECT low.feature, low.edge_no AS bin_no, if(low.is_outer, NULL, low.edge) AS lower_edge,
               if(high.is_outer, NULL, high.edge) AS upper_edge
        FROM edges low JOIN edges high
          ON high.feature = low.feature AND high.edge_no = low.edge_no + 1
    ), counted_before AS (
        SELECT v.feature, bin_no, count(*) AS n FROM before v JOIN bounds ON {join_condition} GROUP BY ALL
    ), counted_after AS (
        SELECT part, v.feature, bin_no, count(*) AS n
        FROM after v JOIN bounds ON {join_condition} GROUP BY ALL
    )
    SELECT part, bounds.*, coalesce(b.n, 0) AS train_rows, coalesce(a.n, 0) AS validation_rows,
           coalesce(b.n / sum(b.n) OVER per_feature, 1e-6) AS train_share,
           coalesce(a.n / sum(a.n) OVER per_feature, 1e-6) AS validation_share,
           (validation_share - train_share) * ln(validation_share / train_share) AS psi_term
    FROM bounds JOIN (SELECT DISTINCT part, feature FROM after) USING (feature)
    LEFT JOIN counted_before b USING (feature, bin_no)
    LEFT JOIN counted_after a USING (part, feature, bin_no)
    WINDOW per_feature AS (PARTITION BY part, feature)
    """


def psi(values_sql: str, features: Sequence[str] = DRIFT_FEATURES) -> str:
    return f"""
    SELECT part, feature, n_rows, coalesce(sum(psi_term), 0) AS psi,
           CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.2 THEN 'moderate drift (watch)'
                ELSE 'SIGNIFICANT drift (retrain)' END AS verdict,
           (count(*) FILTER (train_rows > 0 AND validation_rows = 0))::INT AS empty_bins
    FROM (SELECT part, feature, count(*) AS n_rows FROM ({values_sql}) GROUP BY ALL)
    LEFT JOIN ({bins(values_sql, features)}) USING (part, feature)
    WHERE EXISTS ({_TRAIN})
    GROUP BY part, feature, n_rows
    """


_SHIFTED_VALUES = f"""
SELECT part, feature, if(feature IN {FARE_FEATURES}, x * factor, x) AS x FROM (
    SELECT unnest([0, 20, 35, 50]) AS part, unnest([1e0, 1.2e0, 1.35e0, 1.5e0]) AS factor,
           feature, x
    FROM ({unpivot_features(_VALIDATION)})
)
"""

DECILE_EDGES = _edges(unpivot_features(_TRAIN))

PSI_BINS = f"SELECT * EXCLUDE part FROM ({bins(unpivot_features(_VALIDATION))})"

FARE_RISE_TRIPS = f"""
SELECT * EXCLUDE (is_train, part)
         REPLACE ({", ".join(f"{name} * 1.2e0 AS {name}" for name in FARE_FEATURES)})
FROM ({_VALIDATION})
"""

PSI_REPORT = f"""
SELECT feature, psi, verdict, max(psi) OVER () >= 0.2 AS retrain
FROM ({psi(unpivot_features(_VALIDATION))})
"""

PSI_SCENARIOS = f"""
SELECT feature, part AS shift_pct, psi, verdict, max(psi) OVER (PARTITION BY part) >= 0.2 AS retrain
FROM ({psi(_SHIFTED_VALUES)})
"""

PSI_LONG = f"SELECT * EXCLUDE retrain FROM ({PSI_SCENARIOS})"

_SCENARIO_COLUMNS = ", ".join(
    f"max({metric}) FILTER (shift_pct = {shift}) AS {metric}_{suffix}"
    for shift, suffix in {
        0: "real",
        20: "shift_20pct",
        35: "shift_35pct",
        50: "shift_50pct",
    }.items()
    for metric in ("psi", "verdict")
)

DRIFT_REPORT = (
    f"SELECT feature, {_SCENARIO_COLUMNS} FROM ({PSI_SCENARIOS}) GROUP BY feature"
)

CALENDAR_PSI = f"""
SELECT feature, psi, verdict, empty_bins
FROM ({psi(unpivot_features(_VALIDATION, CALENDAR_FEATURES), CALENDAR_FEATURES)})
"""

WEEKDAY_SHARES = f"""
SELECT if(is_train, 'train', 'validation') AS period_name, day_of_week, count(trip_id) AS n_rows,
       n_rows / nullif(sum(n_rows) OVER (PARTITION BY is_train), 0) AS row_share
FROM (SELECT *, unnest(range(1, 8)) AS day_of_week FROM (VALUES (true), (false)) sides (is_train))
LEFT JOIN ({LABELLED_SILVER}) USING (is_train, day_of_week)
GROUP BY is_train, day_of_week
"""

MISSING_CATEGORIES = f"""
SELECT column_name, category_value, count(*) AS train_rows,
       count(*) / (SELECT count(*) FROM ({_TRAIN})) AS train_share
FROM (
    UNPIVOT ({LABELLED_SILVER}) ON day_of_week, hour_of_day, vendor_id, pulocationid, dolocationid
    INTO NAME column_name VALUE category_value
)
GROUP BY column_name, category_value HAVING bool_and(is_train)
"""
