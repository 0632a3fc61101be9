"""Fault injection for evaluating an unsupervised model against known anomaly types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from faresight.functions.logic import explode_records
from faresight.operators.baselines import with_route_deviation
from faresight.operators.forest import Forest
from faresight.operators.trips import fare_per_mile, speed_mph
from faresight.settings import TripRules
from faresight.sources.scratch import checkpoint, materialized

# Maps each fault type to the column it inflates.
FAULTS = {
    "overcharge": "fare_amount",
    "stalled": "duration_minutes",
    "odometer": "trip_distance",
}


def inject_faults(
    silver: DataFrame,
    rules: TripRules = TripRules(),
    faults: Mapping[str, str] = FAULTS,
    factor: float = 7.0,
) -> DataFrame:
    """Return each trip unchanged (``fault`` "none") and once per fault, with the same baselines."""
    fault_columns = list(dict.fromkeys(faults.values()))
    variants = explode_records(
        {"fault": fault}
        | {
            name: col(name) * (factor if name == target else 1.0)
            for name in fault_columns
        }
        for fault, target in {"none": None, **faults}.items()
    )
    injected = silver.select(*silver.drop(*fault_columns).columns, variants)
    recomputed = injected.withColumns(
        {"speed_mph": speed_mph(), "fare_per_mile": fare_per_mile()}
    )
    return with_route_deviation(recomputed, rules)


def detection_report(flagged: DataFrame, forest: Forest) -> DataFrame:
    """Report each method's detection counts and the mean feature contributions per fault type.

    ``flagged`` must have both ``iso_forest_flag`` and ``baseline_flag``. It is materialized so
    scoring runs once, and contributions are computed only for rows flagged by the forest.
    """
    forest_flag = col("iso_forest_flag")
    baseline_flag = col("baseline_flag")
    features = (when(forest_flag, col(name)).alias(name) for name in forest.features)
    counts = {
        "n_rows": count("*"),
        "forest_flagged": count_if(forest_flag),
        "baseline_flagged": count_if(baseline_flag),
        "both_flagged": count_if(forest_flag & baseline_flag),
    }
    per_feature = explode_records(
        {"feature": name, **counts, "mean_contribution": avg(contribution)}
        for name, contribution in zip(forest.features, forest.contribution_columns)
    )
    with materialized(
        flagged.select("fault", forest_flag, baseline_flag, *features)
    ) as df:
        explained = forest.explain(df.filter(forest_flag))
        combined = explained.unionByName(
            df.filter(~forest_flag), allowMissingColumns=True
        )
        return checkpoint(combined.groupBy("fault").agg(per_feature))
