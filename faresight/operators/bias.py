"""Measure segment bias in anomaly flags and agreement between the two flagging methods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, try_divide, when

from faresight.functions.logic import explode_records
from faresight.operators.periods import unpivot_segments
from faresight.operators.quantiles import exact_quantiles
from faresight.operators.trips import starts_or_ends_in_zones
from faresight.settings import ROUTE_KEY, TripRules
from faresight.sources.scratch import checkpoint_with_metrics

SEGMENT_COLUMNS = (*ROUTE_KEY, "vendor_id", "hour_of_day")
MEDIAN_COLUMNS = ("speed_mph", "fare_per_mile", "baseline_zscore")


def compute_lifts(
    df: DataFrame, label_col: str, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute the lift for each named ``(condition, flag)`` pair.

    Lift is the condition's rate among flagged rows divided by its overall rate. A lift of 1 means
    the flag is independent of the condition. Lift is 0 if no row meets the condition.
    """

    def metrics(name: str, condition: Column, flag: Column) -> dict:
        return {
            label_col: name,
            "n_rows": F.count("*"),
            "flagged_rows": count_if(flag),
            "base_rate": try_divide(count_if(condition), F.count("*")),
            "flagged_rate": try_divide(count_if(condition & flag), count_if(flag)),
        }

    rates = df.select(
        explode_records(metrics(name, *check) for name, check in checks.items())
    )
    lift = when(col("base_rate") == 0, 0.0).otherwise(
        try_divide("flagged_rate", "base_rate")
    )
    return rates.withColumn("lift", lift)


def thin_route_lifts(scored: DataFrame) -> DataFrame:
    """Compute low-volume route lift for the isolation forest, with the z-score as a control."""
    is_low_volume = ~col("has_reliable_route_baseline")
    flags = {"forest": "iso_forest_flag", "zscore": "baseline_flag"}
    return compute_lifts(
        scored,
        "flag_method",
        {name: (is_low_volume, col(flags[name])) for name in flags},
    )


def reserved_zone_lifts(scored: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Compute isolation forest lift for out-of-city dropoffs and trips in any reserved zone."""
    outside_zone = max(rules.reserved_zones)
    flag = col("iso_forest_flag")
    checks = {
        f"dropoff_{outside_zone}": (col("dolocationid") == outside_zone, flag),
        "either_reserved": (starts_or_ends_in_zones(rules.reserved_zones), flag),
    }
    return compute_lifts(scored, "zone_condition", checks)


def segment_lifts(
    scored: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute isolation forest lift for each value of each segment column in a single pass."""
    segment_counts = (
        scored.select("iso_forest_flag", unpivot_segments(columns, "segment_value"))
        .groupBy("column_name", "segment_value")
        .agg(
            F.count("*").alias("n_rows"),
            count_if("iso_forest_flag").alias("flagged_rows"),
        )
    )
    counts, sums = checkpoint_with_metrics(
        segment_counts, n_rows=F.sum("n_rows"), flagged_rows=F.sum("flagged_rows")
    )
    totals = {name: lit((value or 0) // len(columns)) for name, value in sums.items()}
    rates = counts.withColumns(
        {
            "base_rate": try_divide("n_rows", totals["n_rows"]),
            "flagged_rate": try_divide("flagged_rows", totals["flagged_rows"]),
        }
    )
    return rates.withColumn("lift", try_divide("flagged_rate", "base_rate"))


def medians_by_reliability(
    flagged: DataFrame, columns: Sequence[str] = MEDIAN_COLUMNS
) -> DataFrame:
    """Compute trip counts and exact medians for routes with and without a reliable baseline."""
    groups = {key: col("has_reliable_route_baseline") == key for key in (True, False)}
    masked_cols = {
        f"{name}_{key}": when(in_group, col(name))
        for key, in_group in groups.items()
        for name in columns
    }
    quantiles = exact_quantiles(
        flagged.withColumns(masked_cols), list(masked_cols), [0.5]
    )
    medians = {
        name: lit(quantiles.get(name, [None])[0]).cast("double") for name in masked_cols
    }
    return flagged.select(
        explode_records(
            {
                "has_reliable_route_baseline": key,
                "flagged_rows": count_if(in_group),
                **{f"median_{name}": medians[f"{name}_{key}"] for name in columns},
            }
            for key, in_group in groups.items()
        )
    )


def agreement_counts() -> dict[str, Column]:
    """Return aggregate expressions counting rows flagged by both methods or by only one."""
    forest = col("iso_forest_flag")
    baseline = col("baseline_flag")
    return {
        "both_flagged": count_if(forest & baseline),
        "forest_only": count_if(forest & ~baseline),
        "baseline_only": count_if(~forest & baseline),
    }


def agreement(scored: DataFrame) -> DataFrame:
    """Return one row with each method's flag rate and the share of forest flags set by both."""
    n_both = col("both_flagged")
    n_forest = n_both + col("forest_only")
    n_baseline = n_both + col("baseline_only")
    counts = (count.alias(name) for name, count in agreement_counts().items())
    return scored.agg(F.count("*").alias("n_rows"), *counts).withColumns(
        {
            "forest_flag_rate": try_divide(n_forest, "n_rows"),
            "baseline_flag_rate": try_divide(n_baseline, "n_rows"),
            "agreement_rate": n_both / greatest(n_forest, lit(1)),
        }
    )
