"""Baseline detector to compare with the forest: a trip's maximum absolute feature z-score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from faresight.functions.logic import holds, explode_records
from faresight.functions.numeric import sql_number
from faresight.operators.quantiles import (
    RANK_TOLERANCE,
    Level,
    materialized_quantile,
    compute_distributions,
)


def compute_moments(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean and sample standard deviation (null for constant features)."""
    return train.select(
        explode_records(
            {
                "feature": name,
                "n_rows": count("*"),
                "train_mean": avg(name),
                "train_std": expr(
                    f"if(min({name}) < max({name}), stddev_samp({name}), NULL)"
                ),
            }
            for name in features
        )
    )


def fit_zscore(train: DataFrame, features: Sequence[str]) -> Column:
    """Build an expression for a row's maximum absolute z-score, using training statistics.

    Constant features are skipped, and the score is null if all are constant.
    """
    zscore_exprs = [
        f"abs({row.feature} - {sql_number(row.train_mean)}) / {sql_number(row.train_std)}"
        for row in compute_moments(train, features).collect()
        if row.train_std
    ]
    return expr(f"double(greatest({', '.join([*zscore_exprs, 'NULL', 'NULL'])}))")


def zscore_threshold(df: DataFrame, zscore: Column, level: Level) -> float | None:
    """Compute the flagging threshold as an exact quantile of the z-scores."""
    return materialized_quantile(df.select(zscore.alias("zscore")), "zscore", level)


def approx_zscore_threshold(
    df: DataFrame, zscore: Column, level: Level
) -> float | None:
    """Return an observed z-score close to the quantile, without materializing the scores."""
    stats = compute_distributions(
        df.select(zscore.alias("zscore")), ["zscore"], [level], RANK_TOLERANCE
    )
    return stats["zscore"].quantiles[0] if stats else None


def with_zscore_flag(
    df: DataFrame, zscore: Column, threshold: float | None
) -> DataFrame:
    """Add ``baseline_zscore`` and ``baseline_flag``, which is true at or above the threshold."""
    is_flagged = holds(col("baseline_zscore") >= lit(threshold))
    return df.withColumn("baseline_zscore", zscore).withColumn(
        "baseline_flag", is_flagged
    )
