"""Equal-width histograms over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from faresight.functions.numeric import hundredths, sql_number
from faresight.operators.quantiles import exact_quantile
from faresight.sources.scratch import checkpoint_with_metrics


def histogram(
    df: DataFrame, column: str, bins: int, in_cents: bool = False
) -> DataFrame:
    """Count ``trips`` in each non-empty bin between the column's minimum and maximum.

    With ``in_cents``, bins are computed in integer cents so that floating-point error cannot put
    an amount exactly on a boundary into the lower bin.
    """
    value_counts, bounds = checkpoint_with_metrics(
        df.dropna(subset=column).groupBy(column).count(),
        low=F.min(column),
        high=F.max(column),
    )
    low, high = (sql_number(float(bounds[key] or 0)) for key in ("low", "high"))
    if low == high:
        bin_sql = "0"
    elif in_cents:
        value, start, stop = map(hundredths, (column, low, high))
        bin_sql = f"{bins} * ({value} - {start}) div ({stop} - {start})"
    else:
        bin_sql = f"floor({bins} * ({column} - {low}) / ({high} - {low}))"
    bin_no = expr(f"int(least({bin_sql}, {bins - 1})) AS bin_no")
    counts = value_counts.groupBy(bin_no).agg(F.sum("count").alias("trips"))
    return counts.selectExpr(
        "bin_no",
        f"{low} + bin_no * ({high} - {low}) / {bins} AS bin_low",
        f"{low} + (bin_no + 1) * ({high} - {low}) / {bins} AS bin_high",
        "trips",
    )


def filter_below_quantile(df: DataFrame, column: str, level: float) -> DataFrame:
    """Keep rows strictly below the ``level`` quantile of ``column``, trimming the upper tail."""
    return df.filter(col(column) < lit(exact_quantile(df, column, level)))


def normal_pricing(trips: DataFrame, bins: int = 40, level: float = 0.99) -> DataFrame:
    """Bin fare per mile, excluding outliers that would push most trips into a single bin."""
    trimmed = filter_below_quantile(trips, "fare_per_mile", level)
    return histogram(trimmed, "fare_per_mile", bins, in_cents=True)


def score_spread(scored: DataFrame, bins: int = 30) -> DataFrame:
    """Compute the histogram of isolation forest scores."""
    return histogram(scored, "iso_forest_score", bins)
