"""Exact per-group medians that scale to any number of groups and tolerate data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from faresight.operators.lookup import GroupLookup
from faresight.operators.quantiles import count_by_bucket, sub_bucket_index

# Maximum number of values per group to sort in a single task.
MAX_SORTED_ROWS = 100_000


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    max_sorted: int = MAX_SORTED_ROWS,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the exact ``median`` of ``column`` and any ``extra_aggs``, grouped by ``keys``.

    Rows with a null or NaN value are dropped. Each group tracks a value range containing its
    median. The ranges are narrowed as in :mod:`faresight.operators.quantiles` until none has more
    than ``max_sorted`` distinct values, and only those values are sorted.
    """
    valid_df = df.withColumn("value", col(column).cast("double")).dropna(subset="value")
    group_stats_df = valid_df.groupBy(*keys).agg(
        F.min("value").alias("start"),
        F.max("value").alias("stop"),
        ((count("*") - 1) / 2).alias("middle"),
        count("*").alias("group_rows"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    stats_lookup = range_lookup = GroupLookup(group_stats_df, keys, "group_rows")
    values_df = valid_df.select(*keys, "value")
    rows_to_sort = stats_lookup.largest_group
    while rows_to_sort > max(max_sorted, 2):
        narrowed_df = _narrow_median_ranges(
            values_df, range_lookup, keys, sub_bucket_index("start", "stop")
        )
        range_lookup = GroupLookup(narrowed_df, keys, "group_rows")
        rows_to_sort = range_lookup.groups.agg(F.max("to_sort")).first()[0]
    median_bounds_df = _narrow_median_ranges(
        values_df, range_lookup, keys, col("value")
    )
    medians_df = median_bounds_df.select(*keys, expr("(start + stop) / 2 AS median"))
    return stats_lookup.attach(medians_df).select(*keys, "median", *extra_aggs)


def _narrow_median_ranges(
    values_df: DataFrame,
    range_lookup: GroupLookup,
    keys: Sequence[str],
    bucket_expr: Column,
) -> DataFrame:
    """Narrow each group's range to the bucket containing its median position, ``middle``.

    If that position falls between two buckets, the range becomes the gap between them and is
    final: ``middle`` is null in later passes.
    """
    group_columns = [*keys, "group_rows", "middle"]
    in_range_df = range_lookup.attach(values_df).filter("value BETWEEN start AND stop")
    buckets_df = count_by_bucket(in_range_df, group_columns, bucket_expr)
    median_buckets_df = buckets_df.filter(
        "middle IS NULL OR (middle > below - 1 AND middle < below + n_rows)"
    )
    range_sql = """struct(
        if(count(*) = 1, min(low), min(high)) AS start,
        if(count(*) = 1, max(high), max(low)) AS stop,
        if(count(*) = 1, middle - min(below), NULL) AS middle,
        if(count(*) = 1 AND min(low) < max(high), sum(n_rows), 2) AS to_sort
    ) AS narrowed"""
    return (
        median_buckets_df.groupBy(*group_columns)
        .agg(expr(range_sql))
        .select(*keys, "group_rows", "narrowed.*")
    )
