"""Top-N ranking, deterministic sampling and consecutive row numbering."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from faresight.sources.small import create_local_dataframe

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 50_000
_PROBES_PER_RANGE = 10


def top_ranked(
    df: DataFrame,
    column: str,
    limit: int,
    rank_column: str = "rank_no",
    key: str = "trip_id",
) -> DataFrame:
    """Return the top ``limit`` rows by ``column``, ranked from 1, breaking ties by ascending key.

    Each task emits only its local top rows.
    """
    top_df = df.orderBy(desc(column), key).limit(limit)
    ranked_df = add_position_small(top_df, -col(column), col(key))
    return ranked_df.select(
        *df.columns, (col("position") + 1).cast("int").alias(rank_column)
    )


def add_position_small(df: DataFrame, *order_by: Column) -> DataFrame:
    """Add a zero-based ``position`` to a DataFrame small enough to fit in a single array."""
    sort_keys = (expr.alias(f"key_{index}") for index, expr in enumerate(order_by))
    sorted_rows = sort_array(
        collect_list(struct(*sort_keys, struct(*df.columns).alias("row")))
    )
    exploded_df = df.select(posexplode(sorted_rows))
    return exploded_df.select("col.row.*", col("pos").cast("bigint").alias("position"))


def sample_by_key(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    The sample depends only on the seed and the unique ``key``, unlike ``DataFrame.sample``, which
    depends on partitioning. The rows with the lowest hashes are selected. Hashes too high to have
    a realistic chance are filtered out first, to avoid every task emitting ``size`` rows.
    """
    key_hash = xxhash64(lit(seed), key)
    fraction = oversampled_size(size) / max(df.count(), 1)
    if fraction < 1:
        df = df.filter(key_hash < math.ceil(fraction * 2**64) - 2**63)
    return df.orderBy(key_hash, key).limit(size)


def oversampled_size(size: int) -> int:
    """Return an expected sample size at which the chance of under ``size`` rows is < 1e-25."""
    return 2 * size + 128


def with_position(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Add a zero-based ``position`` to the ``n_rows`` rows, ordered by a unique numeric key."""
    return partition_by_position_range(df, [key], n_rows).drop(
        "range_start", "range_end"
    )


def partition_by_position_range(
    df: DataFrame, order_by: Sequence[str], n_rows: int
) -> DataFrame:
    """Add ``position`` and partition the rows by position range ``[range_start, range_end)``.

    ``order_by`` must end in a unique numeric key, and any preceding columns must have low
    cardinality. Keys are split into ranges of similar size, which are numbered in parallel and
    offset by the row counts of earlier ranges. The boundaries are fixed, so a retried task produces
    the same positions. ``df`` is scanned three times and should be materialized.
    """
    *leading_columns, key = order_by
    splits = [-math.inf, *_range_boundaries(df, key, n_rows), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=key, outputCol="key_range"
    ).transform(df)
    range_keys_df = bucketed_df.select(*leading_columns, "key_range")
    range_counts = sorted(
        range_keys_df.groupBy(range_keys_df.columns).count().collect()
    )
    range_bounds = pairwise(
        accumulate((row["count"] for row in range_counts), initial=0)
    )
    schema = ", ".join(
        [*map(" ".join, range_keys_df.dtypes), "range_start bigint, range_end bigint"]
    )
    offset_rows = (
        (*row[:-1], *bounds) for row, bounds in zip(range_counts, range_bounds)
    )
    row_number = F.row_number().over(Window.partitionBy("range_start").orderBy(key))
    return (
        bucketed_df.join(
            broadcast(create_local_dataframe(df.sparkSession, offset_rows, schema)),
            range_keys_df.columns,
        )
        .withColumn("position", col("range_start") + row_number - 1)
        .drop("key_range")
    )


def _range_boundaries(df: DataFrame, key: str, n_rows: int) -> list[float]:
    """Sample up to ``MAX_RANGES`` split points that balance load without affecting positions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(max(2 * parallelism, n_rows // ROWS_PER_RANGE), MAX_RANGES)
    fraction = min(_PROBES_PER_RANGE * n_ranges / max(n_rows, 1), 1.0)
    sampled_keys = (
        df.select(key).sample(fraction, seed=0).toArrow()[key].sort().to_pylist()
    )
    return sorted(
        set(map(float, sampled_keys[:: len(sampled_keys) // n_ranges + 1]))
    ) or [0.0]
