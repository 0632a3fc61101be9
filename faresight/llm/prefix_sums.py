"""Compute global prefix sums without moving the table into a single partition."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from faresight.operators.lookup import MAX_BROADCAST_GROUPS
from faresight.sources.scratch import materialize


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_global_offsets(df: DataFrame, offset_col: str, size: Column) -> DataFrame:
    """Convert ``offset_col`` from a per-partition to a global exclusive prefix sum of ``size``.

    The first pass materializes the rows with their partition id, keeping their order stable even
    if executors are lost. Only one total per partition is collected to the driver, and the second
    pass adds the prefix sums of these totals.
    """
    materialized_df = materialize(df.withColumn("partition_no", spark_partition_id()))
    totals = dict(
        sorted(materialized_df.groupBy("partition_no").agg(F.sum(size)).collect())
    )
    offsets_json = json.dumps(list(zip(totals, accumulate(totals.values(), initial=0))))
    pairs = explode(from_json(lit(offsets_json), "array<array<bigint>>"))
    pairs_df = df.sparkSession.range(1, numPartitions=1).select(pairs.alias("pair"))
    base_offsets = pairs_df.selectExpr(
        "pair[0] AS partition_no", "pair[1] AS partition_base"
    )
    if len(totals) <= MAX_BROADCAST_GROUPS:
        base_offsets = broadcast(base_offsets)
    joined_df = materialized_df.join(base_offsets, "partition_no")
    return joined_df.withColumn(
        offset_col, col(offset_col) + col("partition_base")
    ).select(df.columns)


def with_row_numbers(df: DataFrame, output_col: str, *order_cols: str) -> DataFrame:
    """Add zero-based row numbers ordered by ``order_cols``; a hot key spans multiple tasks."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    local_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return with_global_offsets(
        sorted_df.withColumn(output_col, local_index), output_col, lit(1)
    )
