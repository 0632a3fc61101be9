"""Range checks on messages, row by row and in consecutive batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, call_function, col, count, count_if, lit

from faresight.functions.logic import (
    all_of,
    any_of,
    first_match,
    holds,
    explode_records,
)
from faresight.operators.feed import normalize_nans
from faresight.operators.ranking import partition_by_position_range
from faresight.settings import FeedRules, RangeRule


def is_out_of_range(rule: RangeRule) -> Column:
    """Check whether the value is non-null and outside the rule's range."""
    return holds(~col(rule.column).between(rule.low, rule.high))


def has_range_violation(rules: FeedRules) -> Column:
    return any_of(is_out_of_range(rule) for rule in rules.ranges)


def has_missing_value(rules: FeedRules) -> Column:
    return any_of(col(rule.column).isNull() for rule in rules.ranges)


def check_ranges(messages: DataFrame, rules: FeedRules = FeedRules()) -> DataFrame:
    """Report pass/fail, counts and min/max per checked column. Missing values never fail."""

    def build_rule_metrics(rule: RangeRule) -> dict:
        n_unexpected = count_if(is_out_of_range(rule))
        return {
            "column_name": rule.column,
            "min_allowed": float(rule.low),
            "max_allowed": float(rule.high),
            "n_rows": count("*"),
            "n_null": count("*") - count(rule.column),
            "n_unexpected": n_unexpected,
            "min_seen": F.min(rule.column).cast("double"),
            "max_seen": F.max(rule.column).cast("double"),
            "success": n_unexpected == 0,
        }

    return normalize_nans(messages).select(
        explode_records(build_rule_metrics(r) for r in rules.ranges)
    )


def keep_in_range(messages: DataFrame, rules: FeedRules = FeedRules()) -> DataFrame:
    """Keep messages whose checked columns are all non-null and in range."""
    return messages.filter(
        all_of(col(r.column).between(r.low, r.high) for r in rules.ranges)
    )


def validate_in_batches(
    messages: DataFrame,
    n_rows: int,
    rules: FeedRules = FeedRules(),
    first_batch: int = 0,
    order: Sequence[str] = ("message_no",),
) -> DataFrame:
    """Add ``batch_no`` and the first ``failed_rule`` to ``n_rows`` distinct, materialized messages.

    ``failed_rule`` is null for valid messages. Batches are validated within the range partitions
    used for row numbering; only batches that span a partition boundary are shuffled again.
    """
    numbered = partition_by_position_range(messages, order, n_rows)
    batch_index = call_function("div", col("position"), lit(rules.batch_size))
    batched = numbered.withColumn("batch_no", batch_index + first_batch)
    is_contained = (batch_index * rules.batch_size >= col("range_start")) & (
        (batch_index + 1) * rules.batch_size <= col("range_end")
    )
    contained = _with_failed_rule(
        batched.filter(is_contained), rules, ("range_start", "batch_no")
    )
    spanning = _with_failed_rule(batched.filter(~is_contained), rules, ("batch_no",))
    other_columns = (name for name in messages.columns if name != "message_no")
    return contained.union(spanning).select(
        "message_no", "batch_no", *other_columns, "failed_rule"
    )


def _with_failed_rule(
    batched: DataFrame, rules: FeedRules, batch_keys: Sequence[str]
) -> DataFrame:
    rejects_missing = {
        "batch": bool_or(has_range_violation(rules)).over(
            Window.partitionBy(*batch_keys)
        ),
        "keep": lit(False),
        "drop": lit(True),
    }[rules.missing_values]
    range_checks = [
        (is_out_of_range(rule), f"{rule.label}_out_of_range") for rule in rules.ranges
    ]
    null_checks = [
        (col(rule.column).isNull(), f"{rule.label}_missing") for rule in rules.ranges
    ]
    failed_rule = first_match(
        [*range_checks, (rejects_missing, first_match(null_checks))]
    )
    return batched.withColumn("failed_rule", failed_rule.cast("string"))


def kept(validated: DataFrame) -> DataFrame:
    return validated.filter(col("failed_rule").isNull()).drop("failed_rule")


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(col("failed_rule").isNotNull())


def audit_batches(validated: DataFrame, rules: FeedRules = FeedRules()) -> DataFrame:
    """Summarize each batch's message range, row counts and outcome (clean, filtered or dropped)."""
    counts = validated.groupBy("batch_no").agg(
        F.min("message_no").alias("first_message_no"),
        F.max("message_no").alias("last_message_no"),
        count("*").alias("rows_in"),
        count_if(has_range_violation(rules)).alias("rows_out_of_range"),
        (count("*") - count("failed_rule")).alias("rows_kept"),
        count("failed_rule").alias("rows_dropped"),
    )
    outcomes = [(col("rows_dropped") == 0, "clean"), (col("rows_kept") == 0, "dropped")]
    return counts.withColumn("outcome", first_match(outcomes, default="filtered"))
