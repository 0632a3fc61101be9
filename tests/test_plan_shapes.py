"""Tests for the physical plan properties that determine whether a job scales."""

import contextlib
import io
import re

import pytest

from faresight.operators.merge import TripUpsert
from faresight.operators.trips import cast_trips
from faresight.plans import anomalies, features, ingest, questions
from faresight.plans.study import Study
from faresight.sources.parquet import read_table


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_plan_operators(df, operator_name):
    return len(
        re.findall(rf"^\(\d+\) {operator_name}\b", get_query_plan(df), re.MULTILINE)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_query_plan(questions.pickup_hotspots(spark, data_dir))
    filters, schema = (
        re.search(f"{key}: (.*)", plan)[1] for key in ("PushedFilters", "ReadSchema")
    )
    assert (
        "LessThan(tpep_pickup_datetime" in filters
        and "GreaterThan(trip_distance,0.1)" in filters
    )
    assert "tip_amount" not in schema and "trip_id" not in schema


def test_validation_period_filter_is_pushed_down(spark, data_dir):
    context = Study(spark, data_dir)
    assert f"GreaterThan(tpep_pickup_datetime,{context.split.cut:%F}" in get_query_plan(
        context.validation
    )


@pytest.mark.parametrize("job", [anomalies.iforest_score, anomalies.zscore_flags])
def test_scoring_does_not_shuffle(spark, data_dir, job):
    assert count_plan_operators(job(spark, data_dir), "Exchange") == 0


def test_flag_filter_evaluates_scoring_udf_once(spark, data_dir):
    assert count_plan_operators(Study(spark, data_dir).flagged, "ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "job", [questions.top_fares, features.top_excluded, features.seeded_sample]
)
def test_top_n_queries_avoid_global_sort(spark, data_dir, job):
    df = job(spark, data_dir)
    assert (
        count_plan_operators(df, "TakeOrderedAndProject"),
        count_plan_operators(df, "Exchange"),
    ) == (1, 0)


def test_deduplication_uses_partial_aggregation(spark, data_dir):
    assert "partial_min_by" in get_query_plan(ingest.dedupe_signature(spark, data_dir))


def test_upsert_shuffles_only_incoming_rows(spark, data_dir):
    silver_df = features.silver_features(spark, data_dir)
    upsert = TripUpsert(
        silver_df, cast_trips(read_table(spark, data_dir, "trips_next"))
    )
    target_plan, source_plan = (
        get_query_plan(upsert.rows).partition("\n\n")[0].split("\n   +- Sort")
    )
    assert not re.search(r"\bExchange", target_plan) and re.search(
        r"\bExchange", source_plan
    )
    assert count_plan_operators(upsert.with_change_kind(silver_df), "Exchange") == 0


def test_batch_numbering_avoids_single_partition(spark, data_dir):
    assert "SinglePartition" not in get_query_plan(
        ingest.checked_messages(spark, data_dir)
    )
