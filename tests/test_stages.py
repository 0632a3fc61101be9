import inspect
import logging
import random
import shutil
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from faresight import cli
from faresight.errors import DataCheckError, MissingTableError
from faresight.plans import (
    anomalies,
    anomalies_sql,
    bias,
    deliveries,
    deliveries_sql,
    drift,
    drift_sql,
    explanations,
    features_sql,
    questions,
    stages,
)
from faresight.plans.reports import REPORTS
from faresight.plans.study import Study
from faresight.plans.warehouse import STAGE_OF_TABLE, Warehouse
from faresight.settings import ModelSettings, TripRules
from faresight.sources.parquet import read_parquet_union
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    column,
    trip,
    trip_table,
)
from tests.test_jobs_against_sql import JOBS

AVERAGE_PATH_LENGTH_256 = 10.244770920119917
SQL_BY_JOB_NAME = {job.__name__: statement for job, statement in JOBS}
# Skip lift_reserved_zones: the job keeps reserved-zone trips, which the stored tables filter out.
REPORTS_WITH_SQL = sorted(
    REPORTS.keys() & SQL_BY_JOB_NAME.keys() - {"lift_reserved_zones"}
)


@pytest.fixture(scope="module")
def warehouse(spark, data_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    stages.run_all_stages(spark, data_dir, warehouse_dir)
    return Warehouse(spark, warehouse_dir)


@pytest.fixture
def copy(spark, warehouse, tmp_path):
    return Warehouse(spark, shutil.copytree(warehouse.folder, tmp_path / "copy"))


def versions(warehouse):
    return {name: warehouse[name].require().name for name in STAGE_OF_TABLE}


def test_stages_write_and_describe_five_tables(warehouse, data_dir):
    assert_matches_sql(warehouse.read("silver"), features_sql.SILVER_FEATURES, data_dir)
    assert_matches_sql(
        warehouse.read("excluded"), features_sql.EXCLUDED_TRIPS, data_dir
    )
    assert_matches_sql(warehouse.read("drift"), drift_sql.DRIFT_REPORT, data_dir)
    assert_matches_sql(
        warehouse.sql("SELECT trip_id, baseline_zscore, baseline_flag FROM {scored}"),
        f"SELECT * EXCLUDE threshold FROM ({anomalies_sql.ZSCORE_FLAGS})",
        data_dir,
    )
    summaries = collect_by_key(warehouse.describe(), "table_name")
    assert list(summaries) == ["silver", "excluded", "scored", "explained", "drift"]
    scored_pdf = warehouse.read("scored").toArrow().to_pandas()
    expected_stats = [
        len(scored_pdf),
        *scored_pdf.pickup_time.agg(["min", "max"]),
        scored_pdf.iso_forest_flag.sum(),
    ]
    assert list(summaries["scored"].values()) == ["scored", 2, *expected_stats]
    assert list(summaries["explained"].values()) == ["explained", 3, *expected_stats]
    assert list(summaries["drift"].values()) == ["drift", 4, 6, None, None, None]


def test_silver_files_are_sorted_by_pickup_time(warehouse):
    silver_df = warehouse.read("silver").orderBy(
        "_metadata.file_name", "_metadata.row_index"
    )
    times = [row.pickup_time for row in silver_df.collect()]
    assert times == sorted(times)


def test_flags_follow_score_threshold_and_shap_values_are_additive(warehouse):
    explained_pdf = warehouse.read("explained").toArrow().to_pandas()
    scores = explained_pdf.iso_forest_score
    flags = explained_pdf.iso_forest_flag
    assert scores.between(0, 1, inclusive="right").all()
    assert scores[flags].min() > scores[~flags].max()
    residuals = explained_pdf.filter(like="shap_").sum(
        axis=1
    ) - AVERAGE_PATH_LENGTH_256 * np.log2(scores)
    assert np.ptp(residuals) < 1e-9


def test_standalone_jobs_fit_same_forest_as_stages(spark, data_dir, warehouse):
    scored_df = warehouse.read("scored")
    explained_df = warehouse.read("explained")
    assert_same_rows(anomalies.anomaly_scoring(spark, data_dir), scored_df)
    assert_same_rows(explanations.anomaly_explanations(spark, data_dir), explained_df)
    common_df = scored_df.drop("baseline_zscore", "baseline_flag")
    assert_same_rows(explained_df.select(common_df.columns), common_df)

    variants = collect_by_key(
        bias.reliability_flag_ablation(spark, data_dir), "variant"
    )
    forest_metrics = collect_by_key(
        REPORTS["lift_unreliable_route"].run(warehouse), "flag_method"
    )["forest"]
    del forest_metrics["flag_method"]
    assert forest_metrics.items() <= variants["without_flag"].items()
    assert variants["with_flag"]["base_rate"] == forest_metrics["base_rate"]


def test_reliability_feature_biases_forest_against_low_volume_routes(spark, tmp_path):
    rng = random.Random(1)
    # Trips on low-volume routes are normal in every other respect.
    records = [
        trip(
            i,
            datetime(2024, 1, 1) + timedelta(minutes=7 * i),
            minutes=rng.randint(8, 30),
            trip_distance=rng.randint(150, 400) / 100,
            fare_amount=rng.randint(900, 1400) / 100,
            dolocationid=20 if i % 25 else 21 + i // 25,
        )
        for i in range(6000)
    ]
    pq.write_table(trip_table(records), tmp_path / "trips.parquet")
    variants = collect_by_key(
        bias.reliability_flag_ablation(spark, str(tmp_path)), "variant"
    )
    assert variants["with_flag"]["lift"] > max(3, 2 * variants["without_flag"]["lift"])


def test_single_stage_overwrites_only_its_own_table(copy):
    initial_versions = versions(copy)
    stages.run_stages(copy, stages=[4])
    assert versions(copy) == initial_versions | {"drift": "v000000002"}


def test_resume_reruns_only_incomplete_stages(copy, warehouse, data_dir, tmp_path):
    initial_versions = versions(copy)
    (tmp_path / "copy" / "explained" / "v000000001" / "_manifest.json").unlink()
    summary_df = stages.run_stages(copy, [f"{data_dir}/trips.parquet"], resume=True)
    assert versions(copy) == initial_versions | {"explained": "v000000002"}
    assert_same_rows(summary_df, warehouse.describe())


def test_resume_keeps_model_consistent_with_scores(copy, warehouse):
    stages.write_model(copy, ModelSettings(trees=3))
    stages.run_stages(copy, stages=[2], resume=True)
    assert_same_rows(copy.read("model"), warehouse.read("model"))


def test_missing_input_error_names_upstream_stage(spark, warehouse, tmp_path):
    new_warehouse = Warehouse(spark, str(tmp_path))
    for stage in (2, 3, 4):
        with pytest.raises(MissingTableError, match=r"run stage 1 \(features\) first"):
            stages.run_stages(new_warehouse, stages=[stage])
    new_warehouse["silver"].overwrite(warehouse.read("silver"))
    with pytest.raises(MissingTableError, match=r"run stage 2 \(scoring\) first"):
        stages.run_stages(new_warehouse, stages=[3])


def test_model_stages_reject_invalid_silver_table(copy):
    silver_df = copy.read("silver")
    speed_with_nulls = when(col("pickup_time") < "2024-01-31", col("speed_mph"))
    copy["silver"].overwrite(silver_df.withColumn("speed_mph", speed_with_nulls))
    with pytest.raises(DataCheckError, match="null or NaN in speed_mph"):
        stages.write_scored(copy)
    copy["silver"].overwrite(silver_df.drop("speed_mph"))
    for stage in (2, 3, 4):
        with pytest.raises(DataCheckError, match="lacks the columns speed_mph"):
            stages.run_stages(copy, stages=[stage])


def test_empty_date_window_warns_and_writes_nothing(spark, data_dir, tmp_path, caplog):
    rules = TripRules(date(1990, 1, 1), date(1990, 1, 31))
    with caplog.at_level(logging.WARNING, "faresight"):
        summary_df = stages.run_stages(
            Warehouse(spark, str(tmp_path)), [f"{data_dir}/trips.parquet"], rules=rules
        )
    assert "nothing written" in caplog.text
    assert column(summary_df, "n_rows") == [0] * 5
    assert not list(tmp_path.iterdir())


def test_late_merge_is_idempotent(spark, data_dir, copy):
    merged_df = deliveries.silver_late_merge(spark, data_dir, copy.folder)
    assert_matches_sql(merged_df, deliveries_sql.SILVER_LATE_MERGE, data_dir)
    rerun_df = deliveries.silver_late_merge(spark, data_dir, copy.folder)
    assert_same_rows(rerun_df, merged_df.withColumn("change_kind", lit("unchanged")))
    stages.run_stages(copy, [f"{data_dir}/trips.parquet"], stages=[1], resume=True)
    assert_same_rows(copy.read("silver"), merged_df.drop("change_kind"))


def test_downstream_jobs_read_merged_table_and_stored_model(spark, data_dir, copy):
    merged_pdf = (
        deliveries.silver_late_merge(spark, data_dir, copy.folder).toArrow().to_pandas()
    )
    initial_versions = versions(copy)
    demand_df = questions.own_query(spark, data_dir, copy.folder)
    scenarios = drift.psi_long(spark, data_dir, copy.folder).toArrow()
    assert (
        sum(column(demand_df, "trips")) == len(merged_pdf)
        and versions(copy) == initial_versions
    )
    with pytest.raises(DataCheckError, match="newer than the model"):
        explanations.anomaly_explanations(spark, data_dir, copy.folder)

    scored_df = anomalies.anomaly_scoring(
        spark, data_dir, copy.folder, ModelSettings(seed=7)
    )
    explained_df = explanations.anomaly_explanations(spark, data_dir, copy.folder)
    assert_same_rows(
        *(df.select("trip_id", "iso_forest_score") for df in (explained_df, scored_df))
    )
    validation_pdf = merged_pdf[
        merged_pdf.pickup_time > merged_pdf.pickup_time.quantile(0.83)
    ]
    assert column(scored_df, "trip_id") == sorted(validation_pdf.trip_id)
    assert "inserted" in set(validation_pdf.change_kind)
    stale_psi = column(copy.read("drift"), "psi_real")
    assert (
        column(drift.drift_report(spark, data_dir, copy.folder), "psi_real")
        != stale_psi
    )
    assert_same_rows(REPORTS["psi_long"].run(copy), scenarios)
    assert versions(copy)["silver"] == initial_versions["silver"]


def test_downstream_jobs_fail_on_empty_warehouse_without_writing(
    spark, data_dir, tmp_path
):
    scoring_jobs = (anomalies.anomaly_scoring, explanations.anomaly_explanations)
    for job in (*scoring_jobs, drift.drift_report, drift.psi_long, questions.own_query):
        with pytest.raises(MissingTableError, match="run stage 1"):
            job(spark, data_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.fixture(scope="module")
def in_service(spark, data_dir, warehouse, tmp_path_factory):
    """Return a warehouse copy rescored with the deployed forest, so SQL can reproduce it."""
    warehouse_dir = shutil.copytree(
        warehouse.folder, tmp_path_factory.mktemp("in_service") / "tables"
    )
    warehouse_copy = Warehouse(spark, warehouse_dir)
    context = Study(spark, data_dir)
    warehouse_copy["scored"].overwrite(context.scored_twice)
    warehouse_copy["explained"].overwrite(
        context.detector.flag(context.validation, explain=True)
    )
    return warehouse_copy


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_reports_on_stored_tables_match_reference_sql(in_service, data_dir, name):
    assert_matches_sql(REPORTS[name].run(in_service), SQL_BY_JOB_NAME[name], data_dir)


def test_stored_tables_exclude_reserved_zones_and_have_required_columns(warehouse):
    assert column(REPORTS["lift_reserved_zones"].run(warehouse), "lift") == [0, 0]
    assert (
        column(REPORTS["stage_schema_check"].run(warehouse), "table_ok") == [True] * 23
    )


def test_silver_audit_reports_all_failed_checks(copy):
    def get_failed_checks():
        audit_rows = REPORTS["silver_audit"].run(copy).collect()
        assert len(audit_rows) == 29
        return {
            (row.check_name, row.subject): row.n_bad
            for row in audit_rows
            if not row.passed
        }

    silver_df = copy.read("silver")
    n_rows = silver_df.count()
    n_thursday = silver_df.filter("day_of_week = 4").count()
    assert get_failed_checks() == {("unseen_weekday", "4"): n_thursday}
    duplicate_df = (
        silver_df.filter("route_trip_count = 2 AND day_of_week = 1")
        .orderBy("trip_id")
        .limit(1)
    )
    invalid_df = silver_df.union(
        duplicate_df.withColumn("speed_mph", lit(float("nan")))
    ).drop("hour_of_day")
    copy["silver"].overwrite(invalid_df)
    assert get_failed_checks() == {
        ("absent_column", "hour_of_day"): n_rows + 1,
        ("missing_value", "speed_mph"): 1,
        ("repeated_key", "trip_id"): 1,
        ("stale_baseline", "route_trip_count"): 3,
        ("unseen_weekday", "4"): n_thursday,
    }
    copy["silver"].overwrite(silver_df.select("fare_amount"))
    assert list(get_failed_checks().values()) == [n_rows] * 12


def test_external_readers_can_identify_current_and_expired_versions(
    spark, copy, tmp_path
):
    for n_rows in (5, 6):
        copy["silver"].overwrite(spark.range(n_rows))
    (tmp_path / "copy" / "silver" / "v000000004").mkdir()
    version_rows = copy.versions(keep=2).filter("table_name = 'silver'").collect()
    assert [row.state for row in version_rows] == [
        "unfinished",
        "current",
        "kept",
        "expired",
    ]
    assert spark.read.parquet(version_rows[1].path).count() == 6
    assert read_parquet_union(spark, [f"{copy.folder}/silver"]).count() == 6


def test_stream_scores_with_warehouse_model(spark, data_dir, copy, tmp_path):
    shutil.copy(f"{data_dir}/trips_next.parquet", tmp_path)
    streamed_df = deliveries.stream_score_trips(
        spark, str(tmp_path), warehouse_dir=copy.folder
    )
    detector = stages.load_detector(spark, copy["model"].require())
    expected_df = detector.flag(deliveries.new_trip_features(spark, data_dir))
    assert_same_rows(streamed_df, expected_df.select(streamed_df.columns))


def test_jobs_that_filter_trips_accept_date_window():
    trip_jobs = [job for job in cli.JOBS.values() if "Study(" in inspect.getsource(job)]
    jobs_without_rules = [
        job.__name__
        for job in trip_jobs
        if "rules" not in inspect.signature(job).parameters
    ]
    assert len(trip_jobs) > 60 and jobs_without_rules == ["typed_source"]


def test_cli_commands(spark, data_dir, copy, tmp_path, capsys):
    def run_cli(*argv, status=0):
        assert cli.main(argv, spark) == status
        return "".join(capsys.readouterr())

    warehouse_args = ("--warehouse", copy.folder)
    assert "explained" in run_cli(
        "run", *warehouse_args, "--stages", "4", "--shifts", "10"
    )
    assert "psi_shift_10pct" in run_cli("sql", "SELECT * FROM {drift}", *warehouse_args)
    run_cli("report", "psi_long", *warehouse_args, "--save", f"{tmp_path}/saved")
    assert set(column(spark.read.parquet(f"{tmp_path}/saved"), "shift_pct")) == {0, 10}
    assert "avg_tip" in run_cli(
        "ask", "do people tip more at night?", *warehouse_args, "--data", data_dir
    )
    assert "no canned query" in run_cli(
        "ask", "zzz", *warehouse_args, "--data", data_dir, status=1
    )
    assert "bad_amount" in run_cli("job", "row_accounting", "--data", data_dir)
    december_args = ("--first-day", "2023-12-01", "--last-day", "2023-12-31")
    assert "|2023-12-" in run_cli(
        "job", "time_split", "--data", data_dir, *december_args
    )
    error_output = run_cli(
        "job", "list_intents", "--data", data_dir, *december_args, status=1
    )
    assert "does not take a window" in error_output
    assert "hour of day" in run_cli(
        "answer", "busiest_hours", *warehouse_args, "--data", data_dir
    )
    assert "expired" in run_cli("versions", *warehouse_args, "--keep", "1")
    assert "run stage 1" in run_cli(
        "report", "top_fares", "--warehouse", str(tmp_path), status=1
    )
    landing_dir = f"{tmp_path}/landed"
    run_cli(
        "ingest",
        "--data",
        data_dir,
        "--output",
        landing_dir,
        "--alerts-from",
        copy.folder,
    )
    n_clean = spark.read.parquet(f"{landing_dir}/clean").count()
    assert spark.read.parquet(f"{landing_dir}/alerts/outcomes").count() == n_clean > 0
