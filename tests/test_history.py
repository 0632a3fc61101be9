from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from faresight.plans import anomalies_sql, deliveries_sql, drift_sql, features_sql
from faresight.plans.history import monthly_backfill
from faresight.plans.warehouse import STAGE_OF_TABLE, Warehouse
from faresight.settings import ModelSettings
from tests.support import assert_matches_sql, collect_by_key, run_sql, trip, trip_table

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
SMALL_MODEL_SETTINGS = ModelSettings(trees=10)


def test_backfill_writes_tables_per_month_and_resumes_months_independently(
    spark, data_dir, tmp_path
):
    def get_table_versions(warehouse):
        return {name: warehouse[name].require().name for name in STAGE_OF_TABLE}

    output_dir = str(tmp_path / "out")
    summary_df = monthly_backfill(
        spark,
        data_dir,
        output_dir,
        [JANUARY, date(2024, 2, 9)],
        model=SMALL_MODEL_SETTINGS,
    )
    summary_by_month = collect_by_key(summary_df, "month_start")
    january, february = (
        Warehouse(spark, f"{output_dir}/2024-0{month}") for month in (1, 2)
    )
    combined_trips = run_sql(f"FROM {deliveries_sql.COMBINED_TRIPS}", data_dir)
    pq.write_table(combined_trips, tmp_path / "trips.parquet")
    february_silver_sql = features_sql.silver(features_sql.valid(month="2024-02"))
    assert_matches_sql(february.read("silver"), february_silver_sql, tmp_path)
    (expected,) = run_sql(
        f"""SELECT count(*) AS silver_rows, count(*) FILTER (NOT is_train) AS scored_rows,
                   scored_rows AS explained_rows,
                   count(*) FILTER (has_reliable_route_baseline) AS reliable_rows,
                   min(pickup_time) FILTER (NOT is_train) AS first_scored,
                   (SELECT count(*) FROM ({features_sql.EXCLUDED_TRIPS})) AS excluded_rows,
                   (SELECT count(*) FROM ({anomalies_sql.ZSCORE_FLAGS}) WHERE baseline_flag)
                       AS baseline_flagged,
                   (SELECT max(psi_real) FROM ({drift_sql.DRIFT_REPORT})) AS max_psi
            FROM ({features_sql.LABELLED_SILVER})""",
        tmp_path,
    ).to_pylist()
    max_psi = expected["max_psi"]
    expected |= {"max_psi": pytest.approx(max_psi), "retrain": max_psi >= 0.2}
    assert {name: summary_by_month[JANUARY][name] for name in expected} == expected

    versions_before = get_table_versions(january), get_table_versions(february)
    (tmp_path / "out" / "2024-02" / "drift" / "v000000001" / "_manifest.json").unlink()
    resumed_df = monthly_backfill(
        spark, data_dir, output_dir, [FEBRUARY], resume=True, model=SMALL_MODEL_SETTINGS
    )
    assert collect_by_key(resumed_df, "month_start") == {
        FEBRUARY: summary_by_month[FEBRUARY]
    }
    assert get_table_versions(january) == versions_before[0]
    assert get_table_versions(february) == versions_before[1] | {"drift": "v000000002"}


def test_backfill_discovers_months_with_extreme_dates_or_no_valid_trips(
    spark, tmp_path, caplog
):
    initial_trips = [
        trip(0, datetime(9999, 12, 31)),
        trip(1, datetime(1901, 5, 5), trip_distance=0.0),
        trip(2, datetime(2020, 2, 2)),
        trip(3, None),
    ]
    voided_trips = [trip(2, datetime(2020, 2, 2), fare_amount=0.0)]
    pq.write_table(trip_table(initial_trips), tmp_path / "trips.parquet")
    pq.write_table(trip_table(voided_trips), tmp_path / "trips_next.parquet")
    assert sorted(monthly_backfill(spark, str(tmp_path)).collect()) == [
        (date(1901, 5, 1), 0, 1, 0, 0, 0, None, 0, 0, None, False),
        (date(9999, 12, 1), 1, 0, 0, 0, 0, None, 0, 0, None, False),
    ]
    assert "no valid trip from 2020-02-01 to 2020-02-29" in caplog.text
