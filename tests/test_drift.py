from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from faresight.operators import drift
from faresight.operators.drift import ReferenceProfile
from faresight.operators.retraining import schedule_retraining
from faresight.plans import deliveries
from faresight.plans import drift as drift_jobs
from faresight.plans.stages import load_detector
from faresight.plans.study import Study
from faresight.settings import DRIFT_FEATURES, DriftSettings
from faresight.sources.small import create_local_dataframe
from faresight.sources.tables import StoredTable
from tests.support import assert_same_rows, to_dataframe

SINGLE_FEATURE_SETTINGS = DriftSettings(features=("x",), shifted_features=("x",))
RNG = np.random.default_rng(2)
NORMAL_SAMPLE = RNG.normal(10, 2, 1001)


def reference_psi(before, after, quantiles=None):
    quantiles = (
        np.quantile(before, np.linspace(0, 1, 11)) if quantiles is None else quantiles
    )
    edges = [-np.inf, *np.unique(np.round(quantiles, 9))[1:-1], np.inf]
    expected, actual = (
        np.histogram(sample, edges)[0] / len(sample) for sample in (before, after)
    )
    expected = np.where(expected == 0, 1e-6, expected)
    actual = np.where(actual == 0, 1e-6, actual)
    return ((actual - expected) * np.log(actual / expected)).sum()


def reference_schedule(train_pdf, new_pdf, features):
    pickup_dates, reference_pdf, retrained_on = (
        new_pdf.pickup_time.dt.date,
        train_pdf,
        None,
    )
    for day, day_pdf in new_pdf.groupby(pickup_dates):
        psi = max(
            reference_psi(reference_pdf[name], day_pdf[name]) for name in features
        )
        yield day, len(day_pdf), retrained_on, len(reference_pdf), pytest.approx(
            psi, abs=1e-9
        ), psi >= 0.2
        if psi >= 0.2:
            reference_pdf, retrained_on = (
                new_pdf[pickup_dates.between(day - timedelta(2), day)],
                day,
            )


def values(spark, x):
    return to_dataframe(spark, pa.table({"x": pa.array(x, pa.float64())}))


@pytest.fixture(scope="module")
def periods(spark, data_dir):
    context = Study(spark, data_dir)
    period_dfs = (context.train, context.validation, context.new_features())
    return [df.toArrow().to_pandas() for df in period_dfs]


@pytest.mark.parametrize(
    "before, after, verdict",
    [
        (NORMAL_SAMPLE, NORMAL_SAMPLE, drift.STABLE),
        (NORMAL_SAMPLE, NORMAL_SAMPLE + 0.8, drift.MODERATE),
        (NORMAL_SAMPLE, NORMAL_SAMPLE + 100, drift.SIGNIFICANT),
        (NORMAL_SAMPLE.round(), NORMAL_SAMPLE.round()[:300], drift.STABLE),
        (NORMAL_SAMPLE[:1000], [*NORMAL_SAMPLE[:900], *[np.nan] * 100], drift.STABLE),
        ([4.0] * 50, NORMAL_SAMPLE, drift.STABLE),
        ([0.0] * 99 + [1.0], NORMAL_SAMPLE, drift.STABLE),
    ],
    ids=["same", "shifted", "beyond", "on_edges", "with_nan", "constant", "two_edges"],
)
def test_psi_matches_reference_implementation(spark, before, after, verdict):
    row = (
        ReferenceProfile.learn(values(spark, before), SINGLE_FEATURE_SETTINGS)
        .compare(values(spark, after))
        .first()
    )
    assert row.psi == pytest.approx(reference_psi(before, after), abs=1e-12)
    assert (row.verdict, row.n_rows) == (verdict, len(after))


def test_classify_psi_at_threshold_boundaries(spark):
    df = create_local_dataframe(
        spark, [(0.0999,), (0.1,), (0.1999,), (0.2,)], "psi double"
    )
    verdicts = [verdict for verdict, in df.select(drift.classify_psi(df.psi)).collect()]
    assert verdicts == [drift.STABLE, drift.MODERATE, drift.MODERATE, drift.SIGNIFICANT]


def test_shifts_affect_only_selected_features_and_round_trip_through_wide_format(spark):
    df = to_dataframe(spark, pa.table({"x": NORMAL_SAMPLE, "y": NORMAL_SAMPLE}))
    shifts = (0, -10, 5, 50)
    profile = ReferenceProfile.learn(
        df, DriftSettings(features=("x", "y"), shifted_features=("y",))
    )
    psi_df = profile.compare(df, shifts=shifts).select(
        "feature", "shift_pct", "psi", "verdict"
    )
    expected = {("x", shift): 0 for shift in shifts}
    expected |= {
        ("y", shift): reference_psi(
            NORMAL_SAMPLE, NORMAL_SAMPLE * ((100 + shift) / 100)
        )
        for shift in shifts
    }
    assert {row[:2]: row.psi for row in psi_df.collect()} == pytest.approx(expected)
    assert_same_rows(drift.to_long(drift.to_wide(psi_df, shifts)), psi_df)


def test_approximate_deciles_are_within_tolerance_and_psi_matches_reference(
    spark, data_dir, periods
):
    train_pdf, validation_pdf, _ = periods
    report = drift_jobs.approx_psi_report(spark, data_dir).collect()
    assert sorted(row.feature for row in report) == sorted(DRIFT_FEATURES)
    for row in report:
        before = train_pdf[row.feature].to_numpy()
        after = validation_pdf[row.feature]
        n = len(train_pdf)
        assert (row.train_rows, row.validation_rows) == (n, len(after))
        assert (row.deciles[0], row.deciles[-1]) == (before.min(), before.max())
        for probability, decile in zip(np.linspace(0, 1, 11), row.deciles, strict=True):
            assert decile in before
            assert (before < decile).sum() <= (probability + 0.001) * n + 1
            assert (before <= decile).sum() >= (probability - 0.001) * n - 1
        assert row.psi == pytest.approx(
            reference_psi(before, after, row.deciles), abs=1e-12
        )


def test_sustained_drift_triggers_retraining_until_reference_adapts(spark):
    days = [day for day in range(20) if day != 11]
    new_table = pa.table(
        {
            "pickup_time": [
                datetime(2024, 2, 1 + day) for day in days for _ in NORMAL_SAMPLE
            ],
            "x": np.concatenate(
                [NORMAL_SAMPLE.round(2) + 5 * (day >= 9) for day in days]
            ),
        }
    )
    initial_profile = ReferenceProfile.learn(
        values(spark, NORMAL_SAMPLE), SINGLE_FEATURE_SETTINGS
    )
    schedule = sorted(
        map(
            tuple,
            schedule_retraining(
                initial_profile, to_dataframe(spark, new_table)
            ).collect(),
        )
    )
    train_pdf = pa.table({"x": NORMAL_SAMPLE}).to_pandas()
    assert schedule == list(reference_schedule(train_pdf, new_table.to_pandas(), ["x"]))
    retrain_dates = [day for day, *_, should_retrain in schedule if should_retrain]
    assert retrain_dates[0] == date(2024, 2, 10) and retrain_dates[-1] <= date(
        2024, 2, 13
    )


def test_retrain_schedule_matches_reference_on_sample_data(spark, data_dir, periods):
    train_pdf, _, new_pdf = periods
    schedule = sorted(
        map(tuple, deliveries.retrain_schedule(spark, data_dir).collect())
    )
    assert schedule == list(reference_schedule(train_pdf, new_pdf, DRIFT_FEATURES))


def test_significant_drift_retrains_and_persists_model(
    spark, data_dir, periods, tmp_path
):
    train_pdf, _, new_pdf = periods
    result_df = deliveries.drift_triggered_retrain(
        spark, data_dir, str(tmp_path), DriftSettings(retrain_from=0.001)
    )
    result_pdf = result_df.toArrow().to_pandas()
    max_psi = max(
        reference_psi(train_pdf[name], new_pdf[name]) for name in DRIFT_FEATURES
    )
    assert (
        sorted(result_pdf.trip_id) == sorted(new_pdf.trip_id)
        and result_pdf.retrained.all()
    )
    assert np.allclose(result_pdf.max_psi, max_psi)
    assert np.allclose(result_pdf.threshold, result_pdf.iso_forest_score.quantile(0.99))
    assert (
        result_pdf.iso_forest_flag
        == (result_pdf.iso_forest_score > result_pdf.threshold)
    ).all()
    assert (
        StoredTable(spark, f"{tmp_path}/drift_check").read().filter("retrained").count()
        == 6
    )
    loaded_detector = load_detector(
        spark, StoredTable(spark, f"{tmp_path}/retrained_model").require()
    )
    columns = ("trip_id", "iso_forest_score", "iso_forest_flag")
    rescored_df = loaded_detector.flag(Study(spark, data_dir).new_features())
    assert_same_rows(rescored_df.select(*columns), result_df.select(*columns))


def test_keeps_current_model_without_drift(spark, data_dir, tmp_path):
    result_df = deliveries.drift_triggered_retrain(
        spark, data_dir, str(tmp_path), DriftSettings(retrain_from=50)
    )
    assert result_df.filter("retrained").isEmpty()
    assert not (tmp_path / "retrained_model").exists()
    context = Study(spark, data_dir)
    columns = ("trip_id", "iso_forest_score", "iso_forest_flag")
    expected_df = context.detector.flag(context.new_features())
    assert_same_rows(result_df.select(*columns), expected_df.select(*columns))
