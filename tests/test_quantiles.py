import math
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from faresight.operators import quantiles
from faresight.operators.medians import group_medians
from faresight.sources.small import create_local_dataframe
from tests.support import to_dataframe

QUANTILE_LEVELS = [0, 0.1, 0.5, 0.83, 0.99, 1]
RNG = np.random.default_rng(7)
N_ROWS = 3001
DISTRIBUTIONS = {
    "cents": RNG.lognormal(2, 1, N_ROWS).round(2),
    "signed": RNG.normal(0, 50, N_ROWS),
    "narrow": 5 + RNG.random(N_ROWS) * 1e-12,
    "tiny": RNG.random(N_ROWS) * 1e-200,
    "vast": RNG.choice([-1, 1], N_ROWS) * 10 ** RNG.uniform(9, 30, N_ROWS),
    "one_third_equal": np.where(np.arange(N_ROWS) % 3, RNG.random(N_ROWS) * 1e-3, 5e-4),
    "constant": np.full(N_ROWS, -2.5),
}


def test_exact_quantiles_match_sorted_values(spark):
    df = to_dataframe(spark, pa.table(DISTRIBUTIONS)).repartition(5)
    actual = quantiles.compute_distributions(df, list(DISTRIBUTIONS), QUANTILE_LEVELS)
    for name, values in DISTRIBUTIONS.items():
        ranks = [round(level * (N_ROWS - 1)) for level in QUANTILE_LEVELS]
        assert actual[name].quantiles == list(np.sort(values)[ranks]), name
        for value in actual[name].quantiles:
            assert actual[name].n_below(value) in (None, (values < value).sum())


def test_exact_quantiles_skip_missing_values_and_interpolate(spark):
    rows = [(1.0, None), (math.nan, None), (None, None), (4.0, None), (2.0, math.nan)]
    df = create_local_dataframe(spark, rows, "x double, y double")
    assert quantiles.exact_quantiles(df, ["x", "y"], [0.25, 0.75]) == {"x": [1.5, 3.0]}
    assert quantiles.exact_quantile(df.limit(0), "x", 0.5) is None


def test_quantile_search_terminates_with_infinite_values(spark):
    values = [2e9, 3e9, 4e9, 5e9, math.inf]
    assert (
        quantiles.exact_quantile(to_dataframe(spark, pa.table({"x": values})), "x", 0.5)
        == 4e9
    )


@pytest.mark.parametrize("n_rows", [1, 3, 777, 400_000, 600_000])
def test_materialized_quantile_skips_nulls_at_any_size(spark, n_rows):
    values = np.random.default_rng(n_rows).random(n_rows)
    half_null = pa.array(values, mask=np.arange(n_rows) % 2 == 1)
    df = to_dataframe(spark, pa.table({"x": half_null})).repartition(3)
    actual = quantiles.materialized_quantile(df, "x", 0.99)
    assert actual == pytest.approx(np.quantile(values[::2], 0.99), rel=1e-12)


@pytest.mark.parametrize(
    "offsets, level",
    [
        (RNG.integers(0, 10**11, 500), 0.83),
        (RNG.integers(0, 50, 1500), 0.83),
        ([0] * 50 + [3_600_000_000 + step for step in range(51)], 0.5),
        ([5], 0.83),
    ],
    ids=["spread", "microseconds_apart", "first_of_its_hour", "single"],
)
def test_find_time_cutoff_returns_exact_cutoff_and_row_counts(spark, offsets, level):
    times = sorted(
        datetime(2024, 3, 10) + timedelta(microseconds=int(offset))
        for offset in offsets
    )
    df = to_dataframe(spark, pa.table({"time": [*times, None]})).repartition(3)
    cutoff = times[math.floor(level * (len(times) - 1))]
    expected = (
        cutoff,
        sum(time <= cutoff for time in times),
        sum(time > cutoff for time in times),
    )
    assert quantiles.find_time_cutoff(df, "time", level) == expected


def test_approximate_quantiles_are_input_values_within_rank_tolerance(spark):
    actual = quantiles.compute_distributions(
        to_dataframe(spark, pa.table(DISTRIBUTIONS)),
        list(DISTRIBUTIONS),
        QUANTILE_LEVELS,
        0.1,
    )
    for name, values in DISTRIBUTIONS.items():
        assert actual[name].quantiles[:: len(QUANTILE_LEVELS) - 1] == [
            values.min(),
            values.max(),
        ]
        for level, value in zip(QUANTILE_LEVELS, actual[name].quantiles):
            assert value in values
            assert (values < value).mean() <= level + 0.1
            assert (values <= value).mean() >= level - 0.1

    times = [
        datetime(2024, 1, 1) + timedelta(seconds=7 * step) for step in range(N_ROWS)
    ]
    cutoff, n_until, n_after = quantiles.find_time_cutoff(
        to_dataframe(spark, pa.table({"t": times})), "t", 0.83, 0.05
    )
    assert (times[n_until - 1], n_until + n_after) == (cutoff, N_ROWS) and abs(
        n_until / N_ROWS - 0.83
    ) <= 0.05


@pytest.mark.parametrize("max_sorted", [2, 100_000])
def test_group_medians_are_exact_with_and_without_range_narrowing(spark, max_sorted):
    groups = {
        0: np.append(DISTRIBUTIONS["narrow"], 1e6),
        1: DISTRIBUTIONS["cents"][:1000],
        2: np.array([1.0] * 40 + [9.0] * 40),
        3: np.array([7.0]),
        None: DISTRIBUTIONS["one_third_equal"][:301],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_dataframe(
        spark, [*rows, (4, None), (1, math.nan)], "key int, x double"
    )
    actual = dict(group_medians(df.repartition(4), ["key"], "x", max_sorted).collect())
    assert actual == {key: np.median(values) for key, values in groups.items()}
