import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from faresight.operators.lookup import GroupLookup
from faresight.operators.ranking import sample_by_key, with_position
from faresight.plans import features
from faresight.sources.small import create_local_dataframe
from tests.support import collect_by_key, column


@pytest.mark.parametrize("max_broadcast", [4, 1000])
@pytest.mark.parametrize("busy_key", [7, None])
def test_lookup_joins_rows_to_groups_below_and_above_broadcast_limit(
    spark, max_broadcast, busy_key
):
    keys = [busy_key if i % 3 == 0 else 100 + i % 40 for i in range(300)]
    df = create_local_dataframe(spark, enumerate([*keys, -1]), "row_no int, key int")
    counts_df = df.filter("row_no < 300").groupBy("key").count()
    joined_rows = collect_by_key(
        GroupLookup(counts_df, ["key"], "count", max_broadcast).attach(df), "row_no"
    )
    expected = [Counter(keys)[key] for key in keys] + [None]
    assert [joined_rows[i]["count"] for i in range(301)] == expected


@pytest.mark.parametrize(
    "keys",
    [
        random.Random(3).sample(range(-(10**15), 10**15), 7000),
        [2**62 + offset for offset in range(3000)] + [-(2**63), 2**63 - 1],
        [5, -3, 4],
        [],
    ],
    ids=["sparse", "beyond_doubles", "few", "none"],
)
def test_with_position_numbers_rows_in_key_order(spark, keys):
    df = create_local_dataframe(
        spark, [(key,) for key in keys], "key bigint"
    ).repartition(5)
    numbered_df = with_position(df, "key", len(keys)).select("position", "key")
    assert sorted(map(tuple, numbered_df.collect())) == list(enumerate(sorted(keys)))


def test_sample_by_key_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(60_000)
    sampled_ids = column(sample_by_key(df, "id", 20_000, seed=1), "id")
    reordered_df = df.orderBy(desc("id")).repartition(3)
    assert len(set(sampled_ids)) == 20_000
    assert (
        column(sample_by_key(reordered_df, "id", 20_000, seed=1), "id") == sampled_ids
    )
    assert column(sample_by_key(df, "id", 20_000, seed=2), "id") != sampled_ids
    for bucket_fn in (lambda key: key // 6000, lambda key: key % 10):
        assert all(
            abs(n / 20_000 - 0.1) < 0.01
            for n in Counter(map(bucket_fn, sampled_ids)).values()
        )


def test_seeded_sample_preserves_trip_values(spark, data_dir):
    valid_by_id = collect_by_key(features.valid_trips(spark, data_dir), "trip_id")
    sampled_by_id = collect_by_key(
        features.seeded_sample(spark, data_dir, size=500), "trip_id"
    )
    assert len(sampled_by_id) == 500
    assert all(
        row.items() <= valid_by_id[trip_id].items()
        for trip_id, row in sampled_by_id.items()
    )
    assert features.seeded_sample(spark, data_dir).count() == min(
        20_000, len(valid_by_id)
    )
