import pytest
from pyspark.sql.functions import col, lit

from faresight.llm import sketches
from faresight.sources.small import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_sorted_rows,
    uses_python_worker,
    split_words,
)


def shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compare(spark, pairs, k):
    pairs_df = create_local_dataframe(spark, pairs, "one string, other string")
    sketches_df = pairs_df.select(
        *(sketches.sketch(name, k).alias(name) for name in pairs_df.columns)
    )
    return sketches_df.select(
        sketches.jaccard_similarity("one", "other", k),
        sketches.containment("one", "other", k),
        sketches.estimate_distinct_shingles("one", k),
    ).collect()


def exact_overlap_metrics(left, right):
    left, right = shingles(left), shingles(right)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def overlapping_pairs(size):
    parts = [generate_text(seed, size) for seed in range(4)]
    slice_bounds = [
        (0, 1, 0, 1),
        (0, 1, 1, 2),
        (0, 2, 1, 3),
        (0, 1, 0, 3),
        (0, 4, 1, 2),
    ]
    return [(" ".join(parts[a:b]), " ".join(parts[c:d])) for a, b, c, d in slice_bounds]


def test_estimates_are_exact_for_few_shingles(spark):
    pairs = [
        *overlapping_pairs(25),
        ("a b", "a  b"),
        ("a b", "b a"),
        ("x " * 99, "x x x x x"),
    ]
    assert compare(spark, pairs, 128) == [
        exact_overlap_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_close_for_many_shingles(spark):
    pairs = overlapping_pairs(3000)
    for actual, pair in zip(compare(spark, pairs, 512), pairs):
        assert actual[:2] == pytest.approx(exact_overlap_metrics(*pair)[:2], abs=0.07)
        assert actual[2] == pytest.approx(exact_overlap_metrics(*pair)[2], rel=0.14)


def test_empty_texts_match_each_other_and_are_contained_in_any_text(spark):
    pairs = [(None, " "), ("", "a"), ("a", None)]
    assert compare(spark, pairs, 8) == [(1, 1, 0), (0, 1, 0), (0, 0, 1)]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = split_words(generate_text(1, 2000))
    chunks = [(1, " ".join(words[i : i + 504])) for i in range(0, 2000, 500)]
    sketches_df = sketches.fingerprint_documents(
        documents(spark, [*chunks, *chunks, (None, None)])
    )
    expected_df = sketches.fingerprint_documents(
        documents(spark, [(1, " ".join(words)), (None, "")])
    )
    merged_df = sketches.merge_sketches_by_key(sketches_df, ["doc_id"])
    assert collect_sorted_rows(merged_df, "doc_id", "sketch") == collect_sorted_rows(
        expected_df, "doc_id", "sketch"
    )
    assert (
        "WindowGroupLimit" in merged_df._jdf.queryExecution().executedPlan().toString()
    )

    half_sketches = (
        sketches.sketch(lit(" ".join(half))) for half in (words[:1004], words[1000:])
    )
    assert (
        expected_df.filter(
            sketches.merge_sketches(*half_sketches) == col("sketch")
        ).count()
        == 1
    )


def test_edge_case_sketches_round_trip_through_hex(spark):
    sketches_df = sketches.fingerprint_documents(
        documents(spark, EDGE_CASE_ROWS).repartition(2)
    )
    assert not uses_python_worker(sketches_df)
    round_trip_df = sketches_df.withColumn(
        "again", sketches.from_hex(sketches.to_hex("sketch"))
    )
    rows = collect_sorted_rows(round_trip_df, "text", "sketch", "again")
    sketch_by_text = {}
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, sketch, decoded in rows:
        assert len(sketch) == min(len(shingles(text)), sketches.SKETCH_SIZE)
        assert sketch_by_text.setdefault(text, sketch) == decoded == sorted(set(sketch))
