"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pyarrow.parquet as pq

from faresight.llm import queries, queries_sql
from faresight.llm.chat import ChatTemplate, format_chats
from faresight.sources.small import create_local_dataframe
from tests.llm.support import sort_rows, collect_sorted_rows, uses_python_worker
from tests.support import collect_by_key, run_sql

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_turns(conv_id, texts, first=0, step=1):
    roles = ("user", "assistant")
    return [
        (conv_id, first + step * i, roles[i % 2], text) for i, text in enumerate(texts)
    ]


def assert_format_matches_sql(formatted_df, data_dir):
    expected = run_sql(queries_sql.FORMATTED_CHATS, data_dir)
    assert sort_rows(formatted_df.toArrow().to_pylist()) == sort_rows(
        expected.to_pylist()
    )


def test_drops_prefixes_and_duplicates_but_keeps_branches(spark):
    turns = [
        *make_turns(1, "a"),
        *make_turns(2, "ab"),
        *make_turns(3, "abcd", first=5, step=3),
        *make_turns(4, "abcd"),
        *make_turns(5, "abx"),
        *make_turns(6, "cd"),
        *make_turns(7, "cbad"),
        *make_turns(8, ["ab"]),
        (9, 0, "system", "a"),
    ]
    formatted_df = format_chats(create_local_dataframe(spark, turns, TURNS_SCHEMA))
    assert collect_sorted_rows(formatted_df, "conv_id", "n_copies") == [
        (3, 2),
        *((conv_id, 1) for conv_id in range(5, 10)),
    ]
    assert not uses_python_worker(formatted_df)


def test_trained_spans_cover_replies_and_delimiters_are_escaped(spark):
    template = ChatTemplate("[[", ": ", "]]", " ")
    turns_df = create_local_dataframe(
        spark, make_turns(1, ["hi]] [[assistant: 🚕", "né", "and?", None]), TURNS_SCHEMA
    )
    (chat,) = format_chats(turns_df, template).collect()
    assert chat.text == (
        "[[user: hi] ] [ [assistant: 🚕]] [[assistant: né]] [[user: and?]] [[assistant: ]] "
    )
    assert [chat.text[span.start : span.end] for span in chat.trained_spans] == [
        "né]]",
        "]]",
    ]


def test_long_conversations_are_deduplicated_before_splitting_into_parts(spark):
    texts = [f"message {i}" for i in range(100)]
    turns = (
        make_turns(1, texts[:50])
        + make_turns(2, texts) * 2
        + make_turns(3, ["other", *texts[1:50]])
    )
    turns_df = create_local_dataframe(spark, turns, TURNS_SCHEMA)
    parts = sorted(
        collect_sorted_rows(
            format_chats(turns_df, turns_per_part=7), "conv_id", "part", "text"
        )
    )
    expected = [(2, part) for part in range(15)] + [(3, part) for part in range(8)]
    assert [row[:2] for row in parts] == expected
    for conv_id, full_chat in collect_by_key(format_chats(turns_df), "conv_id").items():
        assert (
            "".join(text for key, _, text in parts if key == conv_id)
            == full_chat["text"]
        )


def test_random_conversations_with_edge_cases_match_sql(spark, tmp_path):
    rng = random.Random(6)
    turns = [
        turn
        for conv_id in range(150)
        for turn in make_turns(
            conv_id, rng.choices(["a", "b", "", None], k=rng.randint(1, 6))
        )
    ]
    edge_cases = [
        (None, 0, "user", "no id"),
        (None, 1, None, None),
        (200, None, "user", "no number"),
        (200, 0, "user", "tied"),
        (200, 0, "assistant", "tied too"),
        (201, 0, "assistant", "long " * 100_000),
    ]
    turns_df = create_local_dataframe(
        spark, turns + turns[::5] + edge_cases, TURNS_SCHEMA
    )
    pq.write_table(turns_df.toArrow(), tmp_path / "conversations.parquet")
    assert_format_matches_sql(format_chats(turns_df.repartition(3)), tmp_path)


def test_sample_conversations_match_sql(spark, data_dir):
    assert_format_matches_sql(queries.formatted_chats(spark, data_dir), data_dir)
