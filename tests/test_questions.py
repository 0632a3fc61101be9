import io
import json
import time
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from faresight.errors import MissingTableError
from faresight.operators import canned, classifier, questions
from faresight.operators.questions import Intent
from faresight.plans import questions as question_jobs
from faresight.sources.parquet import read_table
from faresight.sources.small import create_local_dataframe
from tests.support import collect_by_key, column

INTENTS = [
    Intent(1, "top_fares", "The dearest rides.", "silver"),
    Intent(2, "longest_trips", "The farthest rides.", "silver"),
    Intent(3, "busiest_hours", "Rides by hour.", "silver"),
    Intent(
        4, "Top_Fares_By_Payment", "The dearest rides by way of paying.", "payments"
    ),
    Intent(5, "not_built_yet", "An entry without a query.", "silver"),
    Intent(6, "revenue_by_hour", "An entry that reads a table of no trips.", "drift"),
]
QUESTION_LOG_SCHEMA = """
    question_id bigint, question string, reply_status int, latency_ms int, model_reply string,
    menu_intent string
"""


def test_replies_route_to_longest_matching_intent_name(spark):
    # The questions and replies are synthetic test data.
    cases = [
        (("q", 200, None, " I'd say: TOP_FARES. "), "top_fares"),
        (("q", 200, 12_000, "top_fares_by_payment"), "Top_Fares_By_Payment"),
        (("q", 200, 5, "busiest_hours or longest_trips"), "longest_trips"),
        (("q", 200, 5, "x" * 50_000 + "top_faresx"), "top_fares"),
        (("q", 200, 5, "top fares, top-fares"), None),
        (("q", 200, 12_001, "top_fares"), None),
        (("q", 500, 5, "top_fares"), None),
        (("　\n", 200, 5, "top_fares"), None),
        ((None, None, None, None), None),
    ]
    log_rows = [(i, *case, "retired") for i, (case, _) in enumerate(cases)]
    routed_df = questions.route_replies(
        create_local_dataframe(spark, log_rows * 2, QUESTION_LOG_SCHEMA), INTENTS
    )
    expected = [(i, intent, intent or "retired") for i, (_, intent) in enumerate(cases)]
    assert sorted(routed_df.collect()) == expected


def test_failed_intent_does_not_block_other_intents(spark):
    silver_df = spark.range(4).selectExpr(
        "id AS trip_id",
        "id % 2 AS hour_of_day",
        *(f"1 AS {name}" for name in ("pulocationid", "dolocationid", "trip_distance")),
        "double(raise_error('unreadable')) AS fare_amount",
        "2 AS total_amount",
    )

    def read_stage(name):
        if name not in ("silver", "drift"):
            raise MissingTableError(name)
        return silver_df

    intent_names = [intent.intent_name for intent in INTENTS] + [
        "busiest_hours",
        "DROP TABLE x",
        None,
    ]
    routed_df = create_local_dataframe(
        spark, [(name,) for name in intent_names], "final_intent string"
    )
    answers = questions.answer_questions(routed_df, INTENTS, read_stage).collect()
    assert {row.intent_name: row.status for row in answers} == {
        "busiest_hours": "ok",
        "top_fares": "failed",
        "longest_trips": "failed",
        "not_built_yet": "failed",
        "Top_Fares_By_Payment": "missing_source",
        "revenue_by_hour": "missing_source",
        "DROP TABLE x": "unknown_intent",
    }
    cells = {
        (r.row_no, r.column_name, r.questions, r.cell_value)
        for r in answers
        if r.row_no
    }
    assert cells == {(1, "hour_of_day", 2, 0), (2, "hour_of_day", 2, 1)} | {
        (row_no, "trips", 2, 2) for row_no in (1, 2)
    }


def test_large_answer_row_numbers_follow_sort_order(spark):
    silver_df = spark.range(4000).selectExpr(
        "nullif(int(id % 2500), 0) AS vendor_id",
        "1D AS fare_amount",
        "0D AS tip_amount",
    )
    vendors_df = canned.vendor_comparison.answer(silver_df).selectExpr(
        "row_no", "cell_values[0]"
    )
    expected = [*range(1, 1500), None, *range(1500, 2500)]
    assert sorted(vendors_df.collect()) == list(enumerate(expected, 1))


@pytest.mark.parametrize("is_up", [True, False])
def test_served_model_falls_back_to_menu_on_error_timeout_or_no_match(spark, is_up):
    # Fake model server; the questions and replies are synthetic.
    def fake_open_url(request, timeout):
        if not is_up:
            raise ConnectionRefusedError
        if request.full_url.endswith("/models"):
            return io.BytesIO(b"{}")
        prompt = json.loads(request.data)["messages"][0]["content"]
        assert "longest_trips = The farthest rides." in prompt
        question = prompt.splitlines()[-1]
        if question == "error":
            raise TimeoutError
        time.sleep(2 * timeout if question == "slow" else 0)
        reply = {
            "message": {
                "content": "NONE" if question == "weather" else "Longest_Trips!"
            }
        }
        return io.BytesIO(
            json.dumps({"choices": [] if question == "odd" else [reply]}).encode()
        )

    texts = ["far", "far", "weather", "slow", "error", "odd", " ", None]
    log_df = create_local_dataframe(
        spark,
        [(i, text, None, None, None, "top_fares") for i, text in enumerate(texts)],
        QUESTION_LOG_SCHEMA,
    )
    model = classifier.ServedModel(
        "http://model.test/v1",
        "m",
        INTENTS,
        2,
        0.3,
        attempts=2,
        first_pause=0,
        open_url=fake_open_url,
    )
    predictions = sorted(classifier.classify(log_df, INTENTS, model).collect())
    model_result = ("longest_trips", "longest_trips", "model")
    fallback = (None, "top_fares", "menu")
    assert [row[1:4] for row in predictions] == [
        model_result if is_up else fallback
    ] * 2 + [fallback] * 6
    answerable_outcomes = (
        ["matched", "matched", "no_match"] if is_up else ["unreachable"] * 3
    )
    outcomes = [row.model_outcome for row in predictions]
    assert outcomes == answerable_outcomes + ["unreachable"] * 3 + ["not_asked"] * 2


def test_served_model_retries_transient_failures(spark):
    calls = []

    # Fake model server; the questions and replies are synthetic.
    def flaky_open_url(request, timeout):
        calls.append(request)
        if len(calls) % 4 == 1:
            raise TimeoutError
        return io.BytesIO(b'{"choices": [{"message": {"content": "top_fares"}}]}')

    session = spark.newSession()
    settings = {
        "url": "http://model.test/v1",
        "model": "m",
        "connections": 1,
        "textsPerTask": 10,
    }
    for name, value in settings.items():
        session.conf.set(f"spark.faresight.assistant.{name}", value)
    model = replace(
        classifier.get_served_model(session, INTENTS),
        first_pause=0,
        open_url=flaky_open_url,
    )
    log_df = spark.range(120).selectExpr(
        "id question_id", "string(id) question", "'' menu_intent"
    )
    assert model.reply(log_df).rdd.getNumPartitions() == 12
    assert (
        column(classifier.classify(log_df, INTENTS, model), "model_outcome")
        == ["matched"] * 120
    )


def test_bag_of_words_model_matches_manual_labels_on_holdout(spark, larger_data_dir):
    intents = questions.load_menu(read_table(spark, larger_data_dir, "intent_catalog"))
    log_df = read_table(spark, larger_data_dir, "question_log")
    labels_df = read_table(spark, larger_data_dir, "question_labels")
    is_held_out = pmod(xxhash64("question"), lit(4)) == 0
    train_df = log_df.filter(~is_held_out)
    holdout_df = log_df.filter(is_held_out)
    model = classifier.BagOfWordsModel(
        classifier.labelled_examples(train_df, labels_df), intents
    )
    predictions_df = classifier.classify(holdout_df, intents, model).join(
        labels_df, "question_id"
    )
    valid_labels = {"NONE", *(intent.intent_name for intent in intents)}
    eval_rows = [
        row for row in predictions_df.collect() if row.labelled_intent in valid_labels
    ]
    n_correct = sum(
        (row.routed_intent or "NONE") == row.labelled_intent for row in eval_rows
    )
    assert len(eval_rows) > 50 and n_correct / len(eval_rows) > 0.85


def test_bag_of_words_model_matches_assistant_replies_on_holdout(
    spark, larger_data_dir
):
    intents = questions.load_menu(read_table(spark, larger_data_dir, "intent_catalog"))
    log_df = read_table(spark, larger_data_dir, "question_log")
    is_held_out = pmod(xxhash64("question"), lit(4)) == 0
    examples = classifier.logged_examples(log_df.filter(~is_held_out), intents)
    model = classifier.BagOfWordsModel(examples, intents)
    intent_names = [intent.intent_name for intent in intents]
    holdout_df = log_df.filter(
        is_held_out & questions.usable_reply().isin("NONE", *intent_names)
    )
    expected = dict(holdout_df.select("question_id", "model_reply").collect())
    predictions = classifier.classify(holdout_df, intents, model).collect()
    n_correct = sum(
        (row.routed_intent or "NONE") == expected[row.question_id]
        for row in predictions
    )
    assert len(predictions) > 50 and n_correct / len(predictions) > 0.9


def test_every_logged_question_is_classified(spark, data_dir):
    questions_by_id = collect_by_key(
        read_table(spark, data_dir, "question_log").distinct(), "question_id"
    )
    predictions_by_id = collect_by_key(
        question_jobs.classify_questions(spark, data_dir), "question_id"
    )
    assert predictions_by_id.keys() == questions_by_id.keys()
    for key, row in predictions_by_id.items():
        assert row["final_intent"] == (
            row["routed_intent"] or questions_by_id[key]["menu_intent"]
        )
