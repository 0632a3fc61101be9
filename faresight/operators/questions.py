"""Route logged questions to menu intents and answer them with canned queries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    inline_outer,
    lit,
    lower,
    map_from_arrays,
    size,
    sort_array,
    struct,
    translate,
    when,
)

from faresight.errors import MissingTableError
from faresight.functions.logic import first_match, holds
from faresight.functions.text import has_content
from faresight.operators.canned import CANNED_QUERIES
from faresight.session import run_concurrently
from faresight.sources.scratch import checkpoint
from faresight.sources.small import collect_small, create_local_dataframe

log = logging.getLogger(__name__)

REPLY_TIME_LIMIT_MS = 12_000

_SOURCE_STAGES = ("silver", "scored")
_CHARTS_WITH_AXES = ("bar", "line")
_ANSWER_SCHEMA = """
    intent_name string, status string, row_no int, column_names array<string>,
    cell_values array<double>
"""


class Intent(NamedTuple):
    """An entry in the menu of canned questions, with chart settings for its answer."""

    menu_order: int
    intent_name: str
    description: str
    source_stage: str
    chart: str = "table"
    x_column: str | None = None
    y_column: str | None = None


def load_menu(catalog_df: DataFrame, max_intents: int = 1_000) -> list[Intent]:
    """Collect the catalog's intents in menu order; raise if there are more than ``max_intents``."""
    entries = collect_small(
        catalog_df.select(*Intent._fields), max_intents, "the intent catalog"
    )
    return sorted(Intent(**entry) for entry in entries.to_pylist())


def intents_by_category(catalog_df: DataFrame) -> DataFrame:
    """Return each category's intent names in menu order."""
    entries = sort_array(collect_list(struct("menu_order", "intent_name")))
    grouped_df = catalog_df.groupBy("category").agg(
        entries["intent_name"].alias("intent_names")
    )
    return grouped_df.withColumn("n_intents", size("intent_names"))


def with_routed_intent(
    df: DataFrame, reply: Column, menu: Sequence[Intent]
) -> DataFrame:
    """Add ``routed_intent``, the intent named in a free-text reply, matched case-insensitively.

    One name can be a substring of another, so the longest match wins; menu order breaks ties.
    """
    intents_by_priority = sorted(
        sorted(menu), key=lambda intent: -len(intent.intent_name)
    )
    matched_intent = first_match(
        (
            col("routed_intent").contains(lower(lit(intent.intent_name))),
            intent.intent_name,
        )
        for intent in intents_by_priority
    )
    lowercased_df = df.withColumn("routed_intent", lower(reply))
    return lowercased_df.withColumn("routed_intent", matched_intent.cast("string"))


def usable_reply(timeout_ms: int = REPLY_TIME_LIMIT_MS) -> Column:
    """Return the logged reply, or null if the question is blank or the call failed or timed out."""
    within_timeout = ~holds(col("latency_ms") > timeout_ms)
    is_usable = (
        has_content(col("question")) & (col("reply_status") == 200) & within_timeout
    )
    return when(is_usable, col("model_reply"))


def route_replies(questions_df: DataFrame, menu: Sequence[Intent]) -> DataFrame:
    """Route each question to the intent named in its reply, falling back to the menu selection."""
    routed_df = with_routed_intent(questions_df, usable_reply(), menu)
    final_intent = coalesce("routed_intent", "menu_intent").alias("final_intent")
    return routed_df.select("question_id", "routed_intent", final_intent).distinct()


def answer_questions(
    routed_df: DataFrame, menu: Sequence[Intent], read_stage: Callable[[str], DataFrame]
) -> DataFrame:
    """Run each requested canned query once and return one row per result cell.

    An intent with no result gets a single row whose ``status`` is ``unknown_intent``,
    ``missing_source``, ``failed`` or ``no_rows``. None of these blocks the other intents.
    """
    intent_counts_df = checkpoint(
        routed_df.dropna(subset="final_intent")
        .groupBy(col("final_intent").alias("intent_name"))
        .agg(count("*").alias("questions"))
    )
    is_known = col("intent_name").isin(*(intent.intent_name for intent in menu))
    known_intent_counts = dict(intent_counts_df.filter(is_known).collect())
    requested_intents = [
        intent for intent in menu if intent.intent_name in known_intent_counts
    ]
    cells = inline_outer(arrays_zip("column_names", "cell_values"))
    answers_df = _run_intent_queries(
        routed_df.sparkSession, requested_intents, read_stage
    ).select(
        "intent_name", "status", "row_no", cells.alias("column_name", "cell_value")
    )
    unknown_intent_defaults = {
        "status": "unknown_intent",
        "row_no": 0,
        "column_name": "",
    }
    columns = (
        "intent_name",
        "row_no",
        "column_name",
        "status",
        "questions",
        "cell_value",
    )
    return (
        intent_counts_df.join(answers_df, "intent_name", "left")
        .fillna(unknown_intent_defaults)
        .select(*columns)
    )


def chart_answers(
    spark: SparkSession,
    intents: Sequence[Intent],
    read_stage: Callable[[str], DataFrame],
) -> DataFrame:
    """Return the result rows for the given intents, with chart metadata.

    Bar and line charts get axis titles and one point per row. An intent with no result gets a
    single row with the same ``status`` as in :func:`answer_questions`.
    """
    chart_specs = [
        (intent.intent_name, intent.description, intent.chart)
        + (
            (intent.x_column, intent.y_column)
            if intent.chart in _CHARTS_WITH_AXES
            else (None, None)
        )
        for intent in intents
    ]
    schema = "intent_name string, description string, chart string, x string, y string"
    charts_df = _run_intent_queries(spark, intents, read_stage).join(
        broadcast(create_local_dataframe(spark, chart_specs, schema)), "intent_name"
    )
    values_by_column = map_from_arrays("column_names", "cell_values")
    return charts_df.select(
        *("intent_name", "row_no", "status", "description", "chart"),
        *(translate(axis, "_", " ").alias(f"{axis}_title") for axis in "xy"),
        *(values_by_column[col(axis)].alias(f"{axis}_value") for axis in "xy"),
        *("column_names", "cell_values"),
    )


def _run_intent_queries(
    spark: SparkSession,
    intents: Sequence[Intent],
    read_stage: Callable[[str], DataFrame],
) -> DataFrame:
    results = run_concurrently(
        spark, *(partial(_run_intent_query, intent, read_stage) for intent in intents)
    )
    answer_dfs, unanswered_rows = [], []
    for intent, (status, result_df) in zip(intents, results):
        if result_df is None:
            unanswered_rows.append((intent.intent_name, status, 0, [], []))
        else:
            answer_dfs.append(
                result_df.select(lit(intent.intent_name), lit(status), "*")
            )
    return reduce(
        DataFrame.union,
        answer_dfs,
        create_local_dataframe(spark, unanswered_rows, _ANSWER_SCHEMA),
    )


def _run_intent_query(
    intent: Intent, read_stage: Callable[[str], DataFrame]
) -> tuple[str, DataFrame | None]:
    if intent.source_stage not in _SOURCE_STAGES:
        log.warning("cannot answer %s from %s", intent.intent_name, intent.source_stage)
        return "missing_source", None
    try:
        source_df = read_stage(intent.source_stage)
        if intent.intent_name not in CANNED_QUERIES:
            log.warning("%s is on the menu but has no query", intent.intent_name)
            return "failed", None
        result_df = CANNED_QUERIES[intent.intent_name].answer(source_df)
    except MissingTableError as error:
        log.warning("cannot answer %s: %s", intent.intent_name, error)
        return "missing_source", None
    except (PySparkException, Py4JJavaError):
        log.exception("the query %s failed", intent.intent_name)
        return "failed", None
    return ("no_rows" if result_df is None else "ok"), result_df
