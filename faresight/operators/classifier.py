"""Classify questions into menu intents with a language model.

The model only selects an intent name; it never generates a query. If it cannot select one,
classification falls back to the user's menu selection.
"""

from __future__ import annotations

import json
import logging
import math
import time
import urllib.request
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    get,
    isnull,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    sha2,
    size,
    struct,
    trim,
    unhex,
    upper,
    when,
)

from faresight.errors import ConfigurationError
from faresight.functions.logic import first_match
from faresight.functions.text import has_content
from faresight.operators.lookup import GroupLookup
from faresight.operators.questions import (
    REPLY_TIME_LIMIT_MS,
    Intent,
    usable_reply,
    with_routed_intent,
)
from faresight.sources.scratch import checkpoint_with_metrics
from faresight.sources.small import create_local_dataframe

log = logging.getLogger(__name__)

NO_INTENT = "NONE"


class IntentModel(Protocol):
    def reply(self, texts: DataFrame) -> DataFrame:
        """Add a free-text ``reply`` for each ``question``, or null if no reply is available."""


def classify(
    questions: DataFrame, menu: Sequence[Intent], model: IntentModel
) -> DataFrame:
    """Return each question's predicted ``routed_intent``, ``final_intent`` and decision source.

    ``model_outcome`` is ``matched``, ``no_match``, ``unreachable``, or ``not_asked`` for a blank
    question. Questions often repeat, so texts are deduplicated before inference and predictions
    are joined back on a hash of the text.
    """
    text = when(has_content(col("question")), col("question"))
    hashed_df = questions.withColumns(
        {"question": text, "digest": unhex(sha2(text, 256))}
    )
    unique_texts = hashed_df.groupBy("digest", "question").agg(
        count("*").alias("times_asked")
    )
    predictions = with_routed_intent(model.reply(unique_texts), col("reply"), menu)
    null_outcomes = {
        "question": "not_asked",
        "reply": "unreachable",
        "routed_intent": "no_match",
    }
    outcome = first_match(
        ((isnull(c), label) for c, label in null_outcomes.items()), "matched"
    )
    outcome_df = predictions.withColumn("model_outcome", outcome)
    lookup_df = outcome_df.select(
        "digest", "times_asked", "routed_intent", "model_outcome"
    )
    lookup = GroupLookup(lookup_df, ["digest"], "times_asked")
    if n_unreachable := lookup.groups.filter("model_outcome = 'unreachable'").count():
        log.warning(
            "the model gave no reply to %d texts; the menu decides them", n_unreachable
        )
    routed = lookup.attach(
        hashed_df.select("question_id", "digest", "menu_intent").distinct()
    )
    return routed.select(
        "question_id",
        "routed_intent",
        coalesce("routed_intent", "menu_intent").alias("final_intent"),
        when(col("routed_intent").isNull(), "menu")
        .otherwise("model")
        .alias("decided_by"),
        "model_outcome",
    )


def get_served_model(spark: SparkSession, menu: Sequence[Intent]) -> ServedModel | None:
    """The model that the session's ``spark.faresight.assistant.*`` settings name, if any."""

    def get_conf(name: str) -> str | None:
        return spark.conf.get(f"spark.faresight.assistant.{name}", None)

    if not get_conf("url"):
        return None
    if not get_conf("model"):
        raise ConfigurationError("spark.faresight.assistant.model is not set")
    options = {
        "connections": ("connections", int),
        "time_limit": ("timeLimit", float),
        "attempts": ("attempts", int),
        "texts_per_task": ("textsPerTask", int),
    }
    kwargs = {
        field: cast(get_conf(key))
        for field, (key, cast) in options.items()
        if get_conf(key)
    }
    return ServedModel(get_conf("url"), get_conf("model"), menu, **kwargs)


def routing_prompt(question: Column, menu: Sequence[Intent]) -> Column:
    options = "\n".join(
        f"{intent.intent_name} = {intent.description}" for intent in menu
    )
    instructions = (
        f"These reports on cab trips exist:\n{options}\n\n"
        "Which report answers the question below? Write its name and nothing else, "
        f"or {NO_INTENT} if no report does.\n\n"
    )
    return concat(lit(instructions), question)


@dataclass(frozen=True)
class ServedModel:
    """Client for a model served at a chat-completions endpoint, such as ``http://host:8000/v1``.

    Each task handles about ``texts_per_task`` texts, which keeps task retries cheap, and sends up
    to ``connections`` concurrent requests. Each text is tried up to ``attempts`` times with
    exponential backoff. An attempt runs a quick health check before the request, and responses
    that take longer than ``time_limit`` seconds are discarded.
    """

    url: str
    name: str
    menu: Sequence[Intent]
    connections: int = 4
    time_limit: float = REPLY_TIME_LIMIT_MS / 1000
    health_time_limit: float = 2.0
    attempts: int = 3
    first_pause: float = 0.25
    texts_per_task: int = 500
    open_url: Callable = urllib.request.urlopen

    def reply(self, texts: DataFrame) -> DataFrame:
        url = self.url.rstrip("/")
        model_name = self.name
        open_url = self.open_url
        request_timeout = self.time_limit
        health_timeout = self.health_time_limit
        backoff_delays = [
            0,
            *(self.first_pause * 2**retry for retry in range(self.attempts - 1)),
        ]
        connections = self.connections

        def send_request(path: str, payload: dict | None, timeout: float):
            body = payload and json.dumps(payload).encode()
            request = urllib.request.Request(
                url + path, body, {"Content-Type": "application/json"}
            )
            deadline = time.monotonic() + timeout
            try:
                with open_url(request, timeout=timeout) as response:
                    result = json.load(response)
            except (OSError, ValueError, HTTPException):
                return None
            return result if time.monotonic() <= deadline else None

        def get_reply(prompt: str) -> str | None:
            message = {"role": "user", "content": prompt}
            payload = {"model": model_name, "temperature": 0, "messages": [message]}
            for delay in backoff_delays:
                time.sleep(delay)
                if send_request("/models", None, health_timeout) is not None:
                    match send_request("/chat/completions", payload, request_timeout):
                        case {"choices": [{"message": {"content": str(text)}}, *_]}:
                            return text
            return None

        @arrow_udf("string")
        def get_replies(prompts: pa.Array) -> pa.Array:
            with ThreadPoolExecutor(connections) as pool:
                replies = pool.map(
                    lambda prompt: prompt and get_reply(prompt), prompts.to_pylist()
                )
                return pa.array(list(replies), pa.string())

        checkpointed, metrics = checkpoint_with_metrics(texts, n_texts=count("*"))
        n_tasks = max(1, math.ceil(metrics["n_texts"] / self.texts_per_task))
        reply = get_replies.asNondeterministic()(
            routing_prompt(col("question"), self.menu)
        )
        return checkpointed.repartition(n_tasks, "question").withColumn("reply", reply)


class BagOfWordsModel:
    """Bag-of-words Naive Bayes intent classifier, used when no served model is available.

    Trains on the menu descriptions and on ``examples`` with ``question`` and ``intent`` columns.
    Predicts the most likely intent if its probability meets the confidence threshold.
    """

    def __init__(
        self, examples: DataFrame, menu: Sequence[Intent], confidence: float = 0.6
    ):
        self._labels = [NO_INTENT, *(intent.intent_name for intent in menu)]
        self._confidence = confidence
        self._hasher = HashingTF(
            inputCol="words", outputCol="features", numFeatures=1 << 15
        )
        self._hasher.setBinary(True)
        menu_rows = [("", NO_INTENT)] + [
            (f"{intent.intent_name} {intent.description}", intent.intent_name)
            for intent in menu
        ]
        menu_df = create_local_dataframe(
            examples.sparkSession, menu_rows, "question string, intent string"
        )
        examples = examples.filter(col("intent").isin(*self._labels)).unionByName(
            menu_df
        )
        label = array_position(lit(self._labels), col("intent")) - 1
        training_df = self._encode(examples.withColumn("label", label))
        self._model = NaiveBayes(smoothing=0.1).fit(training_df)

    def reply(self, texts: DataFrame) -> DataFrame:
        predictions = self._model.transform(self._encode(texts))
        max_probability = array_max(vector_to_array("probability"))
        is_confident = (size("words") > 0) & (max_probability >= self._confidence)
        predicted_intent = get(lit(self._labels), col("prediction").cast("int"))
        reply = when(is_confident, predicted_intent).otherwise(NO_INTENT)
        return predictions.select(*texts.columns, reply.alias("reply"))

    def _encode(self, texts: DataFrame) -> DataFrame:
        # Ideographic scripts have no spaces between words, so treat each character as a token.
        word_pattern = lit(r"\p{IsIdeographic}|[\p{L}\p{M}&&\P{IsIdeographic}]+")
        words = regexp_extract_all(
            lower(coalesce("question", lit(""))), word_pattern, 0
        )
        return self._hasher.transform(texts.withColumn("words", words))


def labelled_examples(question_log: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each distinct hand-labelled question with its most frequent ``intent``."""
    texts = question_log.filter(has_content(col("question"))).select(
        "question_id", "question"
    )
    intents = labels.select(
        "question_id", col("labelled_intent").alias("intent")
    ).dropna()
    counts = (
        texts.distinct()
        .join(intents, "question_id")
        .groupBy("question", "intent")
        .count()
    )
    most_frequent_intent = max_by("intent", struct("count", "intent"))
    return counts.groupBy("question").agg(most_frequent_intent.alias("intent"))


def logged_examples(question_log: DataFrame, menu: Sequence[Intent]) -> DataFrame:
    """Return distinct (question, intent) pairs from logged replies, including ``NO_INTENT``."""
    routed = with_routed_intent(question_log, usable_reply(), menu)
    no_intent = when(upper(trim(usable_reply())) == NO_INTENT, NO_INTENT)
    pairs = routed.select(
        "question", coalesce("routed_intent", no_intent).alias("intent")
    )
    return pairs.dropna().distinct()
