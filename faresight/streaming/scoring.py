"""Streaming anomaly scoring for trips and feed messages."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, greatest, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from faresight.functions.logic import holds
from faresight.operators import trips
from faresight.operators.baselines import with_route_features
from faresight.operators.explanations import ranked_contributions
from faresight.operators.feed import parse_messages
from faresight.operators.forest import AnomalyDetector
from faresight.operators.lookup import GroupLookup
from faresight.settings import ROUTE_KEY, TripRules
from faresight.sources.scratch import cached
from faresight.sources.tables import AppendFolder
from faresight.streaming import queries

log = logging.getLogger(__name__)

_SCORED_SCHEMA = """
    trip_id bigint, pickup_time timestamp_ntz, pulocationid int, dolocationid int,
    has_reliable_route_baseline boolean, iso_forest_score double, iso_forest_flag boolean
"""
_OUTCOMES_SCHEMA = """
    message_no bigint, pickup_time timestamp_ntz, pulocationid int, dolocationid int,
    outcome string, iso_forest_score double, top_feature string, top_contribution double
"""


class StreamingScorer:
    """Appends the anomaly score and flag of each incoming feature row to ``folder/scored``.

    The detector is never retrained, so the query is stateless and does not drop late trips.
    """

    def __init__(self, spark: SparkSession, folder: str, detector: AnomalyDetector):
        self._scored = AppendFolder(spark, f"{folder}/scored")
        self._folder = folder
        self._detector = detector

    def start(self, features_df: DataFrame, every: str | None = None) -> StreamingQuery:
        if not self._scored.is_empty():
            queries.require_checkpoint(features_df.sparkSession, self._folder)
        scored_df = self._detector.flag(features_df).select(
            *StructType.fromDDL(_SCORED_SCHEMA).names
        )
        return queries.start(
            scored_df.writeStream.foreachBatch(self._append), self._folder, every
        )

    def read(self) -> DataFrame:
        return self._scored.read(_SCORED_SCHEMA)

    def _append(self, scored_df: DataFrame, batch_id: int) -> None:
        metrics = self._scored.append(
            batch_id, scored_df, {"flagged": count_if("iso_forest_flag")}
        )
        if metrics:
            level = logging.WARNING if metrics["flagged"] else logging.INFO
            log.log(level, "%(flagged)d of %(n_rows)d new trips are flagged", metrics)


class StreamingAlerts:
    """Appends the outcome of each cleaned message, regardless of date, to ``folder/outcomes``.

    Unscored messages get ``no_route`` or ``unfit`` (failed trip validation); scored messages get
    ``normal`` or ``flagged``. Flagged rows include the feature that contributes most to the score.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        routes: GroupLookup,
        detector: AnomalyDetector,
        rules: TripRules = TripRules(),
    ):
        self._outcomes = AppendFolder(spark, f"{folder}/outcomes")
        self._folder = folder
        self._routes = routes
        self._detector = detector
        self._rules = replace(rules, first_day=date.min, last_day=date.max)

    def start(self, messages_df: DataFrame, every: str | None = None) -> StreamingQuery:
        if not self._outcomes.is_empty():
            queries.require_checkpoint(messages_df.sparkSession, self._folder)
        return queries.start(
            messages_df.writeStream.foreachBatch(self._append), self._folder, every
        )

    def read(self) -> DataFrame:
        return self._outcomes.read(_OUTCOMES_SCHEMA)

    def _append(self, messages_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_messages(messages_df, *ROUTE_KEY)
        rules = self._rules
        is_finite = greatest("trip_distance", "total_amount") < float("inf")
        unscored_df = parsed_df.filter(
            ~holds(is_finite & trips.is_valid(rules))
        ).withColumn("outcome", when(trips.has_route(), "unfit").otherwise("no_route"))
        valid_df = trips.get_valid_trips(parsed_df.filter(is_finite), rules)
        metric_exprs = {
            "flagged": count_if(col("outcome") == "flagged"),
            "unscored": count_if(isnull("iso_forest_score")),
        }
        with cached(
            self._detector.flag(with_route_features(valid_df, self._routes, rules))
        ) as scored_df:
            outcomes_df = self._with_reasons(scored_df).unionByName(
                unscored_df, allowMissingColumns=True
            )
            columns = StructType.fromDDL(_OUTCOMES_SCHEMA).names
            metrics = self._outcomes.append(
                batch_id, outcomes_df.select(*columns), metric_exprs
            )
        if metrics:
            level = logging.WARNING if metrics["flagged"] else logging.INFO
            log.log(
                level,
                "%(n_rows)d messages: %(flagged)d flagged, %(unscored)d unscored",
                metrics,
            )

    def _with_reasons(self, scored_df: DataFrame) -> DataFrame:
        forest = self._detector.forest
        explained_df = forest.explain(scored_df.filter("iso_forest_flag"))
        flagged_df = (
            ranked_contributions(explained_df, forest.features)
            .filter("feature_rank = 1")
            .withColumnsRenamed(
                {"feature": "top_feature", "contribution": "top_contribution"}
            )
            .withColumn("outcome", lit("flagged"))
        )
        normal_df = scored_df.filter("NOT iso_forest_flag").withColumn(
            "outcome", lit("normal")
        )
        return flagged_df.unionByName(normal_df, allowMissingColumns=True)
