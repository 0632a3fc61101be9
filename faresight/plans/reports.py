"""Dashboard reports, computed only from the stored stage tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from faresight.errors import UnansweredQuestionError
from faresight.operators import (
    audit,
    baselines,
    bias,
    classifier,
    drift,
    explanations,
    histograms,
    overview,
    periods,
    schemas,
    trips,
)
from faresight.operators.canned import CANNED_QUERIES
from faresight.operators.questions import Intent, chart_answers, load_menu
from faresight.plans.warehouse import Warehouse
from faresight.settings import (
    CATEGORY_COLUMNS,
    MODEL_FEATURES,
    STAGE_COLUMNS,
    ModelSettings,
)
from faresight.sources.folders import Folder
from faresight.sources.parquet import read_table, table_path
from faresight.sources.small import create_local_dataframe

log = logging.getLogger(__name__)


class Report(NamedTuple):
    """A report operator and its input stage tables, optionally filtered to flagged trips."""

    build: Callable[..., DataFrame]
    tables: tuple[str, ...]
    flagged_only: bool = False

    def run(self, warehouse: Warehouse) -> DataFrame:
        input_dfs = [warehouse.read(name) for name in self.tables]
        if self.flagged_only:
            input_dfs = [df.filter("iso_forest_flag") for df in input_dfs]
        return self.build(*input_dfs)


def _label_periods(silver: DataFrame) -> DataFrame:
    return periods.TimeSplit.find(silver, ModelSettings.train_share).label(silver)


def _weekday_shares(silver: DataFrame) -> DataFrame:
    return periods.category_shares(_label_periods(silver), "day_of_week", range(1, 8))


def _missing_categories(silver: DataFrame) -> DataFrame:
    return periods.find_train_only_categories(_label_periods(silver), CATEGORY_COLUMNS)


def _check_stage_schema(silver: DataFrame) -> DataFrame:
    return schemas.describe_columns({"silver": silver}, STAGE_COLUMNS)


def _missing_values(silver: DataFrame) -> DataFrame:
    return schemas.count_missing(silver.drop("trip_id"), MODEL_FEATURES)


def _full_audit(silver: DataFrame) -> DataFrame:
    """Log the schema, weekday shares and train-only categories, then audit the silver table."""
    log.info("stored columns: %s", schemas.column_types(silver))
    if audit.has_columns(silver, "pickup_time", *CATEGORY_COLUMNS):
        labelled_df = _label_periods(silver)
        shares_df = periods.category_shares(labelled_df, "day_of_week", range(1, 8))
        train_only_df = periods.find_train_only_categories(
            labelled_df, CATEGORY_COLUMNS
        )
        log.info("weekday shares: %s", list(map(tuple, shares_df.collect())))
        top_categories = train_only_df.orderBy("train_rows", ascending=False).take(20)
        log.info(
            "largest categories that validation lacks: %s",
            list(map(tuple, top_categories)),
        )
    return audit.audit_silver(silver)


REPORTS = {
    "silver_audit": Report(_full_audit, ("silver",)),
    "stage_schema_check": Report(_check_stage_schema, ("silver",)),
    "null_guard": Report(_missing_values, ("silver",)),
    "weekday_shares": Report(_weekday_shares, ("silver",)),
    "missing_categories": Report(_missing_categories, ("silver",)),
    "low_volume_share": Report(baselines.thin_route_share, ("silver",)),
    "overview_kpis": Report(
        overview.headline_numbers, ("silver", "excluded", "scored")
    ),
    "trimmed_histogram": Report(histograms.normal_pricing, ("silver",)),
    "reason_counts": Report(trips.count_reasons, ("excluded",)),
    "top_excluded": Report(trips.costliest, ("excluded",)),
    "method_agreement": Report(bias.agreement, ("scored",)),
    "top_scored": Report(overview.highest_scores, ("scored",)),
    "top_flagged": Report(overview.most_unusual_flagged, ("scored",)),
    "score_histogram": Report(histograms.score_spread, ("scored",), flagged_only=True),
    "lift_unreliable_route": Report(bias.thin_route_lifts, ("scored",)),
    "lift_reserved_zones": Report(bias.reserved_zone_lifts, ("scored",)),
    "over_representation": Report(bias.segment_lifts, ("scored",)),
    "flagged_medians": Report(
        bias.medians_by_reliability, ("scored",), flagged_only=True
    ),
    "explain_picklist": Report(
        explanations.pick_list, ("explained",), flagged_only=True
    ),
    "contribution_rows": Report(
        explanations.reasons, ("explained",), flagged_only=True
    ),
    "feature_importance": Report(
        explanations.mean_importance, ("explained",), flagged_only=True
    ),
    "case_studies": Report(explanations.study_cases, ("explained",), flagged_only=True),
    "psi_long": Report(drift.to_long, ("drift",)),
    **{name: Report(query, (query.table,)) for name, query in CANNED_QUERIES.items()},
}


def load_intent_model(
    spark: SparkSession, data_dir: str, intents: list[Intent]
) -> classifier.IntentModel:
    """Return the served model configured in the session, falling back to a bag-of-words model.

    The fallback is trained on ``question_labels``, or on logged replies if that table is missing.
    """
    if served_model := classifier.get_served_model(spark, intents):
        return served_model
    question_log_df = read_table(spark, data_dir, "question_log")
    if not Folder(spark, table_path(data_dir, "question_labels")).exists():
        return classifier.BagOfWordsModel(
            classifier.logged_examples(question_log_df, intents), intents
        )
    labels_df = read_table(spark, data_dir, "question_labels")
    return classifier.BagOfWordsModel(
        classifier.labelled_examples(question_log_df, labels_df), intents
    )


def answer(warehouse: Warehouse, data_dir: str, intent_name: str | None) -> DataFrame:
    """Run an intent's canned query and return the result with its description and chart metadata."""
    intents = load_menu(read_table(warehouse.spark, data_dir, "intent_catalog"))
    matching_intents = [
        intent for intent in intents if intent.intent_name == intent_name
    ]
    if not matching_intents:
        intent_names = [intent.intent_name for intent in intents]
        raise UnansweredQuestionError(
            f"no canned query fits; these exist: {intent_names}"
        )
    return chart_answers(warehouse.spark, matching_intents, warehouse.read).orderBy(
        "row_no"
    )


def ask(
    warehouse: Warehouse, data_dir: str, question: str, fallback: str | None = None
) -> DataFrame:
    """Classify a question and :func:`answer` its intent, using ``fallback`` if none is predicted."""
    spark = warehouse.spark
    intents = load_menu(read_table(spark, data_dir, "intent_catalog"))
    schema = "question_id bigint, question string, menu_intent string"
    question_df = create_local_dataframe(spark, [(0, question, fallback)], schema)
    prediction = classifier.classify(
        question_df, intents, load_intent_model(spark, data_dir, intents)
    ).first()
    return answer(warehouse, data_dir, prediction.final_intent)
