"""Jobs that run the canned queries and route free-text questions to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.operators import canned, classifier, questions
from faresight.operators.baselines import route_baselines
from faresight.plans.reports import load_intent_model
from faresight.plans.stages import get_or_create_warehouse
from faresight.plans.study import Study
from faresight.plans.warehouse import Warehouse
from faresight.session import run_concurrently
from faresight.settings import TripRules
from faresight.sources import layouts
from faresight.sources.parquet import read_table

_TRIPS_BY_WEEKDAY_AND_HOUR = """
    SELECT day_of_week, hour_of_day, count(*) AS trips FROM {silver} GROUP BY ALL
"""


def executive_summary(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return total trips, total revenue, mean fare and mean distance."""
    return canned.executive_summary(Study(spark, data_dir, rules).valid)


def revenue_by_hour(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return revenue by hour of day."""
    return canned.revenue_by_hour(Study(spark, data_dir, rules).valid)


def top_fares(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the 20 valid trips with the highest fares."""
    return canned.top_fares(Study(spark, data_dir, rules).valid)


def avg_tip_by_hour(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the mean tip by hour of day."""
    return canned.avg_tip_by_hour(Study(spark, data_dir, rules).valid)


def popular_routes(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the top 20 routes by trip count, with their mean fare."""
    return canned.popular_routes(Study(spark, data_dir, rules).valid)


def expensive_routes(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the top 20 routes by fare per mile among those with a reliable baseline."""
    return canned.expensive_routes(
        route_baselines(Study(spark, data_dir, rules).valid, rules)
    )


def pickup_hotspots(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the top 15 pickup zones by trip count."""
    return canned.pickup_hotspots(Study(spark, data_dir, rules).valid)


def busiest_hours(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return trip counts by hour of day."""
    return canned.busiest_hours(Study(spark, data_dir, rules).valid)


def longest_trips(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the 20 longest valid trips by distance."""
    return canned.longest_trips(Study(spark, data_dir, rules).valid)


def avg_speed_by_hour(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the mean speed by hour of day, as a proxy for congestion."""
    return canned.avg_speed_by_hour(Study(spark, data_dir, rules).valid)


def vendor_comparison(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return trip count, mean fare and mean tip by vendor."""
    return canned.vendor_comparison(Study(spark, data_dir, rules).valid)


def top_anomalies(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the top 20 flagged trips by anomaly score from the deployed isolation forest."""
    return canned.top_anomalies(Study(spark, data_dir, rules).scored)


def own_query(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    statement: str = _TRIPS_BY_WEEKDAY_AND_HOUR,
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Run ad hoc SQL against the stored feature table, referenced as ``{silver}``.

    The default statement counts trips by day of week and hour.
    """
    return get_or_create_warehouse(spark, data_dir, warehouse_dir, rules).sql(statement)


def list_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intents in the catalog by category."""
    return questions.intents_by_category(read_table(spark, data_dir, "intent_catalog"))


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each question to the intent in its logged reply, falling back to the menu selection."""
    return questions.route_replies(*_load_log_and_intents(spark, data_dir))


def classify_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the intent of each logged question, falling back to the menu selection.

    The language model is configured by ``spark.faresight.assistant.url`` and ``.model``. If they
    are not set, a bag-of-words model is trained on the hand-labelled questions.
    """
    question_log_df, intents = _load_log_and_intents(spark, data_dir)
    return classifier.classify(
        question_log_df, intents, load_intent_model(spark, data_dir, intents)
    )


def ask_the_data(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Answer all logged questions by running their canned queries on the stored stage tables.

    Without a ``warehouse_dir``, the tables are first built from the raw trips and the deployed
    isolation forest.
    """
    warehouse = _prepare_warehouse(spark, data_dir, warehouse_dir, rules)
    question_log_df, intents = _load_log_and_intents(spark, data_dir)
    routed_df = questions.route_replies(question_log_df, intents)
    return questions.answer_questions(routed_df, intents, warehouse.read)


def answer_charts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Return chart data for every intent: description, chart type, axis titles and data points.

    The stage tables are loaded or built as in :func:`ask_the_data`.
    """
    warehouse = _prepare_warehouse(spark, data_dir, warehouse_dir, rules)
    intents = questions.load_menu(read_table(spark, data_dir, "intent_catalog"))
    return questions.chart_answers(spark, intents, warehouse.read)


def _prepare_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, rules: TripRules
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        context = Study(spark, data_dir, rules)
        context.prepare("silver", "split", "forest")
        run_concurrently(
            spark,
            lambda: warehouse["silver"].overwrite(context.silver),
            lambda: warehouse["scored"].overwrite(context.scored),
        )
    return warehouse


def _load_log_and_intents(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[questions.Intent]]:
    intents = questions.load_menu(read_table(spark, data_dir, "intent_catalog"))
    return (
        read_table(spark, data_dir, "question_log", layouts.QUESTION_LOG_SCHEMA),
        intents,
    )
