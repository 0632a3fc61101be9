"""Command-line interface for running pipeline stages, reports, streaming ingestion and single jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faresight.errors import ConfigurationError, FaresightError
from faresight.plans import (
    anomalies,
    bias,
    deliveries,
    drift,
    explanations,
    features,
    history,
    ingest,
    questions,
    stages,
)
from faresight.plans.frozen import load_or_fit_detector
from faresight.plans.reports import REPORTS, answer, ask
from faresight.plans.study import Study
from faresight.plans.warehouse import STAGE_NAMES, Warehouse
from faresight.session import build_session
from faresight.settings import DriftSettings, ModelSettings, TripRules
from faresight.streaming.scoring import StreamingAlerts

_JOB_MODULES = (
    ingest,
    features,
    anomalies,
    explanations,
    bias,
    drift,
    deliveries,
    history,
    questions,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("faresight").setLevel(logging.INFO)
    try:
        result = args.command(
            spark or build_session(args.master, dict(args.conf)), args
        )
    except FaresightError as error:
        print(f"faresight: {error}", file=sys.stderr)
        return 1
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return stages.run_stages(
        Warehouse(spark, args.warehouse),
        args.input,
        args.stages,
        TripRules(args.first_day, args.last_day),
        ModelSettings(
            trees=args.trees, contamination=args.contamination, seed=args.seed
        ),
        DriftSettings(shifts=tuple(args.shifts)),
        args.resume,
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return REPORTS[args.name].run(Warehouse(spark, args.warehouse))


def _ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ask(
        Warehouse(spark, args.warehouse), args.data, args.question, args.fallback
    )


def _answer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return answer(Warehouse(spark, args.warehouse), args.data, args.name)


def _versions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Warehouse(spark, args.warehouse).versions(args.keep)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Warehouse(spark, args.warehouse).sql(args.statement)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    config = ingest.WireIngestConfig.from_session(spark, args.data, args.output)
    job = config.job(spark)
    messages = config.messages(spark)
    if args.finish:
        job.run_to_end(messages)
    else:
        _await_unless_continuous(job.start(messages, args.every)[-1], args)
    if args.alerts_from:
        context = Study(spark, args.data, warehouse_dir=args.alerts_from)
        alerts_dir = config.alerts
        alerts = StreamingAlerts(
            spark, alerts_dir, *load_or_fit_detector(context, alerts_dir)
        )
        _await_unless_continuous(alerts.start(job.clean_stream(), args.every), args)
    if args.every:
        spark.streams.awaitAnyTermination()


def _await_unless_continuous(query: StreamingQuery, args: argparse.Namespace) -> None:
    if not args.every:
        query.awaitTermination()


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.name]
    _, _, *job_params = inspect.signature(job).parameters
    dir_param = next((name for name in job_params if name.endswith("_dir")), None)
    date_args = {
        name: getattr(args, name) for name in ("first_day", "last_day", "follow_until")
    }
    window = {name: day for name, day in date_args.items() if day}
    flag_args = {
        "--folder": (dir_param, args.folder),
        "--warehouse": ("warehouse_dir", args.warehouse),
        "--model": ("model_dir", args.model),
        "--months": ("months", args.months),
        "--resume": ("resume", args.resume),
        "a window": ("rules", window and TripRules(**window)),
    }
    options = {name: value for name, value in flag_args.values() if value}
    if unsupported := [
        flag
        for flag, (name, value) in flag_args.items()
        if value and name not in job_params
    ]:
        raise ConfigurationError(
            f"{args.name} does not take {' or '.join(unsupported)}"
        )
    return job(spark, args.data, **options)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faresight", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, epilog: str | None = None
    ):
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            name, help=summary, epilog=epilog, formatter_class=formatter
        )
        subparser.set_defaults(command=handler)
        common = subparser.add_argument_group("session and output")
        common.add_argument(
            "--master", help="the Spark master, if not set by spark-submit"
        )
        common.add_argument(
            "--conf", action="append", default=[], type=_setting, metavar="K=V"
        )
        common.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet"
        )
        common.add_argument(
            "--rows", type=int, default=50, help="how many rows to print"
        )
        return subparser

    run_cmd = add_command(
        "run", _run, "run the stages from raw trip files to the stored tables"
    )
    run_cmd.add_argument(
        "--warehouse", required=True, help="the folder of the stage tables"
    )
    run_cmd.add_argument(
        "--input", nargs="+", default=[], help="trip files, folders or patterns"
    )
    run_cmd.add_argument(
        "--stages", nargs="+", type=int, choices=STAGE_NAMES, default=[*STAGE_NAMES]
    )
    run_cmd.add_argument(
        "--first-day", type=date.fromisoformat, default=TripRules.first_day
    )
    run_cmd.add_argument(
        "--last-day", type=date.fromisoformat, default=TripRules.last_day
    )
    run_cmd.add_argument("--trees", type=int, default=ModelSettings.trees)
    run_cmd.add_argument(
        "--contamination", type=float, default=ModelSettings.contamination
    )
    run_cmd.add_argument("--seed", type=int, default=ModelSettings.seed)
    run_cmd.add_argument("--shifts", nargs="*", type=int, default=DriftSettings.shifts)
    run_cmd.add_argument(
        "--resume", action="store_true", help="skip tables that are up to date"
    )

    report_cmd = add_command(
        "report", _report, "read a report off the stage tables", "\n".join(REPORTS)
    )
    report_cmd.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of the reports below"
    )
    report_cmd.add_argument("--warehouse", required=True)

    ask_cmd = add_command(
        "ask", _ask, "answer a question in plain words with a canned query"
    )
    ask_cmd.add_argument("question")
    ask_cmd.add_argument("--warehouse", required=True)
    ask_cmd.add_argument(
        "--data", required=True, help="the folder of the catalog and question log"
    )
    ask_cmd.add_argument(
        "--fallback", metavar="NAME", help="the query to run if none fits"
    )

    answer_cmd = add_command(
        "answer", _answer, "answer one entry of the menu, with hints for drawing it"
    )
    answer_cmd.add_argument("name")
    answer_cmd.add_argument("--warehouse", required=True)
    answer_cmd.add_argument("--data", required=True, help="the folder of the catalog")

    versions_cmd = add_command(
        "versions", _versions, "list the current and the expired table versions"
    )
    versions_cmd.add_argument("--warehouse", required=True)
    versions_cmd.add_argument(
        "--keep", type=int, default=2, help="how many of each table are needed"
    )

    sql_cmd = add_command(
        "sql", _sql, "run SQL in which {silver}, {scored} etc. name stage tables"
    )
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument("--warehouse", required=True)

    ingest_cmd = add_command(
        "ingest", _ingest, "land wire-format messages from files or Kafka"
    )
    ingest_cmd.add_argument(
        "--data", default=".", help="the folder of the messages and schemas"
    )
    ingest_cmd.add_argument("--output", required=True)
    ingest_cmd.add_argument(
        "--alerts-from", metavar="WAREHOUSE", help="also score with its model"
    )
    trigger_group = ingest_cmd.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    trigger_group.add_argument(
        "--finish", action="store_true", help="the input has ended: flush it"
    )

    summaries = (
        f"{name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    job_cmd = add_command(
        "job", _job, "run one job on a folder of input tables", "\n".join(summaries)
    )
    job_cmd.add_argument(
        "name", choices=JOBS, metavar="NAME", help="one of the jobs below"
    )
    job_cmd.add_argument("--data", required=True, help="the folder of the input tables")
    job_cmd.add_argument(
        "--folder", help="where a job that stores tables or state keeps them"
    )
    job_cmd.add_argument(
        "--warehouse", help="start from these stage tables, not from the raw trips"
    )
    job_cmd.add_argument("--model", help="a stored model for a stream to score with")
    job_cmd.add_argument(
        "--first-day", type=date.fromisoformat, help="the window of pickups"
    )
    job_cmd.add_argument("--last-day", type=date.fromisoformat)
    job_cmd.add_argument(
        "--follow-until", type=date.fromisoformat, help="the last day of new trips"
    )
    job_cmd.add_argument(
        "--months", nargs="+", type=_month, metavar="YYYY-MM", help="for a backfill"
    )
    job_cmd.add_argument(
        "--resume", action="store_true", help="let a backfill keep finished tables"
    )
    return parser
