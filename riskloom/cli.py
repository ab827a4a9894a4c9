"""Command-line interface. See ``python -m riskloom --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import (
    cleaning,
    deliveries,
    evaluation,
    explanation,
    history,
    ingest,
    matrices,
    profiling,
    retraining,
    scoring,
    selection,
    training,
)
from riskloom.runtime import build_session
from riskloom.sources.tables import replace_table

REPORT_MODULES = (
    *(ingest, history, deliveries, profiling, cleaning, matrices),
    *(training, selection, evaluation, scoring, explanation),
)


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions that require only ``(spark, data_dir)`` and return a DataFrame."""
    reports = {}
    for module in REPORT_MODULES:
        for name, func in vars(module).items():
            is_module_function = (
                inspect.isfunction(func) and func.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                signature = inspect.signature(func)
                required = [
                    p.name
                    for p in signature.parameters.values()
                    if p.default is p.empty
                ]
                if (
                    required == ["spark", "data_dir"]
                    and signature.return_annotation == "DataFrame"
                ):
                    reports[name] = func
    return reports


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskloom", description="Loan-default analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default what spark-submit was given"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job_parser(
        name: str, source: str, description: str
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        job_parser.add_argument("input_dir", help=f"folder of {source}")
        job_parser.add_argument("out_dir", help="folder for the results")
        return job_parser

    add_job_parser(
        "predict",
        "the five CSV files",
        "train, select and explain a model, and score with it",
    )
    add_job_parser("profile", "application_train.csv", "write the exploratory report")
    add_job_parser(
        "score",
        "Parquet tables",
        "score new applications with the model stored in out_dir",
    )
    weekly = add_job_parser(
        "weekly", "the five CSV files", "run or resume the week's retraining"
    )
    weekly.add_argument(
        "--stage", choices=retraining.STAGES, help="run only this stage"
    )
    weekly.add_argument(
        "--day", type=date.fromisoformat, default=date.today(), help="YYYY-MM-DD"
    )

    epilog = "\n".join(
        f"{name}\n    {f.__doc__.splitlines()[0]}"
        for name, f in discover_reports().items()
    )
    report = subparsers.add_parser(
        "report",
        help="compute one table",
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report.add_argument("name", choices=discover_reports(), metavar="name")
    report.add_argument("input_dir", help="folder of Parquet tables")
    report.add_argument("--out", help="store the table here as Parquet")
    return parser


def _run_weekly_retraining(spark: SparkSession, args: argparse.Namespace) -> None:
    run = retraining.WeeklyRun(spark, args.out_dir, args.day)
    actions = lambda: run.ingest(args.input_dir), run.prepare, run.train
    for stage, action in zip(retraining.STAGES, actions):
        if args.stage in (None, stage):
            print(
                f"week of {run.week}: {stage} {'finished' if action() else 'skipped'}"
            )


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if args.command == "weekly":
        _run_weekly_retraining(spark, args)
    elif args.command == "report":
        report_df = discover_reports()[args.name](spark, args.input_dir)
        (replace_table(report_df, args.out) if args.out else report_df).show()
    else:
        jobs = {
            "predict": retraining.predict_from_csv,
            "profile": profiling.profile_csv,
            "score": scoring.score_new_applications,
        }
        jobs[args.command](spark, args.input_dir, args.out_dir).show()
