"""The command line: list the jobs, run one, or refresh the three reports."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import functions as F

from clickloom.jobs import Job, get_all_jobs
from clickloom.plans.maintenance import refresh_reports
from clickloom.session import build_session
from clickloom.settings import AVAILABILITY_TEST, Experiment, Period, ReportSettings


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_all_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
            )
        )
        return

    job_func = jobs[args.job] if args.command == "run" else refresh_reports
    try:
        kwargs = _options_to_kwargs(args)
    except ValueError as error:
        parser.error(str(error))
    parameters = inspect.signature(job_func).parameters
    if "settings" in parameters:
        settings_keys = kwargs.keys() & {field.name for field in fields(ReportSettings)}
        kwargs["settings"] = ReportSettings(
            **{name: kwargs.pop(name) for name in settings_keys}
        )
    if unsupported := sorted(kwargs.keys() - parameters.keys()):
        parser.error(f"{job_func.__name__} takes no {' or '.join(unsupported)}")

    spark = build_session(args.master)
    if args.command == "refresh":
        stored = refresh_reports(spark, args.data_dir, run_id=args.run_id, **kwargs)
        print(
            f"stored {', '.join(stored)}"
            if stored
            else f"run {args.run_id} is complete"
        )
    elif args.save:
        job_func(spark, args.data_dir, **kwargs).write.parquet(args.save)
    else:
        job_func(spark, args.data_dir, **kwargs).show()


def _options_to_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Convert the supplied CLI options to job keyword arguments."""
    kwargs: dict[str, object] = {}
    if args.output_dir:
        kwargs["output_dir"] = args.output_dir
    if args.period:
        kwargs["period"] = Period(*map(date.fromisoformat, args.period))
    if args.experiment:
        name, *dates = args.experiment
        kwargs["experiment"] = Experiment.named(
            name, Period(*map(date.fromisoformat, dates))
        )
    if args.excluded_sources is not None:
        experiment = kwargs.get("experiment", AVAILABILITY_TEST)
        sources = tuple(args.excluded_sources)
        kwargs["experiment"] = replace(experiment, excluded_sources=sources)
    if args.visitor_key:
        kwargs["visitor_key"] = lambda _: F.expr(args.visitor_key)
    if args.price_ending:
        kwargs["price_endings"] = dict(args.price_ending)
    if args.first_attendance_year:
        kwargs["first_attendance_year"] = args.first_attendance_year
    if args.publish:
        kwargs["namespace"] = args.publish
    if getattr(args, "loaded_after", None):
        kwargs["loaded_after"] = date.fromisoformat(args.loaded_after)
    return kwargs


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--data-dir", required=True, help="input folder, or catalog:NAMESPACE"
    )
    shared.add_argument("--master", help="Spark master; leave out under spark-submit")
    shared.add_argument(
        "--period", nargs=2, metavar=("FIRST", "LAST"), help="slot report days"
    )
    shared.add_argument(
        "--experiment",
        nargs=3,
        metavar=("NAME", "FIRST", "LAST"),
        help="tag prefix and days",
    )
    shared.add_argument(
        "--excluded-sources", nargs="*", type=int, help="hit sources to ignore"
    )
    shared.add_argument(
        "--visitor-key", metavar="SQL", help="a hit's key, from its visitor_id"
    )
    shared.add_argument(
        "--price-ending",
        nargs=2,
        action="append",
        metavar=("DIGITS", "CLASS"),
        help="repeatable",
    )
    shared.add_argument(
        "--first-attendance-year", type=int, help="first year whose seats count"
    )
    shared.add_argument(
        "--publish", metavar="NAMESPACE", help="give the reports catalog names"
    )

    parser = argparse.ArgumentParser(prog="clickloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser("run", parents=[shared], help="run one job")
    run.add_argument("job", choices=jobs, metavar="JOB")
    run.add_argument("--output-dir", help="where a job that keeps tables puts them")
    run.add_argument(
        "--loaded-after", metavar="DAY", help="last load an update has already seen"
    )
    run.add_argument(
        "--save", metavar="NEW_FOLDER", help="write the result instead of showing it"
    )

    refresh = commands.add_parser(
        "refresh", parents=[shared], help="store the three reports"
    )
    refresh.add_argument(
        "--output-dir", required=True, help="folder of the stored reports"
    )
    refresh.add_argument(
        "--run-id", default=str(date.today()), help="repeat it to resume a run"
    )
    return parser
