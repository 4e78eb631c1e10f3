"""The command line: every ready-made job and report writer, with its arguments as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from fleetvitals.plans import discover_all_jobs, defaults
from fleetvitals.reports import activity, advisor, comparison, pages, workload
from fleetvitals.reports.publishing import Published
from fleetvitals.reports.screens import sort_for_display
from fleetvitals.session import build_session
from fleetvitals.sources.delimited import write_delimited
from fleetvitals.sources.telemetry import filter_by_scope

REPORT_WRITERS = (
    workload.write_workload_reports,
    workload.write_cluster_workload_reports,
    workload.write_statement_reports,
    comparison.write_comparison_reports,
    comparison.write_cluster_comparison_reports,
    activity.write_activity_reports,
    advisor.write_advisor_reports,
    pages.write_report_pages,
)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """A job's parameters after the session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _is_required(argument: inspect.Parameter) -> bool:
    """Whether it has no default, or only an example time or statement, which would silently mislead."""
    is_example = (
        isinstance(argument.default, str | tuple | datetime)
        and argument.default in vars(defaults).values()
    )
    return argument.default is argument.empty or is_example


def utc_time(text: str) -> datetime:
    """A time in ISO form, or the word 'now'."""
    time = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _get_option_kwargs(annotation: object) -> dict[str, object]:
    origin = get_origin(annotation)
    members = get_args(annotation)
    if origin is UnionType:
        return _get_option_kwargs(
            next(member for member in members if member is not NoneType)
        )
    if origin is Sequence:
        return {"nargs": "+", "type": members[0]}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if origin is Literal:
        return {"choices": members}
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": utc_time if annotation is datetime else annotation}


def build_parser(jobs: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """A command for each of the `jobs`; by default for those over the telemetry of a database fleet."""
    parser = argparse.ArgumentParser(
        prog="fleetvitals", description="Run one job over a data folder."
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in jobs or (*discover_all_jobs().values(), *REPORT_WRITERS):
        purpose = inspect.getdoc(job)
        command = commands.add_parser(
            job.__name__, help=purpose.splitlines()[0], description=purpose
        )
        command.set_defaults(job=job)
        for argument in _get_job_parameters(job):
            optional = {"default": argument.default, "help": "default: %(default)s"}
            use = {"required": True} if _is_required(argument) else optional
            command.add_argument(
                f"--{argument.name.replace('_', '-')}",
                **_get_option_kwargs(argument.annotation),
                **use,
            )
        result = command.add_argument_group(
            "result", "These act on the returned rows, not on what the job stores."
        )
        result.add_argument(
            "--only-databases",
            nargs="+",
            type=int,
            metavar="DB_ID",
            help="keep these databases",
        )
        result.add_argument(
            "--only-container", metavar="NAME", help="keep this container"
        )
        result.add_argument(
            "--save",
            metavar="PATH",
            help="write all rows to this new folder instead of printing",
        )
        result.add_argument(
            "--format", choices=("parquet", "orc", "json", "text"), default="parquet"
        )
        result.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print (default: 50)",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = ()) -> None:
    parser = build_parser(jobs)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    name = options.job.__name__
    given = {
        argument.name: getattr(options, argument.name)
        for argument in _get_job_parameters(options.job)
    }
    try:
        result = options.job(build_session(f"fleetvitals {name}"), **given)
        rows = result.rows if isinstance(result, Published) else result
        rows = filter_by_scope(rows, options.only_databases, options.only_container)
    except ValueError as error:
        parser.error(str(error))
    if options.save is None:
        # A user's query has an order of its own.
        (rows if "query" in given else sort_for_display(name, rows)).show(
            options.show, truncate=False
        )
    elif options.format == "text":
        write_delimited(rows, options.save)
    else:
        rows.write.format(options.format).save(options.save)
