"""Command-line interface: ``python -m lectern JOB --data FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from lectern import metrics, reports
from lectern.exams import jobs as exam_jobs
from lectern.logs import jobs as log_jobs
from lectern.measurements import jobs as measurement_jobs
from lectern.plans.inspection import get_explain_string
from lectern.session import open_session
from lectern.sources.inputs import Inputs, MissingColumnError, MissingInputError
from lectern.sources.raw_files import write_csv
from lectern.sources.schemas import TABLES
from lectern.sql import run_sql
from lectern.streaming import jobs as streaming_jobs
from lectern.subtitles import jobs as subtitle_jobs
from lectern.visits import jobs as visit_jobs

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    subtitle_jobs,
    log_jobs,
    exam_jobs,
    visit_jobs,
    measurement_jobs,
    streaming_jobs,
    reports,
)
_BOOLEAN_VALUES = {"true": True, "false": False}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run a job from ``modules`` or a SQL query, and show or save the result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(_describe_job(job) for job in discover_jobs(modules).values()))
        return
    if unknown_tables := sorted(dict(args.input).keys() - TABLES.keys()):
        parser.error(
            f"unknown input {', '.join(unknown_tables)}; the tables are {', '.join(TABLES)}"
        )
    try:
        job = _resolve_job(args, discover_jobs(modules))
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(message)s")
    metrics.logger.setLevel(logging.INFO)
    inputs = Inputs(args.data, dict(args.input), args.multiline_csv)
    try:
        result_df = job(open_session(dict(args.conf)), inputs)
    except (MissingInputError, MissingColumnError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    _output_result(result_df, args)


def _resolve_job(args: argparse.Namespace, jobs: Mapping[str, Job]) -> Job:
    """Return the selected job with its options bound. Raise ``ValueError`` on invalid arguments."""
    options = args.set + ([("output", args.output)] if args.output else [])
    if args.sql:
        if args.job or options:
            raise ValueError("--sql takes the place of a job and its options")
        return partial(run_sql, query=args.sql)
    job = jobs.get(args.job)
    if job is None:
        raise ValueError("name one of the jobs that --list shows")
    return partial(
        job, **{name: _parse_option_value(job, name, text) for name, text in options}
    )


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.explain:
        print(get_explain_string(result_df))
    elif args.save is None:
        result_df.show(args.rows, truncate=60)
    elif args.save.endswith(".csv"):
        write_csv(result_df, args.save)
    else:
        result_df.write.parquet(args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lectern", description="Run one analytics job."
    )
    add_arg = parser.add_argument
    key_value_opts = {"type": _pair, "action": "append", "default": []}
    add_arg("job", nargs="?", help="the job's name")
    add_arg("--list", action="store_true", help="list the jobs with their options")
    add_arg(
        "--sql", metavar="QUERY", help="run SQL over the input tables instead of a job"
    )
    add_arg("--data", metavar="FOLDER", help="the folder of the input tables")
    add_arg(
        "--input",
        metavar="TABLE=PATH",
        help="another location for one table",
        **key_value_opts,
    )
    add_arg(
        "--multiline-csv",
        action="store_true",
        help="allow line breaks in quoted CSV fields",
    )
    add_arg(
        "--set",
        metavar="OPTION=VALUE",
        help="one of the job's options",
        **key_value_opts,
    )
    add_arg(
        "--output", metavar="FOLDER", help="where a job that keeps tables stores them"
    )
    add_arg(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet or .csv folder",
    )
    add_arg(
        "--rows", type=int, default=20, help="how many rows to show when not saving"
    )
    add_arg(
        "--explain", action="store_true", help="print the plan of the result instead"
    )
    add_arg("--conf", metavar="KEY=VALUE", help="a Spark setting", **key_value_opts)
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _get_default_options(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _describe_job(job: Job) -> str:
    options = "".join(
        f" {name}={default!r}" for name, default in _get_default_options(job).items()
    )
    return f"{job.__name__}{options}\n    {job.__doc__.splitlines()[0]}"


def _parse_option_value(job: Job, name: str, text: str) -> Any:
    """Convert ``text`` to the type of the option's default value."""
    defaults = _get_default_options(job)
    if name not in defaults:
        raise ValueError(f"{job.__name__} has no option {name}")
    if isinstance(defaults[name], bool):
        if text.lower() not in _BOOLEAN_VALUES:
            raise ValueError(f"{name} must be true or false")
        return _BOOLEAN_VALUES[text.lower()]
    return text if defaults[name] is None else type(defaults[name])(text)
