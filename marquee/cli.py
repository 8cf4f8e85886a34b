"""Command-line interface to list, describe and run jobs, import raw tables and export results."""

import argparse
import inspect
import json
import logging
import shlex
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from marquee.jobs import JOBS, JOBS_BY_DOMAIN
from marquee.session import build_session
from marquee.sources.imports import import_table
from marquee.sources.outputs import Outputs, RowCountError
from marquee.sources.scratch import releasing_copies
from marquee.sources.tables import SCHEMAS, MissingInputError, Tables


def _get_default_options(job: Callable) -> dict[str, Any]:
    return inspect.unwrap(job).__kwdefaults__ or {}


def _format_option_value(value: Any) -> str:
    """Format an option value as it would be passed on the command line."""
    if isinstance(value, date | str):
        return str(value)
    return shlex.quote(json.dumps(asdict(value) if is_dataclass(value) else value))


def _apply_overrides(default: Any, overrides: Any) -> Any:
    """Recursively apply `overrides` to a copy of a config dataclass, leaving other fields unchanged."""
    if not is_dataclass(default):
        return overrides
    fields = {
        name: _apply_overrides(getattr(default, name, None), value)
        for name, value in dict(overrides).items()
    }
    return replace(default, **fields)


def _value(text: str, default: Any) -> Any:
    if isinstance(default, date):
        return date.fromisoformat(text)
    if is_dataclass(default):
        return _apply_overrides(default, json.loads(text))
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        if default is None or isinstance(default, str):
            return text
        raise ValueError(
            f"'{text}' is not JSON like the default, {json.dumps(default)}"
        ) from None


def parse_options(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse `name=value` strings into a job's keyword arguments. Values may be JSON, dates or plain text."""
    defaults, options = _get_default_options(job), {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no option '{name}'; it has: {', '.join(defaults) or 'none'}"
            )
        options[name] = _value(text, defaults[name])
    return options


def run_job(
    spark: SparkSession, job: Callable, data_dir: str, output_dir: str, **options: Any
) -> DataFrame:
    """Run a job. If it does not write to `output_dir` itself, publish its result there under the job's name."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir, **options)
    with releasing_copies():
        return Outputs(spark, output_dir).publish(
            job.__name__, job(spark, data_dir, **options)
        )


def _list(_: argparse.Namespace) -> None:
    lines = []
    for domain, jobs in JOBS_BY_DOMAIN.items():
        lines += [
            f"{domain}\n",
            *(f"  {job.__name__:28}{job.__doc__.splitlines()[0]}\n" for job in jobs),
        ]
    sys.stdout.write("".join(lines))


def _describe(given: argparse.Namespace) -> None:
    job = JOBS[given.job]
    print(
        inspect.getdoc(job),
        *(
            f"  --set {name}={_format_option_value(value)}"
            for name, value in _get_default_options(job).items()
        ),
        sep="\n",
    )


def _run(given: argparse.Namespace) -> None:
    result_df = run_job(
        build_session(given.master),
        JOBS[given.job],
        given.data,
        given.output,
        **given.options,
    )
    if given.show:
        result_df.show(given.show)


def _import(given: argparse.Namespace) -> None:
    imported_df = import_table(
        Tables(build_session(given.master), given.data), given.table, given.files
    )
    print(f"{given.table}: {imported_df.count()} rows")


def _export(given: argparse.Namespace) -> None:
    outputs = Outputs(build_session(given.master), given.output)
    print(outputs.export_csv(f"{given.result}_csv", outputs.table(given.result).read()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marquee", description="Spark jobs that forecast a film's box office."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary)
        command_parser.set_defaults(action=action)
        return command_parser

    add_command("list", _list, "list all jobs")
    describe_parser = add_command(
        "describe", _describe, "show what a job does and its options"
    )
    run_parser = add_command("run", _run, "run a job")
    import_parser = add_command(
        "import", _import, "make a raw table from CSV or tab-separated files"
    )
    export_parser = add_command(
        "export",
        _export,
        "write a stored result as CSV and print the folder of its files",
    )
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=JOBS, metavar="JOB")
    for subparser in (run_parser, import_parser):
        subparser.add_argument("--data", required=True, help="folder of the raw tables")
    for subparser in (run_parser, export_parser):
        subparser.add_argument(
            "--output",
            required=True,
            help="folder of the results; jobs resume from what is there",
        )
    for subparser in (run_parser, import_parser, export_parser):
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit has set one"
        )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="rows of the result to print",
    )
    import_parser.add_argument("table", choices=SCHEMAS, metavar="TABLE")
    import_parser.add_argument(
        "files",
        nargs="+",
        metavar="FILE",
        help="the table's file, then any with more of its columns",
    )
    export_parser.add_argument(
        "result", metavar="RESULT", help="name of a table in the folder of results"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.action is _run:
        try:
            args.options = parse_options(JOBS[args.job], args.set)
        except (TypeError, ValueError) as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marquee").setLevel(logging.INFO)
    try:
        args.action(args)
    except (MissingInputError, RowCountError) as error:
        print(f"marquee: {error}", file=sys.stderr)
        return 1
    return 0
