"""Command-line interface: ``python -m tallymark JOB DATA_DIR [options]``.

Options are generated from each job's parameters, and help text from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal

from tallymark import settings
from tallymark.jobs import Job, discover_jobs
from tallymark.operators.gate import WeightGateError
from tallymark.streaming.runner import Feed

# Keyed by the first word of the parameter's type annotation. Other types are parsed as strings.
_OPTION_PARSERS = {
    "int": int,
    "float": float,
    "Amount": Decimal,
    "Mapping[str,": json.loads,
}

# Leading and trailing whitespace in names is significant, and Spark trims it by default.
_CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _get_optional_params(func: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(func).parameters.values()
    return [param for param in params if param.default is not param.empty]


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for param in _get_optional_params(func):
        flag = "--" + param.name.replace("_", "-")
        if isinstance(param.default, Feed):
            _add_options(parser, Feed)
        elif param.annotation == "bool":
            parser.add_argument(flag, action="store_true")
        else:
            arg_type = _OPTION_PARSERS.get(param.annotation.split()[0], str)
            help_text = None if param.default is None else "default: %(default)s"
            parser.add_argument(
                flag, type=arg_type, default=param.default, help=help_text
            )


def _get_option_values(func: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        param.name: (
            Feed(**_get_option_values(Feed, args))
            if isinstance(param.default, Feed)
            else getattr(args, param.name)
        )
        for param in _get_optional_params(func)
    }


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallymark", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("data_dir", help="a folder of Parquet tables, or a store")
        command.add_argument(
            "--output", help="a new folder for the result; else a few rows print"
        )
        command.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
        _add_options(command, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallymark").setLevel(logging.INFO)
    spark = settings.start_session(f"tallymark {args.job}")
    try:
        result = job(spark, args.data_dir, **_get_option_values(job, args))
    except WeightGateError as error:
        parser.exit(1, f"{error}\n")
    if args.output:
        result.write.save(args.output, args.format, **_CSV_OPTIONS)
    else:
        result.show(truncate=False)
