"""Command-line interface: ``python -m spotledger JOB TABLES [options]``.

Each job and report is a subcommand, with its keyword parameters exposed as options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from spotledger import plans, streaming
from spotledger.errors import SpotLedgerError
from spotledger.operators.run_sheet import DEFAULT_OPTIONS, SheetOptions
from spotledger.session import build_session
from spotledger.workspace import scratch

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the public functions in ``plans`` and ``streaming`` that take ``(spark, source, ...)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "source"]
                if (
                    has_job_signature
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="spotledger", description="Traffic exports to billing run sheets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", metavar="TABLES", help="the folder of input tables"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (20)",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new folder instead",
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv", "json"),
            default="parquet",
            help="for --save",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_cli_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    job, num_rows, save_path, file_format = (
        args.pop(name) for name in ("job", "show", "save", "format")
    )
    if "options" in inspect.signature(job).parameters:
        formulas = (*DEFAULT_OPTIONS.formulas, *args.pop("formulas", ()))
        option_values = map(
            args.pop,
            ("keyword_rules", "length_step", "formulas_from", "extended_formulas"),
        )
        args["options"] = SheetOptions(formulas, *option_values)
    with scratch():
        try:
            result_df = job(build_session(), **args)
        except SpotLedgerError as error:
            print(f"spotledger: {error}", file=sys.stderr)
            return 1
        if save_path:
            result_df.write.save(save_path, file_format, header=True, escape='"')
        else:
            result_df.show(num_rows, truncate=False)
    return 0


def _add_cli_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "options":
        parser.add_argument(
            "--keyword-rules", action="store_true", help="let keyword rules score too"
        )
        parser.add_argument(
            "--length-step",
            type=int,
            default=DEFAULT_OPTIONS.length_step,
            metavar="SECONDS",
        )
        parser.add_argument(
            "--formulas-from",
            metavar="WORKBOOK",
            help="fill the sheet by this template's formulas",
        )
        parser.add_argument(
            "--extended-formulas",
            action="store_true",
            help="also calculate ROUND, SUM, & and others",
        )
    if parameter.name in ("options", "formulas"):
        parser.add_argument(
            "--formula",
            dest="formulas",
            action="append",
            nargs=2,
            default=argparse.SUPPRESS,
            metavar=("COLUMN", "SQL"),
            help="fill a run-sheet column; may be repeated",
        )
        return
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=int if parameter.annotation.startswith("int") else str,
        nargs="+" if parameter.annotation.startswith("Sequence") else None,
        default=argparse.SUPPRESS,
        required=parameter.name == "out_dir",
        help=None if parameter.default is None else f"({parameter.default})",
    )
