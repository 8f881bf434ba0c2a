"""Command-line interface with one subcommand per job, exposing its keyword-only parameters as options."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Sequence

from recordmill.jobs import JOBS
from recordmill.session import build_session
from recordmill.sources.warehouse import Warehouse

_SCALAR_READERS = {str: str, int: int, float: float, dt.date: dt.date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="recordmill", description="Run one of the library's jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, allow_abbrev=False
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the raw data sets"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, some rows are shown",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        if "warehouse" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--warehouse",
                help="the folder to publish to; without it, a scratch folder",
            )
            subparser.add_argument(
                "--database",
                default="recordmill",
                help="the catalog database of the warehouse",
            )
        hints = typing.get_type_hints(job)
        for option in _get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=option.default,
                help="default: %(default)s",
                **_get_argparse_kwargs(hints[option.name]),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("recordmill").setLevel(logging.INFO)
    job = JOBS[args.job]
    spark = build_session(f"recordmill {args.job}", args.master)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if getattr(args, "warehouse", None):
        options["warehouse"] = Warehouse(spark, args.warehouse, args.database)
    result_df = job(spark, args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _get_argparse_kwargs(hint: object) -> dict[str, object]:
    """Return the `add_argument` kwargs for a type hint. Nested types are parsed as JSON."""
    if isinstance(hint, types.UnionType):
        hint = typing.get_args(hint)[0]
    if hint is bool:
        return {"action": "store_true"}
    if hint in _SCALAR_READERS:
        return {"type": _SCALAR_READERS[hint]}
    if (
        typing.get_origin(hint) is Sequence
        and typing.get_args(hint)[0] in _SCALAR_READERS
    ):
        return {"type": _SCALAR_READERS[typing.get_args(hint)[0]], "nargs": "+"}
    return {"type": json.loads, "metavar": "JSON"}
