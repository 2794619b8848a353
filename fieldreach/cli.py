"""Command-line interface: ``fieldreach <job> --input DIR [--output DIR] ...``, plus job-specific options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from fieldreach.jobs import all_jobs
from fieldreach.plans.publishing.book import SHEET_FORMATS
from fieldreach.session import build_session
from fieldreach.sources.tables import InputError
from fieldreach.storage.publish import publish_table
from fieldreach.streaming.sinks import CATCH_UP, StreamConfig

_DATE_OPTION_HELP = {
    "cycle_start": "the first day of the collection cycle",
    "report_date": "the day that is reported on",
    "first_date": "the first report date to recompute",
    "last_date": "the last report date to recompute",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print the first rows of its result and return the exit code."""
    args = _parser().parse_args(argv)
    parameters = inspect.signature(args.function).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "pace" in parameters:
        job_kwargs["pace"] = StreamConfig(args.files_per_batch, args.every)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fieldreach").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        result_df = args.function(spark, **job_kwargs)
    except InputError as error:
        print(f"fieldreach: {error}", file=sys.stderr)
        return 1
    if args.output_dir and "output_dir" not in parameters:
        result_df = publish_table(result_df, args.output_dir, args.job)
    if args.show:
        result_df.show(args.show, truncate=False)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fieldreach", description="Coverage reporting for collections."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job_func in all_jobs().items():
        description = inspect.getdoc(job_func)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job_func
        )
    return parser


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job_func: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job_func).parameters
    writes_output = "output_dir" in parameters
    add = subparser.add_argument
    subparser.set_defaults(function=job_func)

    add(
        "--input",
        dest="input_dir",
        required=True,
        metavar="DIR",
        help="the folder of input tables",
    )
    output_help = (
        "the folder to write to"
        if writes_output
        else "store the result in this folder, named after the job"
    )
    add(
        "--output",
        dest="output_dir",
        required=writes_output,
        metavar="DIR",
        help=output_help,
    )
    for name, help_text in _DATE_OPTION_HELP.items():
        if name in parameters:
            flag = f"--{name.replace('_', '-')}"
            add(
                flag,
                type=date.fromisoformat,
                required=True,
                metavar="YYYY-MM-DD",
                help=help_text,
            )
    if "sheet_format" in parameters:
        add(
            "--sheet-format",
            choices=SHEET_FORMATS,
            default=parameters["sheet_format"].default,
        )
    if "stored_table" in parameters:
        add(
            "--stored-table",
            metavar="DIR",
            help="read the day's stored account table instead of the inputs",
        )
    if "pace" in parameters:
        add(
            "--every",
            metavar="INTERVAL",
            help='keep running, with a batch every "5 minutes" or the like',
        )
        add(
            "--files-per-batch", type=int, default=CATCH_UP.files_per_batch, metavar="N"
        )
    add(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="how many rows of the result to print (default 20)",
    )
    add("--master", help="the Spark master, unless spark-submit sets it")
    add(
        "--conf",
        type=_parse_spark_conf,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def _parse_spark_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
