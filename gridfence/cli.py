"""Enrich GPS captures with positions, and report on the device groups seen in bounding boxes.

The exit status is 0 on success, 1 if the job failed in whole or in part, and 2 on a usage error.
"""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException

from gridfence import commands
from gridfence.converters.catalog import CONVERTER_NAMES
from gridfence.converters.live import LiveService
from gridfence.converters.service import RetryPolicy
from gridfence.functions.boxes import LONDON, BoundingBox
from gridfence.jobs import BAD_USAGE, FAILURE, SUCCESS
from gridfence.jobs.analyse import ANALYSES
from gridfence.session import get_session
from gridfence.sources.inputs import HIERARCHY_TABLES, SchemaError
from gridfence.sources.scratch import scratch_scope
from gridfence.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Command = Callable[[Warehouse, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="{asctime} [{levelname}] {message}", style="{")
    logging.getLogger("gridfence").setLevel(options.log_level)
    try:
        spark = get_session()
        warehouse = Warehouse(
            spark, options.input, options.store or f"{options.input}/store"
        )
        with scratch_scope(spark):
            return options.run(warehouse, options) or SUCCESS
    except commands.UsageError as error:
        log.error("%s", error)
        return BAD_USAGE
    except (SchemaError, AnalysisException) as error:
        log.error("the %s job failed: %s", options.command, error)
        return FAILURE
    except Exception:
        log.exception("the %s job failed", options.command)
        return FAILURE


def bounding_box(text: str) -> BoundingBox:
    """Parse a bounding box from 'north,south,west,east'."""
    return BoundingBox(*map(float, text.split(",")))


def positive_integer(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def column_source(text: str) -> tuple[str, str]:
    """Parse a column mapping of the form 'column=source_column'."""
    column, source = text.split("=", 1)
    return column, source


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gridfence", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser, epilog: str = ""
    ) -> Callable:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilog,
            parents=[_common_options(), *parents],
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("enrich", commands.run_enrich, _service_options())
    add_arg("--converter", default="local", help=f"one of {', '.join(CONVERTER_NAMES)}")
    add_arg(
        "--save-every",
        type=positive_integer,
        metavar="PAIRS",
        help="size of a saved batch",
    )
    add_arg(
        "--cache", action="store_true", help="reuse and keep conversions between runs"
    )
    add_arg(
        "--until-stable",
        action="store_true",
        help="run again while that makes progress",
    )

    add_arg = add_command("report", commands.run_report, _box_option())
    add_arg("--output", required=True, help="folder whose CSV parts each run replaces")
    add_arg(
        "--strict", action="store_true", help="refuse while any capture has no position"
    )

    add_arg = add_command("fence-reports", commands.run_fence_reports)
    add_arg("--output", required=True, help="folder whose CSV parts each run replaces")

    add_arg = add_command("backfill", commands.run_backfill, _box_option())
    add_arg(
        "--date",
        type=date.fromisoformat,
        action="append",
        help="only this day; repeatable",
    )

    add_arg = add_command(
        "analyse",
        commands.run_analysis,
        _box_option(),
        epilog=_format_choices(ANALYSES),
    )
    add_arg("analysis", choices=ANALYSES, metavar="ANALYSIS", help="one of those below")

    stream_parents = (_box_option(), _service_options())
    jobs = commands.STREAMS
    add_arg = add_command(
        "stream", commands.run_stream, *stream_parents, epilog=_format_choices(jobs)
    )
    add_arg("job", choices=jobs, metavar="JOB", help="one of those below")
    add_arg("--inbox", required=True, help="folder in which the feed's files arrive")
    add_arg("--files-per-batch", type=positive_integer, help="most files in one batch")
    add_arg(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    add_arg(
        "--drain",
        type=positive_integer,
        metavar="REQUESTS",
        help="then retry the backlog",
    )
    add_arg(
        "--output",
        help="folder for a plain Parquet copy of the result when the job stops",
    )

    add_arg = add_command("import", commands.run_import)
    add_arg("table", choices=HIERARCHY_TABLES)
    add_arg(
        "--database", type=Path, required=True, help="file that all executors can read"
    )
    add_arg("--source", help="the table's name in the database, if that differs")
    add_arg(
        "--column",
        type=column_source,
        action="append",
        default=[],
        metavar="NAME=SOURCE",
    )

    add_arg = add_command("append", commands.run_append)
    add_arg("source", choices=("lines", "uploads"), help="where new captures turn up")

    add_arg = add_command("sketch", commands.run_sketch)
    add_arg(
        "--since",
        type=date.fromisoformat,
        help="skip uploads received before this UTC date",
    )

    add_command("load", commands.run_load)
    add_command("merge", commands.run_merge)
    add_command("migrate", commands.run_migrate)
    add_command("fix", commands.run_fix)
    add_command("history", commands.run_history)
    add_command("learn", commands.run_learn)
    add_command("superseded", commands.list_superseded)
    return parser


def _format_choices(choices: Mapping[str, object]) -> str:
    """Format each choice as its name followed by the first line of its docstring."""
    return "\n".join(
        f"{name}\n  {item.__doc__.splitlines()[0]}" for name, item in choices.items()
    )


def _common_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add_arg = parser.add_argument
    add_arg(
        "--input", required=True, help="folder with the input tables, as NAME.parquet"
    )
    add_arg("--store", help="folder for what jobs save; INPUT/store by default")
    add_arg(
        "--log-level",
        default="INFO",
        type=str.upper,
        choices=logging.getLevelNamesMapping(),
    )
    return parser


def _box_option() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--box",
        type=bounding_box,
        default=LONDON,
        metavar="N,S,W,E",
        help="London by default",
    )
    return parser


def _service_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add_arg = parser.add_argument_group("conversion service").add_argument
    add_arg(
        "--service-url",
        help="address that takes easting and northing as query parameters",
    )
    add_arg(
        "--timeout",
        type=float,
        default=LiveService.timeout_s,
        help="seconds per request",
    )
    add_arg(
        "--pause",
        type=float,
        default=LiveService.pause_s,
        help="seconds between requests",
    )
    add_arg(
        "--lanes",
        type=int,
        default=LiveService.lanes,
        help="requests in flight at most",
    )
    add_arg(
        "--attempts",
        type=int,
        default=RetryPolicy.max_attempts,
        help="requests per pair",
    )
    add_arg(
        "--backoff",
        type=float,
        default=RetryPolicy.backoff_s,
        help="seconds before a retry",
    )
    return parser
