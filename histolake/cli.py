"""Command-line interface for running jobs, streams and queries and inspecting a lake."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from histolake.lake import Lake
from histolake.operators.forest import MAX_DEPTH
from histolake.plans.catalogue import discover_queries
from histolake.plans.genomics.cleanse import cleanse_loaded_samples
from histolake.plans.genomics.incremental import load_ledger, load_new_fragments
from histolake.plans.operations.drift import read_schema_snapshots, schema_changes
from histolake.plans.operations.inventory import build_file_inventory
from histolake.plans.operations.runs import job_outcomes, read_run_logs, next_steps
from histolake.plans.pipeline import JobsFailed, run_lake
from histolake.session import build_session
from histolake.sources.landing import FolderLanding, Landing, PackedLanding
from histolake.sources.tables import MissingInput
from histolake.streaming.clinical import (
    follow_cases,
    follow_deliveries,
    follow_separability,
)
from histolake.streaming.feeds import Feed
from histolake.streaming.genomics import follow_anomalies, follow_quality
from histolake.streaming.images import follow_class_balance, follow_images

log = logging.getLogger(__name__)

STREAMS = {
    "clinical_deliveries": follow_deliveries,
    "clinical_upsert": follow_cases,
    "clinical_monthly_separability": follow_separability,
    "genomics_quality": follow_quality,
    "genomics_alerts": follow_anomalies,
    "image_catalogue": follow_images,
    "image_class_balance": follow_class_balance,
}
# Row limit for console output. The full result is always saved.
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("histolake").setLevel(logging.INFO)
    try:
        options.command(Lake(build_session(), options.lake), options)
    except (JobsFailed, MissingInput, PermissionError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(lake: Lake, options: argparse.Namespace) -> None:
    """Run all batch jobs in order, or only the selected ones."""
    landing = _create_landing(lake, options) if options.landing else None
    run_lake(
        lake, landing, options.only, options.force, options.exclude, options.max_depth
    )


def _inventory(lake: Lake, options: argparse.Namespace) -> None:
    """Report file counts and sizes for the landing zone."""
    _save_and_show_report(
        lake,
        "inventory",
        build_file_inventory(_create_landing(lake, options)),
        "source",
        "extension",
    )


def _load(lake: Lake, options: argparse.Namespace) -> None:
    """Append the genomic fragments that have not been loaded yet."""
    load_new_fragments(lake, _create_landing(lake, options), options.through)
    if options.cleanse:
        cleanse_loaded_samples(lake)
    _save_and_show_report(lake, "load_ledger", load_ledger(lake), "load_month")


def _stream(lake: Lake, options: argparse.Namespace) -> None:
    """Stream an input table, resuming from the last checkpoint."""
    STREAMS[options.name](
        lake, Feed(options.feed, options.files_per_batch, options.every)
    )


def _query(lake: Lake, options: argparse.Namespace) -> None:
    """Run a query on a directory of input tables and save all of its outputs to the lake."""
    with lake.serving_queries():
        _save_and_show_report(
            lake,
            options.name,
            discover_queries()[options.name](lake.spark, options.tables),
        )


def _status(lake: Lake, _: argparse.Namespace) -> None:
    """Show job outcomes and the jobs to run next."""
    logs = read_run_logs(lake)
    _save_and_show_report(lake, "job_outcomes", job_outcomes(logs), "job")
    _save_and_show_report(lake, "next_steps", next_steps(logs).drop("site"), "dataset")


def _drift(lake: Lake, _: argparse.Namespace) -> None:
    """Show genomics schema drift between consecutive ingests."""
    changes = schema_changes(read_schema_snapshots(lake)).drop("site")
    _save_and_show_report(lake, "schema_changes", changes, "field_name", "snapshot_id")


def _save_and_show_report(
    lake: Lake, name: str, df: DataFrame, *sort_cols: str
) -> None:
    """Write the full result to 'reports', show its first rows and log the output path."""
    table = f"reports/{name}"
    lake.write(df, table)
    report_df = lake.read(table)
    (report_df.sort(*sort_cols) if sort_cols else report_df).show(
        MAX_DISPLAY_ROWS, truncate=60
    )
    log.info("all %d rows are in %s", report_df.count(), lake.path(table))


def _create_landing(lake: Lake, options: argparse.Namespace) -> Landing:
    return (PackedLanding if options.packed else FolderLanding)(
        lake.spark, options.landing
    )


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="histolake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for handler in (_run, _inventory, _load, _stream, _query, _status, _drift):
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--lake", required=True, help="the lake's root, on any file system"
        )
        commands[handler] = subparser

    for handler in (_run, _inventory, _load):
        add = commands[handler].add_argument
        add(
            "--landing",
            required=handler is not _run,
            help="the folder of the delivered files",
        )
        add(
            "--packed",
            action="store_true",
            help="the files are packed into Parquet tables",
        )

    add = commands[_run].add_argument
    add(
        "--only",
        nargs="+",
        default=(),
        metavar="NAME",
        help="jobs, datasets or stages to run",
    )
    add("--force", action="store_true", help="ingest again although raw tables exist")
    add(
        "--exclude",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="no features of genomics models",
    )
    add(
        "--max-depth",
        type=int,
        default=MAX_DEPTH,
        help="of the diagnosis forest, up to 30",
    )

    add = commands[_load].add_argument
    add(
        "--through",
        type=_month,
        metavar="YYYY-MM",
        help="the last month of arrival to load",
    )
    add(
        "--cleanse",
        action="store_true",
        help="then rebuild the cleanse table from all loads",
    )

    add = commands[_stream].add_argument
    add("name", choices=STREAMS)
    add(
        "--feed",
        required=True,
        help="the folder to which the input's Parquet files are added",
    )
    add("--files-per-batch", type=int, default=Feed.files_per_batch)
    add(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, e.g. '5 minutes'",
    )

    add = commands[_query].add_argument
    add("name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s")
    add("--tables", required=True, help="the folder of the input tables")
    return parser
