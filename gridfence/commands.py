"""CLI command handlers. Each handler's docstring is used as the command's help text."""

import logging
from argparse import Namespace
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, time

from gridfence.analysis.estimates import active_devices
from gridfence.converters.base import Converter
from gridfence.converters.catalog import create_converter
from gridfence.converters.journal import ServiceJournal
from gridfence.converters.live import LiveService
from gridfence.converters.service import RetryPolicy
from gridfence.jobs import ingest
from gridfence.jobs.analyse import analyse
from gridfence.jobs.backfill import backfill_reports
from gridfence.jobs.enrich import enrich, enrich_until_stable
from gridfence.jobs.history import report_lost_fixes, start_history
from gridfence.jobs.migrate import migrate
from gridfence.jobs.report import export_fence_reports, export_report
from gridfence.jobs.sketches import device_sketches, update_device_sketches
from gridfence.models.surface import fit_surface, build_training_examples
from gridfence.sources.csv_export import CsvExport
from gridfence.sources.location import Location
from gridfence.sources.sqlite import SqliteTable
from gridfence.sources.tables import Table
from gridfence.sources.versions import find_superseded_paths
from gridfence.sources.warehouse import Warehouse
from gridfence.streaming.crossings import BoxCrossings
from gridfence.streaming.job import StreamJob
from gridfence.streaming.lookups import BackloggedLookups, NewPairs
from gridfence.streaming.monitors import FenceActivity, ServiceHealth, UploadQuality
from gridfence.streaming.positions import EnrichedUploads, LatestPositions
from gridfence.streaming.report import LiveReport
from gridfence.streaming.sessions import GroupSessions

log = logging.getLogger(__name__)

_BOX_STREAMS = (LatestPositions, LiveReport, BoxCrossings)
STREAMS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        EnrichedUploads,
        NewPairs,
        BackloggedLookups,
        *_BOX_STREAMS,
        GroupSessions,
        FenceActivity,
        UploadQuality,
        ServiceHealth,
    )
}


class UsageError(Exception):
    """Raised when the command-line options specify an invalid configuration."""


def run_enrich(warehouse: Warehouse, options: Namespace) -> int:
    """Enrich captures with positions, converting each distinct pair once."""
    journal = ServiceJournal(warehouse)

    def build_converter(previous_runs: int) -> Converter:
        with _as_usage_error():
            return create_converter(
                options.converter,
                warehouse,
                *_build_client_and_policy(options),
                previous_runs,
                journal,
            )

    settings = {"save_every": options.save_every, "use_cache": options.cache}
    if options.until_stable:
        summary = enrich_until_stable(warehouse, build_converter, **settings)[-1]
    else:
        summary = enrich(warehouse, build_converter(0), **settings)
    journal.load_audit()
    return summary.exit_status


def run_history(warehouse: Warehouse, options: Namespace) -> None:
    """Enable capture history tracking, and save the fixes that later jobs overwrote."""
    start_history(warehouse)
    report_lost_fixes(warehouse)


def run_report(warehouse: Warehouse, options: Namespace) -> int:
    """Export the groups seen in one box as CSV, and print the folder that holds it."""
    export = CsvExport(Location(warehouse.spark, options.output))
    summary = export_report(warehouse, export, options.box, options.strict)
    if summary.written:
        print(export.current().path)
    return summary.exit_status


def run_fence_reports(warehouse: Warehouse, options: Namespace) -> None:
    """Export one CSV report per valid geofence, and print the folder that holds them."""
    export = CsvExport(Location(warehouse.spark, options.output))
    export_fence_reports(warehouse, export)
    print(export.current().path)


def run_backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the report over the upload feed for past days."""
    backfill_reports(warehouse, options.date, options.box)


def run_analysis(warehouse: Warehouse, options: Namespace) -> None:
    """Save an audit, profile or model of the current tables as Parquet, and print its folder."""
    print(
        analyse(warehouse, options.analysis, options.box).versions.latest().folder.path
    )


def run_migrate(warehouse: Warehouse, options: Namespace) -> None:
    """Add any missing position columns to the capture table."""
    log.info("the schema %s", "was extended" if migrate(warehouse) else "is current")


def run_import(warehouse: Warehouse, options: Namespace) -> None:
    """Import groups, devices or captures from a SQLite table."""
    source = SqliteTable(options.database.resolve(), options.source or options.table)
    ingest.import_table(warehouse, options.table, source, dict(options.column))


def run_load(warehouse: Warehouse, options: Namespace) -> None:
    """Load text lines into a typed table, and quarantine invalid lines."""
    ingest.load_capture_lines(warehouse)


def run_append(warehouse: Warehouse, options: Namespace) -> None:
    """Append new captures, leaving existing captures unchanged."""
    incoming = (
        ingest.loaded_captures(warehouse).read() if options.source == "lines" else None
    )
    ingest.append_new_captures(warehouse, incoming)


def run_merge(warehouse: Warehouse, options: Namespace) -> None:
    """Upsert the upload feed into the captures."""
    ingest.merge_uploads(warehouse)


def run_fix(warehouse: Warehouse, options: Namespace) -> None:
    """Apply manual position fixes to the captures with matching pairs."""
    ingest.apply_fixes(warehouse)


def run_learn(warehouse: Warehouse, options: Namespace) -> None:
    """Fit and save the 'learned' converter from the recorded replies."""
    surface, _ = fit_surface(build_training_examples(warehouse.read("lookup_replies")))
    surface.save(warehouse)


def run_sketch(warehouse: Warehouse, options: Namespace) -> None:
    """Add the upload feed to the daily device sketches, and estimate the active devices."""
    uploads = warehouse.read("capture_uploads")
    if options.since:
        uploads = uploads.filter(
            uploads.received_at >= datetime.combine(options.since, time(), UTC)
        )
    update_device_sketches(warehouse, uploads)
    warehouse.table("active_devices").replace(
        active_devices(device_sketches(warehouse).read())
    )


def run_stream(warehouse: Warehouse, options: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    job = _build_stream_job(warehouse, options)
    if options.drain and not isinstance(job, BackloggedLookups):
        raise UsageError(f"the {options.job} stream has no backlog to drain")
    job.start(options.inbox, options.files_per_batch, options.every).awaitTermination()
    if options.drain:
        job.drain(options.drain)
    if options.output:
        Table(Location(warehouse.spark, options.output)).replace(job.result())


def list_superseded(warehouse: Warehouse, options: Namespace) -> None:
    """Print the store's superseded folders and files, which a retention policy may remove."""
    for folder in find_superseded_paths(warehouse.store):
        print(folder.path)


def _build_stream_job(warehouse: Warehouse, options: Namespace) -> StreamJob:
    job_type = STREAMS[options.job]
    if job_type in _BOX_STREAMS:
        return job_type(warehouse, options.box)
    if job_type is not BackloggedLookups:
        return job_type(warehouse)
    with _as_usage_error():
        client, policy = _build_client_and_policy(options)
    if client is None:
        raise UsageError(f"the {options.job} stream needs --service-url")
    return BackloggedLookups(warehouse, client, policy)


def _build_client_and_policy(
    options: Namespace,
) -> tuple[LiveService | None, RetryPolicy]:
    policy = RetryPolicy(options.attempts, options.backoff)
    if options.service_url is None:
        return None, policy
    return (
        LiveService(options.service_url, options.timeout, options.pause, options.lanes),
        policy,
    )


@contextmanager
def _as_usage_error() -> Iterator[None]:
    try:
        yield
    except ValueError as error:
        raise UsageError(error) from error
