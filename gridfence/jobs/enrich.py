"""Enrich captures with positions, converting each distinct easting/northing pair once.

A pair is pending if any of its captures is missing a latitude or longitude. The converted position
is written to all of the pair's captures, including those already populated, to keep them
consistent. If a conversion fails, its captures are left unchanged and the next run retries it.
"""

import functools
import itertools
import logging
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, when, zeroifnull

from gridfence.converters.base import (
    Converter,
    convert_pairs,
    local_converter,
    succeeded,
)
from gridfence.converters.cached import CACHE_SCHEMA, cached_converter
from gridfence.converters.service import ServiceConverter
from gridfence.functions.grid import PAIR_COLUMNS
from gridfence.functions.positions import POSITION_COLUMNS
from gridfence.jobs import FAILURE, SUCCESS, with_own_scratch
from gridfence.jobs.history import CONVERTER, keeping_history
from gridfence.jobs.migrate import migrate
from gridfence.operators.pending import (
    count_missing_by_pair,
    with_capture_count,
    with_position_columns,
)
from gridfence.operators.skew import hash_bucket
from gridfence.operators.updates import PositionUpdates
from gridfence.sources.inputs import create_literal_df
from gridfence.sources.scratch import materialize, new_scratch_location
from gridfence.sources.tables import Table
from gridfence.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Pairs per checkpoint for converters that run in Spark; a batch takes minutes on a large cluster.
# Service clients define their own checkpoint interval.
SAVE_EVERY = 1_000_000_000
_MAX_UNPARTITIONED_BATCHES = 8

_PROGRESS_SCHEMA = (
    "run_no int, easting bigint, northing bigint, missing_captures bigint, latitude double, "
    "longitude double, error string, http_status int, client_error string, attempts int, "
    "wait_seconds double, cached boolean"
)
_FAILED_SCHEMA = (
    "run_no int, easting bigint, northing bigint, missing_captures bigint, error string, "
    "http_status int, client_error string"
)
_RUNS_SCHEMA = (
    "run_no int, coords_processed bigint, captures_updated bigint, coords_failed bigint, "
    "missing_after bigint, request_count bigint, retry_count bigint, backoff_seconds double, "
    "cache_hits bigint, exit_status int"
)


@dataclass(frozen=True)
class RunSummary:
    """Metrics for one run. `coords_processed` counts converted pairs, including cache hits.

    `backoff_seconds` sums the waits of all pairs. These overlap, so it is not wall-clock time.
    """

    run_no: int
    coords_processed: int = 0
    captures_updated: int = 0
    coords_failed: int = 0
    missing_after: int = 0
    request_count: int = 0
    retry_count: int = 0
    backoff_seconds: float = 0.0
    cache_hits: int = 0
    stopped: bool = False

    @property
    def exit_status(self) -> int:
        """`FAILURE` if the run was interrupted or any pair failed. Successes are still saved."""
        return FAILURE if self.coords_failed or self.stopped else SUCCESS

    def __str__(self) -> str:
        return (
            f"run {self.run_no} converted {self.coords_processed} pairs ({self.cache_hits} from "
            f"the cache) and updated {self.captures_updated} captures; {self.coords_failed} pairs "
            f"failed, which leaves {self.missing_after} captures without a position; "
            f"{self.retry_count} retries waited {self.backoff_seconds:g} seconds in all"
        )


class EnrichmentJob:
    """A resumable job that enriches a table over one or more runs.

    Runs checkpoint each batch to a progress table and skip pairs that are already converted. A new
    `EnrichmentJob` therefore resumes an interrupted one, even if other jobs have since modified
    the table. `publish` rewrites the files containing changed positions and closes the progress
    table. With `use_cache`, conversions remain available in the coordinate cache after publishing.
    """

    def __init__(
        self, warehouse: Warehouse, table: str = "captures", use_cache: bool = False
    ) -> None:
        self._warehouse = warehouse
        self._use_cache = use_cache
        self._name = table
        self._table = warehouse.table(table)
        self._stored = with_position_columns(self._table.read())
        publish_count = failed_pairs(warehouse, table).version
        self._progress = warehouse.table(
            f"{table}_conversions/{publish_count}", _PROGRESS_SCHEMA
        )
        self._pending = materialize(count_missing_by_pair(self._stored))
        self._runs: list[RunSummary] = []
        self._positions: list[DataFrame] = []
        self._unfinished = set(_run_numbers(self._progress))
        self._next_run_no = 1 + max(
            [0, *self._unfinished, *_run_numbers(run_log(warehouse))]
        )
        self._first_run_no = self._next_run_no

    @functools.cached_property
    def pending_count(self) -> int:
        """The number of pending pairs in the stored table."""
        return self._pending.count()

    def outcomes(self) -> DataFrame:
        """Return each checkpointed attempt with its run, capture count, and position or error."""
        return self._progress.read()

    def run(self, converter: Converter, save_every: int | None = None) -> RunSummary:
        """Convert all pending pairs that have no checkpointed position yet."""
        run_no = self._next_run_no
        num_batches = self.convert_batches(converter, save_every)
        summary = self._summarise(run_no) if num_batches else RunSummary(run_no)
        self._runs.append(summary)
        self._unfinished.remove(run_no)
        log.log(
            logging.WARNING if summary.coords_failed else logging.INFO, "%s", summary
        )
        return summary

    def convert_batches(
        self,
        converter: Converter,
        save_every: int | None,
        stop_after: int | None = None,
    ) -> int:
        """Convert and checkpoint batches of about `save_every` pairs, and return the batch count.

        If `stop_after` is set, stop after that many batches and leave the rest for a later run.
        """
        service = converter if isinstance(converter, ServiceConverter) else None
        if save_every is None:
            save_every = (service and service.client.save_every) or SAVE_EVERY
        if save_every < 1:
            raise ValueError(f"a batch needs at least one pair, not {save_every}")
        run_no = self._next_run_no
        self._next_run_no += 1
        self._unfinished.add(run_no)
        if self._use_cache:
            converter = cached_converter(
                converter, coordinate_cache(self._warehouse), run_no
            )
        pairs_df, pair_count = self._unconverted()
        batches = _split_into_batches(pairs_df, pair_count, save_every)[:stop_after]
        for batch_no, batch_df in enumerate(batches, start=1):
            outcomes_df = convert_pairs(
                batch_df.withColumn("run_no", lit(run_no)), converter
            )
            saved_df = self._progress.append(outcomes_df)
            log.info("run %d saved batch %d of %d", run_no, batch_no, len(batches))
            if service and service.journal:
                service.journal.note_save(run_no, saved_df)
        return len(batches)

    def publish(self) -> None:
        """Write the new positions, the last run's failed pairs, and the metrics for all runs."""
        interrupted_runs = [
            replace(self._summarise(run_no), stopped=True)
            for run_no in sorted(self._unfinished)
        ]
        if self._positions:
            positions_df = functools.reduce(DataFrame.unionByName, self._positions)
            updates = PositionUpdates(positions_df, self._table.read())
            self._table.update(updates.altered, updates.write_and_mark, CONVERTER)
        else:
            migrate(self._warehouse, self._name)
        last_run_df = self.outcomes().filter(col("run_no") == self._next_run_no - 1)
        failed_pairs(self._warehouse, self._name).replace(
            last_run_df.filter(~succeeded())
        )
        records = [
            asdict(run) | {"exit_status": run.exit_status}
            for run in interrupted_runs + self._runs
        ]
        run_log(self._warehouse).append(
            create_literal_df(self._warehouse.spark, records, _RUNS_SCHEMA)
        )
        self._progress.versions.close()

    def _unconverted(self) -> tuple[DataFrame, int]:
        if not self._progress.version:
            return self._pending, self.pending_count
        converted_df = self.outcomes().filter(succeeded())
        remaining_df = materialize(
            self._pending.join(converted_df, PAIR_COLUMNS, "left_anti")
        )
        return remaining_df, remaining_df.count()

    def _summarise(self, run_no: int) -> RunSummary:
        """Compute a run's metrics and stage its positions for publishing.

        Metrics come from checkpointed outcomes, so task retries can't inflate them. Captures that
        already have a position are only read if the run converted at least one pair.
        """
        outcomes_df = self.outcomes().filter(col("run_no") == run_no)
        metrics_df = outcomes_df.agg(
            count_if(succeeded()).alias("coords_processed"),
            count_if(~succeeded()).alias("coords_failed"),
            F.sum(when(~succeeded(), col("missing_captures"))).alias("missing_after"),
            F.sum("attempts").alias("request_count"),
            F.sum(col("attempts") - 1).alias("retry_count"),
            F.sum("wait_seconds").alias("backoff_seconds"),
            count_if("cached").alias("cache_hits"),
        )
        summary = RunSummary(run_no, **metrics_df.fillna(0).first().asDict())
        if not summary.coords_processed:
            return summary
        converted_df = outcomes_df.filter(succeeded()).select(
            *PAIR_COLUMNS, *POSITION_COLUMNS
        )
        if run_no < self._first_run_no:
            # Don't overwrite positions that another source set after this run was interrupted.
            converted_df = converted_df.join(self._pending, PAIR_COLUMNS, "left_semi")
        positions_df = materialize(with_capture_count(converted_df, self._stored))
        updated_count = positions_df.agg(zeroifnull(F.sum("capture_count"))).first()[0]
        if updated_count:
            self._positions.append(positions_df)
        return replace(summary, captures_updated=updated_count)


def run_log(warehouse: Warehouse) -> Table:
    """Return the table of metrics and exit statuses for finished runs, for use by a scheduler."""
    return warehouse.table("enrichment_runs", _RUNS_SCHEMA)


def failed_pairs(warehouse: Warehouse, table: str = "captures") -> Table:
    """Return the table of the last run's failed pairs, with errors and pending capture counts."""
    return warehouse.table(f"{table}_failed_pairs", _FAILED_SCHEMA)


def coordinate_cache(warehouse: Warehouse) -> Table:
    """Return the cache table, which has one row per pair converted with `use_cache` enabled."""
    return warehouse.table("coordinate_cache", CACHE_SCHEMA)


@with_own_scratch
@keeping_history
def enrich(
    warehouse: Warehouse,
    converter: Converter = local_converter,
    save_every: int | None = None,
    table: str = "captures",
    use_cache: bool = False,
) -> RunSummary:
    """Run enrichment once on any table with coordinate pairs, resuming any interrupted run."""
    job = EnrichmentJob(warehouse, table, use_cache)
    summary = job.run(converter, save_every)
    job.publish()
    return summary


@with_own_scratch
@keeping_history
def enrich_until_stable(
    warehouse: Warehouse,
    converter_after: Callable[[int], Converter],
    save_every: int | None = None,
    use_cache: bool = False,
) -> list[RunSummary]:
    """Repeat enrichment until a run has no successes or no failures, then publish once.

    `converter_after(n)` returns the converter to use after n completed runs.
    """
    job = EnrichmentJob(warehouse, use_cache=use_cache)
    summaries = []
    for completed_runs in itertools.count():
        summaries.append(job.run(converter_after(completed_runs), save_every))
        if not (summaries[-1].coords_processed and summaries[-1].coords_failed):
            break
    job.publish()
    return summaries


def _run_numbers(table: Table) -> list[int]:
    return table.read().agg(collect_set("run_no")).first()[0] if table.version else []


def _split_into_batches(
    pairs_df: DataFrame, pair_count: int, batch_size: int
) -> list[DataFrame]:
    """Hash pairs into batches. With many batches, partition on disk to avoid repeated full scans."""
    num_batches = math.ceil(pair_count / batch_size)
    if num_batches <= _MAX_UNPARTITIONED_BATCHES:
        return [
            pairs_df.filter(hash_bucket(PAIR_COLUMNS, num_batches) == bucket)
            for bucket in range(num_batches)
        ]
    scratch_dir = new_scratch_location(pairs_df.sparkSession)
    bucketed_df = pairs_df.withColumn("batch", hash_bucket(PAIR_COLUMNS, num_batches))
    bucketed_df.hint("rebalance", "batch").write.partitionBy("batch").parquet(
        scratch_dir.path
    )
    reader = pairs_df.sparkSession.read.schema(pairs_df.schema)
    return [reader.parquet((scratch_dir / name).path) for name in scratch_dir.names()]
