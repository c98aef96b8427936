"""Structured logging for service runs, and an audit table of the errors that caused retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, current_timestamp, lit

from gridfence.converters.base import NULL_COORDINATE, succeeded
from gridfence.functions.grid import PAIR_COLUMNS
from gridfence.functions.replies import with_cause
from gridfence.sources.versions import VersionLog
from gridfence.sources.warehouse import Warehouse

FAILURE_EVENT, SAVE_EVENT = "failure", "save"

_AUDIT_SCHEMA = (
    "run_no int, easting bigint, northing bigint, attempt_no int, level string, cause string, "
    "wait_seconds double, reply_id bigint, http_status int, body string, message string"
)


class ServiceJournal:
    """Writes JSON records under `logs/service`: one per failed request and one per saved batch.

    Each round of requests is logged before the next is sent, so an interrupted run keeps its log.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._log = VersionLog(warehouse.store / "logs" / "service")
        self.audit = warehouse.table("service_audit", _AUDIT_SCHEMA)

    def note_failures(
        self, replies: DataFrame, attempt: int, wait_s: float | None
    ) -> None:
        """Log failed replies as warnings if a retry follows after `wait_s`, otherwise as errors."""
        self._write(
            with_cause(replies).select(
                lit(FAILURE_EVENT).alias("event"),
                *[
                    name
                    for name in ["run_no", *PAIR_COLUMNS]
                    if name in replies.columns
                ],
                *_attempt_columns(attempt, wait_s),
                *["cause", "reply_id", "http_status", "body", "message"],
            )
        )

    def note_save(self, run_no: int, outcomes: DataFrame) -> None:
        """Log a saved batch's counts and any pairs that failed before a request was sent."""
        counts = outcomes.agg(
            count_if(succeeded()).alias("converted"),
            count_if(~succeeded()).alias("failed"),
        )
        null_failures = outcomes.filter(col("error") == NULL_COORDINATE).select(
            lit(FAILURE_EVENT).alias("event"),
            *PAIR_COLUMNS,
            *_attempt_columns(0, None),
            col("error").alias("cause"),
            lit("the pair lacks its easting or its northing").alias("message"),
        )
        records = counts.withColumn("event", lit(SAVE_EVENT)).unionByName(
            null_failures, True
        )
        self._write(records.withColumn("run_no", lit(run_no)))

    def load_audit(self) -> None:
        """Append the failures logged since the last load to the `audit` table."""
        last_loaded = self.audit.last_batch_id or 0
        new_versions = [
            version
            for version in self._log.newest_first()
            if version.number > last_loaded
        ]
        if new_versions:
            reader = self._spark.read.schema(f"event string, {_AUDIT_SCHEMA}")
            records = reader.json(
                [version.folder.path for version in new_versions], mode="FAILFAST"
            )
            self.audit.append(
                records.filter(col("event") == FAILURE_EVENT), new_versions[0].number
            )

    def _write(self, records: DataFrame) -> None:
        with self._log.commit(added=True) as version:
            records.withColumn("logged_at", current_timestamp()).write.json(
                version.folder.path
            )


def _attempt_columns(attempt: int, wait_s: float | None) -> list[Column]:
    return [
        lit(attempt).alias("attempt_no"),
        lit("error" if wait_s is None else "warning").alias("level"),
        lit(float(wait_s or 0)).alias("wait_seconds"),
    ]
