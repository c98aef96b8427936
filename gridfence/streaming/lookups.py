"""Streaming coordinate conversion: a queue of new pairs, and service lookups with a retry backlog."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from gridfence.converters.service import RetryPolicy, ServiceClient, look_up
from gridfence.functions.grid import PAIR_COLUMNS, has_pair
from gridfence.functions.positions import is_position_missing
from gridfence.functions.replies import is_accepted
from gridfence.operators.pending import with_position_columns
from gridfence.sources.scratch import materialize, scratch_scope
from gridfence.sources.tables import Table
from gridfence.sources.warehouse import Warehouse
from gridfence.streaming.job import StreamJob
from gridfence.streaming.memory import deduplicate_stream

_PAIR_SCHEMA = "easting bigint, northing bigint"
_RUN_GROWTH_FACTOR = 16


class NewPairs(StreamJob):
    """Queue each coordinate pair with no stored position once, in the batch where it first arrives.

    The first batch seeds the streaming state with the pairs that already have a position. Later
    batches only check their own pairs against that state and don't read any table.
    """

    name = "new_pairs"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._queue = Table(self.home / "queue", f"{_PAIR_SCHEMA}, upload_id bigint")
        self._known = Table(self.home / "known", _PAIR_SCHEMA)

    def prepare(self) -> None:
        if not self._known.version:
            captures = with_position_columns(self.warehouse.read("captures"))
            self._known.replace(
                captures.filter(~is_position_missing()).select(*PAIR_COLUMNS).distinct()
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        known_pairs_path = self._known.versions.latest().folder.path
        known_pairs = self.warehouse.spark.readStream.schema(_PAIR_SCHEMA).parquet(
            known_pairs_path
        )
        pairs = (
            stream_df.filter(has_pair())
            .select(*PAIR_COLUMNS, "upload_id")
            .unionByName(known_pairs, True)
        )
        return deduplicate_stream(
            pairs, PAIR_COLUMNS, already_seen=col("upload_id").isNull()
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._queue.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._queue.read()


class BackloggedLookups(StreamJob):
    """Look up incoming pairs through the service, and retry failed lookups in every batch.

    A stream never redelivers a consumed upload, so failures must be persisted for retry. Each
    batch stores the outcomes of all its pairs in a single write: resolved pairs are kept
    permanently, and unresolved pairs form the backlog for the next batch.
    """

    name = "lookups"

    def __init__(
        self,
        warehouse: Warehouse,
        client: ServiceClient,
        policy: RetryPolicy = RetryPolicy(),
    ) -> None:
        super().__init__(warehouse)
        self._client = client
        self._policy = policy
        self._lookups = Table(
            self.home / "lookups",
            f"{_PAIR_SCHEMA}, resolved boolean, reply_id bigint, latitude double, "
            "longitude double, outcome string, requests_made bigint, exhausted boolean",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.filter(has_pair()).select(*PAIR_COLUMNS), PAIR_COLUMNS
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch sends no requests, but must still be consumed for its state to be committed.
        new_pairs = materialize(batch_df.withColumn("requests_made", lit(0)))
        if not self._lookups.holds_batch(batch_id):
            pairs = self.backlog().union(new_pairs)
            self._save(
                look_up(pairs, self._client, self._policy, col("requests_made")),
                batch_id,
            )

    def backlog(self) -> DataFrame:
        """Return the unresolved pairs with their `requests_made` counts."""
        return self._unresolved().select(*PAIR_COLUMNS, "requests_made")

    def drain(self, max_requests: float = math.inf) -> None:
        """Retry the backlog without waiting for another batch. Stop the stream first.

        Each pair is retried until it is resolved, the service has no more replies for it, or
        `max_requests` additional requests have been made for it. A live service is never
        exhausted, so it needs that limit. Retries run in rounds with a growing attempt limit,
        and results are saved after each round.
        """
        max_attempts = _RUN_GROWTH_FACTOR
        is_retryable = ~col("exhausted").eqNullSafe(True)
        while (
            max_requests > 0 and not self._unresolved().filter(is_retryable).isEmpty()
        ):
            max_attempts = min(max_attempts, max_requests)
            with scratch_scope(self.warehouse.spark):
                pending_pairs = (
                    self._unresolved()
                    .filter(is_retryable)
                    .select(*PAIR_COLUMNS, "requests_made")
                )
                requests = pending_pairs.withColumn(
                    "request_no", col("requests_made") + 1
                )
                replies = self._client.ask_until_accepted(
                    requests, max_attempts, self._policy.backoff_s
                )
                exhausted_pairs = (
                    self._unresolved()
                    .filter(~is_retryable)
                    .withColumn("attempts", lit(0))
                )
                self._save(
                    replies.unionByName(exhausted_pairs, allowMissingColumns=True)
                )
            max_requests = max_requests - max_attempts
            max_attempts = max_attempts * _RUN_GROWTH_FACTOR

    def result(self) -> DataFrame:
        return self._lookups.read().filter("resolved").union(self._unresolved())

    def _save(self, replies: DataFrame, batch_id: int | None = None) -> None:
        updates = {
            "resolved": is_accepted(),
            "reply_id": when(is_accepted(), col("reply_id")),
            "requests_made": col("requests_made") + col("attempts"),
        }
        self._lookups.append(replies.withColumns(updates), batch_id)

    def _unresolved(self) -> DataFrame:
        return self._lookups.last_appended().filter(~col("resolved"))
