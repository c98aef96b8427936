"""An HTTP client for a live conversion service, with a cluster-wide rate limit."""

import math
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridfence.converters.function import extend_batch
from gridfence.converters.service import ServiceClient
from gridfence.functions.grid import PAIR_COLUMNS
from gridfence.functions.replies import is_accepted, with_outcome

try:
    from requests import Session
except ImportError:
    Session = None

_RAW_REPLY_SCHEMA = "requested_at timestamp_ltz, http_status int, elapsed_ms int, body string, client_error string"


class Clock:
    """The wall clock."""

    def now(self) -> float:
        """Return the current time in seconds since the epoch."""
        return time.time()

    def sleep(self, seconds: float) -> None:
        """Block for the given number of seconds."""
        time.sleep(seconds)


@dataclass(frozen=True)
class LiveService(ServiceClient):
    """Sends `GET url?easting=...&northing=...`, at most one every `pause_s` across the cluster.

    Time is divided into slots of `pause_s`, assigned round-robin to `lanes` tasks. A task starts
    a request only in its own slot, so the tasks need no coordination, and a slow reply in one
    task doesn't block the others. Each task reuses one HTTP session.
    """

    url: str
    timeout_s: float = 10.0
    pause_s: float = 0.1
    lanes: int = 5
    open_session: Callable[[], AbstractContextManager] | None = Session
    clock: Clock = Clock()
    save_every: int = 50

    def __post_init__(self) -> None:
        if self.open_session is None:
            raise ValueError("asking a live service needs the requests package")
        if not self.url.startswith(("http://", "https://")):
            raise ValueError(f"the service needs an HTTP address, not {self.url!r}")
        if self.lanes < 1 or self.timeout_s <= 0 or self.pause_s < 0:
            raise ValueError(
                "lanes and timeout must be positive, and the pause not negative"
            )

    def ask(self, requests: DataFrame) -> DataFrame:
        """Send the requests and classify the replies, which have timings but a null `reply_id`."""
        return with_outcome(self.send(requests)).withColumns(
            {
                "reply_id": lit(None).cast("bigint"),
                "body": when(~is_accepted(), col("body")),
            }
        )

    def wait(self, seconds: float) -> None:
        """Sleep for the backoff interval."""
        self.clock.sleep(seconds)

    def send(self, requests: DataFrame) -> DataFrame:
        """Send each row's request and add the raw reply, or `client_error` if none was received."""
        speculation_enabled = (
            requests.sparkSession.conf.get("spark.speculation", "false").lower()
            == "true"
        )
        if speculation_enabled and self.pause_s:
            raise ValueError(
                "spark.speculation runs a lane twice at once, above the rate limit"
            )
        reply_schema = StructType.fromDDL(_RAW_REPLY_SCHEMA)
        limits = self.timeout_s, self.pause_s, self.lanes
        worker = _RequestWorker(
            self.url,
            *limits,
            self.open_session,
            self.clock,
            to_arrow_schema(reply_schema),
        )
        partitioned = requests.repartition(self.lanes, *PAIR_COLUMNS)
        return partitioned.mapInArrow(
            worker.run, StructType([*requests.schema, *reply_schema])
        )


@dataclass(frozen=True)
class _RequestWorker:
    """Executor-side worker that sends one partition's requests for a `LiveService`."""

    url: str
    timeout_s: float
    pause_s: float
    lanes: int
    open_session: Callable[[], AbstractContextManager]
    clock: Clock
    reply_schema: pa.Schema

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each row's request over a shared session, and append the reply columns."""
        worker_id = TaskContext.get().partitionId() % self.lanes
        with self.open_session() as session:

            def send_request(easting: int, northing: int) -> dict:
                self._await_slot(worker_id)
                return self._get(session, easting, northing)

            for batch in batches:
                yield extend_batch(batch, send_request, self.reply_schema)

    def _await_slot(self, worker_id: int) -> None:
        """Sleep until the middle of the worker's next time slot, always skipping the current one."""
        if self.pause_s:
            now = self.clock.now()
            next_slot = math.floor(now / self.pause_s) + 1
            assigned_slot = next_slot + (worker_id - next_slot) % self.lanes
            self.clock.sleep((assigned_slot + 0.5) * self.pause_s - now)

    def _get(self, session: "Session", easting: int, northing: int) -> dict:
        start_time = self.clock.now()
        query = dict(zip(PAIR_COLUMNS, (easting, northing)))
        try:
            response = session.get(self.url, params=query, timeout=self.timeout_s)
            reply = {"http_status": response.status_code, "body": response.text}
        except Exception as error:
            reply = {"client_error": f"{type(error).__name__}: {error}"}
        return reply | {
            "requested_at": datetime.fromtimestamp(start_time, UTC),
            "elapsed_ms": int(1000 * (self.clock.now() - start_time)),
        }
