"""Convert pairs by asking an unreliable service, with retries and exponential backoff."""

import functools
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from gridfence.converters.journal import ServiceJournal
from gridfence.functions.replies import is_accepted
from gridfence.sources.scratch import materialize

REPLY_COLUMNS = ["reply_id", "http_status", "outcome", "latitude", "longitude"]


class ServiceClient(ABC):
    """A way to reach a conversion service."""

    # The pairs after which an enrichment saves its work, if requests are slow or costly.
    save_every: int | None = None

    @abstractmethod
    def ask(self, requests: DataFrame) -> DataFrame:
        """Make one request per row, and return the rows with at least the `REPLY_COLUMNS` added.

        A row has a pair and a `request_no`, which counts that pair's requests from 1. A failure
        may also have its `body`, or the `client_error` that kept it from getting one.
        """

    @abstractmethod
    def wait(self, seconds: float) -> None:
        """Let time pass before a retry."""

    def ask_until_accepted(
        self, requests: DataFrame, most: int, pause_s: float
    ) -> DataFrame:
        """Make up to `most` requests per row, from its `request_no` on, until one is accepted.

        The rows get the last reply, the `attempts` made, and whether the service is `exhausted`,
        which means that it is known to have no other answer for the pair.
        """
        pairs = requests.withColumnRenamed("request_no", "_first_no")
        policy = RetryPolicy(most, pause_s, growth=1)
        replies = look_up(pairs, self, policy, col("_first_no") - 1)
        return replies.drop("_first_no").withColumn("exhausted", lit(False))


@dataclass(frozen=True)
class RetryPolicy:
    """How often a pair is requested at most, the first wait, and the factor that it grows by."""

    max_attempts: int = 3
    backoff_s: float = 1
    growth: int = 2

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError(f"at least one attempt is needed, not {self.max_attempts}")
        if self.backoff_s < 0:
            raise ValueError(f"the backoff can't be negative: {self.backoff_s}")

    def waited_by(self, attempt: int) -> float:
        """The seconds of backoff that are due in all before an attempt, counting from 1."""
        return self.backoff_s * sum(self.growth**retry for retry in range(attempt - 1))


def look_up(
    pairs: DataFrame,
    client: ServiceClient,
    policy: RetryPolicy = RetryPolicy(),
    earlier_requests: int | Column = 0,
    journal: ServiceJournal | None = None,
) -> DataFrame:
    """Request each pair until a reply is accepted or its attempts run out.

    The result adds `attempts`, `wait_seconds` and the last reply to each row. Every kind of
    failure is retried. Attempts go out in waves: all pairs, then those that failed, and so on.
    No task sleeps through a backoff that way, and each wave is stored before the next starts, so
    reading the result never repeats a request.
    """
    settled = []
    open_pairs = pairs
    for attempt in range(1, policy.max_attempts + 1):
        requests = open_pairs.withColumn("request_no", lit(earlier_requests) + attempt)
        wave = materialize(client.ask(requests).drop("request_no")).withColumns(
            {"attempts": lit(attempt), "wait_seconds": lit(policy.waited_by(attempt))}
        )
        failures = wave.filter(~is_accepted())
        is_last = attempt == policy.max_attempts
        wait_s = (
            None
            if is_last
            else policy.waited_by(attempt + 1) - policy.waited_by(attempt)
        )
        if journal:
            journal.note_failures(failures, attempt, wait_s)
        open_pairs = failures.select(*pairs.columns)
        if is_last or open_pairs.isEmpty():
            settled.append(wave)
            break
        settled.append(wave.filter(is_accepted()))
        client.wait(wait_s)
    return functools.reduce(DataFrame.unionByName, settled)


@dataclass(frozen=True)
class ServiceConverter:
    """A converter over `look_up`. A failed pair's error is the outcome of its last attempt."""

    client: ServiceClient
    policy: RetryPolicy = RetryPolicy()
    earlier_requests: int = 0
    journal: ServiceJournal | None = None

    def __call__(self, pairs: DataFrame) -> DataFrame:
        replies = look_up(
            pairs, self.client, self.policy, self.earlier_requests, self.journal
        )
        return replies.withColumn("error", when(~is_accepted(), col("outcome")))
