"""A service client that replays recorded replies, to rerun or analyse a lookup offline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, when

from gridfence.converters.service import REPLY_COLUMNS, ServiceClient
from gridfence.functions.grid import PAIR_COLUMNS
from gridfence.functions.positions import POSITION_COLUMNS
from gridfence.functions.replies import NO_REPLY, is_accepted, with_outcome
from gridfence.operators.sequence import with_row_numbers
from gridfence.operators.skew import HotKeys, lookup_join
from gridfence.sources.scratch import materialize


class RecordedService(ServiceClient):
    """Answers a pair's nth request with its nth recorded reply, or times out if there is none.

    `with_bodies` includes the bodies of failed replies, for logging to a journal.
    """

    def __init__(self, replies: DataFrame, with_bodies: bool = False) -> None:
        body_columns = (
            [when(~is_accepted(), col("body")).alias("body")] if with_bodies else []
        )
        classified = with_outcome(replies).select(
            *PAIR_COLUMNS, *REPLY_COLUMNS, *body_columns
        )
        numbered = with_row_numbers(
            classified,
            PAIR_COLUMNS,
            ["reply_id"],
            hot=HotKeys.find(replies, PAIR_COLUMNS),
        )
        self._replies = materialize(numbered.withColumnRenamed("row_no", "request_no"))

    def ask(self, requests: DataFrame) -> DataFrame:
        """Look up recorded replies. The join key is unique on both sides, so there is no skew."""
        joined = requests.join(self._replies, [*PAIR_COLUMNS, "request_no"], "left")
        return joined.fillna(NO_REPLY, ["outcome"])

    def wait(self, seconds: float) -> None:
        """Do nothing, since a replay needs no backoff."""

    def ask_until_accepted(
        self, requests: DataFrame, max_attempts: int, pause_s: float
    ) -> DataFrame:
        """Replay all attempts in one join, stopping early if a pair's recorded replies run out."""
        initial_requests = materialize(
            requests.withColumnRenamed("request_no", "_first_no")
        )
        first_no = col("_first_no")
        request_no = col("request_no")
        last_no = coalesce(F.min(when(is_accepted(), request_no)), F.max(request_no))
        final_requests = (
            lookup_join(self._replies, initial_requests, PAIR_COLUMNS)
            .filter(request_no.between(first_no, first_no + max_attempts - 1))
            .groupBy(*PAIR_COLUMNS)
            .agg(last_no.alias("request_no"))
        )
        joined = initial_requests.join(final_requests, PAIR_COLUMNS, "left")
        replies = self.ask(
            joined.withColumn("request_no", coalesce(request_no, first_no))
        )
        attempts = request_no - first_no + 1
        exhausted = ~is_accepted() & (
            (attempts < max_attempts) | col("reply_id").isNull()
        )
        results = replies.withColumns({"attempts": attempts, "exhausted": exhausted})
        return results.drop("_first_no", "request_no")


def first_accepted_replies(replies: DataFrame) -> DataFrame:
    """Return the position from the first accepted reply for each pair that has one."""
    first_position = [min_by(name, "reply_id").alias(name) for name in POSITION_COLUMNS]
    return (
        with_outcome(replies)
        .filter(is_accepted())
        .groupBy(*PAIR_COLUMNS)
        .agg(*first_position)
    )
