"""Deduplication state and history tables for streams in which any row can be duplicated or late."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, current_timestamp, lit, unix_micros, when

from gridfence.functions.clock import utc_epoch_day
from gridfence.operators.pruning import compute_covering_ranges, overlaps_ranges
from gridfence.sources.location import Location
from gridfence.sources.tables import Table


def deduplicate_stream(
    stream_df: DataFrame, key_cols: Sequence[str], already_seen: Column | bool = False
) -> DataFrame:
    """Emit one row per key, in the batch where that key first arrives.

    `dropDuplicates` would send all duplicates of a key to one task, whereas an aggregation
    combines them before the shuffle. Spark gives each batch one timestamp, which is stable across
    replays, so a key is new if it has been seen at only one batch timestamp. Rows matching
    `already_seen` are treated as having arrived before the first batch.
    """
    value_aggs = [
        any_value(name).alias(name)
        for name in stream_df.columns
        if name not in key_cols
    ]
    batch_time = when(lit(already_seen), 0).otherwise(unix_micros(current_timestamp()))
    first_seen = F.min("_batch_time")
    last_seen = F.max("_batch_time")
    return (
        stream_df.withColumn("_batch_time", batch_time)
        .groupBy(*key_cols)
        .agg(
            ((first_seen == last_seen) & (first_seen > 0)).alias("_is_new"), *value_aggs
        )
        .filter("_is_new")
        .select(*stream_df.columns)
    )


class HourlyHistory:
    """An append-only table of rows with an `hour_start`, read back a few days at a time.

    It stores rows that a job must reread in order or in bulk. A state store can't support that
    without collecting the full history of a device or group in one task.
    """

    def __init__(self, root: Location, schema: str) -> None:
        self._table = Table(
            root, f"{schema}, hour_start timestamp_ltz, day int", sorted_by="day"
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append the rows and return the persisted copy."""
        return self._table.append(
            df.withColumn("day", utc_epoch_day("hour_start")), batch_id
        )

    def same_days_as(self, df: DataFrame) -> DataFrame:
        """Return the stored rows for the UTC days in `df`. Other days may also be included."""
        day_ranges = compute_covering_ranges(df, utc_epoch_day("hour_start"))
        return self._table.read().filter(overlaps_ranges(day_ranges, "day"))
