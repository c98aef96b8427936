"""Backfill a streaming job by replaying a stored feed in arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, percentile_approx, unix_micros

from gridfence.session import SHUFFLE_PARTITIONS, overridden, get_shuffle_partitions
from gridfence.sources.scratch import new_scratch_location, scratch_scope
from gridfence.streaming.job import StreamJob

ARRIVAL_TIME_COLUMNS = {
    "capture_uploads": "received_at",
    "lookup_replies": "requested_at",
}

_ROWS_PER_STATE_STORE = 1_000_000


def replay(job: StreamJob, num_chunks: int = 3) -> DataFrame:
    """Run the entire stored feed through a new job, and return the job's result.

    The feed is moved into an input directory in chunks of roughly equal size. The job stops after
    each chunk and restarts from its checkpoint for the next, as it does in scheduled runs.
    """
    spark = job.warehouse.spark
    feed_df = job.warehouse.read(job.feed)
    row_count, chunk_index = _split_by_arrival(
        feed_df, ARRIVAL_TIME_COLUMNS[job.feed], num_chunks
    )
    shuffle_settings = {
        SHUFFLE_PARTITIONS: _choose_state_partition_count(spark, row_count)
    }
    with scratch_scope(spark), overridden(spark, shuffle_settings):
        staging_dir = new_scratch_location(spark)
        input_dir = new_scratch_location(spark)
        feed_df.withColumn("delivery", chunk_index).write.partitionBy(
            "delivery"
        ).parquet(staging_dir.path)
        input_dir.make_folder()
        for i in range(num_chunks):
            if (chunk_dir := staging_dir / f"delivery={i}").exists():
                chunk_dir.move_to(input_dir / f"delivery-{i}")
                job.catch_up(input_dir.path)
    return job.result()


def _split_by_arrival(
    df: DataFrame, arrival_col: str, num_chunks: int
) -> tuple[int, Column]:
    """Return the row count and an expression for each row's zero-based chunk index by arrival time."""
    arrival_us = unix_micros(arrival_col)
    quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
    row_count, bounds = df.agg(
        count("*"), percentile_approx(arrival_us, quantiles, 100 * num_chunks)
    ).first()
    return row_count, sum(
        ((arrival_us > bound).cast("int") for bound in (bounds or [])[:-1]), lit(0)
    )


def _choose_state_partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose the number of shuffle partitions. Each opens a state store, so small feeds get one per core."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_STATE_STORE
    )
    return min(get_shuffle_partitions(spark), target_partitions)
