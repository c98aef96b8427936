"""Base classes for streaming jobs: feed ingestion, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridfence.functions.boxes import BoundingBox
from gridfence.session import overridden
from gridfence.sources.inputs import SCHEMAS
from gridfence.sources.scratch import scratch_scope
from gridfence.sources.versions import CHECKPOINT
from gridfence.sources.warehouse import Warehouse

# Store state in RocksDB so that it doesn't have to fit in the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Changelog checkpointing speeds up commits but slows restarts, so it only suits long-running jobs.
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from an input directory.

    The checkpoint and tables are stored together in the warehouse, under the job's `name`. On
    restart, Spark replays the unfinished batch. Table writes are idempotent per batch id, so the
    replay completes any missing writes without creating duplicates.
    """

    name: str
    feed = "capture_uploads"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.home = warehouse.store / "streams" / self.name

    def prepare(self) -> None:
        """Initialize any tables required before the first batch."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. Aggregations emit the rows updated by each batch."""
        return stream_df

    @abstractmethod
    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start from the checkpoint, triggering at interval `every`, or with `availableNow` if unset."""
        self.prepare()
        spark = self.warehouse.spark
        reader = spark.readStream.schema(SCHEMAS[self.feed]).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.transform(reader.parquet(input_dir))
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.home / CHECKPOINT).path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._save_and_tidy)
        )
        with overridden(
            spark,
            _STATE_STORE_SETTINGS | {_CHANGELOG_CHECKPOINTING_KEY: every is not None},
        ):
            return writer.start()

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process all files not consumed by an earlier run, then stop."""
        self.start(input_dir, files_per_batch).awaitTermination()

    def _save_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.warehouse.spark):
            self.save_batch(batch_df, batch_id)


class BoxStreamJob(StreamJob):
    """A streaming job scoped to one bounding box. Each box has its own checkpoint and tables."""

    def __init__(self, warehouse: Warehouse, box: BoundingBox) -> None:
        super().__init__(warehouse)
        self.box = box
        self.home /= box.label
