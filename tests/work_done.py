"""Collect stage I/O and shuffle metrics from the Spark status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextmanager
def work_done(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Collect metrics for the stages run inside the block.

    The `read` and `shuffled` row counts and `bytes_written` are populated when the block exits.
    """
    metrics = SimpleNamespace(read=0, shuffled=0, bytes_written=0)
    spark.range(1).collect()
    baseline_stage_id = _list_stages_newest_first(spark).head().stageId()
    yield metrics
    stages = _list_stages_newest_first(spark).iterator()
    while (stage := stages.next()).stageId() > baseline_stage_id:
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.bytes_written += stage.shuffleWriteBytes() + stage.outputBytes()


def _list_stages_newest_first(spark: SparkSession):
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    context.listenerBus().waitUntilEmpty()
    no_quantiles = gateway.new_array(gateway.jvm.double, 0)
    return context.statusStore().stageList(None, False, False, no_quantiles, None)
