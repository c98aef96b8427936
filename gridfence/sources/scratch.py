"""Scratch space in shared storage, so intermediate results survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gridfence.sources.location import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def new_scratch_location(spark: SparkSession) -> Location:
    """A new, unused path under the folder that `spark.checkpoint.dir` names."""
    parent = _scope.get() or Location(spark, _get_scratch_root(spark))
    return parent / f"gridfence-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch space and read it back, truncating its lineage.

    Parquet is used instead of `checkpoint()` so that downstream reads get column pruning,
    predicate pushdown and accurate size statistics.
    """
    return new_scratch_location(df.sparkSession).store(df)


@contextmanager
def temporary_folder(parent: Location) -> Iterator[Location]:
    """Create a hidden temporary folder under `parent` and delete it on exit."""
    temp_dir = parent / f"_gridfence-{uuid.uuid4().hex}"
    temp_dir.make_folder()
    try:
        yield temp_dir
    finally:
        file_system, path = temp_dir.resolve()
        file_system.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the block and delete it on exit.

    DataFrames materialized inside the block can't be read after it exits.
    """
    scratch_dir = new_scratch_location(spark)
    scratch_dir.make_folder()
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system, path = scratch_dir.resolve()
        file_system.delete(path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_scratch_root()


@functools.cache
def _get_local_scratch_root() -> str:
    folder = tempfile.mkdtemp(prefix="gridfence-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
