"""NumPy views of Arrow batches, chunked to bound Python worker memory."""

import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 10_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SURROGATES = slice(0xD800, 0xE000)


class WorkerSingleton:
    """An object initialized lazily, once per Python worker, and reused across a stage's tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], Any]) -> None:
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Any:
        """Return this worker's instance, creating it on first use."""
        state = self._slot.value
        if "built" not in state:
            gc.collect()
            release_unused_memory()
            state["built"] = cloudpickle.loads(state["recipe"])()
        return state["built"]


def release_unused_memory() -> None:
    """Release freed memory to the OS. A reused worker's allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from 64 MB to 8 MB, unless the session already sets it.

    Both the JVM and the Python worker hold several copies of a batch outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def chunk_slices(texts: pa.Array, max_bytes: int, max_rows: int) -> Iterator[slice]:
    """Yield slices of `texts` within both limits. A text over `max_bytes` gets its own slice."""
    _, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        max_stop = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        )
        stop = int(np.clip(max_stop, start + 1, start + max_rows))
        yield slice(start, stop)
        start = stop


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries based on the size of their `text` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], max_bytes, CHUNK_ROWS):
            yield batch[row_slice]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values' concatenated bytes and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` into binary values at `offsets`, which are in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert strings to a list of Python bytes. Much faster than `to_pylist`."""
    return (
        values.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False).tolist()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Map each position up to the last offset to the index of the item that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def char_offsets(utf8: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the character boundaries in UTF-8 data."""
    return np.append(np.flatnonzero((utf8 & 0xC0) != 0x80), len(utf8))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated code points and the offsets that delimit each text."""
    data, _ = flatten_bytes(texts)
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def all_characters() -> pa.Array:
    """Return every code point as a string for Arrow's Unicode functions. Surrogates map to NUL."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    points[_SURROGATES] = 0
    utf8 = np.frombuffer(str(points, "utf-32-le").encode(), np.uint8)
    return split_bytes(utf8, char_offsets(utf8)).cast(pa.string())
