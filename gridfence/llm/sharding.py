"""Write size-balanced shards by sample-based range partitioning, using only Spark built-ins.

Records are sorted by a key. The default is a hash of the text, which also randomizes their order.
Quantiles of a size-weighted sample split the key space into many more ranges than shards. Exact
statistics are computed for each range, and oversized ranges are resampled and split again.
Consecutive ranges are then grouped into shards and files. Planning uses only keys and sizes, so
the text is shuffled only once.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gridfence.llm.expressions import array_literal
from gridfence.session import get_shuffle_partitions
from gridfence.sources.location import Location
from gridfence.sources.scratch import materialize, scratch_scope

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_SAMPLES_PER_RANGE = 16
# Number of rounds that sample by key and ID only, making them independent of input partitioning.
# Only heavily duplicated rows keep a range oversized beyond these rounds.
_CONTENT_HASH_ROUNDS = 4


class SortKey(NamedTuple):
    """A place in the order of the records. `copy` is random, and parts repeated rows."""

    key: int
    doc_id: int = _LOWEST
    copy: int = _LOWEST


class KeyRange(NamedTuple):
    """Statistics for the records from `start` up to the start of the next range."""

    start: SortKey
    rows: int
    size: int
    largest: int


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null), plus one byte for a separator."""
    return zeroifnull(octet_length("text")).cast("bigint") + 1


def write_shards(
    documents: DataFrame,
    location: Location,
    num_shards: int,
    key: Column | None = None,
    ranges_per_shard: int = 128,
    max_group_share: float = 0.1,
) -> DataFrame:
    """Write documents to a new directory as `location/shard=N` and return `read_shards` of it.

    Shards hold ascending ranges of the integer expression `key`, with ties broken by `doc_id`.
    Nulls sort first in both. Records with the same key (by default, identical texts) share a shard
    unless they exceed `max_group_share` of it, in which case they are split even if they are
    duplicate rows. A shard deviates from its target size by about one range or, since texts are
    never split, one record. Planning collects about 16 samples per range, regardless of data size.

    Every row is written once with all its columns, but `shard` and `slot` are overwritten. Small
    inputs may leave shards empty, and empty input produces no files.
    """
    if num_shards < 1 or ranges_per_shard < 1:
        raise ValueError("there must be at least one shard, and one range for each")
    spark = documents.sparkSession
    num_tasks = get_shuffle_partitions(spark)
    records = documents.drop("shard", "slot").select(
        _sort_key(xxhash64(coalesce("text", lit(""))) if key is None else key),
        record_size().alias("size"),
        struct("*").alias("document"),
    )
    with scratch_scope(spark):
        sizes = materialize(records.drop("document"))
        ranges = compute_balanced_ranges(
            sizes, max(num_shards * ranges_per_shard, 4 * num_tasks)
        )
    file_to_shard = _plan_output_files(ranges, num_shards, num_tasks, max_group_share)
    sorted_records = (
        records.withColumn("file", _range_index(list(file_to_shard)))
        .withColumn(
            "shard",
            array_literal(list(file_to_shard.values()), "array<int>")[col("file")],
        )
        .repartitionById(len(file_to_shard), "file")
        .sortWithinPartitions("shard", "position")
        .select("document.*", "shard")
    )
    sorted_records.write.partitionBy("shard").parquet(location.path, compression="zstd")
    return read_shards(location, sorted_records.schema)


def read_shards(location: Location, schema: StructType | None = None) -> DataFrame:
    """Read documents with their `shard` and `slot`, the zero-based row index within the shard."""
    reader = location.spark.read.schema(schema) if schema else location.spark.read
    df = reader.parquet(location.path)
    metadata = df.metadataColumn("_metadata")
    rows = df.select(
        "shard", metadata.alias("origin"), struct("*").alias("document")
    ).select("shard", "origin.file_name", "origin.row_index", "document")
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("file_name")
    )
    row_counts = rows.groupBy("shard", "file_name").count()
    # Safe to broadcast: one row per file is no larger than the file list already in the plan.
    file_offsets = broadcast(
        row_counts.withColumn("first_slot", running_count - col("count"))
    )
    return rows.join(file_offsets, ["shard", "file_name"]).select(
        "document.*", (col("first_slot") + col("row_index")).alias("slot")
    )


def compute_balanced_ranges(records: DataFrame, num_ranges: int) -> list[KeyRange]:
    """Partition records by `position` into about `num_ranges` ranges, none of them oversized.

    A record's weight is its `size` plus the mean size, which bounds both rows and bytes per range.
    A range is oversized if it exceeds twice the target weight even without its largest record.
    """
    splitters = [SortKey(_LOWEST)]
    ranges = _collect_range_stats(records, splitters)
    if not ranges:
        return []
    mean_size = ranges[0].size / ranges[0].rows
    target_weight = 2 * ranges[0].size / num_ranges
    for round_no in itertools.count():
        oversized = [
            range_no
            for range_no, stats in ranges.items()
            if stats.size - stats.largest + (stats.rows - 1) * mean_size
            > 2 * target_weight
        ]
        if not oversized:
            return [ranges[range_no] for range_no in sorted(ranges)]
        oversized_rows = records.withColumn("range_no", _range_index(splitters)).filter(
            array_contains(array_literal(oversized, "array<int>"), col("range_no"))
        )
        sample = _sample_sort_keys(
            oversized_rows,
            col("size") + mean_size,
            target_weight / _SAMPLES_PER_RANGE,
            round_no,
        )
        new_splitters = [
            splitter
            for range_no, range_sample in itertools.groupby(
                sample, lambda row: row.range_no
            )
            for splitter in _choose_splitters(
                splitters[range_no], range_sample, target_weight
            )
        ]
        splitters = sorted({*splitters, *new_splitters})
        ranges = _collect_range_stats(records, splitters)


def _sort_key(key: Column) -> Column:
    return struct(
        coalesce(key.cast("bigint"), lit(_LOWEST)).alias("key"),
        coalesce(col("doc_id").cast("bigint"), lit(_LOWEST)).alias("doc_id"),
        xxhash64(monotonically_increasing_id()).alias("copy"),
    ).alias("position")


def _range_index(splitters: list[SortKey]) -> Column:
    """Binary search for the index of the last splitter at or below a row's `position`."""
    splitter_array = array_literal(
        [splitter._asdict() for splitter in splitters],
        "array<struct<key: bigint, doc_id: bigint, copy: bigint>>",
    )

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(splitter_array, index + step) <= col("position")
        return when(can_advance, index + step).otherwise(index)

    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def _collect_range_stats(
    records: DataFrame, splitters: list[SortKey]
) -> dict[int, KeyRange]:
    """Collect statistics for each non-empty range, keyed by splitter index."""
    totals = records.groupBy(_range_index(splitters).alias("range_no")).agg(
        count("*"), F.sum("size"), F.max("size")
    )
    return {
        index: KeyRange(splitters[index], *stats) for index, *stats in totals.collect()
    }


def _sample_sort_keys(
    records: DataFrame, weight: Column, interval: float, round_no: int
) -> list:
    """Sample about one key per `interval` of weight; return sorted keys with sample weights."""
    position = col("position")
    if round_no < _CONTENT_HASH_ROUNDS:
        position = position.withField("copy", lit(_LOWEST))
    uniform_hash = xxhash64(position, lit(round_no)) / 2.0**64 + 0.5
    sample = (
        records.filter(uniform_hash * interval <= weight)
        .groupBy("range_no", position.alias("position"))
        .agg(F.sum(ceil(greatest(weight, lit(interval)))).alias("weight"))
    )
    return sorted(sample.collect())


def _choose_splitters(
    start: SortKey, sample: Iterable, target_weight: float
) -> Iterator[SortKey]:
    """Yield a splitter per `target_weight` of a range's sample, preferring key boundaries."""
    current_weight = 0
    for _, position, weight in sample:
        if current_weight and current_weight + weight > target_weight:
            if position.key > start.key:
                start = SortKey(position.key)
            else:
                # Isolate a hot key that fills whole ranges, so it shares none with the next key.
                start = SortKey(*position)
                yield SortKey(min(position.key + 1, _HIGHEST))
            yield start
            current_weight = 0
        current_weight += weight


def _plan_output_files(
    ranges: list[KeyRange], num_shards: int, num_tasks: int, max_group_share: float
) -> dict[SortKey, int]:
    """Map each file's start key to its shard. Files are split at shard and task boundaries."""
    total_size = sum(r.size for r in ranges)
    total_rows = sum(r.rows for r in ranges)
    file_starts: dict[tuple[int, int], SortKey] = {}
    byte_offset = row_offset = 0
    for _, key_ranges in itertools.groupby(ranges, lambda r: r.start.key):
        group = list(key_ranges)
        group_size = sum(r.size for r in group)
        colocate_group = group_size <= max_group_share * total_size / num_shards
        group_midpoint = byte_offset + group_size // 2
        for key_range in group:
            midpoint = (
                group_midpoint if colocate_group else byte_offset + key_range.size // 2
            )
            task = int(
                num_tasks * (byte_offset / total_size + row_offset / total_rows) / 2
            )
            file_starts.setdefault(
                (midpoint * num_shards // total_size, task), key_range.start
            )
            byte_offset = byte_offset + key_range.size
            row_offset = row_offset + key_range.rows
    return {start: shard for (shard, _), start in file_starts.items()} or {
        SortKey(_LOWEST): 0
    }
