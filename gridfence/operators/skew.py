"""Hot key detection and skew-tolerant joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gridfence.session import BROADCAST_BYTES, HOT_KEY_ROWS, get_shuffle_partitions

BROADCAST = "broadcast"

_BUCKETS_PER_TASK = 16
_WORD_BYTES = 8


def hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Return the hash bucket of a row's key. Keys containing nulls also get a bucket."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def count_rows_per_bucket(
    rows: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
    weight_column: str | None = None,
) -> dict[int, int]:
    """Count rows per hash bucket, optionally weighted by `weight_column`.

    A bucket's count is an upper bound for each of its keys, so this finds every frequent key with
    a fixed number of counters. Counting by key would shuffle all distinct keys.
    """
    return dict(
        rows.groupBy(hash_bucket(keys, num_buckets))
        .agg(F.sum(weight_column or lit(1)))
        .collect()
    )


@dataclass(frozen=True)
class HotKeys:
    """Hash buckets that are too large for one task, and the number of splits each needs."""

    keys: Sequence[str]
    buckets: int
    pieces: dict[int, int]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], weight_column: str | None = None
    ) -> HotKeys:
        """Detect hot buckets in one pass. Use `weight_column` for pre-aggregated row counts."""
        spark = rows.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        num_buckets = _BUCKETS_PER_TASK * num_partitions
        bucket_counts = count_rows_per_bucket(rows, keys, num_buckets, weight_column)
        rows_per_split = max(
            HOT_KEY_ROWS.get(spark), sum(bucket_counts.values()) // (4 * num_partitions)
        )
        split_counts = {
            bucket: math.ceil(row_count / rows_per_split)
            for bucket, row_count in bucket_counts.items()
            if row_count > rows_per_split
        }
        return cls(keys, num_buckets, split_counts)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        """Return whether a row's key falls in a hot bucket."""
        return hash_bucket(self.keys, self.buckets).isin(*self.pieces)

    def piece_count(self) -> Column:
        """Return the number of splits for a row's key, or 1 if the key is not hot."""
        split_counts = create_map(
            *[lit(value) for item in self.pieces.items() for value in item]
        )
        return when(
            self.is_hot(), split_counts[hash_bucket(self.keys, self.buckets)]
        ).otherwise(1)


def measure_size_bytes(rows: DataFrame) -> int:
    """Estimate a table's in-memory size. File sizes are unreliable because of compression."""
    return (
        rows.agg(
            F.sum(_value_size_bytes(struct(*rows.columns), rows.schema))
        ).collect()[0][0]
        or 0
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a table's measured size is within the broadcast threshold."""
    return measure_size_bytes(rows) <= BROADCAST_BYTES.get(rows.sparkSession)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits the threshold; otherwise return it unchanged."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def choose_join_hint(lookup: DataFrame) -> str:
    """Measure a lookup table and return the hint for the cheapest join that fits in memory."""
    spark = lookup.sparkSession
    size_bytes = measure_size_bytes(lookup)
    threshold = BROADCAST_BYTES.get(spark)
    if size_bytes <= threshold:
        return BROADCAST
    return (
        "shuffle_hash"
        if size_bytes <= threshold * get_shuffle_partitions(spark)
        else "merge"
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup table that has few rows per key.

    Small lookups are broadcast. Larger ones use `salted_join`, with sort-merge only if a lookup
    partition is too large to hash. `how` is 'inner', 'left', 'left_semi' or 'left_anti'.
    Measuring an input costs an extra scan, so materialize expensive inputs first.
    """
    join_hint = choose_join_hint(lookup)
    if join_hint == BROADCAST:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, join_hint)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    join_hint: str = "merge",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run the shuffle variant of `lookup_join`, for a lookup table that grows with `rows`.

    Rows with a hot key are spread over several salts, and the key's lookup rows are replicated
    for each salt. The salt hashes the row and its partition ID, so it also spreads exact duplicates
    and is stable across task retries. Pass `hot` if key counts are known without scanning `rows`.
    """
    keys = list(keys)
    # Streams can't be scanned for hot keys; the micro-batch size bounds each task instead.
    if hot is None and not rows.isStreaming:
        hot = HotKeys.find(rows, keys)
    if not hot:
        return rows.join(lookup.hint(join_hint), keys, how)
    num_salts = hot.piece_count()
    salted = rows.withColumn(
        "_salt", pmod(F.hash("*", spark_partition_id()), num_salts)
    )
    key_casts = {
        key: col(key).cast(rows.schema.toNullable()[key].dataType) for key in keys
    }
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    replicated = lookup.withColumns(key_casts).withColumn("_salt", exploded_salts)
    return salted.join(replicated.hint(join_hint), [*keys, "_salt"], how).drop("_salt")


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys`. A small `keys` table is broadcast to avoid shuffling `rows`.

    Neither side may have a hot key.
    """
    return rows.join(broadcast_if_small(keys), keys.columns, "left_semi")


def _value_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as one word plus any variable-length content."""
    word_size = lit(_WORD_BYTES).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        return word_size + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _value_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    if isinstance(data_type, ArrayType):
        array_size = aggregate(
            value,
            word_size,
            lambda acc, x: acc + _value_size_bytes(x, data_type.elementType),
        )
        return coalesce(array_size, word_size)
    return word_size
