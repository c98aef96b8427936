"""Pack tokenized documents into training sequences of a fixed window size, with little padding.

Spark builds a histogram of piece lengths, `plan_layouts` turns it into sequence slots, and each
piece is assigned a slot by its row number among pieces of the same length. The plan is global, but
each task only processes its own partition of the pieces.
"""

import math
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    repeat,
    row_number,
    sequence,
    shiftright,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from gridfence.llm.expressions import array_literal
from gridfence.llm.packing_plan import Layout, plan_layouts
from gridfence.llm.token_ids import TOKEN_ID_DTYPE, token_count
from gridfence.session import get_shuffle_partitions
from gridfence.sources.inputs import create_literal_df
from gridfence.sources.scratch import materialize

_BUCKETS_PER_TASK = 4
_PLACEMENTS_SCHEMA = (
    "length bigint, first_no bigint, end_no bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)


def split_into_pieces(tokenized: DataFrame, window: int, end_id: int) -> DataFrame:
    """Append `end_id` to each row's `ids`, splitting them only if they exceed `window` tokens.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and
    `ids`. A document with null or empty ids gives one piece containing only `end_id`.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one token, not {window}")
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    terminated_ids = concat(
        coalesce("ids", lit(b"")), lit(end_id.to_bytes(bytes_per_token, "little"))
    )
    starts = sequence(lit(0), col("doc_tokens") - 1, lit(window))
    first_byte = (col("start") * bytes_per_token + 1).cast("int")
    return (
        tokenized.select("doc_id", terminated_ids.alias("ids"))
        .withColumn("doc_tokens", token_count())
        .withColumn("start", explode(starts))
        .select(
            "doc_id",
            "start",
            least(col("doc_tokens") - col("start"), lit(window)).alias("length"),
            "doc_tokens",
            substring("ids", first_byte, window * bytes_per_token).alias("ids"),
        )
    )


def place_pieces(pieces: DataFrame, window: int, depth: int = 3) -> DataFrame:
    """Add or replace `sequence_id` and in-sequence `offset` on the output of `split_into_pieces`.

    Sequences are numbered from 0, hold at most `window` tokens and have no gaps. Every row gets its
    own slot, including duplicates and rows with a null id. Pieces of the same length are assigned
    in an order that depends only on `doc_id` and `start`. Empty input gives no rows.
    """
    spark = pieces.sparkSession
    sort_key = xxhash64("doc_id", "start")
    materialized = materialize(pieces.drop("sequence_id", "offset")).select(
        "length", sort_key.alias("order"), struct("*").alias("piece")
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    # The number of placements is a small multiple of the window size, regardless of data volume.
    placements = list(_iter_placements(plan_layouts(histogram, window, depth)))
    index_in_run = col("piece_no") - col("first_no")
    sequence_id = col("first_sequence") + call_function(
        "div", index_in_run, col("per_sequence")
    )
    offset = col("first_offset") + index_in_run % col("per_sequence") * col("length")
    return (
        _number_pieces_by_length(materialized, histogram, window)
        .join(
            broadcast(create_literal_df(spark, placements, _PLACEMENTS_SCHEMA)),
            "length",
        )
        .filter((index_in_run >= 0) & (col("piece_no") < col("end_no")))
        .select("piece.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(
    placed_pieces: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Build one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `lengths`.

    The ids are padded to `window` tokens, unless the token count is already a power of two.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    pad_length = when(bit_count(token_count()) == 1, 0).otherwise(
        window - token_count()
    )
    pad_hex = lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little").hex())
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn("ids", concatenated_ids)
        .select(
            "sequence_id",
            concat("ids", unhex(repeat(pad_hex, pad_length.cast("int")))).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _iter_placements(layouts: list[Layout]) -> Iterator[dict]:
    """Yield the piece number range, first sequence and first offset for each run in each layout."""
    assigned_counts, first_sequence = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, pieces_per_sequence in layout.runs:
            first_no = assigned_counts[length]
            assigned_counts[length] += pieces_per_sequence * layout.sequences
            yield {
                "length": length,
                "first_no": first_no,
                "end_no": assigned_counts[length],
                "per_sequence": pieces_per_sequence,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            offset += length * pieces_per_sequence
        first_sequence += layout.sequences


def _number_pieces_by_length(
    pieces: DataFrame, histogram: dict[int, int], window: int
) -> DataFrame:
    """Add `piece_no`, a 0-based row number within each length, sorted by the `order` hash.

    To avoid skew, frequent lengths are split into equal hash-range buckets (`lane`) that are
    numbered independently. There are at most `window` buckets plus a few per task, so their sizes
    can be collected to the driver.
    """
    spark = pieces.sparkSession
    rows_per_bucket = 1 + sum(histogram.values()) // (
        _BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    )
    buckets_per_length = [
        math.ceil(histogram.get(length, 0) / rows_per_bucket)
        for length in range(window + 1)
    ]
    bucketed = pieces.withColumn(
        "lane",
        _hash_bucket(array_literal(buckets_per_length, "array<bigint>")[col("length")]),
    )
    bucket_offsets, running_counts = [], Counter()
    for length, bucket, size in sorted(
        bucketed.groupBy("length", "lane").count().collect()
    ):
        bucket_offsets.append(
            {"length": length, "lane": bucket, "lane_start": running_counts[length]}
        )
        running_counts[length] += size
    offsets_df = create_literal_df(
        spark, bucket_offsets, "length bigint, lane bigint, lane_start bigint"
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("order")) - 1
    )
    return (
        bucketed.withColumn("in_lane", index_in_bucket)
        .join(broadcast(offsets_df), ["length", "lane"])
        .withColumn("piece_no", col("lane_start") + col("in_lane"))
    )


def _hash_bucket(num_buckets: Column) -> Column:
    """Map a row's `order` hash to one of `num_buckets` equal-width bigint ranges."""
    return shiftright((shiftright("order", 32) + 2**31) * num_buckets, 32)
