"""Sharding writes each row exactly once, in order, and stays balanced under key skew."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from gridfence.llm.queries import balanced_shards
from gridfence.llm.sharding import read_shards, write_shards
from tests.llm.corpus import make_dataframe, sort_records, stored
from tests.tables import rows


def get_shard_bytes(sharded_df):
    sizes = Counter()
    for shard, text in rows(sharded_df, "shard", "text"):
        sizes[shard] += len((text or "").encode()) + 1
    return sizes


def assert_contiguous_slots(sharded_df):
    shard_slots = rows(sharded_df, "shard", "slot")
    row_counts = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard, count in row_counts.items() for slot in range(count)
    ]


def test_assigns_each_document_to_one_of_eight_shards(spark, corpus_dir):
    result = balanced_shards(spark, corpus_dir)
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in stored(corpus_dir)]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in texts
    ]
    assert rows(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_records(expected)
    assert {shard for (shard,) in rows(result, "shard")} <= set(range(8))
    assert_contiguous_slots(result)


def test_shards_are_balanced_colocate_small_groups_and_ignore_input_partitioning(
    spark, folder
):
    records = [(n, f"{n // 3} " * (1 + n // 3 % 40)) for n in range(12_000)]
    documents = make_dataframe(spark, records, clashing=False)
    sharded_df = write_shards(documents, folder / "a", 5, ranges_per_shard=64)
    sizes = get_shard_bytes(sharded_df)
    assert len(sizes) == 5 and max(sizes.values()) < 1.05 * min(sizes.values())
    assert len(set(rows(sharded_df, "text", "shard"))) == 4000
    resharded_df = write_shards(
        documents.repartition(3), folder / "b", 5, ranges_per_shard=64
    )
    assert rows(resharded_df) == rows(sharded_df)


@pytest.mark.parametrize(
    "crowd",
    [
        [(n, "copy " * 20) for n in range(3000)],
        [(7, "copy " * 20)] * 3000,
        [(None, None)] * 3000,
    ],
    ids=["copies", "repeated rows", "nulls"],
)
def test_splits_hot_key_across_shards(spark, folder, crowd):
    records = crowd + [(n, f"{n} " * 20) for n in range(3000, 6000)]
    sharded_df = write_shards(
        make_dataframe(spark, records, clashing=False), folder, 6, ranges_per_shard=64
    )
    sizes = get_shard_bytes(sharded_df)
    assert len(sizes) == 6 and max(sizes.values()) < 1.08 * min(sizes.values())
    assert rows(sharded_df, "doc_id", "text") == sort_records(records)
    assert_contiguous_slots(sharded_df)


def test_files_and_slots_follow_sort_key_order(spark, folder):
    documents = make_dataframe(
        spark, [(n, "same size") for n in range(400)]
    ).repartition(4)
    write_shards(documents, folder, 2, key=-col("doc_id"))
    files = sorted(Path(folder.path).glob("shard=*/*.parquet"))
    written_ids = [
        n for file in files for n in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert len(files) > 2 and written_ids == list(range(399, -1, -1))
    expected = [(n // 200, n % 200, 399 - n, "junk") for n in range(400)]
    assert rows(read_shards(folder), "shard", "slot", "doc_id", "position") == expected
