"""Tests for exact deduplication with the digest index, across batches and sessions."""

import duckdb
import pytest

from gridfence.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from gridfence.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.corpus import make_dataframe, sort_records
from tests.tables import rows


def test_query_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(EXACT_DUPLICATES_SQL)
    result_df = exact_duplicates(spark, corpus_dir)
    assert result_df.columns == expected.columns
    assert rows(result_df) == sort_records(expected.fetchall())


def test_incremental_dedup_uses_persisted_index_and_is_idempotent(spark, folder):
    first_batch_df = make_dataframe(
        spark, [(1, "Tea"), (2, "tea"), (3, "Té"), (4, "TÉ")]
    )
    assert rows(
        drop_exact_duplicates(first_batch_df, DigestIndex(folder / "a", 3), "monday"),
        "doc_id",
    ) == [
        (2,),
        (3,),
        (4,),
    ]
    (folder / "a").move_to(folder / "o'clock")
    reopened_index = DigestIndex(folder / "o'clock")
    assert reopened_index.buckets == 3
    second_batch_df = make_dataframe(
        spark, [(2, "tea"), (9, "TEA"), (5, None), (6, "")]
    )
    for _ in range(2):
        result_df = find_exact_duplicates(second_batch_df, reopened_index, "tuesday")
        assert rows(result_df, "doc_id", "keep_id", "group_size", "kept") == [
            (2, 2, 2, False),
            (5, 6, 2, False),
            (6, 6, 2, True),
            (9, 2, 2, False),
        ]
        assert reopened_index.entries().count() == 4


def test_bucketed_anti_join_does_not_shuffle_index(spark, folder):
    index = DigestIndex(folder, buckets=4)
    digests_df = spark.range(50).selectExpr(
        "id AS doc_id", "unhex(sha2(string(id), 256)) AS digest"
    )
    index.add(digests_df.filter("doc_id < 30"), "first")
    unseen_df = index.unseen(digests_df)
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    join_plan, _, index_scan = plan.partition("FileScan")
    assert "SortMergeJoin" in join_plan and "LeftAnti" in join_plan
    assert "Bucketed: true" in index_scan and "Exchange" not in index_scan
    assert rows(unseen_df, "keep_id") == [(n,) for n in range(30, 50)]


@pytest.mark.usefixtures("as_if_large")
def test_keeps_one_row_per_group_with_skew_duplicate_rows_and_null_ids(spark, folder):
    records = [(n, "hot") for n in range(60)] + [(70, "twice")] * 30
    documents_df = make_dataframe(
        spark, [*records, (70, "same id"), (None, "lone"), (None, "hot")]
    )
    deduplicated_df = drop_exact_duplicates(documents_df, DigestIndex(folder), "all")
    assert deduplicated_df.columns == documents_df.columns
    expected = [(None, "lone"), (59, "hot"), (70, "same id"), (70, "twice")]
    assert rows(deduplicated_df, "doc_id", "text", "kept") == [
        (*row, "junk") for row in expected
    ]
