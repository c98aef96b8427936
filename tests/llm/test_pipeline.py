"""Tests that pipeline stages chain correctly and leave clean documents unchanged."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gridfence.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_dataframe,
    sort_records,
    generate_text,
)
from tests.tables import rows

CLEAN_DOCUMENTS = [
    (100 + n, generate_text(100 + n, lang=lang), lang)
    for n, lang in enumerate(["en", "de"] * 5)
]


def test_each_stage_changes_only_expected_documents(spark, odd_corpus):
    documents_df = input_df = make_dataframe(
        spark,
        [*EDGE_CASE_DOCUMENTS, *CLEAN_DOCUMENTS, (99, "καλημέρα κόσμε " * 9, None)],
    )
    snapshots = [rows(documents_df, "doc_id", "text", "lang")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, odd_corpus))
        assert documents_df.dtypes == input_df.dtypes
        snapshots.append(rows(documents_df, "doc_id", "text", "lang"))

    def get_affected_ids(stage_index):
        affected_rows = Counter(snapshots[stage_index]) - Counter(
            snapshots[stage_index + 1]
        )
        return [doc_id for doc_id, _, _ in affected_rows.elements()]

    unknown_language_ids = {None, 7, 8, 9, 10, 99}
    borderline_language_ids = {-(2**63), 11, 13}
    assert set(get_affected_ids(0)) - borderline_language_ids == unknown_language_ids
    assert get_affected_ids(1) == [None, 1, 1, 15]
    assert get_affected_ids(2) == [6]
    assert get_affected_ids(3) == [14]
    assert "write to <EMAIL>, or <IP> " in dict(row[:2] for row in snapshots[-1])[14]
    assert set(CLEAN_DOCUMENTS) <= set(snapshots[-1])
    pieces_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, documents_df, odd_corpus)
    assert rows(pieces_df.filter("start = 0"), "doc_id") == sort_records(
        row[:1] for row in snapshots[-1]
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.usefixtures("spark")
def test_cli_writes_densely_packed_sequences_covering_most_documents(
    small_dir, tmp_path
):
    corpus_pipeline.main([small_dir, str(tmp_path / "sequences")])
    sequences = pq.read_table(tmp_path / "sequences").to_pylist()
    assert all((len(row["ids"]) // 4).bit_count() == 1 for row in sequences)
    assert sum(sum(row["lengths"]) for row in sequences) > 0.97 * 2048 * len(sequences)
    assert 160 < len({doc_id for row in sequences for doc_id in row["doc_ids"]}) < 200
