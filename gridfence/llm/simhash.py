"""Near-duplicate detection with SimHash (Charikar, 2002), a locality-sensitive hash."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    monotonically_increasing_id,
    struct,
)

from gridfence.llm.batches import as_bytes, text_chunks
from gridfence.llm.documents import filter_kept_documents, row_key, sanitized_text
from gridfence.llm.hamming_join import MAX_DISTANCE, find_spanning_edges
from gridfence.operators.components import connected_components
from gridfence.operators.skew import salted_join
from gridfence.sources.scratch import materialize

SHINGLE_WORDS = 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a bigint: the bitwise majority of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle
    counts. A text shorter than `shingle_words` is a single shingle, and one with no words gives 0.
    """
    words = text.lower().split()
    shifted = (
        itertools.islice(words, n, None) for n in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents transitively by fingerprints within Hamming distance `max_distance`.

    Returns `doc_id`, `fingerprint`, `component_id` (the cluster's smallest ID), `kept` and
    `row_key` for every row. Exactly one row with that ID is kept per cluster, even with duplicate
    IDs or rows. Null IDs sort last, so `component_id` is null only if all IDs in the cluster are.
    Null and empty texts have fingerprint 0 and are clustered like any other. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    rows = materialize(_compute_fingerprints(documents, shingle_words))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("row").alias("row")))
    labels = connected_components(find_spanning_edges(distinct, max_distance))
    members = materialize(
        distinct.join(
            labels.hint("merge"), col("fingerprint") == col("node"), "left"
        ).select(
            "fingerprint",
            "row",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_rows = materialize(
        members.groupBy("component").agg(F.min("row").alias("leader"))
    )
    assignments = salted_join(members.drop("row"), canonical_rows, ["component"]).drop(
        "component"
    )
    return salted_join(rows, assignments, ["fingerprint"]).select(
        "row.row_key.doc_id",
        "fingerprint",
        col("leader.row_key.doc_id").alias("component_id"),
        (col("row") == col("leader")).alias("kept"),
        "row.row_key",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the document that `find_near_duplicates` keeps per cluster, with all its columns."""
    return filter_kept_documents(
        documents, find_near_duplicates(documents, shingle_words, max_distance)
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's `fingerprint` and a unique `row` struct; the row to keep sorts first."""

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            fingerprints = [
                fingerprint(text, shingle_words) for text in as_bytes(chunk["text"])
            ]
            yield pa.record_batch(
                {"row_key": chunk["row_key"], "fingerprint": fingerprints}
            )

    keyed = documents.select(row_key(), sanitized_text())
    schema = keyed.drop("text").schema.add("fingerprint", "long")
    sort_key = struct(
        isnull("row_key.doc_id").alias("lacks_id"),
        "row_key",
        monotonically_increasing_id().alias("number"),
    )
    return keyed.mapInArrow(add_fingerprints, schema).select(
        "fingerprint", sort_key.alias("row")
    )
