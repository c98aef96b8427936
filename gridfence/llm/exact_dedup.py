"""Exact deduplication against a persistent index of text digests, using only Spark built-ins.

The index is a Parquet table bucketed and sorted by digest. Incoming documents are hashed, and a
sort-merge anti-join finds the new digests, which are then appended. Neither the text nor the
index is shuffled, regardless of how many batches the index already holds.
"""

import hashlib
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    percentile_approx,
    sha2,
    struct,
    unhex,
)

from gridfence.llm.documents import filter_kept_documents, row_key, sanitized_text
from gridfence.llm.expressions import ascii_lower, let
from gridfence.operators.skew import salted_join
from gridfence.session import overridden, get_shuffle_partitions
from gridfence.sources.location import Location
from gridfence.sources.scratch import materialize

# Lets the sort-merge join skip sorting the index as long as each bucket is a single file.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": True}
_FOLDER_PREFIX = "buckets-"


class DigestIndex:
    """An index of distinct texts: each one's `digest`, retained document (`keep_id`) and `batch`.

    All state is stored at `location`, so any later session can reopen the index. The number of
    `buckets` is fixed at creation and defaults to the number of shuffle partitions. Concurrent
    writers are not supported.
    """

    def __init__(self, location: Location, buckets: int | None = None) -> None:
        self._spark = location.spark
        existing_folders = [
            name for name in location.names() if name.startswith(_FOLDER_PREFIX)
        ]
        if existing_folders:
            buckets = int(existing_folders[0].removeprefix(_FOLDER_PREFIX))
        self.buckets = buckets or get_shuffle_partitions(self._spark)
        folder = location / f"{_FOLDER_PREFIX}{self.buckets}"
        folder.make_folder()
        self._table = (
            f"digest_index_{hashlib.sha256(folder.path.encode()).hexdigest()[:32]}"
        )
        escaped_path = folder.path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(f"""CREATE TABLE IF NOT EXISTS {self._table}
            (digest binary, keep_id bigint, batch string) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION '{escaped_path}'""")

    def entries(self) -> DataFrame:
        """Return the index as a DataFrame."""
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return each `digest` not yet in the index, with its largest `doc_id` as `keep_id`."""
        # Materialize so Spark can't push the join below the aggregate, where digests may be skewed.
        candidates = materialize(
            digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        )
        return candidates.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, digests: DataFrame, batch: str) -> None:
        """Append new digests to the index. Retrying after a failure completes the write."""
        with overridden(self._spark, _BUCKET_ORDERING_CONF):
            self.unseen(digests).withColumn("batch", lit(batch)).write.insertInto(
                self._table
            )


def find_exact_duplicates(
    documents: DataFrame, index: DigestIndex, batch: str, steps: int = 1
) -> DataFrame:
    """Add a batch of documents to the index and flag which rows to keep.

    Texts are duplicates if they match after ASCII lowercasing. A text indexed by an earlier batch
    is kept only in that batch. Otherwise, the row with the largest `doc_id` is kept. Rerunning a
    batch under the same name is idempotent. A large backfill can be committed in several `steps`,
    each covering a range of ids, in descending order.

    The result has `doc_id`, `keep_id`, `group_size` (within the batch), `kept`, `text_sha256` and
    `row_key`. Null text is treated as empty, and null ids sort lowest. On ties, including duplicate
    rows, exactly one row is kept. Texts are hashed without truncation, other columns are ignored,
    and empty input gives an empty result.
    """
    if steps < 1:
        raise ValueError(f"a batch takes at least one step, not {steps}")
    digest = unhex(sha2(let(sanitized_text(), ascii_lower), 256)).alias("digest")
    # The generated id only breaks ties between duplicate rows. Materializing keeps it stable.
    row_id = struct(row_key(), monotonically_increasing_id().alias("number")).alias(
        "row"
    )
    digests = materialize(documents.select("doc_id", digest, row_id))
    for chunk in _split_by_id_descending(digests, steps):
        index.add(chunk, batch)
    digest_groups = materialize(
        digests.groupBy("digest")
        .agg(count("*").alias("group_size"), F.max("row").alias("best_row"))
        .join(index.entries().hint("merge"), "digest")
    )
    return salted_join(digests, digest_groups, ["digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        ((col("batch") == batch) & (col("row") == col("best_row"))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row.row_key",
    )


def drop_exact_duplicates(
    documents: DataFrame, index: DigestIndex, batch: str
) -> DataFrame:
    """Return the documents that `find_exact_duplicates` keeps, with all their columns."""
    return filter_kept_documents(
        documents, find_exact_duplicates(documents, index, batch)
    )


def _split_by_id_descending(digests: DataFrame, steps: int) -> list[DataFrame]:
    """Split rows into descending id ranges of similar row count. Null ids go in the last one."""
    quantiles = [step / steps for step in range(1, steps)]
    bounds = (
        digests.agg(percentile_approx("doc_id", quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    above_bounds = [
        coalesce(col("doc_id") > bound, lit(False)) for bound in reversed(bounds or [])
    ]
    range_predicates = pairwise([lit(False), *above_bounds, lit(True)])
    return [
        digests.filter(above_lower & ~above_upper)
        for above_upper, above_lower in range_predicates
    ]
