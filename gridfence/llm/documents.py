"""Read the corpus tables and join per-document results back to the source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from gridfence.operators.sequence import top_n_per_group
from gridfence.operators.skew import lookup_join
from gridfence.sources.location import Location
from gridfence.sources.scratch import materialize

# The columns that the operators read. Tables may have additional columns.
COLUMN_TYPES = {
    "documents": {"doc_id": "bigint", "text": "string", "lang": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` and cast it to `COLUMN_TYPES`."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    column_types = COLUMN_TYPES[name]
    return df.withColumns(
        {c: df[c].cast(column_types[c]) for c in df.columns if c in column_types}
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file that only one task could read."""
    documents = read_table(spark, data_dir, "documents")
    file_system, path = Location(spark, f"{data_dir}/documents.parquet").resolve()
    file_status = file_system.getFileStatus(path)
    if file_status.isFile() and file_status.getLen() <= _ROW_GROUP_BYTES:
        return documents.repartition(spark.sparkContext.defaultParallelism)
    return documents


def sanitized_text() -> Column:
    """Return `text` as valid UTF-8: null becomes empty, and invalid bytes become U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def row_key() -> Column:
    """Names a document even where ids are null or reused. Only repeated rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def with_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join `findings` on `row_key`, with each source row nested in a `document` struct.

    Nesting prevents column name collisions between the two inputs.
    """
    nested_df = documents.select(row_key(), struct("*").alias("document"))
    return lookup_join(nested_df, findings, ["row_key"], "left")


def filter_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """The documents whose verdict is `kept`, with all their columns, and repeated rows once.

    Only the exceptions are joined, so the texts aren't shuffled while those measure small.
    """
    dropped_or_duplicate_keys = materialize(
        keep_flags.groupBy("row_key")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
        .drop("rows")
    )
    flagged_df = with_findings(documents, dropped_or_duplicate_keys)
    unique_df = flagged_df.filter(col("kept").isNull()).select("document.*")
    if dropped_or_duplicate_keys.filter("kept").isEmpty():
        return unique_df
    content_order = [col("document").cast("string")]
    deduplicated_df = top_n_per_group(
        flagged_df.filter("kept"), ["row_key"], content_order, 1, "place"
    )
    return unique_df.union(deduplicated_df.select("document.*"))
