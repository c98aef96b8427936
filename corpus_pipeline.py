"""Build packed training data from raw documents: filter, deduplicate, redact and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes `(spark, docs, sf_dir)`: the session, the previous stage's output, and the
directory of the corpus tables. Its result is written as Parquet under `spark.checkpoint.dir`
before the next stage reads it. Every stage except the last preserves the input columns. Null and
duplicate ids, null and very long texts, extra columns and empty tables are all supported.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridfence.llm.batches import use_small_batches
from gridfence.llm.documents import read_documents
from gridfence.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from gridfence.llm.language_id import filter_by_language, learn_languages
from gridfence.llm.packing import assemble_sequences, place_pieces
from gridfence.llm.pii import redact_personal_data
from gridfence.llm.queries import WINDOW, build_training_chunks
from gridfence.llm.simhash import drop_near_duplicates
from gridfence.session import get_session
from gridfence.sources.scratch import new_scratch_location, scratch_scope

# About three times the cosine similarity expected by chance between a text and a prototype.
MIN_LANGUAGE_SCORE = 0.07


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    If there are no `lang` labels to train on, only documents without letters are dropped.
    """
    use_small_batches(spark)
    model = learn_languages(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model, min_score=MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(
        docs, DigestIndex(new_scratch_location(spark)), "corpus"
    )


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags such as `<EMAIL>`. No documents are dropped."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return redact_personal_data(docs, length_column=length_column)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk, with its token `ids`, a position in a sequence."""
    return place_pieces(build_training_chunks(docs), WINDOW)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_similar_documents),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put `<sf_dir>/documents.parquet` through all stages, and return the placed pieces."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        output_location = new_scratch_location(spark)
        with scratch_scope(spark):
            docs = output_location.store(stage(spark, docs, sf_dir))
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline, and write one row per padded training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args(arguments)
    chunks = run(get_session("corpus pipeline"), args.data_dir)
    assemble_sequences(chunks, WINDOW).write.parquet(args.output)


if __name__ == "__main__":
    main()
