"""Entry points that take `(spark, data_dir)` and run each operator with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat_ws,
    crc32,
    ifnull,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    transform,
)

from gridfence.llm.byte_bpe import encode_documents
from gridfence.llm.documents import read_documents, read_table
from gridfence.llm.exact_dedup import DigestIndex, find_exact_duplicates
from gridfence.llm.kneser_ney import train_model
from gridfence.llm.language_id import identify_languages, learn_languages
from gridfence.llm.neighbours import VectorIndex
from gridfence.llm.packing import split_into_pieces, place_pieces
from gridfence.llm.perplexity import flag_by_quantile, score_documents
from gridfence.llm.pii import find_personal_data
from gridfence.llm.pii_spans import FORMATS
from gridfence.llm.sharding import record_size, write_shards
from gridfence.llm.simhash import find_near_duplicates
from gridfence.llm.token_ids import token_count, resolve_tokenizer_path
from gridfence.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, learn_templates
from gridfence.llm.word_tokens import tokenize_words
from gridfence.operators.skew import lookup_join, salted_join
from gridfence.sources.scratch import materialize, new_scratch_location

URL_RULES = [
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
]
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
RELAXATION = 2.0
NUM_SHARDS = 8
WINDOW = 2048
EOS_TOKEN_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

# The number in the last segment of a page's URL path is its document ID.
_URL_DOC_ID_PATTERN = r"://[^?#]*/([0-9]{1,18})(?:\.[a-z]+|/)?(?:[?#]|$)"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its host's path templates.

    A page counts as bad if the document its URL references is labelled low-quality or toxic.
    """
    doc_id = (
        regexp_extract("url", _URL_DOC_ID_PATTERN, 1).try_cast("bigint").alias("doc_id")
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", doc_id)
    labelled_pages = salted_join(
        pages, _labelled_documents(spark, data_dir), ["doc_id"], "left"
    )
    tree = learn_templates(labelled_pages, col("is_bad"))
    return classify_urls(pages.drop("doc_id"), tree, URL_RULES).drop("url")


def quality_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity and flag whether it is in the best 90% for its language.

    The trigram model is trained on all documents labelled high-quality and non-toxic, without
    n-gram pruning.
    """
    documents = read_documents(spark, data_dir).select("doc_id", "lang", "text")
    train_ids = materialize(
        _labelled_documents(spark, data_dir).filter(~col("is_bad")).select("doc_id")
    )
    train_documents = lookup_join(documents, train_ids, ["doc_id"], "left_semi")
    model = train_model(train_documents, new_scratch_location(spark), min_count=1)
    return flag_by_quantile(score_documents(documents, model))


def detect_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the base kinds."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base_spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def serialize_spans(column: str) -> Column:
        parts = transform(
            column, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, FORMATS),
        sha2(serialize_spans("base_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of them from prototype training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    documents = read_documents(spark, data_dir).select(
        "doc_id", held_out, "lang", "text"
    )
    model = learn_languages(documents.filter(~col("held_out")))
    return identify_languages(documents, model).drop("lang", "text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose ID is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return VectorIndex.build(vectors).search(queries, NUM_NEIGHBOURS, RELAXATION)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight size-balanced shards and return a manifest of their contents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return write_shards(documents, new_scratch_location(spark), NUM_SHARDS).select(
        "doc_id",
        record_size().alias("size"),
        crc32(ifnull("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new digest index with all documents and flag the row to keep for each text."""
    index = DigestIndex(new_scratch_location(spark))
    return find_exact_duplicates(
        read_documents(spark, data_dir), index, "backfill", steps=2
    ).drop("row_key")


EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 4."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    clusters = find_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", fingerprint_hex).drop("row_key")


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position."""
    chunks = build_training_chunks(read_documents(spark, data_dir)).drop("ids")
    return place_pieces(chunks, WINDOW)


def build_training_chunks(documents: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit the sequence length, each with a checksum."""
    chunks = split_into_pieces(
        tokenize_words(documents, resolve_tokenizer_path(WORD_TOKENIZER)),
        WINDOW,
        EOS_TOKEN_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded bytes."""
    documents = read_documents(spark, data_dir)
    return encode_documents(
        documents, resolve_tokenizer_path(BYTE_RANKS), round_trip=True
    ).select(
        "doc_id",
        token_count().alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with any low-quality or toxic label; `is_bad` is null for unknown quality."""
    is_bad = bool_or((col("quality") == 0) | col("toxic").eqNullSafe(1)).alias("is_bad")
    return read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
