"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram vector is the element-wise product
of its letter vectors, each rotated by its position, and is nearly orthogonal to all others. Summing
(bundling) trigram vectors gives a profile for a single text, or a prototype for all texts in a
language. The predicted language is the one whose prototype has the highest cosine similarity with
the text's profile.

Trigrams are weighted by the square root of their count, so repeated lines and duplicate documents
can't dominate. Weights are rounded to integers, which keeps the sums exact in any order.
"""

import hashlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    inline,
    posexplode,
    struct,
)

from gridfence.llm.batches import (
    WorkerSingleton,
    all_characters,
    chunk_slices,
    code_points,
    offsets_to_parent_indices,
    text_chunks,
)
from gridfence.llm.documents import sanitized_text

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2048

_LETTER_BITS = 21
_WEIGHT_STEPS = 4
# Vectorize texts in small groups to keep the trigram count matrix dense.
_GROUP_BYTES, _GROUP_ROWS = 256 << 10, 64
_TRIGRAM_BATCH_SIZE = 512


class TrigramVectorizer:
    """Extracts lowercase character trigrams from texts and encodes them as vectors."""

    def __init__(self, dimensions: int) -> None:
        characters = all_characters()
        is_letter = pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)
        self._letter_of = np.where(
            is_letter, code_points(pc.utf8_lower(characters))[0], 0
        )
        self._dimensions = dimensions

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigram around each letter and the text offsets. Non-letters become blanks."""
        codes, offsets = code_points(texts)
        # Insert a blank before each text and after the last so that no trigram spans two texts.
        letters = np.insert(self._letter_of.take(codes), offsets, 0).astype(np.int64)
        grams = (
            letters[:-2] << 2 * _LETTER_BITS
            | letters[1:-1] << _LETTER_BITS
            | letters[2:]
        )
        letter_indices = np.flatnonzero(letters[1:-1] != 0)
        return grams[letter_indices], np.searchsorted(
            letter_indices, offsets + np.arange(len(offsets))
        )

    def bundle(self, grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the trigram vectors for each row of `weights`."""
        by_position = grams >> np.array([[2], [1], [0]]) * _LETTER_BITS
        letters, letter_indices = np.unique(
            by_position & (1 << _LETTER_BITS) - 1, return_inverse=True
        )
        # A set bit encodes -1, so binding (element-wise multiplication) is an XOR.
        num_bytes = self._dimensions // 8
        random_bytes = b"".join(
            hashlib.shake_128(b"%d" % letter).digest(num_bytes)
            for letter in letters.tolist()
        )
        vectors = np.frombuffer(random_bytes, np.uint8).reshape(-1, num_bytes)
        first, second, third = (np.roll(vectors, shift, axis=1) for shift in (2, 1, 0))
        negative_weights = np.zeros((len(weights), self._dimensions))
        for start in range(0, len(grams), _TRIGRAM_BATCH_SIZE):
            batch_slice = slice(start, start + _TRIGRAM_BATCH_SIZE)
            a, b, c = letter_indices[:, batch_slice]
            bits = np.unpackbits(first[a] ^ second[b] ^ third[c], axis=1)
            negative_weights += weights[:, batch_slice] @ bits.astype(weights.dtype)
        return weights.sum(axis=1, keepdims=True, dtype=float) - 2 * negative_weights

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Return the profile vector of each text. Texts without letters get a zero vector."""
        grams, offsets = self.trigrams(texts)
        encoded = pa.array(grams).dictionary_encode()
        unique_grams = encoded.dictionary.to_numpy()
        flat_indices = (
            offsets_to_parent_indices(offsets) * len(unique_grams)
            + encoded.indices.to_numpy()
        )
        counts = np.bincount(
            flat_indices, minlength=len(texts) * len(unique_grams)
        ).astype(np.float32)
        return self.bundle(
            unique_grams,
            _counts_to_weights(counts).reshape(len(texts), len(unique_grams)),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted `languages`, with one row of `prototypes` per language."""

    languages: list[str]
    prototypes: np.ndarray

    def classify(self, profiles: np.ndarray) -> pa.StructArray:
        """Return `lang_pred` and `score` for each profile. Ties go to the first language."""
        labels = np.array([UNDETERMINED, *self.languages])
        similarities = _l2_normalise(profiles) @ _l2_normalise(self.prototypes).T
        undetermined_scores = np.where(profiles.any(axis=1), -np.inf, 0)
        scores = np.column_stack([undetermined_scores, similarities]).round(12)
        columns = [labels[scores.argmax(axis=1)], scores.max(axis=1).clip(0, 1)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def learn_languages(examples: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
    """Train one prototype per `lang` on the full `text` of all its examples.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Trigram counts are pre-aggregated before the shuffle, so skew towards one language is safe.
    More `dimensions` separate more languages: the cosine similarity of random vectors is about
    1 / sqrt(dimensions).
    """
    if dimensions < 64 or dimensions % 8:
        raise ValueError(
            f"dimensions must be a multiple of 8 from 64 up, not {dimensions}"
        )
    vectorizer = WorkerSingleton(
        examples.sparkSession, lambda: TrigramVectorizer(dimensions)
    )

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _split_by_language(text_chunks(batches)):
            grams, counts = pc.value_counts(
                vectorizer.get().trigrams(rows["text"])[0]
            ).flatten()
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(grams)), "gram": grams, "n": counts}
            )

    def build_partial_prototypes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, rows in _split_by_language(batches):
            weights = _counts_to_weights(rows["n"].to_numpy()[None, :])
            partial_prototype = vectorizer.get().bundle(
                rows["gram"].to_numpy(), weights
            )
            yield pa.record_batch(
                {"lang": pa.repeat(lang, 1), "part": list(partial_prototype)}
            )

    prototype_rows = (
        examples.filter(col("lang").isNotNull())
        .select("lang", sanitized_text())
        .mapInArrow(count_trigrams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(build_partial_prototypes, "lang string, part array<double>")
        .select("lang", posexplode("part"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(
            array_sort(collect_list(struct("pos", "total")))["total"].alias("prototype")
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it names no languages"
        )
    prototypes = np.array([row.prototype for row in prototype_rows]).reshape(
        -1, dimensions
    )
    return LanguageModel([row.lang for row in prototype_rows], prototypes)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `score`, its cosine similarity from 0 to 1.

    Predictions use the full text and nothing else, so identical texts get identical results. Null
    texts and texts without letters get 'und' with a score of 0, as do all texts if the model has
    no languages. All rows and other columns pass through without a shuffle.
    """
    prediction = _predict_language(documents.sparkSession, model)
    return documents.drop("lang_pred", "score").select("*", inline(array(prediction)))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.0,
) -> DataFrame:
    """Keep documents whose predicted language is in `languages` (default: all in the model).

    Documents must also score at least `min_score`. Columns are unchanged.
    """
    prediction = _predict_language(documents.sparkSession, model)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    meets_min_score = prediction["score"] >= min_score
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages) & meets_min_score
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    worker_state = WorkerSingleton(
        spark, lambda: (TrigramVectorizer(model.prototypes.shape[1]), model)
    )

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        vectorizer, worker_model = worker_state.get()
        chunks = chunk_slices(texts, _GROUP_BYTES, _GROUP_ROWS)
        return pa.concat_arrays(
            worker_model.classify(vectorizer.profiles(texts[chunk])) for chunk in chunks
        )

    return predict(sanitized_text())


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _counts_to_weights(counts: np.ndarray) -> np.ndarray:
    return np.rint(_WEIGHT_STEPS * np.sqrt(counts))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
