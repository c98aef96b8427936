"""Tests for trigram profile vectors and language identification on held-out documents."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridfence.llm.language_id import (
    TrigramVectorizer,
    identify_languages,
    filter_by_language,
    learn_languages,
)
from gridfence.llm.queries import predicted_languages
from tests.llm.corpus import (
    make_dataframe,
    sort_records,
    generate_text,
    stored,
    write_corpus,
)
from tests.tables import rows

EXAMPLES = [
    (n, generate_text(n, lang=lang), lang) for n, lang in enumerate(["en", "de"] * 10)
]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark):
    return learn_languages(make_dataframe(spark, EXAMPLES))


def test_predicts_trained_language_unless_document_has_no_letters(spark, corpus_dir):
    documents = stored(corpus_dir)
    predictions = rows(predicted_languages(spark, corpus_dir))
    assert sort_records(
        (doc_id, held_out, lang != "und") for doc_id, held_out, lang, _ in predictions
    ) == sort_records(
        (doc_id, is_held_out(doc_id), any(map(str.isalpha, text or "")))
        for doc_id, text, _ in documents
    )
    trained_languages = {
        lang for doc_id, _, lang in documents if lang and not is_held_out(doc_id)
    }
    for _, _, lang, score in predictions:
        assert (lang in trained_languages and 0 <= score <= 1) or (lang, score) == (
            "und",
            0,
        )


def test_held_out_accuracy_exceeds_threshold(spark, medium_dir):
    labels = {doc_id: lang for doc_id, _, lang in stored(medium_dir)}
    predictions = rows(
        predicted_languages(spark, medium_dir).filter("held_out"), "doc_id", "lang_pred"
    )
    assert np.mean([labels[doc_id] == lang for doc_id, lang in predictions]) > 0.97


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path_factory):
    mislabeled = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in EXAMPLES
    ]
    corpus_dirs = [
        write_corpus(tmp_path_factory.mktemp("c"), documents=docs)
        for docs in (EXAMPLES, mislabeled)
    ]
    expected, actual = (rows(predicted_languages(spark, path)) for path in corpus_dirs)
    assert mislabeled != EXAMPLES and expected == actual


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    def encode_letter(letter, shift):
        data = hashlib.shake_128(b"%d" % (ord(letter) if letter != " " else 0)).digest(
            8
        )
        return np.roll(
            1 - 2 * np.unpackbits(np.frombuffer(data, np.uint8)).astype(int), 8 * shift
        )

    def build_profile(*trigrams):
        return sum(
            round(4 * count**0.5)
            * encode_letter(a, 2)
            * encode_letter(b, 1)
            * encode_letter(c, 0)
            for (a, b, c), count in Counter(trigrams).items()
        )

    profiles = TrigramVectorizer(64).profiles(pa.array(["Äb, äB!", "", "c", "42"]))
    expected = [
        build_profile(" äb", "äb ", " äb", "äb "),
        np.zeros(64),
        build_profile(" c "),
        np.zeros(64),
    ]
    assert np.array_equal(profiles, expected)


def test_model_is_independent_of_partitioning(spark, model):
    retrained = learn_languages(
        make_dataframe(spark, EXAMPLES + [(99, "1 2", "xx")]).repartition(5)
    )
    assert retrained.languages == ["de", "en"] and np.array_equal(
        retrained.prototypes, model.prototypes
    )


def test_prototype_ties_resolve_to_first_language(spark):
    same_text_df = make_dataframe(
        spark, [(1, generate_text(1), "nn"), (2, generate_text(1), "nb")]
    )
    predictions_df = identify_languages(same_text_df, learn_languages(same_text_df))
    assert (
        rows(predictions_df, "lang_pred", "score", "rank") == [("nb", 1.0, "junk")] * 2
    )


def test_filter_drops_unknown_scripts_and_excluded_languages(spark, model):
    texts = [
        generate_text(50),
        generate_text(51, lang="de"),
        generate_text(52, lang="ru"),
        "404",
        None,
    ]
    documents_df = make_dataframe(spark, list(enumerate(texts)))
    filtered_df = filter_by_language(documents_df, model, min_score=0.1)
    assert filtered_df.columns == documents_df.columns and rows(
        filtered_df, "doc_id"
    ) == [(0,), (1,)]
    assert rows(filter_by_language(documents_df, model, ["de"], 0.1), "doc_id") == [
        (1,)
    ]
