"""Tests that the sharded model matches a reference and its thresholds drop low-quality text."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import udf

from gridfence.llm.kneser_ney import (
    WEIGHT_UNIT,
    NgramModel,
    estimate_discounts,
    train_model,
)
from gridfence.llm.perplexity import flag_by_quantile, score_documents
from gridfence.llm.queries import quality_by_perplexity
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_dataframe,
    sort_records,
    generate_text,
    stored,
    write_corpus,
)
from tests.tables import rows
from tests.work_done import work_done

START, END = object(), object()


def tokens(text):
    return [START, *(text or "").replace("İ", "i").lower().encode().split(), END]


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order, min_count):
        self.order = order
        counts = Counter(
            tuple(words[end - size : end])
            for words in map(tokens, texts)
            for end in range(2, len(words) + 1)
            for size in range(1, min(order, end) + 1)
        )
        continuation_counts = Counter(ngram[1:] for ngram in counts)
        adjusted_counts = {
            ngram: (
                count
                if len(ngram) == order or ngram[0] is START
                else continuation_counts[ngram]
            )
            for ngram, count in counts.items()
        }
        counts_of_counts = Counter(
            (len(ngram), count) for ngram, count in adjusted_counts.items()
        )
        discounts = {
            n: estimate_discounts([counts_of_counts[n, k] for k in (1, 2, 3, 4)])
            for n in range(1, order + 1)
        }
        self.uniform = 1 / (len({ngram[-1] for ngram in counts} - {END}) + 2)
        self.kept = {}
        self.total = Counter()
        self.spare = defaultdict(float)
        for ngram, count in adjusted_counts.items():
            if len(ngram) == 1 or counts[ngram] >= min_count:
                self.kept[ngram] = count - discounts[len(ngram)][min(count, 3) - 1]
            self.total[ngram[:-1]] += count
            self.spare[ngram[:-1]] += count - self.kept.get(ngram, 0)

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else self.uniform
        )
        total = self.total[ngram[:-1]]
        backoff_mass = self.spare[ngram[:-1]]
        return (
            (self.kept.get(ngram, 0) + backoff_mass * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def perplexity(self, text):
        words = tokens(text)
        ngrams = [
            tuple(words[max(0, end - self.order) : end])
            for end in range(2, len(words) + 1)
        ]
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def assert_scores_match_reference(scores_df, reference_model, documents):
    expected = sort_records(
        (doc_id, lang, len(tokens(text)) - 1, reference_model.perplexity(text))
        for doc_id, text, lang in documents
    )
    actual = rows(scores_df, "doc_id", "lang", "tokens", "perplexity")
    assert actual == [(*row[:3], pytest.approx(row[3], rel=1e-6)) for row in expected]


def test_query_matches_reference_and_drops_low_quality_documents(spark, corpus_dir):
    documents = stored(corpus_dir)
    labels = stored(corpus_dir, "labels")
    training_ids = {
        doc_id for doc_id, quality, toxic in labels if quality and not toxic
    } - {None}
    reference_model = ReferenceKneserNeyModel(
        [text for doc_id, text, _ in documents if doc_id in training_ids], 3, 1
    )
    result_df = quality_by_perplexity(spark, corpus_dir)
    assert_scores_match_reference(result_df, reference_model, documents)
    if len(documents) >= 1000:
        dropped_ids = {
            doc_id for (doc_id,) in rows(result_df.filter("NOT keep"), "doc_id")
        }
        unseen_high_quality_ids = {
            doc_id for doc_id, quality, toxic in labels if quality and toxic
        }
        low_quality_ids = {doc_id for doc_id, quality, _ in labels if not quality}
        assert len(dropped_ids & unseen_high_quality_ids) <= 0.05 * len(
            unseen_high_quality_ids
        )
        assert len(dropped_ids & low_quality_ids) >= 0.5 * len(low_quality_ids)


def test_query_learns_from_singleton_ngrams(spark, tmp_path):
    documents = [(1, "one two three", "en"), (2, "three two one", "en")]
    data_dir = write_corpus(tmp_path, documents=documents, labels=[(1, 1, 0)])
    perplexity = dict(
        rows(quality_by_perplexity(spark, data_dir), "doc_id", "perplexity")
    )
    assert perplexity[1] < perplexity[2] / 2


@pytest.mark.usefixtures("as_if_large")
def test_unpruned_sharded_model_matches_reference(spark, folder):
    training_docs = [(n, generate_text(n % 25, 200), "en") for n in range(30)] + [
        (30, None, None)
    ]
    model = train_model(
        make_dataframe(spark, training_docs), folder, order=4, min_count=1
    )
    documents_df = make_dataframe(spark, EDGE_CASE_DOCUMENTS).repartition(3)
    scores_df = score_documents(
        documents_df, model, 2, broadcast_ngrams=0, ngrams_per_shard=2000
    )
    assert_scores_match_reference(
        scores_df,
        ReferenceKneserNeyModel([text for _, text, _ in training_docs], 4, 1),
        EDGE_CASE_DOCUMENTS,
    )
    assert rows(scores_df) == rows(score_documents(documents_df, model, waves=1))


@pytest.mark.parametrize(
    ("order", "min_count", "max_words"), [(3, 2, 20), (5, 1, 2_000_000)]
)
def test_words_without_broadcast_id_keep_their_counts(
    spark, folder, order, min_count, max_words
):
    # More distinct words than a 5-gram's 12-bit word IDs can represent.
    rare_words_text = " ".join(f"w{n}" for n in range(4200))
    texts = [generate_text(n % 8, 200) for n in range(10)] + [
        rare_words_text,
        "alone",
        "w7 w8 w9",
        None,
    ]
    model = train_model(
        make_dataframe(spark, list(enumerate(texts))),
        folder,
        order,
        min_count,
        max_words,
    )
    eval_texts = [
        *texts,
        generate_text(99, 200),
        "w1",
        "unseen",
        "w3 w2 unseen w4 w5 w6",
    ]
    documents = [(n, text, "en") for n, text in enumerate(eval_texts)]
    scores_df = score_documents(
        make_dataframe(spark, documents), model, waves=1, broadcast_ngrams=300
    )
    assert_scores_match_reference(
        scores_df, ReferenceKneserNeyModel(texts, order, min_count), documents
    )


def test_unpruned_model_has_bounded_disk_usage_per_word(spark, folder):
    texts = [generate_text(n, 2000) for n in range(150)]
    num_words = 2000 * 150
    documents = [(n, text, "en") for n, text in enumerate(texts)]
    with work_done(spark) as training_metrics:
        model = train_model(
            make_dataframe(spark, documents).coalesce(2), folder, min_count=1
        )
    with work_done(spark) as scoring_metrics:
        scores_df = score_documents(make_dataframe(spark, documents).coalesce(2), model)
    assert sum(size for _, size, _ in folder.files()) < 7 * num_words
    assert training_metrics.bytes_written < 30 * num_words
    assert scoring_metrics.bytes_written < 20 * num_words
    assert_scores_match_reference(
        scores_df, ReferenceKneserNeyModel(texts, 3, 1), documents
    )


@pytest.mark.parametrize(("order", "min_count"), [(2, 1), (4, 3)])
def test_bigram_with_many_predecessors_is_counted_across_shards(
    spark, folder, order, min_count
):
    texts = [f"w{n} of the v{n % 7} of the" for n in range(700)] + ["of the"] * 3
    train_model(make_dataframe(spark, list(enumerate(texts))), folder, order, min_count)
    eval_texts = [
        *texts[::50],
        "unseen of the v1",
        "the of",
        "of",
        "w699 of the unseen",
    ]
    documents = [(n, text, "en") for n, text in enumerate(eval_texts)]
    scores_df = score_documents(
        make_dataframe(spark, documents), NgramModel(folder), 2, broadcast_ngrams=5
    )
    assert_scores_match_reference(
        scores_df, ReferenceKneserNeyModel(texts, order, min_count), documents
    )


def test_weights_sum_to_log_probability_of_single_training_text(spark, folder):
    weights = rows(
        train_model(
            make_dataframe(spark, [(1, "a b c")]), folder, min_count=1
        ).weights()
    )
    # The empty n-gram applies to each of the four tokens; every other n-gram occurs once.
    log_prob = (
        sum(weight * (1 if ngram else 4) for ngram, _, weight in weights) * WEIGHT_UNIT
    )
    assert math.exp(-log_prob / 4) == pytest.approx(
        ReferenceKneserNeyModel(["a b c"], 3, 1).perplexity("a b c")
    )


def test_rejects_documents_that_change_between_scoring_passes(spark, folder):
    model = train_model(make_dataframe(spark, [(1, "a b c")]), folder)
    random_text_udf = udf(
        lambda: str(random.SystemRandom().random())
    ).asNondeterministic()
    with pytest.raises(Exception, match="the documents changed"):
        score_documents(
            make_dataframe(spark, [(1, "a", "en")]).withColumn(
                "text", random_text_udf()
            ),
            model,
            2,
        )


def test_probabilities_of_words_with_and_without_ids_sum_to_one(spark, folder):
    model = train_model(
        make_dataframe(spark, [(1, "a a a b b c d e")]), folder, order=1, max_words=2
    )
    eval_df = make_dataframe(
        spark, list(enumerate(["", "a", "b", "c", "d", "e", "unseen"]))
    )
    scores = rows(
        score_documents(eval_df, model, waves=1), "doc_id", "tokens", "perplexity"
    )
    end_prob, *joint_probs = (perplexity**-count for _, count, perplexity in scores)
    assert end_prob + sum(joint_probs) / end_prob == pytest.approx(1)


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts([100, 50, 30, 15]) == pytest.approx((0.5, 1.1, 2.0))
    assert (
        estimate_discounts([100, 0, 0, 0])
        == estimate_discounts([100, 1, 900, 1])
        == (0.5, 1.0, 1.5)
    )


def test_thresholds_are_per_language_and_keep_ties(spark):
    perplexities_by_lang = {"en": [1, 2, 3, 4], "de": [10, 20, 20, 40], None: [5, 6]}
    records = [
        (lang, 9, float(p))
        for lang, perplexities in perplexities_by_lang.items()
        for p in perplexities
    ]
    scores_df = spark.createDataFrame(
        [*records, ("en", 1, 0.5), ("fr", 1, 0.5)],
        "lang string, tokens bigint, perplexity double",
    )
    flagged_df = flag_by_quantile(
        scores_df.selectExpr("*", "'junk' AS keep"), keep_share=0.5
    )
    assert flagged_df.count() == 12
    assert rows(flagged_df.filter("keep"), "perplexity") == [
        (1,),
        (2,),
        (5,),
        (10,),
        (20,),
        (20,),
    ]
