"""Tests for regex-based PII spans and for bootstrapping new identifiers from seeds.

All addresses, numbers and handles in this module are synthetic.
"""

import hashlib
import random
import re
import string
from collections import defaultdict

import pytest

from gridfence.llm.pii import (
    BootstrapSettings,
    find_personal_data,
    redact_personal_data,
)
from gridfence.llm.pii_patterns import count_plain_uses
from gridfence.llm.queries import detect_pii_spans
from tests.llm.corpus import make_dataframe, sort_records, generate_text, stored
from tests.tables import rows
from tests.work_done import work_done


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "@", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        ".",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", "", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}

PHONE_TEXTS = [f"Ring me on +44 20 7946 000{n} today." for n in range(6)]
LOCAL_NUMBER_TEXTS = [f"Ring me on 020 7946 01{n:02d} or text {n}x." for n in range(6)]


def find_reference_spans(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, required_substring, is_valid)) in enumerate(
            PII_RULES.items()
        )
        if required_substring in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for _, _, span in sorted(spans)]


def encode_as_letters(*numbers):
    return "x".join(map(str, numbers)).translate(
        str.maketrans("0123456789", "abcdefghij")
    )


def discover_identifiers(spark, texts, **options):
    spans_df = find_personal_data(
        make_dataframe(spark, list(enumerate(texts))), **options
    )
    return {
        texts[row.doc_id][span.start : span.end]
        for row in spans_df.collect()
        for span in row.spans
        if span.kind == "identifier"
    }


def test_query_matches_reference_regexes(spark, corpus_dir):
    expected = []
    for doc_id, text, _ in stored(corpus_dir):
        spans = find_reference_spans(text)
        counts = [sum(span.startswith(kind) for span in spans) for kind in PII_RULES]
        serialized = ",".join(spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    base_span_rows = [
        (
            *row,
            ",".join(
                span for span in spans.split(",") if not span.startswith("identifier")
            ),
        )
        for *row, spans in rows(detect_pii_spans(spark, corpus_dir))
    ]
    assert base_span_rows == sort_records(expected)


def test_base_spans_match_reference_on_fuzzed_near_misses(spark):
    fragments = [
        *"a@.+- ()0é😀\n",
        "1",
        "255",
        "256",
        "007",
        "1.2.3",
        "b.c",
        "4111 1111 1111 1111",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(3000)]
    texts += [
        "a@b.c+d@e.f",
        "0" * 12 + ".1.1.1",
        "x@" + "a." * 20_000 + "b",
        "1.1.1.1 " * 20_000,
    ]
    spans_df = find_personal_data(
        make_dataframe(spark, list(enumerate(texts)), clashing=False)
    )
    for row in spans_df.select("doc_id", "base_spans").collect():
        assert [
            f"{s.kind}:{s.start}:{s.end}" for s in row.base_spans
        ] == find_reference_spans(texts[row[0]])


@pytest.mark.usefixtures("as_if_large")
def test_additional_bootstrap_rounds_discover_more_identifiers(spark):
    pager_texts = [f"Pager: 020 7946 01{n:02d}" for n in range(6)]
    unrelated_texts = [
        "Order 55-1234-77 has shipped.",
        "Ring me on 2025-03-03 or later.",
    ]
    texts = (
        PHONE_TEXTS
        + [text.replace("000", "009") for text in PHONE_TEXTS]
        + LOCAL_NUMBER_TEXTS
        + pager_texts
    )
    texts += ["Pager: jo_4471", *unrelated_texts]
    local_numbers = {f"020 7946 01{n:02d}" for n in range(6)}
    assert (
        discover_identifiers(spark, texts, bootstrap=BootstrapSettings(rounds=1))
        == local_numbers
    )
    assert discover_identifiers(spark, texts) == local_numbers | {"jo_4471"}


def test_duplicate_seeds_and_ambiguous_contexts_yield_no_patterns(spark):
    duplicate_texts = ["Mail to jo@example.org now."] * 50 + [
        "Mail to depot-4471 first."
    ]
    ambiguous_texts = [f"See the 10.0.0.{n}" for n in range(5)] + [
        f"See the part-{n}00" for n in range(40)
    ]
    assert discover_identifiers(spark, duplicate_texts + ambiguous_texts) == set()


@pytest.mark.parametrize("scale", [1, 10])
def test_rejects_common_word_pattern_despite_many_seeds(spark, scale):
    incidental_texts = [
        f"{generate_text(n, 1)}The 10.0.0.{n}" for n in range(6 * scale)
    ]
    incidental_texts.append("Fit the part-4471")
    texts_with_100_uses = [
        "".join(
            f"The cat{encode_as_letters(n, k)} saw the\tdog{encode_as_letters(n, k)}. "
            for k in range(50)
        )
        for n in range(len(incidental_texts))
    ]
    texts_at_threshold = [
        *incidental_texts,
        *texts_with_100_uses,
        *PHONE_TEXTS,
        LOCAL_NUMBER_TEXTS[0],
    ]
    assert discover_identifiers(spark, texts_at_threshold) == {
        "part-4471",
        "020 7946 0100",
    }
    assert discover_identifiers(spark, [*texts_at_threshold, "The end"]) == {
        "020 7946 0100"
    }


def test_duplicate_mentions_do_not_count_as_plain_uses(spark):
    texts = [f"Mail to jo{n}@example.org" for n in range(5)] + ["Mail to jo_4471"]
    assert discover_identifiers(spark, texts + texts[:1] * 1000) == {"jo_4471"}


def test_duplicates_and_boilerplate_do_not_disqualify_pattern(spark):
    duplicate_texts = ["Ring me on Monday."] * 1201
    boilerplate_texts = [
        f"Dear {encode_as_letters(n)}. Ring me on Friday. Yours, {encode_as_letters(n)}"
        for n in range(1201)
    ]
    local_numbers = {f"020 7946 01{n:02d}" for n in range(6)}
    assert (
        discover_identifiers(
            spark,
            PHONE_TEXTS + LOCAL_NUMBER_TEXTS + duplicate_texts + boilerplate_texts,
        )
        == local_numbers
    )


@pytest.mark.parametrize("large", [False, True])
def test_plain_use_counts_match_reference(request, spark, large):
    if large:
        request.getfixturevalue("as_if_large")
    texts = [
        generate_text(n, 300, lang) for n, lang in enumerate(["en", "de", "ru"])
    ] * 2
    texts += ["", " - ", "One", "(One,\r\n TWO) three", None]
    expected = defaultdict(set, {"never seen _": set()})
    for text in filter(None, texts):
        parts = re.split(r"([^\W\d_]+)", re.sub(r"\s+", " ", text.lower()))
        for index in range(1, len(parts), 2):
            for before, after in [(2, 0), (4, 0), (0, 2), (2, 2)]:
                if before < index < len(parts) - after:
                    context = [
                        *parts[index - before : index],
                        "_",
                        *parts[index + 1 :][:after],
                    ]
                    expected["".join(context)].add(parts[index])
    patterns_df = spark.createDataFrame(
        [(pattern,) for pattern in expected], "pattern string"
    )
    counts_df = count_plain_uses(
        make_dataframe(spark, list(enumerate(texts))), patterns_df
    )
    assert dict(counts_df.collect()) == {
        pattern: len(words) for pattern, words in expected.items()
    }


@pytest.mark.parametrize("large", [False, True])
def test_plain_use_counts_handle_null_empty_and_duplicate_inputs(request, spark, large):
    if large:
        request.getfixturevalue("as_if_large")
    documents = [(1, "The cat"), (1, "The cat"), (None, "The dog"), (2, None), (3, "")]
    patterns_df = spark.createDataFrame(
        [(None,), ("",), ("the _",), ("the _",)], "pattern string"
    )
    counts_df = count_plain_uses(make_dataframe(spark, documents), patterns_df)
    assert rows(counts_df) == [(None, 0), ("", 0), ("the _", 2), ("the _", 2)]


def test_pattern_text_is_not_shuffled_per_matched_word(spark):
    rng = random.Random(1)
    prefixes = ["".join(rng.choices(string.ascii_lowercase, k=400)) for _ in range(100)]
    texts = [
        " ".join(f"{prefix} {encode_as_letters(n)}" for prefix in prefixes)
        for n in range(100)
    ]
    patterns_df = spark.createDataFrame(
        [(f"{prefix} _",) for prefix in prefixes], "pattern string"
    )
    with work_done(spark) as metrics:
        counts_df = count_plain_uses(
            make_dataframe(spark, list(enumerate(texts))), patterns_df
        )
    assert rows(counts_df, "plain_uses") == [(100,)] * 100
    assert metrics.bytes_written < 2_000_000


def test_rejected_pattern_does_not_shuffle_all_matched_words(spark):
    incidental_texts = [f"The 10.0.0.{n}" for n in range(6)] + ["Fit the part-4471"]
    plain_texts = [
        "".join(f"The cat{encode_as_letters(n, k)}. " for k in range(50))
        for n in range(1000)
    ]
    with work_done(spark) as metrics:
        identifiers = discover_identifiers(
            spark,
            [*incidental_texts, *plain_texts, *PHONE_TEXTS, LOCAL_NUMBER_TEXTS[0]],
        )
    assert identifiers == {"020 7946 0100"}
    assert metrics.shuffled < 15_000


def test_supplied_seeds_are_detected_and_bootstrap_patterns(spark):
    texts = [f"Patient no. PX-10{n}" for n in range(5)]
    seeds_df = spark.createDataFrame([(f"PX-10{n}",) for n in range(4)], "value string")
    assert discover_identifiers(spark, texts, seeds=seeds_df) == {
        f"PX-10{n}" for n in range(5)
    }


def test_redaction_replaces_spans_and_preserves_other_data(spark):
    cases = [
        (1, "😀 jo@example.org\ufeff and 10.0.0.1", "😀 <EMAIL>\ufeff and <IP>"),
        (1, "same id, other text", "same id, other text"),
        (2, "x +1 10.20.30.40 y", "x <PHONE> y"),
        (3, "4111-1111-1111-1111!", "<CARD>!"),
        (3, "4111-1111-1111-1111!", "<CARD>!"),
        (None, "é 1.1.1.1, " * 5000, "é <IP>, " * 5000),
        (4, None, None),
        (5, "Ring me on 020 7946 0999.", "Ring me on <IDENTIFIER>."),
        *[(6, text, "Ring me on <PHONE> today.") for text in PHONE_TEXTS],
    ]
    documents_df = make_dataframe(spark, [case[:2] for case in cases]).selectExpr(
        "*", "-1L AS n_chars"
    )
    redacted_df = redact_personal_data(documents_df, length_column="n_chars")
    assert redacted_df.dtypes == documents_df.dtypes
    assert rows(redacted_df, "doc_id", "text", "n_chars", "spans") == sort_records(
        (doc_id, expected, -1 if expected == original else len(expected), "junk")
        for doc_id, original, expected in cases
    )
