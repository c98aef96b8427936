"""Matching URL rules take precedence, and templates generalise from labels. Sites are fictional."""

import itertools
import re
import string

import pytest
from pyspark.sql.functions import col

from gridfence.llm.queries import url_verdicts
from gridfence.llm.url_filter import Rule, classify_urls, learn_templates
from gridfence.session import overridden
from tests.llm.corpus import make_dataframe, sort_records, stored
from tests.tables import LARGE_DATA_SETTINGS, rows

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
SLUGS = ["".join(letters) for letters in itertools.permutations("wxyz")]
LABELLED_URLS = [
    *[(f"http://a.test/tag/{slug}", True) for slug in SLUGS],
    *[(f"http://a.test/search/{slug}/", True) for slug in SLUGS[:6]],
    *[(f"http://a.test/news/{n}.html", n == 0) for n in range(60)],
    *[(f"http://a.test/news/print-{n}", True) for n in range(30)],
    *[(f"http://a.test/u/{n:08x}-aaaa-bbbb-cccc", None) for n in range(9)],
    *[(f"http://b.test/tag/{slug}", False) for slug in SLUGS * 8],
    ("http://c.test/once", True),
]


def match_reference_rule(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    labels = host.split(".")
    addresses = [".".join(labels[n:]) + path for n in range(len(labels))]
    matching_rules = [
        rule for rule in RULES if any(address.startswith(rule) for address in addresses)
    ]
    return host, path, max(matching_rules, key=len, default=None)


@pytest.fixture(scope="module")
def tree(spark):
    with overridden(spark, LARGE_DATA_SETTINGS):
        return learn_templates(
            spark.createDataFrame(LABELLED_URLS, ["url", "bad"]), col("bad")
        )


def test_url_verdicts_applies_rules_and_allows_ordinary_templates(spark, corpus_dir):
    rule_matches = [
        (page_id, *match_reference_rule(url))
        for page_id, url in stored(corpus_dir, "pages")
    ]
    expected = [(*row, RULES.get(row[-1], "allow")) for row in rule_matches]
    result = url_verdicts(spark, corpus_dir)
    assert rows(result, "page_id", "host", "path", "rule", "verdict") == sort_records(
        expected
    )


def test_templates_classify_unseen_urls(spark, tree):
    expected = [
        ("http://a.test/news/777.html", "/news/{n}.html", "allow"),
        ("http://a.test/news/print-777", "/news/print-{n}", "block"),
        ("http://a.test/search/unheard-of", "/{search+1}/*", "block"),
        ("http://a.test/tag/new/and/deeper", "/{search+1}/*", "block"),
        ("http://a.test/u/0123abcd-0123-4567-89ab", "/u/{id}", "allow"),
        ("http://a.test/unknown", "", "allow"),
        ("http://b.test/tag/new", "/tag", "allow"),
        ("http://c.test/once", "/*", "allow"),
        ("http://d.test/tag/new", "", "allow"),
    ]
    pages = make_dataframe(spark, [(1, url) for url, _, _ in expected], "pages")
    assert rows(classify_urls(pages, tree), "url", "template", "verdict") == expected


def test_purity_is_smoothed_from_corpus_prior_to_leaf(spark, tree):
    prior = (62 + 1) / (313 + 2)
    host_purity = (1 + 5 * prior) / 6
    classified_df = classify_urls(
        make_dataframe(spark, [(1, "http://c.test/once")], "pages"), tree
    )
    assert rows(classified_df, "purity", "segment") == [
        (pytest.approx((1 + 5 * host_purity) / 6), "junk")
    ]


def test_rules_override_templates_and_first_rule_wins_length_ties(spark, tree):
    rules = [Rule("allow", "a.test", "/t"), Rule("block", "test", "/tag")]
    pages = make_dataframe(
        spark, [(1, "http://a.test/tag/x"), (2, "http://b.test/tag/x")], "pages"
    )
    classified_df = classify_urls(pages, tree, rules)
    assert rows(classified_df, "rule", "verdict") == [
        ("a.test/t", "allow"),
        ("test/tag", "block"),
    ]
