"""Fixtures for the sample, edge-case and empty corpus directories."""

import math

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_corpus

EDGE_CASE_LABELS = [
    (1, 1, 0),
    (1, 1, None),
    (3, 1, 0),
    (5, 1, 0),
    (6, 1, 1),
    (10, 0, 0),
    (None, 1, 0),
]
EDGE_CASE_LABELS += [(7, 1, 0), (12, None, None), (99, 0, None)]
EDGE_CASE_PAGES = [
    (1, "https://Shop.EXAMPLE.net/en/1?x=/de/#top"),
    (1, "https://Shop.EXAMPLE.net/en/1?x=/de/#top"),
    (2, "http://example.net/EN/10.html"),
    (3, "http://badexample.net/en/"),
    (4, "http://example.net"),
    (5, "http://example.net:8080/fr/"),
    (6, "http://internet/"),
    (7, "x://ÄB.org/fr/a\nb://example.com/de/"),
    (8, "http://example.com/de"),
    (9, "http://a.example.com/de/" + "9/" * 20_000),
    (10, "example.net/en/"),
    (11, "http://net?q=/"),
    (12, ""),
    (13, None),
    (None, "://net/"),
]
EDGE_CASE_EMBEDDINGS = [(n, [1.0, 2.0]) for n in range(-25, 5)] + [
    (20, [0.0, 0.0]),
    (40, None),
    (60, [1.0, None]),
    (80, [math.nan, 1.0]),
    (100, [1.0, -math.inf]),
    (120, []),
    (140, [-3e38, 1e-38]),
    (160, [1.0, 0.0, 0.0]),
    (161, [-5.0, 0.0, 1.0]),
    (161, [-5.0, 0.0, 1.0]),
    (None, [9.0, 9.0]),
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    tables = {
        "labels": EDGE_CASE_LABELS,
        "pages": EDGE_CASE_PAGES,
        "embeddings": EDGE_CASE_EMBEDDINGS,
    }
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), documents=EDGE_CASE_DOCUMENTS, **tables
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["medium_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
