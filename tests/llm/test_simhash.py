"""Golay blocking keys find every near-duplicate pair, and clusters match a brute-force search."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from gridfence.llm.golay import nearby_codewords
from gridfence.llm.hamming_join import find_spanning_edges
from gridfence.llm.queries import near_duplicates
from gridfence.llm.simhash import drop_near_duplicates, fingerprint
from tests.llm.corpus import make_dataframe, sort_records, generate_text, stored
from tests.tables import rows


def compute_reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def map_nodes_to_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_pairs(values, max_distance):
    pairs = itertools.combinations(set(values), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def make_fingerprint_table(spark, values):
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    return signed, spark.createDataFrame(
        [(value,) for value in signed], "fingerprint bigint"
    )


def test_near_duplicates_matches_brute_force(spark, corpus_dir):
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text))
        for doc_id, text, _ in stored(corpus_dir)
    ]
    values = [value for _, value in fingerprints]
    components = map_nodes_to_components(values, find_near_pairs(values, 4))

    def get_component_id(value):
        return min(
            (n for n, v in fingerprints if n is not None and v in components[value]),
            default=None,
        )

    result = near_duplicates(spark, corpus_dir)
    expected = [
        (doc_id, f"{value:016x}", get_component_id(value))
        for doc_id, value in fingerprints
    ]
    assert rows(result, "doc_id", "fingerprint", "component_id") == sort_records(
        expected
    )
    assert result.filter("kept").count() == len(set(components.values()))


def test_fingerprint_counts_shingles_across_multiple_blocks():
    text = "a b c d " * 20_000 + generate_text(1, 30_000)
    assert fingerprint(text.encode()) % 2**64 == compute_reference_fingerprint(text)


def test_words_within_hamming_distance_two_share_a_codeword():
    # The code is linear, so testing one word per syndrome covers all words.
    words = np.arange(2048)
    indices, keys = nearby_codewords(words)
    assert set(np.bincount(indices)) == {1, 6}
    original_keys = indices << 12 | keys
    for first_bit, second_bit in itertools.combinations_with_replacement(range(23), 2):
        indices, keys = nearby_codewords(words ^ (1 << first_bit | 1 << second_bit))
        assert len(set(indices[np.isin(indices << 12 | keys, original_keys)])) == len(
            words
        )


def test_links_any_four_bit_difference_but_not_five(spark):
    rng = random.Random(1)
    boundary_bits = [0, 1, 20, 21, 22, 23, 41, 42, 43, 44, 62, 63]
    flips = [
        *itertools.combinations(boundary_bits, 4),
        *itertools.combinations(boundary_bits, 5),
    ]
    flips += [rng.sample(range(64), rng.randint(1, 5)) for _ in range(4000)]
    pairs = [
        (value := rng.getrandbits(64), value ^ sum(1 << n for n in bits))
        for bits in flips
    ]
    _, fingerprints_df = make_fingerprint_table(
        spark, {value for pair in pairs for value in pair}
    )
    edges = {
        frozenset(value % 2**64 for value in edge)
        for edge in rows(find_spanning_edges(fingerprints_df))
    }
    assert edges == {
        frozenset(pair) for pair, bits in zip(pairs, flips) if len(bits) <= 4
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("distance", "tile_rows"), [(4, 65_536), (4, 16), (2, 16)])
def test_dense_cluster_components_are_exact_for_any_tile_size(
    spark, distance, tile_rows
):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 24)
    cluster = {
        centre ^ sum(1 << n for n in rng.sample(variable_bits, 6)) for _ in range(400)
    }
    values, fingerprints_df = make_fingerprint_table(spark, cluster)
    edges = rows(find_spanning_edges(fingerprints_df, distance, tile_rows))
    assert map_nodes_to_components(values, edges) == map_nodes_to_components(
        values, find_near_pairs(values, distance)
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_one_document_per_cluster(spark):
    cluster = [(n, generate_text(1, 3000) + f"edition {n}") for n in range(10, 40)]
    others = [
        (None, generate_text(1, 3000)),
        (50, generate_text(2)),
        (50, generate_text(2)),
        (None, generate_text(3)),
    ]
    documents = make_dataframe(spark, cluster + others + [(61, None), (60, " ")])
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert rows(deduplicated_df, "doc_id") == [(None,), (10,), (50,), (60,)]


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 4"):
        find_spanning_edges(make_fingerprint_table(spark, [1])[1], max_distance=5)
