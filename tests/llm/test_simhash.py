"""Test SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    fingerprint_of,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.helpers import make_df, rows, sorted_rows
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    generate_prose,
    read_sample_rows,
    split_words,
)


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def test_sample_matches_brute_force(spark, sample_dir):
    fingerprints = {
        d["doc_id"]: reference_simhash(d["text"])
        for d in read_sample_rows(sample_dir, "documents")
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    groups = reference_connected_components(fingerprints, edges)
    expected = sorted((i, f"{fingerprints[i]:016x}", groups[i]) for i in fingerprints)
    assert sorted_rows(queries.near_duplicates(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "ÉA b",
        "a\x0bb\xa0c\x1cd e f",
        "a b c " * 5,
        generate_prose(1, 70_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference_on_edge_cases(text):
    assert fingerprint_of(text.encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    "max_distance, n_segments, crowded",
    [(2, 2, 1000), (2, 2, 3), (3, 2, 3), (1, 3, 2), (5, 3, 1000), (0, 2, 3)],
)
def test_connected_components_match_brute_force(
    spark, max_distance, n_segments, crowded
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 25)):
            for bit in rng.sample(
                [0, 1, 20, 21, 31, 32, 42, 43, 62, 63], rng.randint(1, 6)
            ):
                value ^= 1 << bit
            fingerprints.add(value - 2**63)
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = rows(
        link_fingerprints(
            fingerprints_df, SimHashConfig(3, max_distance, n_segments, crowded)
        )
    )
    similar_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if distance(a, b) <= max_distance
    ]
    assert set(edges) <= set(similar_pairs)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, similar_pairs)


def test_handles_nulls_duplicate_ids_and_large_groups(either):
    text = generate_prose(1, 3_000)
    input_rows = [
        (1, None),
        (2, " "),
        (3, "alone"),
        (3, "alone"),
        (3, "apart"),
        (None, "ALONE"),
    ]
    input_rows += [(i, text + " more" * (i % 4)) for i in range(10, 90)]
    docs_df = with_conflicting_columns(
        make_df(either, input_rows, "doc_id long, text string")
    )
    groups = sorted_rows(find_near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert groups == [
        (None, 3),
        (1, 1),
        (2, 1),
        *[(3, 3)] * 3,
        *((i, 10) for i in range(10, 90)),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df, "doc_id", "key") == [
        (i, "extra") for i in (1, 3, 3, 10)
    ]


def test_empty_corpus(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
