"""Tests for SimHash fingerprints, near-duplicate detection and story clustering."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mentionmesh.functions.fingerprints import shingle_hashes, simhash, weighted_simhash
from mentionmesh.operators import duplicates, stories
from tests import brute_force
from tests.support import assert_rows, make_df

FINGERPRINT_CASES = [
    (None, None, None, None),
    ("", [0], 0, 0),
    (" ", [], 0, 0),
    ("a", [97], 97, 97),
    ("a\t\nb ", [94307], 94307, 94307),
    (" a b", [1089, 94307], 65, 1089),
    ("a b c", [94307, 95269], 94241, 94307),
    ("a b c d", [94307, 95269, 96231], 95335, 95335),
    (
        "the quick brown fox",
        [2119967102, -1290152637, -981791003],
        -145160857,
        -145160857,
    ),
    ("\U0001f600", [1772899], 1772899, 1772899),
    ("a\xa0b", [98275], 98275, 98275),
]


def articles(spark, texts):
    return make_df(spark, list(enumerate(texts)), "doc_id BIGINT, text STRING")


def compute_fingerprints(spark, texts):
    columns = (
        function("text").alias(function.__name__)
        for function in (shingle_hashes, simhash, weighted_simhash)
    )
    return articles(spark, texts).select("text", *columns)


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate three synthetic stories and variants with random word substitutions, skewed heavily toward one story."""
    rng = random.Random(seed)
    texts = []
    for num_variants in (150, 12, 1):
        versions = [[f"w{rng.randrange(10**6)}" for _ in range(120)]]
        for _ in range(num_variants):
            words = list(rng.choice([versions[0], versions[-1]]))
            for _ in range(rng.choice([0, 1, 1, 2, 9])):
                words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
            versions.append(words)
        texts += map(" ".join, versions)
    return texts


def test_fingerprints_match_known_values(spark):
    assert_rows(
        compute_fingerprints(spark, [row[0] for row in FINGERPRINT_CASES]),
        FINGERPRINT_CASES,
    )


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text(" \t\n\x0b\x0c\r\x00\x1c\x85\xa0 ab￿\U0001f600", max_size=60),
        min_size=20,
    )
)
def test_fingerprints_match_reference_implementation(spark, texts):
    expected = [
        (
            t,
            brute_force.shingle_hashes(t),
            brute_force.simhash(t),
            brute_force.simhash(t, True),
        )
        for t in texts
    ]
    assert_rows(compute_fingerprints(spark, texts), expected)


@pytest.mark.parametrize("count", [0, 10**5, 10**7, 2**32])
@pytest.mark.parametrize("max_distance", [0, 1, 3])
def test_block_masks_have_no_false_negatives(count, max_distance):
    masks = duplicates.block_masks(count, max_distance)
    for bits in combinations(range(32), max_distance):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_blocking_key_length_grows_with_fingerprint_count():
    key_bits = [
        min(mask.bit_count() for mask in duplicates.block_masks(count, 3))
        for count in (10**3, 10**7, 10**9)
    ]
    assert key_bits == sorted(set(key_bits))


def test_pairs_are_complete_when_groups_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "TILE_SIZE", 4)
    texts = generate_near_duplicates(1)
    fingerprints = list(map(brute_force.simhash, texts))
    pairs = [
        (a, b, brute_force.hamming_distance(fingerprints[a], fingerprints[b]))
        for a, b in combinations(range(len(texts)), 2)
    ]
    assert_rows(
        duplicates.near_duplicate_pairs(articles(spark, texts)),
        [pair for pair in pairs if pair[2] <= 3],
    )


def test_pivot_pruning_skips_most_comparisons_and_keeps_clusters_exact(
    spark, monkeypatch
):
    texts = generate_near_duplicates(2) + [
        "x y " * 50,
        "x y " * 50 + "same fingerprint but other shingles",
    ]
    fingerprints = list(map(brute_force.simhash, texts))
    shingles = [set(brute_force.shingle_hashes(text)) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    candidates = [
        (a, b)
        for a, b in pairs
        if brute_force.hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    duplicate_edges = [
        (a, b, 1)
        for a, b in candidates
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    story_by_doc = brute_force.connected_components(
        brute_force.build_adjacency(duplicate_edges, range(len(texts)))
    )
    sizes = Counter(story_by_doc.values())

    comparison_counts = []
    original_join = stories._join_copies
    monkeypatch.setattr(stories, "OPEN_PAIRS_PER_VARIANT", 1)
    monkeypatch.setattr(
        stories,
        "_join_copies",
        lambda *args: comparison_counts.append(args[1].count()) or original_join(*args),
    )

    result_df = stories.cluster_stories(articles(spark, texts))
    assert_rows(
        result_df,
        [
            (doc_id, story_id, sizes[story_id])
            for doc_id, story_id in story_by_doc.items()
        ],
    )
    assert len(comparison_counts) > 1 and sum(comparison_counts) < len(candidates) / 3
