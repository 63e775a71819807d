"""Test that the Jaccard similarity join produces the same groups as an all-pairs comparison for any size cutoff."""

import random
from itertools import combinations

import pytest

from mentionmesh.llm import jaccard, queries
from tests import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    lower,
    generate_text,
    stored,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, rows


def brute_force_duplicate_groups(docs, width, threshold_percent):
    shingle_sets = []
    for _, text in docs:
        tokens = words(lower(text))
        shingle_sets.append(
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    edges = [
        (a, b, 1)
        for a, b in combinations(range(len(docs)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    components = brute_force.connected_components(
        brute_force.build_adjacency(edges, range(len(docs)))
    )
    doc_components = [
        (doc_id, components[i])
        for i, (doc_id, _) in enumerate(docs)
        if doc_id is not None
    ]
    min_doc_ids = {
        component: doc_id for doc_id, component in sorted(doc_components, reverse=True)
    }
    return [
        (doc_id, len(shingle_sets[i]), min_doc_ids.get(components[i]))
        for i, (doc_id, _) in enumerate(docs)
    ]


def generate_near_duplicates(seed):
    """Repeatedly edit and truncate texts of varying length, so that many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for size in (1, 3, 5, 8, 13, 24, 40, 70, 120, 300):
        variants = [words(generate_text((seed, size), size))]
        for _ in range(25):
            variant = list(rng.choice(variants))
            position = rng.randrange(len(variant))
            variant[position : position + rng.randint(0, 2)] = [
                f"edit{rng.randrange(3)}"
            ]
            variants.append(variant[rng.randint(0, len(variant) // 10) :])
        texts += map(" ".join, rng.sample(variants, 20))
    rng.shuffle(texts)
    return texts


def test_job_matches_brute_force(spark, corpus_dir):
    expected = brute_force_duplicate_groups(
        stored(corpus_dir, "documents", "doc_id", "text"), 4, 85
    )
    assert_rows(queries.jaccard_components(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("width", "percent", "boundary"), [(5, 80, 0), (2, 85, 22), (1, 50, 10**6)]
)
def test_groups_match_brute_force_across_size_cutoffs(
    spark, monkeypatch, width, percent, boundary
):
    monkeypatch.setattr(jaccard, "TILE_SIZE", 3)
    monkeypatch.setattr(jaccard, "LEADER_PASSES", 2 if boundary == 22 else 1)
    monkeypatch.setattr(jaccard, "OPEN_PAIRS_PER_POSTING", 0)
    texts = generate_near_duplicates(width)
    result_df = jaccard.near_duplicate_groups(
        documents(spark, texts).repartition(4), width, percent / 100, boundary
    )
    expected = brute_force_duplicate_groups(list(enumerate(texts)), width, percent)
    assert_rows(result_df.select("doc_id", "n_shingles", "component_id"), expected)


def test_similarity_threshold_is_inclusive(spark):
    sizes = [("a", 20), ("a", 17), ("b", 20), ("b", 16)]
    docs_df = documents(
        spark, [" ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in sizes]
    )
    result_df = jaccard.near_duplicate_groups(
        with_conflicting_columns(docs_df), width=1, threshold=0.85
    )
    assert rows(result_df.select("component_id", "is_first")) == [
        (0, False),
        (0, True),
        (2, True),
        (3, True),
    ]
    assert_conflicting_columns_preserved(result_df)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    tokens = words(generate_text(0, 150))
    candidate_counts = []
    original_verify = jaccard._verified
    near_duplicates = [
        " ".join([*tokens[: n % 150], f"edit{n}", *tokens[n % 150 + 1 :]])
        for n in range(1500)
    ]

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(
            candidates_df.select("id", "other.id").distinct().count()
        )
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    assert rows(
        jaccard.near_duplicate_groups(documents(spark, near_duplicates))
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(candidate_counts) < 10 * len(near_duplicates)


def test_size_cutoff_adapts_to_estimated_cost(spark):
    def compute_cutoff(num_candidates):
        sizes_df = spark.sql("SELECT explode(array(20L, 200L, 2000L)) AS size")
        prefix_expr = f"array_repeat(struct({num_candidates}L AS strangers), int(size / 5)) AS prefix"
        return jaccard.choose_size_cutoff(sizes_df.selectExpr("size", prefix_expr))

    assert [
        compute_cutoff(num_candidates) for num_candidates in (1, 500, 10_000, 100_000)
    ] == [0, 20, 200, 2000]
