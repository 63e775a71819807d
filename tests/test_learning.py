"""Evaluation of the machine learning jobs on held-out data."""

from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pytest
from mentionmesh.operators.segments import segment_people
from tests import brute_force
from tests.support import make_df, rows, read_table_rows


def roc_auc(positives, negatives) -> float:
    sorted_negatives = np.sort(negatives)
    ranks = np.searchsorted(sorted_negatives, positives, "left") + np.searchsorted(
        sorted_negatives, positives, "right"
    )
    return ranks.mean() / 2 / len(sorted_negatives)


def read_pair_counts(data_dir, table):
    return brute_force.pair_counts(row[-1] for row in read_table_rows(data_dir, table))


def count_common_neighbors(graph, vertex) -> Counter:
    two_hop_vertices = (
        candidate for neighbor in graph[vertex] for candidate in graph[neighbor]
    )
    return Counter(
        candidate
        for candidate in two_hop_vertices
        if candidate != vertex and candidate not in graph[vertex]
    )


def assert_ranked_suggestions(actual, graph, limit):
    suggestions = defaultdict(list)
    for name, rank, candidate, score in actual:
        assert np.isfinite(score) and rank == len(suggestions[name]) + 1
        suggestions[name].append((-score, candidate))
    for name in graph:
        eligible, ranked = count_common_neighbors(graph, name), suggestions[name]
        assert ranked == sorted(ranked)
        assert (
            len(ranked)
            == len({candidate for _, candidate in ranked} & eligible.keys())
            == min(limit, len(eligible))
        )
    return suggestions


def assert_segments_converged(actual, counts, num_segments):
    names = sorted({name for name, _ in counts})
    themes = sorted({theme for _, theme in counts})
    count_matrix = np.array(
        [[counts.get((name, theme), 0) for theme in themes] for name in names]
    )
    assert [row[:2] for row in actual] == [
        (name, row.sum()) for name, row in zip(names, count_matrix)
    ]
    if not names:
        return
    profiles = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    assignments = np.array([row[2] for row in actual])
    segment_ids = sorted(set(assignments))
    assert set(segment_ids) <= set(range(num_segments)) and len(segment_ids) >= min(
        num_segments, len(np.unique(profiles, axis=0))
    )
    distances = np.array(
        [
            ((profiles - profiles[assignments == segment_id].mean(axis=0)) ** 2).sum(
                axis=1
            )
            for segment_id in segment_ids
        ]
    )
    assigned_distances = distances[
        np.searchsorted(segment_ids, assignments), np.arange(len(names))
    ]
    assert [row[3] for row in actual] == pytest.approx(assigned_distances, abs=1e-12)
    assert distances.min(axis=0).sum() >= 0.99 * assigned_distances.sum() - 1e-12


def assert_linked_embeddings_similar(embeddings_df, graph):
    embeddings = dict(rows(embeddings_df))
    assert embeddings.keys() == {name for name, neighbors in graph.items() if neighbors}
    if embeddings:
        vectors = np.array(list(embeddings.values()))
        assert vectors.shape[1] == 32 and np.linalg.norm(
            vectors, axis=1
        ) == pytest.approx(1, abs=1e-5)
        linked = np.array([[b in graph[a] for b in embeddings] for a in embeddings])
        cosines = vectors @ vectors.T
        assert (
            roc_auc(
                cosines[linked], cosines[~linked & ~np.eye(len(embeddings), dtype=bool)]
            )
            > 0.85
        )


def test_all_segments_are_used_when_one_theme_dominates_every_profile(spark):
    counts = {(f"p{index}", "main"): 20 for index in range(30)} | {
        (f"p{n}", "side"): n for n in range(1, 5)
    }
    counts_df = make_df(
        spark,
        [(*key, count) for key, count in counts.items()],
        "name STRING, theme STRING, records BIGINT",
    )
    assert_segments_converged(rows(segment_people(counts_df, 5)), counts, 5)
