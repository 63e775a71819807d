"""Test that block-partitioned graph algorithms match the reference results and avoid per-edge rows after packing."""

from collections import Counter
from itertools import combinations

import pytest

from mentionmesh.operators import centrality, labelling
from tests import brute_force
from tests.graphs import circles, create_edges_df
from tests.support import assert_rows, make_df

CLIQUE_EDGES = [
    (src, dst, 2 + src * dst % 7) for src, dst in combinations(range(200), 2)
]
HUB_IDS = (-5, 2**40, 2**62 + 1)
LINKED_HUB_EDGES = [
    *circles(),
    *((*pair, 50) for pair in combinations(HUB_IDS, 2)),
    *(
        (hub, leaf, 2 + leaf % 5)
        for i, hub in enumerate(HUB_IDS)
        for leaf in range(30 + i, 900, i + 1)
    ),
]


def reference_pagerank(edges, teleport_ids, iterations):
    graph = brute_force.build_adjacency(edges, teleport_ids)
    scores = teleport_probs = {
        vertex: count / len(teleport_ids)
        for vertex, count in Counter(teleport_ids).items()
    }
    for _ in range(iterations):
        dangling_mass = sum(
            score for vertex, score in scores.items() if not graph[vertex]
        )
        new_scores = Counter(
            {
                vertex: prob * (0.15 + 0.85 * dangling_mass)
                for vertex, prob in teleport_probs.items()
            }
        )
        for vertex, score in scores.items():
            total_weight = sum(graph[vertex].values())
            new_scores.update(
                {
                    dst: 0.85 * score * weight / total_weight
                    for dst, weight in graph[vertex].items()
                }
            )
        scores = new_scores
    return scores.items()


def ids(spark, vertices):
    return make_df(spark, [(vertex,) for vertex in vertices], "id BIGINT")


def test_pagerank_avoids_per_edge_messages_and_joins(spark, snapshots):
    result = centrality.pagerank(
        create_edges_df(spark, CLIQUE_EDGES), ids(spark, range(203)), 12
    )
    assert_rows(result, reference_pagerank(CLIQUE_EDGES, range(203), 12))
    assert max(snapshot.count for snapshot in snapshots) < len(CLIQUE_EDGES)
    assert not any("Join" in snapshot.plan for snapshot in snapshots)


def test_modularity_gain_is_computed_once_per_community_pair(spark, snapshots):
    result = labelling.modularity_communities(create_edges_df(spark, circles()))
    assert result.count() == len(brute_force.build_adjacency(circles()))
    gain_plans = [snapshot.plan for snapshot in snapshots if "gain" in snapshot.columns]
    assert gain_plans and not any("stack" in plan for plan in gain_plans)
