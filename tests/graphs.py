"""Small graphs, keyed by vertex ID, that cover edge cases for graph algorithms."""

import random
from itertools import combinations

from tests import brute_force
from tests.support import make_df


def circles(seed: int = 0, people: int = 60) -> list[tuple]:
    """Generate overlapping communities, a few random edges, and a hub connected to half of the vertices."""
    rng = random.Random(seed)
    pairs = {(0, neighbor) for neighbor in rng.sample(range(1, people), people // 2)}
    for start in range(1, people - 7, 5):
        pairs |= {
            pair
            for pair in combinations(range(start, start + 7), 2)
            if rng.random() < 0.65
        }
    pairs |= {tuple(sorted(rng.sample(range(people), 2))) for _ in range(people // 3)}
    return [(*pair, rng.choice([2, 2, 3, 9])) for pair in sorted(pairs)]


GRAPH_TOPOLOGIES = {
    "empty": [],
    "one_edge": [(0, 1, 2)],
    "bridged_triangles": [
        (*pair, 2) for pair in [(2, 4), (3, 4), (2, 3), (1, 2), (1, 5), (1, 6), (5, 6)]
    ],
    "triangle_strip": [(src, src + step, 2) for src in range(9) for step in (1, 2)],
    "circles": circles(),
}


def create_edges_df(spark, edges):
    return make_df(spark, edges, "src BIGINT, dst BIGINT, weight BIGINT")


def groups(membership: dict) -> dict:
    """Relabel each community with its smallest member."""
    min_members = {}
    return {
        member: min_members.setdefault(membership[member], member)
        for member in sorted(membership)
    }


def assert_communities_connected(
    graph: brute_force.Adjacency, membership: dict
) -> None:
    assert groups(membership) == brute_force.components_within_communities(
        graph, membership
    )
