"""Tests that sketches stay small around high-degree vertices while still counting all reachable vertices."""

import pytest

from mentionmesh import scratch
from mentionmesh.operators import neighborhoods
from tests import brute_force
from tests.graphs import create_edges_df
from tests.support import rows

# Two hubs at the ends of a path, plus a ring that is disconnected from both.
EDGES = [
    *((0, leaf, 2) for leaf in range(100, 1600)),
    *((9, leaf, 2) for leaf in range(2000, 2200)),
    *((src, src + 1, 2) for src in range(9)),
    *((3000 + offset, 3000 + (offset + 1) % 40, 2) for offset in range(40)),
]


def assert_reach(result_df, max_hops):
    graph = brute_force.build_adjacency(EDGES)
    actual = rows(result_df)
    assert [row[:2] for row in actual] == sorted(
        (vertex, len(graph[vertex])) for vertex in graph
    )
    for vertex, _, *estimates in actual:
        distances = brute_force.shortest_distances(graph, vertex).values()
        for hop_limit, estimate in zip(range(2, max_hops + 1), estimates, strict=True):
            exact = sum(0 < distance <= hop_limit for distance in distances)
            assert estimate == (exact if exact < 90 else pytest.approx(exact, rel=0.15))


def test_hub_sketch_is_not_replicated_to_neighbors(spark):
    with scratch.owned_snapshots() as snapshots:
        assert_reach(neighborhoods.estimate_reach(create_edges_df(spark, EDGES)), 3)
    sketch_columns = [
        (snapshot.rows, column)
        for snapshot in snapshots
        for column, dtype in snapshot.rows.dtypes
        if dtype == "binary"
    ]
    assert (
        0
        < sum(
            df.filter(f"length({column}) > 500").count()
            for df, column in sketch_columns
        )
        < 20
    )


@pytest.mark.parametrize(("broadcast", "max_hops"), [(0, 2), (1, 4)])
def test_hubs_beyond_broadcast_limit_are_counted(
    spark, monkeypatch, broadcast, max_hops
):
    monkeypatch.setattr(neighborhoods, "MAX_PROMINENT", broadcast)
    monkeypatch.setattr(neighborhoods, "SKETCHES_PER_LANE", 400)
    assert_reach(
        neighborhoods.estimate_reach(create_edges_df(spark, EDGES), max_hops), max_hops
    )
