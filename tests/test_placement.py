"""Tests that block partitioning co-locates neighbors, reducing shuffle volume without changing results."""

import random
from itertools import combinations

import numpy as np
import pytest

from mentionmesh.operators import blocks, centrality, parcels
from mentionmesh.operators.edges import symmetrize_edges
from mentionmesh.operators.placement import BLOCK_CAPACITY_FACTOR, BlockPartitioner
from tests.graphs import create_edges_df
from tests.support import assert_rows, rows
from tests.test_blocks import ids, reference_pagerank


def ring_of_cliques(num_vertices, size):
    """Build cliques, each linked to the next by one edge. Vertex ids are randomized so they don't reveal membership."""
    rng = random.Random(0)
    vertex_ids = rng.sample(range(num_vertices), num_vertices)
    pairs = [
        pair
        for start in range(0, num_vertices, size)
        for pair in combinations(vertex_ids[start : start + size], 2)
    ]
    pairs += [
        (vertex_ids[start - 1], vertex_ids[start])
        for start in range(0, num_vertices, size)
    ]
    return [(*pair, rng.randrange(2, 50)) for pair in pairs]


def test_pagerank_iteration_sends_under_three_values_per_vertex_regardless_of_degree(
    spark, snapshots, monkeypatch
):
    num_vertices = 6000
    edges = ring_of_cliques(num_vertices, 12)
    source_ids = range(0, num_vertices, 7)
    monkeypatch.setattr(blocks, "ARCS_PER_BLOCK", len(edges) // 8)
    assert_rows(
        centrality.pagerank(create_edges_df(spark, edges), ids(spark, source_ids), 11),
        reference_pagerank(edges, source_ids, 11),
    )
    _tiles, messages, _scores = (
        snapshot for snapshot in snapshots if "arrays" in snapshot.columns
    )
    assert messages.bytes < 3 * 8 * num_vertices


def test_large_clique_stays_distributed_across_blocks(spark):
    num_vertices, num_blocks = 240, 8
    members_df = spark.range(num_vertices).selectExpr(
        "id", f"{num_vertices - 1} AS degree", f"id % {num_blocks} AS block"
    )
    arcs_df = symmetrize_edges(
        create_edges_df(
            spark, [(*pair, 2) for pair in combinations(range(num_vertices), 2)]
        )
    )
    arcs_df = arcs_df.selectExpr(
        "*", f"dst % {num_blocks} AS other", f"src % {num_blocks} AS block"
    )
    packets_df = parcels.pack_rows(members_df, "members").union(
        parcels.pack_rows(arcs_df, "arcs")
    )
    repartitioned = parcels.deserialize_packets(
        BlockPartitioner(["id", "degree"], num_blocks, num_vertices - 1)
        .regroup(packets_df)
        .toArrow()
    )
    block_sizes = [vertices.size for vertices, _ in repartitioned["members"].values()]
    assert (
        sum(block_sizes) == num_vertices
        and max(block_sizes) <= (1 + BLOCK_CAPACITY_FACTOR) * num_vertices / num_blocks
    )
    assert sum(
        src.size for src, *_ in repartitioned["arcs"].values()
    ) == num_vertices * (num_vertices - 1)


def test_packet_serialization_round_trip_is_lossless():
    arrays = list(
        map(
            np.array,
            ([], [7], [0, 255, 256], [-5, 2**62 + 1], [2**63 - 1], [0.1, -0.0, 5e-324]),
        )
    )
    actual = parcels.deserialize_packets(
        parcels.serialize_packets([(0, 1, "values", arrays)])
    )["values"][1]
    assert [array.tobytes() for array in actual] == [
        array.tobytes() for array in arrays
    ]
