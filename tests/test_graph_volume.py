"""Tests that graph algorithms avoid materializing and shuffling unnecessary data."""

from itertools import combinations

from mentionmesh.operators import centrality, cores, triangles
from mentionmesh.plans import loading
from tests import brute_force
from tests.graphs import create_edges_df
from tests.support import assert_rows, make_df, rows

CLIQUE_EDGES = [(*pair, 2) for pair in combinations(range(30), 2)]


def test_peeling_chain_does_not_rewrite_remaining_core(spark, snapshots):
    edges = [(src, (src + 1) % 1000, 2) for src in range(1000)] + [
        (src, src + 1, 2) for src in range(999, 1008)
    ]
    expected = brute_force.core_numbers(brute_force.build_adjacency(edges))
    assert_rows(cores.core_numbers(create_edges_df(spark, edges)), expected.items())
    assert (
        sum(snapshot.count for snapshot in snapshots if "core" in snapshot.columns)
        < 3000
    )


def test_analyze_grown_graph_prunes_edge_name_columns(spark, awkward_dir, snapshots):
    loading.analyze_grown_graph(spark, awkward_dir)
    flagged_schemas = [
        snapshot.columns for snapshot in snapshots if "is_new" in snapshot.columns
    ]
    assert flagged_schemas and not any(
        "src_name" in columns for columns in flagged_schemas
    )


def test_shortest_paths_joins_only_frontier_edges_per_hop(spark, snapshots):
    paths_df = centrality.shortest_paths(
        create_edges_df(spark, [*CLIQUE_EDGES, (50, 51, 2)]), spark.range(50, 51)
    )
    assert_rows(paths_df, [(50, 50, 0, None), (50, 51, 1, 50)])
    hop_plans = [snapshot.plan for snapshot in snapshots if "via" in snapshot.columns][
        1:
    ]
    assert hop_plans and all(
        "LeftSemi" in plan and "strategy=broadcast" in plan for plan in hop_plans
    )


def test_forward_edges_include_only_vertices_that_can_close_a_triangle(spark):
    forward_edges_df = triangles._explode_forward_edges(
        triangles._build_forward_adjacency(create_edges_df(spark, CLIQUE_EDGES))
    )
    assert rows(forward_edges_df.selectExpr("sum(size(ahead))")) == [
        (len(list(combinations(range(30), 3))),)
    ]


def test_truss_peeling_does_not_rewrite_remaining_triangles(spark, snapshots):
    edges = CLIQUE_EDGES + [
        (src, src + step, 2) for src in range(100, 109) for step in (1, 2)
    ]
    assert_rows(
        triangles.compute_truss(create_edges_df(spark, edges), 2),
        [(src, dst, 28) for src, dst, _ in CLIQUE_EDGES],
    )
    assert sum(snapshot.count > 4000 for snapshot in snapshots) == 1


def test_edges_not_adjacent_to_new_edges_are_filtered_without_shuffle(spark, snapshots):
    new_edges_df = make_df(
        spark, [(1, 50, 52), (2, 51, 52)], "batch_no INT, src BIGINT, dst BIGINT"
    )
    assert_rows(
        triangles.find_new_triangles_by_batch(
            create_edges_df(spark, [*CLIQUE_EDGES, (50, 51, 2)]), new_edges_df
        ),
        [(50, 51, 52, 2)],
    )
    join_plan = next(snapshot.plan for snapshot in snapshots if "Join" in snapshot.plan)
    assert join_plan.count("Join") == join_plan.count("strategy=broadcast") == 1
