"""Tests comparing graph algorithms with brute-force implementations, and approximations with exact values."""

import bisect
import math
import random

import numpy as np
import pytest

from mentionmesh.operators import components, cores, neighborhoods, triangles
from mentionmesh.operators.edges import degrees
from mentionmesh.operators.graph import Graph
from mentionmesh.plans import structure, structure_sql
from mentionmesh.sources.tables import SCHEMAS
from tests import brute_force
from tests.graphs import GRAPH_TOPOLOGIES, circles, create_edges_df, groups
from tests.support import assert_rows, make_df, rows, query_rows, read_table_rows

parametrize_shapes = pytest.mark.parametrize(
    "edges", GRAPH_TOPOLOGIES.values(), ids=GRAPH_TOPOLOGIES
)


@parametrize_shapes
def test_core_numbers_across_topologies(spark, edges):
    expected = brute_force.core_numbers(brute_force.build_adjacency(edges))
    assert_rows(cores.core_numbers(create_edges_df(spark, edges)), expected.items())


def test_core_numbers_job(spark, data_dir):
    expected = brute_force.core_numbers(brute_force.load_strong_graph(data_dir))
    assert_rows(structure.core_numbers(spark, data_dir), expected.items())


def test_truss_job(spark, data_dir):
    assert_rows(
        structure.truss_edges(spark, data_dir),
        brute_force.truss(brute_force.load_strong_graph(data_dir), 2),
    )


@pytest.mark.parametrize("min_support", [1, 3, 50])
def test_truss_with_custom_min_support(spark, min_support):
    expected = brute_force.truss(brute_force.build_adjacency(circles()), min_support)
    result_df = triangles.compute_truss(create_edges_df(spark, circles()), min_support)
    assert_rows(result_df, [(src, dst, support) for src, dst, _, support in expected])


def test_components_of_long_chains_split_across_small_chunks(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "8"})
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 8)
    edges = [(vertex, vertex + 1, 1) for vertex in range(-600, 600) if vertex % 400]
    random.Random(0).shuffle(edges)
    actual = dict(rows(components.connected_components(create_edges_df(spark, edges))))
    assert groups(actual) == brute_force.connected_components(
        brute_force.build_adjacency(edges)
    )


def test_approx_betweenness_correlates_with_exact_scores(spark, small_dir):
    exact = brute_force.betweenness(brute_force.load_strong_graph(small_dir))
    approx = dict(rows(structure.approx_betweenness(spark, small_dir)))
    assert approx.keys() == exact.keys()
    assert max(approx, key=approx.get) == max(exact, key=exact.get)
    assert (
        np.corrcoef([approx[name] for name in exact], list(exact.values()))[0, 1] > 0.95
    )


def test_approx_betweenness_recalls_80_percent_of_top_50_excluding_hub(
    spark, medium_dir
):
    def get_top_vertices(scores):
        return set(sorted(scores, key=scores.get)[-51:-1])

    exact = get_top_vertices(
        brute_force.betweenness_by_levels(brute_force.load_strong_graph(medium_dir))
    )
    for seed in range(3):
        assert (
            len(
                exact
                & get_top_vertices(
                    dict(
                        rows(structure.approx_betweenness(spark, medium_dir, seed=seed))
                    )
                )
            )
            >= 40
        )


def test_analytics_after_append_are_independent_of_vertex_ids(spark):
    base_graph = Graph.from_edges(make_df(spark, [("b", "c", 2)], SCHEMAS["relations"]))
    new_edges_df = make_df(spark, [("a", "b", 1), ("a", "c", 1)], SCHEMAS["relations"])
    updated_graph = base_graph.append(
        make_df(spark, [("a",), ("b",), ("c",)], "name STRING"), new_edges_df
    )
    assert rows(components.named_components(updated_graph)) == [
        (name, "a", 3) for name in "abc"
    ]
    assert (
        rows(triangles.overlap(updated_graph.edges).select("shared", "overlap"))
        == [(1, 1)] * 3
    )


def test_reach_estimates_are_within_tolerance(spark, data_dir):
    graph = brute_force.load_strong_graph(data_dir)
    actual = rows(structure.approx_reach(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (name, len(neighbors)) for name, neighbors in graph.items()
    )
    for name, degree, *estimates in actual:
        assert degree <= estimates[0] <= estimates[1]
        distances = brute_force.shortest_distances(graph, name).values()
        for max_hops, estimate in zip((2, 3), estimates):
            assert estimate == pytest.approx(
                sum(0 < distance <= max_hops for distance in distances), rel=0.15
            )


def test_quantile_ranks_are_within_tolerance(spark, data_dir):
    edges = read_table_rows(data_dir, "relations")
    neighbors = brute_force.build_adjacency(edges).values()
    values = {
        "weight": sorted(weight for *_, weight in edges),
        "degree": sorted(map(len, neighbors)),
        "strength": sorted(sum(weights.values()) for weights in neighbors),
    }
    actual = rows(structure.graph_quantiles(spark, data_dir))
    assert len(actual) == (18 if edges else 0)
    for measure, percentile, population, value in actual:
        assert population == len(values[measure])
        min_rank = bisect.bisect_left(values[measure], value) + 1
        max_rank = bisect.bisect_right(values[measure], value)
        tolerance = 0.001 * population + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= percentile * population / 100
            <= max_rank + tolerance
        )


def test_triangle_total_job(spark, data_dir):
    [(edges, wedges, total)] = query_rows(data_dir, structure_sql.EXACT_TRIANGLE_TOTAL)
    [actual] = rows(structure.approx_triangle_total(spark, data_dir))
    assert actual[:3] == (edges, wedges, pytest.approx(total, rel=0.05))
    assert actual[3] == pytest.approx(3 * actual[2] / wedges if wedges else 0)


def test_triangle_job_samples_when_error_tolerance_allows(spark, medium_dir):
    [(*_, total)] = query_rows(medium_dir, structure_sql.EXACT_TRIANGLE_TOTAL)
    [actual] = rows(
        structure.approx_triangle_total(spark, medium_dir, error=0.2, risk=0.01)
    )
    assert total != actual[2] == pytest.approx(total, rel=0.2)


def test_sampled_triangle_estimate_is_accurate_and_partition_independent(spark):
    size, num_cliques = 20, 2000
    pairs = [(a, b) for a in range(size) for b in range(a + 1, size)]
    edges_df = create_edges_df(
        spark,
        [(size * i + a, size * i + b, 1) for i in range(num_cliques) for a, b in pairs],
    )
    estimate = triangles.estimate_triangles(edges_df)
    assert estimate != num_cliques * math.comb(size, 3)
    assert estimate == pytest.approx(num_cliques * math.comb(size, 3), rel=0.05)
    assert estimate == triangles.estimate_triangles(edges_df.repartition(3))


@pytest.mark.parametrize(
    ("min_similarity", "min_shared"), [(0.3, 1), (0.5, 3), (1.0, 1)]
)
def test_similar_neighborhoods_matches_brute_force(spark, min_similarity, min_shared):
    edges = circles() + [
        (neighbor, vertex, 1) for vertex in (100, 101) for neighbor in (0, 5, 9)
    ]
    graph = brute_force.build_adjacency(edges)
    sizes = [
        (a, b, len(graph[a].keys() & graph[b].keys()), len(graph[a] | graph[b]))
        for a in graph
        for b in graph
    ]
    expected = [
        (a, b, shared, shared / union)
        for a, b, shared, union in sizes
        if a < b and shared >= min_shared and shared / union >= min_similarity
    ]
    edges_df = create_edges_df(spark, edges)
    degrees_df = degrees(edges_df).selectExpr("vertex AS id", "degree")
    assert expected
    assert_rows(
        neighborhoods.similar_neighborhoods(
            edges_df, degrees_df, min_similarity, min_shared
        ),
        expected,
    )
