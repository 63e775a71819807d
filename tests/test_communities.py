"""Community detection tests: exact results where they are uniquely defined, invariants otherwise."""

import logging
import random
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from itertools import combinations, pairwise

import pytest

from mentionmesh import scratch
from mentionmesh.operators import cohesion, labelling
from mentionmesh.operators.cohesion import TriangleGraph
from mentionmesh.operators.triangles import list_triangles
from mentionmesh.plans import (
    communities,
    communities_sql,
    news,
    news_sql,
    streams,
    streams_sql,
)
from mentionmesh.scratch import materialize
from mentionmesh.sources.store import GraphStore
from mentionmesh.streaming.communities import CommunityUpdater
from tests import brute_force
from tests.graphs import (
    GRAPH_TOPOLOGIES,
    assert_communities_connected,
    circles,
    create_edges_df,
    groups,
)
from tests.support import (
    append_rows,
    assert_rows,
    at,
    make_df,
    make_record,
    rows,
    query_rows,
    read_table_rows,
)


def make_triangle_graph(spark, edges):
    return TriangleGraph(list_triangles(create_edges_df(spark, edges)))


def make_community_df(spark, assignments):
    return make_df(spark, list(assignments.items()), "id BIGINT, community BIGINT")


def compute_move_gains(graph, assignments):
    """Yield the change in total cohesion for every possible single-vertex move."""
    triangles = brute_force.triangles_by_vertex(graph)
    baseline = brute_force.total_cohesion(triangles, assignments)
    for vertex in graph:
        for target in {assignments[neighbor] for neighbor in graph[vertex]} | {None}:
            yield vertex, target, brute_force.total_cohesion(
                triangles, assignments | {vertex: target}
            ) - baseline


def assert_labels_were_stored(spark, data_dir, store_dir, labels):
    expected = [
        (name, labels[name], comm2, True)
        for name, _, comm2, _ in read_table_rows(data_dir, "entities")
    ]
    assert_rows(GraphStore(spark, store_dir).vertices.read(), expected)


def test_seed_communities_match_brute_force(spark, data_dir):
    expected = brute_force.initial_communities(brute_force.load_strong_graph(data_dir))
    assert_rows(communities.seed_communities(spark, data_dir), expected.items())


@pytest.mark.parametrize("shape", ["triangle_strip", "circles"])
def test_seeds_match_brute_force_across_topologies(spark, shape):
    graph = brute_force.build_adjacency(GRAPH_TOPOLOGIES[shape])
    seeds = dict(rows(make_triangle_graph(spark, GRAPH_TOPOLOGIES[shape]).seeds()))
    assert {
        vertex: seeds.get(vertex, vertex) for vertex in graph
    } == brute_force.initial_communities(graph)


def test_seeding_long_triangle_strip_takes_one_pass_per_task(spark, monkeypatch):
    monkeypatch.setattr(cohesion, "CHAIN_ARCS_PER_TASK", 2000)
    strip_edges = [(src, src + step, 2) for src in range(3000) for step in (1, 2)]
    graph = make_triangle_graph(spark, strip_edges)
    with scratch.owned_snapshots() as snapshots:
        seeds = dict(rows(graph.seeds()))
    assert {
        vertex: seeds.get(vertex, vertex) for vertex in range(3002)
    } == brute_force.initial_communities(brute_force.build_adjacency(strip_edges))
    assert len(snapshots) < 24


def compute_weekly_labels(edge_weights):
    graph = brute_force.build_adjacency(
        (*pair, weight) for pair, weight in edge_weights.items()
    )
    labels = {name: name for name in graph}
    for _ in range(10):
        votes = {
            name: Counter({labels[name]: max(graph[name].values())}) for name in graph
        }
        for name, neighbors in graph.items():
            for neighbor, weight in neighbors.items():
                votes[name][labels[neighbor]] += weight
        labels = {
            name: min(totals, key=lambda label: (-totals[label], label))
            for name, totals in votes.items()
        }
    return labels


def test_community_timeline_matches_reference(spark, data_dir):
    weekly_edges = defaultdict(Counter)
    labels = {}
    expected = {}
    for src, dst, day, weight, *_ in query_rows(data_dir, news_sql.EDGE_HISTORY):
        weekly_edges[day - timedelta(day.weekday())][src, dst] += weight
    for week in sorted(weekly_edges):
        labels[week.toordinal()], prev_week = (
            compute_weekly_labels(weekly_edges[week]),
            week.toordinal() - 7,
        )
        prev_labels_by_community = defaultdict(list)
        for name, label in labels[week.toordinal()].items():
            prev_labels_by_community[label].append(labels.get(prev_week, {}).get(name))
        for label, prev_labels in prev_labels_by_community.items():
            neg_overlap, predecessor = min(
                (
                    (-n, old)
                    for old, n in Counter(prev_labels).items()
                    if old is not None
                ),
                default=(0, None),
            )
            first_week = expected[prev_week, predecessor][-1] if neg_overlap else week
            expected[week.toordinal(), label] = (
                week,
                label,
                len(prev_labels),
                predecessor,
                -neg_overlap,
                first_week,
            )
    assert_rows(news.community_timeline(spark, data_dir), expected.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_move_gains_match_brute_force(spark, seed):
    graph = brute_force.build_adjacency(circles(seed))
    rng = random.Random(seed)
    assignments = {
        vertex: vertex // 8 if rng.random() < 0.7 else rng.randrange(12)
        for vertex in graph
    }
    gains = {
        (vertex, target): gain
        for vertex, target, gain in compute_move_gains(graph, assignments)
    }
    triangle_vertices = {
        vertex
        for vertex, pairs in brute_force.triangles_by_vertex(graph).items()
        if pairs
    }

    triangle_graph = make_triangle_graph(spark, circles(seed))
    moves = rows(
        triangle_graph.best_moves(
            materialize(triangle_graph.cohesion(make_community_df(spark, assignments)))
        )
    )

    assert {move[0] for move in moves} == {
        vertex for (vertex, _), gain in gains.items() if gain > 1e-12
    } & triangle_vertices
    for vertex, _, target, gain in moves:
        assert gain == pytest.approx(gains[vertex, target if target >= 0 else None])
        assert gain == pytest.approx(
            max(
                value
                for (moved_vertex, _), value in gains.items()
                if moved_vertex == vertex
            )
        )


def test_detection_separates_bridged_triangles(spark):
    labels = dict(
        rows(make_triangle_graph(spark, GRAPH_TOPOLOGIES["bridged_triangles"]).detect())
    )
    assert groups(labels) == {1: 1, 5: 1, 6: 1, 2: 2, 3: 2, 4: 2}


def test_detection_improves_seed_cohesion_and_stores_labels(
    spark, data_dir, tmp_path, caplog
):
    graph = brute_force.load_strong_graph(data_dir)
    triangles = brute_force.triangles_by_vertex(graph)
    seeds = brute_force.initial_communities(graph)
    with caplog.at_level(logging.INFO, "mentionmesh"):
        labels = dict(
            rows(
                communities.detect_communities(spark, data_dir, work_dir=str(tmp_path))
            )
        )

    assert labels.keys() == graph.keys() and labels == groups(labels)
    assert_communities_connected(graph, labels)
    sizes = Counter(labels.values())
    assert all(sizes[labels[vertex]] == 1 for vertex in graph if not triangles[vertex])
    score = brute_force.total_cohesion(triangles, labels)
    can_improve = any(gain > 1e-9 for *_, gain in compute_move_gains(graph, seeds))
    assert score - brute_force.total_cohesion(triangles, seeds) > (
        1e-9 if can_improve else -1e-9
    )
    assert f"{score / max(len(graph), 1):.6f}" in caplog.text
    assert_labels_were_stored(spark, data_dir, str(tmp_path), labels)


def test_label_propagation_stores_labels(spark, awkward_dir, tmp_path):
    labels = dict(
        rows(communities.label_propagation(spark, awkward_dir, work_dir=str(tmp_path)))
    )
    assert_labels_were_stored(spark, awkward_dir, str(tmp_path), labels)


def test_modularity_is_no_worse_than_label_propagation_and_leaves_negligible_merge_gain(
    spark, data_dir
):
    graph = brute_force.load_strong_graph(data_dir)
    propagated_labels = dict(query_rows(data_dir, communities_sql.LABEL_PROPAGATION))
    labels = dict(rows(communities.modularity_communities(spark, data_dir)))

    assert labels.keys() == graph.keys() and labels == groups(labels)
    assert_communities_connected(graph, labels)
    modularity, best_merge_gain = brute_force.modularity_and_best_merge_gain(
        graph, labels
    )
    assert (
        modularity
        >= brute_force.modularity_and_best_merge_gain(graph, propagated_labels)[0]
        - 1e-12
    )
    assert best_merge_gain <= 0.005


def test_modularity_recovers_linked_cliques_despite_high_weight_pairs(spark):
    cliques = [range(start, start + 6) for start in range(0, 36, 6)]
    edges = [
        (a, b, 6 if a // 2 == b // 2 else 2)
        for clique in cliques
        for a, b in combinations(clique, 2)
    ]
    edges += [(clique[-1], clique[-1] + 1, 2) for clique in cliques[:-1]]
    labels = dict(rows(labelling.modularity_communities(create_edges_df(spark, edges))))
    assert groups(labels) == {
        vertex: clique[0] for clique in cliques for vertex in clique
    }


def clique_edges(*cliques):
    return sorted(
        {(*sorted(pair), 2) for clique in cliques for pair in combinations(clique, 2)}
    )


def make_packets(*name_lists, first_id=0):
    """Build one packet per list of names, with every name mentioned at the same offset."""
    texts = (";".join(f"{name},0" for name in names) for names in name_lists)
    return [
        (first_id + index, at(0), make_record(text).encode())
        for index, text in enumerate(texts)
    ]


def get_changed_labels(spark, tmp_path, labels, edges, name_lists):
    entities = [(name, label, None, True) for name, label in labels.items()]
    data_dir = append_rows(
        tmp_path,
        entities=entities,
        relations=edges,
        news_packets=make_packets(*name_lists),
    )
    updated_labels = dict(
        rows(
            streams.stream_incremental_communities(spark, data_dir).select(
                "name", "community"
            )
        )
    )
    return {
        name: label for name, label in updated_labels.items() if label != labels[name]
    }


def test_relabelling_moves_only_mentioned_vertices(spark, tmp_path):
    labels = (
        dict.fromkeys("abc", "old")
        | dict.fromkeys("pqrs", "x")
        | dict.fromkeys("ntxyz")
    )
    changed = get_changed_labels(
        spark,
        tmp_path,
        labels,
        clique_edges("abcn", "abcs", "pqr", "pqrt", "xyz"),
        "ansxyz",
    )
    # The new community is labelled "y" because "x" is already in use; "t" is unchanged because it wasn't mentioned.
    assert changed == {"n": "old", "s": "old", "x": "y", "y": "y", "z": "y"}


def test_community_disconnected_by_move_is_split(spark, tmp_path):
    labels = (
        dict.fromkeys("abcdefgm", "old")
        | dict.fromkeys("stuvwxyz", "new")
        | dict.fromkeys("pq")
    )
    edges = clique_edges("abcd", "efg", "dmp", "emq", "mstuvwxyz")
    assert get_changed_labels(spark, tmp_path, labels, edges, ["m"]) == {
        "m": "new",
        "e": "e",
        "f": "e",
        "g": "e",
    }


def test_large_new_clique_is_assigned_a_community_in_one_batch(spark, tmp_path):
    names = [f"p{index:02}" for index in range(20)]
    assert get_changed_labels(
        spark, tmp_path, dict.fromkeys(names), [], [names, names]
    ) == dict.fromkeys(names, "p00")


def test_triangle_counts_stay_exact_across_batches_crashes_and_external_writes(
    spark, tmp_path, with_power_cuts
):
    edges = [
        (f"p{src:02}", f"p{dst:02}", 1 + (src * dst % 5 > 0))
        for src, dst, _ in circles(people=30)
    ]
    entities = [
        (f"p{n:02}", f"p{n // 6 * 6:02}" if n % 7 else None, None, True)
        for n in range(30)
        if n != 12
    ]
    data_dir = append_rows(tmp_path / "data", entities=entities, relations=edges)
    work_dir = str(tmp_path / "work")
    store = GraphStore(spark, work_dir)
    rng = random.Random(0)
    prev_labels = {name: label for name, label, *_ in entities}
    for batch in range(3):
        name_lists = [
            [f"p{start + step:02}" for step in rng.sample(range(7), 4)]
            for start in range(batch, 28, 3)
        ]
        append_rows(
            data_dir,
            news_packets=make_packets(*name_lists, ["p12"], first_id=100 * batch),
        )
        if batch == 2:
            store.write_labels(
                make_df(spark, [("p03", "outside")], "name STRING, community STRING")
            )
            prev_labels["p03"] = "outside"
        job = partial(
            streams.stream_incremental_communities,
            spark,
            data_dir,
            min_progress=0.2,
            work_dir=work_dir,
        )
        labels = dict(
            rows(
                (with_power_cuts(job) if batch == 1 else job()).select(
                    "name", "community"
                )
            )
        )

        strong_edges = [edge for edge in rows(store.edges.read()) if edge[2] > 1]
        triangles = brute_force.triangles_by_vertex(
            brute_force.build_adjacency(strong_edges, labels)
        )
        expected = []
        for name, pairs in triangles.items():
            triangle_neighbors = {neighbor for pair in pairs for neighbor in pair}
            internal_neighbors = {
                neighbor
                for neighbor in triangle_neighbors
                if labels[neighbor] == labels[name] is not None
            }
            internal_triangle_count = sum(map(internal_neighbors.issuperset, pairs))
            expected.append(
                (
                    name,
                    labels[name],
                    len(pairs),
                    len(triangle_neighbors),
                    internal_triangle_count,
                    len(internal_neighbors),
                )
            )
        assert_rows(CommunityUpdater(store).tallies(), expected)
        old, new = (
            {name: assignments.get(name) or (name,) for name in labels}
            for assignments in (prev_labels, labels)
        )
        assert (
            brute_force.total_cohesion(triangles, new)
            >= brute_force.total_cohesion(triangles, old) - 1e-9
        )
        prev_labels = labels


def test_packet_mentioning_hub_processes_only_its_own_triangles(
    spark, tmp_path, monkeypatch
):
    neighbors = [f"p{index:04}" for index in range(3000)]
    entities = [(name, "all", None, True) for name in ["hub", *neighbors]]
    edges = clique_edges(*(["hub", *pair] for pair in pairwise(neighbors)))
    data_dir = append_rows(
        tmp_path / "data",
        entities=entities,
        relations=edges,
        news_packets=make_packets(["hub"]),
    )
    streams.stream_incremental_communities(
        spark, data_dir, work_dir=str(tmp_path / "work")
    )
    row_counts = []
    original_write = scratch.write_measured

    def write_and_record_count(*args, **kwargs):
        row_counts.append((metrics := original_write(*args, **kwargs))["count"])
        return metrics

    monkeypatch.setattr(scratch, "write_measured", write_and_record_count)
    append_rows(
        data_dir, news_packets=make_packets(*[["hub", "x", "y", "z"]] * 2, first_id=1)
    )
    result_df = streams.stream_incremental_communities(
        spark, data_dir, work_dir=str(tmp_path / "work")
    )
    assert rows(result_df.filter("community <> 'all'").select("name", "community")) == [
        (name, "x") for name in "xyz"
    ]
    assert max(row_counts) < 50


def test_incremental_updates_increase_cohesion_and_move_only_mentioned_vertices(
    spark, data_dir
):
    baseline_rows = query_rows(data_dir, streams_sql.STREAM_PERSIST)
    before = {row[1]: row[4:] for row in baseline_rows if row[0] == "vertex"}
    edges = [
        row[1:4]
        for row in baseline_rows
        if row[0] == "edge" and row[3] > 1 and row[1] in before and row[2] in before
    ]
    triangles = brute_force.triangles_by_vertex(
        brute_force.build_adjacency(edges, before)
    )
    mentioned = brute_force.mention_counts(
        row[2] for row in read_table_rows(data_dir, "news_packets")
    )

    after = {
        row[0]: row[1:]
        for row in rows(streams.stream_incremental_communities(spark, data_dir))
    }

    def compute_cohesion(vertices):
        assignments = {
            name: (name,) if label is None else label
            for name, (label, *_) in vertices.items()
        }
        return brute_force.total_cohesion(triangles, assignments)

    assert after.keys() == before.keys()
    changed = {name for name in after if after[name] != before[name]}
    # An unmentioned vertex changes label only if it is disconnected from a community that a mentioned vertex left.
    source_communities = {before[name][0] for name in changed & mentioned.keys()} - {
        None
    }
    assert all(
        name in mentioned or before[name][0] in source_communities for name in changed
    )
    assert all(
        after[name][1:] == (before[name][1], True) and after[name][0] != before[name][0]
        for name in changed
    )
    assert compute_cohesion(after) > compute_cohesion(before) or not before
