"""Brute-force, single-machine reference implementations of logic that SQL can't express."""

from __future__ import annotations

import io
import re
import zipfile
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

from tests.support import read_table_rows

Adjacency = dict[object, dict[object, int]]


def archive_lines(archives) -> list[tuple]:
    lines = []
    for path, _, content in archives:
        if not path.endswith(".zip") or not zipfile.is_zipfile(io.BytesIO(content)):
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        if archive.testzip() is None:
            for entry_no, entry in enumerate(archive.infolist()):
                for line_no, line in enumerate(archive.read(entry).splitlines()):
                    lines.append(
                        (
                            path,
                            entry_no,
                            line_no,
                            entry.filename,
                            line.decode(errors="replace"),
                        )
                    )
    return lines


def field_items(record: str | None, number: int) -> list[str]:
    fields = (record or "").split("\t")
    return (
        [item for item in fields[number].split(";") if item]
        if len(fields) > number
        else []
    )


def mentions(record: str | bytes | None) -> list[tuple[str, int]]:
    parsed = []
    for item in field_items(
        record.decode(errors="replace") if isinstance(record, bytes) else record, 12
    ):
        name, offset, *_ = f"{item},".split(",")
        if (
            not re.fullmatch("[+-]?[0-9]+", offset)
            or not -(2**31) <= int(offset) < 2**31
        ):
            return []
        parsed.append((name, int(offset)))
    return parsed


def mention_counts(records) -> Counter:
    return Counter(name for record in records for name, _ in mentions(record))


def pair_counts(records, max_distance: int = 1000) -> Counter:
    return Counter(
        (a, b)
        for record in records
        for (a, a_offset), (b, b_offset) in combinations(sorted(mentions(record)), 2)
        if a != b and abs(a_offset - b_offset) <= max_distance
    )


def build_adjacency(edges, vertices=()) -> Adjacency:
    graph = {vertex: {} for vertex in vertices}
    for src, dst, weight in edges:
        graph.setdefault(src, {})[dst] = weight
        graph.setdefault(dst, {})[src] = weight
    return graph


def load_strong_graph(data_dir: str) -> Adjacency:
    names = {row[0] for row in read_table_rows(data_dir, "entities")}
    edges = read_table_rows(data_dir, "relations")
    return build_adjacency(
        [
            edge
            for edge in edges
            if edge[2] > 1 and edge[0] in names and edge[1] in names
        ],
        names,
    )


def shortest_distances(graph: Adjacency, source) -> dict:
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbor in graph[vertex]:
            if neighbor not in distances:
                distances[neighbor] = distances[vertex] + 1
                queue.append(neighbor)
    return distances


def connected_components(graph: Adjacency) -> dict:
    component_ids = {}
    for vertex in sorted(graph):
        if vertex not in component_ids:
            component_ids |= dict.fromkeys(shortest_distances(graph, vertex), vertex)
    return component_ids


def components_within_communities(graph: Adjacency, membership: dict) -> dict:
    return connected_components(
        {v: {n: 1 for n in graph[v] if membership[n] == membership[v]} for v in graph}
    )


def core_numbers(graph: Adjacency) -> dict:
    cores, remaining, k = {}, set(graph), 0
    while remaining:
        if to_remove := {
            vertex
            for vertex in remaining
            if sum(neighbor in remaining for neighbor in graph[vertex]) <= k
        }:
            cores |= dict.fromkeys(to_remove, k)
            remaining -= to_remove
        else:
            k += 1
    return cores


def truss(graph: Adjacency, min_support: int) -> list[tuple]:
    edges = [
        (a, b, w, len(graph[a].keys() & graph[b].keys()))
        for a in graph
        for b, w in graph[a].items()
        if a < b
    ]
    supported_edges = [edge[:3] for edge in edges if edge[3] >= min_support]
    return (
        edges
        if len(supported_edges) == len(edges)
        else truss(build_adjacency(supported_edges), min_support)
    )


def betweenness(graph: Adjacency) -> dict:
    scores = dict.fromkeys(graph, 0.0)
    for source in graph:
        distances = shortest_distances(graph, source)
        predecessors = {
            vertex: [n for n in graph[vertex] if distances[n] < distances[vertex]]
            for vertex in distances
        }
        path_counts, dependency = {}, Counter()
        for vertex in distances:
            path_counts[vertex] = (
                sum(path_counts[pred] for pred in predecessors[vertex]) or 1
            )
        for vertex in list(distances)[:0:-1]:
            scores[vertex] += dependency[vertex] / 2
            for pred in predecessors[vertex]:
                dependency[pred] += (
                    path_counts[pred] / path_counts[vertex] * (1 + dependency[vertex])
                )
    return scores


def betweenness_by_levels(graph: Adjacency) -> dict:
    """Compute :func:`betweenness` vectorized per BFS level, for graphs with thousands of vertices."""
    vertex_index = {vertex: i for i, vertex in enumerate(graph)}
    src, dst = np.array(
        [
            (vertex_index[vertex], vertex_index[n])
            for vertex in graph
            for n in graph[vertex]
        ]
    ).T
    scores = np.zeros(len(graph))
    for source in range(len(graph)):
        path_counts = np.zeros(len(graph))
        dependency = np.zeros(len(graph))
        levels = []
        path_counts[source] = 1
        while len(
            frontier_edges := np.flatnonzero(
                (path_counts > 0)[src] & (path_counts == 0)[dst]
            )
        ):
            levels.append((src[frontier_edges], dst[frontier_edges]))
            path_counts += np.bincount(
                dst[frontier_edges], path_counts[src[frontier_edges]], len(graph)
            )
        for pred, succ in reversed(levels[1:]):
            dependency += np.bincount(
                pred,
                path_counts[pred] / path_counts[succ] * (1 + dependency[succ]),
                len(graph),
            )
        scores += dependency / 2
    return dict(zip(graph, scores))


def triangles_by_vertex(graph: Adjacency) -> dict:
    return {
        v: [
            (a, b) for a in graph[v] for b in graph[a].keys() & graph[v].keys() if a < b
        ]
        for v in graph
    }


def initial_communities(graph: Adjacency) -> dict:
    triangles = triangles_by_vertex(graph)
    triangle_neighbors = {
        vertex: {n for pair in pairs for n in pair}
        for vertex, pairs in triangles.items()
    }

    def sort_key(vertex):
        degree = len(triangle_neighbors[vertex])
        return (
            -Fraction(len(triangles[vertex]), max(degree * (degree - 1), 1)),
            -degree,
            vertex,
        )

    membership = {}
    for vertex in sorted(graph, key=sort_key):
        if vertex not in membership:
            for member in (vertex, *triangle_neighbors[vertex]):
                membership.setdefault(member, vertex)
    return membership


def total_cohesion(triangles: dict, membership: dict) -> float:
    sizes, total = Counter(membership.values()), 0.0
    for vertex, pairs in triangles.items():
        if pairs:
            community = membership[vertex]
            triangle_neighbors = {n for pair in pairs for n in pair}
            internal_triangles = sum(
                membership[a] == community == membership[b] for a, b in pairs
            )
            external_degree = sum(
                membership[n] != community for n in triangle_neighbors
            )
            total += (
                internal_triangles
                / len(pairs)
                * len(triangle_neighbors)
                / (sizes[community] - 1 + external_degree)
            )
    return total


def modularity_and_best_merge_gain(
    graph: Adjacency, membership: dict
) -> tuple[float, float]:
    total_volume = sum(sum(neighbors.values()) for neighbors in graph.values())
    volumes = defaultdict(float)
    mixing_matrix = defaultdict(float)
    for vertex, neighbors in graph.items():
        for neighbor, weight in neighbors.items():
            volumes[membership[vertex]] += weight / total_volume
            mixing_matrix[membership[vertex], membership[neighbor]] += (
                weight / total_volume
            )
    gains = [
        2 * (fraction - volumes[a] * volumes[b])
        for (a, b), fraction in mixing_matrix.items()
        if a != b
    ]
    return sum(mixing_matrix[c, c] - volume**2 for c, volume in volumes.items()), max(
        gains, default=0.0
    )


def shingle_hashes(text: str) -> list[int]:
    words = re.split("[ \t-\r]+", text)
    while text and words and not words[-1]:
        words.pop()
    hashes = []
    for shingle in [
        f"{first} {second}" for first, second in zip(words, words[1:])
    ] or words:
        hash_value = 0
        for code_unit in memoryview(shingle.encode("utf-16-le")).cast("H"):
            hash_value = 31 * hash_value + code_unit
        hashes.append(_to_signed_int32(hash_value))
    return hashes


def simhash(text: str, weighted: bool = False) -> int:
    hashes, fingerprint = shingle_hashes(text), 0
    for bit in range(32):
        vote = 0.0
        for position, hash_value in enumerate(hashes):
            weight = 1.0 - position / len(hashes) if weighted else 1.0
            vote += weight if hash_value >> bit & 1 else -weight
        fingerprint |= (vote > 0) << bit
    return _to_signed_int32(fingerprint)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**32).bit_count()


def _to_signed_int32(value: int) -> int:
    return (value + 2**31) % 2**32 - 2**31
