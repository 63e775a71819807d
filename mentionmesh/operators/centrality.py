"""Vertex centrality based on random walks and shortest paths. All inputs are keyed by id."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from mentionmesh.operators.blocks import VertexProgram, Messages, iterate_in_blocks
from mentionmesh.operators.edges import symmetrize_edges
from mentionmesh.operators.messaging import Arcs
from mentionmesh.operators.parcels import VertexColumns
from mentionmesh.operators.relational import aggregate, union_all
from mentionmesh.scratch import Snapshot


def pagerank(
    edges: DataFrame, sources: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return weighted personalized PageRank as ``(id, score)``, starting and restarting uniformly at ``sources``.

    Passing all vertex ids as sources gives standard PageRank. Unreached vertices are omitted.
    A walk at an isolated vertex always restarts. Such vertices are only reachable by restarting, so
    the total restart probability follows a recurrence and needs no pass over the data.
    """
    arcs = symmetrize_edges(edges)
    vertex_rows = union_all(
        [
            arcs.selectExpr("src AS id", "weight"),
            sources.selectExpr("id", "true AS is_home"),
        ]
    )
    aggregations = {
        "degree": "count(weight)",
        "strength": "coalesce(sum(weight), 0)",
        "homes": "count(is_home)",
    }
    metrics = {"starts": "sum(homes)", "isolated": "sum(IF(degree = 0, homes, 0))"}
    vertices = Snapshot(aggregate(vertex_rows, ["id"], **aggregations), **metrics)
    source_count = vertices.measured["starts"] or 1
    isolated_count = vertices.measured["isolated"] or 0

    restart_probs = [1.0]
    for _ in range(iterations):
        restart_probs.append(
            1 - damping + damping * restart_probs[-1] * isolated_count / source_count
        )

    program = _PageRankProgram(damping, [prob / source_count for prob in restart_probs])
    return (
        iterate_in_blocks(arcs, vertices.rows, program, iterations)
        .toDF("id", "score")
        .filter("score <> 0")
    )


@dataclass(frozen=True)
class _PageRankProgram(VertexProgram):
    """Sends each vertex's score per unit of weight. ``restarts`` is the restart mass per source in each iteration."""

    damping: float
    restarts: list[float]
    value_type = "DOUBLE"

    def pool(self, messages: Messages) -> Messages:
        inflow = np.bincount(messages.places, messages.values * messages.weights)
        reached = np.flatnonzero(inflow)
        return Messages(reached, inflow[reached], np.ones_like(reached))

    def update(
        self, members: VertexColumns, messages: Messages, number: int
    ) -> np.ndarray:
        scores = self.restarts[number] * members["homes"]
        scores[messages.places] += self.damping * messages.values
        if number == len(self.restarts) - 1:
            return scores
        return np.divide(
            scores, members["strength"], out=scores, where=members["strength"] != 0
        )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``(origin, id, hops, via)`` per origin and reachable vertex; ``via`` is the smallest predecessor id."""
    levels = _breadth_first_search(
        Arcs(symmetrize_edges(edges.select("src", "dst"))), origins
    )
    return union_all(
        level.selectExpr("origin", "id", f"{hops} AS hops", "via")
        for hops, level in enumerate(levels)
    )


def _breadth_first_search(arcs: Arcs, origins: DataFrame) -> list[DataFrame]:
    """Return one ``(origin, id, via)`` DataFrame per BFS level.

    All origins are searched together. In an undirected graph a neighbor of the frontier is unvisited
    unless it is in the last two levels, so earlier levels are never read again.
    """
    levels = []
    frontier = Snapshot(
        origins.selectExpr("id AS origin", "id", "CAST(NULL AS BIGINT) AS via")
    )
    while True:
        levels.append(frontier.rows)
        messages = arcs.send(frontier.rows, frontier.count)
        reached = messages.selectExpr(
            "origin", "dst AS id", "src AS via", "true AS is_new"
        )
        visited = [
            level.selectExpr("origin", "id", "false AS is_new") for level in levels[-2:]
        ]
        merged = aggregate(
            union_all([reached, *visited]),
            ["origin", "id"],
            via="min(via)",
            is_new="every(is_new)",
        )
        frontier = Snapshot(merged.filter("is_new").drop("is_new"))
        if not frontier.count:
            return levels
