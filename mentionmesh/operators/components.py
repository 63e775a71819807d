"""Connected components by iterative graph contraction.

In each iteration every vertex picks a leader it is known to be connected to, and the graph is contracted
to the edges between leaders. Leaders are chosen by a new random priority each time, so even a long chain
loses a constant fraction of its vertices and the iteration count is logarithmic (Bögeholz, Brand
and Todor, ICDE 2020). Each task first finds the components of its local edges, which saves most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mentionmesh.operators.edges import canonicalize_edges, join_vertex_attributes
from mentionmesh.operators.graph import Graph
from mentionmesh.operators.relational import aggregate
from mentionmesh.scratch import Snapshot, materialize

# Approximate maximum number of edges a task processes at a time, regardless of partition size.
EDGES_PER_CHUNK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for each endpoint of the id-keyed ``edges``; ``component`` is one member's id."""
    leaders: list[Snapshot] = []
    remaining = Snapshot(edges.select("src", "dst"))
    while remaining.count:
        # Coalesce, because larger partitions leave fewer vertices split across tasks.
        elected = _elect_leaders(
            remaining.rows.coalesce(4 * remaining.count // EDGES_PER_CHUNK + 1),
            seed=len(leaders),
        )
        leaders.append(Snapshot(elected, 2 * remaining.count, torn="count_if(is_torn)"))
        if not leaders[-1].measured["torn"]:
            remaining.discard()
            break
        contracted = join_vertex_attributes(remaining.rows, leaders[-1].rows).select(
            "src_leader", "dst_leader"
        )
        remaining = remaining.advance(
            canonicalize_edges(contracted.toDF("src", "dst")).distinct(),
            remaining.count,
        )
    if not leaders:
        return remaining.rows.toDF("id", "component")
    return resolve_leaders([level.rows.drop("is_torn") for level in leaders]).toDF(
        "id", "component"
    )


def named_components(graph: Graph) -> DataFrame:
    """Return ``(name, component, component_size)`` per vertex, labeling each component by its smallest name."""
    return graph.named_groups(connected_components(graph.edges), "component")


def split_disconnected(assignment: DataFrame, edges: DataFrame) -> DataFrame:
    """Split each community of ``(id, community)`` into the connected components of its induced subgraph."""
    inner_edges = join_vertex_attributes(edges, assignment).filter(
        "src_community = dst_community"
    )
    components = assignment.join(connected_components(inner_edges), "id", "left")
    return materialize(
        components.selectExpr("id", "coalesce(component, id) AS community")
    )


def resolve_leaders(levels: list[DataFrame]) -> DataFrame:
    """Compose ``(id, leader)`` mappings into one, where each level remaps some leaders of the previous level."""
    resolved, *later_levels = levels
    for level in later_levels:
        joined = resolved.join(level.toDF("leader", "next"), "leader", "left")
        resolved = joined.selectExpr("id", "coalesce(next, leader) AS leader")
    return materialize(resolved) if later_levels else resolved


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(id, leader, is_torn)``, where ``is_torn`` flags vertices with conflicting candidate leaders.

    If no vertex is flagged, no edge connects vertices with different leaders.
    """
    prioritized = edges.selectExpr(
        "src",
        "dst",
        f"xxhash64(src, {seed}) AS src_draw",
        f"xxhash64(dst, {seed}) AS dst_draw",
    )
    candidates = prioritized.mapInArrow(
        _vote_by_chunk, "id BIGINT, leader BIGINT, draw BIGINT"
    )
    return aggregate(
        candidates,
        ["id"],
        leader="min_by(leader, draw)",
        is_torn="min(draw) < max(draw)",
    )


def _vote_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= EDGES_PER_CHUNK:
            yield _vote(pa.Table.from_batches(chunk))
            chunk, num_rows = [], 0
    if num_rows:
        yield _vote(pa.Table.from_batches(chunk))


def _vote(edges: pa.Table) -> pa.RecordBatch:
    """Map each endpoint to the vertex with the lowest priority value (``draw``) in its component of ``edges``."""
    src, dst, src_priority, dst_priority = (
        column.to_numpy() for column in edges.columns
    )
    ids, first_index, endpoints = np.unique(
        np.concatenate((src, dst)), return_index=True, return_inverse=True
    )
    priorities = np.concatenate((src_priority, dst_priority))[first_index]
    order = np.argsort(priorities)
    ids = ids[order]
    priorities = priorities[order]
    endpoints = np.argsort(order)[endpoints].reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch(
        {"id": ids, "leader": ids[parent], "draw": priorities[parent]}
    )
