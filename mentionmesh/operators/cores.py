"""K-core decomposition of an id-keyed graph.

Peeling cores sequentially takes one iteration per round of removals for every core. Instead, a few
h-index iterations compute an upper bound on each core number (Montresor, De Pellegrini and Miorandi,
2013), and then all cores are peeled at once, with only the removed vertices sending messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mentionmesh.operators.edges import symmetrize_edges
from mentionmesh.operators.messaging import Arcs
from mentionmesh.operators.peeling import prune_by_support
from mentionmesh.operators.relational import aggregate
from mentionmesh.scratch import Snapshot


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(id, core)``: the largest k such that the vertex is in a subgraph with all degrees at least k."""
    arcs = Arcs(symmetrize_edges(edges.select("src", "dst")))

    def get_lost_support(removed: Snapshot) -> DataFrame:
        return arcs.send(removed.rows, removed.count).selectExpr("dst AS id", "core")

    members = prune_by_support(
        _find_core_candidates(arcs), ["id", "core"], "core", get_lost_support
    )
    return aggregate(members, ["id"], core="CAST(max(core) AS INT)")


def _find_core_candidates(arcs: Arcs) -> DataFrame:
    """Return ``(id, core, support)`` per vertex and candidate core; ``support`` counts neighboring candidates."""
    counts = _count_neighbor_support(arcs, _refine_upper_bounds(arcs)).filter(
        "next_bound < own_bound"
    )
    return counts.selectExpr(
        "id",
        "explode(sequence(next_bound + 1, least(bound, own_bound))) AS core",
        "support",
    )


def _refine_upper_bounds(arcs: Arcs) -> DataFrame:
    """Tighten ``(id, bound)`` as long as an iteration saves more peeling messages than it sends."""
    bounds = Snapshot(
        aggregate(arcs.rows.selectExpr("src AS id"), ["id"], bound="count(*)")
    )
    while True:
        tightened = aggregate(
            _count_neighbor_support(arcs, bounds.rows),
            ["id"],
            previous="max(own_bound)",
            bound="max(least(bound, support))",
            degree="max(support)",
        )
        bounds = bounds.advance(
            tightened, saved="coalesce(sum(double(previous - bound) * degree), 0)"
        )
        if bounds.measured["saved"] <= 4 * arcs.count:
            return bounds.rows


def _count_neighbor_support(arcs: Arcs, bounds: DataFrame) -> DataFrame:
    """For each vertex and distinct ``bound`` in its neighborhood, count neighbors at or above it as ``support``.

    Rows also include the next lower bound and the vertex's own bound. Window partitions stay small even
    for hubs, since the number of distinct degrees is at most about twice the square root of the edge count.
    """
    neighbor_bounds = arcs.send(bounds).selectExpr(
        "dst AS id", "bound", "false AS is_own"
    )
    counts = aggregate(
        neighbor_bounds.union(bounds.selectExpr("id", "bound", "true")),
        ["id", "bound"],
        neighbors="count_if(NOT is_own)",
        is_own="any(is_own)",
    )
    window_spec = "PARTITION BY id ORDER BY bound DESC"
    return counts.selectExpr(
        "id",
        "bound",
        f"sum(neighbors) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS support",
        f"lead(bound, 1, 0) OVER ({window_spec}) AS next_bound",
        "max(IF(is_own, bound, NULL)) OVER (PARTITION BY id) AS own_bound",
    )
