"""Weighted community detection: label propagation, modularity optimization, and labelling of new vertices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from mentionmesh.operators.blocks import VertexProgram, Messages, iterate_in_blocks
from mentionmesh.operators.components import resolve_leaders, split_disconnected
from mentionmesh.operators.edges import symmetrize_edges, join_vertex_attributes
from mentionmesh.operators.parcels import VertexColumns, run_starts
from mentionmesh.operators.relational import aggregate, union_all, with_group_aggregates
from mentionmesh.scratch import Snapshot, materialize


def propagate_labels(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Run ``iterations`` rounds of weighted label propagation and return ``(id, community)`` per non-isolated vertex.

    Labels start as vertex ids and update synchronously. Each vertex votes for its own label with its
    maximum edge weight, which prevents two neighbors from swapping labels indefinitely.
    """
    arcs = symmetrize_edges(edges)
    vertices = materialize(
        aggregate(
            arcs.withColumnRenamed("src", "id"),
            ["id"],
            degree="count(*)",
            own="max(weight)",
        )
    )
    self_loops = vertices.selectExpr("id AS src", "id AS dst", "own AS weight")
    labels = iterate_in_blocks(
        arcs.unionByName(self_loops),
        vertices.drop("own"),
        _LabelPropagationProgram(),
        iterations,
    )
    return labels.toDF("id", "community")


class _LabelPropagationProgram(VertexProgram):
    """Assign each vertex the label with the highest total weight, breaking ties by smallest label."""

    value_type = "BIGINT"

    def pool(self, votes: Messages) -> Messages:
        sorted_votes = votes.take(np.lexsort((votes.values, votes.places)))
        starts = run_starts(sorted_votes.places, sorted_votes.values)
        return sorted_votes.take(starts)._replace(
            weights=np.add.reduceat(sorted_votes.weights, starts)
        )

    def settle(self, votes: Messages) -> Messages:
        totals = self.pool(votes)
        starts = run_starts(totals.places)
        max_weights = np.repeat(
            np.maximum.reduceat(totals.weights, starts),
            np.diff(starts, append=totals.places.size),
        )
        top_labels = totals.take(totals.weights == max_weights)
        return top_labels.take(run_starts(top_labels.places))

    def update(
        self, vertices: VertexColumns, messages: Messages, number: int
    ) -> np.ndarray:
        return messages.values if number else vertices["id"]


def extend_labels(edges: DataFrame, seed_labels: DataFrame) -> DataFrame:
    """Propagate ``(id, community)`` seed labels one hop per ``wave``, leaving assigned labels unchanged.

    Arcs into labelled vertices are pruned as the frontier advances, so each iteration does less work.
    """
    frontiers = [Snapshot(seed_labels)]
    remaining_arcs = symmetrize_edges(edges)
    while frontiers[-1].count:
        frontier = frontiers[-1].rows
        remaining_arcs = materialize(
            remaining_arcs.join(frontier.selectExpr("id AS dst"), "dst", "left_anti")
        )
        frontiers.append(
            Snapshot(
                _select_max_weight_label(
                    remaining_arcs.join(frontier.withColumnRenamed("id", "src"), "src")
                )
            )
        )
    return union_all(
        level.rows.selectExpr("id", "community", f"{hop} AS wave")
        for hop, level in enumerate(frontiers)
    )


def modularity_communities(edges: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Find connected, high-modularity communities and return ``(id, community)`` per non-isolated vertex.

    Starting from the connected components of each :func:`propagate_labels` community, each pass merges
    many adjacent communities and contracts the graph. Every pass increases modularity. Iteration stops
    when no merge has a positive gain, or both the best merge and the last pass gain less than ``tolerance``.
    """
    initial_leaders = split_disconnected(propagate_labels(edges), edges).toDF(
        "id", "leader"
    )
    levels = [initial_leaders]
    community_edges = Snapshot(
        _contract_edges(edges, initial_leaders), total="sum(weight)"
    )
    total_weight = community_edges.measured["total"]
    modularity = -1.0
    while community_edges.count:
        volumes = Snapshot(
            aggregate(
                symmetrize_edges(community_edges.rows),
                ["src"],
                volume=f"sum(weight) / {2 * total_weight}D",
                inner=f"sum(IF(src = dst, weight, 0)) / {2 * total_weight}D",
            ),
            modularity="sum(inner - volume * volume)",
        )
        improvement = volumes.measured["modularity"] - modularity
        modularity = volumes.measured["modularity"]
        candidates = Snapshot(
            _find_merge_candidates(community_edges.rows, volumes.rows, total_weight),
            best="max(gain)",
        )
        if (
            not candidates.count
            or max(candidates.measured["best"], improvement) < tolerance
        ):
            break
        levels.append(materialize(_select_compatible_merges(candidates.rows)))
        community_edges = community_edges.advance(
            _contract_edges(community_edges.rows, levels[-1])
        )
    return resolve_leaders(levels).toDF("id", "community")


def _select_max_weight_label(votes: DataFrame) -> DataFrame:
    """Select the ``community`` with the highest total weight for each ``dst``, breaking ties by smallest label."""
    totals = aggregate(
        votes.withColumnRenamed("dst", "id"), ["id", "community"], weight="sum(weight)"
    )
    return aggregate(
        totals, ["id"], community="min(struct(-weight, community)).community"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Contract each group into one vertex, summing edge weights. Intra-group edges become self-loops."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint, "left"
        )
    endpoint_exprs = "coalesce(src_leader, src), coalesce(dst_leader, dst)"
    remapped = edges.selectExpr(
        f"least({endpoint_exprs}) AS src",
        f"greatest({endpoint_exprs}) AS dst",
        "weight",
    )
    return aggregate(remapped, ["src", "dst"], weight="sum(weight)")


def _find_merge_candidates(
    community_edges: DataFrame, volumes: DataFrame, total_weight: int
) -> DataFrame:
    """Return ``(id, volume, gain, leader)`` for each community's best positive-gain merge into a larger neighbor."""
    pairs = join_vertex_attributes(
        community_edges.filter("src <> dst"), volumes.select("src", "volume")
    )
    endpoint_exprs = ", ".join(
        f"struct({endpoint}_volume AS volume, {endpoint} AS id)"
        for endpoint in ("src", "dst")
    )
    candidates = pairs.selectExpr(
        f"least({endpoint_exprs}).id AS id",
        "least(src_volume, dst_volume) AS volume",
        f"weight / {total_weight}D - 2 * src_volume * dst_volume AS gain",
        f"greatest({endpoint_exprs}).id AS leader",
    )
    best = aggregate(
        candidates.filter("gain > 0"),
        ["id", "volume"],
        best="max(struct(gain, leader))",
    )
    return best.select("id", "volume", "best.*")


def _select_compatible_merges(candidates: DataFrame) -> DataFrame:
    """Select merges guaranteed to increase modularity when applied together, always including the best one.

    A community is either a merge source or a target, whichever gains more. Sources with the same leader
    also merge with each other, so all but the best of them must gain enough to offset that penalty.
    """
    best_incoming = aggregate(
        candidates, ["leader"], rival="max(struct(gain, id))"
    ).withColumnRenamed("leader", "id")
    eligible = materialize(
        candidates.join(best_incoming, "id", "left").filter(
            "rival IS NULL OR struct(gain, id) > rival"
        )
    )
    merges = eligible.join(eligible.selectExpr("id AS leader"), "leader", "left_anti")
    merge_stats = with_group_aggregates(
        merges, "leader", crowd="sum(volume)", first="max(struct(gain, id)).id"
    )
    return merge_stats.filter(
        "id = first OR gain > 2 * volume * (crowd - volume)"
    ).select("id", "leader")
