"""Triangle-based community detection, following Prat-Pérez, Dominguez-Sal and Larriba-Pey (WWW 2014).

A vertex's *partners* are the neighbors it shares a triangle with. Its *cohesion* in a community S is

    (its triangles inside S / all its triangles) * partners / (size of S - 1 + partners outside S)

and the objective is to maximize total cohesion. Detection builds an initial assignment greedily and
then moves individual vertices. The paper estimates the gain of a move; here it is computed exactly.

Community assignments are ``(id, community)`` DataFrames with two ``BIGINT`` columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from mentionmesh.operators.components import split_disconnected
from mentionmesh.operators.edges import symmetrize_edges, join_vertex_attributes
from mentionmesh.operators.relational import aggregate, union_all, with_group_aggregates
from mentionmesh.operators.triangles import (
    TRIANGLE_VERTEX_COLUMNS,
    compute_edge_support,
)
from mentionmesh.scratch import Snapshot, materialize

# Chain resolution limits: approximate arcs per task, and the maximum number of dependencies per vertex.
CHAIN_ARCS_PER_TASK = 2_000_000
MAX_CHAIN_WAITS = 64

# Gains below this are floating-point noise.
_NOISE = 1e-12


class TriangleGraph:
    """A graph reduced to its ``triangles``, their edges (``sides``) and per-vertex counts (``totals``)."""

    def __init__(self, triangles: DataFrame):
        self.triangles = materialize(triangles)
        self.sides = materialize(compute_edge_support(self.triangles))
        endpoints = self.sides.selectExpr("explode(array(src, dst)) AS id", "support")
        self.totals = materialize(
            aggregate(
                endpoints, ["id"], partners="count(*)", triangles="sum(support) DIV 2"
            )
        )

    def cohesion(self, assignment: DataFrame) -> DataFrame:
        """Add each vertex's ``triangles``, ``inner_triangles`` and ``cohesion`` to a materialized ``assignment``.

        Vertices missing from it count as outside every community. ``community`` may have any type
        here. ``circle`` is the cohesion denominator, and is null for vertices without triangles.
        """
        assignment = assignment.select("id", "community")
        inner_triangles = join_vertex_attributes(
            self.triangles, assignment, TRIANGLE_VERTEX_COLUMNS
        ).filter("a_community = b_community AND b_community = c_community")
        inner_edges = join_vertex_attributes(self.sides, assignment).filter(
            "src_community = dst_community"
        )
        incidences = inner_triangles.selectExpr(
            "explode(array(a, b, c)) AS id", "true AS is_triangle"
        ).union(inner_edges.selectExpr("explode(array(src, dst))", "false"))
        inner_counts = aggregate(
            incidences,
            ["id"],
            inner_triangles="count_if(is_triangle)",
            inside="count_if(NOT is_triangle)",
        )
        members = with_group_aggregates(assignment, "community", size="count(*)")
        vertex_stats = members.join(self.totals, "id", "left").join(
            inner_counts, "id", "left"
        )
        vertex_stats = vertex_stats.fillna(
            0, ["triangles", "inner_triangles", "inside"]
        )
        return vertex_stats.selectExpr(
            "*", "size - 1 + partners - inside AS circle"
        ).selectExpr(
            "*",
            "IF(triangles = 0, 0, inner_triangles / triangles * partners / circle) AS cohesion",
        )

    def seeds(self) -> DataFrame:
        """Greedily assign triangle vertices to initial communities, each identified by its center's id.

        Vertices are ranked by clustering coefficient, then partner count, both descending, then id.
        A vertex is a center unless an earlier partner is one, in which case it joins the earliest
        such center. All vertices with no undecided earlier partner are decided in parallel (Blelloch,
        Fineman and Shun, SPAA 2012). This stalls when ties create dependency chains; each task then
        also processes a range of ranks sequentially, so a chain costs one iteration per task it
        spans instead of one per vertex.
        """
        ranks = self.totals.selectExpr(
            "id",
            "struct(-triangles / (partners * (partners - 1D)) AS loose, -partners AS few, id) AS rank",
        )
        oriented_edges = Snapshot(
            join_vertex_attributes(self.sides, ranks).selectExpr(
                "IF(src_rank < dst_rank, src, dst) AS earlier",
                "IF(src_rank < dst_rank, dst, src) AS later",
                "least(src_rank, dst_rank) AS rank",
            )
        )
        assigned_dfs = [oriented_edges.rows.limit(0)]
        undecided, is_stalled = oriented_edges, False
        while undecided.count:
            blocked = materialize(
                undecided.rows.selectExpr("later AS earlier").distinct()
            )
            assigned = undecided.rows.join(blocked, "earlier", "left_anti").select(
                "later"
            )
            if is_stalled:
                assigned = assigned.union(
                    _resolve_chain_followers(undecided, blocked, ranks)
                )
            assigned_dfs.append(materialize(assigned.distinct()))
            unassigned = undecided.rows.join(assigned_dfs[-1], "later", "left_anti")
            remaining = Snapshot(
                unassigned.join(
                    assigned_dfs[-1].toDF("earlier"), "earlier", "left_anti"
                ).drop("rank")
            )
            undecided, is_stalled = (
                remaining,
                is_stalled or 2 * remaining.count > undecided.count,
            )
        followers = union_all(
            assigned.selectExpr("later AS earlier") for assigned in assigned_dfs
        )
        center_edges = oriented_edges.rows.join(
            followers, "earlier", "left_anti"
        ).withColumnRenamed("later", "id")
        centers = aggregate(center_edges, ["id"], center="min(rank).id")
        return materialize(
            self.totals.join(centers, "id", "left").selectExpr(
                "id", "coalesce(center, id) AS community"
            )
        )

    def refine(
        self,
        assignment: DataFrame,
        movable: DataFrame | None = None,
        min_progress: float = 0.01,
    ) -> DataFrame:
        """Run :meth:`refined` and return only the ``(id, community)`` assignment."""
        return self.refined(assignment, movable, min_progress).select("id", "community")

    def refined(
        self, assignment: DataFrame, movable: DataFrame | None, min_progress: float
    ) -> DataFrame:
        """Move vertices until an iteration's relative gain in total cohesion is below ``min_progress``.

        Each iteration tries all improving moves at once. If they conflict, it falls back to moves
        between disjoint pairs of communities, whose gains are additive. The total therefore never
        decreases, and increases whenever any single move could improve it. If ``movable`` is given,
        only those ids move. Community ids must be non-negative, because a vertex that becomes a
        singleton gets ``-1 - id``. Returns the :meth:`cohesion` of the final assignment.
        """
        current = self._scored(assignment)
        while True:
            moves = Snapshot(self.best_moves(current.rows, movable))
            if not moves.count:
                break
            score = current.measured["score"]
            candidate = self._scored(_apply_moves(current.rows, moves.rows))
            if candidate.measured["score"] <= score * (1 + _NOISE):
                candidate = self._scored(
                    _apply_moves(current.rows, _select_independent_moves(moves.rows))
                )
            current.discard()
            current = candidate
            if current.measured["score"] < score * (1 + min_progress):
                break
        return current.rows

    def detect(self, min_progress: float = 0.01) -> DataFrame:
        """Seed and refine communities, then split disconnected ones; splitting never lowers cohesion."""
        return split_disconnected(
            self.refine(self.seeds(), min_progress=min_progress), self.sides
        )

    def best_moves(
        self, scored: DataFrame, movable: DataFrame | None = None
    ) -> DataFrame:
        """Return each vertex's best move as ``(id, community, target, gain)``, if it increases total cohesion.

        ``scored`` is a materialized result of :meth:`cohesion`. When a vertex joins or leaves a
        community, the denominator (``circle``) of every member except its partners changes by one;
        that effect is summed per community and the partners' contribution subtracted. The partners
        gain or lose the triangles they share with it, each contributing a fixed amount (``worth``).
        """
        effects = scored.selectExpr(
            "*",
            "partners / (nullif(triangles, 0) * double(circle)) AS worth",
            "coalesce(-cohesion / (circle + 1), 0) AS if_larger",
            "coalesce(try_divide(cohesion, circle - 1), 0) AS if_smaller",
        )
        communities = materialize(
            aggregate(
                effects,
                ["community"],
                size="max(size)",
                larger="sum(if_larger)",
                smaller="sum(if_smaller)",
            )
        )
        eligible = effects.filter("triangles > 0").drop("size")
        if movable is not None:
            eligible = eligible.join(movable, "id", "left_semi")

        labeled_triangles = join_vertex_attributes(
            self.triangles,
            effects.select("id", "community", "worth"),
            TRIANGLE_VERTEX_COLUMNS,
        )
        closed_triangles = labeled_triangles.selectExpr(
            """stack(3, a, b_community, c_community, b_worth + c_worth,
                        b, a_community, c_community, a_worth + c_worth,
                        c, a_community, b_community, a_worth + b_worth) AS (id, target, other, at_stake)"""
        ).filter("target = other")
        partner_effects = symmetrize_edges(self.sides).join(
            effects.withColumnRenamed("id", "dst"), "dst"
        )
        target_stats = aggregate(
            union_all(
                [
                    closed_triangles,
                    partner_effects.selectExpr(
                        "src AS id", "community AS target", "if_larger", "if_smaller"
                    ),
                    eligible.selectExpr("id", "community AS target", "if_smaller"),
                ]
            ),
            ["id", "target"],
            closed="count(at_stake)",
            at_stake="coalesce(sum(at_stake), 0)",
            partners_there="count(if_larger)",
            spared_larger="sum(if_larger)",
            spared_smaller="sum(if_smaller)",
        )
        # Joining a community without closing a triangle in it is never better than becoming a singleton.
        candidates = target_stats.join(eligible, "id").filter(
            "closed > 0 OR target = community"
        )
        candidates = candidates.join(
            communities.withColumnRenamed("community", "target"), "target"
        ).selectExpr(
            "id",
            "community",
            "target",
            "IF(target = community, smaller - spared_smaller - at_stake - cohesion, NULL) AS leaving",
            """IF(target = community, 0, larger - spared_larger + at_stake
                  + closed / triangles * partners / (size + partners - partners_there)) AS joining""",
        )
        best = aggregate(
            candidates,
            ["id", "community"],
            target="max(struct(round(joining, 12), IF(target = community, -1 - id, target) AS target)).target",
            gain="max(leaving) + max(joining)",
        )
        return best.filter(f"gain > {_NOISE}")

    def _scored(self, assignment: DataFrame) -> Snapshot:
        return Snapshot(self.cohesion(assignment), score="sum(cohesion)")


def _resolve_chain_followers(
    undecided: Snapshot, blocked: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Find the ``later`` vertices that join a center by scanning each range partition in rank order."""
    eligible = aggregate(undecided.rows, ["later"], waits="count(*)").filter(
        f"waits <= {MAX_CHAIN_WAITS}"
    )
    arcs = undecided.rows.join(materialize(eligible), "later", "left_semi")
    arcs = arcs.join(blocked.withColumn("is_waiting", lit(True)), "earlier", "left")
    dependencies = aggregate(
        arcs,
        ["later"],
        earlier="collect_list(earlier)",
        is_claimed="any(is_waiting IS NULL)",
    )
    partitioned = dependencies.join(
        ranks.toDF("later", "rank"), "later"
    ).repartitionByRange(undecided.count // CHAIN_ARCS_PER_TASK + 1, "rank")
    return partitioned.sortWithinPartitions("rank").mapInArrow(
        _walk_chains, "later BIGINT"
    )


def _walk_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    centers, followers = set(), set()
    for batch in batches:
        new_followers = []
        for vertex, earlier, has_center in zip(
            *batch.select(["later", "earlier", "is_claimed"]).to_pydict().values()
        ):
            if has_center or not centers.isdisjoint(earlier):
                followers.add(vertex)
                new_followers.append(vertex)
            elif followers.issuperset(earlier):
                centers.add(vertex)
        yield pa.record_batch({"later": pa.array(new_followers, pa.int64())})


def _apply_moves(assignment: DataFrame, moves: DataFrame) -> DataFrame:
    joined = assignment.join(moves.select("id", "target"), "id", "left")
    return materialize(
        joined.selectExpr("id", "coalesce(target, community) AS community")
    )


def _select_independent_moves(moves: DataFrame) -> DataFrame:
    """Keep the moves that have the highest gain in both their source and target communities."""
    community_moves = moves.selectExpr(
        "explode(array(community, target)) AS touched",
        "struct(gain, id, target) AS move",
    )
    top_moves = aggregate(community_moves, ["touched"], move="max(move)").select(
        "move.*"
    )
    return aggregate(top_moves, ["id", "target"], wins="count(*)").filter("wins = 2")
