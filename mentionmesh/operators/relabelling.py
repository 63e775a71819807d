"""Incrementally update triangle-based communities around a few vertices, using their triangles and vertex statistics.

The statistics (``tallies``) have the schema ``(name, community, triangles, partners, inner_triangles, inside)``:
a vertex's triangle and triangle-neighbor counts, overall and within its community. Together with the
community size, they fully determine its cohesion. Unlabeled vertices are singletons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mentionmesh.operators.cohesion import TriangleGraph
from mentionmesh.operators.edges import join_vertex_attributes
from mentionmesh.operators.relational import (
    aggregate,
    with_row_numbers,
    union_all,
    with_group_aggregates,
)
from mentionmesh.operators.triangles import TRIANGLE_VERTEX_COLUMNS
from mentionmesh.scratch import materialize

COUNTS = ("triangles", "partners", "inner_triangles", "inside")

_EXTERNAL_PARTNERS_EXPR = "partners - inside AS outside"
_COHESION_NUMERATOR_EXPR = (
    "coalesce(try_divide(inner_triangles, triangles) * partners, 0)"
)


def compute_triangle_stats(
    triangles: DataFrame, edges: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute the per-vertex :data:`COUNTS` contributed by ``triangles`` and ``edges``, given materialized ``labels``."""
    labels = labels.select(labels.columns[0], "community")
    triangle_vertices = join_vertex_attributes(
        triangles, labels, TRIANGLE_VERTEX_COLUMNS
    ).selectExpr(
        "explode(array(a, b, c))",
        "true",
        "a_community = b_community AND b_community = c_community",
    )
    endpoints = join_vertex_attributes(edges, labels).selectExpr(
        "explode(array(src, dst))", "false", "src_community = dst_community"
    )
    return aggregate(
        triangle_vertices.union(endpoints).toDF(
            labels.columns[0], "is_triangle", "is_inner"
        ),
        labels.columns[:1],
        triangles="count_if(is_triangle)",
        partners="count_if(NOT is_triangle)",
        inner_triangles="count_if(is_triangle AND is_inner)",
        inside="count_if(NOT is_triangle AND is_inner)",
    )


def aggregate_community_stats(
    added: DataFrame, removed: DataFrame | None = None, base: DataFrame | None = None
) -> DataFrame:
    """Return ``(community, outside, members, merit)``: ``base`` plus ``added`` minus ``removed`` vertex statistics.

    At any community size, members with the same external neighbor count (``outside``) have total cohesion
    ``merit / (size - 1 + outside)``, so a few rows summarize an arbitrarily large community.
    """
    deltas = [
        tallies.selectExpr(
            "community",
            _EXTERNAL_PARTNERS_EXPR,
            f"{sign}L AS members",
            f"{sign} * {_COHESION_NUMERATOR_EXPR} AS merit",
        )
        for sign, tallies in ((1, added), (-1, removed))
        if tallies is not None
    ]
    combined = union_all(deltas if base is None else [base, *deltas]).filter(
        "community IS NOT NULL"
    )
    return aggregate(
        combined, ["community", "outside"], members="sum(members)", merit="sum(merit)"
    )


class _Neighborhood(TriangleGraph):
    """A triangle subgraph. Its vertices' other edges and the aggregates of all other vertices are held constant."""

    def __init__(self, triangles: DataFrame, tallies: DataFrame, rest: DataFrame):
        super().__init__(triangles)
        local_stats = compute_triangle_stats(
            self.triangles, self.sides, tallies
        ).selectExpr("id", "inner_triangles AS t", "inside AS s")
        nonlocal_exprs = [
            "inner_triangles - t AS other_triangles",
            "inside - s AS other_partners",
        ]
        self._fixed = materialize(
            tallies.join(local_stats, "id").selectExpr(
                "id", "triangles", "partners", *nonlocal_exprs
            )
        )
        self._rest = materialize(rest)

    def cohesion(self, assignments: DataFrame) -> DataFrame:
        assignments = assignments.select("id", "community").dropna()
        local_stats = compute_triangle_stats(
            self.triangles, self.sides, assignments
        ).select("id", "inner_triangles", "inside")
        vertex_stats = assignments.join(local_stats, "id").join(self._fixed, "id")
        vertex_stats = vertex_stats.withColumns(
            {
                "inner_triangles": col("inner_triangles") + col("other_triangles"),
                "inside": col("inside") + col("other_partners"),
            }
        ).selectExpr(
            "id",
            "community",
            *COUNTS,
            _EXTERNAL_PARTNERS_EXPR,
            f"{_COHESION_NUMERATOR_EXPR} AS merit",
            "1L AS members",
        )
        combined = materialize(union_all([vertex_stats, self._rest]))
        with_size = with_group_aggregates(combined, "community", size="sum(members)")
        with_denominator = with_size.selectExpr("*", "size - 1 + outside AS circle")
        return with_denominator.selectExpr(
            "*", "coalesce(try_divide(merit, circle), 0) AS cohesion"
        )


def reassign_communities(
    triangles: DataFrame,
    candidates: DataFrame,
    tallies: DataFrame,
    community_stats: DataFrame,
    min_progress: float,
) -> DataFrame:
    """Move ``candidates`` to their best-fitting communities and return updated ``tallies`` for the triangles' vertices.

    ``triangles`` must hold all triangles of the candidates, and ``community_stats`` must cover their
    vertices' communities. Candidates with no intra-community triangle may first form new communities.
    The graph's total cohesion never decreases. Unlabeled communities are identified by a number in ``group``.
    """
    indexed = with_row_numbers(tallies, ["name"], "id").withColumnRenamed(
        "community", "label"
    )
    # Even IDs are reserved for communities identified by a member's vertex ID.
    labels = materialize(
        aggregate(
            indexed.dropna(subset="label"), ["label"], community="2 * min(id) + 1"
        )
    )
    members = indexed.join(labels, "label", "left")
    members = members.selectExpr(
        "id", "coalesce(community, 2 * id) AS community", *COUNTS
    )
    members = materialize(members)
    ids = indexed.select("name", "id")
    remaining_stats = (
        aggregate_community_stats(tallies.limit(0), tallies, community_stats)
        .filter("members > 0")
        .withColumnRenamed("community", "label")
    )
    indexed_triangles = join_vertex_attributes(
        triangles, ids, TRIANGLE_VERTEX_COLUMNS
    ).selectExpr(*(f"{column}_id AS {column}" for column in TRIANGLE_VERTEX_COLUMNS))
    graph = _Neighborhood(
        indexed_triangles, members, remaining_stats.join(labels, "label").drop("label")
    )
    candidate_ids = materialize(ids.join(candidates, "name", "left_semi").select("id"))

    # Seed new communities, since single-vertex moves can't group vertices that have no intra-community triangle.
    unclustered = (
        members.filter("inner_triangles = 0").join(candidate_ids, "id").select("id")
    )
    seeds = (
        TriangleGraph(
            join_vertex_attributes(
                graph.triangles, materialize(unclustered), TRIANGLE_VERTEX_COLUMNS
            )
        )
        .seeds()
        .toDF("id", "center")
    )
    initial = members.join(seeds, "id", "left").selectExpr(
        "id", "coalesce(2 * center, community) AS community"
    )
    refined = (
        graph.refined(materialize(initial), candidate_ids, min_progress)
        .join(ids, "id")
        .join(labels, "community", "left")
    )
    return refined.selectExpr(
        "name",
        "label AS community",
        "nvl2(label, NULL, string(community)) AS group",
        *COUNTS,
    )
