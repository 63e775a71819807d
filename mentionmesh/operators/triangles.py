"""Triangle enumeration and triangle-based metrics for an undirected edge table.

Each edge is oriented from its lower-degree to its higher-degree endpoint. This bounds out-degree by
``sqrt(2 * edges)`` and leaves hubs with almost no outgoing edges, so adjacency lists stay short and
a hub's neighbor pairs are never generated. Each triangle is found once, as a common out-neighbor of
an edge's endpoints (Schank and Wagner, WEA 2005).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, expr

from mentionmesh.operators.edges import sample_edges_by_hash, join_vertex_attributes
from mentionmesh.operators.peeling import AppendOnlyTable, prune_by_support
from mentionmesh.operators.relational import aggregate, matching, prefilter_by_keys
from mentionmesh.scratch import Snapshot, materialize

TRIANGLE_VERTEX_COLUMNS = ("a", "b", "c")
_TRIANGLE_EDGES_EXPR = "stack(3, a, b, a, c, b, c) AS (src, dst)"


def list_triangles(edges: DataFrame, greatest: str | None = None) -> DataFrame:
    """Return one row ``a < b < c`` per triangle in the materialized ``edges`` table.

    If ``greatest`` names an edge column, also return its maximum over each triangle's three edges.
    """
    adjacency = materialize(_build_forward_adjacency(edges, greatest))
    triangles = _with_closing_vertices(
        _explode_forward_edges(adjacency), adjacency
    ).selectExpr("*", "explode(closing) AS third")
    extra_exprs = []
    if greatest:
        edge_value_exprs = (
            f"{prefix}values[array_position({prefix}ahead, third) - 1]"
            for prefix in ("", "dst_")
        )
        extra_exprs = [f"greatest(value, {', '.join(edge_value_exprs)}) AS {greatest}"]
    return triangles.selectExpr(
        "least(src, dst, third) AS a",
        "greatest(least(src, dst), least(greatest(src, dst), third)) AS b",
        "greatest(src, dst, third) AS c",
        *extra_exprs,
    )


def find_new_triangles_by_batch(edges: DataFrame, additions: DataFrame) -> DataFrame:
    """Return ``(a, b, c, batch_no)`` for each new triangle and the batch that completes it.

    ``additions`` holds ``(batch_no, src, dst)`` rows. Every edge of a new triangle shares an
    endpoint with an added edge, so other edges are skipped.
    """
    sentinel_batch_no = -(2**31) - 1
    added_edges = materialize(
        aggregate(additions, ["src", "dst"], batch_no="bigint(min(batch_no))")
    )
    endpoints = Snapshot(
        added_edges.selectExpr("explode(array(src, dst)) AS id").distinct()
    )
    incident_edges = prefilter_by_keys(
        edges.selectExpr("src", "dst", "explode(array(src, dst)) AS id"),
        endpoints.rows,
        endpoints.count,
    )
    incident_edges = incident_edges.selectExpr(
        "src", "dst", f"{sentinel_batch_no}L AS batch_no"
    )
    candidate_edges = materialize(
        aggregate(
            incident_edges.union(added_edges), ["src", "dst"], batch_no="min(batch_no)"
        )
    )
    new_triangles = list_triangles(candidate_edges, greatest="batch_no").filter(
        col("batch_no") > sentinel_batch_no
    )
    return new_triangles.withColumn("batch_no", col("batch_no").cast("int"))


def compute_edge_support(triangles: DataFrame) -> DataFrame:
    """Count the triangles containing each edge, as ``(src, dst, support)``. Edges with no support are omitted."""
    return aggregate(
        triangles.selectExpr(_TRIANGLE_EDGES_EXPR), ["src", "dst"], support="count(*)"
    )


def compute_clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree, triangles, clustering)``, where ``clustering`` is the local clustering coefficient."""
    endpoints = edges.selectExpr("explode(array(src, dst)) AS id", "false AS is_corner")
    triangle_vertices = list_triangles(edges).selectExpr(
        "explode(array(a, b, c)) AS id", "true AS is_corner"
    )
    vertex_counts = aggregate(
        endpoints.union(triangle_vertices),
        ["id"],
        degree="count_if(NOT is_corner)",
        triangles="count_if(is_corner)",
    )
    return vertex_counts.selectExpr(
        "*", "IF(degree < 2, 0, 2 * triangles / (degree * (degree - 1D))) AS clustering"
    )


def overlap(edges: DataFrame) -> DataFrame:
    """Add each edge's common neighbor count (``shared``) and neighborhood ``overlap``.

    Overlap is the Jaccard similarity of the endpoints' neighbors, excluding the endpoints themselves.
    """
    edge_support = compute_edge_support(list_triangles(edges)).toDF(
        "_low", "_high", "shared"
    )
    keyed_edges = edges.selectExpr(
        "*", "least(src, dst) AS _low", "greatest(src, dst) AS _high"
    )
    edges_with_counts = (
        join_vertex_attributes(keyed_edges, _compute_degrees(edges))
        .join(edge_support, ["_low", "_high"], "left")
        .fillna(0, ["shared"])
    )
    overlap_expr = "coalesce(try_divide(shared, src_degree + dst_degree - 2 - shared), 0) AS overlap"
    return edges_with_counts.selectExpr(*edges.columns, "shared", overlap_expr)


def compute_truss(edges: DataFrame, min_support: int) -> DataFrame:
    """Return ``(src, dst, support)`` for the maximal subgraph with at least ``min_support`` triangles per edge.

    Triangles are enumerated and counted once. Each iteration decrements edge support for the triangles it removes.
    """
    triangles = materialize(list_triangles(edges))
    removed_triangles = AppendOnlyTable()

    def compute_support_decrements(removed_edges: Snapshot) -> DataFrame:
        affected = Snapshot(
            matching(
                triangles.selectExpr("*", _TRIANGLE_EDGES_EXPR),
                removed_edges,
                ["src", "dst"],
            )
            .select(*TRIANGLE_VERTEX_COLUMNS)
            .distinct()
        )
        if removed_triangles.parts:
            affected = affected.advance(
                affected.rows.join(
                    matching(
                        removed_triangles.rows, affected, [*TRIANGLE_VERTEX_COLUMNS]
                    ),
                    [*TRIANGLE_VERTEX_COLUMNS],
                    "left_anti",
                )
            )
        removed_triangles.add(affected)
        # Duplicate edges cause a triangle to be counted more than once, so decrement for every occurrence.
        return matching(triangles, affected, [*TRIANGLE_VERTEX_COLUMNS]).selectExpr(
            _TRIANGLE_EDGES_EXPR
        )

    return prune_by_support(
        compute_edge_support(triangles),
        ["src", "dst"],
        str(min_support),
        compute_support_decrements,
    )


def estimate_triangles(
    edges: DataFrame, relative_error: float = 0.05, failure_probability: float = 1e-4
) -> int:
    """Estimate the triangle count within ``relative_error``, with confidence of about ``1 - failure_probability``.

    Adjacency lists are intersected only for a hash-based sample of edges. The longest list bounds
    the triangles found per edge, so a Chernoff bound gives the number needed for a reliable
    estimate. The sample grows until it yields that many or covers all edges, giving an exact count.
    """
    adjacency = Snapshot(
        _build_forward_adjacency(edges),
        edges="sum(size(ahead))",
        longest="max(size(ahead))",
    )
    if not adjacency.count:
        return 0
    required_count = (
        3
        * math.log(2 / failure_probability)
        * adjacency.measured["longest"]
        / relative_error**2
    )
    fraction = min(1.0, required_count / adjacency.measured["edges"])
    while True:
        sampled_edges = _with_closing_vertices(
            sample_edges_by_hash(_explode_forward_edges(adjacency.rows), fraction),
            adjacency.rows,
        )
        triangle_count = sampled_edges.selectExpr(
            "coalesce(sum(size(closing)), 0)"
        ).first()[0]
        if triangle_count >= required_count or fraction == 1.0:
            adjacency.discard()
            return round(triangle_count / fraction)
        fraction = min(1.0, fraction * 1.5 * required_count / max(triangle_count, 1))


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return materialize(
        aggregate(
            edges.selectExpr("explode(array(src, dst)) AS id"),
            ["id"],
            degree="count(*)",
        )
    )


def _build_forward_adjacency(
    edges: DataFrame, value_col: str | None = None
) -> DataFrame:
    """Return ``(src, ahead)``, listing each vertex's neighbors with a higher ``(degree, id)``, sorted by that key.

    If ``value_col`` is given, the parallel array ``values`` holds that column for each edge.
    """
    is_forward = "(src_degree < dst_degree OR (src_degree = dst_degree AND src < dst))"
    forward_edges = join_vertex_attributes(edges, _compute_degrees(edges)).withColumns(
        {
            "src": expr(f"IF({is_forward}, src, dst)"),
            "dst": expr(f"IF({is_forward}, dst, src)"),
        }
    )
    fields = ["degree", "dst", *([value_col] if value_col else [])]
    # Repartition first: a task sees too few edges per vertex to benefit from map-side aggregation.
    forward_edges = (
        forward_edges.withColumn("degree", F.greatest("src_degree", "dst_degree"))
        .select("src", *fields)
        .repartition("src")
    )
    adjacency = aggregate(
        forward_edges,
        ["src"],
        arcs=f"sort_array(collect_list(struct({', '.join(fields)})))",
    )
    return adjacency.selectExpr(
        "src",
        "arcs.dst AS ahead",
        *([f"arcs.{value_col} AS values"] if value_col else []),
    )


def _explode_forward_edges(adjacency: DataFrame) -> DataFrame:
    """Explode adjacency lists into edges, each with the list entries that follow its ``dst``.

    Earlier entries are dropped because they cannot be out-neighbors of ``dst``.
    """
    forward_edges = adjacency.selectExpr(
        "*", "posexplode(slice(ahead, 1, size(ahead) - 1)) AS (at, dst)"
    )
    suffix_exprs = [
        f"slice({column}, at + 2, size({column})) AS {column}"
        for column in adjacency.columns[1:]
    ]
    return forward_edges.selectExpr(
        "src",
        "dst",
        *(["values[at] AS value"] if "values" in adjacency.columns else []),
        *suffix_exprs,
    )


def _with_closing_vertices(forward_edges: DataFrame, adjacency: DataFrame) -> DataFrame:
    return join_vertex_attributes(forward_edges, adjacency, ["dst"]).withColumn(
        "closing", array_intersect("ahead", "dst_ahead")
    )
