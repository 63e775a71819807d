"""Operators on a vertex table keyed by ``name``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from mentionmesh.functions.names import normalize_name
from mentionmesh.operators.edges import symmetrize_edges
from mentionmesh.operators.relational import aggregate, union_all, with_group_aggregates
from mentionmesh.scratch import materialize

# Attributes set by each writer type.
WRITER_ATTRIBUTES = {
    "bulk": ("community", "fullrun"),
    "label": ("community", "fullrun"),
    "stream": ("comm2", "fullrun"),
}


def seed_vertices(names: DataFrame, label_col: str = "community") -> DataFrame:
    """Initialize vertices for newly mentioned people, setting ``label_col`` to the name and ``fullrun`` to false."""
    return names.withColumns({label_col: col("name"), "fullrun": lit(False)})


def reset_communities(vertices: DataFrame) -> DataFrame:
    """Discard both stored labels and assign each vertex to a singleton community."""
    return vertices.drop("comm2").withColumn("community", col("name"))


def resolve_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each member's ``community`` id with its label from ``(id, community)``, or null if unmatched."""
    labelled_members = members.selectExpr("name", "community AS id").join(
        labels, "id", "left"
    )
    return labelled_members.select("name", "community")


def collapse_writes_to_upserts(writes: DataFrame) -> DataFrame:
    """Merge partial writes into one upsert per name, keeping the latest values by ``(written_at, write_id)``.

    ``keeps_<attribute>`` is true if no write set the attribute, to distinguish that from an explicit null.
    """
    writers_by_attribute: dict[str, list[str]] = {}
    for writer, attributes in WRITER_ATTRIBUTES.items():
        for attribute in attributes:
            writers_by_attribute.setdefault(attribute, []).append(writer)
    agg_exprs = []
    for attribute, writers in writers_by_attribute.items():
        order_key = when(col("writer").isin(writers), struct("written_at", "write_id"))
        agg_exprs.append(max_by(attribute, order_key).alias(attribute))
        agg_exprs.append((count(order_key) == 0).alias(f"keeps_{attribute}"))
    valid_writes = writes.filter(
        col("name").isNotNull() & col("writer").isin(list(WRITER_ATTRIBUTES))
    )
    return valid_writes.groupBy("name").agg(*agg_exprs)


def remove_people(
    vertices: DataFrame, edges: DataFrame, people: DataFrame
) -> DataFrame:
    """Remove ``people``, which must be deduplicated, and null out labels that reference them.

    Vertices that lose an edge or their ``community`` label have ``fullrun`` set to false.
    """
    affected_neighbors = (
        symmetrize_edges(edges)
        .join(people.toDF("src"), "src", "left_semi")
        .select("dst")
        .distinct()
    )
    remaining_vertices = vertices.join(people, "name", "left_anti")
    for column, names in (
        ("name", affected_neighbors),
        ("community", people),
        ("comm2", people),
    ):
        remaining_vertices = remaining_vertices.join(
            names.toDF(column).withColumn(f"hit_{column}", lit(True)), column, "left"
        )
    return remaining_vertices.selectExpr(
        "name",
        "IF(hit_community, NULL, community) AS community",
        "IF(hit_comm2, NULL, comm2) AS comm2",
        "IF(hit_name OR hit_community, false, fullrun) AS fullrun",
    )


def resolve_canonical_names(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Map every name to its canonical name, as ``(name, survivor)``.

    Among names with the same :func:`normalize_name` key, select the one with the highest total
    edge weight, breaking ties by the smallest name.
    """
    strengths = aggregate(
        _union_endpoints_and_vertices(vertices, edges),
        ["name"],
        strength="coalesce(sum(weight), 0)",
    )
    normalized_names = materialize(
        strengths.withColumn("spelling", normalize_name("name"))
    )
    canonical_names = with_group_aggregates(
        normalized_names, "spelling", survivor="min(struct(-strength, name)).name"
    )
    return canonical_names.select("name", "survivor")


def compute_vertex_degrees(
    vertices: DataFrame, edges: DataFrame, threshold: int = 1
) -> DataFrame:
    """Compute each vertex's ``degree``, ``strength`` and count of edges above ``threshold`` in one shuffle."""
    degrees = aggregate(
        _union_endpoints_and_vertices(vertices, edges),
        ["name"],
        stored="any(stored)",
        degree="count(weight)",
        strength="coalesce(sum(weight), 0)",
        strong_degree=f"count_if(weight > {threshold})",
    )
    return degrees.filter("stored").drop("stored")


def union_with_table_counts(
    matched_rows: DataFrame, vertices: DataFrame, edges: DataFrame
) -> DataFrame:
    """Union the vertex and edge table row counts with ``matched_rows``; ``kind`` identifies the row type."""
    table_counts = (
        table.selectExpr(
            f"'{kind}' AS kind", "'' AS src", "'' AS dst", "count(*) AS amount"
        )
        for kind, table in (("vertex_count", vertices), ("edge_count", edges))
    )
    return union_all(
        [*table_counts, matched_rows.withColumnRenamed("weight", "amount")]
    )


def build_vertex_profiles(
    names: DataFrame, vertices: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each name's ``known`` flag, labels, and outgoing edge count, total weight and top destination."""
    agg_exprs = {
        "out_edges": "count(*)",
        "out_weight": "sum(weight)",
        "top_dst": "min(struct(-weight, dst)).dst",
    }
    vertex_attributes = vertices.selectExpr(
        "name", "true AS known", "community", "fullrun"
    )
    outgoing_stats = aggregate(edges, [col("src").alias("name")], **agg_exprs)
    profiles = (
        names.select("name")
        .join(vertex_attributes, "name", "left")
        .join(outgoing_stats, "name", "left")
    )
    return profiles.fillna({"known": False, "out_edges": 0, "out_weight": 0})


def audit_graph_tables(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return row counts and referential integrity metrics for both tables as ``(measure, total)`` rows."""
    name_flags = aggregate(
        _union_endpoints_and_vertices(vertices, edges),
        ["name"],
        stored="count(stored) > 0",
        linked="count(weight) > 0",
    )
    unmatched_names = materialize(name_flags.filter("stored <> linked"))
    missing_vertices = unmatched_names.filter("linked").select("name", "linked")
    for endpoint in ("src", "dst"):
        edges = edges.join(
            missing_vertices.toDF(endpoint, f"{endpoint}_missing"), endpoint, "left"
        )
    metric_dfs = [
        aggregate(
            vertices,
            [],
            vertices="count(*)",
            unlabelled_vertices="count_if(community IS NULL)",
            stale_vertices="count_if(fullrun IS NOT TRUE)",
        ),
        aggregate(
            edges,
            [],
            edges="count(*)",
            strong_edges="count_if(weight > 1)",
            dangling_edges="count_if(src_missing OR dst_missing)",
        ),
        aggregate(
            unmatched_names,
            [],
            missing_vertices="count_if(linked)",
            isolated_vertices="count_if(stored)",
        ),
    ]
    return union_all(
        df.unpivot([], df.columns, "measure", "total") for df in metric_dfs
    )


def _union_endpoints_and_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("explode(array(src, dst)) AS name", "weight")
    return union_all([endpoints, vertices.selectExpr("name", "true AS stored")])
