"""Reports on an existing community assignment. All inputs are keyed by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from mentionmesh.operators.edges import join_vertex_attributes
from mentionmesh.operators.relational import (
    aggregate,
    top_per_group,
    union_all,
    with_group_aggregates,
)
from mentionmesh.scratch import materialize


def summarize_communities(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each community's size, internal weight, cut weight and member with the highest weighted degree.

    ``vertices`` is a materialized ``(name, community)`` DataFrame. Edges to a vertex with a null
    community count as cut edges; edges to unknown names are ignored.
    """
    endpoints = join_vertex_attributes(edges, vertices).selectExpr(
        "stack(2, src, src_community, dst, dst_community) AS (name, community)",
        "weight",
        "IF(src_community = dst_community, 0, weight) AS cut",
    )
    members = aggregate(
        union_all([endpoints, vertices]).filter("community IS NOT NULL"),
        ["community", "name"],
        strength="coalesce(sum(weight), 0)",
        cut="coalesce(sum(cut), 0)",
    )
    return aggregate(
        members,
        ["community"],
        members="count(*)",
        inner_weight="sum(strength - cut) DIV 2",
        cut_weight="sum(cut)",
        cut_share="try_divide(sum(cut), sum(strength))",
        leader="min(struct(-strength, name)).name",
    )


def aggregate_community_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edge count and total weight between and within the communities of ``(name, community)``."""
    community_edges = join_vertex_attributes(edges, vertices).selectExpr(
        "least(src_community, dst_community) AS community_a",
        "greatest(src_community, dst_community) AS community_b",
        "weight",
    )
    return aggregate(
        community_edges,
        ["community_a", "community_b"],
        edges="count(*)",
        weight="sum(weight)",
    )


def successors(old: DataFrame, new: DataFrame) -> DataFrame:
    """Match each community in ``old`` to the community in ``new`` with the largest member overlap.

    Both inputs are ``(name, community)``. Only names assigned to a community in both are counted.
    """
    joined = old.dropna().join(new.dropna().toDF("name", "new_id"), "name")
    overlaps = materialize(
        aggregate(joined, ["community", "new_id"], members="count(*)")
    )
    matched = aggregate(
        with_group_aggregates(overlaps, "new_id", new_size="sum(members)"),
        ["community"],
        old_size="sum(members)",
        fragments="count(*)",
        kept="max(members)",
        best="min(struct(-members, new_id, new_size))",
    )
    return matched.selectExpr(
        "community",
        "old_size",
        "fragments",
        "best.new_id AS successor_id",
        "kept",
        "best.new_size AS new_size",
        "kept / (old_size + best.new_size - kept) AS similarity",
    )


def top_themes(
    records: DataFrame, key: str, vertices: DataFrame, limit: int
) -> DataFrame:
    """Return each community's most frequent themes in ``(key, mentions, themes)`` records that mention its members."""
    mentions = records.selectExpr(
        key,
        "array_distinct(themes) AS themes",
        "explode(array_distinct(mentions.name)) AS name",
    )
    matched = mentions.join(vertices.filter("community IS NOT NULL"), "name").select(
        key, "community", "themes"
    )
    themes = matched.distinct().selectExpr("community", "explode(themes) AS theme")
    theme_counts = aggregate(themes, ["community", "theme"], records="count(*)")
    top = top_per_group(theme_counts, ["community"], [desc("records"), "theme"], limit)
    return top.select("community", "place", "theme", "records")
