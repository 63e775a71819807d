"""Jobs that detect communities and evaluate stored community assignments.

They operate on the graph of all entities and the relations between them with weight above 1.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from mentionmesh.functions.fields import FieldIndex, field, items
from mentionmesh.operators import community_reports, labelling
from mentionmesh.operators.cohesion import TriangleGraph
from mentionmesh.operators.comentions import filter_valid_records
from mentionmesh.operators.graph import Graph
from mentionmesh.operators.triangles import list_triangles
from mentionmesh.plans.inputs import (
    load_analysis_graph,
    news_lines,
    open_store,
    build_strong_graph,
    read_strong_relations,
)
from mentionmesh.scratch import frees_scratch, materialize
from mentionmesh.sources.tables import read_table

log = logging.getLogger(__name__)


@frees_scratch
def seed_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build initial communities around the vertices whose triangle neighbors are most densely connected."""
    graph = load_analysis_graph(spark, data_dir)
    return _label_communities_by_vertex_name(
        graph, TriangleGraph(list_triangles(graph.links)).seeds()
    )


@frees_scratch
def detect_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    min_progress: float = 0.01,
    work_dir: str | None = None,
) -> DataFrame:
    """Detect communities with high triangle cohesion, log the mean cohesion, and write the labels to the store."""
    store = open_store(spark, data_dir, work_dir)
    graph = build_strong_graph(store.vertices.read().select("name"), store.edges.read())
    triangle_graph = TriangleGraph(list_triangles(graph.links))
    assignments = triangle_graph.detect(min_progress)
    total_cohesion = (
        triangle_graph.cohesion(assignments)
        .selectExpr("coalesce(sum(cohesion), 0)")
        .first()[0]
    )
    log.info(
        "Mean cohesion of the detected communities: %.6f",
        total_cohesion / max(graph.vertices.count(), 1),
    )
    labels = materialize(
        graph.named_groups(assignments, "community").select("name", "community")
    )
    store.write_labels(labels)
    return labels


@frees_scratch
def label_propagation(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = 10,
    work_dir: str | None = None,
) -> DataFrame:
    """Run weighted label propagation for ``iterations`` rounds and write the labels to the store."""
    store = open_store(spark, data_dir, work_dir)
    graph = build_strong_graph(store.vertices.read().select("name"), store.edges.read())
    labels = materialize(
        _label_communities_by_vertex_name(
            graph, labelling.propagate_labels(graph.links, iterations)
        )
    )
    store.write_labels(labels)
    return labels


@frees_scratch
def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect connected communities by optimizing weighted modularity."""
    graph = load_analysis_graph(spark, data_dir)
    return graph.named_groups(
        labelling.modularity_communities(graph.links), "community"
    ).select("name", "community")


@frees_scratch
def label_new_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate existing labels breadth-first to new and newly mentioned people between full runs."""
    graph = load_analysis_graph(spark, data_dir, "community", "fullrun")
    seed_labels = graph.vertices.filter("fullrun AND community IS NOT NULL").select(
        "id", "community"
    )
    propagated_labels = labelling.extend_labels(
        graph.edges.select("src", "dst", "weight"), seed_labels
    )
    all_vertices = graph.vertices.select("id", "name").join(
        propagated_labels, "id", "left"
    )
    return all_vertices.selectExpr(
        "name", "coalesce(community, name) AS community", "wave"
    )


@frees_scratch
def community_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vertex's cohesion with its stored community, based on intra-community triangles."""
    graph = load_analysis_graph(spark, data_dir, "community")
    triangle_graph = TriangleGraph(list_triangles(graph.links))
    scores = triangle_graph.cohesion(graph.vertices).select(
        "id", "inner_triangles", "cohesion"
    )
    return graph.per_vertex(
        triangle_graph.totals.drop("partners").join(scores, "id", "left")
    )


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each detected community's size, internal and cut weights, and member with the highest strength."""
    names = read_table(spark, data_dir, "entities").select("name")
    assignments = materialize(
        names.join(read_table(spark, data_dir, "community_members"), "name", "left")
    )
    summary = community_reports.summarize_communities(
        assignments, read_strong_relations(spark, data_dir)
    )
    labels = read_table(spark, data_dir, "community_labels").toDF("community", "label")
    labelled_summary = summary.join(labels, "community", "left")
    return labelled_summary.selectExpr(
        "community AS community_id", "label", *summary.columns[1:]
    )


def community_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the graph by stored community, falling back to the provisional label and then the name."""
    entities = read_table(spark, data_dir, "entities")
    assignments = entities.selectExpr(
        "name", "coalesce(community, comm2, name) AS community"
    )
    return community_reports.aggregate_community_edges(
        assignments, read_strong_relations(spark, data_dir)
    )


def community_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a write-back by matching each stored community to its successor and measuring the change."""
    stored_assignments = read_table(spark, data_dir, "entities").select(
        "name", "community"
    )
    return community_reports.successors(
        stored_assignments, read_table(spark, data_dir, "community_members")
    )


def community_themes(
    spark: SparkSession, data_dir: str, *, limit: int = 3
) -> DataFrame:
    """Return the most frequent themes in news records that mention each stored community's members."""
    records = filter_valid_records(
        news_lines(spark, data_dir), themes=items(field("value", FieldIndex.THEMES))
    )
    return community_reports.top_themes(
        records, "line_id", read_table(spark, data_dir, "entities"), limit
    )


def _label_communities_by_vertex_name(
    graph: Graph, assignments: DataFrame
) -> DataFrame:
    """Replace each community id with the matching vertex's name; unassigned vertices use their own name."""
    all_vertices = graph.vertices.join(
        graph.with_names(assignments, community="community"), "id", "left"
    )
    return all_vertices.selectExpr("name", "coalesce(community, name) AS community")
