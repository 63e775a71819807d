"""Jobs that compute structural metrics of the stored graph.

Unless stated otherwise, each job uses all entities and the relations between them with weight greater than 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionmesh.operators import (
    betweenness,
    centrality,
    cores,
    edges,
    neighborhoods,
    triangles,
    vertices,
)
from mentionmesh.operators.components import named_components
from mentionmesh.operators.relational import aggregate
from mentionmesh.plans.inputs import (
    load_analysis_edges,
    load_analysis_graph,
    load_unfiltered_graph,
)
from mentionmesh.scratch import frees_scratch, materialize
from mentionmesh.sources.tables import read_table


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's degree and strength (total edge weight) over all relations."""
    return vertices.compute_vertex_degrees(
        read_table(spark, data_dir, "entities"),
        read_table(spark, data_dir, "relations"),
    )


def top_neighbors(spark: SparkSession, data_dir: str, *, limit: int = 5) -> DataFrame:
    """Return each person's top neighbors by edge weight over all relations."""
    return edges.top_neighbors_by_weight(
        read_table(spark, data_dir, "relations"), limit
    )


def edge_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repeated relation's lift: its weight divided by the weight expected from its endpoint strengths."""
    return edges.compute_edge_lift(read_table(spark, data_dir, "relations"))


def graph_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of weight, degree and strength over all relations, to help choose thresholds."""
    return edges.compute_graph_quantiles(
        read_table(spark, data_dir, "relations"), [25, 50, 75, 90, 95, 99]
    )


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's triangle count and local clustering coefficient."""
    graph = load_analysis_graph(spark, data_dir)
    return graph.per_vertex(triangles.compute_clustering_coefficients(graph.links))


def edge_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's neighborhood overlap, which distinguishes intra-community edges from bridges."""
    overlap_df = triangles.overlap(
        materialize(load_analysis_graph(spark, data_dir).edges)
    )
    return overlap_df.selectExpr(
        "src_name AS src", "dst_name AS dst", "weight", "shared", "overlap"
    )


@frees_scratch
def truss_edges(
    spark: SparkSession, data_dir: str, *, min_support: int = 2
) -> DataFrame:
    """Return the k-truss: the subgraph in which every edge belongs to at least ``min_support`` triangles."""
    edges_df = materialize(load_analysis_graph(spark, data_dir).edges)
    truss_df = edges_df.join(
        triangles.compute_truss(edges_df, min_support), ["src", "dst"]
    )
    return truss_df.selectExpr(
        "src_name AS src", "dst_name AS dst", "weight", "support"
    )


@frees_scratch
def incremental_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new triangles per person created by each batch of ``relation_writes``, over all relations."""
    increments_df = edges.edge_increments(
        read_table(spark, data_dir, "relation_writes")
    )
    new_triangles_df = triangles.find_new_triangles_by_batch(
        read_table(spark, data_dir, "relations"), increments_df
    )
    triangle_vertices_df = new_triangles_df.selectExpr(
        "batch_no", "explode(array(a, b, c)) AS name"
    )
    return aggregate(
        triangle_vertices_df, ["batch_no", "name"], new_triangles="count(*)"
    )


@frees_scratch
def approx_triangle_total(
    spark: SparkSession, data_dir: str, *, error: float = 0.05, risk: float = 1e-4
) -> DataFrame:
    """Estimate the triangle count and transitivity over all relations, to size a detection run in advance.

    The count is within relative ``error`` with probability at least ``1 - risk``. An exact count is used
    when sampling cannot meet that bound.
    """
    graph = load_unfiltered_graph(spark, data_dir)
    totals_df = aggregate(
        graph.vertices,
        [],
        edges="coalesce(sum(degree), 0) DIV 2",
        wedges="coalesce(sum(degree * (degree - 1) DIV 2), 0)",
        triangles=f"{triangles.estimate_triangles(graph.links, error, risk)}L",
    )
    return totals_df.selectExpr(
        "*", "coalesce(try_divide(3 * triangles, wedges), 0) AS transitivity"
    )


def ego_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subgraph induced by each watchlist member and their neighbors."""
    return neighborhoods.ego_networks(
        load_analysis_edges(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def link_suggestions(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """Suggest new links for each watchlist member, ranked by number of common neighbors."""
    return neighborhoods.suggest_links(
        load_analysis_edges(spark, data_dir),
        read_table(spark, data_dir, "watchlist"),
        limit,
    )


@frees_scratch
def similar_neighborhoods(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = 0.7,
    min_shared: int = 5,
) -> DataFrame:
    """Find pairs of names whose neighbor sets have high Jaccard similarity, over all relations.

    These are often two spellings of the same person's name.
    """
    graph = load_unfiltered_graph(spark, data_dir)
    degrees_df = graph.vertices.select("id", "degree")
    similar_pairs_df = neighborhoods.similar_neighborhoods(
        graph.edges, degrees_df, min_similarity, min_shared
    )
    return graph.with_names(similar_pairs_df, name_a="a", name_b="b").select(
        "name_a", "name_b", "shared", "similarity"
    )


@frees_scratch
def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many people each person can reach within two hops and within three hops."""
    graph = load_analysis_graph(spark, data_dir)
    return graph.per_vertex(neighborhoods.estimate_reach(graph.links))


@frees_scratch
def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components and label each with its smallest vertex name."""
    return named_components(load_analysis_graph(spark, data_dir))


@frees_scratch
def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's core number in the k-core decomposition."""
    graph = load_analysis_graph(spark, data_dir)
    return graph.per_vertex(cores.core_numbers(graph.edges))


@frees_scratch
def pagerank(spark: SparkSession, data_dir: str, *, iterations: int = 20) -> DataFrame:
    """Compute each person's weighted PageRank. The scores sum to 1."""
    graph = load_analysis_graph(spark, data_dir)
    return graph.per_vertex(
        centrality.pagerank(graph.links, graph.vertices.select("id"), iterations)
    )


@frees_scratch
def personalized_pagerank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Compute weighted personalized PageRank with the watchlist members as source vertices."""
    graph = load_analysis_graph(spark, data_dir)
    watchlist_df = graph.ids_of(read_table(spark, data_dir, "watchlist"))
    return graph.per_vertex(centrality.pagerank(graph.links, watchlist_df, iterations))


@frees_scratch
def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path from each watchlist member to every reachable person.

    ``hops`` is the path length and ``via`` is the person's predecessor on the path.
    """
    graph = load_analysis_graph(spark, data_dir)
    watchlist_df = graph.ids_of(read_table(spark, data_dir, "watchlist")).selectExpr(
        "id", "id AS origin"
    )
    watchlist_df = materialize(graph.with_names(watchlist_df, origin_name="id"))
    paths_df = centrality.shortest_paths(
        graph.edges, watchlist_df.selectExpr("origin AS id")
    )
    named_paths_df = graph.with_names(paths_df, via="via", name="id").join(
        watchlist_df, "origin"
    )
    return named_paths_df.selectExpr("origin_name AS origin", "name", "hops", "via")


@frees_scratch
def approx_betweenness(
    spark: SparkSession, data_dir: str, *, error: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each person's betweenness centrality.

    For a person on a fraction ``b`` of all pairs' shortest paths, the standard error is at most ``error * sqrt(b)``.
    """
    graph = load_analysis_graph(spark, data_dir)
    return graph.per_vertex(
        betweenness.betweenness(graph.edges, betweenness.origins_needed(error), seed)
    )
