"""Jobs that load the stored tables as an id-keyed graph, sample it and append to it."""

from __future__ import annotations

import logging
import sys
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mentionmesh.operators import edges, triangles, vertices
from mentionmesh.operators.comentions import (
    distinct_mentioned_names,
    compute_pair_weights,
    filter_valid_records,
)
from mentionmesh.operators.components import named_components
from mentionmesh.operators.graph import Graph
from mentionmesh.operators.relational import aggregate, union_all
from mentionmesh.plans.inputs import (
    deliveries,
    resolve_edge_limit,
    news_lines,
    open_store,
)
from mentionmesh.scratch import Snapshot, frees_scratch, materialize
from mentionmesh.sources.ledger import LogStructuredTable
from mentionmesh.sources.quarantine import Quarantine
from mentionmesh.sources.tables import read_table

log = logging.getLogger(__name__)


def load_graph(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = 1,
    work_dir: str | None = None,
) -> DataFrame:
    """Load all vertices, each with an id and a singleton community, and the edges with weight above ``threshold``."""
    store = open_store(spark, data_dir, work_dir)
    log.info(
        "Loading from %d vertices and %d edges",
        store.vertices.read().count(),
        store.edges.read().count(),
    )
    return store.load_graph(threshold).rows(["community", "fullrun"])


def load_sample_graph(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Copy the first ``budget`` edges (default: 7/8 of them) to the sample table and load it as a graph."""
    store = open_store(spark, data_dir, work_dir)
    store.resample(resolve_edge_limit(store.edges.read(), budget))
    log.info(
        "Loading from %d vertices and %d edges",
        store.vertices.read().count(),
        store.sample.read().count(),
    )
    return store.load_sample().rows(["community", "fullrun"])


def append_graph(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Append ``news_lines`` to the loaded graph, keeping its ids and merging weights. The store is unchanged."""
    _, updated_graph = _load_and_append_graph(spark, data_dir, strict, work_dir)
    return updated_graph.rows(["community"])


@frees_scratch
def analyze_grown_graph(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Append ``news_lines``, then compute connected components, triangle counts and ``tightness``.

    ``tightness`` is the clustering coefficient for vertices and the neighborhood overlap for edges.
    ``is_new`` flags the vertices and edges added by ``news_lines``.
    """
    base_graph, updated_graph = _load_and_append_graph(
        spark, data_dir, strict, work_dir
    )
    existing_edges = base_graph.edges.selectExpr("src", "dst", "false AS is_new")
    # Names are several times larger than ids, so join on ids and add the names last.
    graph = Graph(
        updated_graph.vertices,
        materialize(
            updated_graph.edges.select("src", "dst").join(
                existing_edges, ["src", "dst"], "left"
            )
        ),
    )
    edge_metrics = materialize(triangles.overlap(graph.edges))
    endpoints = edge_metrics.selectExpr("explode(array(src, dst)) AS id", "shared")
    clustering_expr = "coalesce(try_divide(sum(shared), count(*) * (count(*) - 1D)), 0)"
    vertex_metrics = aggregate(
        endpoints, ["id"], triangles="sum(shared) DIV 2", tightness=clustering_expr
    )
    vertex_components = materialize(
        graph.vertices.select("id", "name").join(named_components(graph), "name")
    )
    vertex_rows = vertex_components.join(vertex_metrics, "id", "left").join(
        base_graph.vertices.selectExpr("id", "false AS is_new"), "id", "left"
    )
    vertex_rows = vertex_rows.fillna(0).selectExpr(
        "'vertex' AS kind",
        "name AS src",
        "name AS dst",
        "is_new",
        "component",
        "triangles",
        "tightness",
    )
    edge_rows = graph.with_names(edge_metrics, dst="dst").join(
        vertex_components.withColumnRenamed("id", "src"), "src"
    )
    edge_rows = edge_rows.selectExpr(
        "'edge'", "name", "dst", "is_new", "component", "shared", "overlap"
    )
    return vertex_rows.union(edge_rows).fillna({"is_new": True})


@frees_scratch
def timed_graph_updates(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Benchmark two update modes on each batch of ``relation_writes`` and report the resulting graph sizes.

    ``append`` updates a loaded graph; ``reload`` writes to a dedicated store and reloads the graph from it.
    The ``update_report`` table under ``work_dir`` also records elapsed seconds, including time spent counting rows.
    """
    store = open_store(spark, data_dir, None)
    report_rows = []
    store.resample(sys.maxsize)
    loaded_graph = store.load_sample()
    updated_graph = Graph(materialize(loaded_graph.vertices), loaded_graph.edges)
    for batch_no, batch_df in deliveries(spark, data_dir):
        batch_snapshot = Snapshot(batch_df, writes="coalesce(sum(writes), 0)")
        added_edges = batch_snapshot.rows.drop("writes")
        batch_info = (batch_no, batch_snapshot.measured["writes"])
        names = materialize(
            added_edges.selectExpr("explode(array(src, dst)) AS name").distinct()
        )
        start_time = time.perf_counter()
        updated_graph = updated_graph.append(names, added_edges)
        report_rows.append(
            (
                "append",
                *batch_info,
                *_size(updated_graph),
                time.perf_counter() - start_time,
                None,
                None,
            )
        )
        start_time = time.perf_counter()
        store.upsert_vertices(vertices.seed_vertices(names))
        store.add_to_sample(added_edges)
        write_end_time = time.perf_counter()
        graph_size = _size(store.load_sample())
        report_rows.append(
            (
                "reload",
                *batch_info,
                *graph_size,
                None,
                write_end_time - start_time,
                time.perf_counter() - write_end_time,
            )
        )
    base_schema = "mode STRING, batch_no INT, writes BIGINT, vertices BIGINT, edges BIGINT, total_weight BIGINT"
    timing_cols = ["append_seconds", "write_seconds", "reload_seconds"]
    schema = ", ".join([base_schema, *(f"{column} DOUBLE" for column in timing_cols)])
    report_table = LogStructuredTable(
        spark, f"{work_dir or store.root}/update_report", schema
    )
    return report_table.replace(spark.createDataFrame(report_rows, schema)).drop(
        *timing_cols
    )


def merge_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge people from ``news_lines`` into the entities, preserving existing labels and ids and assigning new ids."""
    graph = _load_stored_graph(spark, data_dir, "community")
    return union_all([graph.vertices, _find_new_vertices(graph, spark, data_dir)])


def vertex_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the entities in name order, then to newly mentioned people."""
    graph = _load_stored_graph(spark, data_dir)
    new_vertices = _find_new_vertices(graph, spark, data_dir).withColumn(
        "is_new", lit(True)
    )
    return graph.vertices.withColumn("is_new", lit(False)).unionByName(new_vertices)


def reset_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each entity to a singleton community, the initial state for community detection."""
    return vertices.reset_communities(read_table(spark, data_dir, "entities"))


def strong_edges(
    spark: SparkSession, data_dir: str, *, threshold: int = 1
) -> DataFrame:
    """Keep the relations whose weight is above ``threshold``."""
    return edges.strong_edges(read_table(spark, data_dir, "relations"), threshold)


def resolve_edge_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the relations between entities as a numeric edge list, using ids from :func:`vertex_id_dictionary`."""
    return _load_stored_graph(spark, data_dir).edges.select("src", "dst", "weight")


def sample_edges(
    spark: SparkSession, data_dir: str, *, budget: int | None = None
) -> DataFrame:
    """Return the first ``budget`` relations in name order (default: 7/8 of them)."""
    relations = read_table(spark, data_dir, "relations")
    return edges.limit_edges(relations, resolve_edge_limit(relations, budget))


def random_edge_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of the relations, avoiding the bias of a limit in name order."""
    return edges.sample_edges_by_hash(
        read_table(spark, data_dir, "relations"), fraction, seed
    )


def induced_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities that have a relation to another entity, with their ids and stored columns."""
    return (
        _load_stored_graph(spark, data_dir, "community", "comm2", "fullrun")
        .without_isolated()
        .vertices
    )


def _load_stored_graph(spark: SparkSession, data_dir: str, *attributes: str) -> Graph:
    entities = read_table(spark, data_dir, "entities").select("name", *attributes)
    return Graph.from_tables(entities, read_table(spark, data_dir, "relations"))


def _find_new_vertices(graph: Graph, spark: SparkSession, data_dir: str) -> DataFrame:
    _, new_vertices = graph.identify(
        distinct_mentioned_names(filter_valid_records(news_lines(spark, data_dir)))
    )
    return new_vertices


def _load_and_append_graph(
    spark: SparkSession, data_dir: str, strict: bool, work_dir: str | None
) -> tuple[Graph, Graph]:
    """Return the loaded graph before and after appending ``news_lines``."""
    store = open_store(spark, data_dir, work_dir)
    lines = news_lines(spark, data_dir).selectExpr(
        "'line ' || line_id AS origin", "value"
    )
    records = Quarantine(spark, store.root, strict).screen(lines).records
    loaded_graph = store.load_graph()
    base_graph = Graph(loaded_graph.vertices, materialize(loaded_graph.edges))
    return base_graph, base_graph.append(
        distinct_mentioned_names(records), compute_pair_weights(records)
    )


def _size(graph: Graph) -> tuple[int, int, int]:
    return (
        graph.vertices.count(),
        *graph.edges.selectExpr("count(*)", "coalesce(sum(weight), 0)").first(),
    )
